"""The page manifest of crawl runs, and fetching it over HTTP on executors.

Fetching has side effects and may be retried by Spark, so the fetched pages
are meant to be landed once as a table and parsed from there. Concurrency is
the number of partitions of the manifest, which caps the parallel
connections to the listing sites.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom.operators.joins import join_dimension

FETCH_TIMEOUT_S = 15
FETCHED_SCHEMA = ("run_id bigint, entity_id bigint, page_num bigint, url string, fetched_at timestamp_ntz, "
                  "http_status int, html string, error string")

# transport(url, timeout) -> (status, body text); raises on network failure.
Transport = Callable[[str, float], tuple[int, str]]


def page_manifest(runs: DataFrame, agencies: DataFrame) -> DataFrame:
    """One row per run and page 0..n-1 (n = num_pages, at least 1); page 0 is
    the base URL, page p appends ``&page=p``."""
    df = join_dimension(runs.select("run_id", "entity_id", "num_pages"),
                        agencies.select("entity_id", "base_url"), "entity_id", "inner")
    pages = F.sequence(F.lit(0).cast("bigint"), (F.greatest(F.col("num_pages"), F.lit(1)) - 1).cast("bigint"))
    df = df.select("run_id", "entity_id", "base_url", F.explode(pages).alias("page_num"))
    url = F.when(F.col("page_num") == 0, F.col("base_url")).otherwise(
        F.concat(F.col("base_url"), F.lit("&page="), F.col("page_num").cast("string")))
    return df.select("run_id", "entity_id", "page_num", url.alias("url"))


def urllib_transport(url: str, timeout: float) -> tuple[int, str]:
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", errors="replace") if e.fp else ""
        return e.code, body


def fetch_pages(manifest: DataFrame, connections: int = 8, transport: Transport | None = None,
                timeout: float = FETCH_TIMEOUT_S) -> DataFrame:
    """GET every manifest URL once, no retry: html and status on success, an
    error text otherwise (a failed page yields no rows later and never fails
    the job)."""
    send = transport or urllib_transport

    def fetch(batches):
        for pdf in batches:
            html, status, error, when = [], [], [], []
            for url in pdf["url"]:
                when.append(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
                try:
                    code, body = send(url, timeout)
                    status.append(code)
                    html.append(body)
                    error.append(None if 200 <= code < 300 else f"HTTP {code}")
                except Exception as e:
                    status.append(None)
                    html.append(None)
                    error.append(f"{type(e).__name__}: {e}")
            yield pdf.assign(fetched_at=pd.to_datetime(when), http_status=pd.array(status, dtype="Int32"),
                             html=html, error=error)[
                ["run_id", "entity_id", "page_num", "url", "fetched_at", "http_status", "html", "error"]]

    return manifest.repartition(connections).mapInPandas(fetch, FETCHED_SCHEMA)
