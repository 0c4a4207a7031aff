"""Web archives (WARC 1.1): writing pages to them and reading them back in order.

An archive is a run of gzip members, one for each record. The reader takes a file in
small pieces, inflates them as they come, frames each record by its content length
and checks the digests, so it never holds more than one record. Pages with a payload
that another page already has become revisit records, which name that page's record
instead of repeating the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom.llm.stage import Stage

ARCHIVE_BYTES = 64_000_000  # an archive is closed once it holds this much
READ_BYTES = 1 << 16
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "path string, records long, bytes long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
           "payload binary")


class BadArchive(ValueError):
    """A file that breaks the format, or a record that doesn't match its digest."""


@dataclass
class Record:
    headers: dict[str, str]
    block: bytes


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_uri(page_id: int | str | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _one_line(text: str) -> str:
    return "".join(c for c in text if c >= " ")


def page_record(page_id: int | str | None, url: str, payload: bytes, payload_digest: str, refers_to: int | str | None) -> bytes:
    """One gzip member. A revisit keeps the HTTP headers, with the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_uri(page_id),
        "WARC-Target-URI": _one_line(url),
        "WARC-Date": "1970-01-01T00:00:00Z",  # pages carry no time
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": record_uri(refers_to), "WARC-Profile": SAME_PAYLOAD}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def read_records(file: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order. Raises BadArchive where a record is cut short, framed wrongly or altered."""
    waiting = file.read(READ_BYTES)
    while waiting:
        inflate, data, head, length = zlib.decompressobj(31), bytearray(), None, None
        while not inflate.eof:
            if not waiting and not (waiting := file.read(READ_BYTES)):
                raise BadArchive("the file ends within a record")
            try:
                data += inflate.decompress(waiting)
            except zlib.error as error:
                raise BadArchive(str(error)) from error
            waiting = inflate.unused_data
            if head is None and (end := data.find(b"\r\n\r\n")) >= 0:
                head, length = _headers(bytes(data[:end])), None
                length = end + 4 + int(head.get("content-length", -1 - end - 4))
            if length is not None and len(data) > length + 4:
                raise BadArchive("a record is longer than its content length")
        if head is None or len(data) != length + 4 or data[-4:] != b"\r\n\r\n":
            raise BadArchive("a record does not have its content length")
        block = bytes(data[data.find(b"\r\n\r\n") + 4:-4])
        if head.get("warc-block-digest", f"sha1:{digest(block)}") != f"sha1:{digest(block)}":
            raise BadArchive(f"{head.get('warc-record-id')} does not match its digest")
        yield Record(head, block)
        waiting = waiting or file.read(READ_BYTES)


def _headers(data: bytes) -> dict[str, str]:
    first, *lines = data.decode().split("\r\n")
    if not first.startswith(("WARC/", "HTTP/")):
        raise BadArchive(f"no record starts with {first[:20]!r}")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _page_of(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def write_archives(pages: DataFrame, stage: Stage, page_id: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """Writes each page as a record and returns the archives' paths, records and bytes.

    Of pages with equal payloads the one with the largest id is a response and the others
    revisit it. A NULL payload is empty; a page without an id is always a response. Files of tasks that were run again are not listed.
    """
    body = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    known = pages.select(F.col(page_id).cast("long").alias("page_id"), F.sha1(body).alias("sha1"))
    owners = known.groupBy("sha1").agg(F.max("page_id").alias("owner"))
    owned = known.distinct().join(owners, "sha1").where("page_id <> owner").select("page_id", "sha1", "owner")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.sha1(body).alias("sha1"),
                        F.coalesce(F.col(url), F.lit("")).alias("url"), body.alias("payload"))
    folder = f"{stage.path}/archives"

    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
            fs.LocalFileSystem(), folder)
        files.create_dir(root, recursive=True)
        out, path, records, size, done = None, "", 0, 0, []
        for part in parts:
            for row in part.itertuples(index=False):
                if out is None:
                    path, records, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = files.open_output_stream(path, compression=None)
                sha1 = base64.b32encode(bytes.fromhex(row.sha1)).decode()
                member = page_record(row.page_id, row.url, bytes(row.payload), sha1, row.owner)
                out.write(member)
                records, size = records + 1, size + len(member)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    done.append((path, records, size))
        if out is not None:
            out.close()
            done.append((path, records, size))
        yield pd.DataFrame(done, columns=["path", "records", "bytes"])

    # Ids travel as text: pandas would round them where some are NULL.
    joined = rows.join(owned, ["page_id", "sha1"], "left").select(
        F.col("page_id").cast("string"), "sha1", "url", "payload", F.col("owner").cast("string"))
    return stage.keep("listed", joined.mapInPandas(write, ARCHIVES))


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the listed archives, each file read by one task from start to end.

    `folder` is any address on their file system. payload_bytes and payload_digest are those
    of the full payload, also for revisits; `payloads=False` leaves the payloads themselves out.
    """
    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files = fs.FileSystem.from_uri(folder)[0] if "://" in folder or folder.startswith("file:") else fs.LocalFileSystem()
        for part in parts:
            for path in part["path"]:
                rows, held = [], 0
                with files.open_input_stream(path, compression=None) as file:
                    for record in read_records(file):
                        rows.append(_page_row(record, payloads))
                        held += len(record.block) if payloads else 200
                        if held > 16_000_000:
                            yield pd.DataFrame(rows, columns=columns, dtype=object)
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns, dtype=object)

    columns = [c.split()[0] for c in RECORDS.split(", ")]
    # Paths are tiny rows, so only an explicit number of partitions keeps them apart.
    return archives.select("path").repartition(max(1, archives.count())).mapInPandas(read, RECORDS)


def _page_row(record: Record, payloads: bool) -> tuple:
    head, _, payload = record.block.partition(b"\r\n\r\n")
    length, kind = int(_headers(head)["content-length"]), record.headers["warc-type"]
    sha1 = record.headers["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != length or digest(payload) != sha1):
        raise BadArchive(f"the payload of {record.headers['warc-record-id']} does not match its digest")
    return (_page_of(record.headers["warc-record-id"]), record.headers.get("warc-target-uri"), kind,
            _page_of(record.headers.get("warc-refers-to")), length, sha1,
            payload if payloads and kind == "response" else None)
