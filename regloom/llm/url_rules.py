"""Filtering URLs by written rules, and by association rules mined from what those decide.

A written rule names a host and the start of a path. It settles the URLs it fits, and
these are the labels to learn from: pattern growth finds combinations of URL tokens (host
labels, words of the path, keys of the query) that go together with a verdict. All tokens
of a URL take part; what is bounded is how many a combination holds, so that URLs with many
frequent tokens don't give every subset of them. A
combination counts against all URLs that have it, also those that no written rule fits,
so a token isn't condemned for the few of its URLs that somebody happened to rule on.
Rules of enough support and confidence judge the remaining URLs. An inverted index finds
them: each rule is listed under one of its tokens only, and a URL looks up its own.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regloom.llm.stage import Stage

BLOCK, ALLOW = "block", "allow"
SUPPORT = 0.002     # least share of all URLs that a mined rule rests on
ROWS = 20           # and their least number
CONFIDENCE = 0.6    # share of the URLs with a rule's tokens that have its verdict
LONGEST = 4         # tokens of a mined rule
RULES = "tokens array<string>, verdict string, confidence double, support double"


@dataclass(frozen=True)
class UrlRule:
    """A verdict on a host with all its subdomains, where the path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    @property
    def text(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MinedRule:
    tokens: frozenset[str]
    verdict: str
    confidence: float


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """The host, A to Z in lower case, and the path; both empty for NULL and where no `://` is."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    host, path = (F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def written_rule(host: Column, path: Column, rules: Iterable[UrlRule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, of equally long ones that with the longer host; else NULL."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.text), len(r.host), r.text)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        text, verdict = F.when(fits, rule.text).otherwise(text), F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def url_tokens(url: str, host: Column, path: Column) -> Column:
    """Distinct tokens: host labels from the last one on, words of the path, keys of the query. Any number reads 0."""
    def marked(mark: str, words: Column) -> Column:
        plain = F.transform(words, lambda w: F.regexp_replace(w, "[0-9]+", "0"))
        return F.transform(F.filter(plain, lambda w: w != ""), lambda w: F.concat(F.lit(mark), w))

    query = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    keys = F.transform(F.split(query, "&"), lambda pair: F.substring_index(pair, "=", 1))
    return F.array_distinct(F.concat(marked(".", F.reverse(F.split(host, r"\."))), marked("/", F.split(path, r"[/._\-]")),
                                     marked("?", keys)))


def mine_rules(urls: DataFrame, support: float = SUPPORT, rows: int = ROWS, confidence: float = CONFIDENCE) -> DataFrame:
    """Association rules (tokens, verdict, confidence, support) from URLs with columns tokens and verdict.

    The verdict is NULL where nobody has decided. A rule has at most LONGEST tokens, holds more
    often than its verdict does in general, and is surer than each rule with one token fewer.
    The share `support` bounds their number, whatever the number of URLs.
    """
    total = urls.count()
    if not total:
        return urls.sparkSession.createDataFrame([], RULES)
    # In sorted order each set of tokens is one sequence, with the verdict as its end.
    mark = F.array_compact(F.array(F.concat(F.lit("="), F.col("verdict"))))
    baskets = urls.select(F.transform(F.concat(F.sort_array("tokens"), mark), lambda t: F.array(t)).alias("sequence"))
    miner = PrefixSpan(minSupport=min(1.0, max(support, rows / total)), maxPatternLength=LONGEST + 1)
    frequent = Stage(urls.sparkSession, "url-rules").keep("frequent", miner.findFrequentSequentialPatterns(baskets).select(
        F.flatten("sequence").alias("items"), "freq").where(F.size("items") > 0))
    last, decided = F.try_element_at("items", F.lit(-1)), F.try_element_at("items", F.lit(-1)).startswith("=")
    verdicts = frequent.where(decided & (F.size("items") == 1)).select(last.alias("mark"), F.col("freq").alias("of_verdict"))
    sets = frequent.where(~decided).select(F.col("items").alias("tokens"), F.col("freq").alias("of_tokens"))
    found = frequent.where(decided & (F.size("items") > 1)).select(
        F.slice("items", 1, F.size("items") - 1).alias("tokens"), last.alias("mark"), "freq").join(
        sets, "tokens").join(verdicts, "mark").select(
        "tokens", F.ltrim("mark", F.lit("=")).alias("verdict"), (F.col("freq") / F.col("of_tokens")).alias("confidence"),
        (F.col("freq") / total).alias("support"), (F.col("of_verdict") / total).alias("share")).where(
        (F.col("confidence") >= confidence) & (F.col("confidence") / F.col("share") > 1)).drop("share")
    shorter = found.select(F.col("tokens").alias("fewer"), "verdict", F.col("confidence").alias("surer"))
    fewer = F.explode(F.transform("tokens", lambda t: F.array_remove("tokens", t)))
    beaten = found.select("tokens", "verdict", "confidence", fewer.alias("fewer")).join(shorter, ["fewer", "verdict"]).where(
        "surer >= confidence").select("tokens", "verdict")
    return found.join(beaten, ["tokens", "verdict"], "left_anti").select("tokens", "verdict", "confidence", "support")


class RuleIndex:
    """Mined rules, each under the one of its tokens that the fewest rules have."""

    def __init__(self, rules: Sequence[MinedRule]):
        used = Counter(token for rule in rules for token in rule.tokens)
        self.listed: dict[str, list[MinedRule]] = defaultdict(list)
        for rule in sorted(rules, key=self.strength, reverse=True):
            self.listed[min(rule.tokens, key=lambda t: (used[t], t))].append(rule)

    @staticmethod
    def strength(rule: MinedRule) -> tuple:
        return rule.confidence, len(rule.tokens), rule.verdict, sorted(rule.tokens)

    def best(self, tokens: Iterable[str]) -> MinedRule | None:
        """The surest rule whose tokens are all among `tokens`; of equals that with more tokens."""
        held = set(tokens)
        first = (next((rule for rule in self.listed.get(t, ()) if rule.tokens <= held), None) for t in held)
        return max((rule for rule in first if rule), key=self.strength, default=None)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], page_id: str = "page_id", url: str = "url",
               support: float = SUPPORT, rows: int = ROWS, confidence: float = CONFIDENCE) -> DataFrame:
    """One row per row of `pages`: page_id, host, path, rule, verdict, because and confidence.

    rule is the written rule that decides, with its verdict. Where none fits it is NULL, and the
    surest mined rule gives the verdict, its tokens (because) and confidence; a URL that no mined
    rule fits is allowed. NULL URLs and those without `://` have an empty host and path. Equal
    URLs are judged alike. An empty table gives an empty result.
    """
    host, path = host_and_path(url)
    split = pages.select(F.col(page_id), F.col(url).alias("_url"), host.alias("host"), path.alias("path"))
    rule, decided = written_rule(F.col("host"), F.col("path"), rules)
    known = split.select(page_id, "host", "path", rule.alias("rule"), decided.alias("verdict"),
                         url_tokens("_url", F.col("host"), F.col("path")).alias("tokens"))
    mined = mine_rules(known.select("tokens", "verdict"), support, rows, confidence).collect()
    index = RuleIndex([MinedRule(frozenset(r.tokens), r.verdict, r.confidence) for r in mined])

    def found(tokens: pd.Series) -> pd.DataFrame:
        best = [index.best(x) for x in tokens]
        return pd.DataFrame({"verdict": [r.verdict if r else ALLOW for r in best],
                             "because": [" ".join(sorted(r.tokens)) if r else None for r in best],
                             "confidence": [r.confidence if r else None for r in best]}).astype({"confidence": "float64"})

    judged = known.withColumn("_mined", F.pandas_udf(found, "verdict string, because string, confidence double")("tokens"))
    open_case = F.col("rule").isNull()
    return judged.select(page_id, "host", "path", "rule", F.coalesce("verdict", "_mined.verdict").alias("verdict"),
                         F.when(open_case, F.col("_mined.because")).alias("because"),
                         F.when(open_case, F.col("_mined.confidence")).alias("confidence"))
