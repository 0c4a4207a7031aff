"""URL rules against plain Python and brute-force counts. All URLs are made up."""

import random
from itertools import combinations
from urllib.parse import urlsplit

import pytest

from regloom.llm.url_rules import (MinedRule, RuleIndex, UrlRule, host_and_path, judge_urls, mine_rules, url_tokens)

RULES = [UrlRule("block", "net", "/"), UrlRule("allow", "example.net", "/en/"), UrlRule("block", "example.com", "/de/"),
         UrlRule("allow", "org", "/fr/")]
URLS = {
    None: ("", "", None), "": ("", "", None), "no scheme.net/": ("", "", None), "http://": ("", "", None),
    "http://A.Example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/"),
    "http://a.example.net/EN/1": ("a.example.net", "/EN/1", "net/"),
    "http://net/x": ("net", "/x", "net/"), "http://internet/x": ("internet", "/x", None),
    "http://b.net": ("b.net", "", None), "http://b.net?q=/": ("b.net", "", None), "ftp://b.net/#/en/": ("b.net", "/", "net/"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/"),
    "x://example.com/de/http://org/fr/?a#b": ("example.com", "/de/http://org/fr/", "example.com/de/"),
    "https://É.org/fr/é\n": ("É.org", "/fr/é\n", "org/fr/"), "http://c.org/fr": ("c.org", "/fr", None),
}


@pytest.fixture(scope="module")
def pages(spark):
    """Odd URLs with clashing columns, one row twice."""
    rows = [(i, url, "h", "t") for i, url in enumerate(URLS)] + [(4, list(URLS)[4], "h", "t"), (None, "http://b.net/", "h", "t")]
    return spark.createDataFrame(rows, "page_id long, url string, host string, tokens string")


def test_written_rules(pages):
    rows = judge_urls(pages, RULES).collect()
    assert len(rows) == len(URLS) + 2
    verdict = {r.text: r.verdict for r in RULES} | {None: "allow"}
    for r in rows:
        if r.page_id is not None:
            assert (r.host, r.path, r.rule) == list(URLS.values())[r.page_id]
            assert r.verdict == verdict[r.rule]
    assert judge_urls(pages.where("false"), RULES).count() == 0


def test_tokens(spark):
    table = spark.createDataFrame([("http://a1.b.example/en/x-20.html?page=2&ref&&ref=1#t",), (None,)], "url string")
    rows = table.select(url_tokens("url", *host_and_path("url")).alias("t")).collect()
    assert rows[0].t == [".example", ".b", ".a0", "/en", "/x", "/0", "/html", "?page", "?ref"] and rows[1].t == []


def test_mined_rules_equal_brute_force_counts(spark):
    pick = random.Random(3)
    rows = []
    for _ in range(400):
        tokens = [t for t in "abcdef" if pick.random() < 0.4]
        bad = "b" in tokens and "c" in tokens
        rows.append((tokens, pick.choice(["block", None]) if bad else pick.choice(["allow", None, None, "block"])))
    got = {(tuple(r.tokens), r.verdict): round(r.confidence, 9) for r in mine_rules(
        spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.03, 5, 0.3).collect()}
    sure = {}
    for size in range(1, 5):
        for some in combinations("abcdef", size):
            having = [v for t, v in rows if set(some) <= set(t)]
            for verdict in ("block", "allow"):
                share = having.count(verdict) / max(1, len(having))
                if having.count(verdict) >= 12 and share >= 0.3 and share > sum(v == verdict for _, v in rows) / 400:
                    sure[some, verdict] = round(share, 9)
    want = {(some, verdict): share for (some, verdict), share in sure.items()
            if not any(sure.get((tuple(x for x in some if x != t), verdict), 0) >= share for t in some)}
    assert got == want and len(want) > 3


def test_index_finds_the_surest_rule():
    pick = random.Random(5)
    rules = [MinedRule(frozenset(pick.sample("abcdefgh", pick.randint(1, 3))), pick.choice(["block", "allow"]), pick.random())
             for _ in range(60)]
    index = RuleIndex(rules)
    for _ in range(200):
        held = set(pick.sample("abcdefgh", pick.randint(0, 6)))
        assert index.best(held) == max((r for r in rules if r.tokens <= held), key=RuleIndex.strength, default=None)


def test_mined_rules_judge_what_no_written_rule_fits(spark):
    """Pages of a link farm are blocked on the hosts where a rule says so, and on the others by what they share."""
    urls = [f"http://s{i}.{'farm' if i % 3 else 'park'}.test/{'win' if i % 2 else 'news'}/{i}" for i in range(600)]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = judge_urls(table, [UrlRule("block", "farm.test", "/win/")]).collect()
    assert all((r.verdict == "block") == ("/win/" in urls[r.page_id]) for r in rows)
    assert {(r.rule, r.because) for r in rows} == {("farm.test/win/", None), (None, "/win"), (None, None)}
    assert all(urlsplit(urls[r.page_id]).netloc == r.host for r in rows)


def test_rules_are_mined_from_all_tokens_of_a_url(spark):
    # Twenty-five tokens that all URLs share come before the one that decides.
    common = [f"/{chr(97 + i)}" for i in range(25)]
    rows = [(common + ["?bad" if i % 2 else "?good"], "block" if i % 2 else "allow") for i in range(80)]
    found = mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string")).collect()
    assert {(*r.tokens, r.verdict, r.confidence, r.support) for r in found} == {
        ("?bad", "block", 1.0, 0.5), ("?good", "allow", 1.0, 0.5)}
