"""Phrase counts and scores against plain Python. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from regloom.llm import phrases

pick = random.Random(8)
COMMON = ["der", "lo", "é", "New", "york", "city", "a\x1cb", "x" * 70]
TEXTS = [None, "", " . \t,", "a", "New York city new york CITY", "one  two\tthree\none two three"]
TEXTS += ["".join(pick.choice(COMMON) + pick.choice([" ", " ", "  ", "\t", ". ", "\n", ";"]) for _ in range(pick.randrange(60)))
          for _ in range(200)]
TEXTS += ["New York city hall opens"] * 90


def expected(rows, longest, least, covered, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(found[i:i + k]) for i in range(len(found) - k + 1))
    out = []
    for lang, f in counts.items():
        kept = []
        known = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        inside = defaultdict(int)
        for p, n in known.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], n)
        for p, a in known.items():
            if 100 * inside[p] < covered * a:
                score, _, left, right = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("least, covered, top, shards", [(5, 100, 2000, 3), (12, 60, 9, 1), (3, 100, 2000, 4)])
def test_collocations_equal_plain_counts(spark, monkeypatch, least, covered, top, shards):
    monkeypatch.setattr(phrases, "PIECE_BYTES", 400)  # several pieces, and texts that are cut
    monkeypatch.setattr(phrases, "HELD", 50)
    rows = [(("de", "en", None)[i % 3], text, 1, "s") for i, text in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "lang string, text string, n int, phrase string").repartition(3)
    got = phrases.collocations(table, least=least, covered=covered, top=top, shards=shards).collect()
    want = expected([r[:2] for r in rows], 5, least, covered, top)
    assert sorted(map(tuple, got)) == want and len(want) > 20


def test_long_texts_are_cut_between_pieces():
    text = b"aa bb. cc dd" * 40 + b"no end for a long while " * 9
    parts = list(phrases.joined([text, b"X"], 50))
    assert b"".join(p[:-1] for p in parts[:-1]) + parts[-1].split(b"\n")[0] == text and parts[-1].endswith(b"\nx\n")
    assert all(p[-2:-1] == b"." for p in parts[:-2])


def test_shared_table_entries_lose_no_phrase(spark, monkeypatch):
    monkeypatch.setattr(phrases, "ENTRIES", 2)
    table = spark.createDataFrame([("en", text) for text in TEXTS], "lang string, text string")
    got = phrases.collocations(table, least=20).collect()
    assert sorted(map(tuple, got)) == expected([("en", t) for t in TEXTS], 5, 20, 100, 2000)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
