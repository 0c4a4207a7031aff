"""Rearranged texts against a plain regular expression, and back. All texts are made up."""

import hashlib
import random
import re

import pytest

from regloom.llm.fill_in_middle import SkipList, fill_in_middle, restored_text, unit_lengths

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "\n \t", "a", " a", "a ", "é ß  ü\v\fx y \r\n", "no <P> here", "<S>", "<M> a", "a < P>",
         "<S" * 30, "𝄞 clef " * 40, "word " * 5000, "x" * 3000, "a\x1cb\x85c d"]
pick = random.Random(4)
TEXTS += ["".join(pick.choice("ab é\n\t𝄞<S>") for _ in range(pick.randrange(60))) for _ in range(300)]


def expected(doc_id, text):
    """The rearranged text by slicing lists of units."""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_skip_list_reaches_every_rank():
    for text in ["", "a", " a b", "é ü " * 700]:
        units = UNITS.findall(text)
        assert unit_lengths(text).tolist() == [len(u) for u in units]
        index = SkipList(unit_lengths(text))
        assert [index.offset(k) for k in range(len(units) + 1)] == [len("".join(units[:k])) for k in range(len(units) + 1)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "n", 7) for i, t in enumerate(TEXTS)] + [(13, TEXTS[13], "n", 7), (None, "a b c", "n", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(3)


def test_rearranged_texts_and_the_way_back(docs):
    rows = fill_in_middle(docs).withColumn("back", restored_text("output", "form")).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        if r.doc_id is None:
            assert r.back == "a b c"
            continue
        text = TEXTS[r.doc_id] or ""
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, text)
        assert r.back == text
    assert {r.form for r in rows} == {"plain", "spm", "psm"}


def test_no_documents(docs):
    assert fill_in_middle(docs.where("false")).count() == 0
