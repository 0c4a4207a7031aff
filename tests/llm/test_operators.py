"""The corpus operators on small tables, with odd rows, against brute force.

All texts here are made up for the tests, insults included.
"""

import io
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from regloom.llm import exact_dedup, mixing, near_dedup, packing, paragraphs, quality, sharding, toxicity, warc
from regloom.llm.fingerprints import fingerprints, likeness, with_fingerprint
from regloom.llm.jobs import ranks_path
from regloom.llm.stage import Stage

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "lo", "ti")]


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def edited(text, every):
    return " ".join("changed" if i % every == every // 2 else w for i, w in enumerate(text.split()))


TEXTS = [None, "", " \n\t ", "one", "Same Text", "same text", "SAME TEXT", "É same", "é same", prose(1, 300), prose(1, 300),
         edited(prose(1, 300), 150), edited(prose(1, 300), 4), prose(2, 6000), prose(3, 60) + "\n" + prose(4, 60),
         prose(5, 30) + " " + prose(4, 60) + " " + prose(6, 20), "a  b\n\n c <|endoftext|> d  e"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with clashing column names, and one row that occurs twice."""
    rows = [(i, t, None, "x") for i, t in enumerate(TEXTS)] + [(3, "one", None, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, shard int, id string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_exact_groups(docs, empty):
    rows = {r.doc_id: r for r in exact_dedup.exact_groups(docs, largest=True).collect()}
    assert [rows[i].keep_id for i in (0, 1, 4, 5, 6, 7, 8, 9, 10)] == [1, 1, 6, 6, 6, 7, 8, 10, 10]
    assert rows[4].group_size == 3 and not rows[4].kept and rows[6].kept and rows[3].group_size == 2
    assert exact_dedup.exact_groups(docs).where("doc_id = 6").first().keep_id == 4
    assert exact_dedup.exact_groups(empty).count() == 0


def test_exact_groups_survive_hash_collisions(docs):
    plain = exact_dedup.exact_groups(docs).orderBy("doc_id").collect()
    assert exact_dedup.exact_groups(docs, content_hash=lambda text: F.lit("h")).orderBy("doc_id").collect() == plain


def test_near_groups(docs, empty):
    rows = {r.doc_id: r for r in near_dedup.near_groups(docs).collect()}
    assert len(rows) == len(TEXTS)
    assert {i for i, r in rows.items() if r.group_id == 9} == {9, 10, 11}
    assert rows[0].group_id == rows[1].group_id == 0 and rows[12].group_id == 12 and rows[11].links == 1
    assert near_dedup.near_groups(empty).count() == 0


def test_near_groups_find_every_similar_pair(spark):
    base = [prose(i, 120) for i in range(30)]
    texts = [edited(t, n) for t in base for n in (500, 110, 70, 30, 9)]
    rows = {r.doc_id: r.group_id for r in near_dedup.near_groups(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    for a in range(len(texts)):
        for b in range(a):
            likely = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            assert likely < 0.8 or rows[a] == rows[b]
            assert a // 5 == b // 5 or rows[a] != rows[b]


def test_near_groups_find_copies_within_a_large_template_family(spark):
    # Any two pages share about 65 % of their shingles; every tenth page has a near copy.
    frame = prose(1, 200)
    pages = [f"{frame} {prose(i, 50)}" for i in range(2, 602)]
    copies = [" ".join(page.split()[:-20] + prose(-i, 20).split()) for i, page in enumerate(pages[::10], 1)]
    rows = {r.doc_id: r.group_id for r in near_dedup.near_groups(
        spark.createDataFrame(list(enumerate(pages + copies)), "doc_id long, text string")).collect()}
    assert {i: group for i, group in rows.items() if i != group} == {600 + i: 10 * i for i in range(60)}


def test_near_groups_keep_texts_below_the_similarity_apart(spark):
    def with_new_end(seed, words):
        return " ".join(prose(seed, 400).split()[:-words] + prose(-seed, words).split())

    # Of 396 shingles each, 349 in common are 79 % of all, 356 in common are 82 %.
    texts = [t for i in range(1, 6) for t in (prose(i, 400), with_new_end(i, 47))]
    texts += [prose(9, 400), with_new_end(9, 40)] + [prose(i, 60) for i in range(100, 220)]
    rows = {r.doc_id: r.group_id for r in near_dedup.near_groups(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [i for i, group in rows.items() if i != group] == [11]


def test_weighted_jaccard_counts_repeats():
    rarity = np.linspace(0.8, 1, 1 << near_dedup.COUNT_BITS, dtype=np.float32)
    pick = np.random.default_rng(3)
    a, b = (np.sort(pick.integers(0, 40, n).astype(np.uint32) * np.uint32(20_011)) for n in (90, 60))
    count = [{int(x): int((s == x).sum()) for x in {*a.tolist(), *b.tolist()}} for s in (a, b)]
    weight = {x: rarity[x & ((1 << near_dedup.COUNT_BITS) - 1)] for x in count[0]}
    least, most = (sum(f(count[0][x], count[1][x]) * float(w) for x, w in weight.items()) for f in (min, max))
    assert np.isclose(near_dedup.weighted_jaccard(a, b, rarity), least / most)
    assert near_dedup.weighted_jaccard(a[:0], b[:0], rarity) == 0 and near_dedup.weighted_jaccard(a, a, rarity) == 1


def test_paragraphs_with_40_percent_in_common_meet():
    pairs = [(f"{prose(i, 64)} {prose(i + 5000, 45)}", f"{prose(i, 64)} {prose(i + 9000, 45)}") for i in range(1000)]
    left, right = (paragraphs.minhashes([pair[k].encode() for pair in pairs])[0] for k in (0, 1))
    assert (left == right).any(1).mean() > 0.993


def test_repeated_paragraphs(docs, empty):
    rows = paragraphs.repeated_paragraphs(docs).collect()
    found = defaultdict(set)
    for r in rows:
        found[r.group_id].add((r.doc_id, r.paragraph))
    assert {(14, 1), (15, 0)} in found.values()  # a passage inside another line
    assert {i for i, _ in set().union(*found.values())} <= {9, 10, 11, 12, 14, 15}
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)
    assert paragraphs.repeated_paragraphs(empty).count() == 0


def test_repeated_paragraphs_behind_a_frequent_phrase(spark):
    phrase = prose(1, 30)
    texts = [f"{prose(i + 1000, 40)} {phrase} {prose(i // 2 + 2000, 30)}" for i in range(160)]
    texts += [f"{phrase} {prose(i + 3000, 70)}" for i in range(300)]
    found = defaultdict(set)
    for r in paragraphs.repeated_paragraphs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        found[r.group_id].add(r.doc_id)
    assert sorted(map(sorted, found.values())) == [[i, i + 1] for i in range(0, 160, 2)]


def test_passages_in_long_lines_and_across_short_ones(spark):
    passage = prose(1, 50).split()
    texts = [f"{prose(2, 900)} {' '.join(passage)} {prose(3, 900)}", prose(4, 12) + "\n" + "\n".join(passage) + "\n" + prose(5, 9),
             f"{prose(6, 80)} {' '.join(passage[:30])} {prose(7, 80)}"]
    rows = paragraphs.repeated_paragraphs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.group_size, r.keep_id, r.kept) for r in rows} == {0: (2, 0, True), 1: (2, 0, False)}
    assert len(rows) == 2 and rows[0].group_id == rows[1].group_id


def test_packing_is_a_round_trip(docs, empty):
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(docs, ranks_path(), window=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        by_doc[p.doc_id].append((p.start, ids))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc, text in enumerate(TEXTS):
        want = reference.encode(text or "", add_special_tokens=False).ids + [0]
        got = [i for _, ids in sorted(by_doc[doc], key=lambda x: x[0]) for i in ids]
        assert sorted(got) == sorted(want * (2 if doc == 3 else 1)) if doc == 3 else got == want
    short = 0
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
        short += at < 64
    assert short <= 1
    assert packing.pack(empty, ranks_path()).count() == 0


def test_repeat_counts_stay_within_the_supply():
    histogram = np.random.default_rng(1).integers(0, 50, 128)
    combinations = packing.fillings(128)
    assert (combinations.sum(1) == 128).all()
    counts = packing.repeat_counts(histogram, combinations)
    used = np.bincount(combinations.ravel(), np.repeat(counts, 3), 128)[1:]
    assert (used <= histogram[1:]).all() and used.sum() > 0.5 * histogram[1:].sum()


def test_sharding(spark, docs, empty):
    rows = sharding.shard_documents(docs, 4).collect()
    assert len(rows) == len(TEXTS) + 1
    for s in range(4):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(empty, 4).count() == 0
    # A third of all rows are copies of one text, the rest are pairs.
    texts = [prose(0, 20)] * 300 + [prose(i // 2, 20) for i in range(2, 602)]
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4).collect()
    sizes, shards = defaultdict(int), defaultdict(set)
    for r in rows:
        sizes[r.shard] += r.size
        shards[r.text_crc32].add(r.shard)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)
    assert sum(len(s) > 1 for s in shards.values()) < 0.2 * len(shards)
    assert all(r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in rows)


def test_fingerprints():
    text = prose(7, 3000).encode()
    same = fingerprints([b"x" * 50, text, prose(8, 90).encode(), text])
    assert same[1] == same[3] == fingerprints([text])[0]
    shifted, half = fingerprints([b"another start " + text, text[:len(text) // 2] + prose(9, 1500).encode()])
    assert likeness(same[1], shifted) > 0.9
    assert 0.15 < likeness(same[1], half) < 0.55
    assert likeness(same[1], fingerprints([prose(10, 3000).encode()])[0]) < 0.15


def test_fingerprint_column(docs, empty):
    rows = {r.doc_id: r.f for r in with_fingerprint(docs, f="text").collect()}
    assert rows[0] == rows[1] and rows[9] == rows[10] and len({len(f) for f in rows.values()}) == 1
    assert with_fingerprint(empty, f="text").count() == 0


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, None, None), (3, "http://b.example/\r\nX: y", "<p>é</p>"), (4, "u", ""),
             (5, "u", "\r\n\r\n" + prose(1, 40_000))]
    stage = Stage(spark, "test-archives")
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    rows = {r.page_id: r for r in warc.read_archives(warc.write_archives(table, stage), stage.path).collect()}
    assert [rows[i].refers_to for i in range(1, 6)] == [3, 4, None, None, None]
    for i, _, html in pages:
        data = (html or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(data), warc.digest(data))
        assert rows[i].payload == (None if rows[i].refers_to else data)
    empty = warc.write_archives(table.where("false"), Stage(spark, "test-archives"))
    assert warc.read_archives(empty, stage.path).count() == 0


def test_reader_rejects_damaged_archives():
    good = warc.page_record(1, "u", b"payload", warc.digest(b"payload"), None)
    assert len(list(warc.read_records(io.BytesIO(good * 3)))) == 3
    with pytest.raises(warc.BadArchive):
        list(warc.read_records(io.BytesIO(good[:-9])))
    import gzip
    with pytest.raises(warc.BadArchive):
        list(warc.read_records(io.BytesIO(gzip.compress(gzip.decompress(good).replace(b"payload", b"changed")))))


def test_mixing(spark, docs, empty):
    rows = [(i, " ".join(["the and of to with"] * 40 if i % 5 else ["el los que con para"] * 40), "en" if i % 5 else "es")
            for i in range(500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = mixing.fit_domains(table, table, rows=50)
    mixed = mixing.mix(table, model).toPandas()
    tokens = np.array([np.array(s) * t * r for s, t, r in zip(mixed.shares, mixed.tokens, mixed.rate, strict=True)]).sum(0)
    assert np.isclose(tokens[1] / tokens[0], (1 / 4) ** 0.7, rtol=0.01) and mixed.rate.min() >= 1
    assert abs(mixed.copies.sum() - mixed.rate.sum()) < 20
    assert mixing.mix(docs, model).count() == len(TEXTS) + 1 and mixing.mix(empty, model).count() == 0


def test_classifiers_on_held_out_texts(docs, empty):
    insults = ["snotbrain", "dungface", "wormhead"]
    rows = [(f"{prose(i, 60)} {insults[i % 3]} {prose(-i, 40)} {insults[i % 3]}" if i % 3 == 0 else prose(i, 100)).encode()
            for i in range(1, 900)]
    labels = [int(b"brain" in t or b"face" in t or b"head" in t) for t in rows]
    model = toxicity.ToxicityModel.fit(list(zip(rows, labels, strict=True))[:600])
    right = (model.score(rows[600:]) >= toxicity.THRESHOLD) == np.array(labels[600:])
    assert right.mean() > 0.9
    scores = [r.toxicity for r in toxicity.with_toxicity(docs, model).collect()]
    assert len(scores) == len(TEXTS) + 1 and all(0 <= s <= 1 for s in scores)
    assert toxicity.with_toxicity(empty, model).count() == 0
    rows = [(prose(i, 80) if i % 2 else prose(i, 80).replace(" ", " ### ")).encode() for i in range(400)]
    net = quality.ByteNetwork.fit([(t, i % 2) for i, t in enumerate(rows[:300])], steps=200)
    assert ((net.score(rows[300:]) >= quality.THRESHOLD) == np.arange(100) % 2).mean() > 0.95
    assert all(0 <= r.quality <= 1 for r in quality.with_quality(docs, net).collect())
    assert quality.with_quality(empty, net).count() == 0
