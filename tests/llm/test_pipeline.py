"""The whole pipeline and the corpus jobs on small tables with odd rows.

All texts here are made up for the tests, insults included.
"""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from regloom.llm import jobs, packing, warc
from regloom.llm.shingles import powers
from regloom.llm.stage import Stage
from tests.llm.test_operators import edited, prose

DOCUMENT = "doc_id long, text string, lang string, copies int, id string"
JOBS = [jobs.score_toxicity, jobs.score_quality, jobs.archive_pages, jobs.pack_documents, jobs.shard_by_text,
        jobs.repeated_passages, jobs.exact_duplicates, jobs.near_duplicates, jobs.mix_languages, jobs.filter_urls,
        jobs.phrase_collocations, jobs.rearrange_for_infilling, corpus_pipeline.run]
LARGE = (1 << 53) + 1  # not exact as a floating-point number


def write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return write(spark, str(tmp_path_factory.mktemp("empty")), documents=([], DOCUMENT), labels=(
        [], "doc_id long, toxic int, quality int"), pages=([], "page_id long, url string, html string"))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Repeated rows, ids with several texts, missing ids and texts."""
    rows = [(1, prose(1, 90), "en")] * 6 + [(2, prose(2, 90), "en"), (2, prose(1, 90), "en"), (2, prose(3, 90), "es")]
    rows += [(None, prose(4, 90), None)] * 3 + [(None, prose(5, 90), "en"), (7, None, None), (8, "", "es"), (LARGE, "a b", "en")]
    rows += [(9, edited(prose(5, 90), 90), "en")]
    return spark.createDataFrame([(*r, 5, "x") for r in rows], DOCUMENT).repartition(4)


def texts(table):
    return Counter((r.doc_id, r.text) for r in table.collect())


def test_exact_copies_are_judged_by_row(spark, odd_rows):
    left = texts(corpus_pipeline.drop_copies(spark, odd_rows, ""))
    assert left == Counter([(1, prose(1, 90)), (2, prose(2, 90)), (2, prose(3, 90)), (None, prose(4, 90)), (None, prose(5, 90)),
                            (7, None), (LARGE, "a b"), (9, edited(prose(5, 90), 90))])


def test_near_copies_are_judged_by_row(spark, odd_rows):
    once = corpus_pipeline.drop_copies(spark, odd_rows, "")
    left = texts(corpus_pipeline.drop_near_copies(spark, once, ""))
    gone = texts(once) - left
    assert len(gone) == 1 and set(gone) <= {(None, prose(5, 90)), (9, edited(prose(5, 90), 90))}


def test_repeated_rows_do_not_multiply_in_the_mix(spark, odd_rows):
    before, after = texts(odd_rows), corpus_pipeline.mix_languages(spark, odd_rows, "")
    assert after.columns == odd_rows.columns
    times = {row: n / before[row] for row, n in texts(after).items()}
    assert set(times) == set(before) and all(n == int(n) and 1 <= n <= 4 for n in times.values())


def test_whole_pipeline(spark, tmp_path_factory):
    def held_out(i):
        return zlib.crc32(str(i).encode()) % 4 == 2

    rows = [(i, f"{prose(i, 60)} {'snotbrain dungface' if i % 4 == 0 else 'fine'} {prose(-i, 40)} "
                f"{'snotbrain' if i % 4 == 0 else 'words'}", "en" if i % 3 else "es") for i in range(1, 601)]
    rows += [(1000, rows[0][1].upper(), "en"), (1001, edited(rows[1][1], 100), "en"), (1, rows[0][1], "es")]
    folder = write(spark, str(tmp_path_factory.mktemp("pipeline")), documents=([(*r, 1, "x") for r in rows], DOCUMENT),
                   labels=([(i, int(i % 4 == 0)) for i in range(1, 601)], "doc_id long, toxic int"))
    pieces = corpus_pipeline.run(spark, folder).collect()
    stayed = {p.doc_id for p in pieces}
    clean = {i for i in range(1, 601) if i % 4}
    assert len(stayed & clean) > 0.95 * len(clean)
    assert len(stayed - clean) < 0.1 * 150
    assert 1000 not in stayed and len(stayed & {2, 1001}) == 1
    assert any(held_out(i) for i in stayed)


def test_ids_stay_exact_beside_missing_ones(spark):
    docs = spark.createDataFrame([(LARGE, "one"), (None, "two")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in packing.pack(docs, jobs.ranks_path()).collect()} == {LARGE, None}
    pages = spark.createDataFrame([(LARGE, "u", "a"), (LARGE + 2, "u", "a"), (None, "u", "b"), (5, "u", "a")],
                                  "page_id long, url string, html string").coalesce(1)
    stage = Stage(spark, "test-ids")
    rows = warc.read_archives(warc.write_archives(pages, stage), stage.path).collect()
    assert {(r.page_id, r.refers_to) for r in rows} == {(LARGE, LARGE + 2), (LARGE + 2, None), (None, None), (5, LARGE + 2)}


def test_archives_are_read_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 2000)
    pages = spark.range(200).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.sha2(F.col("id").cast("string"), 512).alias("html"))
    stage = Stage(spark, "test-readers")
    archives = warc.write_archives(pages, stage)
    read = warc.read_archives(archives, stage.path).withColumn("task", F.spark_partition_id())
    assert read.select("task").distinct().count() > archives.count() / 4 > 4


def test_every_letter_counts_in_a_words_hash():
    assert powers(64).tolist() == [pow(0x5851F42D4C957F2D, k, 1 << 64) for k in range(64)]
