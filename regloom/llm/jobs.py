"""Jobs over whole tables of web text: each takes the session and the folder of tables.

Classifiers learn from the labelled rows that are not held out, a quarter that is
drawn from the id alone. Labels, language, source and id are never part of a score.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regloom.llm import (exact_dedup, fill_in_middle, mixing, near_dedup, packing, paragraphs, phrases, quality, sharding,
                         toxicity, url_rules, warc)
from regloom.llm.stage import Stage

SHARDS = 8
URL_RULES = [url_rules.UrlRule("block", "net", "/"), url_rules.UrlRule("allow", "example.net", "/en/"),
             url_rules.UrlRule("block", "example.com", "/de/"), url_rules.UrlRule("allow", "org", "/fr/")]


def ranks_path() -> str:
    """The byte-level vocabulary of ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of all training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "labels").where(~held_out())


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, and whether it counts as toxic."""
    documents = table(spark, folder, "documents")
    model = toxicity.fit_toxicity(documents, training_labels(spark, folder))
    return toxicity.with_toxicity(documents.select("doc_id", "text"), model, score="score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being good text, and whether it counts as good."""
    documents = table(spark, folder, "documents")
    model = quality.fit_quality(documents, training_labels(spark, folder))
    return quality.with_quality(documents.select("doc_id", "text"), model, score="score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives and lists the records as read back."""
    stage = Stage(spark, "archives")
    archives = warc.write_archives(table(spark, folder, "pages"), stage)
    return warc.read_archives(archives, stage.path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into training sequences; ids are given by their checksum."""
    return packing.pack(table(spark, folder, "documents"), ranks_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def shard_by_text(spark: SparkSession, folder: str) -> DataFrame:
    """Puts all documents into shards of equal bytes, equal texts together where they fit."""
    return sharding.shard_documents(table(spark, folder, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs that repeat within or across documents, with the document that keeps each."""
    return paragraphs.repeated_paragraphs(table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts; the document with the largest id stays."""
    return exact_dedup.exact_groups(table(spark, folder, "documents"), largest=True)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal texts; the document with the smallest id stays."""
    return near_dedup.near_groups(table(spark, folder, "documents"))


def mix_languages(spark: SparkSession, folder: str) -> DataFrame:
    """How often to repeat each document so that small languages weigh more."""
    documents = table(spark, folder, "documents")
    return mixing.mix(documents, mixing.fit_domains(documents, documents))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks or allows every page's url, by URL_RULES where one fits and by rules mined from them elsewhere."""
    return url_rules.judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, folder, "documents").select("lang", "text"))


def rearrange_for_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged so that its middle comes last, and put back; both texts are given by their hashes."""
    made = fill_in_middle.fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    back = fill_in_middle.restored_text("output", "form")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(back, 256).alias("restored_sha256"))
