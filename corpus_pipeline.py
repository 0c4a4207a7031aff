"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns the documents that go on; `run`
writes every result as Parquet and reads it again for the next stage. All but the last
return the columns of `documents`.

Stages decide by row, not by id: ids may be missing or repeat, also with different texts.
A NULL text counts as empty, further columns travel along, and no documents give none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regloom.llm import exact_dedup, jobs, mixing, near_dedup, packing, toxicity
from regloom.llm.stage import Stage
from regloom.operators.joins import null_safe_join

ROW = ["_id", "_text"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones among them, does not reject."""
    model = toxicity.fit_toxicity(docs, jobs.training_labels(spark, folder))
    scored = toxicity.with_toxicity(docs, model, score="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.THRESHOLD).drop("_toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, and one row of it where it was delivered several times."""
    stage = Stage(spark, "copies")
    groups = exact_dedup.exact_groups(docs).select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_text"), "kept")
    counted = stage.keep("counted", groups.groupBy(*ROW).agg(F.first("kept").alias("kept"), F.count("*").alias("n")).where(
        "NOT kept OR n > 1"))
    named = docs.withColumns({"_id": F.col("doc_id"), "_text": F.sha2(exact_dedup.normal_text("text"), 256)})
    single = null_safe_join(named, counted.select(*ROW), ROW, "left_anti")
    repeated = null_safe_join(named, counted.where("kept").select(*ROW), ROW, "left_semi").dropDuplicates(ROW)
    return single.unionByName(repeated).select(docs.columns)


def with_own_id(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Adds `_row`: the id where only one row has it, otherwise a negative number drawn from id and text."""
    several = Stage(spark, "ids").keep("several", docs.groupBy(F.col("doc_id").alias("_id")).count().where(
        "count > 1 OR _id IS NULL").select("_id", F.lit(True).alias("_several")))
    marked = null_safe_join(docs.withColumn("_id", F.col("doc_id")), several, ["_id"], "left")
    drawn = -F.shiftrightunsigned(F.xxhash64("_id", F.coalesce("text", F.lit(""))), 1) - 1
    return marked.withColumn("_row", F.when(F.col("_several"), drawn).otherwise(F.col("_id"))).drop("_id", "_several")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    rows = with_own_id(spark, docs)
    groups = near_dedup.near_groups(rows.select("_row", "text"), doc_id="_row")
    dropped = Stage(spark, "near-copies").keep("dropped", groups.where("NOT kept").select("_row"))
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once, those of small languages as often as their rate asks for."""
    rows = with_own_id(spark, docs)
    mixed = mixing.mix(rows.select("_row", "text"), mixing.fit_domains(docs, docs), doc_id="_row")
    # Rows of one id and text have the same rate and draw.
    copies = mixed.where("copies > 1").select("_row", F.col("copies").alias("_copies")).dropDuplicates(["_row"])
    more = rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(2), "_copies")))
    return docs.unionByName(more.select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all training sequences, with their token ids."""
    return packing.pack(docs, jobs.ranks_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("MinHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table `documents`."""
    stage = Stage(spark, "pipeline")
    docs = jobs.table(spark, folder, "documents")
    for number, (_, step) in enumerate(STAGES):
        docs = stage.keep(f"stage-{number}", step(spark, docs, folder))
    return docs
