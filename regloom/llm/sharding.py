"""Balanced sharding by label propagation.

Documents that share a link key (equal texts, one site, one cluster) should lie in
one shard, while all shards hold nearly the same number of bytes. Every document
starts in a shard drawn from its id. In each round the members of a link vote with
their bytes, and those elsewhere move towards the shard that leads, as far as its
quota allows. A link of more than half a shard stays spread over all of them. Then full
shards hand on what is over an equal share, members of such links and unlinked
documents first, so few links are cut for the sake of balance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regloom.llm.running import with_running
from regloom.llm.stage import Stage

ROUNDS = 3
SLACK = 0.01  # share by which a shard may outgrow the others until the last step


def _chance(*columns: str | Column) -> Column:
    """A number from 0 to 1 that is fixed by the columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / F.lit(float(1 << 30))


def propagate(nodes: DataFrame, shards: int, stage: Stage, rounds: int = ROUNDS) -> DataFrame:
    """`nodes` (id, link, size and more) with column shard, after `rounds` rounds of votes."""
    nodes = stage.keep("shards-0", nodes.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")))
    for step in range(1, rounds + 1):
        sizes = {r.shard: r.size for r in nodes.groupBy("shard").agg(F.sum("size").alias("size")).collect()}
        limit = sum(sizes.values()) / shards * (1 + SLACK)
        votes = nodes.groupBy("link", "shard").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        led = votes.groupBy("link").agg(
            F.max_by("shard", F.struct("size", _chance("link", "shard"))).alias("target"),
            F.sum("n").alias("members"), F.sum("size").alias("bytes")).where((F.col("members") > 1) & (F.col("bytes") <= limit / 2))
        wishes = votes.join(led, "link").where("shard <> target")
        moving = {(r.shard, r.target): r.size for r in
                  wishes.groupBy("shard", "target").agg(F.sum("size").alias("size")).collect()}
        if not moving:
            break
        quota = []
        for s in range(shards):
            into = sum(size for (_, target), size in moving.items() if target == s)
            away = sum(size for (source, _), size in moving.items() if source == s)
            quota.append(min(1.0, max(0.0, limit - sizes.get(s, 0) + away) / max(1, into)))
        share = F.element_at(F.array(*map(F.lit, quota)), F.col("target") + 1)
        # A link moves as a whole, unless it is too large for one decision.
        draw = F.when(F.col("bytes") > limit * SLACK, _chance("id", F.lit(step))).otherwise(_chance("link", F.lit(step)))
        moved = F.when(F.col("target").isNotNull() & (draw < share), F.col("target")).otherwise(F.col("shard"))
        nodes = stage.keep(f"shards-{step}", nodes.join(led.select("link", "target", "bytes"), "link", "left").withColumn(
            "shard", moved.cast("int")).drop("target", "bytes"))
    return nodes


def even_out(nodes: DataFrame, shards: int, stage: Stage) -> DataFrame:
    """Moves what is over an equal share to shards below it, documents that no link holds first."""
    whole = (nodes.agg(F.sum("size")).first()[0] or 0) / shards
    members = nodes.groupBy("link").agg(F.count("*").alias("members"), F.sum("size").alias("bytes")).where(
        (F.col("members") > 1) & (F.col("bytes") <= whole / 2)).drop("bytes")
    marked = nodes.join(members, "link", "left").withColumn("single", F.col("members").isNull().cast("int")).drop("members")
    placed = stage.keep("marked", with_running(marked, ["shard", "single"], "id", F.col("size"), before="bytes_before"))
    sizes = {(r.shard, r.single): r.size for r in
             placed.groupBy("shard", "single").agg(F.sum("size").alias("size")).collect()}
    total = [sizes.get((s, 0), 0) + sizes.get((s, 1), 0) for s in range(shards)]
    share = sum(total) / shards
    linked = F.element_at(F.array(*[F.lit(sizes.get((s, 0), 0)) for s in range(shards)]), F.col("shard") + 1)
    middle = F.col("bytes_before") + F.col("single") * linked + F.col("size") / 2
    over = placed.withColumn("over", middle > share).drop("rank")
    line = with_running(over.where("over").drop("bytes_before"), [], "id", F.col("size"), before="bytes_before")
    room, reached = F.lit(None).cast("int"), 0.0
    ends = []
    for s in range(shards):
        if total[s] < share:
            reached += share - total[s]
            ends.append((reached, s))
    for end, s in reversed(ends):
        last = end == reached
        room = F.lit(s) if last else F.when(F.col("bytes_before") + F.col("size") / 2 < end, F.lit(s)).otherwise(room)
    moved = line.withColumn("shard", F.coalesce(room, F.col("shard")).cast("int"))
    columns = nodes.columns
    return over.where("NOT over").select(columns).union(moved.select(columns))


def shard_documents(documents: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text",
                    link: Column | None = None, rounds: int = ROUNDS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, link, shard, slot.

    `link` defaults to a hash of the text, which keeps equal texts together. size is the
    text's bytes in UTF-8 plus 1; a NULL text has none and counts as empty. slot numbers a
    shard's documents from 0. Shards differ by about the size of one document. A link
    larger than half a shard is spread over all.
    """
    stage = Stage(documents.sparkSession, "sharding")
    body = F.coalesce(F.col(text), F.lit(""))
    nodes = documents.select(
        F.col(doc_id).alias("id"), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        F.coalesce((link if link is not None else F.md5(body)).cast("string"), F.concat(F.lit("id "), F.col(doc_id))).alias("link"))
    even = stage.keep("even", even_out(propagate(nodes, shards, stage, rounds), shards, stage))
    return with_running(even, ["shard"], "id", rank="slot").select(
        F.col("id").alias(doc_id), "size", "text_crc32", "link", "shard", F.col("slot").cast("long").alias("slot"))
