"""Phrase collocations by dynamic itemset counting.

Documents are dealt to a few shards that are scanned in a cycle. Words are counted from
the first shard on. A longer phrase is taken up as soon as both phrases one word shorter,
its start and its end, have been counted `least` times, even in the middle of a cycle. It
is counted together with all others that are under way, until each has seen every shard
once. So phrases of several lengths are counted in one scan, and those with a rare part in
none.

A scan must know when the parts of a phrase became frequent. That is kept in a table of
fixed size, in which each phrase has two entries by its hash. Where other phrases have set
both, a longer phrase is taken up too early and counted for nothing; none is missed. In the end the frequent phrases
are counted once more by their words themselves, so equal hashes can't blur a number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regloom.llm.shingles import mix
from regloom.llm.stage import Stage

LONGEST = 5
LEAST = 100
SHARDS = 3
ENTRIES = 1 << 23       # in each half of the table that says when phrases became frequent
NEVER = np.uint8(255)
PIECE_BYTES = 2_000_000  # of text that are worked on at once
HELD = 1_000_000        # spelled phrases that a task adds up before it hands them on
ENDS, SPACES = b".,;:!?\n\v\f\r", b" \t"
_INSIDE = ~np.isin(np.arange(256), list(ENDS + SPACES))
_END = np.isin(np.arange(256), list(ENDS))
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D
_ODD = np.uint64(0xD6E8FEB86659FD93)


def joined(texts: list[bytes], limit: int = PIECE_BYTES) -> Iterator[bytes]:
    """The texts in lower case, some `limit` bytes at a time; longer ones are cut where a piece of text ends."""
    waiting, size = [], 0
    for text in texts:
        start = 0
        while len(text) - start > limit:
            end = max(text.rfind(bytes([mark]), start, start + limit) for mark in ENDS) + 1
            if not end:  # no end in sight: the next one, however far
                end = min((at for mark in ENDS if (at := text.find(bytes([mark]), start)) >= 0), default=len(text) - 1) + 1
            yield text[start:end].lower() + b"\n"
            start = end
        waiting.append(text[start:])
        size += len(text) - start
        if size >= limit:
            yield b"\n".join(waiting).lower() + b"\n"
            waiting, size = [], 0
    if waiting:
        yield b"\n".join(waiting).lower() + b"\n"


class Words:
    """The words of a text: where each starts and stops, its piece of text, and hashes of the phrases that start there."""

    def __init__(self, text: bytes, lang: str):
        data = np.frombuffer(text, np.uint8)
        edges = np.flatnonzero(np.diff(_INSIDE[data], prepend=False))
        self.text, self.start, self.stop = text, edges[::2], edges[1::2]
        self.piece = np.cumsum(_END[data], dtype=np.int32)[self.start]
        seed = mix(np.array([zlib.crc32(lang.encode())], np.uint64))
        if len(edges):
            value = np.add.reduceat(_BYTES[data] * _powers(_BASE, len(data)), edges)[::2]
            value *= _powers(pow(_BASE, -1, 1 << 64), len(data))[self.start]
            self.hash = mix(value + (self.stop - self.start).astype(np.uint64) + seed)
        else:
            self.hash = np.zeros(0, np.uint64)

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For 1 to `longest` words: the hash of the phrase that starts at each word, and whether one piece holds it."""
        value = self.hash
        for n in range(1, longest + 1):
            if n > 1:
                value = mix(value[:-1] * _ODD + self.hash[n - 1:])
            if not len(value):
                return
            yield n, value, self.piece[:len(value)] == self.piece[n - 1:]


_known: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if len(_known.get(base, ())) < n:
        factors = np.full(n, base, np.uint64)
        factors[0] = 1
        _known[base] = np.cumprod(factors)
    return _known[base][:n]


def since_when(frequent_since: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """The step in which each phrase's later entry was set, NEVER if one isn't."""
    low, high = ((phrase >> np.uint64(bits) & np.uint64(ENTRIES - 1)).astype(np.int64) for bits in (0, 40))
    return np.maximum(frequent_since[low], frequent_since[ENTRIES + high])


def packed(table: np.ndarray) -> bytes:
    """The table as tasks receive it: small while few phrases are frequent."""
    return zlib.compress(table.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8)


def entries_of(phrases: DataFrame) -> np.ndarray:
    """The distinct table entries of many phrases, at most as many as the table has."""
    low = F.col("phrase").bitwiseAND(F.lit(ENTRIES - 1))
    high = F.shiftrightunsigned("phrase", 40).bitwiseAND(F.lit(ENTRIES - 1)) + ENTRIES
    found = phrases.select(F.explode(F.array(low.cast("int"), high.cast("int"))).alias("entry")).distinct()
    return found.toArrow()["entry"].to_numpy()


def counted(words: Words, frequent_since: np.ndarray, step: int, shards: int, longest: int) -> Iterator[pd.DataFrame]:
    """Phrases that are under way in this step, with the step they were taken up in and their number here."""
    before = None
    for n, phrase, whole in words.phrases(longest):
        if n == 1:
            taken_up = np.zeros(len(phrase), np.uint8)
        else:
            taken_up = np.where(whole, np.maximum(before[:-1], before[1:]), NEVER)
            if taken_up.min() == NEVER:
                return
            taken_up = np.where(taken_up == NEVER, NEVER, taken_up + 1)
        now = np.flatnonzero((taken_up <= step) & (step < taken_up.astype(np.int64) + shards))
        if len(now):
            found, first, times = np.unique(phrase[now], return_index=True, return_counts=True)
            yield pd.DataFrame({"phrase": found.view(np.int64), "words": np.int32(n), "since": taken_up[now[first]].astype(np.int32),
                                "n": times})
        before = np.where(whole, since_when(frequent_since, phrase), NEVER)


def spelled(words: Words, frequent_since: np.ndarray, lang: str, longest: int) -> Iterator[pa.RecordBatch]:
    """Phrases in the table by their words, with their number here, and the number of all words (phrase NULL)."""
    data = np.frombuffer(words.text, np.uint8)
    yield _spelled_batch([lang], pa.array([None], pa.string()), [0], [len(words.start)])
    for n, phrase, whole in words.phrases(longest):
        now = np.flatnonzero(whole & (since_when(frequent_since, phrase) != NEVER))
        if len(now):
            _, first, times = np.unique(phrase[now], return_index=True, return_counts=True)
            at = now[first]
            # Each word with a space behind it, but for a phrase's last one.
            word = (at[:, None] + np.arange(n)).ravel()
            length = words.stop[word] - words.start[word] + 1
            ends = np.cumsum(length)
            letters = data[np.repeat(words.start[word] - ends + length, length) + np.arange(ends[-1])]
            letters[ends - 1] = 32
            letters = np.delete(letters, ends[n - 1::n] - 1)
            offsets = np.append(0, ends[n - 1::n] - np.arange(1, len(at) + 1)).astype(np.int32)
            text = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(letters))
            yield _spelled_batch([lang] * len(at), text, [n] * len(at), times)


def _spelled_batch(lang: list[str], phrase: pa.Array, words: list[int], n: list[int] | np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), phrase, pa.array(words, pa.int32()), pa.array(n, pa.int64())],
                                      ["lang", "phrase", "words", "n"])


def added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of `spelled` with equal phrases merged, HELD rows at a time."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= HELD:
            merged = _merged(waiting)
            rows = sum(b.num_rows for b in merged)
            if rows >= HELD // 2:
                yield from merged
                merged, rows = [], 0
            waiting = merged
    if waiting:
        yield from _merged(waiting)


def _merged(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    keys = ["lang", "phrase", "words"]
    table = pa.Table.from_batches(batches).group_by(keys).aggregate([("n", "sum")])
    return table.select([*keys, "n_sum"]).rename_columns([*keys, "n"]).to_batches()


def frequent_phrases(documents: DataFrame, stage: Stage, lang: str = "lang", text: str = "text", longest: int = LONGEST,
                     least: int = LEAST, shards: int = SHARDS) -> DataFrame:
    """All phrases of 1 to `longest` words that occur at least `least` times in a language: lang, phrase, words, n.

    The row with phrase NULL and no words has the number of all words of its language.
    """
    body = documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    dealt = stage.keep("dealt", body.withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int")))
    since = np.full(2 * ENTRIES, NEVER)
    schema = "phrase long, words int, since int, n long"
    state, step, last = None, 0, -1
    while step < shards or step <= last + shards:
        def scan(parts: Iterator[pd.DataFrame], step: int = step, packed: bytes = packed(since)) -> Iterator[pd.DataFrame]:
            since = unpacked(packed)
            for part in parts:
                for name, texts in part.groupby("lang")["text"]:
                    for some in joined([t.encode() for t in texts]):
                        yield from counted(Words(some, name), since, step, shards, longest)

        found = dealt.where(F.col("shard") == step % shards).select("lang", "text").mapInPandas(scan, schema)
        if state is not None:  # what has seen every shard stays only if it is frequent
            found = state.where((F.col("since") + shards > step) | (F.col("n") >= least)).union(found)
        state = stage.keep(f"counts-{step}", found.groupBy("phrase", "words", "since").agg(F.sum("n").alias("n")))
        entries = entries_of(state.where((F.col("n") >= least) & (F.col("words") < longest)))
        new = entries[since[entries] == NEVER]
        since[new] = step
        last = step if len(new) else last
        step += 1
    final = np.full(2 * ENTRIES, NEVER)
    final[entries_of(state.where(F.col("n") >= least))] = 0
    known = packed(final)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        final = unpacked(known)
        yield from added_up(
            found for batch in batches for name, texts in batch.to_pandas().groupby("lang")["text"]
            for some in joined([t.encode() for t in texts]) for found in spelled(Words(some, name), final, name, longest))

    # A task hands on each phrase once, so few large tasks leave fewer rows than many small ones.
    tasks = 2 * documents.sparkSession.sparkContext.defaultParallelism
    exact = dealt.select("lang", "text").coalesce(tasks).mapInArrow(spell, "lang string, phrase string, words int, n long")
    return stage.keep("frequent", exact.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= least) | F.col("phrase").isNull()))


def collocations(documents: DataFrame, lang: str = "lang", text: str = "text", longest: int = LONGEST, least: int = LEAST,
                 covered: int = 100, top: int = 2000, shards: int = SHARDS) -> DataFrame:
    """The `top` phrases of each language whose words belong together: lang, rank, phrase, a, l, r, n and score.

    Texts are split at ENDS into pieces and these at SPACES into words, A to Z in lower case. a is
    how often a phrase of 2 to `longest` words occurs, at least `least` times. Cut in two it scores
    floor(1000 * a * n / (l * r)), with its parts' numbers l and r and the language's n words; the
    cut with the lowest score counts, of equals the first. A phrase is left out if a longer one
    around it has at least `covered` percent of its number. Ties go to the more frequent phrase,
    then to the first by its bytes. A NULL text counts as empty, a NULL language as `und`.
    """
    counts = frequent_phrases(documents, Stage(documents.sparkSession, "phrases"), lang, text, longest, least, shards)
    known = counts.where("phrase IS NOT NULL")
    words = counts.where("phrase IS NULL").select("lang", F.col("n").alias("all"))
    long = known.where("words > 1").withColumnRenamed("n", "a")
    # A phrase around this one is at most as frequent as one that is only a word longer.
    inner = long.where("words > 2").select("lang", F.col("a").alias("around"), F.explode(F.expr(
        "array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))")).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    free = long.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < covered * F.col("a")))
    cuts = free.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)"))).withColumns({
        "left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - words)")})
    left, right = (known.select("lang", F.col("phrase").alias(part), F.col("n").alias(part[0])) for part in ("left", "right"))
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(words, "lang").withColumn("score", F.expr(
        "(CAST(a AS DECIMAL(17, 0)) * CAST(`all` AS DECIMAL(17, 0)) * 1000) DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))"))
    lowest = scored.groupBy("lang", "phrase", "a", F.col("all").alias("n")).agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("low")).select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return lowest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
