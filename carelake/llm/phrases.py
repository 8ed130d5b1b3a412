"""Collocations: phrases whose words occur together more often than their parts suggest.

Phrases are counted by dynamic itemset counting.  The corpus is split into
shards that are scanned in a cycle, and phrases of all lengths are counted in the
same scans.  A longer phrase joins in as soon as its first and its last words, the
two phrases one word shorter, have reached the threshold, and stays until it has
been counted in every shard once.

Which phrases have reached the threshold is told to the tasks by a Bloom filter.
It only ever gains phrases, so the scan in which a phrase first passes is the same
for every task, and so is the one that completes its cycle.  Until then phrases are
64-bit hashes.  A last scan reads the words of those that reached the threshold and
counts them as text, so neither the filter's mistakes nor equal hashes change a result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.bloom import BloomFilter, cells_for, mixed, places, united
from carelake.session import scratch_path, stored
from carelake.sources.storage import delete_own

MAX_WORDS = 3
MIN_COUNT = 10
CONTAINED_PERCENT = 50
"""A phrase is dropped when a longer one around it has at least this share of its occurrences."""

SHARDS = 3
RUN_WORDS = 1 << 20
"""Words that a task counts together, which bounds its memory."""

MAX_FILTER_CELLS = 1 << 25
"""Largest filter that is broadcast, 256 MB.  Beyond its capacity more phrases are counted than needed; results stay the same."""

BREAK = b"\xff"
"""Stands between the pieces of a text; no UTF-8 text contains this byte."""

PREPARED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 10)
HASHED = "phrase bigint, n bigint"
COUNTS = "lang string, words int, phrase string, n bigint"


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = 2000) -> DataFrame:
    """The ``top`` best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``docs`` has ``text`` and ``lang``; a null text is empty and a null language is ``und``.  Words are separated by spaces and
    tabs, A to Z count as lower case, and no phrase reaches over ``. , ; : ! ?`` or a line break.  ``a`` counts all occurrences of a
    phrase, ``n`` those of all words.  A phrase is cut where ``score``, a million times ``a * a / (l * r)`` rounded down, is lowest,
    at the first such place; ``l`` and ``r`` count both parts.  Phrases that mostly occur inside a longer one are dropped.
    Repeated rows count as often as they occur; further columns are ignored.
    """
    counts = stored(phrase_counts(docs, max_words, min_count))
    phrases = counts.where("words > 1")
    words = F.split("phrase", " ")
    part = lambda first, length: F.array_join(F.slice(words, first, length), " ")
    cuts = phrases.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.transform(
        F.sequence(F.lit(1), F.col("words") - 1),
        lambda k: F.struct(k.alias("k"), part(F.lit(1), k).alias("left"), part(k + 1, F.col("words") - k).alias("right")))).alias("cut"))
    known = counts.select(F.col("lang").alias("of"), F.col("phrase").alias("piece"), F.col("n").alias("times"))
    scored = (cuts.select("lang", "phrase", "a", "cut.*")
              .join(known, (F.col("lang") == F.col("of")) & (F.col("left") == F.col("piece"))).drop("of", "piece")
              .withColumnRenamed("times", "l")
              .join(known, (F.col("lang") == F.col("of")) & (F.col("right") == F.col("piece"))).drop("of", "piece")
              .withColumnRenamed("times", "r")
              .withColumn("score", F.expr("cast(1000000 as decimal(7,0)) * (cast(a as decimal(15,0)) * a) div (cast(l as decimal(19,0)) * r)")))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    around = phrases.where("words > 2").select("lang", F.col("n").alias("longer"), F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1),
        lambda length: F.transform(F.sequence(F.lit(1), F.col("words") - length + 1), lambda k: part(k, length))))).alias("phrase"))
    held = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = (best.join(held, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < CONTAINED_PERCENT * F.col("a"))))
    totals = counts.where("words = 0").select("lang", "n")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return (kept.withColumn("rank", rank).where(F.col("rank") <= top)
            .join(F.broadcast(totals), "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and ``n`` of each phrase with at least ``min_count`` occurrences.

    The row with 0 words has the number of all words of the language.
    """
    spark = docs.sparkSession
    shards, steps = scratch_path(spark, "shards"), scratch_path(spark, "phrases")
    (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text"),
                 (F.monotonically_increasing_id() % SHARDS).alias("shard"))
     .where("text is not null").write.partitionBy("shard").parquet(shards))
    rows = spark.read.schema("text string, lang string, shard int").parquet(shards)
    filters: list[BloomFilter] = []
    step = last_change = 0
    while step < last_change + SHARDS:
        now = filters[-1] if filters else None
        done = filters[step - SHARDS - 1] if step > SHARDS else None
        (rows.where(F.col("shard") == step % SHARDS).select("lang", "text")
         .mapInArrow(_scanner(_active(now, done, step < SHARDS, max_words)), f"{HASHED}, longest boolean")
         .write.parquet(f"{steps}/found/step={step}"))
        found = spark.read.schema(f"{HASHED}, longest boolean, step int").parquet(f"{steps}/found")
        # The longest phrases decide about no others, so their counts can wait for the end.
        new = found.where(~F.col("longest") & (F.col("step") == step)).select("phrase", "n", "step")
        (new.unionByName(open_) if step else new).groupBy("phrase").agg(
            F.sum("n").alias("n"), F.min("step").alias("step")).write.parquet(f"{steps}/total-{step}")
        totals = spark.read.schema(f"{HASHED}, step int").parquet(f"{steps}/total-{step}")
        # Phrases that have reached the threshold or completed their cycle need no further counting.
        open_ = totals.where((F.col("n") < min_count) & (F.col("step") > step + 1 - SHARDS))
        if step:
            delete_own(spark, f"{steps}/total-{step - 1}")
        if now is None:
            now = BloomFilter.empty(min(MAX_FILTER_CELLS, cells_for(4 * totals.count())))
        filters.append(_with_phrases(now, totals.where(F.col("n") >= min_count)))
        step += 1
        if (filters[-1].cells != now.cells).any():
            last_change = step
    longest = found.where("longest").groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    known = _with_phrases(filters[-1], longest)
    return (rows.select("lang", "text").mapInArrow(_scanner(_named(known, max_words)), COUNTS)
            .groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= min_count) | (F.col("words") == 0)))


def _with_phrases(before: BloomFilter, phrases: DataFrame) -> BloomFilter:
    size = len(before.cells)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, bits = places(batch.column("phrase").to_numpy().view(np.uint64), size)
            yield pa.record_batch([pa.array(cell.astype(np.int64)), pa.array(bits.view(np.int64))], ["cell", "bits"])

    held = united(phrases.select("phrase").mapInArrow(place, "cell bigint, bits bigint")).toArrow()
    return before.with_cells(held.column("cell").to_numpy(), held.column("bits").to_numpy().view(np.uint64))


def _scanner(tally):
    """Passes the texts of each language, prepared and in runs of bounded size, to ``tally``."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size = 0
        for rows in batches:
            for lang, text in zip(rows.column("lang").to_pylist(), rows.column("text")):
                own = text.as_buffer().to_pybytes().translate(PREPARED).replace(BREAK, b" \xff ")
                held.setdefault(lang, []).append(own)
                size += len(own)
                if size >= 6 * RUN_WORDS:
                    for key, texts in held.items():
                        yield from tally(key, *_words(texts))
                    held, size = {}, 0
        for key, texts in held.items():
            yield from tally(key, *_words(texts))

    return scan


def _words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The different words, and the place of each word of the texts among them; place 0 is a break."""
    known: defaultdict[bytes, int] = defaultdict(count().__next__)
    known[BREAK]
    ids = np.fromiter(map(known.__getitem__, b" \xff ".join(texts).split()), np.int64)
    return list(known), ids


def _hashes(lang: str, words: list[bytes]) -> np.ndarray:
    start = lang.encode() + b" "
    return mixed(np.array([0, *(xxhash.xxh64_intdigest(start + w) for w in words[1:])], np.uint64))


def _longer(hashes: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word at their end."""
    return mixed((hashes << np.uint64(1)) + next_words)


def _active(now: BloomFilter | None, done: BloomFilter | None, with_words: bool, max_words: int):
    """Counts of the phrases that are in their cycle: their parts pass ``now`` but did not pass ``done``, one cycle ago.

    Shorter phrases that pass ``now`` themselves have reached the threshold and are left out.
    """

    def tally(lang: str, words: list[bytes], ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        own = _hashes(lang, words)
        inside = ids > 0
        if with_words:
            rare = np.flatnonzero(~now.has(own[1:]) if now else own[1:] == own[1:]) + 1
            yield batch(own[rare], np.bincount(ids, minlength=len(own))[rare], False)
        if now is None:
            return
        hashes = own[ids]
        new = now.has(own)[ids] & inside
        old = done.has(own)[ids] & inside if done else np.zeros(len(ids), bool)
        for length in range(2, max_words + 1):
            new, old = new[:-1] & new[1:], old[:-1] & old[1:]
            hashes = _longer(hashes[:-1], own[ids[length - 1:]])
            in_cycle = new & ~old
            if length < max_words:
                at = np.flatnonzero(new)
                new[at] = now.has(hashes[at])
                if done:
                    old[at] &= done.has(hashes[at])
                in_cycle &= ~new
            yield batch(*np.unique(hashes[in_cycle], return_counts=True), length == max_words)

    def batch(hashes: np.ndarray, n: np.ndarray, longest: bool) -> pa.RecordBatch:
        return pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(n.astype(np.int64)),
                                pa.array(np.full(len(n), longest))], ["phrase", "n", "longest"])

    return tally


def _named(frequent: BloomFilter, max_words: int):
    """Counts of the phrases that pass ``frequent``, with their words, and of all words as a phrase without any."""

    def tally(lang: str, words: list[bytes], ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        own = _hashes(lang, words)
        texts = [w.decode("utf-8", "replace") for w in words]
        hashes, inside = own[ids], ids > 0
        yield batch(lang, 0, [""], inside.sum()[None])
        for length in range(1, max_words + 1):
            if length > 1:
                hashes = _longer(hashes[:-1], own[ids[length - 1:]])
                inside = inside[:-1] & (ids[length - 1:] > 0)
            at = np.flatnonzero(inside)
            at = at[frequent.has(hashes[at])]
            keys, span = ids[at], len(words)
            for k in range(1, length):  # equal phrases get equal numbers
                if span * len(words) >= 1 << 63:
                    some, keys = np.unique(keys, return_inverse=True)
                    span = len(some)
                keys, span = keys * len(words) + ids[at + k], span * len(words)
            _, first, n = np.unique(keys, return_index=True, return_counts=True)
            parts = [[texts[i] for i in ids[at[first] + k].tolist()] for k in range(length)]
            yield batch(lang, length, list(map(" ".join, zip(*parts))), n)

    def batch(lang: str, length: int, found: list[str], n: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(np.full(len(found), length, np.int32)),
                                pa.array(found, pa.string()), pa.array(n.astype(np.int64))], ["lang", "words", "phrase", "n"])

    return tally


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
