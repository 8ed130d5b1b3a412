"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint has 64 bits; two documents are linked when theirs differ in at
most ``max_bits``, and documents that links connect form one group.

The join works on distinct fingerprints, so exact copies cost nothing.  Two
fingerprints within ``max_bits`` agree on at least one of ``max_bits + 1``
blocks of bits, so each fingerprint goes to one search unit per block value
and every link shows up in some unit.  Inside a unit the sorted fingerprints
are a binary trie: pairs of nodes are walked together from the root, the bits
in which they differ add up, and a pair is dropped once it exceeds the budget.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.components import connected_components
from carelake.session import stored

BITS = 64
UNIT_KEYS = 20_000
"""Fingerprints that one search unit takes; larger block values are split into several units."""

NODE_PAIRS = 1 << 17
"""Node pairs that are expanded at once, which bounds the memory of the walk."""


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs``.

    ``fingerprint`` is a bigint and ``component_id`` the smallest ``doc_id`` of the
    group.  Texts that are null or have no word get fingerprint zero and are
    linked like any other.  Repeated rows stay.  A null ``doc_id`` stays null and
    never becomes the id of a group that has another.  Only ``doc_id`` and
    ``text`` are read, so further columns of any name do no harm.
    """
    prints = stored(fingerprints(docs, shingle_words))
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(classes.select("fingerprint"), max_bits))
    linked = stored(classes.join(roots, classes["fingerprint"] == roots["node"])
                    .select("fingerprint", "root", "first_id"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(smallest, "root").select(F.col("fingerprint").alias("linked_print"), "component_id")
    named = stored(classes.join(groups, F.col("fingerprint") == F.col("linked_print"), "left")
                   .select(F.col("fingerprint").alias("class_print"),
                           F.coalesce("component_id", "first_id").alias("component_id")))
    return (prints.join(named, F.col("fingerprint") == F.col("class_print"))
            .select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    Rows that repeat that ``doc_id`` are dropped too.  Rows without a ``doc_id``
    cannot be told apart by it, so they all stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    named = docs.join(kept, docs["doc_id"] == kept["kept_id"], "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where(docs["doc_id"].isNull()))


# ---- fingerprints ----------------------------------------------------------

def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)``: the SimHash over all word shingles of each whole text."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(text.as_py(), shingle_words) for text in batch.column("text")], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(values.view(np.int64))],
                                  ["doc_id", "fingerprint"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"doc_id {kind}, fingerprint bigint")


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of a UTF-8 text: a bit is set when more than half of the shingles' hashes have it."""
    words = (text or b"").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if len(words) > shingle_words \
        else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, BITS)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(bits), 255):  # sums of 255 bits fit into a byte
        ones += bits[start:start + 255].sum(0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big")


# ---- links between fingerprints ----------------------------------------------

def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct values in ``fingerprint``.  Links form a star per
    unit rather than all pairs, so their number stays in proportion to the
    fingerprints.  A block value that more than ``UNIT_KEYS`` fingerprints
    share is dealt into chunks, and each pair of chunks is a unit of its own.
    """
    width = -(-BITS // (max_bits + 1))
    block = lambda k: F.shiftrightunsigned("fingerprint", k * width).bitwiseAND((1 << width) - 1)
    keyed = (prints.select("fingerprint", F.posexplode(F.array(*[block(k) for k in range(max_bits + 1)])))
             .select("fingerprint", F.col("pos").alias("block"), F.col("col").alias("value")))
    large = stored(keyed.groupBy("block", "value").count().where(F.col("count") > UNIT_KEYS)
                   .select("block", "value", F.ceil(F.col("count") / UNIT_KEYS).cast("int").alias("chunks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    units = (keyed.join(large, ["block", "value"], "left")
             .withColumn("chunks", F.coalesce("chunks", F.lit(1))).withColumn("own", own)
             .withColumn("other", F.explode(F.expr("sequence(0, chunks - 1)")))
             .select("block", "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "fingerprint"))

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit, keys in _whole_units(batches):
            a, b = trie_self_join(unit, keys, max_bits)
            yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    unit = ["block", "value", "i", "j"]
    return (units.repartition(*unit).sortWithinPartitions(*unit, F.col("fingerprint") < 0, "fingerprint")
            .mapInArrow(link, "a bigint, b bigint"))


def _whole_units(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of complete units from sorted batches: a number per unit, and its sorted keys."""
    held = np.empty((0, 5), np.int64)
    for batch in batches:
        rows = np.column_stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64)
                                for k in ("block", "value", "i", "j", "fingerprint")])
        held = np.concatenate([held, rows])
        change = np.flatnonzero((held[1:, :4] != held[:-1, :4]).any(1))
        if len(change):
            yield _numbered(held[:change[-1] + 1])
            held = held[change[-1] + 1:]
    if len(held):
        yield _numbered(held)


def _numbered(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    change = (rows[1:, :4] != rows[:-1, :4]).any(1)
    return np.concatenate([[0], np.cumsum(change)]), np.ascontiguousarray(rows[:, 4]).view(np.uint64)


def trie_self_join(unit: np.ndarray, keys: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each key to the first key of its group within its unit.

    ``keys`` are distinct and sorted within each unit.  A trie node is a range
    of keys that agree on their leading bits.  Pairs of nodes whose keys are
    all known to be connected are dropped, which keeps dense groups cheap.
    """
    n = len(keys)
    zeros = np.zeros((BITS, n + 1), np.int32)  # zeros[b, k]: keys before k without bit b
    for b in range(BITS):
        np.cumsum((keys >> np.uint64(b)) & np.uint64(1) == 0, out=zeros[b, 1:])
    starts = np.flatnonzero(np.concatenate([[True], unit[1:] != unit[:-1]])) if n else np.empty(0, np.int64)
    ends = np.append(starts[1:], n)
    label, runs = np.arange(n), np.arange(n)
    root = np.column_stack([starts, ends, starts, ends, np.zeros_like(starts)])[ends - starts > 1]
    stack = [(BITS - 1, root)]
    while stack:
        bit, pairs = stack.pop()
        if len(pairs) > NODE_PAIRS:
            stack.append((bit, pairs[NODE_PAIRS:]))
            pairs = pairs[:NODE_PAIRS]
        a0, a1, b0, b1, differ = pairs.T
        joined = (runs[a1 - 1] == runs[a0]) & (runs[b1 - 1] == runs[b0]) & (label[a0] == label[b0])
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        a, b = a0[single & ~joined], b0[single & ~joined]
        near = np.bitwise_count(keys[a] ^ keys[b]) <= max_bits
        if near.any():
            label = _merge(label, a[near], b[near])
            runs = np.concatenate([[0], np.cumsum(label[1:] != label[:-1])])
        a0, a1, b0, b1, differ = pairs[~joined & ~single].T
        if len(a0):
            am = a0 + zeros[bit, a1] - zeros[bit, a0]
            bm = b0 + zeros[bit, b1] - zeros[bit, b0]
            same = a0 == b0
            children = np.concatenate([
                np.column_stack([a0, am, b0, bm, differ]), np.column_stack([am, a1, bm, b1, differ]),
                np.column_stack([a0, am, bm, b1, differ + 1]),
                np.column_stack([am, a1, b0, bm, differ + 1])[~same]])
            a0, a1, b0, b1, differ = children.T
            alive = (a1 > a0) & (b1 > b0) & (differ <= max_bits) & ((a0 != b0) | (a1 - a0 > 1))
            if alive.any():
                stack.append((bit - 1, children[alive]))
    moved = np.flatnonzero(label != np.arange(n))
    return keys[moved], keys[label[moved]]


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of each ``a`` and ``b``; a label is its group's first key."""
    while True:
        x, y = label[a], label[b]
        if (x == y).all():
            return label
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while True:
            following = label[label]
            if (following == label).all():
                break
            label = following


# ---- query -------------------------------------------------------------------

def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, with the fingerprint as 16 hexadecimal digits."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), 3, 3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")
