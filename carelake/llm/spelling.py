"""Spelling variants: words that one edit turns into a much more frequent word.

Every edit of every word is generated, and almost all of them are no words.  A
blocked Bloom filter of the vocabulary for each word length, small enough to
broadcast, sorts those out inside the tasks.  Only edits that pass are shuffled to
the vocabulary itself, and that join removes the filter's mistakes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.bloom import BloomFilter, cells_for, mixed, places, united
from carelake.session import stored

MIN_LETTERS = 6
MIN_COUNT = 5
FORM_RATIO = 5
"""A word is a variant of a near word that occurs at least this many times as often."""

LETTERS = r"[A-Za-zÀ-ÿ]"
FILTER_WORDS = 1 << 24
"""Words whose filters are broadcast together (about 32 MB); a larger vocabulary is probed in several passes."""

TASK_WORDS = 8_192
EDITS_AT_ONCE = 1 << 20

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def word_occurrences(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``doc_id`` and ``word`` for each maximal run of at least ``min_letters`` letters, A to Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_letters},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(runs).alias("word")).select(
        "doc_id", F.translate("word", upper, upper.lower()).alias("word"))


def vocabulary(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences, for words with enough letters and occurrences."""
    return (words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def spelling_variants(words: DataFrame) -> DataFrame:
    """Each word of a vocabulary with the form it is a variant of.

    ``words`` has ``word``, each once and never null, and ``n``.  Two words are near if one inserted, deleted
    or replaced character turns one into the other.  ``form`` is the near word with the largest ``n``, ties by code
    points, if that is at least ``FORM_RATIO`` times the word's own, else null; ``form_n`` is its ``n``.
    ``root`` follows forms to the last one and is the word itself where there is none.  ``n_near`` counts near words.
    """
    words = stored(words.select("word", F.col("n").cast("bigint")))
    near = near_words(words)
    both = near.select("word", "n", "other", "other_n").unionByName(near.select(
        F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    best = both.groupBy(F.col("word").alias("near_to"), "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"))
    best = stored(best.select("near_to", "n_near", F.when(-F.col("best.rank") >= FORM_RATIO * F.col("n"), F.struct(
        F.col("best.other").alias("form"), (-F.col("best.rank")).alias("form_n"))).alias("found")))
    roots = _last_forms(best.where("found is not null").select(F.col("near_to").alias("variant"), "found.form"))
    return (words.join(best, F.col("word") == F.col("near_to"), "left")
            .join(roots, F.col("word") == F.col("variant"), "left")
            .select("word", "found.form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), "found.form_n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``variant`` and ``root``; each round doubles the steps taken, and counts grow with every step, so few are needed."""
    reached = stored(forms.select("variant", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("variant").alias("via"), F.col("root").alias("next"))
        ahead = stored(reached.join(onward, F.col("root") == F.col("via"), "left")
                       .select("variant", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reached = ahead.drop("moved")
        if ahead.where("moved").isEmpty():
            return reached


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``other`` and ``other_n`` of each pair of words one edit apart, each pair once.

    The edits tried are deletions and replacements by a later character; the rest are the same pairs
    seen from the other side.
    """
    total = words.count()
    passes = max(1, -(-total // FILTER_WORDS))
    rows = words.repartition(max(1, -(-total // TASK_WORDS)), "word")
    letters = sorted(r[0] for r in words.select(F.explode(F.array_distinct(
        F.regexp_extract_all("word", F.lit("(?s)."), F.lit(0))))).distinct().collect())
    alphabet = np.array([ord(x) for x in letters], np.uint64)
    sizes = {r["length"]: r["count"] for r in words.groupBy(F.char_length("word").alias("length")).count().collect()}
    cells = {length: cells_for(-(-count // passes)) for length, count in sizes.items()}
    passed = None
    for turn in range(passes):
        filters = _filters(rows, cells, passes, turn)
        found = rows.mapInArrow(_prober(filters, alphabet, passes, turn), "word string, n bigint, edit string")
        passed = found if passed is None else passed.unionByName(found)
    known = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    return passed.join(known, F.col("edit") == F.col("other")).select("word", "n", "other", "other_n")


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and code points of the words of each length, in parts of bounded size."""
    sizes = np.array([len(w) for w in words], np.int64)
    for size in np.unique(sizes).tolist():
        same = np.flatnonzero(sizes == size)
        for part in np.array_split(same, -(-len(same) * size // EDITS_AT_ONCE) or 1):
            if len(part):
                joined = "".join([words[i] for i in part.tolist()]).encode("utf-32-le")
                yield part, np.frombuffer(joined, np.uint32).reshape(len(part), size).astype(np.uint64)


def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.full(size, BASE))


def _filters(rows: DataFrame, cells: dict[int, int], passes: int, turn: int) -> dict[int, BloomFilter]:
    """One filter for each word length, over the words that belong to this pass."""

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes in _by_length(batch.column("word").to_pylist()):
                size = codes.shape[1]
                hashes = mixed((codes * _powers(size)).sum(1))
                cell, bits = places(hashes[hashes % np.uint64(passes) == turn], cells[size])
                yield pa.record_batch([pa.array(np.full(len(cell), size)), pa.array(cell.astype(np.int64)),
                                       pa.array(bits.view(np.int64))], ["length", "cell", "bits"])

    held = united(rows.select("word").mapInArrow(place, "length bigint, cell bigint, bits bigint"), "length").toArrow()
    length, cell, bits = (held.column(c).to_numpy() for c in ("length", "cell", "bits"))
    out = {}
    for size in np.unique(length).tolist():
        own = length == size
        out[size] = BloomFilter.empty(cells[size]).with_cells(cell[own], bits[own].view(np.uint64))
    return out


def _prober(filters: dict[int, BloomFilter], alphabet: np.ndarray, passes: int, turn: int):
    """Edits of each word that pass the filter of their length."""

    def passing(hashes: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
        hashes = mixed(hashes)
        held = filters[size].has(hashes)
        return np.nonzero(held & (hashes % np.uint64(passes) == turn) if passes > 1 else held)

    def edits(codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Row, place and new character (-1: deleted) of each edit that passes."""
        size = codes.shape[1]
        terms = codes * _powers(size)
        total = terms.sum(1)
        if size - 1 in filters:
            before = np.cumsum(terms, axis=1)
            shorter = before - terms + (total[:, None] - before) * INVERSE
            row, place = passing(shorter, size - 1)
            # Within a run of equal characters every deletion gives the same word; the first one counts.
            first = (place == 0) | (codes[row, place] != codes[row, place - 1])
            yield from zip(row[first].tolist(), place[first].tolist(), [-1] * int(first.sum()))
        if size in filters:
            step = max(1, EDITS_AT_ONCE // (len(codes) * len(alphabet)))
            powers = _powers(size)
            for start in range(0, size, step):
                old = codes[:, start:start + step, None]
                row, place, letter = passing(
                    total[:, None, None] + (alphabet - old) * powers[start:start + step, None], size)
                later = alphabet[letter] > codes[row, place + start]
                yield from zip(row[later].tolist(), (place[later] + start).tolist(), alphabet[letter[later]].tolist())

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            for part, codes in _by_length(words):
                for start in range(0, len(part), 512):
                    found = list(edits(codes[start:start + 512]))
                    at = [int(part[start + row]) for row, _, _ in found]
                    changed = [words[i][:place] + ("" if new < 0 else chr(new)) + words[i][place + 1:]
                               for i, (_, place, new) in zip(at, found)]
                    yield pa.record_batch([pa.array([words[i] for i in at], pa.string()), pa.array(counts[at]),
                                           pa.array(changed, pa.string())], ["word", "n", "edit"])

    return probe
