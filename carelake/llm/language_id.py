"""Language identification with character language models.

One interpolated Kneser-Ney model per language predicts each letter from the
three before it.  A text gets the language whose model needs the fewest bits a
letter, and is rejected when even that one needs more than real text of the
language does.

A model is a set of sorted arrays of 64-bit n-gram hashes with one column of
log-probabilities per language, so one search scores all languages at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ORDER = 4
UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 20_000
"""Different texts of each language that the models are fitted on at most, chosen by a hash; this bounds their size."""

REJECTED_SHARE = 0.001
MARGIN = 1.6
"""A language's threshold is ``MARGIN`` times the bits a letter that all but ``REJECTED_SHARE`` of its texts stay below.

Texts that mix two of the languages stay well under it, random letters far above.
"""

SHORT_TEXT_BITS = 8.0
"""Bits a letter by which a text of one letter may exceed the threshold; the allowance falls with the root of the length."""

SLAB = 1 << 19
"""Letters that are scored at once."""


@cache
def _folding() -> np.ndarray:
    """Lower-case letter of each code point below U+33480, and a space for everything else.

    No letters lie above.  Letters beyond 16 bits share the values of lower ones, but never that of a space.
    """
    folded = np.full(0x110000, 32, np.uint16)
    for point in range(0x33480):
        letter = chr(point)
        if letter.isalpha():
            value = ord(letter.lower()[0]) & 0xFFFF
            folded[point] = value if value != 32 else 33
    return folded


def letters(text: str | None) -> np.ndarray:
    """The letters of a text in lower case, with one space for whatever lies between them."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    folded = _folding()[points]
    if not len(folded):
        return folded
    keep = folded != 32
    keep[1:] |= keep[:-1]
    folded = folded[keep]
    return folded if (folded != 32).any() else folded[:0]


def _grams(symbols: np.ndarray, order: int) -> np.ndarray:
    """Each run of ``order`` symbols, 16 bits a symbol, as one number."""
    wide = symbols.astype(np.uint64)
    out = wide[:len(wide) - order + 1].copy()
    for k in range(1, order):
        out <<= np.uint64(16)
        out |= wide[k:len(wide) - order + 1 + k]
    return out


def _hash(grams: np.ndarray) -> np.ndarray:
    """A one-to-one hash that spreads n-grams evenly over 64 bits."""
    mixed = grams ^ (grams >> np.uint64(32))
    return mixed * np.uint64(0x9E3779B97F4A7C15)


class HashArray:
    """Values of n-grams, found through sorted hashes."""

    INDEX_BITS = 20

    def __init__(self, grams: np.ndarray, values: np.ndarray):
        hashes = _hash(grams)
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(0))
        self.values = np.ascontiguousarray(values[order], np.float32)
        top = (hashes[order] >> np.uint64(64 - self.INDEX_BITS)).astype(np.int64)
        self.first = np.searchsorted(top, np.arange(1 << self.INDEX_BITS)).astype(np.int32)
        self.longest = int(np.bincount(top).max()) if len(top) else 0

    def find(self, grams: np.ndarray) -> np.ndarray:
        """Position of each n-gram in ``values``, or -1."""
        wanted = _hash(grams)
        at = self.first[wanted >> np.uint64(64 - self.INDEX_BITS)]
        open_ = np.flatnonzero(self.hashes[at] != wanted)
        for _ in range(1, self.longest):  # hashes with the same leading bits stand side by side
            at[open_] = np.minimum(at[open_] + 1, len(self.values))
            open_ = open_[self.hashes[at[open_]] != wanted[open_]]
        at[open_] = -1
        at[at == len(self.values)] = -1
        return at


@dataclass
class LanguageModel:
    languages: list[str]
    probabilities: dict[int, HashArray]
    backoffs: dict[int, HashArray]
    floor: np.ndarray
    max_bits: np.ndarray = field(default_factory=lambda: np.empty(0))

    def letter_bits(self, symbols: np.ndarray) -> np.ndarray:
        """Bits that each language's model needs for each symbol after the first ``ORDER - 1``."""
        count = len(symbols) - ORDER + 1
        total = np.zeros((count, len(self.languages)), np.float32)
        open_ = np.arange(count)
        for order in range(ORDER, 0, -1):
            grams = _grams(symbols[ORDER - order:], order) if len(open_) == count else \
                self._grams_at(symbols, open_, order)
            at = self.probabilities[order].find(grams)
            found = at >= 0
            total[open_[found]] += self.probabilities[order].values[at[found]]
            open_, grams = open_[~found], grams[~found]
            if not len(open_):
                return total
            if order > 1:
                at = self.backoffs[order].find(grams >> np.uint64(16))
                total[open_[at >= 0]] += self.backoffs[order].values[at[at >= 0]]
        total[open_] += self.floor
        return total

    @staticmethod
    def _grams_at(symbols: np.ndarray, ends: np.ndarray, order: int) -> np.ndarray:
        out = np.zeros(len(ends), np.uint64)
        for k in range(ORDER - order, ORDER):
            out = (out << np.uint64(16)) | symbols[ends + k].astype(np.uint64)
        return out

    def bits(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Mean bits a letter under each language, and the number of letters, of each whole text."""
        folded = [letters(t) for t in texts]
        sizes = np.array([len(x) for x in folded], np.int64)
        sums = np.zeros((len(folded), len(self.languages)))
        pad = np.full(ORDER - 1, 32, np.uint16)
        start = 0
        while start < len(folded):
            end = start + 1
            while end < len(folded) and sizes[start:end + 1].sum() <= SLAB:
                end += 1
            joined = np.concatenate([part for x in folded[start:end] for part in (pad, x)])
            owner = np.repeat(np.arange(start, end), sizes[start:end] + ORDER - 1)
            own = np.concatenate([np.arange(n + ORDER - 1) for n in sizes[start:end]]) >= ORDER - 1
            for k in range(0, len(joined) - ORDER + 1, SLAB):
                part = joined[k:k + SLAB + ORDER - 1]
                ends = slice(k + ORDER - 1, k + len(part))
                bits = self.letter_bits(part)[own[ends]]
                docs = owner[ends][own[ends]]
                if len(docs):
                    first = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
                    sums[docs[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.float64)
            start = end
        return sums / np.maximum(sizes, 1)[:, None], sizes


def train(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit the models on up to ``per_language`` different texts of each language, with all their n-grams.

    Thresholds come from all rows of ``docs`` with a language and a letter.  They follow from the bits a letter that each language's own texts need, see ``MARGIN``.
    """
    known = docs.where("lang is not null and text is not null").select("text", "lang")
    keyed = known.withColumn("key", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    chosen = keyed.select("lang", "key").distinct().withColumn("place", place).where(F.col("place") <= per_language).drop("place")
    counts = _gram_counts(keyed.join(F.broadcast(chosen), ["lang", "key"]).dropDuplicates(["lang", "key"]).select("text", "lang"))
    model = _kneser_ney(counts)
    if model.languages:
        limits = {r["lang"]: r["bits"] for r in _own_bits(known, model).groupBy("lang").agg(
            F.percentile_approx("bits", 1 - REJECTED_SHARE, 10_000).alias("bits")).collect()}
        model.max_bits = np.array([MARGIN * limits[x] for x in model.languages])
    return model


def _gram_counts(known: DataFrame) -> pd.DataFrame:
    """Occurrences of each run of ``ORDER`` symbols by language, summed within tasks and then by Spark."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        pad = np.full(ORDER - 1, 32, np.uint16)
        for batch in batches:
            texts: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                if len(found := letters(text.as_py())):
                    texts.setdefault(lang, []).extend((pad, found))
            for lang, parts in texts.items():
                grams, n = np.unique(_grams(np.concatenate(parts), ORDER), return_counts=True)
                held[lang] = _summed(*held[lang], grams, n) if lang in held else (grams, n)
        for lang, (grams, n) in held.items():
            yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)),
                                   pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

    return known.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")).toPandas()


def _summed(grams: np.ndarray, n: np.ndarray, more: np.ndarray, m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    merged, at = np.unique(np.concatenate([grams, more]), return_inverse=True)
    return merged, np.bincount(at, np.concatenate([n, m])).astype(np.int64)


def _own_bits(known: DataFrame, model: LanguageModel) -> DataFrame:
    """Bits a letter of each text under the model of its own language."""
    column = {x: i for i, x in enumerate(model.languages)}

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            bits, sizes = model.bits(batch.column("text").to_pylist())
            own = bits[np.arange(len(langs)), [column.get(x, 0) for x in langs]] if langs else np.empty(0)
            keep = pa.array(sizes > 0)
            yield pa.record_batch([batch.column("lang"), pa.array(own)], ["lang", "bits"]).filter(keep)

    return known.mapInArrow(measure, "lang string, bits double")


def _kneser_ney(counts: pd.DataFrame) -> LanguageModel:
    """Interpolated Kneser-Ney estimates of all orders, as bits, for all languages at once."""
    languages = sorted(counts["lang"].unique())
    by_order: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {k: [] for k in range(1, ORDER + 1)}
    for lang in languages:
        own = counts[counts["lang"] == lang]
        grams, n = own["gram"].to_numpy().view(np.uint64), own["n"].to_numpy(np.float64)
        order = np.argsort(grams)
        grams, n = grams[order], n[order]
        for k in range(ORDER, 0, -1):
            by_order[k].append((grams, n))
            if k > 1:  # lower orders count the different symbols that come before
                grams, n = np.unique(grams & np.uint64((1 << 16 * (k - 1)) - 1), return_counts=True)
    alphabet = np.array([len(g) + 1.0 for g, _ in by_order[1]])
    lower: tuple[np.ndarray, np.ndarray] | None = None
    probabilities, backoffs, floor = {}, {}, np.empty(0)
    for k in range(1, ORDER + 1):
        grams = np.unique(np.concatenate([g for g, _ in by_order[k]])) if languages else np.empty(0, np.uint64)
        contexts = np.unique(grams >> np.uint64(16)) if k > 1 else np.zeros(1, np.uint64)
        inner = np.searchsorted(contexts, grams >> np.uint64(16)) if k > 1 else np.zeros(len(grams), np.int64)
        chance, weight = np.zeros((len(grams), len(languages))), np.ones((len(contexts), len(languages)))
        for j, (own, n) in enumerate(by_order[k]):
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            at = np.searchsorted(grams, own)
            total = np.bincount(inner[at], n, len(contexts))
            kinds = np.bincount(inner[at], minlength=len(contexts))
            seen = total > 0
            chance[at, j] = (n - discount) / total[inner[at]]
            weight[seen, j] = discount * kinds[seen] / total[seen]
        if k == 1:
            base = np.broadcast_to(1 / alphabet, chance.shape)
            floor = -np.log2(weight[0] / alphabet) if languages else floor
        else:
            base = lower[1][np.searchsorted(lower[0], grams & np.uint64((1 << 16 * (k - 1)) - 1))]
            backoffs[k] = HashArray(contexts, -np.log2(weight))
        chance += weight[inner] * base
        lower = grams, chance
        probabilities[k] = HashArray(grams, -np.log2(chance))
    return LanguageModel(languages, probabilities, backoffs, floor)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with a struct column ``language``: ``lang``, ``score``, ``bits`` and ``accepted``.

    Only ``text`` is read; a column named ``language`` is replaced.  ``lang`` is one of the
    model's languages, the first in order on a tie, and ``und`` for texts that are null or have
    no letter, or when the model has no language; these have score 0 and are not accepted.
    ``score`` is the chance of the language against the others, from the bits of a letter.
    """

    @F.pandas_udf("lang string, score double, bits double, accepted boolean")
    def language(texts: pd.Series) -> pd.DataFrame:
        if not model.languages:
            return pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0, "bits": None, "accepted": False})
        bits, sizes = model.bits(texts)
        best, some = bits.argmin(1), sizes > 0
        least = bits[np.arange(len(bits)), best]
        certainty = np.minimum(sizes, 100)[:, None]
        score = 1 / np.exp2(np.maximum((least[:, None] - bits) * certainty, -1000)).sum(1)
        return pd.DataFrame({
            "lang": np.where(some, np.array(model.languages, object)[best], UNDETERMINED),
            "score": np.where(some, score, 0.0), "bits": np.where(some, least, np.nan),
            "accepted": some & (least <= model.max_bits[best] + SHORT_TEXT_BITS / np.sqrt(np.maximum(sizes, 1)))})

    return docs.withColumn("language", language(docs["text"]))


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that resemble none of the languages named in ``lang``.

    Texts without a letter go too.  Without any labelled text nothing can be told, and all rows stay.
    """
    model = train(docs)
    if not model.languages:
        return docs
    judged = identify(docs.select(F.struct("*").alias("row"), "text"), model)
    return judged.where("language.accepted").select("row.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"), F.col("language.bits").alias("bits"),
        F.col("language.accepted").alias("accepted"))
