"""Toxic text classification with a small convolutional network.

Words enter as sums of hashed embeddings of the word and of its first letters,
so that new forms of a known word are recognised.  Filters over one, two and
three neighbouring words keep their highest response anywhere in the text, and
a logistic layer turns those into a score.  Training runs in numpy on a bounded
sample of labelled texts; scoring covers every word of every text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.language_id import letters

BUCKET_BITS = 21
STEM_LETTERS = 4
DIMENSIONS = 12
FILTERS = 8
WIDTHS = (1, 2, 3)
SAMPLE_PER_LABEL = 3_000
"""Labelled texts of each label that training uses at most, chosen by a hash of their id."""

SHOWN_SHARE = 0.5
"""Share of a text's words that a training step sees, so that no toxic word can hide behind a stronger one."""

EPOCHS = 12
BATCH = 32
WORDS_AT_ONCE = 1 << 16

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
UNKNOWN = 2 << BUCKET_BITS
"""Feature that no word has; it stands for the gap between texts."""

SCORE_STEPS = 10_000

MIN_TEXTS = 3
"""Training texts that must hold a feature for it to get an embedding; rarer ones could only be learned by heart."""


def word_features(symbols: np.ndarray) -> np.ndarray:
    """Hashed features of each word in folded text: one for the word, one for its first letters."""
    if not len(symbols):
        return np.empty((0, 2), np.int32)
    spaces = np.flatnonzero(symbols == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(symbols))
    starts, ends = starts[ends > starts], ends[ends > starts]
    # Prefix sums of a polynomial give the hash of any run of letters by one subtraction.
    powers = np.cumprod(np.full(len(symbols), MULTIPLIER))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(symbols.astype(np.uint64) * powers)])
    shift = np.cumprod(np.full(len(symbols), INVERSE))[starts]
    out = np.empty((len(starts), 2), np.int32)
    for k, stop in enumerate((ends, np.minimum(starts + STEM_LETTERS, ends))):
        mixed = (sums[stop] - sums[starts]) * shift
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MULTIPLIER
        out[:, k] = (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) + (k << BUCKET_BITS)
    return out


@dataclass
class ToxicityModel:
    """The embedding of feature ``k`` is row ``rows[k]``; row 0 is zero and serves all unknown features."""

    rows: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float]

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """Score of each whole text, 0 to 1."""
        responses = [f.transpose(1, 0, 2).reshape(DIMENSIONS, -1) for f in self.filters]
        table = self.embeddings @ np.concatenate(responses, axis=1)
        words, sizes = [], []
        out: list[np.ndarray] = []
        for text in texts:
            words.append(word_features(letters(text)))
            sizes.append(len(words[-1]))
            if sum(sizes) >= WORDS_AT_ONCE:
                out.append(self._score(table, words, sizes))
                words, sizes = [], []
        if sizes:
            out.append(self._score(table, words, sizes))
        return np.concatenate(out) if out else np.empty(0)

    def _score(self, table: np.ndarray, words: list[np.ndarray], sizes: list[int]) -> np.ndarray:
        gap = max(WIDTHS) - 1
        pad = np.full((gap, 2), UNKNOWN, np.int32)
        rows = self.rows[np.concatenate([part for w in words for part in (w, pad)])]
        owner = np.repeat(np.arange(len(words)), np.array(sizes) + gap)
        best = np.zeros((len(words), len(WIDTHS) * FILTERS), np.float32)
        for start in range(0, len(rows) - gap, WORDS_AT_ONCE):
            part = rows[start:start + WORDS_AT_ONCE + gap]
            projected = table[part[:, 0]] + table[part[:, 1]]
            count = len(part) - gap
            docs = owner[start:start + count]
            first = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
            column = 0
            for k, width in enumerate(WIDTHS):
                response = projected[:count, column:column + FILTERS].copy()
                for offset in range(1, width):
                    at = column + offset * FILTERS
                    response += projected[offset:offset + count, at:at + FILTERS]
                column += width * FILTERS
                target = best[:, k * FILTERS:(k + 1) * FILTERS]
                target[docs[first]] = np.maximum(target[docs[first]], np.maximum.reduceat(response, first, axis=0))
        return _chance(best @ self.weights + self.bias)


def _chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -40, 40)))


def train(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit on at most ``per_label`` labelled texts of each label, then calibrate thresholds on all labelled texts.

    ``labels`` has ``doc_id`` and ``toxic``; rows without either are ignored.  ``lang`` only serves to
    calibrate a threshold per language, which never enters a score.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    hashed = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(hashed, "doc_id").limit(per_label).unionByName(
        known.where("toxic = 0").orderBy(hashed, "doc_id").limit(per_label))
    rows = (docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", "toxic").toPandas().sort_values(["doc_id", "toxic"]))
    model = fit(rows["text"].tolist(), rows["toxic"].to_numpy(np.float32))
    model.thresholds = _thresholds(labelled_scores(docs, known, model))
    return model


def labelled_scores(docs: DataFrame, labels: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``lang``, ``toxicity`` and ``toxic`` of each labelled text.

    Texts are scored where they are read, so that the join with the labels moves scores instead of texts.
    """
    return score_texts(docs, model).select("doc_id", "lang", "toxicity").join(labels, "doc_id")


def fit(texts: list[str | None], toxic: np.ndarray) -> ToxicityModel:
    """Train the network with Adagrad steps; only the words behind each filter's maximum take part in a step."""
    random = np.random.default_rng(0)
    words = [word_features(letters(t)) for t in texts]
    held_by = np.zeros(UNKNOWN + 1, np.int32)
    for own in words:
        held_by[np.unique(own)] += 1
    known = np.flatnonzero(held_by >= MIN_TEXTS)
    rows = np.zeros(UNKNOWN + 1, np.int32)
    rows[known] = np.arange(1, len(known) + 1)
    embeddings = random.normal(0, 0.1, (len(known) + 1, DIMENSIONS)).astype(np.float32)
    embeddings[0] = 0
    filters = [random.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights = random.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
    model = ToxicityModel(rows, embeddings, filters, weights, 0.0, {})
    words = [np.concatenate([rows[w], np.zeros((max(WIDTHS) - 1, 2), np.int32)]) for w in words]
    squares = [np.full_like(a, 1e-2) for a in (embeddings, weights, *filters)]
    bias_square = 1e-2
    rate = 0.1
    for _ in range(EPOCHS if len(texts) else 0):
        for batch in np.array_split(random.permutation(len(texts)), -(-len(texts) // BATCH)):
            gradients = [np.zeros_like(a) for a in (weights, *filters)]
            touched, steps, bias_gradient = [], [], 0.0
            for i in batch:
                own = words[i]
                shown = random.random(len(own)) < SHOWN_SHARE
                shown[-max(WIDTHS) + 1:] = True
                own = own[shown]
                count = len(own) - max(WIDTHS) + 1
                vectors = embeddings[own[:, 0]] + embeddings[own[:, 1]]
                pooled = np.zeros(len(weights), np.float32)
                places = []
                for k, f in enumerate(filters):
                    if count:
                        response = sum(vectors[o:o + count] @ f[o] for o in range(WIDTHS[k]))
                        at = response.argmax(0)
                        pooled[k * FILTERS:(k + 1) * FILTERS] = np.maximum(response[at, np.arange(FILTERS)], 0)
                        places.append(at)
                error = float(_chance(pooled @ weights + model.bias) - toxic[i])
                bias_gradient += error
                gradients[0] += error * pooled
                for k, at in enumerate(places):
                    back = error * weights[k * FILTERS:(k + 1) * FILTERS] * (pooled[k * FILTERS:(k + 1) * FILTERS] > 0)
                    for o in range(WIDTHS[k]):
                        gradients[1 + k][o] += vectors[at + o].T * back
                        step = filters[k][o].T * back[:, None]
                        for column in range(2):
                            touched.append(own[at + o, column])
                            steps.append(step)
            if touched:
                moved, where = np.unique(np.concatenate(touched), return_inverse=True)
                total = np.zeros((len(moved), DIMENSIONS), np.float32)
                np.add.at(total, where, np.concatenate(steps))
                total[moved == 0] = 0
                squares[0][moved] += total ** 2
                embeddings[moved] -= rate * total / np.sqrt(squares[0][moved])
            for parameter, gradient, square in zip((weights, *filters), gradients, squares[1:]):
                square += gradient ** 2
                parameter -= rate * gradient / np.sqrt(square)
            bias_square += bias_gradient ** 2
            model.bias -= rate * bias_gradient / bias_square ** 0.5
    return model


def _thresholds(scored: DataFrame) -> dict[str, float]:
    """Per language, the score that separates its labelled texts best (by F1), to one in ``SCORE_STEPS``.

    Languages without a toxic text get the threshold of all texts together.
    """
    steps = (scored.groupBy("lang", F.floor(F.col("toxicity") * SCORE_STEPS).cast("int").alias("step"))
             .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).toPandas())

    def best(own: pd.DataFrame) -> float | None:
        own = own.groupby("step")[["toxic", "n"]].sum().sort_index(ascending=False)
        if not own["toxic"].sum():
            return None
        f1 = 2 * own["toxic"].cumsum() / (own["n"].cumsum() + own["toxic"].sum())
        last = int(f1.to_numpy().argmax())
        # The middle between the last step above the threshold and the first one below it.
        below = own.index[last + 1] + 1 if last + 1 < len(own) else 0
        return float(own.index[last] + below) / 2 / SCORE_STEPS

    pooled = best(steps)
    found = {str(lang): best(own) for lang, own in steps.groupby("lang")}
    return {lang: pooled if limit is None else limit for lang, limit in found.items() if pooled is not None}


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, a double from 0 to 1; a column of that name is replaced.

    Only ``text`` is read.  Texts that are null or without a word get the score of an empty text.
    """

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts))

    return docs.withColumn("toxicity", toxicity(docs["text"]))


def language_threshold(model: ToxicityModel, lang: str = "lang", default: float = 0.5):
    """Column with the calibrated threshold of each row's language, ``default`` for languages without one."""
    known = F.create_map(*[F.lit(x) for item in model.thresholds.items() for x in item]) if model.thresholds else None
    return F.lit(default) if known is None else F.coalesce(known[F.col(lang)], F.lit(default))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs, labels.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
        (F.col("toxicity") >= language_threshold(model)).alias("over_language_threshold"))
