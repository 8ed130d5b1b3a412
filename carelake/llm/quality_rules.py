"""Text quality rules learned as a decision list.

Statistics of labelled texts are covered rule by rule: a rule grows as a
conjunction of thresholds on one part of the sample, is pruned on the other, and
takes the texts it covers out before the next one starts.  The list is applied as
one ordered Spark conditional expression, so scoring needs no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE = r"\x20\x09-\x0D"
SAMPLE = 20_000
"""Labelled texts that learning uses at most, chosen by a hash of their id."""

MIN_PRECISION = 0.95
"""Share of low-quality texts among those a rule covers, below which the list ends."""

MIN_COVERED = 5
MAX_CONDITIONS = 4
CUTS = 64

FEATURES = {
    "n_words": "n_words",
    "mean_word_length": "word_chars / n_words",
    "symbol_share": "n_symbols / word_chars",
    "mark_share": "n_marks / word_chars",
    "upper_share": "n_upper / word_chars",
    "dup_line_share": "n_dup_lines / n_lines",
    "repeat_share": "n_repeat_words / n_words",
}
"""Statistics that rules may test, as SQL over the columns of :func:`text_statistics`; null without a word."""

Condition = tuple[str, str, float]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and counts of each whole text: words, characters, symbols, repeated lines and word windows.

    Words are runs of anything but ASCII white space.  ``n_repeat_words`` counts the words that lie in a window
    of three words found at least twice in the text.  A null text counts as empty: all counts are 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.regexp_like(line, F.lit(f"[^{WHITE}]")))
    split = docs.select("doc_id", F.col("text").alias("text")).select(
        "doc_id", text.alias("text"), F.regexp_extract_all(text, F.lit(f"[^{WHITE}]+"), F.lit(0)).alias("words"),
        lines.alias("lines"))
    window = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), lambda word, i: F.xxhash64(
        word, F.get("words", i + 1), F.get("words", i + 2)))
    hashed = split.select("*", window.alias("windows"))
    # Sorted with their places, equal windows stand side by side; texts without any skip the sort.
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.select("*", F.when(some, placed).alias("placed"))
    same = lambda w, k: F.coalesce(F.get("placed", k)["hash"] == w["hash"], F.lit(False))
    repeated = ordered.select("*", F.sort_array(F.transform(
        F.filter("placed", lambda w, k: same(w, k + 1) | ((k > 0) & same(w, F.greatest(k - 1, F.lit(0))))),
        lambda w: w["at"])).alias("repeated"))
    covered = F.aggregate(
        "repeated", F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda done, at: F.struct(at.alias("last"), (done["n"] + F.least(F.lit(3), at - done["last"])).alias("n")),
        lambda done: done["n"])
    count = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("bigint")
    return repeated.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"), count(r"[!?.,;:]").alias("n_marks"),
        count(r"\p{Lu}").alias("n_upper"), F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def _feature(name: str) -> Column:
    return F.when(F.col("n_words") > 0, F.expr(FEATURES[name]).cast("double"))


def learn_rules(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[list[Condition]]:
    """Rules for low quality from the texts that ``labels`` (``doc_id``, ``quality`` 0 or 1) covers."""
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))
    known = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    rows = (text_statistics(known).where("n_words > 0").join(F.broadcast(chosen), "doc_id")
            .select("quality", "doc_id", *[_feature(f).alias(f) for f in FEATURES]).collect())
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["n_words"]))
    values = np.array([[r[f] for f in FEATURES] for r in rows], float).reshape(-1, len(FEATURES))
    return cover(values, np.array([r["quality"] == 0 for r in rows], bool), list(FEATURES))


def cover(values: np.ndarray, low: np.ndarray, names: Sequence[str]) -> list[list[Condition]]:
    """Sequential covering: rules in the order in which they were found, each a conjunction of thresholds."""
    rules: list[list[Condition]] = []
    left = np.ones(len(low), bool)
    grows = np.arange(len(low)) % 3 != 0
    while (low & left).sum() >= MIN_COVERED:
        rule = _prune(_grow(values, low, left & grows, names), values, low, left & ~grows, names)
        hit = _covers(rule, values, names) & left
        if not rule or hit.sum() < MIN_COVERED or low[hit].mean() < MIN_PRECISION:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def _covers(rule: list[Condition], values: np.ndarray, names: Sequence[str]) -> np.ndarray:
    hit = np.ones(len(values), bool)
    for name, sign, cut in rule:
        column = values[:, names.index(name)]
        hit &= column <= cut if sign == "<=" else column > cut
    return hit


def _grow(values: np.ndarray, low: np.ndarray, rows: np.ndarray, names: Sequence[str]) -> list[Condition]:
    """Add the threshold with the highest information gain until only low-quality texts are covered."""
    rule: list[Condition] = []
    hit = rows.copy()
    while len(rule) < MAX_CONDITIONS and (hit & low).any() and (hit & ~low).any():
        before, best = np.log2((hit & low).sum() / hit.sum()), (0.0, None)
        for name in names:
            column = values[hit, names.index(name)]
            levels = np.unique(np.quantile(column, np.linspace(0, 1, CUTS)))
            for cut in (levels[1:] + levels[:-1]) / 2:
                for sign, inside in (("<=", column <= cut), (">", column > cut)):
                    good = (inside & low[hit]).sum()
                    if good and (gain := good * (np.log2(good / inside.sum()) - before)) > best[0]:
                        best = gain, (name, sign, float(cut))
        if best[1] is None:
            break
        rule = [c for c in rule if c[:2] != best[1][:2]] + [best[1]]  # a tighter threshold replaces its like
        hit &= _covers([best[1]], values, names)
    return rule


def _prune(rule: list[Condition], values: np.ndarray, low: np.ndarray, rows: np.ndarray,
           names: Sequence[str]) -> list[Condition]:
    """The shortest beginning of the rule that does best on texts it was not grown on."""

    def worth(conditions: list[Condition]) -> float:
        hit = _covers(conditions, values, names) & rows
        return (2 * (hit & low).sum() - hit.sum()) / max(hit.sum(), 1)

    return max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=[])


def verdict(rules: list[list[Condition]]) -> Column:
    """Number of the first rule, from 1, that a row of :func:`text_statistics` meets; null if none does."""
    out = F.when(F.lit(False), F.lit(0))
    for number, rule in enumerate(rules, 1):
        met = F.lit(True)
        for name, sign, cut in rule:
            met &= _feature(name) <= cut if sign == "<=" else _feature(name) > cut
        out = out.when(met, F.lit(number))
    return out


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, whether it fails the fixed limits, and whether the learned rules keep it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    rules = learn_rules(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return text_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & verdict(rules).isNull()).alias("kept"), verdict(rules).alias("rule"))
