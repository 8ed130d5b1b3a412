"""Training examples from preferred and rejected versions of a conversation.

The turns that both versions share at the start become one prompt.  What follows
in each version becomes a completion, in which only the assistant's words are
trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|{role}|>\n", "\n<|end|>\n"
TRAINED_ROLE = "assistant"


def preference_examples(turns: DataFrame) -> DataFrame:
    """One row per ``pair_id``: ``prompt``, ``chosen``, ``rejected``, their trained spans and ``shared_turns``.

    ``turns`` has ``pair_id``, ``version`` (``chosen`` or ``rejected``), ``turn``, ``role`` and ``text``; further columns are
    ignored.  Turns are ordered by number, then role and text; a row that occurs repeatedly counts once.
    ``chosen_trained`` and ``rejected_trained`` are arrays of ``(start, end)`` in characters of the
    completion; everything outside them is masked.  A null role or text counts as empty.  Where both versions are
    equal, the last turn stays out of the prompt, so that completions are never empty; a pair
    without one of the versions has no preference and gives no row.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    side = lambda name: F.array_sort(F.collect_set(F.when(F.col("version") == name, turn))).alias(name)
    pairs = turns.groupBy("pair_id").agg(side("chosen"), side("rejected")).where(
        (F.size("chosen") > 0) & (F.size("rejected") > 0))
    same = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce(
        (a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    differ = F.array_position(same, F.lit(False)).cast("int")
    equal = F.greatest(F.size("chosen") - 1, F.lit(0))
    split = pairs.select("*", F.when(differ > 0, differ - 1).otherwise(equal).alias("shared_turns"))
    # A version that is the beginning of the other would leave nothing to complete.
    split = split.withColumn("shared_turns", F.least("shared_turns", F.size("chosen") - 1, F.size("rejected") - 1))
    rest = lambda name: F.slice(name, F.col("shared_turns") + 1, F.size(name))
    return split.select(
        "pair_id", _render(F.slice("chosen", 1, F.col("shared_turns"))).alias("prompt"),
        _render(rest("chosen")).alias("chosen"), _trained(rest("chosen")).alias("chosen_trained"),
        _render(rest("rejected")).alias("rejected"), _trained(rest("rejected")).alias("rejected_trained"),
        "shared_turns")


def _opening(turn: Column) -> Column:
    before, after = OPEN.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), t["text"], F.lit(CLOSE))), "")


def _trained(turns: Column) -> Column:
    """Places of the assistant's words in the rendered turns, with the mark that ends each turn."""
    spans = "array<struct<start:int,end:int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        begin = done["at"] + F.length(_opening(turn))
        end = begin + F.length(turn["text"]) + len(CLOSE)
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == TRAINED_ROLE, F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda done: done["spans"])
