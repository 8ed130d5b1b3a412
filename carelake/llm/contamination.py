"""Benchmark questions that leaked into documents, also with changed numbers or names.

Numbers, units after them and capitalised words, which may be names, become typed placeholders.
Windows of five of the resulting words are joined by hash between documents and
benchmark items; those with fewer than two real words would match anywhere and are no
evidence.  Where enough of an item's windows turn up, the values behind the
placeholders are compared: in a question with new parameters, each old value has
been replaced by one new value throughout, and no two by the same.  Windows of the words themselves in
lower case are joined as well, so that a copy is also found when its capitals changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import stored

WINDOW = 5
MIN_SIMILARITY = 0.8
"""Share of an item's windows that a document must hold, and share of its placeholders that must be consistent."""

LITERAL_WORDS = 2
"""Words other than placeholders that a window must have."""

BROADCAST_WINDOWS = 1_000_000
"""Benchmark windows that are sent to every executor at most; more are joined by a shuffle."""

UNITS = ("mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec min h hr hrs ms kb mb gb tb hz khz mhz ghz w kw "
         "v a j kj cal kcal usd eur gbp percent dollars euros pounds cents seconds minutes hours days weeks months "
         "years meters metres kilometers kilometres miles feet inches grams kilograms liters litres degrees").split()

NUMBER, UNIT, NAME = "slotnumber", "slotunit", "slotname"
TOKEN = r"\p{N}+(?:[.,]\p{N}+)*|\p{L}+"


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))


def _template(tokens: Column) -> Column:
    """The tokens in lower case, with placeholders for numbers, units right after them and words that may be names."""
    number = lambda token: F.regexp_like(token, F.lit(r"^\p{N}"))
    unit = lambda token, i: F.lower(token).isin(UNITS) & (i > 0) & number(F.get(tokens, i - 1))
    return F.transform(tokens, lambda token, i: F.when(number(token), NUMBER).when(unit(token, i), UNIT)
                       .when(F.regexp_like(token, F.lit(r"^\p{Lu}\p{Ll}+$")), NAME).otherwise(F.lower(token)))


def _split(rows: DataFrame, key: str) -> DataFrame:
    """``key``, ``tokens`` and ``words``, their template.  Each is worked out once: a generator keeps them from being merged."""
    tokens = rows.select(key, F.explode(F.array(_tokens(F.col("text")))).alias("tokens"))
    return tokens.select(key, "tokens", F.explode(F.array(_template(F.col("tokens")))).alias("words"))


def _windows(split: DataFrame, key: str, *keep: str) -> DataFrame:
    """``(key, literal, at, hash)`` of every window, once with placeholders (``literal`` 0) and once as it stands in lower case (1).

    A text with fewer words than a window has none.
    """
    hashes = split.select(key, *keep, F.posexplode(F.array(
        F.transform("words", lambda w: F.xxhash64(F.lit(0), w)),
        F.transform("tokens", lambda w: F.xxhash64(F.lit(1), F.lower(w))))).alias("literal", "own"))
    windows = F.transform(F.slice("own", 1, F.greatest(F.size("own") - (WINDOW - 1), F.lit(0))), lambda first, i: F.xxhash64(
        first, *[F.get("own", i + k) for k in range(1, WINDOW)]))
    return hashes.select(key, *keep, "literal", F.posexplode(windows).alias("at", "hash"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; only these are read.
    The result has ``doc_id``, ``item_id``, ``similarity`` (share of the item's different windows that the document
    holds, with placeholders or literally, whichever is higher), ``slots`` (the item's different values behind placeholders),
    ``consistent`` (those replaced by one value that replaces no other) and ``changed`` (those replaced by another value).
    One changed, added or missing word may break all windows around it, in an item of any length.
    Null texts and items with fewer than five words match nothing.  Rows that repeat a ``doc_id`` or ``item_id`` count as one text each.
    """
    items = _split(benchmark, "item_id")
    real = F.size(F.filter(F.slice("words", F.col("at") + 1, WINDOW), lambda w: ~w.isin(NUMBER, UNIT, NAME)))
    asked = stored(_windows(items, "item_id", "words").where((F.col("literal") == 1) | (real >= LITERAL_WORDS))
                   .select("item_id", "literal", F.col("at").alias("item_at"), "hash"))
    sizes = asked.groupBy("item_id", "literal").agg(F.countDistinct("hash").alias("windows"))
    small = asked.count() <= BROADCAST_WINDOWS
    texts = _split(docs, "doc_id")
    found = stored(_windows(texts, "doc_id").drop("literal").join(F.broadcast(asked) if small else asked, "hash")
                   .select("doc_id", "item_id", "hash", "literal", "item_at", (F.col("at") - F.col("item_at")).alias("shift")))
    one_edit = (F.col("held") >= F.col("windows") - WINDOW) & (2 * F.col("held") >= F.col("windows"))
    similar = stored(found.groupBy("doc_id", "item_id", "literal").agg(F.countDistinct("hash").alias("held"))
                     .join(sizes, ["item_id", "literal"])
                     .where((F.col("held") >= MIN_SIMILARITY * F.col("windows")) | one_edit)
                     .groupBy("doc_id", "item_id").agg(F.max(F.col("held") / F.col("windows")).alias("similarity"),
                                                       F.max("literal").alias("copied")))
    values = _slot_values(texts, items, asked, found, similar)
    return (similar.join(values, [similar["doc_id"].eqNullSafe(values["slot_doc"]),
                                  similar["item_id"].eqNullSafe(values["slot_item"])], "left")
            .select("doc_id", "item_id", "similarity", "copied", *[F.coalesce(c, F.lit(0)).alias(c)
                                                         for c in ("slots", "consistent", "changed")])
            .where((F.col("copied") == 1) | (F.col("consistent") >= MIN_SIMILARITY * F.col("slots"))).drop("copied"))


def _slots(split: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """Place, kind and value of every placeholder of the given texts."""
    slots = F.filter(F.transform("words", lambda kind, i: F.struct(
        i.alias(at), kind.alias("kind"), F.lower(F.get("tokens", i)).alias(value))),
        lambda s: s["kind"].isin(NUMBER, UNIT, NAME))
    return split.select(key, F.explode(slots).alias("slot")).select(key, "slot.*")


def _slot_values(texts: DataFrame, items: DataFrame, asked: DataFrame, found: DataFrame, similar: DataFrame) -> DataFrame:
    """Per leak, how many values the item has behind placeholders and how the document replaced them.

    The document is judged as a whole, which allows for words added inside the question, and for each place on its own,
    as it may hold the question several times with different values.  The best result counts.
    """
    inside = F.col("item_slot").between(F.col("item_at"), F.col("item_at") + WINDOW - 1)
    old = stored(asked.where("literal = 0").select("item_id", "item_at").distinct()
                 .join(_slots(items, "item_id", "item_slot", "old"), "item_id").where(inside))
    totals = old.groupBy(F.col("item_id").alias("of_item")).agg(F.countDistinct("kind", "old").alias("slots"))
    new = _slots(texts.join(similar.select("doc_id").distinct(), "doc_id", "left_semi"), "doc_id", "doc_slot", "new")
    pairs = (found.where("literal = 0").join(similar.select("doc_id", "item_id"), ["doc_id", "item_id"], "left_semi")
             .join(old, ["item_id", "item_at"])
             .select("doc_id", "item_id", "shift", "kind", "old", (F.col("item_slot") + F.col("shift")).alias("doc_slot")).distinct()
             .join(new, ["doc_id", "doc_slot", "kind"])
             .select("doc_id", "item_id", F.explode(F.array("shift", F.lit(None))).alias("place"), "kind", "old", "new").distinct())
    leak = ["doc_id", "item_id", "place"]
    replaced = pairs.groupBy(*leak, "kind", "old").agg(F.count("*").alias("values"), F.max("new").alias("new"),
                                                       F.max(F.col("new") != F.col("old")).alias("other"))
    judged = replaced.groupBy(*leak, "kind", "new").agg(
        F.when((F.count("*") == 1) & (F.max("values") == 1), 1).otherwise(0).alias("consistent"), F.count_if("other").alias("changed"))
    best = judged.groupBy(*leak).agg(F.sum("consistent").alias("consistent"), F.sum("changed").alias("changed"))
    return (best.groupBy(F.col("doc_id").alias("slot_doc"), F.col("item_id").alias("slot_item"))
            .agg(F.max(F.struct("consistent", "changed")).alias("best"))
            .join(totals, F.col("slot_item") == F.col("of_item"))
            .select("slot_doc", "slot_item", "slots", "best.*"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without a ``doc_id`` stay."""
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leak_id")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["leak_id"], "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                      spark.read.parquet(f"{folder}/benchmark.parquet"))
