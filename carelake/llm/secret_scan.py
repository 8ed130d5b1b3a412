"""Secrets in texts: known formats, and strings too random to be language.

Credentials of known formats are found by patterns.  Any other long string
with a letter is walked with a window whose Shannon entropy is kept up to date
from character counts; it is reported when some window reaches the limit of
its character class, unless an allow-list entry explains it.  Strings without
a letter are not judged: random digits look like any long number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
"""Kinds of findings, in the order in which findings at the same place are listed."""

ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}"

WINDOW = 20
CLASS_LIMITS = (
    (r"^[0-9a-f]*$|^[0-9A-F]*$", 2.9),
    (r"^[a-z+/_=-]*$|^[A-Z+/_=-]*$", 3.2),
    (r"^[0-9A-Z+/_=-]*$", 3.3),
    (r"^[0-9a-z+/_=-]*$", 3.4),
    (r"", 3.6),
)
"""Bits a character that a window must reach, by the first class that the whole string matches.

About 99 of 100 random strings of a window's length reach the limit of their class.
"""

WORDS = (
    r"^(?!.*(?i:q[^u]|j[b-df-hj-np-tv-xz]|[b-dfghjkmpqstvwz]x))"  # pairs of letters that words do not have
    r"(?:[+/_=-]|[0-9]++|[A-Z]{3,}+[a-z]*+|[A-Z][a-z]++|[a-z]{3,}+"
    r"|(?<![A-Za-z0-9])[A-Za-z]{1,2}+|[A-Za-z]{1,2}+(?![A-Za-z0-9]))*+$")
"""Long words, paths and names: their letters stand in runs, where random strings change between kinds all the time."""

ALLOWED = (
    r"(?i:example|sample|placeholder|dummy)"
    r"|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"  # universally unique identifiers
    r"|0123456789|abcdefghij"
    r"|" + WORDS
)
"""Strings that match are no secrets, however random they look."""

MASK = "[secret]"


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``(start, rank, end, kind)`` sorted by place, then kind.

    ``start`` and ``end`` count code points of ``text``, ``end`` exclusive; ``rank`` is the place of ``kind`` in
    ``KINDS``.  Null and empty texts have no findings.  A column named ``secrets`` is replaced; rows
    are neither merged nor dropped.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    known = F.concat(
        _spans(text, ASSIGN, "assign", lambda found: F.length(found) >= 6, group=2),
        _spans(text, ACCESS, "access"), _spans(text, HEX, "hex"))
    strange = _spans(text, CANDIDATE, "entropy", _is_random)
    both = docs.withColumn("secrets", F.struct(known.alias("known"), strange.alias("strange")))
    covered = lambda s: F.exists(F.col("secrets.known"), lambda k: (k["start"] <= s["start"]) & (k["end"] >= s["end"]))
    return both.withColumn("secrets", F.sort_array(F.concat(
        F.col("secrets.known"), F.filter(F.col("secrets.strange"), lambda s: ~covered(s)))))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``MASK``; overlapping findings are replaced as one."""
    found = find_secrets(docs.select(F.struct("*").alias("row"), "text"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"])
        return F.when(s["end"] <= done["at"], done).when(
            s["start"] < done["at"], F.struct(s["end"].alias("at"), done["out"].alias("out"))).otherwise(
            F.struct(s["end"].alias("at"), F.concat(done["out"], gap, F.lit(MASK)).alias("out")))

    masked = F.aggregate("secrets", start, step, lambda done: F.concat(
        done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    new = F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))
    return found.select(*[new.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def _spans(text: Column, pattern: str, kind: str, keep=None, group: int = 0) -> Column:
    """Places of the leftmost non-overlapping matches whose ``group`` passes ``keep``.

    The lengths of the matches and of the pieces between them add up to the places.
    """
    rule = F.lit(pattern)
    span = "struct<start:int,rank:int,end:int,kind:string>"
    none = F.array().cast(f"array<{span}>")
    whole = F.regexp_extract_all(text, rule, F.lit(0))
    good = F.transform(F.regexp_extract_all(text, rule, F.lit(group)), keep) if keep else \
        F.transform(whole, lambda _: F.lit(True))
    sizes = F.zip_with(F.split(text, pattern, -1), F.arrays_zip(whole.alias("whole"), good.alias("good")),
                       lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m["whole"]).alias("size"),
                                               m["good"].alias("good")))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + F.coalesce(x["size"], F.lit(0))
        one = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
                       F.lit(kind).alias("kind")).cast(span)
        return F.struct(end.alias("at"), F.when(x["good"], F.concat(done["spans"], F.array(one)))
                        .otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.regexp_like(text, rule), F.aggregate(sizes, start, step, lambda done: done["spans"])).otherwise(none)


def _is_random(candidate: Column) -> Column:
    limit = F.when(F.regexp_like(candidate, F.lit(CLASS_LIMITS[0][0])), CLASS_LIMITS[0][1])
    for pattern, bits in CLASS_LIMITS[1:]:
        limit = limit.when(F.regexp_like(candidate, F.lit(pattern)), bits)
    return ~F.regexp_like(candidate, F.lit(ALLOWED)) & (highest_entropy(candidate) >= limit)


def highest_entropy(candidate: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any ``window`` characters of an ASCII string.

    Each step adds the entering character to the counts and takes the leaving
    one out.  With counts c the entropy is log2(w) - sum(c * log2(c)) / w, so only the terms of
    those two characters change.  Strings shorter than the window have entropy 0.  The counts are kept as
    one string, in which the character at place k + 1 has the count of character k as its code: a step then
    replaces two characters instead of writing a new array.
    """
    term = lambda c: F.when(c > 1, c * F.log2(c.cast("double"))).otherwise(0.0)
    count = lambda counts, code: F.ascii(F.substring(counts, code + 1, F.lit(1)))
    put = lambda counts, code, n: F.overlay(counts, F.char(n), code + 1, F.lit(1))
    codes = F.transform(F.filter(F.split(candidate, ""), lambda c: c != ""), lambda c: F.ascii(c))
    steps = F.zip_with(codes, F.slice(F.concat(F.array_repeat(F.lit(-1), window), codes), 1, F.size(codes)),
                       lambda new, old: F.struct(new.alias("new"), old.alias("old")))
    start = F.struct(F.repeat(F.char(F.lit(0)), F.lit(128)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0).alias("seen"),
                     F.lit(0.0).alias("best"))

    def step(state: Column, s: Column) -> Column:
        counts, seen = state["counts"], state["seen"] + 1
        entering, leaving = count(counts, s["new"]), count(counts, s["old"])
        added = put(counts, s["new"], entering + 1)
        moved = F.when(s["old"] < 0, added).otherwise(put(added, s["old"], leaving - 1))
        change = term(entering + 1) - term(entering) + F.when(s["old"] < 0, 0.0).otherwise(term(leaving - 1) - term(leaving))
        same = s["new"] == s["old"]
        total = state["sum"] + F.when(same, 0.0).otherwise(change)
        entropy = F.when(seen >= window, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
        return F.struct(F.when(same, counts).otherwise(moved).alias("counts"), total.alias("sum"), seen.alias("seen"),
                        F.greatest(state["best"], entropy).alias("best"))

    return F.aggregate(steps, start, step, lambda state: state["best"])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, all places, and a digest of those of known formats."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
