"""Block and allow lists over time, applied to crawled pages as of the moment they were fetched.

A list is a log of dated entries for hosts.  Each entry holds until the next one for
the same host, which gives validity intervals; a page is judged by the entry of its
most specific listed host that was valid when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from carelake.session import stored

ACTIONS = ("allow", "block", "remove")
"""What an entry does; of entries for one host at one time, the first in this order counts."""


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(listed_host, action, valid_from, valid_to)``; ``valid_to`` is exclusive and null for the latest entry.

    ``entries`` has ``host``, ``action`` and ``listed_at``.  Rows with a null in any of them or with another action are
    ignored, and repeated rows count once.
    """
    known = (entries.where(F.col("action").isin(*ACTIONS) & F.col("listed_at").isNotNull() & F.col("host").isNotNull())
             .groupBy(F.lower("host").alias("listed_host"), F.col("listed_at").alias("valid_from"))
             .agg(F.min("action").alias("action")))
    following = F.lead("valid_from").over(W.partitionBy("listed_host").orderBy("valid_from"))
    return known.select("listed_host", "action", "valid_from", following.alias("valid_to")).where("action <> 'remove'")


def host_of(url: str = "url"):
    """Host of a URL in lower case, without user, port and final dot; null where there is none."""
    host = F.regexp_extract(F.lower(F.col(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with ``host``, ``blocked``, ``listed_host`` and ``listed_since``, which replace columns of those names.

    ``captures`` has ``url`` and ``fetched_at``.  A page is blocked when the entry that counts says so.  Without a host or a
    fetch time, or without a valid entry, it is not blocked and the last two columns are null.  An
    entry holds from its own moment until just before the next one.  Repeated captures are all kept.

    Each host is looked up once for every moment at which it was fetched.  The answers are stored before they are joined to
    the captures, so that a host with a large share of all captures can be split over several tasks.
    """
    named = captures.withColumn("host", host_of())
    intervals = stored(validity_intervals(entries))
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)),
                           lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))
    moments = named.select("host", "fetched_at").where("host is not null and fetched_at is not null").distinct()
    listed = named.where("host is not null").select("host").distinct().select(
        "host", F.explode(suffixes).alias("listed_host")).join(intervals, "listed_host", "left_semi")
    valid = entries_in_force(moments.join(listed, "host"), intervals)
    judged = stored(valid.groupBy(F.col("host").alias("judged_host"), F.col("fetched_at").alias("judged_at")).agg(
        F.max(F.struct(F.length("listed_host"), "listed_host", "entry")).alias("verdict")))
    joined = named.select(F.struct("*").alias("row"), F.col("host").alias("join_host"), F.col("fetched_at").alias("join_at")) \
        .join(judged, (F.col("join_host") == F.col("judged_host")) & (F.col("join_at") == F.col("judged_at")), "left")
    return joined.select(
        *[F.col("row")[c].alias(c) for c in named.columns if c.lower() not in ("blocked", "listed_host", "listed_since")],
        F.coalesce(F.col("verdict.entry.action") == "block", F.lit(False)).alias("blocked"),
        F.col("verdict.listed_host").alias("listed_host"), F.col("verdict.entry.valid_from").alias("listed_since"))


def entries_in_force(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join: ``lookups`` with ``entry``, the interval of ``listed_host`` that holds at ``fetched_at``; others are dropped.

    Lookups and intervals of a host are sorted together, hour by hour, so that a host with many of either is spread
    over tasks.  Every hour starts with the last interval of the hours before it.
    """
    hour = lambda at: F.date_trunc("hour", at).alias("hour")
    asked = stored(lookups.select("listed_host", hour("fetched_at"), "host", "fetched_at"))
    opened = intervals.select("listed_host", hour("valid_from"), F.struct("valid_from", "valid_to", "action").alias("entry"))
    hours = opened.groupBy("listed_host", "hour").agg(F.max("entry").alias("entry")).unionByName(
        asked.select("listed_host", "hour").distinct(), allowMissingColumns=True)
    per_hour = hours.groupBy("listed_host", "hour").agg(F.max("entry").alias("entry"))
    before = W.partitionBy("listed_host").orderBy("hour").rowsBetween(W.unboundedPreceding, -1)
    carried = per_hour.withColumn("entry", F.last("entry", ignorenulls=True).over(before)).where("entry is not null")
    rows = asked.unionByName(opened.unionByName(carried), allowMissingColumns=True)
    so_far = W.partitionBy("listed_host", "hour").orderBy(
        F.coalesce("fetched_at", "entry.valid_from"), F.col("host").asc_nulls_first()).rowsBetween(
        W.unboundedPreceding, W.currentRow)
    return rows.withColumn("entry", F.last("entry", ignorenulls=True).over(so_far)).where(
        "host is not null and (entry.valid_to is null or fetched_at < entry.valid_to) and entry is not null").drop("hour")
