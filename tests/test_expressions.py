"""Exact rounding and calendar helpers against Python references."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from carelake.functions import expressions as X


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**12, 10**12), rng.randint(1, 10**6)) for _ in range(3000)]
    # Exact ties at 2 and 4 places, and tiny values.
    pairs += [(125, 1000), (-125, 1000), (5, 200000), (-5, 200000), (1, 3), (0, 7), (2, 4)]
    df = spark.createDataFrame(pairs, "a long, b long").select(
        "a", "b", X.round_ratio("a", "b", 2).alias("r2"), X.round_ratio("a", "b", 4).alias("r4"))
    for r in df.collect():
        exact = Decimal(r.a) / Decimal(r.b)
        assert r.r2 == exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), (r.a, r.b)
        assert r.r4 == exact.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP), (r.a, r.b)


def test_round_ratio_is_null_for_empty_denominator(spark):
    df = spark.createDataFrame([(1, 0)], "a long, b long")
    assert df.select(X.round_ratio("a", "b", 4).alias("r")).first().r is None


def test_stay_hours_to_the_microsecond(spark):
    import datetime as dt
    base = dt.datetime(2025, 1, 1)
    cases = [(base, base + dt.timedelta(hours=1, seconds=18)),          # 1.005 h, a tie
             (base, base + dt.timedelta(hours=1, seconds=17, microseconds=999999)),
             (base + dt.timedelta(hours=2), base)]                      # negative stay
    df = spark.createDataFrame(cases, "a timestamp_ntz, d timestamp_ntz")
    got = [r.h for r in df.select(X.stay_hours("a", "d").alias("h")).collect()]
    assert got == [Decimal("1.01"), Decimal("1.00"), Decimal("-2.00")]


def test_city_key_handles_compatibility_forms(spark):
    # Made-up spellings: full-width letters and a ligature fold to plain text.
    df = spark.createDataFrame([("Ｓａｎｔｏｓ",), ("ﬁeld  town",)], "c string")
    assert [r.k for r in df.select(X.city_key("c").alias("k")).collect()] == ["santos", "field town"]
