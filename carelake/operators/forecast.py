"""Daily admissions expected per service line, from extracts that still lack the latest encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake import schemas as S

BLOCK_DAYS = 28
"""Length of the forecast, and of the two periods before it that give the level and the trend."""

PRIOR_TREND = 50
"""Admissions at which a line's own trend weighs as much as that of all lines together."""

PRIOR_WEEKDAY = 50
"""Admissions at which the weekday pattern seen weighs as much as equal weekdays."""

MAX_TREND = 2.0
"""Largest growth or decline from one period to the next that the forecast carries on."""


def admission_forecast(rows: DataFrame, as_of: str) -> DataFrame:
    """``service_line``, ``admit_date`` and ``expected_admissions`` for ``BLOCK_DAYS`` days from ``as_of``, a midnight.

    ``rows`` are raw encounter rows; only those extracted before ``as_of`` count, the latest of each encounter.
    Encounters reach the extract some days after admission, so the last two periods are scaled up by the share that older
    encounters had shown after the same time.  The trend between the two periods continues, adjusted to
    weekdays.  Lines without recent admissions get 0, rows without a line none.  A turn of the trend after
    ``as_of`` is not foreseen.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    seen = rows.where(F.col(S.EXTRACTED_AT) < now).groupBy("encounter_id").agg(
        F.max_by(F.struct("service_line", F.to_date("admit_datetime").alias("day")), S.EXTRACTED_AT).alias("latest"),
        F.to_date(F.min(S.EXTRACTED_AT)).alias("first_seen")).select("latest.*", "first_seen")
    age, delay = F.date_diff(now, "day"), F.date_diff("first_seen", "day")
    recent, previous = age.between(1, BLOCK_DAYS), age.between(BLOCK_DAYS + 1, 2 * BLOCK_DAYS)
    known_by = lambda days: F.avg(F.when(age > 2 * BLOCK_DAYS, F.least(F.greatest(F.lit(days) - delay, F.lit(0)),
                                                                      F.lit(BLOCK_DAYS)) / BLOCK_DAYS))
    full_weeks = age.between(8, 7 + 2 * BLOCK_DAYS)
    all_lines = seen.agg(
        F.count_if(recent).alias("recent"), F.count_if(previous).alias("previous"),
        known_by(BLOCK_DAYS).alias("recent_known"), known_by(2 * BLOCK_DAYS).alias("previous_known"),
        *[F.count_if(full_weeks & (F.weekday("day") == d)).alias(f"weekday_{d}") for d in range(7)]).first()
    recent_known, previous_known = (all_lines[c] or 1.0 for c in ("recent_known", "previous_known"))
    overall = ((all_lines["recent"] / recent_known + PRIOR_TREND) / (all_lines["previous"] / previous_known + PRIOR_TREND))
    weekdays = [all_lines[f"weekday_{d}"] for d in range(7)]
    factors = [(n + PRIOR_WEEKDAY) / (sum(weekdays) / 7 + PRIOR_WEEKDAY) for n in weekdays]

    lines = seen.where("service_line is not null").groupBy("service_line").agg(
        (F.count_if(recent) / recent_known).alias("recent"), (F.count_if(previous) / previous_known).alias("previous"))
    trend = (F.col("recent") + PRIOR_TREND * overall) / (F.col("previous") + PRIOR_TREND)
    trend = F.least(F.greatest(trend, F.lit(1 / MAX_TREND)), F.lit(MAX_TREND))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1))).alias("ahead")
    days = lines.select("*", ahead).withColumn("admit_date", F.date_add(F.to_date(now), F.col("ahead")))
    periods = (F.col("ahead") + (BLOCK_DAYS + 1) / 2) / BLOCK_DAYS  # from the middle of the last period to the day
    expected = F.col("recent") / BLOCK_DAYS * F.pow(trend, periods) * F.get(
        F.array(*map(F.lit, factors)), F.weekday("admit_date"))
    return days.select("service_line", "admit_date", expected.alias("expected_admissions"))
