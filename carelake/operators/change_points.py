"""Days on which a service line's daily admissions moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import stored

MIN_DAYS = 28
PENALTY = 3.0


def volume_change_points(encounters: DataFrame, min_days: int = MIN_DAYS, penalty: float = PENALTY) -> DataFrame:
    """``service_line``, ``segment``, ``start_date``, ``end_date`` and ``mean_admissions`` of each level.

    Encounters are counted by line and admission day, 0 on days without any, from the first to the last day of
    all lines.  Each line's series, one number a day, is then cut where the cost is lowest (:func:`levels`).
    """
    days = stored(encounters.groupBy("service_line", F.to_date("admit_datetime").alias("day")).agg(F.count("*").alias("n")))
    first_day, last_day = (F.lit(d).cast("date") for d in days.agg(F.min("day"), F.max("day")).first())
    by_day = F.map_from_entries(F.collect_list(F.struct("day", F.col("n").cast("double"))))
    series = (days.groupBy("service_line").agg(by_day.alias("counts"))
              .select("service_line", first_day.alias("first_day"), F.transform(
                  F.sequence(first_day, last_day), lambda d: F.coalesce(F.element_at("counts", d), F.lit(0.0))).alias("counts")))

    def cut(frames):
        for frame in frames:
            for line, first, counts in frame.itertuples(index=False):
                values = np.asarray(counts, float)
                ends = levels(values, min_days, penalty)
                starts = [0, *ends[:-1]]
                day = lambda k: (pd.Timestamp(first) + pd.Timedelta(days=k)).date()
                yield pd.DataFrame({
                    "service_line": line, "segment": range(1, len(ends) + 1), "start_date": [day(a) for a in starts],
                    "end_date": [day(b - 1) for b in ends], "mean_admissions": [values[a:b].mean() for a, b in zip(starts, ends)]})

    return series.repartition("service_line").mapInPandas(
        cut, "service_line string, segment int, start_date date, end_date date, mean_admissions double")


def levels(values: np.ndarray, min_days: int = MIN_DAYS, penalty: float = PENALTY) -> list[int]:
    """Ends of the segments with the lowest sum of squared distances from their means plus a penalty for each.

    The penalty is ``penalty * ln(n)`` times half the mean squared difference of neighbouring days.  Segments have at
    least ``min_days`` days; a series shorter than two of them stays whole.  Of equal costs the fewest segments win.
    """
    n = len(values)
    if n < 2 * min_days:
        return [n]
    each = penalty * np.log(n) * (np.diff(values) ** 2).mean() / 2
    sums, squares = np.cumsum([0.0, *values]), np.cumsum([0.0, *values ** 2])
    each += 1e-9 * max(squares[-1], 1.0)  # more than rounding can hide, so that ties go to fewer segments
    best, came = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0.0
    for end in range(min_days, n + 1):
        start = np.arange(0, end - min_days + 1)
        total = sums[end] - sums[start]
        cost = best[start] + squares[end] - squares[start] - total ** 2 / (end - start) + each
        came[end] = cost.argmin()
        best[end] = cost[came[end]]
    ends = [n]
    while came[ends[-1]]:
        ends.append(int(came[ends[-1]]))
    return ends[::-1]
