"""Column expressions shared by the jobs (all built from Spark built-ins)."""

from carelake.functions.expressions import (
    age_years,
    city_key,
    day_gap,
    hours_between_micros,
    micros_between,
    round_ratio,
    round_sum_ratio,
    stay_hours,
    to_decimal2,
    week_of_year,
    year_month,
)
