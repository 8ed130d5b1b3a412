"""Scalar expressions of the mart.

All of them are compositions of built-in Spark functions, so they stay inside
whole-stage code generation.  Ratios and durations are rounded half away from
zero with integer arithmetic, which is exact and agrees across engines; a
floating-point ``round`` can land on the wrong side of a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_2 = "decimal(18,2)"

# Microseconds in one hour.
MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(numerator, denominator, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    Both inputs are whole numbers of up to 28 digits and the denominator is positive.
    The result is ``decimal(18, scale)``; null when the denominator is zero or
    either input is null.
    """
    a = _col(numerator).cast("decimal(28,0)")
    b = _col(denominator).cast("decimal(28,0)")
    n = F.abs(a).cast("decimal(38,0)") * (2 * 10 ** scale) + b.cast("decimal(38,0)")
    d = (b * 2).cast("decimal(38,0)")
    # Exact integer division: subtract the remainder, then divide evenly.
    units = ((n - n % d) / d).cast("decimal(38,0)")
    signed = F.when(a < 0, -units).otherwise(units)
    value = (signed / F.lit(10 ** scale).cast("decimal(38,0)")).cast(f"decimal(18,{scale})")
    return F.when(b > 0, value)


def to_decimal2(c) -> Column:
    """A double money value rounded half away from zero to cents, as decimal(18,2)."""
    # A double converts to a decimal through its shortest decimal text, so a
    # value stored with 2 places keeps exactly those digits.
    return F.round(_col(c).cast("decimal(38,10)"), 2).cast(DECIMAL_2)


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when end precedes start)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def hours_between_micros(micros, scale: int = 2) -> Column:
    """Hours of a microsecond span, rounded half away from zero to ``scale`` places."""
    return round_ratio(micros, F.lit(MICROS_PER_HOUR), scale)


def stay_hours(admit="admit_datetime", discharge="discharge_datetime") -> Column:
    """Length of stay in hours, exact to the microsecond, rounded to 2 places."""
    return hours_between_micros(micros_between(admit, discharge))


def round_sum_ratio(decimal_sum, count, scale: int, divisor_units: int = 1) -> Column:
    """Round ``decimal_sum / (count * divisor_units)`` for a sum of decimal(·,2) values.

    The sum is turned into whole hundredths first, so the division is exact.
    """
    hundredths = (_col(decimal_sum) * 100).cast("long")
    return round_ratio(hundredths, _col(count).cast("long") * (100 * divisor_units), scale)


def age_years(birth_date, as_of: str) -> Column:
    """Whole years as day difference / 365.25, truncated toward zero (not birthdays)."""
    days = F.datediff(F.lit(as_of).cast("date"), _col(birth_date))
    # Truncation toward zero of days / 365.25 == (days * 4) quot 1461.
    return (days.cast("long") * 4 / 1461).cast("long").cast("int")


def week_of_year(d) -> Column:
    """Week number 0-53; week 1 starts on the year's first Monday (strftime %W)."""
    d = _col(d)
    # weekday(): Monday = 0 ... Sunday = 6.
    return F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")


def year_month(d) -> Column:
    """Month label ``yyyy-MM`` of a date or timestamp."""
    return F.date_format(_col(d), "yyyy-MM")


def day_gap(later_date, earlier_date) -> Column:
    """Whole calendar days from ``earlier_date`` to ``later_date``."""
    return F.datediff(_col(later_date), _col(earlier_date))


def city_key(c) -> Column:
    """City text folded for grouping: Unicode compatibility decomposition,
    combining accents removed, lower case, trimmed and white-space runs
    collapsed to one space.

    Spark has no Unicode normalization function, so this one step is an
    Arrow-batched pandas UDF; callers apply it to distinct spellings only.
    The function is defined here so it travels to the workers by value.
    """
    def fold_city(values):
        import re
        import unicodedata

        import pandas as pd

        def fold(text):
            if text is None:
                return None
            text = unicodedata.normalize("NFKD", text)
            text = "".join(ch for ch in text if not unicodedata.combining(ch))
            return re.sub(r"\s+", " ", text.lower()).strip()

        return pd.Series([fold(v) for v in values], dtype=object)

    return F.pandas_udf(fold_city, "string")(_col(c))
