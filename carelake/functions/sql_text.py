"""SQL text snippets for the DuckDB statements that check the jobs.

They spell the same exact rounding and calendar rules as the column
expressions, in DuckDB's dialect.
"""

from __future__ import annotations


def round_ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Half-away-from-zero ``numerator / denominator`` as DECIMAL(18, scale)."""
    return (f"(CASE WHEN ({denominator}) > 0 THEN CAST(CAST("
            f"(CASE WHEN ({numerator}) < 0 THEN -1 ELSE 1 END) * "
            f"((abs({numerator})::HUGEINT * {2 * 10 ** scale} + ({denominator})) "
            f"// (2 * ({denominator}))) AS DOUBLE) / {10 ** scale} AS DECIMAL(18,{scale})) END)")


def stay_hours_sql(admit: str, discharge: str) -> str:
    return round_ratio_sql(f"(epoch_us({discharge}) - epoch_us({admit}))", "3600000000", 2)


def money_sql(amount: str) -> str:
    return f"CAST(round(CAST({amount} AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))"


def sum_ratio_sql(decimal_sum: str, count: str, scale: int, divisor_units: int = 1) -> str:
    return round_ratio_sql(f"CAST(({decimal_sum}) * 100 AS BIGINT)",
                           f"(({count}) * {100 * divisor_units})", scale)
