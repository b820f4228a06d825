"""Column expressions used across the jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and can be pushed down or folded by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money has two decimal places. Summing it as DECIMAL(18,2) makes totals exact
# and independent of the order in which partitions are combined.
MONEY = "decimal(18,2)"


def exact_sum(col: Column | str) -> Column:
    """Sum of a two-decimal money column, exact, returned as double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY)).cast("double")


def product_name(category_code: Column | str = "category_code") -> Column:
    """Last segment of a dot-separated category path, ``Other`` for NULL.

    ``a.b.kettle`` gives ``kettle``, ``toys`` gives ``toys`` and ``a.b.``
    gives the empty string; case and accents are kept.
    """
    c = F.col(category_code) if isinstance(category_code, str) else category_code
    return F.coalesce(F.substring_index(c, ".", -1), F.lit("Other"))


def percent_rate(numerator: Column | str, denominator: Column | str, *, zero_when_empty: bool = True) -> Column:
    """``100 * numerator / denominator`` rounded half up to 2 places, exactly.

    Integer arithmetic avoids the double rounding of decimal division: with
    ``a = 20000 * n + d`` and ``b = 2 * d``, the whole quotient ``a div b``
    is the half-up rounding of ``100 * n / d`` in hundredths, for
    non-negative counts. A zero denominator gives 0 when ``zero_when_empty``
    and NULL otherwise; NULL inputs give NULL.
    """
    n = (F.col(numerator) if isinstance(numerator, str) else numerator).cast("long")
    d = (F.col(denominator) if isinstance(denominator, str) else denominator).cast("long")
    a = F.lit(20000) * n + d
    b = F.lit(2) * d
    hundredths = (a - a % b) / b
    scaled = hundredths / F.lit(100.0)
    empty = F.lit(0.0) if zero_when_empty else F.lit(None).cast("double")
    return F.when(d == 0, empty).otherwise(scaled).cast("double")


def is_valid_event() -> Column:
    """A valid event names its user and has a positive price."""
    return F.col("user_id").isNotNull() & (F.col("price") > 0)


def utc_date(ts: Column | str = "event_time") -> Column:
    """Calendar date of a timestamp; the jobs run with the session time zone in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def is_weekend(ts: Column | str = "event_time") -> Column:
    """True on Saturday and Sunday (``dayofweek`` is 1 for Sunday, 7 for Saturday)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.dayofweek(c).isin(1, 7)


def least_row(columns: list[str]) -> Column:
    """Struct of ``columns`` in order; ``min`` of it picks the least row.

    Structs compare field by field with NULL lowest and strings by code point,
    so ``F.min(least_row(cols))`` is the row that sorts first.
    """
    return F.struct(*[F.col(c) for c in columns])
