"""Row deduplication.

Both forms are a single aggregation, so Spark combines rows map-side before the
shuffle: a block of repeated rows, however large, reaches the reducer as one
row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.columns import least_row


def distinct_rows(df: DataFrame) -> DataFrame:
    """Collapse fully identical rows to one (NULL equal to NULL)."""
    return df.distinct()


def keep_least_per_key(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per ``keys`` (NULL keys compare equal): the least row of its group.

    Rows compare by ``order`` (default: all columns in table order), field by
    field, NULL lowest, strings by code point. The result is deterministic and
    running it again on its own output changes nothing. Keys are equal within a
    group, so only the other columns are compared, and no key is shuffled twice.
    """
    rest = [c for c in dict.fromkeys([*(order or []), *df.columns]) if c not in keys]
    if not rest:
        return df.distinct()
    picked = df.groupBy(*keys).agg(F.min(least_row(rest)).alias("_least"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_least.{c}").alias(c) for c in df.columns])


# One row per (user_id, event_time), the least in table order with NULL lowest.
DEDUP_BY_USER_TIME_SQL = """
SELECT event_time, event_type, product_id, category_code, brand, price, user_id, user_session
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, event_time
    ORDER BY event_time NULLS FIRST, event_type NULLS FIRST, product_id NULLS FIRST,
             category_code NULLS FIRST, brand NULLS FIRST, price NULLS FIRST,
             user_id NULLS FIRST, user_session NULLS FIRST) AS rn
  FROM shop_events
) WHERE rn = 1
"""
