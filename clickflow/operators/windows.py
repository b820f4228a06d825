"""Per-user running totals that stay balanced when one user holds many rows.

``Window.partitionBy("user_id")`` puts every row of a user in one task; the
crawler account alone holds a tenth of the click log. These operators instead
cut each user's timeline into fixed time buckets and work in two levels:

1. one aggregation per (user, bucket) gives bucket totals, combined map-side;
2. a window over the bucket totals of each user (at most one row per bucket)
   gives what happened before each bucket;
3. the events are joined to those offsets on (user, bucket) and a window over
   (user, bucket) finishes the running value inside the bucket.

The largest task then holds one user's events of one bucket, not one user's
whole history. The frame is the default RANGE frame, so rows sharing a second
get the same value. NULL user ids form one group, as in ``partitionBy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.columns import MONEY

DEFAULT_BUCKET_SECONDS = 600

_KNULL = "_key_is_null"
_KFILL = "_key"
_BUCKET = "_bucket"


def _with_bucket_keys(df: DataFrame, key: str, order: str, bucket_seconds: int) -> DataFrame:
    return df.withColumns(
        {
            _KNULL: F.col(key).isNull(),
            _KFILL: F.coalesce(F.col(key), F.lit(0).cast(df.schema[key].dataType)),
            _BUCKET: F.floor(F.unix_seconds(F.col(order)) / F.lit(bucket_seconds)).cast("long"),
        }
    )


def running_totals(
    df: DataFrame,
    *,
    key: str = "user_id",
    order: str = "event_time",
    count_as: str | None = "cumulative_events",
    sum_of: str | None = None,
    sum_as: str | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add a running row count and/or a running exact sum per ``key`` ordered by ``order``.

    The value of a row covers every row of its key whose ``order`` value is at
    or before its own, ties included.
    """
    keyed = _with_bucket_keys(df, key, order, bucket_seconds)
    part_keys = [_KNULL, _KFILL, _BUCKET]
    aggs = [F.count(F.lit(1)).alias("_n")]
    if sum_of:
        aggs.append(F.sum(F.col(sum_of).cast(MONEY)).alias("_s"))
    totals = keyed.groupBy(*part_keys).agg(*aggs)
    before = Window.partitionBy(_KNULL, _KFILL).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part_keys,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        *(
            [F.coalesce(F.sum("_s").over(before), F.lit(0).cast("decimal(38,2)")).alias("_s_before")]
            if sum_of
            else []
        ),
    )
    joined = keyed.join(offsets, on=part_keys, how="inner")
    within = Window.partitionBy(*part_keys).orderBy(order)
    out = {}
    if count_as:
        out[count_as] = (F.count(F.lit(1)).over(within) + F.col("_n_before")).cast("long")
    if sum_of:
        out[sum_as or f"running_{sum_of}"] = (
            F.sum(F.col(sum_of).cast(MONEY)).over(within) + F.col("_s_before")
        ).cast("double")
    return joined.withColumns(out).drop(*part_keys, "_n_before", "_s_before")


def seconds_since_first(
    df: DataFrame,
    *,
    key: str = "user_id",
    order: str = "event_time",
    out: str = "time_since_first_view",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Whole seconds from the key's earliest ``order`` value to each row's.

    The earliest time per key is the minimum of its bucket minima, taken by a
    window over the small bucket table, then joined back on (key, bucket).
    """
    keyed = _with_bucket_keys(df, key, order, bucket_seconds)
    part_keys = [_KNULL, _KFILL, _BUCKET]
    firsts = keyed.groupBy(*part_keys).agg(F.min(order).alias("_bucket_first"))
    per_key = Window.partitionBy(_KNULL, _KFILL)
    firsts = firsts.select(*part_keys, F.min("_bucket_first").over(per_key).alias("_first"))
    joined = keyed.join(firsts, on=part_keys, how="inner")
    return joined.withColumn(
        out, (F.unix_seconds(F.col(order)) - F.unix_seconds(F.col("_first"))).cast("long")
    ).drop(*part_keys, "_first")


RUNNING_EVENT_COUNT_SQL = """
SELECT user_id, event_time, event_type, product_id, price,
       count(*) OVER (PARTITION BY user_id ORDER BY event_time
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_events
FROM shop_events
"""

RUNNING_SPEND_SQL = """
SELECT user_id, event_time, event_type, product_id, price,
       CAST(sum(CAST(price AS DECIMAL(18,2))) OVER (PARTITION BY user_id ORDER BY event_time
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total_spend
FROM shop_events
"""
