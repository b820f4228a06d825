"""Equi-joins that stay balanced when one key holds a large share of the rows.

A sort-merge or shuffled hash join sends every row of a key to one task. In the
click log a bestseller product or a crawler account can hold a third of all
rows, so the joins here first find the heavy keys of the large side, spread
each heavy key's rows over several salt values, and replicate the matching rows
of the other side once per salt. Every large-side row still meets every
matching small-side row exactly once, so the result is unchanged.

The heavy-key table has at most ``rows(large) / rows_per_task`` rows; Spark
broadcasts it where its size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_TASK = 1_000_000

_SALT = "_salt"
_SALTS = "_salts"


def heavy_keys(large: DataFrame, keys: list[str], rows_per_task: int) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows and the number of salts each needs."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    counts = large.where(present).groupBy(*keys).count()
    return counts.where(F.col("count") > rows_per_task).select(
        *keys, F.ceil(F.col("count") / F.lit(rows_per_task)).cast("int").alias(_SALTS)
    )


def _salt_large(large: DataFrame, hot: DataFrame, keys: list[str]) -> DataFrame:
    # A row's own values decide its salt, so a task that runs again deals its rows
    # out as before. Every salt meets a full copy of the small side.
    tagged = large.join(hot, on=keys, how="left")
    spread = F.pmod(F.xxhash64(*large.columns), F.col(_SALTS))
    return tagged.withColumn(_SALT, F.when(F.col(_SALTS).isNull(), F.lit(0)).otherwise(spread).cast("int")).drop(_SALTS)


def _replicate_small(small: DataFrame, hot: DataFrame, keys: list[str]) -> DataFrame:
    tagged = small.join(hot, on=keys, how="left")
    salts = F.sequence(F.lit(0), F.coalesce(F.col(_SALTS), F.lit(1)) - 1)
    return tagged.withColumn(_SALT, F.explode(salts)).drop(_SALTS)


def salted_join(
    large: DataFrame,
    small: DataFrame,
    keys: list[str],
    how: str = "inner",
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """``large.join(small, keys, how)`` with heavy keys of ``large`` split over tasks.

    ``how`` is one of ``inner``, ``left``, ``left_semi`` or ``left_anti``: the
    forms in which each large-side row is matched independently, so the small
    side may be replicated per salt. The key columns appear once, as in a
    join ``on`` column names.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"salted_join does not support how={how!r}")
    hot = heavy_keys(large, keys, rows_per_task)
    big = _salt_large(large, hot, keys)
    other = _replicate_small(small, hot, keys)
    if how in ("left_semi", "left_anti"):
        other = other.select(*keys, _SALT).distinct()
    return big.join(other, on=keys + [_SALT], how=how).drop(_SALT)


def salted_full_join(
    large: DataFrame,
    small: DataFrame,
    keys: list[str],
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Full outer join on ``keys`` with one merged key column, skew-safe.

    A salted left join gives the rows of the large side, matched or not. Rows of
    the small side alone are found by an anti join with the distinct keys of the
    large side, which Spark pre-aggregates before shuffling.
    """
    joined = salted_join(large, small, keys, "left", rows_per_task)
    small_only = small.join(large.select(*keys).distinct(), on=keys, how="left_anti")
    return joined.unionByName(small_only, allowMissingColumns=True)
