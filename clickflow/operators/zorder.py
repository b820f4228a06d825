"""Multi-column clustering (Z-order) of stored tables, so file statistics skip data.

Parquet keeps min/max statistics per file and row group. Sorting a table on
one column makes those ranges narrow for that column only; interleaving the
bits of several columns' ranks (a Z-order curve) keeps every clustered column's
ranges narrow at once, so a filter on any one of them skips most files.

Ranks come from approximate quantiles: ``approxQuantile`` returns a fixed
number of boundaries per column (``2**bits``, default 256) whatever the table
size, so only that bounded list reaches the driver. Bucketing by those
boundaries is a JVM-side ``Bucketizer``; the bit interleaving is built-in
integer arithmetic inside whole-stage codegen. The rows are then range
partitioned on the Z-value (Spark samples the boundaries) into the requested
number of files and sorted inside each file. All other columns break ties, so
that the rows of one hot user spread over neighbouring files instead of one task.

Text has no quantiles in Spark; its boundaries come from a sample of bounded size.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bits of rank kept per clustered column (2**bits quantile buckets).
DEFAULT_BITS = 8
# Rows from which the bounds of a text column are taken.
TEXT_SAMPLE = 20_000


def text_bounds(df: DataFrame, column: str, buckets: int) -> list[str]:
    """At most ``buckets - 1`` values that cut a text column into even ranges, from ``TEXT_SAMPLE`` rows."""
    drawn = df.where(F.col(column).isNotNull()).select(column).orderBy(F.xxhash64(*df.columns)).limit(TEXT_SAMPLE)
    values = sorted(r[0] for r in drawn.collect())
    return sorted({values[len(values) * k // buckets] for k in range(1, buckets)}) if values else []


def orderable_number(df: DataFrame, column: str, buckets: int = 2**DEFAULT_BITS) -> Column:
    """A double whose order follows the column's order (text: the number of range bounds up to it)."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.StringType):
        bounds = F.array(*map(F.lit, text_bounds(df, column, buckets))).cast("array<string>")
        return F.when(c.isNotNull(), F.size(F.filter(bounds, lambda b: b <= c)).cast("double"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    if isinstance(dtype, T.BooleanType):
        return c.cast("int").cast("double")
    return c.cast("double")


def _splits(values: list[float]) -> list[float]:
    inner = sorted({v for v in values if v is not None and not math.isnan(v)})
    return [-math.inf, *inner, math.inf]


def with_zvalue(df: DataFrame, columns: list[str], bits: int = DEFAULT_BITS, rel_error: float = 0.001) -> DataFrame:
    """``df`` plus ``_z``, the Z-order value over ``columns`` (NULLs rank first)."""
    keys = [f"_zk{i}" for i in range(len(columns))]
    ranked = df.select("*", *[orderable_number(df, c, 2**bits).alias(k) for c, k in zip(columns, keys)])
    probs = [i / (2**bits) for i in range(1, 2**bits)]
    quantiles = ranked.approxQuantile(keys, probs, rel_error)
    buckets = [f"_zb{i}" for i in range(len(columns))]
    sizes = []
    for key, bucket, q in zip(keys, buckets, quantiles):
        splits = _splits(q)
        sizes.append(len(splits) - 1)
        ranked = Bucketizer(splits=splits, inputCol=key, outputCol=bucket, handleInvalid="keep").transform(ranked)
    # Rank 0 is NULL; quantile buckets start at 1. One more bit covers that shift.
    # Ranks are stretched over the full width, so a column with few distinct
    # values still owns high bits of the curve instead of only the lowest ones.
    width = bits + 1
    top = 2**width - 1
    ranks = [
        F.when(F.col(k).isNull(), F.lit(0).cast("long")).otherwise(
            F.floor((F.col(b) + 1) * F.lit(top / size)).cast("long")
        )
        for k, b, size in zip(keys, buckets, sizes)
    ]
    n = len(columns)
    z = F.lit(0).cast("long")
    for bit in range(width):
        for i, r in enumerate(ranks):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(r, bit).bitwiseAND(F.lit(1)), bit * n + (n - 1 - i)))
    return ranked.withColumn("_z", z).drop(*keys, *buckets)


def file_count(total_bytes: int, target_file_bytes: int) -> int:
    """Files to write for ``total_bytes`` of data at about ``target_file_bytes`` each."""
    return max(1, math.ceil(total_bytes / target_file_bytes))


def zorder(
    df: DataFrame,
    columns: list[str],
    num_files: int,
    partition_by: list[str] | None = None,
    bits: int = DEFAULT_BITS,
) -> DataFrame:
    """``df`` laid out for writing: ``num_files`` ranges of the Z-curve, sorted inside each.

    With ``partition_by`` the ranges are taken inside each partition value, so a
    partitioned write clusters every partition on its own.
    """
    lead = list(partition_by or [])
    z = with_zvalue(df, columns, bits)
    order = [*lead, "_z", *columns, *[c for c in df.columns if c not in lead and c not in columns]]
    return z.repartitionByRange(num_files, *order).sortWithinPartitions(*order).drop("_z")


def files_touched(df: DataFrame, column: str, value) -> tuple[int, int]:
    """(files whose min/max range of ``column`` holds ``value``, all files) of a stored dataset."""
    per_file = df.select(F.input_file_name().alias("f"), column).groupBy("f").agg(
        F.min(column).alias("lo"), F.max(column).alias("hi")
    )
    stats = per_file.agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when((F.col("lo") <= F.lit(value)) & (F.col("hi") >= F.lit(value)), 1)).alias("hits"),
    ).first()
    return int(stats["hits"]), int(stats["files"])
