"""Intermediate tables in the shared folder, which cut lineage and outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.session import new_work_dir

#: Hash buckets by which rows are sifted before a join; this many are broadcast at most.
SIEVE = 1 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder below ``spark.checkpoint.dir`` and read it back."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sifted(rows: DataFrame, wanted: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` may be among ``wanted``, and those whose isn't for certain.

    Spares the latter a shuffle. Keys are told apart by hash bucket, so that what
    is broadcast has a bound; with many more keys than buckets, all rows may be wanted.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(SIEVE)).cast("int").alias("_bucket")
    buckets = F.broadcast(wanted.select(bucket).distinct())
    marked = rows.select("*", bucket)
    return tuple(marked.join(buckets, "_bucket", how).drop("_bucket") for how in ("left_semi", "left_anti"))
