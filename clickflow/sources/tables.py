"""Readers for the shop's stored tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a base folder.
Readers only declare the columns they need, so Catalyst prunes the scan and
pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.schema import EVENT_COLUMNS, EVENT_SCHEMA, LANDING_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _typed(df: DataFrame, columns: list[str], schema) -> DataFrame:
    types = {f.name: f.dataType for f in schema.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in columns])


def read_events(spark: SparkSession, base_dir: str, name: str = "shop_events") -> DataFrame:
    """The click log with the event schema."""
    return _typed(read_table(spark, base_dir, name), EVENT_COLUMNS, EVENT_SCHEMA)


def read_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correction batches: ``batch_id``, ``batch_time``, the event, ``change_reason``."""
    return typed_updates(read_table(spark, base_dir, "event_updates"))


def typed_updates(df: DataFrame) -> DataFrame:
    """Correction rows (batch or stream) with the declared column types."""
    return df.select(
        F.col("batch_id").cast("long"),
        F.col("batch_time").cast("timestamp"),
        *[F.col(f.name).cast(f.dataType) for f in EVENT_SCHEMA.fields],
        F.col("change_reason").cast("string"),
    )


def read_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed lines of the daily log files, every event field as text."""
    df = read_table(spark, base_dir, "landing_events")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in LANDING_SCHEMA.fields])


def read_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product reviews with their optional hand label."""
    return read_table(spark, base_dir, "product_reviews").select(
        F.col("review_id").cast("long"),
        F.col("product_id").cast("long"),
        F.col("user_id").cast("long"),
        F.col("review_time").cast("timestamp"),
        F.col("rating").cast("int"),
        F.col("review_text").cast("string"),
        F.col("sentiment").cast("string"),
    )
