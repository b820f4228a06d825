"""Clustered copies of the click log for selective reads.

* :func:`zorder_compact` rewrites a stored table into fewer, larger files
  clustered on several columns together, then repoints the table at the new
  files only once they are completely written (a failed rewrite leaves the
  table as it was).
* :func:`partitioned_clustered_copy` creates a table partitioned by event type
  if it is missing, then clusters the files of every partition on user and
  product.
* :func:`user_event_count` counts one user's rows; the equality filter reaches
  the Parquet scan, so files whose user range cannot hold the user are skipped.
  Bloom filters on the clustered columns also skip those whose range could hold
  the user but which don't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.zorder import file_count, zorder
from clickflow.session import path_bytes, sql_string
from clickflow.sources.storage import COMPRESSION, save_table

# Target size of a compacted file.
TARGET_FILE_BYTES = 128 * 1024 * 1024
# A file holds at most this part of a table, so that a filter can skip the others.
LARGEST_SHARE = 16


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def repoint(spark: SparkSession, name: str, path: str, partition_by: list[str] | None = None) -> None:
    """Make table ``name`` read the files at ``path`` (same schema)."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string(path)}")
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def _files_to_write(spark: SparkSession, name: str, target_file_bytes: int) -> int:
    """Files of the target size; a table of few such files gets up to sixteen smaller ones, but no more than it has."""
    size = path_bytes(spark, table_location(spark, name))
    return max(file_count(size, target_file_bytes), min(LARGEST_SHARE, len(spark.table(name).inputFiles())), 1)


def bloom_filters(columns: list[str]) -> dict[str, str]:
    """Options of a Parquet write that store which values of ``columns`` each row group has."""
    return {"parquet.bloom.filter.adaptive.enabled": "true"} | {f"parquet.bloom.filter.enabled#{c}": "true" for c in columns}


def zorder_compact(
    spark: SparkSession,
    name: str,
    columns: list[str],
    new_path: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> int:
    """Rewrite table ``name`` Z-ordered on ``columns`` into ``new_path``; return the file count."""
    table = spark.table(name)
    n = _files_to_write(spark, name, target_file_bytes)
    zorder(table, columns, n).write.mode("errorifexists").options(**bloom_filters(columns)).parquet(new_path)
    repoint(spark, name, new_path)
    return n


def partitioned_clustered_copy(
    spark: SparkSession,
    silver: DataFrame,
    name: str,
    path: str,
    clustered_path: str,
    partition_column: str = "event_type",
    columns: tuple[str, ...] = ("user_id", "product_id"),
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Create ``name`` partitioned by ``partition_column`` if missing, then cluster every partition.

    Creation uses mode ``ignore``: an existing table keeps its rows. The
    clustering rewrite reads the table, orders each partition on the Z-curve of
    ``columns`` and repoints the table at the rewritten files.
    """
    save_table(silver, name, path, mode="ignore", partition_by=[partition_column])
    table = spark.table(name)
    n = _files_to_write(spark, name, target_file_bytes)
    laid_out = zorder(table, list(columns), n, partition_by=[partition_column])
    laid_out.write.mode("errorifexists").option("compression", COMPRESSION).options(**bloom_filters(list(columns))).partitionBy(partition_column).parquet(clustered_path)
    repoint(spark, name, clustered_path, partition_by=[partition_column])


def user_event_count(table: DataFrame, user_id: int) -> DataFrame:
    """One row: ``user_id`` and its number of rows (0 when none; NULL users never match)."""
    return table.where(F.col("user_id") == F.lit(user_id)).agg(
        F.lit(user_id).cast("long").alias("user_id"), F.count(F.lit(1)).alias("event_count")
    )


# ------------------------------------------------------------ reference SQL (DuckDB)

# The compacted table holds the click log's rows unchanged.
ZORDER_COMPACTION_SQL = """
SELECT event_time, event_type, product_id, category_code, brand, price, user_id, user_session FROM shop_events
"""
