"""Writing tables: by path, by name, created from queries, and checked appends.

Named tables are created with an explicit location in the shared folder, so
they are external tables whose files survive the session and a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickflow.session import files_kept_open


#: Tables of the log's size are stored with this; it takes about a third less space than Spark's default.
COMPRESSION = "zstd"


class SchemaMismatchError(ValueError):
    """An append whose columns or types differ from the stored table."""


def write_path(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with files_kept_open(df.sparkSession):
        writer.save(path)


def save_table(
    df: DataFrame,
    name: str,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> None:
    """Create, replace, append to or (mode ``ignore``) create-if-missing a named table at ``path``."""
    writer = df.write.mode(mode).format("parquet").option("path", path).option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with files_kept_open(df.sparkSession):
        writer.saveAsTable(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def check_same_schema(stored: T.StructType, incoming: T.StructType) -> None:
    """Raise unless the column names match (case ignored, any order) with equal types."""
    want = {f.name.lower(): f.dataType for f in stored.fields}
    got = {f.name.lower(): f.dataType for f in incoming.fields}
    if set(want) != set(got):
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        raise SchemaMismatchError(f"append refused: missing columns {missing}, unexpected columns {extra}")
    wrong = [f"{c}: {got[c].simpleString()} != {want[c].simpleString()}" for c in sorted(want) if want[c] != got[c]]
    if wrong:
        raise SchemaMismatchError("append refused: column types differ: " + ", ".join(wrong))


def checked_append(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Append ``df`` to table ``name`` only when its schema matches; otherwise raise, table unchanged.

    A bare Parquet location accepts any append, so the comparison is made here,
    before anything is written.
    """
    stored = spark.table(name)
    check_same_schema(stored.schema, df.schema)
    by_lower = {c.lower(): c for c in df.columns}
    aligned = df.select(*[df[by_lower[f.name.lower()]].alias(f.name) for f in stored.schema.fields])
    aligned.write.format("parquet").mode("append").saveAsTable(name)


def create_table_as(spark: SparkSession, name: str, query: DataFrame, path: str, replace: bool = False) -> None:
    """Create table ``name`` from ``query``; fail if it exists unless ``replace``."""
    if spark.catalog.tableExists(name) and not replace:
        raise RuntimeError(f"table {name} already exists")
    mode = "overwrite" if replace else "errorifexists"
    query.write.format("parquet").mode(mode).option("path", path).saveAsTable(name)
