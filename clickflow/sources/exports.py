"""Loading CSV exports of the click log.

Exports have a header line and follow RFC 4180: fields with commas, quotes or
line breaks are quoted, and quotes in them are doubled. Times are written like
``2024-10-03 10:15:02 UTC``. An empty field is NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.schema import EVENT_SCHEMA
from clickflow.session import sql_string

#: How exports are quoted, for reading and writing alike.
CSV_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "", "multiLine": True,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def _has_row_on_each_line(spark: SparkSession, path: str) -> bool:
    """Whether each line of the export is one row: none is blank, and no field has a line break.

    A line that ends inside a quoted field has an odd number of quotes.
    """
    line = F.col("value")
    odd_quotes = (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 1
    inner_return = F.instr(line, "\r").between(1, F.length(line) - 1)
    blank = ~line.rlike("[^\\x00-\\x20]")
    return not spark.read.text(path, lineSep="\n").agg(F.max(odd_quotes | inner_return | blank)).first()[0]


def read_as_text(spark: SparkSession, exports: list[str]) -> DataFrame:
    """All rows of the exports, every column that any of them has, as text.

    Each export's own header names its columns, so their order may differ. Several
    tasks share a large file, unless its export has line breaks in fields.
    """
    parts = [
        spark.read.options(**CSV_FORMAT | {"multiLine": not _has_row_on_each_line(spark, path)}).csv(path) for path in exports
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _typed(field: T.StructField) -> Column:
    text = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType):
        text = F.regexp_replace(text, " UTC$", "+00:00")  # so that no session time zone is applied
    return text.cast(field.dataType).alias(field.name)


def declare_event_table(spark: SparkSession, name: str, path: str) -> None:
    """Create the empty, typed click-log table ``name`` at ``path`` unless it exists."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION {sql_string(path)}")


def load_exports(spark: SparkSession, exports: list[str], name: str, path: str) -> DataFrame:
    """Replace the rows of the click-log table ``name`` by those of the exports; a value of a wrong type is an error."""
    declare_event_table(spark, name, path)
    rows = read_as_text(spark, exports).select(*map(_typed, EVENT_SCHEMA.fields))
    rows.write.insertInto(name, overwrite=True)
    return spark.table(name)
