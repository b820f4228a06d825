"""Adding landed log files to the stored click log, each line once.

A file may be delivered again, whole or in part, and a load may be stopped and
run again. So every added event keeps the digest of the line it came from, and
a load adds only lines whose digest isn't stored yet. That also completes a load
that was cut off while it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.schema import EVENT_COLUMNS
from clickflow.session import path_exists
from clickflow.sources import landing

#: Digest of the landed line an event came from; NULL for events that were there from the start.
LINE = "line_digest"


def start_log(events: DataFrame, path: str) -> None:
    """Store the click log that landed lines are to be added to."""
    events.select(*EVENT_COLUMNS, F.lit(None).cast("string").alias(LINE)).write.parquet(path)


def different_lines(lines: DataFrame) -> DataFrame:
    """Each landed line once, with its digest.

    A file delivered again under a name ending in ``_retry.csv`` is the same
    file. Lines are the same if their number and all fields are equal as landed.
    """
    file = F.regexp_replace("source_file", r"_retry\.csv$", ".csv")
    found = lines.withColumn("source_file", file).distinct()
    return found.withColumn(LINE, F.sha2(F.to_json(F.struct("source_file", "line_no", *EVENT_COLUMNS)), 256))


def _append_new(spark: SparkSession, rows: DataFrame, path: str) -> None:
    if path_exists(spark, path):
        known = spark.read.parquet(path).where(F.col(LINE).isNotNull()).select(LINE)
        rows = rows.join(known, LINE, "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(path)


def add_lines(spark: SparkSession, lines: DataFrame, log: str, quarantine: str) -> None:
    """Append the good ones of ``lines`` to the click log at ``log``, and bad ones with a reason to ``quarantine``."""
    parsed = landing.parse_lines(different_lines(lines), keep=[LINE])
    _append_new(spark, landing.quarantined_lines(parsed, keep=[LINE]), quarantine)
    _append_new(spark, landing.good_lines(parsed, keep=[LINE]).select(*EVENT_COLUMNS, LINE), log)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The click log with all lines added so far."""
    return spark.read.parquet(path).select(*EVENT_COLUMNS)
