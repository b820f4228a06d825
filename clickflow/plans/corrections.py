"""Correcting the click log: upserts, its version history and the gold refresh.

Correction batches (``event_updates``) restate events as the source system now
reports them. Two ways of applying them are offered:

* :func:`merge_all_corrections` reduces every correction to one row per user
  and second and merges it into the click log in one upsert;
* :func:`corrected_table` keeps the click log as a :class:`VersionedTable`
  and applies each batch in order as one version, upserting on session and
  second and rejecting a batch that would update one row from two sources.

On the versioned table the module reads versions and instants, compares row
counts, purges old history and keeps the gold daily metrics current by
recomputing only the dates a batch touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.operators.merge import latest_per_key, upsert
from clickflow.operators.metrics import daily_metrics
from clickflow.plans.versioned import VersionedTable
from clickflow.schema import EVENT_COLUMNS
from clickflow.session import path_exists

# Keys of the two upserts.
USER_TIME_KEYS = ["user_id", "event_time"]
SESSION_TIME_KEYS = ["user_session", "event_time"]

# Version 0 of the corrected table is the load of the click log at this time.
INITIAL_LOAD_TIME = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)

# Versions superseded longer ago than this are purged by retention.
RETAIN_HOURS = 168.0

DAILY_COLUMNS = ["event_date", "daily_revenue", "daily_purchases", "daily_views"]

_REFRESH_SCHEMA = T.StructType(
    [T.StructField("version", T.LongType()), T.StructField("refreshed_dates", T.LongType())]
)


# ------------------------------------------------------------ one-shot upsert


def corrections_per_user_time(updates: DataFrame) -> DataFrame:
    """One correction per (user_id, event_time), NULL users equal: the latest batch, then the least row."""
    return latest_per_key(updates, USER_TIME_KEYS, "batch_id", EVENT_COLUMNS)


def merge_all_corrections(events: DataFrame, updates: DataFrame, path: str) -> None:
    """Write the click log with every correction merged in on (user_id, event_time) to ``path``."""
    source = corrections_per_user_time(updates)
    upsert(events.select(*EVENT_COLUMNS), source, USER_TIME_KEYS).write.mode("overwrite").parquet(path)


# ------------------------------------------------------------ versioned table


def corrected_table(
    spark: SparkSession, events: DataFrame, updates: DataFrame, root: str
) -> VersionedTable:
    """The versioned click log under ``root`` with every correction batch applied.

    Version 0 is the click log; each accepted batch adds a version stamped with
    its delivery time. Running it again on the same ``root`` resumes after the
    last batch already applied or rejected.
    """
    table = VersionedTable(spark, root, EVENT_COLUMNS)
    if not path_exists(spark, f"{root}/log"):
        table.create(events, INITIAL_LOAD_TIME)
    table.apply_batches(updates, SESSION_TIME_KEYS)
    return table


def corrected_by_user_time(spark: SparkSession, events: DataFrame, updates: DataFrame, root: str) -> VersionedTable:
    """The versioned click log with every batch merged on user and second instead.

    Each batch is first reduced to one row per user and second, so none is rejected.
    """
    table = VersionedTable(spark, root, EVENT_COLUMNS)
    if not path_exists(spark, f"{root}/log"):
        table.create(events, INITIAL_LOAD_TIME)
    merge_by_user_time(table, updates)
    return table


def merge_by_user_time(table: VersionedTable, updates: DataFrame) -> list[int]:
    """Merge each batch not merged before into ``table`` on user and second; return the new versions."""
    columns = [*EVENT_COLUMNS, "batch_id", "batch_time"]
    return table.apply_batches(latest_per_key(updates, ["batch_id", *USER_TIME_KEYS], "batch_id", columns), USER_TIME_KEYS)


def changes_between(table: VersionedTable, after: int = 0, upto: int | None = None) -> DataFrame:
    """Rows inserted or updated since version ``after`` up to ``upto`` (``None``: the latest).

    One row per changed row, repeats included: ``change``, the user and time, which
    a merge on them never alters, and old and new values side by side. Inserted
    rows have no old values. A row inserted and then updated in between is an insert.
    """
    changed = table.changes(after, table.current_version() if upto is None else upto)
    sides = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in EVENT_COLUMNS if c not in USER_TIME_KEYS for side in ("old", "new")]
    return changed.select("change", *[f"new.{c}" for c in USER_TIME_KEYS], *sides)


def load_history(table: VersionedTable) -> DataFrame:
    """One row per version: time, operation and row metrics."""
    return table.log().select(
        "version", "timestamp", "operation", "rows_inserted", "rows_updated", "rows_total"
    ).orderBy("version")


def version_row_counts(table: VersionedTable) -> DataFrame:
    """Rows now, rows at version 0 and their difference, in one pass over both versions."""
    now = table.read_current().select(F.lit(True).alias("_now"))
    first = table.read_version(0).select(F.lit(False).alias("_now"))
    counts = now.unionByName(first).agg(
        F.count_if(F.col("_now")).alias("current_rows"),
        F.count_if(~F.col("_now")).alias("version0_rows"),
    )
    return counts.select(
        "current_rows", "version0_rows", (F.col("current_rows") - F.col("version0_rows")).alias("added_rows")
    )


def retain(table: VersionedTable, now: dt.datetime, retain_hours: float = RETAIN_HOURS) -> DataFrame:
    """Purge history needed only by versions superseded before ``now - retain_hours``.

    Returns ``version, readable_rows`` for every version still readable.
    """
    table.purge_before(now, retain_hours)
    return table.readable_row_counts()


# ------------------------------------------------------------ incremental gold


class DailyGold:
    """Gold daily metrics stored by ``event_date`` partition under ``path``.

    Each refresh rewrites only the partitions of the dates it recomputes
    (dynamic partition overwrite) and leaves every other partition unwritten.
    A recomputed date left without valid events is rewritten as a single
    marker row with NULL metrics, which :meth:`read` leaves out, so no file is
    ever deleted. ``refreshed/`` records the versions already folded in, so a
    restart continues with the next one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.data = f"{self.path}/data"

    def _write(self, rows: DataFrame) -> None:
        (
            rows.select(*DAILY_COLUMNS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date")
            .parquet(self.data)
        )

    def refreshed_versions(self) -> set[int]:
        log = f"{self.path}/refreshed"
        if not path_exists(self.spark, log):
            return set()
        return {int(r[0]) for r in self.spark.read.schema(_REFRESH_SCHEMA).parquet(log).select("version").collect()}

    def _mark(self, version: int, dates: int) -> None:
        self.spark.createDataFrame([(version, dates)], _REFRESH_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.path}/refreshed"
        )

    def start(self, events: DataFrame) -> None:
        """Build the table from scratch over ``events`` (version 0)."""
        if 0 in self.refreshed_versions():
            return
        self._write(daily_metrics(events))
        self._mark(0, -1)

    def refresh(self, table: VersionedTable) -> list[int]:
        """Fold every version made by a batch and not yet refreshed into the table, in order.

        What changed in versions that retention has purged is no longer known. If
        any of them is still to be folded in, all dates are computed anew from the
        oldest version that can be read.
        """
        done = self.refreshed_versions()
        pending = [version for version, _batch in table.batch_versions() if version not in done]
        oldest = table.oldest_readable()
        folded = [version for version in pending if version <= oldest]
        if folded:
            fresh = daily_metrics(table.read_version(oldest))
            known = {r[0] for r in self.read().select("event_date").collect()} | {r[0] for r in fresh.select("event_date").collect()}
            self._write(self.spark.createDataFrame([(d,) for d in sorted(known)], "event_date date").join(fresh, "event_date", "left"))
            for version in folded:
                self._mark(version, -1)
        for version in pending[len(folded):]:
            # Dates of one batch: bounded by the calendar, not by the data.
            dates = table.changed_dates(version)
            if dates:
                fresh = daily_metrics(table.read_version_dates(version, dates))
                touched = self.spark.createDataFrame([(d,) for d in dates], "event_date date")
                self._write(touched.join(fresh, "event_date", "left"))
            self._mark(version, len(dates))
            folded.append(version)
        return folded

    def read(self) -> DataFrame:
        stored = self.spark.read.parquet(self.data)
        return stored.where(F.col("daily_revenue").isNotNull()).select(*DAILY_COLUMNS)
