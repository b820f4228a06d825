"""A click-log table with numbered versions, as-of reads and retention.

The table lives in one folder and keeps history as plain data:

* ``base_<h>/``   every row visible at version ``h`` (the oldest readable
                  version), partitioned by event date;
* ``rows/_cv=<v>/``    rows added by version ``v``: replacements of updated
                       rows and inserted rows;
* ``closed/_cv=<v>/``  the rows version ``v`` replaced, as they were;
* ``log/``        one row per version: time, operation, row metrics, batch;
* ``rejected/``   one row per rejected batch, with the reason;
* ``retention/``  one row per retention run: the new oldest readable version.

Every stored row carries its identity ``(_v, _rid)``: the version that added
it and a number unique within that version. A replacement also carries the
identity of the row first inserted in its place, ``(_first_v, _first_rid)``, so
what became of a row between two versions is known from the changes alone. Reading version ``v`` is the base
plus the rows added after it up to ``v``, minus the rows closed by then: a
union and one anti join against the closed identities, which are as few as
the updated rows.

A version's files are written before its log row, and reads only consider
versions present in the log, so a run that dies half-way leaves no visible
trace and rerunning it overwrites its partial files. Applying correction
batches is idempotent: batches already logged or rejected are skipped.

Only the event dates a batch touches are read from the table when merging it,
because the merge key contains the event time and an event's date follows
from its time.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.operators.merge import matched_rows, unmatched_source
from clickflow.session import delete_path, files_kept_open, in_utc, path_exists

_V = "_v"
_RID = "_rid"
_FIRST_V = "_first_v"
_FIRST_RID = "_first_rid"
_IDENTITY = [_V, _RID, _FIRST_V, _FIRST_RID]
_DATE = "_date"
_CV = "_cv"
_CHANGE = "_change"
_ALIKE = "_alike"

#: Operation of versions that :meth:`VersionedTable.append` made.
APPEND = "APPEND"

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("operation", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("rows_updated", T.LongType()),
        T.StructField("rows_total", T.LongType()),
    ]
)

REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("batch_time", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("conflicting_keys", T.LongType()),
    ]
)

RETENTION_SCHEMA = T.StructType(
    [
        T.StructField("oldest_version", T.LongType()),
        T.StructField("run_at", T.TimestampType()),
        T.StructField("cutoff", T.TimestampType()),
    ]
)


class VersionNotReadableError(LookupError):
    """The version does not exist, or retention has purged the data it needs."""


class BatchRejectedError(ValueError):
    """A batch would update one target row from two source rows."""


class VersionedTable:
    """Handle on a versioned table stored under ``root``; ``columns`` are the payload."""

    def __init__(self, spark: SparkSession, root: str, columns: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.columns = list(columns)
        # Folders this handle wrote; retention deletes superseded folders only from this set.
        self._made: set[str] = set()
        # A base never changes once written, so its files are listed once.
        self._bases: dict[int, DataFrame] = {}

    # ---------------------------------------------------------- metadata

    def _meta(self, name: str, schema: T.StructType) -> DataFrame:
        path = f"{self.root}/{name}"
        if path_exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def log(self) -> DataFrame:
        """One row per committed version."""
        return self._meta("log", LOG_SCHEMA)

    def rejected(self) -> DataFrame:
        return self._meta("rejected", REJECTED_SCHEMA)

    def _versions(self) -> list[tuple[int, int]]:
        """Each version with its row count; one row per load, so few whatever the table size."""
        rows = self.log().select("version", "rows_total").orderBy("version").collect()
        return [(r["version"], r["rows_total"]) for r in rows]

    def _newest_at(self, when: dt.datetime) -> int | None:
        """The highest version made at or before ``when``; Spark compares the instants."""
        return self.log().where(F.col("timestamp") <= F.lit(in_utc(when))).agg(F.max("version")).first()[0]

    def oldest_readable(self) -> int:
        rows = self._meta("retention", RETENTION_SCHEMA).agg(F.max("oldest_version")).collect()
        return int(rows[0][0]) if rows and rows[0][0] is not None else 0

    def current_version(self) -> int:
        versions = self._versions()
        if not versions:
            raise VersionNotReadableError(f"table at {self.root} has no version yet")
        return versions[-1][0]

    def _write(self, df: DataFrame, path: str, partition_by: str | None = None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        with files_kept_open(self.spark):
            writer.parquet(path)
        self._made.add(path)

    def _append_meta(self, name: str, schema: T.StructType, row: tuple) -> None:
        self.spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")

    # ---------------------------------------------------------- reads

    def _base(self, h: int) -> DataFrame:
        if h not in self._bases:
            self._bases[h] = self.spark.read.parquet(f"{self.root}/base_{h}")
        return self._bases[h]

    def _kind_schema(self, kind: str) -> T.StructType:
        """Stored schema of ``rows`` or ``closed``, so an emptied folder still reads."""
        base = self._base(self.oldest_readable()).schema
        fields = {f.name: f for f in base.fields}
        extra = [T.StructField(_CHANGE, T.StringType())] if kind == "rows" else []
        return T.StructType(
            [fields[n] for n in [*self.columns, *_IDENTITY]] + extra + [fields[_DATE], T.StructField(_CV, T.IntegerType())]
        )

    def _read_kind(self, kind: str) -> DataFrame | None:
        path = f"{self.root}/{kind}"
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema(self._kind_schema(kind)).option("basePath", path).parquet(path)

    def _changes(self, kind: str, after: int, upto: int) -> DataFrame | None:
        if upto <= after:
            return None
        df = self._read_kind(kind)
        if df is None:
            return None
        return df.where((F.col(_CV) > after) & (F.col(_CV) <= upto)).drop(_CV)

    def _check_readable(self, v: int) -> None:
        known = {ver for ver, _ in self._versions()}
        if v not in known:
            raise VersionNotReadableError(f"version {v} does not exist")
        oldest = self.oldest_readable()
        if v < oldest:
            raise VersionNotReadableError(f"version {v} was purged by retention; the oldest readable is {oldest}")

    def _with_identity(self, v: int) -> DataFrame:
        h = self.oldest_readable()
        rows = self._base(h).select(*self.columns, *_IDENTITY, _DATE)
        added = self._changes("rows", h, v)
        closed = self._changes("closed", h, v)
        if added is not None:
            rows = rows.unionByName(added.select(*self.columns, *_IDENTITY, _DATE))
        if closed is not None:
            rows = rows.join(closed.select(_V, _RID), on=[_V, _RID], how="left_anti")
        return rows

    def read_version(self, v: int) -> DataFrame:
        """Exactly the rows of the table right after version ``v``."""
        self._check_readable(v)
        return self._with_identity(v).select(*self.columns)

    def read_version_dates(self, v: int, dates: list[dt.date]) -> DataFrame:
        """The rows of version ``v`` whose event date is one of ``dates``.

        The base is partitioned by event date, so only those partitions are read.
        """
        self._check_readable(v)
        rows = self._with_identity(v)
        return rows.where(F.col(_DATE).isin(dates)).select(*self.columns)

    def changed_dates(self, v: int) -> list[dt.date]:
        """Event dates of the rows version ``v`` replaced and of the rows it added.

        Bounded by the calendar span of a batch, so collecting them is cheap.
        """
        parts = []
        for kind in ("rows", "closed"):
            df = self._changes(kind, v - 1, v)
            if df is not None:
                parts.append(df.select(_DATE))
        if not parts:
            return []
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return sorted(r[0] for r in out.distinct().collect() if r[0] is not None)

    def version_at(self, ts: dt.datetime) -> int:
        """The highest version whose time is at or before ``ts``."""
        version = self._newest_at(ts)
        if version is None:
            raise VersionNotReadableError(f"no version exists at or before {ts}")
        return version

    def read_at(self, ts: dt.datetime) -> DataFrame:
        return self.read_version(self.version_at(ts))

    def read_current(self) -> DataFrame:
        return self.read_version(self.current_version())

    def changes(self, after: int, upto: int) -> DataFrame:
        """Rows of version ``upto`` that version ``after`` doesn't have, with the rows whose place they took.

        ``change`` is ``insert`` or ``update``. ``old`` and ``new`` hold the table's columns;
        ``old`` is NULL for inserts. Only what changed in between is read, not the table.
        """
        for v in (after, upto):
            self._check_readable(v)
        if after >= upto:
            raise ValueError(f"version {after} isn't older than version {upto}")
        first = [_FIRST_V, _FIRST_RID]
        added, closed = self._changes("rows", after, upto), self._changes("closed", after, upto)
        there = added.join(closed.select(_V, _RID), [_V, _RID], "left_anti")
        # Rows of the older version that were replaced since then; later replacements of theirs left no other row.
        replaced = closed.where(F.col(_V) <= after)
        new = there.select(*first, F.struct(*self.columns).alias("new"))
        old = replaced.select(*first, F.struct(*self.columns).alias("old"))
        change = F.when(F.col(_FIRST_V) > after, "insert").otherwise("update")
        return new.join(old, first, "left").select(change.alias("change"), "old", "new")

    def differences(self, after: int, upto: int) -> DataFrame:
        """What turns version ``after`` into ``upto``: rows added with ``sign`` 1 and rows taken away with -1.

        A row that came and went in between is there with both signs, so sums come out right.
        """
        for v in (after, upto):
            self._check_readable(v)
        sides = [(self._changes("rows", after, upto), 1), (self._changes("closed", after, upto), -1)]
        signed = [rows.select(*self.columns, F.lit(sign).alias("sign")) for rows, sign in sides if rows is not None]
        return reduce(DataFrame.unionByName, signed) if signed else self._base(self.oldest_readable()).limit(0).select(*self.columns, F.lit(1).alias("sign"))

    # ---------------------------------------------------------- writes

    def create(self, rows: DataFrame, at: dt.datetime) -> None:
        """Version 0: overwrite with ``rows``."""
        if path_exists(self.spark, f"{self.root}/log"):
            raise RuntimeError(f"table at {self.root} already exists")
        stored = rows.select(*self.columns).withColumns(
            {_V: F.lit(0).cast("long"), _RID: F.monotonically_increasing_id(), _DATE: F.to_date("event_time")}
        )
        stored = stored.withColumns({_FIRST_V: F.col(_V), _FIRST_RID: F.col(_RID)})
        self._write(stored, f"{self.root}/base_0", _DATE)
        total = self._base(0).count()
        self._append_meta("log", LOG_SCHEMA, (0, in_utc(at), "WRITE", None, total, 0, total))

    def _touched_dates(self, source: DataFrame) -> list[dt.date]:
        # Dates of a batch are bounded by the calendar, not by the data size.
        return [r[0] for r in source.select(F.to_date("event_time")).distinct().collect() if r[0] is not None]

    def merge_batch(self, source: DataFrame, keys: list[str], at: dt.datetime, batch_id: int | None = None) -> int:
        """Upsert ``source`` on ``keys`` as a new version; return it.

        Raises ``BatchRejectedError`` (after recording the rejection) when a
        target row matches two source rows; the table is then unchanged.
        """
        versions = self._versions()
        prev, prev_total = versions[-1]
        v = prev + 1
        src = source.select(*self.columns)
        dates = self._touched_dates(src)
        current = self._with_identity(prev)
        touched = current.where(F.col(_DATE).isin(dates)) if dates else current.limit(0)

        # The table is read once; conflicts, updates and inserts all come from the stored matches.
        # Rows are counted as they are written.
        staging = f"{self.root}/staging/v={v}"
        alike = F.count(F.lit(1)).over(Window.partitionBy(*keys))
        found = Observation()
        matched = matched_rows(touched, src.withColumn(_ALIKE, alike), keys).observe(
            found, F.count(F.lit(1)).alias("updated"), F.count_if(F.col(f"s_{_ALIKE}") > 1).alias("conflicting")
        )
        self._write(matched, f"{staging}/matched")
        matched = self.spark.read.schema(matched.schema).parquet(f"{staging}/matched")
        if found.get.get("conflicting"):
            conflicts = matched.where(F.col(f"s_{_ALIKE}") > 1).select(*[f"s_{k}" for k in keys]).distinct().count()
            self._append_meta(
                "rejected",
                REJECTED_SCHEMA,
                (batch_id, in_utc(at), "a target row matches two or more source rows", int(conflicts)),
            )
            raise BatchRejectedError(f"batch {batch_id} rejected: {conflicts} keys match a target row more than once")

        closed = matched.select(*[F.col(f"t_{c}").alias(c) for c in [*self.columns, *_IDENTITY, _DATE]])
        self._write(closed, f"{self.root}/closed/{_CV}={v}")

        first = [_FIRST_V, _FIRST_RID]
        replacements = matched.select(
            *[F.col(f"s_{c}").alias(c) for c in self.columns], *[F.col(f"t_{c}").alias(c) for c in first], F.lit("update").alias(_CHANGE)
        )
        hit_keys = matched.select(*[F.col(f"s_{k}").alias(k) for k in keys])
        inserted = unmatched_source(src, hit_keys, keys).withColumn(_CHANGE, F.lit("insert"))
        ins = self._add_rows(replacements.unionByName(inserted, allowMissingColumns=True), v)
        upd = found.get.get("updated") or 0
        self._append_meta("log", LOG_SCHEMA, (v, in_utc(at), "MERGE", batch_id, ins, upd, prev_total + ins))
        return v

    def _add_rows(self, rows: DataFrame, v: int) -> int:
        """Store the rows that version ``v`` adds; return how many of them are inserts."""
        written = Observation()
        added = rows.withColumns({_V: F.lit(v).cast("long"), _RID: F.monotonically_increasing_id(), _DATE: F.to_date("event_time")})
        added = added.withColumns({_FIRST_V: F.coalesce(_FIRST_V, _V), _FIRST_RID: F.coalesce(_FIRST_RID, _RID)})
        added = added.observe(written, F.count_if(F.col(_CHANGE) == "insert").alias("inserted"))
        self._write(added, f"{self.root}/rows/{_CV}={v}")
        return written.get.get("inserted") or 0

    def append(self, rows: DataFrame, at: dt.datetime) -> int:
        """Insert ``rows``, whatever the table holds already, as a new version; return it."""
        prev, prev_total = self._versions()[-1]
        v, unknown = prev + 1, F.lit(None).cast("long")
        inserted = rows.select(*self.columns, unknown.alias(_FIRST_V), unknown.alias(_FIRST_RID), F.lit("insert").alias(_CHANGE))
        ins = self._add_rows(inserted, v)
        self._append_meta("log", LOG_SCHEMA, (v, in_utc(at), APPEND, None, ins, 0, prev_total + ins))
        return v

    def processed_batches(self) -> set[int]:
        logged = self.log().where(F.col("batch_id").isNotNull()).select("batch_id")
        done = logged.unionByName(self.rejected().select("batch_id")).distinct().collect()
        return {int(r[0]) for r in done}

    def batch_versions(self) -> list[tuple[int, int]]:
        """``(version, batch_id)`` of every version a batch made, in version order."""
        rows = self.log().where(F.col("batch_id").isNotNull()).select("version", "batch_id").orderBy("version")
        return [(int(r[0]), int(r[1])) for r in rows.collect()]

    def apply_batches(self, updates: DataFrame, keys: list[str]) -> list[int]:
        """Apply each batch of ``updates`` not yet processed, in ``batch_id`` order.

        ``updates`` has ``batch_id``, ``batch_time`` and the payload columns, and
        all rows of each batch: a batch is applied once, as a whole.
        Rejected batches are recorded and skipped. Returns the new versions.
        """
        done = self.processed_batches()
        # One row per batch: bounded by the number of loads, not the data size.
        batches = updates.groupBy("batch_id").agg(F.unix_micros(F.min("batch_time")).alias("t")).orderBy("batch_id").collect()
        made = []
        for b in batches:
            bid = int(b["batch_id"])
            if bid in done:
                continue
            batch = updates.where(F.col("batch_id") == bid)
            try:
                at = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=b["t"])
                made.append(self.merge_batch(batch, keys, at, bid))
            except BatchRejectedError:
                continue
        return made

    def purge_before(self, now: dt.datetime, retain_hours: float = 168.0) -> int:
        """Make versions superseded more than ``retain_hours`` before ``now`` unreadable.

        With ``h`` the highest version at or before the cutoff, the rows
        visible at ``h`` become the new base; rows only older versions need are
        no longer part of the table. Their folders are deleted if this handle
        wrote them; :meth:`unused_folders` lists the others. Returns the oldest
        readable version.
        """
        cutoff = in_utc(now) - dt.timedelta(hours=retain_hours)
        oldest = self.oldest_readable()
        h = self._newest_at(cutoff)
        if h is None or h <= oldest:
            return oldest
        snapshot = self._with_identity(h)
        self._write(snapshot, f"{self.root}/base_{h}", _DATE)
        self._append_meta("retention", RETENTION_SCHEMA, (h, in_utc(now), cutoff))
        for path in self.unused_folders():
            if path in self._made:
                delete_path(self.spark, path)
                self._made.discard(path)
        return h

    def unused_folders(self) -> list[str]:
        """Folders that no readable version needs, for the owner of the storage to delete."""
        oldest = self.oldest_readable()
        bases = [f"base_{h}" for h in range(oldest)]
        changes = [f"{kind}/{_CV}={v}" for kind in ("rows", "closed") for v in range(1, oldest + 1)]
        matches = [f"staging/v={v}/matched" for v, _ in self._versions()]
        return [p for p in (f"{self.root}/{x}" for x in bases + changes + matches) if path_exists(self.spark, p)]

    def readable_row_counts(self) -> DataFrame:
        """``version, readable_rows`` for every readable version.

        The base is counted once; each later version adds its added rows and
        removes its closed rows, which always belonged to the previous version.
        """
        h = self.oldest_readable()
        base_rows = self._base(h).agg(F.count(F.lit(1)).alias("n")).select(F.lit(h).cast("long").alias("version"), "n")
        log = self.log().where(F.col("version") >= h).select("version")
        parts = [base_rows]
        adds = self._read_kind("rows")
        if adds is not None:
            adds = adds.where(F.col(_CV) > h)
            parts.append(adds.groupBy(F.col(_CV).cast("long").alias("version")).agg(F.count(F.lit(1)).alias("n")))
        dels = self._read_kind("closed")
        if dels is not None:
            dels = dels.where(F.col(_CV) > h)
            parts.append(dels.groupBy(F.col(_CV).cast("long").alias("version")).agg((-F.count(F.lit(1))).alias("n")))
        deltas = parts[0]
        for p in parts[1:]:
            deltas = deltas.unionByName(p)
        per_version = log.join(deltas.groupBy("version").agg(F.sum("n").alias("n")), "version", "left")
        running = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return per_version.select(
            "version", F.sum(F.coalesce(F.col("n"), F.lit(0))).over(running).cast("long").alias("readable_rows")
        )
