"""Streaming versions of ingestion, counting, dedup, windowed revenue and upserts.

Every query reads a folder (or file) of Parquet as a file stream and keeps its
progress and state in a checkpoint folder the caller passes, normally below the
shared ``spark.checkpoint.dir``. A stopped query restarted on the same
checkpoint resumes where it stopped, and every sink is written so that a
replayed micro-batch leaves the same result:

* ``foreachBatch`` sinks write each micro-batch into its own folder
  ``micro_batch=<id>`` with overwrite (a replay rewrites the same folder), or
  skip correction batches already applied;
* a complete aggregate also goes to a folder of its own each time, and
  :func:`read_latest` reads the newest that is complete, so readers always find one.

With ``available_now`` (the default) a job drains whatever is present now and
stops; otherwise it returns the running query for continuous use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from clickflow.functions.columns import MONEY, least_row, product_name
from clickflow.operators.dedup import keep_least_per_key
from clickflow.plans.corrections import SESSION_TIME_KEYS, INITIAL_LOAD_TIME
from clickflow.plans.versioned import VersionedTable
from clickflow.schema import EVENT_COLUMNS, EVENT_SCHEMA, LANDING_SCHEMA
from clickflow.session import complete_folders, delete_path, is_file, path_exists, subfolders
from clickflow.sources import landing
from clickflow.sources.tables import typed_updates

BATCH_COLUMN = "micro_batch"
_DAY = "day"
_SILVER_SCHEMA = StructType([*EVENT_SCHEMA.fields, StructField("product_name", StringType())])


def read_stream(
    spark: SparkSession, source: str, files_per_trigger: int | None = None, schema: StructType | None = None
) -> DataFrame:
    """``source`` as a Parquet file stream with ``schema``, by default the one its files declare.

    A folder streams every file that lands in it; a single file streams that
    file (its folder, filtered to the file's name).
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(source).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def event_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The click log as a stream, typed like the batch reader."""
    types = {f.name: f.dataType for f in EVENT_SCHEMA.fields}
    df = read_stream(spark, source, files_per_trigger)
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in EVENT_COLUMNS])


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _writer(df: DataFrame, checkpoint: str, available_now: bool, name: str):
    w = df.writeStream.option("checkpointLocation", checkpoint).queryName(name)
    return w.trigger(availableNow=True) if available_now else w


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a ``micro_batch=<id>`` folder set, without the batch column."""
    return spark.read.parquet(path).drop(BATCH_COLUMN)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


class _Snapshots:
    """Writes a whole result per micro-batch and removes those that it wrote itself, but for the last two."""

    def __init__(self, path: str) -> None:
        self.path = path
        self.written: list[int] = []

    def __call__(self, result: DataFrame, batch_id: int) -> None:
        _write_batch(result, self.path, batch_id)
        self.written.append(batch_id)
        if len(self.written) > 2:
            delete_path(result.sparkSession, f"{self.path}/{BATCH_COLUMN}={self.written.pop(0)}")


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result below ``path``."""
    return spark.read.parquet(f"{path}/{BATCH_COLUMN}={complete_folders(spark, path, f'{BATCH_COLUMN}=')[-1]}")


# ------------------------------------------------------------ landing -> bronze


def landed_lines(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines as a stream; the folder may still be empty."""
    return read_stream(spark, source, files_per_trigger, LANDING_SCHEMA)


def landing_to_bronze(
    spark: SparkSession,
    source: str,
    bronze: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Type landed lines as they arrive: good rows to ``bronze``, bad lines with reasons to ``quarantine``."""
    lines = landed_lines(spark, source, files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = landing.parse_lines(batch).persist()
        _write_batch(landing.quarantined_lines(parsed), quarantine, batch_id)
        _write_batch(landing.good_lines(parsed), bronze, batch_id)
        parsed.unpersist()

    query = _writer(lines, checkpoint, available_now, "landing_to_bronze").foreachBatch(write).start()
    return _finish(query, available_now)


def landing_file_audit(
    spark: SparkSession,
    source: str,
    audit: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per landed file the counts of :func:`clickflow.sources.landing.file_audit`, kept current as lines arrive.

    A file's lines may come in several portions. Which line numbers were seen is
    part of the state, spread over all tasks by file and number, so a line that
    comes again in a later portion still counts as repeated.
    """
    lines = landing.audited_lines(landing.parse_lines(landed_lines(spark, source, files_per_trigger)))
    numbers = landed_lines(spark, source, files_per_trigger).where(F.col("line_no").isNotNull())
    zero = F.lit(0)
    seen = numbers.select("source_file", "line_no").dropDuplicates().select(
        "source_file", "line_no", zero.alias("n"), zero.alias("h"), zero.alias("r"), zero.alias("l"), F.lit(1).alias("d")
    )
    counted = landing.audit_of(lines.withColumn("d", zero).unionByName(seen), F.sum("d"))
    query = _writer(counted, checkpoint, available_now, "landing_file_audit").outputMode("complete")
    return _finish(query.foreachBatch(_Snapshots(audit)).start(), available_now)


# ------------------------------------------------------------ running counts


def event_type_counts(
    spark: SparkSession,
    source: str,
    counts: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running rows per event type, written whole after each micro-batch."""
    agg = event_stream(spark, source, files_per_trigger).groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))

    query = _writer(agg, checkpoint, available_now, "event_type_counts").outputMode("complete").foreachBatch(_Snapshots(counts))
    return _finish(query.start(), available_now)


# ------------------------------------------------------------ dedup silver


def session_dedup_silver(
    spark: SparkSession,
    source: str,
    silver: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
    late_limit: str | None = None,
) -> StreamingQuery:
    """Positive-price events, one per (user_session, event_time): the key's least row.

    The state holds the least row seen per key, so a late row that sorts first
    replaces the earlier choice and the result equals the batch silver however
    the rows arrive. Each micro-batch writes the keys whose row changed below
    ``changes``; once the stream has caught up they are merged into ``table``,
    which holds each key once. Without ``late_limit`` no row is dropped for
    lateness and key state lives as long as the checkpoint; with it (for example
    ``'7 days'``), keys older than the watermark are finalised and their state dropped.
    """
    events = event_stream(spark, source, files_per_trigger).where(F.col("price") > 0)
    if late_limit:
        events = events.withWatermark("event_time", late_limit)
    least = events.groupBy(*SESSION_TIME_KEYS).agg(F.min(least_row(EVENT_COLUMNS)).alias("_least"))
    rows = least.select(*[F.col(f"_least.{c}").alias(c) for c in EVENT_COLUMNS]).withColumn("product_name", product_name())

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{silver}/changes", batch_id)

    query = _writer(rows, checkpoint, available_now, "session_dedup_silver").outputMode("update").foreachBatch(write).start()
    _finish(query, available_now)
    if available_now:
        merge_silver_changes(spark, silver)
    return query


def _merged_dates(spark: SparkSession, silver: str) -> dict[str, str]:
    """The newest folder of each event date in the silver table."""
    newest = {}
    for batch in complete_folders(spark, f"{silver}/table", f"{BATCH_COLUMN}="):
        folder = f"{silver}/table/{BATCH_COLUMN}={batch}"
        newest |= {day: f"{folder}/{day}" for day in subfolders(spark, folder, f"{_DAY}=")}
    return newest


def _silver_sides(spark: SparkSession, silver: str) -> tuple[DataFrame, DataFrame, int | None]:
    """The silver rows of event dates without and with changes that aren't merged yet, and the last such micro-batch.

    A key's event time gives its date, so changes leave the other dates alone. Later
    versions of a key only ever sort lower: the least row of table and changes is the
    latest. Rows are put in order of time first, which also brings together each key's
    rows and leaves few tasks writing to one date.
    """
    merged = complete_folders(spark, f"{silver}/table", f"{BATCH_COLUMN}=")
    newer = [b for b in complete_folders(spark, f"{silver}/changes", f"{BATCH_COLUMN}=") if not merged or b > merged[-1]]

    def read(paths: list[str]) -> DataFrame:
        return spark.read.schema(_SILVER_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], _SILVER_SCHEMA)

    table, changes = _merged_dates(spark, silver), read([f"{silver}/changes/{BATCH_COLUMN}={b}" for b in newer])
    # As many as days on the calendar.
    days = {f"{_DAY}={r[0] or '__HIVE_DEFAULT_PARTITION__'}" for r in changes.select(F.to_date("event_time")).distinct().collect()}
    rows = read([path for day, path in table.items() if day in days]).unionByName(changes)
    touched = keep_least_per_key(rows.repartitionByRange("event_time", "user_session"), SESSION_TIME_KEYS)
    return read([path for day, path in table.items() if day not in days]), touched, newer[-1] if newer else None


def merge_silver_changes(spark: SparkSession, silver: str) -> None:
    """Merge all changes into the silver table, writing anew only the event dates that they touch.

    A continuous stream's owner runs this now and then.
    """
    _, touched, last = _silver_sides(spark, silver)
    if last is not None:
        dated = touched.withColumn(_DAY, F.to_date("event_time"))
        dated.write.mode("overwrite").partitionBy(_DAY).parquet(f"{silver}/table/{BATCH_COLUMN}={last}")


def read_dedup_silver(spark: SparkSession, silver: str) -> DataFrame:
    """The streamed silver: every key's least row so far, with product_name."""
    settled, touched, last = _silver_sides(spark, silver)
    return settled if last is None else settled.unionByName(touched)


# ------------------------------------------------------------ hourly revenue


def hourly_revenue(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Purchases and revenue per one-hour event-time window, late rows counted in their window.

    One state row per hour holding a purchase: the state grows with the time
    span, not with the rows, so the complete table is written each batch.
    """
    purchases = event_stream(spark, source, files_per_trigger).where(F.col("event_type") == "purchase")
    agg = purchases.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(F.col("price").cast(MONEY)).alias("revenue")
    )
    shaped = agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "purchases",
        F.col("revenue").cast("double").alias("revenue"),
    )

    query = _writer(shaped, checkpoint, available_now, "hourly_revenue").outputMode("complete").foreachBatch(_Snapshots(out))
    return _finish(query.start(), available_now)


# ------------------------------------------------------------ upserts


class LateRowsError(RuntimeError):
    """Rows arrived for a correction batch that was already closed."""


def _apply_complete(spark: SparkSession, table: VersionedTable, arrived: str, close: bool) -> None:
    """Apply arrived batches in order; the newest one may lack rows and waits, unless ``close``."""
    if path_exists(spark, arrived):
        rows = spark.read.parquet(arrived).drop(BATCH_COLUMN)
        newest = rows.agg(F.max("batch_id")).first()[0]
        if newest is not None:
            table.apply_batches(rows.where(F.col("batch_id") < newest + int(close)), SESSION_TIME_KEYS)


def upsert_batches(
    spark: SparkSession,
    events: DataFrame,
    source: str,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
    close: bool = True,
) -> tuple[StreamingQuery, VersionedTable]:
    """Merge correction batches into the versioned click log at ``root`` as they arrive.

    A batch may be spread over several files and micro-batches. Its rows are kept
    until a row of a later batch arrives, and then applied together. A job that
    drains what is present also applies the last batch; with ``close=False`` it
    leaves that one open for rows still to come. Rows for a batch already applied
    or rejected raise :class:`LateRowsError`. Replaying a micro-batch changes nothing.
    """
    table = VersionedTable(spark, root, EVENT_COLUMNS)
    if not path_exists(spark, f"{root}/log"):
        table.create(events, INITIAL_LOAD_TIME)
    typed = typed_updates(read_stream(spark, source, files_per_trigger))
    arrived = f"{root}/arrived"

    def write(batch: DataFrame, number: int) -> None:
        folder = f"{arrived}/{BATCH_COLUMN}={number}"
        if not path_exists(spark, f"{folder}/_SUCCESS"):
            ids = {r[0] for r in batch.select("batch_id").distinct().collect()}
            if late := ids & table.processed_batches():
                raise LateRowsError(f"rows arrived for closed correction batches {sorted(late)}")
            batch.write.mode("overwrite").parquet(folder)
        _apply_complete(spark, table, arrived, close=False)

    query = _writer(typed, checkpoint, available_now, "upsert_batches").foreachBatch(write).start()
    _finish(query, available_now)
    if available_now and close:
        _apply_complete(spark, table, arrived, close=True)
    return query, table
