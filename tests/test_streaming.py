"""Streaming jobs: stopped part-way, restarted from the checkpoint, equal to the batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickflow import jobs
from clickflow.plans import corrections, layers
from clickflow.session import complete_folders, new_work_dir, subfolders
from clickflow.sources import landing
from clickflow.sources.tables import read_events, read_landing, read_updates
from clickflow.streaming import jobs as streams

CHUNKS = 6


def _land(df, folder: str, part: int, key) -> None:
    """Write the rows of chunk ``part`` (by ``key``) as one more file in ``folder``."""
    df.where(key == part).coalesce(1).write.mode("append").parquet(folder)


def _chunk_key(df):
    return F.abs(F.xxhash64(*df.columns)) % CHUNKS


def _same(a, b) -> None:
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def events(spark, small_dir):
    return read_events(spark, small_dir)


def _two_runs(spark, df, start, **kw):
    """Land half the chunks, run to completion, land the rest, restart on the same checkpoint."""
    root = new_work_dir(spark, "test_stream")
    folder, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    key = _chunk_key(df)
    for part in range(CHUNKS // 2):
        _land(df, folder, part, key)
    start(spark, folder, checkpoint=checkpoint, files_per_trigger=1, root=root, **kw)
    for part in range(CHUNKS // 2, CHUNKS):
        _land(df, folder, part, key)
    start(spark, folder, checkpoint=checkpoint, files_per_trigger=1, root=root, **kw)
    # A third run with nothing new changes nothing.
    start(spark, folder, checkpoint=checkpoint, files_per_trigger=1, root=root, **kw)
    return root


def test_event_type_counts_survive_restart(spark, events):
    def start(spark, folder, checkpoint, files_per_trigger, root):
        streams.event_type_counts(spark, folder, f"{root}/counts", checkpoint, files_per_trigger=files_per_trigger)

    root = _two_runs(spark, events, start)
    _same(streams.read_latest(spark, f"{root}/counts"), events.groupBy("event_type").agg(F.count(F.lit(1)).alias("count")))


def test_hourly_revenue_counts_late_rows(spark, events):
    def start(spark, folder, checkpoint, files_per_trigger, root):
        streams.hourly_revenue(spark, folder, f"{root}/hourly", checkpoint, files_per_trigger=files_per_trigger)

    root = _two_runs(spark, events, start)
    got = streams.read_latest(spark, f"{root}/hourly")
    want = (
        events.where("event_type = 'purchase'")
        .groupBy(F.date_trunc("hour", "event_time").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum(F.col("price").cast("decimal(18,2)")).cast("double").alias("revenue"))
        .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "purchases", "revenue")
    )
    _same(got, want)


def test_dedup_silver_keeps_one_row_per_key(spark, events):
    def start(spark, folder, checkpoint, files_per_trigger, root):
        streams.session_dedup_silver(spark, folder, f"{root}/silver", checkpoint, files_per_trigger=files_per_trigger)

    root = _two_runs(spark, events, start)
    got = streams.read_dedup_silver(spark, f"{root}/silver")
    want = layers.product_silver(layers.stamp(events, None))
    keys = ["user_session", "event_time"]
    assert got.count() == want.count()
    assert got.groupBy(*keys).count().where("count > 1").count() == 0
    _same(got, want.drop("ingestion_ts"))
    assert "changes" not in " ".join(got.inputFiles())  # all are merged


def test_late_rows_rewrite_only_their_dates(spark, events):
    root = new_work_dir(spark, "test_stream")
    days = events.where("event_time >= '2024-11-01' AND event_time < '2024-11-08'")
    late = F.to_date("event_time").isin("2024-11-02", "2024-11-05") & (F.xxhash64("user_session") % 2 == 0)
    for part in (~late, late):
        days.where(part | part.isNull()).write.mode("append").parquet(f"{root}/landing")
        streams.session_dedup_silver(spark, f"{root}/landing", f"{root}/silver", f"{root}/checkpoint")
    first, second = complete_folders(spark, f"{root}/silver/table", "micro_batch=")
    assert len(subfolders(spark, f"{root}/silver/table/micro_batch={first}", "day=")) == 7
    assert sorted(subfolders(spark, f"{root}/silver/table/micro_batch={second}", "day=")) == ["day=2024-11-02", "day=2024-11-05"]
    _same(streams.read_dedup_silver(spark, f"{root}/silver"), layers.product_silver(layers.stamp(days, None)).drop("ingestion_ts"))


def test_file_audit_counts_lines_that_come_in_portions(spark, small_dir):
    lines = read_landing(spark, small_dir)
    lines = lines.unionByName(lines.where("line_no % 5 = 0").withColumn("event_type", F.lit("view")))

    def start(spark, folder, checkpoint, files_per_trigger, root):
        streams.landing_file_audit(spark, folder, f"{root}/audit", checkpoint, files_per_trigger=files_per_trigger)

    root = _two_runs(spark, lines, start)
    _same(streams.read_latest(spark, f"{root}/audit"), landing.file_audit(landing.parse_lines(lines)))


def test_landing_to_bronze_resumes_exactly_once(spark, small_dir):
    lines = read_landing(spark, small_dir)

    def start(spark, folder, checkpoint, files_per_trigger, root):
        streams.landing_to_bronze(
            spark, folder, f"{root}/bronze", f"{root}/quarantine", checkpoint, files_per_trigger=files_per_trigger
        )

    root = _two_runs(spark, lines, start)
    parsed = landing.parse_lines(lines)
    _same(streams.read_batches(spark, f"{root}/bronze"), landing.good_lines(parsed))
    _same(streams.read_batches(spark, f"{root}/quarantine"), landing.quarantined_lines(parsed))


def test_upsert_stream_applies_each_batch_once(spark, small_dir):
    updates = read_updates(spark, small_dir)
    events = read_events(spark, small_dir)
    root = new_work_dir(spark, "test_stream_upsert")
    folder, checkpoint = f"{root}/updates", f"{root}/checkpoint"
    ids = sorted(r[0] for r in updates.select("batch_id").distinct().collect())
    for i, bid in enumerate(ids):
        updates.where(F.col("batch_id") == bid).coalesce(1).write.mode("append").parquet(folder)
        if i in (1, len(ids) - 1):
            # Run after the second batch landed and again at the end: a stop and a restart.
            _, table = streams.upsert_batches(spark, events, folder, f"{root}/table", checkpoint, files_per_trigger=1)
    _same(table.read_current(), jobs.upsert_batches_by_session_time(spark, small_dir))
    assert len(table.processed_batches()) == len(ids)


def test_registered_stream_jobs_read_the_table_file(spark, small_dir):
    assert os.path.isfile(os.path.join(small_dir, "shop_events.parquet"))
    counts = jobs.stream_event_type_counts(spark, small_dir)
    _same(counts, read_events(spark, small_dir).groupBy("event_type").agg(F.count(F.lit(1)).alias("count")))


def test_batch_spread_over_files_is_applied_whole(spark, small_dir):
    updates = read_updates(spark, small_dir).where("batch_id <= 2")
    events = read_events(spark, small_dir).where("event_time >= '2024-11-20'")
    root = new_work_dir(spark, "test_stream_split")
    folder, checkpoint = f"{root}/updates", f"{root}/checkpoint"
    half = F.pmod(F.xxhash64(*updates.columns), F.lit(2))
    ids = sorted(r[0] for r in updates.select("batch_id").distinct().collect())
    for batch in ids:
        for part in (0, 1):
            updates.where((F.col("batch_id") == batch) & (half == part)).coalesce(1).write.mode("append").parquet(folder)
            if (batch, part) == (ids[0], 0):  # a stop in the middle of a batch
                streams.upsert_batches(spark, events, folder, f"{root}/table", checkpoint, files_per_trigger=1, close=False)
    _, table = streams.upsert_batches(spark, events, folder, f"{root}/table", checkpoint, files_per_trigger=1)
    _same(table.read_current(), corrections.corrected_table(spark, events, updates, f"{root}/whole").read_current())
    updates.where(F.col("batch_id") == ids[0]).limit(1).write.mode("append").parquet(folder)
    with pytest.raises(Exception, match="closed correction batches"):
        streams.upsert_batches(spark, events, folder, f"{root}/table", checkpoint)
