"""Clustered layouts: rows unchanged, fewer files, and min/max statistics that skip files."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickflow import jobs
from clickflow.operators.zorder import files_touched, with_zvalue
from clickflow.plans import clustered
from clickflow.session import new_work_dir
from clickflow.sources.storage import save_table
from clickflow.sources.tables import read_events


def _multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_zorder_keeps_rows_and_skips_files(spark, medium_dir):
    events = read_events(spark, medium_dir)
    root = new_work_dir(spark, "test_zorder")
    # Many small files, as a table that grew by small appends.
    save_table(events.repartition(40), "zorder_case", f"{root}/small", mode="overwrite")
    n = clustered.zorder_compact(spark, "zorder_case", ["event_type", "user_id"], f"{root}/z")
    table = spark.table("zorder_case")
    assert n < 40
    # The busiest account has a tenth of all rows, and still no file is far above the average.
    sizes = [r["count"] for r in table.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) < 2.5 * sum(sizes) / len(sizes)
    assert table.inputFiles() and len(table.inputFiles()) <= n
    assert _multiset(table) == _multiset(events)
    user = events.where(F.col("user_id").isNotNull()).groupBy("user_id").count().orderBy("count").first()["user_id"]
    hits, files = files_touched(table, "user_id", user)
    assert hits <= files // 2
    hits, files = files_touched(table, "event_type", "cart")
    assert hits <= files // 2


def test_file_count_follows_the_size(spark, small_dir, monkeypatch):
    monkeypatch.setattr(jobs, "LARGEST_STORED_FILE", 1000)
    monkeypatch.setattr(clustered.zorder_compact, "__defaults__", (2000,))
    table = jobs.zorder_compaction(spark, small_dir)
    assert len(table.inputFiles()) > 61
    assert table.count() == read_events(spark, small_dir).count()


def _rows_scanned(spark, df) -> int:
    """Rows that the scan of ``df`` gives to the filter above it."""
    df.collect()
    leaf = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return leaf.metrics().get("numOutputRows").get().value()


def test_absent_users_are_skipped_within_their_range(spark):
    """Only even users are stored, in no order, so ranges alone can't tell that an odd one is missing."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        users = spark.range(0, 600_000, 2, 1).select(F.xxhash64("id").alias("h"), F.col("id").alias("user_id")).orderBy("h").coalesce(1)
        scanned = {}
        for kind, options in (("plain", {}), ("bloom", clustered.bloom_filters(["user_id"]))):
            path = new_work_dir(spark, "test_bloom")
            users.write.options(**options).parquet(path)
            scanned[kind] = [_rows_scanned(spark, spark.read.parquet(path).where(F.col("user_id") == user)) for user in (300_000, 300_001)]
        assert scanned["plain"][1] > 0 and scanned["bloom"][0] > 0
        assert scanned["bloom"][1] == 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_zvalue_uses_both_columns(spark):
    rows = [(t, u) for t in ("a", "b", "c", "d") for u in range(64)] + [(None, None), ("a", None)]
    df = spark.createDataFrame(rows, "t string, u long")
    z = {(r["t"], r["u"]): r["_z"] for r in with_zvalue(df, ["t", "u"], bits=4).collect()}
    types = ["a", "b", "c", "d"]
    # Never decreasing in either column while the other stays fixed (buckets share values).
    assert all(z[(t, u)] <= z[(t, u + 1)] for t in types for u in range(63))
    assert all(z[(a, 5)] < z[(b, 5)] for a, b in zip(types, types[1:]))
    # Neither column dominates: each one's order is overruled by the other somewhere.
    assert any(z[(a, 63)] > z[(b, 0)] for a, b in zip(types, types[1:]))
    assert any(z[(b, 0)] > z[(a, 63)] for a, b in zip(types, types[1:])) or z[("d", 0)] > z[("a", 63)]
    assert any(z[(t, 0)] > z[(t2, 63)] for t in types for t2 in types if t2 < t)
    assert z[(None, None)] == 0


def test_partitioned_copy_is_created_once_and_clustered(spark, small_dir):
    spark.sql(f"DROP TABLE IF EXISTS {jobs.PARTITIONED_SILVER_TABLE}")
    first = jobs.partitioned_clustered_copy(spark, small_dir)
    silver = jobs.product_silver_of(spark, small_dir)
    assert first.columns == silver.columns
    assert _multiset(first) == _multiset(silver)
    # Within views, the largest partition, a user's rows lie in few files.
    user = silver.where("event_type = 'view' AND user_id IS NOT NULL").groupBy("user_id").count().orderBy("count", "user_id").first()["user_id"]
    hits, files = files_touched(first.where("event_type = 'view'"), "user_id", user)
    assert files > 1 and hits <= (files + 1) // 2
    parts = {f.split("event_type=")[1].split("/")[0] for f in spark.table(jobs.PARTITIONED_SILVER_TABLE).inputFiles()}
    assert parts == {r["event_type"] for r in silver.select("event_type").distinct().collect()}
    # A second run finds the table and keeps its rows, even given other data.
    again = jobs.partitioned_clustered_copy(spark, small_dir.replace("sf0.001", "odd"))
    assert again.count() == silver.count()
    spark.sql(f"DROP TABLE IF EXISTS {jobs.PARTITIONED_SILVER_TABLE}")


def test_lookup_follows_its_dataset(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        want = jobs.product_silver_of(spark, folder).where(F.col("user_id") == jobs.LOOKUP_USER).count()
        assert jobs.clustered_user_lookup(spark, folder).first()["event_count"] == want


def test_text_bounds_tell_long_prefixes_apart(spark):
    rows = [(f"a.common.prefix.{k:04d}", k) for k in range(512)]
    z = with_zvalue(spark.createDataFrame(rows, "t string, u long"), ["t"]).select("_z").distinct().count()
    assert z > 200


def test_lookup_counts_and_pushes_the_filter(spark, small_dir):
    spark.sql(f"DROP TABLE IF EXISTS {jobs.PARTITIONED_SILVER_TABLE}")
    silver = jobs.product_silver_of(spark, small_dir)
    user = silver.where("user_id IS NOT NULL").first()["user_id"]
    got = jobs.clustered_user_lookup(spark, small_dir, user).first()
    assert got["event_count"] == silver.where(F.col("user_id") == user).count()
    assert jobs.clustered_user_lookup(spark, small_dir, -1).first()["event_count"] == 0
    plan = jobs.clustered_user_lookup(spark, small_dir, user)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id," in plan
    spark.sql(f"DROP TABLE IF EXISTS {jobs.PARTITIONED_SILVER_TABLE}")
