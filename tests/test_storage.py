"""How tables are written, and how little of the log is moved for them."""

import datetime as dt

from pyspark.sql import functions as F

from clickflow import jobs
from clickflow.operators.dedup import keep_least_per_key
from clickflow.operators.products import repaired_events
from clickflow.plans.corrections import INITIAL_LOAD_TIME
from clickflow.schema import EVENT_SCHEMA
from clickflow.session import files_kept_open, new_work_dir

AT = dt.datetime(2024, 10, 3, 10, 15, 2, tzinfo=dt.timezone.utc)


def _events(spark, *rows):
    return spark.createDataFrame([(AT, kind, product, None, brand, 1.0, 7, "s") for kind, product, brand in rows], EVENT_SCHEMA)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_partitioned_writes_do_not_sort(spark):
    spark.sql(f"CREATE TABLE test_parts (id BIGINT, part BIGINT) USING parquet PARTITIONED BY (part) LOCATION '{new_work_dir(spark, 'parts')}'")
    insert = "EXPLAIN INSERT INTO test_parts SELECT id, id % 3 FROM range(9)"
    assert "Sort [" in spark.sql(insert).first()[0]
    with files_kept_open(spark):
        assert "Sort [" not in spark.sql(insert).first()[0]
    assert "Sort [" in spark.sql(insert).first()[0]
    spark.sql("DROP TABLE test_parts")


def test_least_rows_carry_their_keys_once(spark):
    events = _events(spark, ("view", 2, "b"), ("cart", 3, "a"), ("cart", 1, "a"))
    least = keep_least_per_key(events, ["user_session", "event_time"])
    assert [(r["event_type"], r["product_id"], r["user_session"]) for r in least.collect()] == [("cart", 1, "s")]
    assert least.columns == events.columns
    assert "user_session" not in _plan(least).split("min(struct(")[1].split("))")[0]


def test_repairs_send_small_brands_to_every_task(spark):
    events = _events(spark, ("view", 1, "B"), ("view", 1, "B"), ("view", 2, "c"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        repaired = repaired_events(events, spark.createDataFrame([(1, "b"), (2, None)], "product_id long, brand string"))
        assert "BroadcastHashJoin [product_id" in _plan(repaired)
        assert sorted((r["product_id"], r["brand"]) for r in repaired.collect()) == [(1, "b"), (2, None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_log_as_of_a_version_when_every_batch_was_rejected(spark, tmp_path):
    events = _events(spark, ("view", 1, "b"))
    events.write.parquet(str(tmp_path / "shop_events.parquet"))
    batch = [F.lit(1).alias("batch_id"), F.lit(INITIAL_LOAD_TIME).alias("batch_time"), "*", F.lit("price").alias("change_reason")]
    # Both corrections are for the one event, so their batch is rejected.
    events.union(events).select(*batch).write.parquet(str(tmp_path / "event_updates.parquet"))
    assert jobs.read_as_of_version(spark, str(tmp_path)).collect() == events.collect()
