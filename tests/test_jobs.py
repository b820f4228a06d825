"""Jobs whose results are checked against plain counts: single layers, published tables, sketches, salted joins."""

from __future__ import annotations

import os
import subprocess
import sys
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from clickflow import jobs
from clickflow.functions.columns import is_valid_event
from clickflow.operators import joins
from clickflow.plans.layers import LayerError
from clickflow.sources.tables import read_events


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_one_layer_at_a_time(spark, small_dir):
    for table in ("bronze_events", "silver_events", "gold_product_revenue"):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    for layer in ("silver", "gold", "Bronze"):
        with pytest.raises(LayerError, match=layer):
            jobs.run_layer_job(spark, small_dir, layer)
    with pytest.raises(LayerError, match="bronze"):
        jobs.run_layer_job(spark, small_dir, "bronze", source="no_such_table")
    assert not spark.catalog.tableExists("bronze_events")
    names = {"bronze": "bronze_events", "silver": "silver_events", "gold": "gold_product_revenue"}
    for layer, table in names.items():
        for _ in range(2):  # a rerun gives the same
            report = jobs.run_layer_job(spark, small_dir, layer, "2024-12-02").collect()
            assert [tuple(r) for r in report] == [(layer, "2024-12-02", table, spark.table(table).count())]
    assert _rows(spark.table("gold_product_revenue")) == _rows(jobs.product_revenue_layers(spark, small_dir))


def test_published_tables_are_listed(spark, small_dir):
    events = read_events(spark, small_dir)
    valid = events.where(is_valid_event())
    groups = {"product_metrics": ["product_id", "brand"], "category_metrics": ["category_code"], "daily_metrics": [F.to_date("event_time")]}
    want = {("bronze", "events", events.count()), ("silver", "events_clean", valid.count())}
    want |= {("gold", table, valid.select(*keys).distinct().count()) for table, keys in groups.items()}
    assert {tuple(r) for r in jobs.publish_layer_tables(spark, small_dir).collect()} == want


def test_funnel_counts_users(spark, small_dir):
    events = read_events(spark, small_dir).where(is_valid_event() & (F.col("event_time") < F.lit("2024-12-01").cast("timestamp")))
    users = {}
    for r in events.select("event_type", "user_id").collect():
        users.setdefault(r["event_type"], set()).add(r["user_id"])
    got = {r["step"]: (r["value"], r["conversion_rate"]) for r in jobs.two_month_funnel(spark, small_dir).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: len(v) for k, v in users.items()}
    assert got["purchase"][1] == pytest.approx(100 * len(users["purchase"]) / len(users["view"]), abs=0.006)


def test_month_and_price_filters_reach_the_scan(spark, small_dir):
    for job, column in ((jobs.two_month_funnel, "event_time"), (jobs.top_products_combined, "event_time"), (jobs.expensive_event_count, "price")):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
        assert pushed and all(f"GreaterThan" in line and column in line.split("PushedFilters")[1] for line in pushed)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_joins_match_plain_ones(spark, small_dir, how):
    events = read_events(spark, small_dir)
    products = jobs.product_dimension(spark, small_dir).where("product_id % 3 != 0").withColumnsRenamed({"brand": "b", "category_code": "c"})
    salted = joins.salted_join(events, products, ["product_id"], how, rows_per_task=20)
    assert _rows(salted) == _rows(events.join(products, "product_id", how).select(*salted.columns))


def test_sketches_are_close_to_exact_counts(spark, medium_dir):
    events = read_events(spark, medium_dir)
    exact = events.groupBy(F.to_date("event_time")).agg(F.count_distinct("user_id"), F.count("*")).collect()
    found = {r["event_date"]: (r["users"], r["events"]) for r in jobs.approx_daily_users(spark, medium_dir).collect()}
    assert found.keys() == {r[0] for r in exact}
    for date, users, rows in exact:
        assert found[date][0] == pytest.approx(users, rel=0.05) and found[date][1] == rows
    users = {r[0]: r[1] for r in events.groupBy("event_type").agg(F.count_distinct("user_id")).collect()}
    funnel = {r["step"]: r["users"] for r in jobs.approx_funnel_users(spark, medium_dir).collect()}
    assert funnel == pytest.approx(users, rel=0.05)


def test_quantiles_are_close_in_rank(spark, medium_dir):
    prices = sorted(r[0] for r in read_events(spark, medium_dir).where(is_valid_event()).select("price").collect())
    found = {r["p"]: r["price"] for r in jobs.approx_price_quantiles(spark, medium_dir).collect()}
    assert sorted(found) == [0.25, 0.5, 0.75, 0.9, 0.99]
    for p, price in found.items():
        assert bisect_left(prices, price) / len(prices) - 0.001 <= p <= bisect_right(prices, price) / len(prices) + 0.001


SCRIPT = """
import sys
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.checkpoint.dir", sys.argv[2]).config("spark.sql.warehouse.dir", sys.argv[2] + "/w").getOrCreate())
import datetime as dt
from clickflow import jobs
from clickflow.plans import corrections
from clickflow.sources.tables import read_events, read_updates
spark.conf.set("spark.sql.session.timeZone", "UTC")
events = read_events(spark, sys.argv[1]).where("event_time >= '2024-11-29'")
table = corrections.corrected_table(spark, events, read_updates(spark, sys.argv[1]).where("batch_id <= 2"), sys.argv[2] + "/t")
times = [r[0] for r in table.log().selectExpr("unix_seconds(timestamp)").orderBy("timestamp").collect()]
at = table.version_at(dt.datetime(2024, 12, 1, 1))
oldest = table.purge_before(dt.datetime(2024, 12, 8, 1))
stamps = jobs.product_silver_of(spark, sys.argv[1]).selectExpr("unix_seconds(ingestion_ts)").distinct().collect()
print("TIMES", times, at, oldest, [r[0] for r in stamps])
"""


def test_times_dont_depend_on_the_machines_zone(small_dir, tmp_path):
    said = []
    for zone in ("UTC", "America/New_York"):
        env = os.environ | {"TZ": zone, "PYTHONPATH": os.getcwd()}
        run = subprocess.run([sys.executable, "-c", SCRIPT, small_dir, str(tmp_path / zone.replace("/", "-"))], env=env, capture_output=True, text=True)
        said.append([line for line in run.stdout.splitlines() if line.startswith("TIMES")])
        assert said[-1], run.stderr[-2000:]
    assert said[0] == said[1] and "[1733011200, " in said[0][0]
