"""CSV exports with awkward text, made up for this test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickflow.session import new_work_dir
from clickflow.sources.exports import CSV_FORMAT, load_exports, read_as_text

AT = "2024-10-03 10:15:02 UTC"


def test_values_come_back_unchanged(spark):
    root = new_work_dir(spark, "test_exports")
    odd = ['a,b', 'say "hi"', " back\\slash\\ ", "two\nlines", "two\r\nlines", "crème", '"', "\\", "'", None, ""]
    rows = [(AT, "view", str(k), text, None, "0.1", "7", "s") for k, text in enumerate(odd)]
    columns = ["event_time", "event_type", "product_id", "category_code", "brand", "price", "user_id", "user_session"]
    schema = ", ".join(f"{c} string" for c in columns)
    spark.createDataFrame(rows, schema).write.options(**CSV_FORMAT).csv(f"{root}/a")
    # The second export has its columns in another order, and one more.
    more = spark.createDataFrame([(*rows[0], "x")], schema + ", extra string").select("extra", *reversed(columns))
    more.write.options(**CSV_FORMAT).csv(f"{root}/b")
    exports = [f"{root}/a", f"{root}/b"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        for _ in range(2):  # a second load replaces the first
            table = load_exports(spark, exports, "test_loaded_events", f"{root}/table")
        micros = {r[0] for r in table.selectExpr("unix_micros(event_time)").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    found = {r["product_id"]: r["category_code"] for r in table.collect()}
    assert found == {k: text or None for k, text in enumerate(odd)}
    assert table.count() == len(odd) + 1
    assert micros == {int(dt.datetime(2024, 10, 3, 10, 15, 2, tzinfo=dt.timezone.utc).timestamp() * 1e6)}
    assert read_as_text(spark, exports).where("extra = 'x'").count() == 1
    spark.sql("DROP TABLE test_loaded_events")


@pytest.mark.parametrize("brand", ["acme, inc", "two\nlines", "two\rlines"])
def test_tasks_share_a_large_file_if_each_line_is_a_row(spark, brand):
    path = f"{new_work_dir(spark, 'test_exports')}/a"
    rows = spark.range(3000).select(F.col("id").cast("string").alias("product_id"), F.lit(brand).alias("brand"))
    rows.coalesce(1).write.options(**CSV_FORMAT).csv(path)
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "10000")
        read = read_as_text(spark, [path])
        tasks = read.rdd.getNumPartitions()
        assert sorted(read.collect()) == sorted(rows.collect())
    finally:
        spark.conf.set(setting, before)
    assert tasks > 1 if brand == "acme, inc" else tasks == 1
