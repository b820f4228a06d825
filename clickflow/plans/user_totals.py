"""Every user's running totals, carried forward from day to day.

* ``days/event_date=<d>/``  users active on a day, with their totals at its end;
* ``state/after=<yyyymmdd>/``  the totals of every user after a day, active or not.

New days need their own events and the newest state, never older events. The
state is written last, so a run that dies before is repeated without a trace.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions.columns import MONEY, utc_date
from clickflow.session import complete_folders

STATE_SCHEMA = "user_id long, total_events long, total_spend decimal(38,2)"
DAYS_SCHEMA = "user_id long, day_events long, total_events long, total_spend decimal(38,2), event_date date"


def last_day(spark: SparkSession, path: str) -> dt.date | None:
    """The last day that the totals hold, or None before the first."""
    days = complete_folders(spark, f"{path}/state", "after=")
    return dt.datetime.strptime(str(days[-1]), "%Y%m%d").date() if days else None


def add_days(events: DataFrame, path: str) -> None:
    """Add all days of ``events`` (whole days) that are later than the last one held; others are left out.

    One day or many are added alike, so a long log can be taken in at once. Rows
    without a user form one group. Each user's days and former totals are summed
    in date order; a user has at most one row a day there, however busy.
    """
    spark = events.sparkSession
    last = last_day(spark, path)
    before = spark.createDataFrame([], STATE_SCHEMA)
    if last is not None:
        following = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        events = events.where(F.col("event_time") >= F.lit(following))
        before = spark.read.schema(STATE_SCHEMA).parquet(f"{path}/state/after={last:%Y%m%d}")
    if events.isEmpty():
        return

    daily = events.groupBy("user_id", utc_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("day_events"), F.coalesce(F.sum(F.col("price").cast(MONEY)), F.lit(0)).cast("decimal(38,2)").alias("spend")
    )
    carried = before.select("user_id", F.lit(None).cast("date").alias("event_date"), F.col("total_events").alias("day_events"), F.col("total_spend").alias("spend"))
    so_far = Window.partitionBy("user_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    totals = [F.sum("day_events").over(so_far).alias("total_events"), F.sum("spend").over(so_far).cast("decimal(38,2)").alias("total_spend")]
    added = daily.unionByName(carried).select("user_id", "event_date", "day_events", *totals).where("event_date IS NOT NULL")
    # One shuffle by day, so that a day is a few files and not one from every task.
    added = added.repartition("event_date", F.pmod(F.xxhash64("user_id"), F.lit(8)))
    added.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(f"{path}/days")

    new = spark.read.schema(DAYS_SCHEMA).parquet(f"{path}/days")
    new = new if last is None else new.where(F.col("event_date") > F.lit(last))
    newest = new.agg(F.max("event_date")).first()[0]
    # Totals of events only grow, so the largest one is a user's last.
    state = before.unionByName(new.select(*before.columns)).groupBy("user_id").agg(
        F.max("total_events").alias("total_events"), F.max_by("total_spend", "total_events").alias("total_spend")
    )
    state.write.mode("overwrite").parquet(f"{path}/state/after={newest:%Y%m%d}")


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """``user_id``, ``event_date``, ``day_events``, ``total_events`` and ``total_spend`` of every user and active day."""
    days = spark.read.schema(DAYS_SCHEMA).parquet(f"{path}/days")
    return days.select("user_id", "event_date", "day_events", "total_events", F.col("total_spend").cast("double").alias("total_spend"))


# ------------------------------------------------------------ reference SQL (DuckDB)

# The same totals from the whole log at once.
USER_TOTALS_BY_DAY_SQL = """
WITH days AS (
  SELECT user_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date, count(*) AS day_events,
         COALESCE(SUM(CAST(price AS DECIMAL(18,2))), 0) AS spend
  FROM shop_events GROUP BY 1, 2
)
SELECT user_id, event_date, day_events, CAST(SUM(day_events) OVER w AS BIGINT) AS total_events,
       CAST(SUM(spend) OVER w AS DOUBLE) AS total_spend
FROM days WINDOW w AS (PARTITION BY user_id ORDER BY event_date)
"""
