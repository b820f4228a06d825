"""Small summaries of each day of the click log, which answer any range of dates.

Both tables hold one row a day in a folder of its own, so adding a day again or
adding a new one leaves all others as they are:

* users: a HyperLogLog sketch of the day's users. Sketches of several days merge
  into one, so users active on more than one of them count once.
* products: the day's number of events and the exact counts of the products with
  at least a thousandth of them, at most a thousand. What a range's total lacks
  for a product is less than a thousandth of the range's events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.columns import utc_date

#: Two to this power registers make a sketch of at most 16 KB with a standard error of 0.8 %.
SKETCH_BITS = 14
#: A day's summary keeps products with at least one in this many of its events.
KEPT = 1000

USERS_SCHEMA = "users binary, event_date date"
PRODUCTS_SCHEMA = "day_events long, products array<struct<product_id: long, events: long>>, event_date date"


def _write_days(summary: DataFrame, path: str) -> None:
    summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path)


def _in_range(days: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """The days from ``first`` to ``last``, both included; None leaves an end open."""
    if first is not None:
        days = days.where(F.col("event_date") >= F.lit(first))
    return days if last is None else days.where(F.col("event_date") <= F.lit(last))


# ------------------------------------------------------------ users


def add_user_days(events: DataFrame, path: str) -> None:
    """Store the users of every day in ``events``; each of these days must be whole."""
    known = events.where(F.col("user_id").isNotNull()).groupBy(utc_date("event_time").alias("event_date"))
    _write_days(known.agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users")), path)


def read_user_days(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(USERS_SCHEMA).parquet(path)


def users_between(days: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """One row: the estimated number of ``users`` active between two dates, both included."""
    merged = _in_range(days, first, last).agg(F.hll_union_agg("users").alias("users"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("users"), F.lit(0)).cast("long").alias("users"))


def rolling_users(days: DataFrame, lengths: tuple[int, ...] = (7, 30)) -> DataFrame:
    """For every date from the first day to the last, the users of the ``lengths`` days that end with it.

    Columns ``users_<n>d``. Every day's sketch goes to the dates whose ranges hold
    it, so the work follows the number of days, not of users.
    """
    span = days.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    dates = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    reached = F.posexplode(F.sequence("event_date", F.date_add("event_date", max(lengths) - 1)))
    spread = days.select("users", reached.alias("age", "date"))
    merged = [F.hll_union_agg(F.when(F.col("age") < n, F.col("users"))) for n in lengths]
    counts = [F.coalesce(F.hll_sketch_estimate(m), F.lit(0)).cast("long").alias(f"users_{n}d") for m, n in zip(merged, lengths)]
    found = dates.join(spread, "date", "left").groupBy("date").agg(*counts)
    return found.withColumnRenamed("date", "event_date")


# ------------------------------------------------------------ products


def add_product_days(events: DataFrame, path: str) -> None:
    """Store the frequent products of every day in ``events``; each of these days must be whole."""
    counts = events.groupBy(utc_date("event_time").alias("event_date"), "product_id").agg(F.count(F.lit(1)).alias("events"))
    totals = counts.groupBy("event_date").agg(F.sum("events").alias("day_events"))
    frequent = F.when(F.col("events") * KEPT >= F.col("day_events"), F.struct("product_id", "events"))
    _write_days(counts.join(totals, "event_date").groupBy("event_date", "day_events").agg(F.collect_list(frequent).alias("products")), path)


def read_product_days(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PRODUCTS_SCHEMA).parquet(path)


def frequent_products(days: DataFrame, first: dt.date | None = None, last: dt.date | None = None, share: float = 0.005) -> DataFrame:
    """Products with at least ``share`` of all events between two dates, and their number of ``events``.

    Counts are exact or too small by less than a thousandth of the range's events.
    So that no frequent product is missed, some may be returned whose share is
    below ``share`` by up to that much. A range without events gives no rows.
    """
    chosen = _in_range(days, first, last)
    total = chosen.agg(F.sum("day_events")).first()[0] or 0
    counts = chosen.select(F.explode("products").alias("one")).groupBy("one.product_id").agg(F.sum("one.events").alias("events"))
    return counts.where(F.col("events") >= total * (share - 1 / KEPT))
