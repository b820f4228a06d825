"""Ready-to-run jobs, one per report or table the shop's data team publishes.

Every job takes the Spark session and the folder holding the shop tables
(``shop_events.parquet``, ``landing_events.parquet``, ``event_updates.parquet``,
``product_reviews.parquet``) and returns a DataFrame. Jobs that write tables
write them into a fresh folder under the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.columns import percent_rate, product_name, utc_date
from clickflow.operators import dedup, joins, lead_time, metrics, products, profiles, reports, stats, windows
from clickflow.plans import layers
from clickflow.session import new_work_dir, path_bytes, use_utc
from clickflow.sources.storage import COMPRESSION
from clickflow.sources.tables import read_events, read_landing, table_path

# Load time stamped on job C's bronze when a job does not pass its own.
DEFAULT_LOAD_TIME = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
# The two months of the click log the monthly reports compare.
REPORT_MONTHS = ["2024-10", "2024-11"]


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_events(spark, data_dir)


def product_silver_of(spark: SparkSession, data_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Job C's silver derived from the click log (bronze stamped with ``load_time``)."""
    return layers.product_silver(layers.stamp(_events(spark, data_dir), load_time))


# ------------------------------------------------------------ raw-log reports

def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products_by_revenue(_events(spark, data_dir), 5)


def top_brands_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_brands_by_events(_events(spark, data_dir), 5)


def expensive_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_above(_events(spark, data_dir), "price", 100.0)


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_conversion(_events(spark, data_dir))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events(spark, data_dir).select("product_id", "category_code", "brand").distinct()


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events(spark, data_dir).select("user_id").distinct()


def _dim(events: DataFrame) -> DataFrame:
    return events.select(
        "product_id", F.col("category_code").alias("dim_category_code"), F.col("brand").alias("dim_brand")
    ).distinct()


def events_product_join(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _events(spark, data_dir)
    joined = joins.salted_join(events, _dim(events), ["product_id"], "inner")
    return joined.select(*events.columns, "dim_category_code", "dim_brand")


def events_user_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _events(spark, data_dir)
    users = events.select("user_id").distinct()
    return events.join(users, on="user_id", how="left").select(*events.columns)


def events_product_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _events(spark, data_dir)
    return joins.salted_full_join(events, _dim(events), ["product_id"]).select(
        "product_id", *[c for c in events.columns if c != "product_id"], "dim_category_code", "dim_brand"
    )


def dedup_by_user_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.keep_least_per_key(_events(spark, data_dir), ["user_id", "event_time"])


def running_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    out = windows.running_totals(_events(spark, data_dir), count_as="cumulative_events")
    return out.select("user_id", "event_time", "event_type", "product_id", "price", "cumulative_events")


def running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    out = windows.running_totals(
        _events(spark, data_dir), count_as=None, sum_of="price", sum_as="running_total_spend"
    )
    return out.select("user_id", "event_time", "event_type", "product_id", "price", "running_total_spend")


def hourly_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.hourly_profile(_events(spark, data_dir))


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_activity(_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.session_summary(_events(spark, data_dir))


def approx_funnel_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_users_per_type(_events(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_quantiles(_events(spark, data_dir))


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_daily_users(_events(spark, data_dir))


# ------------------------------------------------------------ stored daily summaries and totals

# Days at the end of the log that are added to the users' totals one by one.
SINGLE_DAYS = 2


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated users of the 7 and 30 days up to every date, from one stored sketch a day."""
    from clickflow.plans import daily_summaries

    path = f"{new_work_dir(spark, 'user_days')}/users"
    daily_summaries.add_user_days(_events(spark, data_dir), path)
    return daily_summaries.rolling_users(daily_summaries.read_user_days(spark, path))


def frequent_products_by_range(
    spark: SparkSession, data_dir: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Products with half a percent of all events between two dates, from stored daily summaries."""
    from clickflow.plans import daily_summaries

    path = f"{new_work_dir(spark, 'product_days')}/products"
    daily_summaries.add_product_days(_events(spark, data_dir), path)
    return daily_summaries.frequent_products(daily_summaries.read_product_days(spark, path), first, last)


def user_totals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's totals after each active day: the log's last days are added one at a time, those before at once."""
    from clickflow.plans import user_totals

    events, path = _events(spark, data_dir), new_work_dir(spark, "user_totals")
    newest = events.agg(F.max("event_time")).select(utc_date("max(event_time)")).first()[0]
    for back in range(SINGLE_DAYS, -1, -1) if newest else ():
        following = dt.datetime.combine(newest - dt.timedelta(days=back - 1), dt.time(), dt.timezone.utc)
        user_totals.add_days(events.where(F.col("event_time") < F.lit(following)), path)
    return user_totals.read_days(spark, path)


# ------------------------------------------------------------ gold metrics

def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "product_metrics")
    metrics.product_metrics(_events(spark, data_dir)).write.mode("overwrite").parquet(f"{root}/gold_product_metrics")
    return spark.read.parquet(f"{root}/gold_product_metrics")


def category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "category_metrics")
    metrics.category_metrics(_events(spark, data_dir)).write.mode("overwrite").parquet(f"{root}/gold_category_metrics")
    return spark.read.parquet(f"{root}/gold_category_metrics")


def category_path_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, purchases and revenue at every level of the category tree."""
    return metrics.category_levels(_events(spark, data_dir))


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "daily_metrics")
    metrics.daily_metrics(_events(spark, data_dir)).write.mode("overwrite").parquet(f"{root}/gold_daily_metrics")
    return spark.read.parquet(f"{root}/gold_daily_metrics")


def brand_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.brand_conversion(_events(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = profiles.with_month(metrics.valid_events(_events(spark, data_dir)))
    # Daily metrics per month, combined: a date lies in one month, so the
    # monthly grouping and the date grouping are done in one aggregation.
    daily_per_month = metrics.daily_metrics(valid).withColumn("month", F.date_format("event_date", "yyyy-MM"))
    return reports.revenue_trend(daily_per_month)


def price_conversion_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.price_conversion_correlation(_events(spark, data_dir), "price", "conversion_rate")


def two_month_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.funnel(metrics.valid_events(reports.in_months(_events(spark, data_dir), REPORT_MONTHS)))


def top_products_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = metrics.valid_events(reports.in_months(_events(spark, data_dir), REPORT_MONTHS))
    return reports.top_products_combined(reports.monthly_product_metrics(valid, REPORT_MONTHS), 10)


def user_funnel_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.furthest_step(_events(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.abandoned_carts(_events(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.bought_together(_events(spark, data_dir))


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.retention_cohorts(_events(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each user that they haven't bought, best first."""
    from clickflow.plans import recommendations

    return recommendations.recommend(_events(spark, data_dir), new_work_dir(spark, "recommendations"))


def purchase_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every purchase how long and how often its shopper looked at the product before."""
    return lead_time.purchase_lead_time(_events(spark, data_dir))


def next_month_buyers(spark: SparkSession, data_dir: str, month: str = REPORT_MONTHS[1]) -> DataFrame:
    """How likely each user of ``month`` is to buy in the month after, learned from the month before it."""
    from clickflow.plans import buyers

    events, root = _events(spark, data_dir), new_work_dir(spark, "buyers")
    first_day = dt.date.fromisoformat(f"{month}-01")
    buyers.fit(events, first_day - dt.timedelta(days=1), root)
    return buyers.score(events, first_day, root)


def monthly_brand_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = profiles.with_month(metrics.valid_events(_events(spark, data_dir)))
    return profiles.monthly_brand_revenue(valid)


# ------------------------------------------------------------ clean products and events

def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product: its usual category, brand and price."""
    return products.product_master(_events(spark, data_dir))


def repaired_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log without repeated rows, with one brand per product and missing users filled in, written as a table."""
    events, root = _events(spark, data_dir), new_work_dir(spark, "repaired_log")
    products.product_master(events).write.parquet(f"{root}/products")
    products.repaired_events(events, spark.read.parquet(f"{root}/products")).write.option("compression", COMPRESSION).parquet(f"{root}/events")
    return spark.read.parquet(f"{root}/events")


# ------------------------------------------------------------ job C silver consumers

def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'event_features')}/silver"
    product_silver_of(spark, data_dir).write.option("compression", COMPRESSION).parquet(path)
    silver, since = spark.read.parquet(path), "time_since_first_view"
    # The name and the other features follow from the row, so they aren't shuffled with it.
    feats = windows.seconds_since_first(silver.drop("product_name"), out=since).withColumns(
        {
            "product_name": product_name(),
            "hour": F.hour("event_time"),
            "day_of_week": F.dayofweek("event_time"),
            "price_log": F.log1p("price"),
        }
    )
    return feats.select(*silver.columns, "hour", "day_of_week", "price_log", since)


def weekend_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.weekend_activity(product_silver_of(spark, data_dir))


def weekend_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.weekend_conversion(product_silver_of(spark, data_dir))


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.price_summary(product_silver_of(spark, data_dir), "price")


# ------------------------------------------------------------ layered jobs

def brand_revenue_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "brand_layers")
    return layers.brand_revenue_layers(spark, _events(spark, data_dir), root)


def event_count_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    root = new_work_dir(spark, "count_layers")
    return layers.event_count_layers(spark, read_landing(spark, data_dir), root)


def product_revenue_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "product_layers")
    return layers.product_revenue_layers(spark, _events(spark, data_dir), root, DEFAULT_LOAD_TIME)


def run_layer_job(
    spark: SparkSession,
    data_dir: str,
    layer: str = "bronze",
    run_date: str = "2024-12-01",
    load_time: dt.datetime = DEFAULT_LOAD_TIME,
    source: str = "shop_events",
) -> DataFrame:
    """Run one layer of job C on the stored table of the layer before it; one row reports it.

    ``source`` names the click-log table in ``data_dir`` that bronze reads.
    """
    use_utc(spark)
    result = layers.run_product_layer(spark, layer, lambda: read_events(spark, data_dir, source), new_work_dir(spark, "layer_job"), load_time)
    return layers.layer_report(spark, result, run_date)


__all__ = ["DEFAULT_LOAD_TIME", "REPORT_MONTHS", "percent_rate", "utc_date"]


# ------------------------------------------------------------ reference SQL (DuckDB)

# Distinct (product_id, category_code, brand).
PRODUCT_DIMENSION_SQL = "SELECT DISTINCT product_id, category_code, brand FROM shop_events"

# Distinct user ids, NULL once.
USER_DIMENSION_SQL = "SELECT DISTINCT user_id FROM shop_events"

# Every event paired with every dimension row of its product.
EVENTS_PRODUCT_JOIN_SQL = """
SELECT e.event_time, e.event_type, e.product_id, e.category_code, e.brand, e.price, e.user_id, e.user_session,
       d.category_code AS dim_category_code, d.brand AS dim_brand
FROM shop_events e
JOIN (SELECT DISTINCT product_id, category_code, brand FROM shop_events) d ON d.product_id = e.product_id
"""

# Events left-joined to the user dimension: the events themselves.
EVENTS_USER_LEFT_JOIN_SQL = """
SELECT e.event_time, e.event_type, e.product_id, e.category_code, e.brand, e.price, e.user_id, e.user_session
FROM shop_events e LEFT JOIN (SELECT DISTINCT user_id FROM shop_events) u ON u.user_id = e.user_id
"""

# Full outer join of events and the product dimension with one merged key.
EVENTS_PRODUCT_FULL_JOIN_SQL = """
SELECT COALESCE(e.product_id, d.product_id) AS product_id, e.event_time, e.event_type, e.category_code, e.brand,
       e.price, e.user_id, e.user_session, d.category_code AS dim_category_code, d.brand AS dim_brand
FROM shop_events e
FULL OUTER JOIN (SELECT DISTINCT product_id, category_code, brand FROM shop_events) d ON d.product_id = e.product_id
"""

# Job C silver with the default load time.
_SILVER_SQL = f"""
SELECT * EXCLUDE (rn), TIMESTAMPTZ '2024-12-01 00:00:00+00' AS ingestion_ts,
       COALESCE(string_split(category_code, '.')[-1], 'Other') AS product_name
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_session, event_time
    ORDER BY event_time NULLS FIRST, event_type NULLS FIRST, product_id NULLS FIRST,
             category_code NULLS FIRST, brand NULLS FIRST, price NULLS FIRST,
             user_id NULLS FIRST, user_session NULLS FIRST) AS rn
  FROM shop_events WHERE price > 0
) WHERE rn = 1
"""

# Events of the busiest account in job C's silver.
CLUSTERED_USER_LOOKUP_SQL = f"""
SELECT CAST(512475301 AS BIGINT) AS user_id, count(*) AS event_count
FROM ({_SILVER_SQL}) WHERE user_id = 512475301
"""

# Per brand views, cart additions and purchases over job C's silver.
BRAND_MODEL_FEATURES_SQL = f"""
SELECT brand, count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS cart_adds,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM ({_SILVER_SQL}) GROUP BY brand
"""

# The brand features with their hash-based split.
BRAND_TRAIN_TEST_SPLIT_SQL = f"""
SELECT *, CASE WHEN substr(md5('42:' || COALESCE(brand, '<null>')), 1, 4) < '3333' THEN 'test' ELSE 'train' END AS split
FROM ({BRAND_MODEL_FEATURES_SQL})
"""

# Rows per event type over the whole click log.
STREAM_EVENT_TYPE_COUNTS_SQL = "SELECT event_type, count(*) AS count FROM shop_events GROUP BY event_type"

# Purchases and revenue per UTC hour holding a purchase.
STREAM_HOURLY_REVENUE_SQL = """
SELECT date_trunc('hour', timezone('UTC', event_time)) AS window_start,
       date_trunc('hour', timezone('UTC', event_time)) + INTERVAL 1 HOUR AS window_end,
       count(*) AS purchases, CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM shop_events WHERE event_type = 'purchase' GROUP BY 1, 2
"""

# Per-event features over job C's silver.
EVENT_FEATURES_SQL = f"""
SELECT event_time, event_type, product_id, category_code, brand, price, user_id, user_session,
       ingestion_ts, product_name,
       CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS hour,
       CAST(dayofweek(timezone('UTC', event_time)) + 1 AS INTEGER) AS day_of_week,
       ln(price + 1) AS price_log,
       CAST(floor(epoch(event_time)) - floor(epoch(min(event_time) OVER (PARTITION BY user_id))) AS BIGINT)
         AS time_since_first_view
FROM ({_SILVER_SQL})
"""

# Rows per (is_weekend, event_type) over job C's silver.
WEEKEND_ACTIVITY_SQL = f"""
SELECT dayofweek(timezone('UTC', event_time)) IN (0, 6) AS is_weekend, event_type, count(*) AS count
FROM ({_SILVER_SQL}) GROUP BY 1, 2
"""

# Purchases per 100 views on weekend days versus weekdays over job C's silver.
WEEKEND_CONVERSION_RATE_SQL = f"""
SELECT is_weekend, views, purchases,
       (CASE WHEN views = 0 THEN 0.0 ELSE CAST((20000 * purchases + views) // (2 * views) AS DOUBLE) / 100.0 END)
         AS conversion_rate
FROM (
  SELECT dayofweek(timezone('UTC', event_time)) IN (0, 6) AS is_weekend,
         count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM ({_SILVER_SQL}) GROUP BY 1
)
"""


# ------------------------------------------------------------ landed files

def landing_typed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type landed lines; write the quarantine and the good rows; return the good rows."""
    from clickflow.sources import landing

    use_utc(spark)
    root = new_work_dir(spark, "landing_ingest")
    parsed = landing.parse_lines(read_landing(spark, data_dir))
    landing.ingest(parsed, f"{root}/bronze", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/bronze")


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickflow.sources import landing

    use_utc(spark)
    return landing.file_audit(landing.parse_lines(read_landing(spark, data_dir)))


def landed_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log after the landed log files were added to it, each line once."""
    from clickflow.plans import landed_log

    root = new_work_dir(spark, "landed_log")
    landed_log.start_log(_events(spark, data_dir), f"{root}/log")
    landed_log.add_lines(spark, read_landing(spark, data_dir), f"{root}/log", f"{root}/quarantine")
    return landed_log.read_log(spark, f"{root}/log")


# ------------------------------------------------------------ corrections and versions

# Instants the version jobs use when the caller gives none.
AS_OF_TIME = dt.datetime(2024, 12, 3, 12, 0, 0)
RETENTION_NOW = dt.datetime(2024, 12, 11, 0, 0, 0)
# Stands for the version that the first accepted batch made.
FIRST_CORRECTED = "first corrected"


def _corrected(spark: SparkSession, data_dir: str):
    from clickflow.plans import corrections
    from clickflow.sources.tables import read_updates

    events = _events(spark, data_dir)
    return corrections.corrected_table(
        spark, events, read_updates(spark, data_dir), new_work_dir(spark, "corrected_events")
    )


def upsert_by_user_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log with all corrections merged on (user_id, event_time), written and read back."""
    from clickflow.plans import corrections
    from clickflow.sources.tables import read_updates

    path = f"{new_work_dir(spark, 'upsert_user_time')}/events"
    corrections.merge_all_corrections(_events(spark, data_dir), read_updates(spark, data_dir), path)
    return spark.read.parquet(path)


def upsert_batches_by_session_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log after applying the six correction batches in order on (user_session, event_time)."""
    return _corrected(spark, data_dir).read_current()


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickflow.plans import corrections

    return corrections.load_history(_corrected(spark, data_dir))


def read_as_of_version(spark: SparkSession, data_dir: str, version: int | str | None = FIRST_CORRECTED) -> DataFrame:
    """The corrected click log at ``version`` (``None``: the latest).

    Without a version it is read as the first accepted batch left it, or as it was
    loaded if every batch was rejected. A given version that doesn't exist is an error.
    """
    table = _corrected(spark, data_dir)
    if version == FIRST_CORRECTED:
        version = min(1, table.current_version())
    return table.read_version(table.current_version() if version is None else version)


def read_as_of_time(spark: SparkSession, data_dir: str, ts: dt.datetime = AS_OF_TIME) -> DataFrame:
    return _corrected(spark, data_dir).read_at(ts)


def changes_between_versions(spark: SparkSession, data_dir: str, after: int = 0, upto: int | None = None) -> DataFrame:
    """Rows that the correction batches inserted or updated between two versions, old and new values side by side."""
    from clickflow.plans import corrections
    from clickflow.sources.tables import read_updates

    root = new_work_dir(spark, "corrected_by_user_time")
    table = corrections.corrected_by_user_time(spark, _events(spark, data_dir), read_updates(spark, data_dir), root)
    return corrections.changes_between(table, after, upto)


def version_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickflow.plans import corrections

    return corrections.version_row_counts(_corrected(spark, data_dir))


def history_retention(spark: SparkSession, data_dir: str, now: dt.datetime = RETENTION_NOW) -> DataFrame:
    from clickflow.plans import corrections

    return corrections.retain(_corrected(spark, data_dir), now)


def daily_metrics_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold daily metrics kept current batch by batch over the corrected click log."""
    from clickflow.plans import corrections

    table = _corrected(spark, data_dir)
    gold = corrections.DailyGold(spark, new_work_dir(spark, "gold_daily_incremental"))
    gold.start(table.read_version(0))
    gold.refresh(table)
    return gold.read()


def nightly_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold product metrics after every night's corrections and landed files went into the click log."""
    from clickflow.plans.nightly import NightlyRun, nights
    from clickflow.sources.tables import read_updates

    updates, lines = read_updates(spark, data_dir), read_landing(spark, data_dir)
    nightly = NightlyRun(spark, new_work_dir(spark, "nightly"))
    nightly.start(_events(spark, data_dir))
    for night in nights(updates, lines):
        nightly.run(night, updates, lines)
    return nightly.gold("product_metrics")


# ------------------------------------------------------------ published tables and views

def top_products_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of view gold.top_products: best 100 product names by revenue, bought more than 10 times."""
    from clickflow.plans import publish

    return publish.top_products_view(spark, _events(spark, data_dir), new_work_dir(spark, "views"))


def top_product_metrics_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of view gold.top_products over gold.product_metrics: best 100 positive-revenue pairs."""
    from clickflow.plans import publish

    return publish.top_product_metrics_view(spark, _events(spark, data_dir), new_work_dir(spark, "views"))


def brand_revenue_in_month(spark: SparkSession, data_dir: str, month: str = "2024-11") -> DataFrame:
    """Brands of one month by revenue, as readers get them from a published table function."""
    from clickflow.plans import publish

    publish.brand_revenue_function(spark, _events(spark, data_dir), new_work_dir(spark, "views"))
    return spark.sql("SELECT * FROM brand_revenue_in(:month)", args={"month": month})


def publish_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickflow.plans import publish

    return publish.publish_layer_tables(spark, _events(spark, data_dir), new_work_dir(spark, "layer_schemas"))


def monthly_silver_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickflow.plans import publish

    return publish.monthly_silver_tables(spark, _events(spark, data_dir), new_work_dir(spark, "monthly_silver"))


def event_table_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickflow.plans import publish

    return publish.event_table_copies(spark, _events(spark, data_dir), new_work_dir(spark, "table_copies"))


# ------------------------------------------------------------ clustered tables

# Table names of the clustered copies.
STORED_EVENTS_TABLE = "stored_events"
# The log covers two months and is stored in a file a day, or in more if those would be large.
DAYS_OF_LOG = 61
LARGEST_STORED_FILE = 128 * 1024 * 1024
PARTITIONED_SILVER_TABLE = "silver_events_part"
# The user the lookup job counts when the caller gives none (the busiest account).
LOOKUP_USER = 512475301


def zorder_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the click log as a table of daily files, rewrite it Z-ordered on (event_type, user_id), return its rows."""
    from clickflow.plans import clustered
    from clickflow.sources.storage import save_table

    root = new_work_dir(spark, "zorder")
    files = max(DAYS_OF_LOG, path_bytes(spark, table_path(data_dir, "shop_events")) // LARGEST_STORED_FILE)
    daily = _events(spark, data_dir).repartitionByRange(files, "event_time", "user_id", "product_id")
    save_table(daily, STORED_EVENTS_TABLE, f"{root}/stored", mode="overwrite")
    clustered.zorder_compact(spark, STORED_EVENTS_TABLE, ["event_type", "user_id"], f"{root}/zordered")
    return spark.table(STORED_EVENTS_TABLE)


def partitioned_clustered_copy(spark: SparkSession, data_dir: str, name: str = PARTITIONED_SILVER_TABLE) -> DataFrame:
    """Job C's silver as table ``name``, partitioned by event type, clustered on user and product."""
    from clickflow.plans import clustered

    root = new_work_dir(spark, "silver_part")
    silver = product_silver_of(spark, data_dir)
    clustered.partitioned_clustered_copy(spark, silver, name, f"{root}/created", f"{root}/clustered")
    return spark.table(name).select(*silver.columns)  # the stored table has its partition column last


def clustered_user_lookup(spark: SparkSession, data_dir: str, user_id: int = LOOKUP_USER) -> DataFrame:
    """Events of one user in the clustered silver table of ``data_dir``, built first if missing; prints the plan."""
    from clickflow.plans import clustered

    name = f"{PARTITIONED_SILVER_TABLE}_{hashlib.md5(data_dir.encode()).hexdigest()[:12]}"
    if not spark.catalog.tableExists(name):
        partitioned_clustered_copy(spark, data_dir, name)
    found = clustered.user_event_count(spark.table(name), user_id)
    found.explain("formatted")
    return found


# ------------------------------------------------------------ brand purchase models

def brand_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickflow.plans import models

    return models.brand_features(product_silver_of(spark, data_dir), _events(spark, data_dir).where("price > 0"))


def brand_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickflow.plans import models

    return models.train_test_split(brand_model_features(spark, data_dir))


def brand_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of purchases on views and cart additions; model saved, run recorded."""
    from clickflow.plans import models

    return models.linear_regression(brand_train_test_split(spark, data_dir), new_work_dir(spark, "brand_models"))


def brand_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickflow.plans import models

    return models.compare_models(brand_train_test_split(spark, data_dir), new_work_dir(spark, "brand_models"))


def brand_model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread over five folds of how well each model predicts a brand's purchases."""
    from clickflow.plans import models

    return models.cross_validate(brand_model_features(spark, data_dir), new_work_dir(spark, "brand_folds"))


def saved_model_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the linear brand model, reload it from storage and score every brand."""
    from clickflow.plans import models

    root = new_work_dir(spark, "brand_models")
    split = models.store_split(brand_train_test_split(spark, data_dir), root)
    _, path, *_ = models.fit(split, "linear", root)
    return models.score_with_saved(split.drop("split"), path)


# ------------------------------------------------------------ review sentiment

def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickflow.sources.tables import read_reviews

    use_utc(spark)
    return read_reviews(spark, data_dir)


def review_sentiment_training(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickflow.plans import sentiment

    report, _ = sentiment.train(_reviews(spark, data_dir), new_work_dir(spark, "sentiment"))
    return report


def review_sentiment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, reload it and label every review."""
    from clickflow.plans import sentiment

    reviews = _reviews(spark, data_dir)
    _, path = sentiment.train(reviews, new_work_dir(spark, "sentiment"))
    return sentiment.score(reviews, path)


def sentiment_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured agreement of the classifier's labels with the hand labels, recorded with the run."""
    from clickflow.plans import sentiment

    reviews = _reviews(spark, data_dir)
    root = new_work_dir(spark, "sentiment")
    _, path = sentiment.train(reviews, root)
    return sentiment.accuracy(reviews, sentiment.score(reviews, path), f"{root}/runs")


# ------------------------------------------------------------ streaming

def _stream_root(spark: SparkSession, label: str) -> str:
    return new_work_dir(spark, label)


def stream_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines ingested as a stream into typed bronze (bad lines to quarantine); bronze rows."""
    from clickflow.streaming import jobs as streams

    use_utc(spark)
    root = _stream_root(spark, "stream_landing")
    streams.landing_to_bronze(
        spark, table_path(data_dir, "landing_events"), f"{root}/bronze", f"{root}/quarantine", f"{root}/checkpoint"
    )
    return streams.read_batches(spark, f"{root}/bronze")


def stream_landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file its lines, headers, rejected, repeated and late lines, counted as the lines stream in."""
    from clickflow.streaming import jobs as streams

    use_utc(spark)
    root = _stream_root(spark, "stream_audit")
    streams.landing_file_audit(spark, table_path(data_dir, "landing_events"), f"{root}/audit", f"{root}/checkpoint")
    return streams.read_latest(spark, f"{root}/audit")


def stream_event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickflow.streaming import jobs as streams

    use_utc(spark)
    root = _stream_root(spark, "stream_counts")
    streams.event_type_counts(spark, table_path(data_dir, "shop_events"), f"{root}/counts", f"{root}/checkpoint")
    return streams.read_latest(spark, f"{root}/counts")


def stream_session_dedup_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickflow.streaming import jobs as streams

    use_utc(spark)
    root = _stream_root(spark, "stream_silver")
    streams.session_dedup_silver(spark, table_path(data_dir, "shop_events"), f"{root}/silver", f"{root}/checkpoint")
    return streams.read_dedup_silver(spark, f"{root}/silver")


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickflow.streaming import jobs as streams

    use_utc(spark)
    root = _stream_root(spark, "stream_hourly")
    streams.hourly_revenue(spark, table_path(data_dir, "shop_events"), f"{root}/hourly", f"{root}/checkpoint")
    return streams.read_latest(spark, f"{root}/hourly")


def stream_upsert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log after the correction batches streamed in and merged, each once, in order."""
    from clickflow.streaming import jobs as streams

    root = _stream_root(spark, "stream_upserts")
    _, table = streams.upsert_batches(
        spark, _events(spark, data_dir), table_path(data_dir, "event_updates"), f"{root}/table", f"{root}/checkpoint"
    )
    return table.read_current()
