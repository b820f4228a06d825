"""Gold metrics: counts per event type, purchase revenue and conversion.

Each metric table is one aggregation over valid events with conditional
counts, so Spark runs a partial aggregate before the shuffle and ships one row
per group and map task, whatever the skew of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.columns import MONEY, exact_sum, is_valid_event, percent_rate, product_name, utc_date


def valid_events(events: DataFrame) -> DataFrame:
    """Events naming their user and with a positive price, repeats kept."""
    return events.where(is_valid_event())


def count_type(event_type: str) -> Column:
    return F.count_if(F.col("event_type") == F.lit(event_type))


def purchase_revenue() -> Column:
    """Exact sum of price over purchase rows, 0 when there are none."""
    return F.coalesce(exact_sum(F.when(F.col("event_type") == "purchase", F.col("price"))), F.lit(0.0))


def funnel_metrics(events: DataFrame, keys: list[str | Column]) -> DataFrame:
    """views, purchases, revenue and conversion_rate per ``keys``."""
    return (
        events.groupBy(*keys)
        .agg(
            count_type("view").alias("views"),
            count_type("purchase").alias("purchases"),
            purchase_revenue().alias("revenue"),
        )
        .withColumn("conversion_rate", percent_rate("purchases", "views"))
    )


def product_metrics(events: DataFrame) -> DataFrame:
    """Per (product_id, brand) over valid events; NULL brand is a group."""
    return funnel_metrics(valid_events(events), ["product_id", "brand"]).select(
        "product_id", "brand", "views", "purchases", "revenue", "conversion_rate"
    )


def category_metrics(events: DataFrame) -> DataFrame:
    """Per category_code over valid events; NULL category is a group."""
    return funnel_metrics(valid_events(events), ["category_code"]).select(
        "category_code", "views", "purchases", "revenue", "conversion_rate"
    )


def product_name_metrics(events: DataFrame) -> DataFrame:
    """Per product name (last category segment) over valid events."""
    named = valid_events(events).withColumn("product_name", product_name())
    return funnel_metrics(named, ["product_name"]).select(
        "product_name", "views", "purchases", "revenue", "conversion_rate"
    )


def category_levels(events: DataFrame) -> DataFrame:
    """Views, purchases and revenue at every level of the category tree, over valid events.

    ``category_path`` holds the first ``level`` parts of the dot-separated category;
    empty parts count. Level 0 is the whole shop. Events without a category count
    there and in a row of level 1 without a path. Events are summed per category
    first, so only those few sums are repeated for each level.
    """
    sums = [count_type("view").alias("views"), count_type("purchase").alias("purchases")]
    revenue = F.sum(F.when(F.col("event_type") == "purchase", F.col("price")).cast(MONEY)).alias("revenue")
    own = valid_events(events).groupBy("category_code").agg(*sums, revenue)
    depth = F.when(F.col("category_code").isNull(), 1).otherwise(F.size(F.split("category_code", r"\.")))
    levels = own.withColumn("level", F.explode(F.sequence(F.lit(0), depth)))
    path = F.when(F.col("level") > 0, F.expr("substring_index(category_code, '.', level)"))
    return levels.groupBy("level", path.alias("category_path")).agg(
        F.sum("views").alias("views"), F.sum("purchases").alias("purchases"), F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue")
    )


def daily_metrics(events: DataFrame) -> DataFrame:
    """Per UTC date with at least one valid event."""
    return (
        valid_events(events)
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(
            purchase_revenue().alias("daily_revenue"),
            count_type("purchase").alias("daily_purchases"),
            count_type("view").alias("daily_views"),
        )
    )


def brand_conversion(events: DataFrame) -> DataFrame:
    """Per brand over valid events: views, carts, purchases, revenue, rate."""
    return (
        valid_events(events)
        .groupBy("brand")
        .agg(
            count_type("view").alias("views"),
            count_type("cart").alias("carts"),
            count_type("purchase").alias("purchases"),
            purchase_revenue().alias("revenue"),
        )
        .withColumn("conversion_rate", percent_rate("purchases", "views"))
    )


# SQL pieces shared by the DuckDB statements below.
_SQL_VALID = "user_id IS NOT NULL AND price > 0"
_SQL_REVENUE = (
    "CAST(COALESCE(SUM(CAST(price AS DECIMAL(18,2))) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE)"
)


def sql_rate(n: str, d: str, empty: str = "0.0") -> str:
    """Half-up rounded ``100 * n / d`` in DuckDB, by integer arithmetic."""
    return f"(CASE WHEN {d} = 0 THEN {empty} ELSE CAST((20000 * {n} + {d}) // (2 * {d}) AS DOUBLE) / 100.0 END)"


# Gold per (product_id, brand) metrics over valid events.
PRODUCT_METRICS_SQL = f"""
SELECT product_id, brand, views, purchases, revenue, {sql_rate('purchases', 'views')} AS conversion_rate
FROM (
  SELECT product_id, brand,
         count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         {_SQL_REVENUE} AS revenue
  FROM shop_events WHERE {_SQL_VALID} GROUP BY product_id, brand
)
"""

# Gold per category metrics over valid events.
CATEGORY_METRICS_SQL = f"""
SELECT category_code, views, purchases, revenue, {sql_rate('purchases', 'views')} AS conversion_rate
FROM (
  SELECT category_code,
         count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         {_SQL_REVENUE} AS revenue
  FROM shop_events WHERE {_SQL_VALID} GROUP BY category_code
)
"""

# Gold per UTC date metrics over valid events.
DAILY_METRICS_SQL = f"""
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       {_SQL_REVENUE} AS daily_revenue,
       count(*) FILTER (WHERE event_type = 'purchase') AS daily_purchases,
       count(*) FILTER (WHERE event_type = 'view') AS daily_views
FROM shop_events WHERE {_SQL_VALID} GROUP BY 1
"""

# Per brand conversion over valid events.
BRAND_CONVERSION_REPORT_SQL = f"""
SELECT brand, views, carts, purchases, revenue, {sql_rate('purchases', 'views')} AS conversion_rate
FROM (
  SELECT brand,
         count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'cart') AS carts,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         {_SQL_REVENUE} AS revenue
  FROM shop_events WHERE {_SQL_VALID} GROUP BY brand
)
"""

# Counts and revenue of every prefix of the category path, the empty one included.
CATEGORY_PATH_REVENUE_SQL = f"""
SELECT level, category_path, count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(COALESCE(SUM(CAST(price AS DECIMAL(18,2))) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE) AS revenue
FROM (
  SELECT event_type, price, CAST(level AS INTEGER) AS level,
         CASE WHEN level > 0 AND category_code IS NOT NULL
              THEN array_to_string(string_split(category_code, '.')[1:level], '.') END AS category_path
  FROM (SELECT *, unnest(range(0, COALESCE(len(string_split(category_code, '.')), 1) + 1)) AS level
        FROM shop_events WHERE {_SQL_VALID})
) GROUP BY level, category_path
"""
