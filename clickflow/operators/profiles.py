"""Per-user, per-session and calendar profiles of the click log.

Distinct counts are taken in two aggregation levels (first per entity and
distinct value, then per entity) so that every level is combined map-side and
no task receives all rows of a busy user or session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.columns import is_valid_event, MONEY, exact_sum, is_weekend, percent_rate, utc_date
from clickflow.operators.joins import salted_join
from clickflow.operators.metrics import _SQL_VALID, count_type, sql_rate

#: Products of a basket that meet the whole basket in one task.
BASKET_BLOCK = 1000


def _partials(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_events"),
        count_type("view").alias("_views"),
        count_type("cart").alias("_carts"),
        count_type("purchase").alias("_purchases"),
        F.sum(F.when(F.col("event_type") == "purchase", F.col("price").cast(MONEY))).alias("_spend"),
        F.min("event_time").alias("_first"),
        F.max("event_time").alias("_last"),
        F.min("user_id").alias("_min_user"),
    )


def user_activity(events: DataFrame) -> DataFrame:
    """Per non-NULL user: events, sessions, views, carts, purchases, spend, first and last time."""
    per_session = _partials(events.where(F.col("user_id").isNotNull()), ["user_id", "user_session"])
    return per_session.groupBy("user_id").agg(
        F.sum("_events").cast("long").alias("events"),
        F.count("user_session").alias("sessions"),
        F.sum("_views").cast("long").alias("views"),
        F.sum("_carts").cast("long").alias("carts"),
        F.sum("_purchases").cast("long").alias("purchases"),
        F.coalesce(F.sum("_spend").cast("double"), F.lit(0.0)).alias("spend"),
        F.min("_first").alias("first_event"),
        F.max("_last").alias("last_event"),
    )


def session_summary(events: DataFrame) -> DataFrame:
    """Per non-NULL session: user, start, end, length, events, products, purchases, revenue."""
    per_product = _partials(events.where(F.col("user_session").isNotNull()), ["user_session", "product_id"])
    return (
        per_product.groupBy("user_session")
        .agg(
            F.min("_min_user").alias("user_id"),
            F.min("_first").alias("started"),
            F.max("_last").alias("ended"),
            F.sum("_events").cast("long").alias("events"),
            F.count("product_id").alias("products"),
            F.sum("_purchases").cast("long").alias("purchases"),
            F.coalesce(F.sum("_spend").cast("double"), F.lit(0.0)).alias("revenue"),
        )
        .withColumn("duration_seconds", (F.unix_seconds("ended") - F.unix_seconds("started")).cast("long"))
        .select(
            "user_session", "user_id", "started", "ended", "duration_seconds", "events", "products", "purchases", "revenue"
        )
    )


def hourly_profile(events: DataFrame) -> DataFrame:
    """Per (UTC hour of day, event_type): rows and distinct non-NULL users."""
    per_user = events.groupBy(F.hour("event_time").alias("hour"), "event_type", "user_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_user.groupBy("hour", "event_type").agg(
        F.sum("_n").cast("long").alias("events"), F.count("user_id").alias("users")
    )


def weekend_activity(silver: DataFrame) -> DataFrame:
    """Rows per (is_weekend, event_type)."""
    return silver.groupBy(is_weekend().alias("is_weekend"), "event_type").count()


def weekend_conversion(silver: DataFrame) -> DataFrame:
    """Views, purchases and purchases per 100 views on weekend days versus weekdays."""
    return (
        silver.groupBy(is_weekend().alias("is_weekend"))
        .agg(count_type("view").alias("views"), count_type("purchase").alias("purchases"))
        .withColumn("conversion_rate", percent_rate("purchases", "views"))
    )


def monthly_brand_revenue(monthly_silver: DataFrame) -> DataFrame:
    """Purchases and purchase revenue per (month, brand)."""
    return (
        monthly_silver.where(F.col("event_type") == "purchase")
        .groupBy("month", "brand")
        .agg(F.count(F.lit(1)).alias("purchases"), exact_sum("price").alias("revenue"))
    )


def with_month(df: DataFrame) -> DataFrame:
    """Add event_date (UTC) and month (``YYYY-MM``)."""
    return df.withColumn("event_date", utc_date("event_time")).withColumn(
        "month", F.date_format("event_date", "yyyy-MM")
    )


# Per user activity over rows with a user.
USER_ACTIVITY_PROFILE_SQL = """
SELECT user_id, count(*) AS events, count(DISTINCT user_session) AS sessions,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(COALESCE(SUM(CAST(price AS DECIMAL(18,2))) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE) AS spend,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM shop_events WHERE user_id IS NOT NULL GROUP BY user_id
"""

# Per session summary over rows with a session.
SESSION_SUMMARY_SQL = """
SELECT user_session, min(user_id) AS user_id, min(event_time) AS started, max(event_time) AS ended,
       CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS duration_seconds,
       count(*) AS events, count(DISTINCT product_id) AS products,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(COALESCE(SUM(CAST(price AS DECIMAL(18,2))) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE) AS revenue
FROM shop_events WHERE user_session IS NOT NULL GROUP BY user_session
"""

# Rows and distinct users per UTC hour and event type.
HOURLY_EVENT_PROFILE_SQL = """
SELECT CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS hour, event_type,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM shop_events GROUP BY 1, 2
"""

# Purchases and revenue per month and brand over valid events.
MONTHLY_BRAND_REVENUE_SQL = f"""
SELECT strftime(timezone('UTC', event_time), '%Y-%m') AS month, brand,
       count(*) AS purchases, CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM shop_events WHERE {_SQL_VALID} AND event_type = 'purchase' GROUP BY 1, 2
"""

__all__ = [
    "hourly_profile",
    "monthly_brand_revenue",
    "session_summary",
    "user_activity",
    "weekend_activity",
    "weekend_conversion",
    "with_month",
    "sql_rate",
]


def furthest_step(events: DataFrame, steps: tuple[str, ...] = ("view", "cart", "purchase")) -> DataFrame:
    """Per session the last of ``steps`` that any of its valid events reached, NULL if none did."""
    place = F.array_position(F.array(*map(F.lit, steps)), F.col("event_type"))
    reached = events.where(is_valid_event() & F.col("user_session").isNotNull()).groupBy("user_session").agg(F.max(place).alias("step"))
    return reached.select("user_session", F.get(F.array(*map(F.lit, steps)), F.col("step").cast("int") - 1).alias("furthest_step"))


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Products put in the cart and neither bought nor taken out at or after that, by session.

    ``user_id`` is the smallest of the session's, ``price`` that of the last cart
    event, the highest of several in the same second.
    """
    named = events.where(F.col("user_session").isNotNull())
    kind = F.col("event_type")
    moved = named.where(kind.isin("cart", "purchase", "remove_from_cart")).groupBy("user_session", "product_id").agg(
        F.max(F.when(kind == "cart", F.struct("event_time", "price"))).alias("cart"),
        F.max(F.when(kind != "cart", F.col("event_time"))).alias("gone_at"),
    )
    left = moved.where(F.col("cart").isNotNull() & (F.col("gone_at").isNull() | (F.col("gone_at") < F.col("cart.event_time"))))
    users = named.groupBy("user_session").agg(F.min("user_id").alias("user_id"))
    return left.join(users, "user_session").select(
        "user_session", "product_id", "user_id", F.col("cart.event_time").alias("carted_at"), F.col("cart.price").alias("price")
    )


def bought_together(events: DataFrame) -> DataFrame:
    """Each pair of products bought in one session: sessions with both, and with either.

    Pairs of a large basket are formed in blocks, so no task forms all of them.
    """
    bought = events.where((F.col("event_type") == "purchase") & F.col("user_session").isNotNull())
    baskets = bought.select("user_session", F.col("product_id").alias("product_a")).distinct()
    others = baskets.withColumnRenamed("product_a", "product_b")
    pairs = salted_join(baskets, others, ["user_session"], rows_per_task=BASKET_BLOCK).where("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("sessions_together"))
    sizes = baskets.groupBy("product_a").agg(F.count("*").alias("sessions_a"))
    return (
        together.join(sizes, "product_a")
        .join(sizes.withColumnsRenamed({"product_a": "product_b", "sessions_a": "sessions_b"}), "product_b")
        .select("product_a", "product_b", "sessions_together", "sessions_a", "sessions_b")
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Users first seen in each week, and how many of them are active in each week from then on.

    Weeks begin on Monday. A user is reduced to the set of their active weeks
    before the shuffle, however many events they have.
    """
    week = F.to_date(F.date_trunc("week", "event_time"))
    users = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    active = users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = active.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count("*").alias("active_users"))
    # All of a cohort's users are active in its first week.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_users", cohort_users).withColumn(
        "retention_rate", percent_rate("active_users", "cohort_users")
    )


USER_FUNNEL_BY_SESSION_SQL = """
SELECT user_session,
       CASE WHEN bool_or(event_type = 'purchase') THEN 'purchase' WHEN bool_or(event_type = 'cart') THEN 'cart'
            WHEN bool_or(event_type = 'view') THEN 'view' END AS furthest_step
FROM shop_events WHERE user_id IS NOT NULL AND price > 0 AND user_session IS NOT NULL GROUP BY user_session
"""

ABANDONED_CARTS_SQL = """
WITH last_cart AS (
  SELECT user_session, product_id, max(event_time) AS carted_at FROM shop_events
  WHERE event_type = 'cart' AND user_session IS NOT NULL GROUP BY ALL
)
SELECT c.user_session, c.product_id,
       (SELECT min(user_id) FROM shop_events u WHERE u.user_session = c.user_session) AS user_id, c.carted_at,
       (SELECT max(price) FROM shop_events p WHERE p.user_session = c.user_session AND p.event_type = 'cart'
          AND p.product_id IS NOT DISTINCT FROM c.product_id AND p.event_time = c.carted_at) AS price
FROM last_cart c
WHERE NOT EXISTS (
  SELECT 1 FROM shop_events g WHERE g.user_session = c.user_session AND g.product_id IS NOT DISTINCT FROM c.product_id
    AND g.event_type IN ('purchase', 'remove_from_cart') AND g.event_time >= c.carted_at)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT user_session, product_id FROM shop_events WHERE event_type = 'purchase' AND user_session IS NOT NULL
),
sizes AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sessions_together,
       (SELECT n FROM sizes WHERE product_id = a.product_id) AS sessions_a,
       (SELECT n FROM sizes WHERE product_id = b.product_id) AS sessions_b
FROM baskets a JOIN baskets b ON a.user_session = b.user_session AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id
"""

USER_RETENTION_COHORTS_SQL = f"""
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', event_time)) AS DATE) AS week
  FROM shop_events WHERE user_id IS NOT NULL
),
placed AS (SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM active)
SELECT cohort_week, weeks_later, active_users, cohort_users, {sql_rate('active_users', 'cohort_users')} AS retention_rate
FROM (
  SELECT p.cohort_week, CAST((p.week - p.cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS active_users,
         (SELECT count(DISTINCT user_id) FROM placed c WHERE c.cohort_week = p.cohort_week) AS cohort_users
  FROM placed p GROUP BY 1, 2
)
"""
