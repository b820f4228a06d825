"""How long shoppers take from first looking at a product to buying it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def purchase_lead_time(events: DataFrame) -> DataFrame:
    """Each purchase with the user's views of the product since their purchase of it before.

    ``views`` counts seconds with such a view; ``lead_seconds`` runs from the first
    one to the purchase. A view belongs to the next purchase at or after it. Events
    are reduced to one row a second before they are put in order, so one user's
    rows of one product are never more than the log has seconds.
    """
    kind = F.col("event_type")
    seconds = events.where(F.col("user_id").isNotNull() & kind.isin("view", "purchase")).groupBy("user_id", "product_id", "event_time").agg(
        F.max(kind == "view").alias("viewed"), F.max(kind == "purchase").alias("bought")
    )
    # Read backwards, the next purchase is the last one met.
    backwards = Window.partitionBy("user_id", "product_id").orderBy(F.desc("event_time")).rowsBetween(Window.unboundedPreceding, 0)
    next_purchase = F.last(F.when(F.col("bought"), F.col("event_time")), ignorenulls=True).over(backwards)
    led = seconds.withColumn("purchased_at", next_purchase).where(F.col("purchased_at").isNotNull())
    found = led.groupBy("user_id", "product_id", "purchased_at").agg(
        F.min(F.when(F.col("viewed"), F.col("event_time"))).alias("first_viewed_at"), F.count_if("viewed").alias("views")
    )
    return found.withColumn("lead_seconds", F.unix_seconds("purchased_at") - F.unix_seconds("first_viewed_at"))


# Views after the purchase before, up to the purchase itself.
PURCHASE_LEAD_TIME_SQL = """
WITH bought AS (
  SELECT user_id, product_id, event_time AS purchased_at,
         lag(event_time) OVER (PARTITION BY user_id, product_id ORDER BY event_time) AS bought_before
  FROM (SELECT DISTINCT user_id, product_id, event_time FROM shop_events WHERE event_type = 'purchase' AND user_id IS NOT NULL)
)
SELECT b.user_id, b.product_id, b.purchased_at, min(v.event_time) AS first_viewed_at, count(DISTINCT v.event_time) AS views,
       CAST(epoch(b.purchased_at) - epoch(min(v.event_time)) AS BIGINT) AS lead_seconds
FROM bought b
LEFT JOIN shop_events v ON v.event_type = 'view' AND v.user_id = b.user_id AND v.product_id IS NOT DISTINCT FROM b.product_id
  AND v.event_time <= b.purchased_at AND (b.bought_before IS NULL OR v.event_time > b.bought_before)
GROUP BY b.user_id, b.product_id, b.purchased_at
"""
