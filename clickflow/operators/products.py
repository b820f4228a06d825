"""One clean row per product, and the click log repaired with its help."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.operators.merge import BROADCAST_BYTES, held_bytes


def clean_brand() -> Column:
    """The brand without surrounding white space and in lower case; NULL if nothing is left."""
    trimmed = F.regexp_replace("brand", r"(?U)^\s+|\s+$", "")
    return F.when(trimmed != "", F.lower(trimmed))


def product_master(events: DataFrame) -> DataFrame:
    """Each product's most frequent category, brand and positive price.

    Brands are cleaned first, and rows that are then equal count once. Ties go to
    the text that sorts first and to the highest price. Values are counted before
    they reach their product, so a bestseller's rows don't meet in one task.
    """
    rows = events.withColumn("brand", clean_brand()).distinct()
    alike = rows.groupBy("product_id", "category_code", "brand", "price").agg(F.count("*").alias("n"))
    no_text, no_price = F.lit(None).cast("string"), F.lit(None).cast("double")
    values = F.array(
        *[F.struct(F.lit(c).alias("field"), F.col(c).alias("text"), no_price.alias("price")) for c in ("category_code", "brand")],
        F.struct(F.lit("list_price").alias("field"), no_text.alias("text"), F.when(F.col("price") > 0, F.col("price")).alias("price")),
    )
    counted = alike.select("product_id", "n", F.inline(values)).groupBy("product_id", "field", "text", "price").agg(F.sum("n").alias("n"))

    def most_frequent(field: str) -> Column:
        by_count = F.struct((-F.col("n")).alias("n"), "text")
        return F.min(F.when((F.col("field") == field) & F.col("text").isNotNull(), by_count))["text"].alias(field)

    price = F.max(F.when(F.col("price").isNotNull(), F.struct("n", "price")))["price"]
    return counted.groupBy("product_id").agg(most_frequent("category_code"), most_frequent("brand"), price.alias("list_price"))


def repaired_events(events: DataFrame, products: DataFrame) -> DataFrame:
    """The click log without repeated rows, with each product's brand from ``products`` and missing users filled in.

    An event without a user gets its session's, if the session has exactly one.
    Only those few events are joined with the sessions. Events that become equal
    by these repairs all stay. If the brands' measured size allows, every task gets
    a copy of them and the log isn't shuffled for them.
    """
    nameless = F.col("user_id").isNull() & F.col("user_session").isNotNull()
    named = events.where("user_id IS NOT NULL AND user_session IS NOT NULL").select("user_session", "user_id")
    asked = events.where(nameless).select("user_session").distinct()
    if held_bytes(asked) <= BROADCAST_BYTES:
        named = named.join(F.broadcast(asked), "user_session", "left_semi")
    users = named.groupBy("user_session").agg(F.min("user_id").alias("first"), F.max("user_id").alias("last")).where("first = last")
    filled = events.where(nameless).distinct().join(users, "user_session", "left").withColumn("user_id", F.col("first"))
    rows = events.where(~nameless).distinct().unionByName(filled.select(*events.columns))
    brands = products.where("brand IS NOT NULL").select("product_id", "brand")
    if held_bytes(brands) <= BROADCAST_BYTES:
        brands = F.broadcast(brands)
    return rows.drop("brand").join(brands, "product_id", "left").select(*events.columns)


# Each column's values ranked by how often the product's different rows have them.
PRODUCT_MASTER_SQL = r"""
WITH cleaned AS (
  SELECT DISTINCT * REPLACE (NULLIF(lower(regexp_replace(brand, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '') AS brand)
  FROM shop_events
),
categories AS (
  SELECT product_id, category_code, row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category_code) AS place
  FROM cleaned WHERE category_code IS NOT NULL GROUP BY product_id, category_code
),
brands AS (
  SELECT product_id, brand, row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, brand) AS place
  FROM cleaned WHERE brand IS NOT NULL GROUP BY product_id, brand
),
prices AS (
  SELECT product_id, price, row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, price DESC) AS place
  FROM cleaned WHERE price > 0 GROUP BY product_id, price
)
SELECT p.product_id, c.category_code, b.brand, l.price AS list_price
FROM (SELECT DISTINCT product_id FROM shop_events) p
LEFT JOIN categories c ON c.product_id = p.product_id AND c.place = 1
LEFT JOIN brands b ON b.product_id = p.product_id AND b.place = 1
LEFT JOIN prices l ON l.product_id = p.product_id AND l.place = 1
"""

# Different rows with the product's brand, and with the session's user where it has just one.
REPAIRED_CLICK_LOG_SQL = f"""
WITH users AS (
  SELECT user_session, min(user_id) AS only_user FROM shop_events
  WHERE user_session IS NOT NULL GROUP BY user_session HAVING count(DISTINCT user_id) = 1
)
SELECT e.event_time, e.event_type, e.product_id, e.category_code, m.brand, e.price,
       COALESCE(e.user_id, u.only_user) AS user_id, e.user_session
FROM (SELECT DISTINCT * FROM shop_events) e
LEFT JOIN ({PRODUCT_MASTER_SQL}) m ON m.product_id = e.product_id
LEFT JOIN users u ON u.user_session = e.user_session
"""
