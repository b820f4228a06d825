"""Descriptive statistics, correlation and approximate aggregates.

Means, standard deviations and correlations are computed from exact integer
sums of prices in cents (DECIMAL(38,0)), so the result does not depend on how
rows are spread over partitions; only the last division and square root are
done in floating point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.columns import utc_date
from clickflow.operators.metrics import _SQL_VALID, count_type, valid_events

_BIG = "decimal(38,0)"


def _cents(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c.cast("decimal(18,2)") * F.lit(100)).cast(_BIG)


def _as_double(c: Column) -> Column:
    return c.cast("double")


def price_summary(df: DataFrame, column: str = "price") -> DataFrame:
    """count, mean, sample stddev (NULL below 2 values), min and max of non-NULL values."""
    x = _cents(column)
    sums = df.where(F.col(column).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).cast(_BIG).alias("sx"),
        F.sum(x * x).cast(_BIG).alias("sxx"),
        F.min(column).alias("min"),
        F.max(column).alias("max"),
    )
    n = F.col("n").cast(_BIG)
    spread = n * F.col("sxx") - F.col("sx") * F.col("sx")
    variance = _as_double(spread) / (_as_double(n) * _as_double(n - 1)) / F.lit(10000.0)
    return sums.select(
        F.col("n").alias("count"),
        F.when(F.col("n") > 0, _as_double(F.col("sx")) / F.col("n") / F.lit(100.0)).alias("mean"),
        F.when(F.col("n") >= 2, F.sqrt(variance)).alias("stddev"),
        F.col("min").cast("double").alias("min"),
        F.col("max").cast("double").alias("max"),
    )


def price_conversion_correlation(events: DataFrame, x: str = "price", y: str = "conversion_rate") -> DataFrame:
    """Pearson correlation of an event's price with its product's conversion rate.

    Each valid event carries the conversion rate of its (product_id, brand)
    group. The rate is constant inside a group, so the sums Pearson needs are
    built per group in the same aggregation that yields the rate, and no join
    of events back to the metrics is needed:
    ``Sy = sum(n_g * r_g)``, ``Syy = sum(n_g * r_g^2)``, ``Sxy = sum(r_g * Sx_g)``.
    The rate is handled in hundredths, which leaves the correlation unchanged.
    NULL when there are fewer than 2 pairs or either side is constant.
    """
    known = {"price", "conversion_rate"}
    for name in (x, y):
        if name not in known:
            raise ValueError(f"unknown column {name!r}; expected one of {sorted(known)}")
    if (x, y) not in (("price", "conversion_rate"), ("conversion_rate", "price")):
        raise ValueError("correlation needs the two columns price and conversion_rate")
    valid = valid_events(events).where(F.col("price").isNotNull())
    px = _cents("price")
    groups = valid.groupBy("product_id", "brand").agg(
        F.count(F.lit(1)).cast(_BIG).alias("n"),
        F.sum(px).cast(_BIG).alias("sx"),
        F.sum(px * px).cast(_BIG).alias("sxx"),
        count_type("view").alias("views"),
        count_type("purchase").alias("purchases"),
    )
    v = F.col("views").cast("long")
    p = F.col("purchases").cast("long")
    a = F.lit(20000) * p + v
    b = F.lit(2) * v
    hundredths = F.when(v == 0, F.lit(0)).otherwise((a - a % b) / b).cast(_BIG)
    groups = groups.withColumn("r", hundredths)
    tot = groups.agg(
        F.sum("n").cast(_BIG).alias("n"),
        F.sum("sx").cast(_BIG).alias("sx"),
        F.sum("sxx").cast(_BIG).alias("sxx"),
        F.sum(F.col("n") * F.col("r")).cast(_BIG).alias("sy"),
        F.sum(F.col("n") * F.col("r") * F.col("r")).cast(_BIG).alias("syy"),
        F.sum(F.col("r") * F.col("sx")).cast(_BIG).alias("sxy"),
    )
    n = F.coalesce(F.col("n"), F.lit(0).cast(_BIG))
    num = n * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    corr = _as_double(num) / F.sqrt(_as_double(vx) * _as_double(vy))
    return tot.select(
        n.cast("long").alias("pairs"),
        F.when((n >= 2) & (vx > 0) & (vy > 0), corr).cast("double").alias("correlation"),
    )


def approx_users_per_type(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL users per event type, with the purchase rate.

    The sketch is merged map-side, so the shuffle carries one small register
    array per event type and task, regardless of data size or skew.
    """
    users = events.groupBy(F.col("event_type").alias("step")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users")
    )
    # The window runs over the aggregated result: one row per event type.
    view_users = F.max(F.when(F.col("step") == "view", F.col("users"))).over(Window.partitionBy())
    rate = F.when(
        F.col("step") == "purchase",
        F.when(view_users > 0, F.lit(100.0) * F.col("users") / view_users),
    )
    return users.select("step", F.col("users").cast("long"), rate.cast("double").alias("purchase_rate"))


def approx_quantiles(events: DataFrame, probabilities=(0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate price quantiles over valid events; rank error at most 1/accuracy of N."""
    probs = list(probabilities)
    q = valid_events(events).agg(F.percentile_approx("price", probs, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("price"))
    return q.select(F.explode(pairs).alias("pq")).select(
        F.col("pq.p").cast("double").alias("p"), F.col("pq.price").cast("double").alias("price")
    )


def approx_daily_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC date: estimated distinct non-NULL users and the exact row count."""
    return events.groupBy(utc_date("event_time").alias("event_date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("users"),
        F.count(F.lit(1)).alias("events"),
    )


# Count, mean, sample standard deviation, min and max of price over job C's silver.
PRICE_SUMMARY_SQL = """
WITH silver AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_session, event_time
      ORDER BY event_time NULLS FIRST, event_type NULLS FIRST, product_id NULLS FIRST,
               category_code NULLS FIRST, brand NULLS FIRST, price NULLS FIRST,
               user_id NULLS FIRST, user_session NULLS FIRST) AS rn
    FROM shop_events WHERE price > 0
  ) WHERE rn = 1
),
s AS (
  SELECT count(price) AS n,
         SUM(CAST(CAST(price AS DECIMAL(18,2)) * 100 AS DECIMAL(38,0))) AS sx,
         SUM(CAST(CAST(price AS DECIMAL(18,2)) * 100 AS DECIMAL(38,0)) * CAST(CAST(price AS DECIMAL(18,2)) * 100 AS DECIMAL(38,0))) AS sxx,
         min(price) AS mn, max(price) AS mx
  FROM silver WHERE price IS NOT NULL
)
SELECT n AS count,
       CASE WHEN n > 0 THEN CAST(sx AS DOUBLE) / n / 100.0 END AS mean,
       CASE WHEN n >= 2 THEN sqrt(CAST(CAST(n AS DECIMAL(38,0)) * sxx - sx * sx AS DOUBLE)
                                  / (CAST(n AS DOUBLE) * CAST(n - 1 AS DOUBLE)) / 10000.0) END AS stddev,
       mn AS min, mx AS max
FROM s
"""

# Pearson correlation of price with the product's conversion rate over valid events.
PRICE_CONVERSION_CORRELATION_SQL = f"""
WITH g AS (
  SELECT CAST(count(*) AS DECIMAL(38,0)) AS n,
         SUM(CAST(CAST(price AS DECIMAL(18,2)) * 100 AS DECIMAL(38,0))) AS sx,
         SUM(CAST(CAST(price AS DECIMAL(18,2)) * 100 AS DECIMAL(38,0)) * CAST(CAST(price AS DECIMAL(18,2)) * 100 AS DECIMAL(38,0))) AS sxx,
         count(*) FILTER (WHERE event_type = 'view') AS v,
         count(*) FILTER (WHERE event_type = 'purchase') AS p
  FROM shop_events WHERE {_SQL_VALID} GROUP BY product_id, brand
),
r AS (
  SELECT n, sx, sxx, CAST(CASE WHEN v = 0 THEN 0 ELSE (20000 * p + v) // (2 * v) END AS DECIMAL(38,0)) AS r FROM g
),
t AS (
  SELECT SUM(n) AS n, SUM(sx) AS sx, SUM(sxx) AS sxx, SUM(n * r) AS sy, SUM(n * r * r) AS syy, SUM(r * sx) AS sxy FROM r
)
SELECT CAST(COALESCE(n, 0) AS BIGINT) AS pairs,
       CASE WHEN n >= 2 AND n * sxx - sx * sx > 0 AND n * syy - sy * sy > 0 THEN
         CAST(n * sxy - sx * sy AS DOUBLE)
           / sqrt(CAST(n * sxx - sx * sx AS DOUBLE) * CAST(n * syy - sy * sy AS DOUBLE))
       END AS correlation
FROM t
"""
