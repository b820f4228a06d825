"""Publishing tables and views into bronze, silver and gold schemas.

Every table is an external Parquet table whose files live under the folder the
caller passes (normally below the shared ``spark.checkpoint.dir``), so that the
files outlive the session and every executor reaches them. Views are stored
SQL over those tables; readers get the current rows without copies.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.columns import is_valid_event, utc_date
from clickflow.operators import metrics
from clickflow.operators.profiles import MONTHLY_BRAND_REVENUE_SQL, monthly_brand_revenue, with_month
from clickflow.schema import EVENT_COLUMNS
from clickflow.session import sql_string
from clickflow.sources.storage import create_table_as, save_table, table_exists, write_path

log = logging.getLogger(__name__)

LAYER_SCHEMAS = ["bronze", "silver", "gold"]


def ensure_schema(spark: SparkSession, name: str, root: str) -> None:
    """Create schema ``name`` (stored under ``root``) unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_string(f'{root}/{name}.db')}")


def replace_table(spark: SparkSession, df: DataFrame, name: str, path: str) -> int:
    """Drop ``name`` if present, recreate it from ``df`` at ``path``; return its row count."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    save_table(df, name, path, mode="errorifexists")
    return spark.table(name).count()


# ------------------------------------------------------------ views


def top_products_view(spark: SparkSession, events: DataFrame, root: str, k: int = 100, min_purchases: int = 10) -> DataFrame:
    """Write gold.products (per product name), then view gold.top_products over it.

    The view keeps names bought more than ``min_purchases`` times: the ``k``
    with most revenue, ties by name.
    """
    ensure_schema(spark, "gold", root)
    replace_table(spark, metrics.product_name_metrics(events), "gold.products", f"{root}/gold/products")
    spark.sql(
        f"""
        CREATE OR REPLACE VIEW gold.top_products AS
        SELECT product_name, revenue, conversion_rate FROM gold.products
        WHERE purchases > {int(min_purchases)}
        ORDER BY revenue DESC, product_name ASC
        LIMIT {int(k)}
        """
    )
    _describe("gold.top_products", spark)
    return spark.table("gold.top_products")


def top_product_metrics_view(spark: SparkSession, events: DataFrame, root: str, k: int = 100) -> DataFrame:
    """Write gold.product_metrics, then replace view gold.top_products with its best ``k`` pairs."""
    ensure_schema(spark, "gold", root)
    replace_table(spark, metrics.product_metrics(events), "gold.product_metrics", f"{root}/gold/product_metrics")
    spark.sql(
        f"""
        CREATE OR REPLACE VIEW gold.top_products AS
        SELECT product_id, brand, revenue, conversion_rate FROM gold.product_metrics
        WHERE revenue > 0
        ORDER BY revenue DESC, product_id ASC, brand ASC NULLS FIRST
        LIMIT {int(k)}
        """
    )
    _describe("gold.top_products", spark)
    return spark.table("gold.top_products")


def brand_revenue_function(spark: SparkSession, events: DataFrame, root: str, name: str = "brand_revenue_in") -> None:
    """Write gold.monthly_brands and publish table function ``name`` over it.

    ``SELECT * FROM brand_revenue_in('2024-11')`` gives readers the brands of one
    month with revenue and rank, and no other column. Spark calls table functions
    by plain name, so it lies in the current schema.
    """
    ensure_schema(spark, "gold", root)
    monthly = monthly_brand_revenue(with_month(metrics.valid_events(events)))
    replace_table(spark, monthly, "gold.monthly_brands", f"{root}/gold/monthly_brands")
    spark.sql(
        f"""
        CREATE OR REPLACE FUNCTION {name}(wanted STRING COMMENT 'month as yyyy-MM')
        RETURNS TABLE (brand STRING, revenue DOUBLE, place INT)
        RETURN SELECT brand, revenue, rank() OVER (PARTITION BY month ORDER BY revenue DESC)
               FROM gold.monthly_brands WHERE month = wanted
        """
    )


def _describe(name: str, spark: SparkSession) -> list[tuple[str, str]]:
    cols = [(r["col_name"], r["data_type"]) for r in spark.sql(f"DESCRIBE TABLE {name}").collect()]
    log.info("view %s columns: %s", name, cols)
    return cols


# ------------------------------------------------------------ layer schemas


def publish_layer_tables(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Publish bronze.events, silver.events_clean and three gold metric tables; report row counts."""
    for schema in LAYER_SCHEMAS:
        ensure_schema(spark, schema, root)
    valid = events.where(is_valid_event())
    plan = [
        ("bronze", "events", events),
        ("silver", "events_clean", valid),
        ("gold", "product_metrics", metrics.product_metrics(events)),
        ("gold", "category_metrics", metrics.category_metrics(events)),
        ("gold", "daily_metrics", metrics.daily_metrics(events)),
    ]
    counts = [(s, t, replace_table(spark, df, f"{s}.{t}", f"{root}/{s}/{t}")) for s, t, df in plan]
    log.info("current catalog %s, schema %s", spark.catalog.currentCatalog(), spark.catalog.currentDatabase())
    for schema in LAYER_SCHEMAS:
        log.info("schema %s: %s", schema, [t.name for t in spark.catalog.listTables(schema)])
    return spark.createDataFrame(counts, "schema_name string, table_name string, row_count bigint")


# ------------------------------------------------------------ monthly silver


def monthly_silver(events: DataFrame) -> DataFrame:
    """Valid events with ``event_date`` (UTC) and ``month`` ('YYYY-MM'), repeats kept."""
    dated = events.where(is_valid_event()).withColumn("event_date", utc_date("event_time"))
    return dated.select(F.date_format("event_date", "yyyy-MM").alias("month"), "event_date", *EVENT_COLUMNS)


def monthly_silver_tables(spark: SparkSession, events: DataFrame, root: str, prefix: str = "silver_events") -> DataFrame:
    """Write one table per month present (one pass, one folder per month); return their union.

    The monthly folders are written by a single partitioned write; each month
    is then registered as its own table over its folder. Only the list of
    months (one per calendar month) reaches the driver.
    """
    path = f"{root}/monthly"
    write_path(monthly_silver(events), path, partition_by=["month"])
    months = sorted(r["month"] for r in spark.read.parquet(path).select("month").distinct().collect())
    tables = []
    for month in months:
        name = f"{prefix}_{month.replace('-', '_')}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {sql_string(f'{path}/month={month}')}")
        tables.append(spark.table(name).select(F.lit(month).alias("month"), "event_date", *EVENT_COLUMNS))
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


# ------------------------------------------------------------ copies


def event_table_copies(
    spark: SparkSession, events: DataFrame, root: str, named: str = "events_named", copy: str = "events_copy"
) -> DataFrame:
    """Store the click log by path and by name, copy it by query, append 100 rows to the path table."""
    path_table = f"{root}/events_path"
    write_path(events, path_table, mode="overwrite")
    save_table(events, named, f"{root}/{named}", mode="overwrite")
    create_table_as(spark, copy, spark.table(named), f"{root}/{copy}", replace=table_exists(spark, copy))
    write_path(events.limit(100), path_table, mode="append")
    counts = [
        ("path", spark.read.parquet(path_table).count()),
        ("named", spark.table(named).count()),
        ("copy", spark.table(copy).count()),
    ]
    return spark.createDataFrame(counts, "table_kind string, row_count bigint")


# ------------------------------------------------------------ reference SQL (DuckDB)

_SQL_NAME = "COALESCE(string_split(category_code, '.')[-1], 'Other')"

# Rows of gold.top_products over gold.products (per product name, valid events).
TOP_PRODUCTS_VIEW_SQL = f"""
SELECT product_name, revenue, {metrics.sql_rate('purchases', 'views')} AS conversion_rate
FROM (
  SELECT {_SQL_NAME} AS product_name,
         count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         {metrics._SQL_REVENUE} AS revenue
  FROM shop_events WHERE {metrics._SQL_VALID} GROUP BY 1
) WHERE purchases > 10
ORDER BY revenue DESC, product_name LIMIT 100
"""

# Rows of gold.top_products over gold.product_metrics.
TOP_PRODUCT_METRICS_VIEW_SQL = f"""
SELECT product_id, brand, revenue, conversion_rate FROM ({metrics.PRODUCT_METRICS_SQL})
WHERE revenue > 0 ORDER BY revenue DESC, product_id, brand NULLS FIRST LIMIT 100
"""

# Brands of November with their revenue and rank.
BRAND_REVENUE_IN_MONTH_SQL = f"""
SELECT brand, revenue, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS place
FROM ({MONTHLY_BRAND_REVENUE_SQL}) WHERE month = '2024-11'
"""

# Valid events with their UTC date and month.
MONTHLY_SILVER_TABLES_SQL = f"""
SELECT strftime(CAST(timezone('UTC', event_time) AS DATE), '%Y-%m') AS month,
       CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       event_time, event_type, product_id, category_code, brand, price, user_id, user_session
FROM shop_events WHERE {metrics._SQL_VALID}
"""

# Stored-table counts: the path table holds 100 rows more.
EVENT_TABLE_COPIES_SQL = """
SELECT 'path' AS table_kind, count(*) + 100 AS row_count FROM shop_events
UNION ALL SELECT 'named', count(*) FROM shop_events
UNION ALL SELECT 'copy', count(*) FROM shop_events
"""
