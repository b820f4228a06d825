"""The three layered (bronze -> silver -> gold) jobs.

Each layer reads the stored table of the layer before it and overwrites its
own table, so any layer can be rerun on its own and reruns are idempotent
(job B's bronze is the exception by design: it appends landed lines).

* Job A: typed click log -> valid events -> total price per brand.
* Job B: landed lines as text -> identical rows collapsed -> rows per event type.
* Job C: click log stamped with its load time -> positive prices, one row per
  session and second, with a product name -> total price per product.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.columns import exact_sum, is_valid_event, product_name
from clickflow.operators.dedup import distinct_rows, keep_least_per_key
from clickflow.session import in_utc
from clickflow.sources.storage import save_table, write_path


class LayerError(RuntimeError):
    """A layer of a layered job failed; the message names the layer."""


def run_layer(layer: str, fn):
    try:
        return fn()
    except LayerError:
        raise
    except Exception as exc:  # the layer's name must reach the caller
        raise LayerError(f"layer {layer!r} failed: {exc}") from exc


# ---------------------------------------------------------------- job A

def brand_bronze(events: DataFrame, path: str) -> None:
    write_path(events, path)


def brand_silver(spark: SparkSession, bronze_path: str, path: str) -> None:
    write_path(spark.read.parquet(bronze_path).where(is_valid_event()), path)


def brand_gold(spark: SparkSession, silver_path: str, path: str) -> None:
    gold = (
        spark.read.parquet(silver_path)
        .groupBy("brand")
        .agg(exact_sum("price").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), F.asc_nulls_first("brand"))
    )
    write_path(gold, path)


def read_brand_gold(spark: SparkSession, path: str) -> DataFrame:
    """Gold of job A, sorted when read (file order is not a sort guarantee)."""
    return spark.read.parquet(path).orderBy(F.desc("total_revenue"), F.asc_nulls_first("brand"))


def brand_revenue_layers(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Run job A under ``root``; return gold, total price per brand, descending."""
    bronze, silver, gold = f"{root}/bronze", f"{root}/silver", f"{root}/gold"
    run_layer("bronze", lambda: brand_bronze(events, bronze))
    run_layer("silver", lambda: brand_silver(spark, bronze, silver))
    run_layer("gold", lambda: brand_gold(spark, silver, gold))
    return read_brand_gold(spark, gold)


# ---------------------------------------------------------------- job B

def count_bronze(landing: DataFrame, path: str) -> None:
    """Append every landed line, all columns as text; a rerun appends again."""
    as_text = landing.select(*[F.col(c).cast("string").alias(c) for c in landing.columns])
    write_path(as_text, path, mode="append")


def count_silver(spark: SparkSession, bronze_path: str, path: str) -> None:
    write_path(distinct_rows(spark.read.parquet(bronze_path)), path)


def count_gold(spark: SparkSession, silver_path: str, path: str) -> None:
    write_path(spark.read.parquet(silver_path).groupBy("event_type").count(), path)


def event_count_layers(spark: SparkSession, landing: DataFrame, root: str, runs: int = 1) -> DataFrame:
    """Run job B under ``root`` (bronze ``runs`` times); return gold rows per event type."""
    bronze, silver, gold = f"{root}/bronze", f"{root}/silver", f"{root}/gold"
    for _ in range(runs):
        run_layer("bronze", lambda: count_bronze(landing, bronze))
    run_layer("silver", lambda: count_silver(spark, bronze, silver))
    run_layer("gold", lambda: count_gold(spark, silver, gold))
    return spark.read.parquet(gold)


# ---------------------------------------------------------------- job C

BRONZE_TABLE = "bronze_events"
SILVER_TABLE = "silver_events"
GOLD_TABLE = "gold_product_revenue"


def stamp(events: DataFrame, load_time: dt.datetime | None) -> DataFrame:
    """Bronze of job C: every row plus ``ingestion_ts``, the load time."""
    ts = F.lit(in_utc(load_time)).cast("timestamp") if load_time is not None else F.current_timestamp()
    return events.withColumn("ingestion_ts", ts)


def product_silver(bronze: DataFrame) -> DataFrame:
    """Silver of job C: price > 0, then the least row per (user_session, event_time), then product_name."""
    positive = bronze.where(F.col("price") > 0)
    one_per_key = keep_least_per_key(positive, ["user_session", "event_time"])
    return one_per_key.withColumn("product_name", product_name())


def product_gold(silver: DataFrame) -> DataFrame:
    """Gold of job C: total price per (product_id, product_name), all event types."""
    return silver.groupBy("product_id", "product_name").agg(exact_sum("price").alias("total_revenue"))


@dataclass(frozen=True)
class LayerResult:
    layer: str
    table_name: str
    path: str


LAYERS = ("bronze", "silver", "gold")


def run_product_layer(
    spark: SparkSession,
    layer: str,
    source: Callable[[], DataFrame],
    root: str,
    load_time: dt.datetime | None = None,
) -> LayerResult:
    """Run one layer of job C, reading the stored table of the layer before it.

    ``source`` opens the click log, which only bronze reads. Raises ``LayerError`` naming the layer when the name is unknown or the
    input table is missing; nothing is written then.
    """
    if layer not in LAYERS:
        raise LayerError(f"unknown layer {layer!r}; expected one of {', '.join(LAYERS)}")
    paths = {name: f"{root}/{name}" for name in (BRONZE_TABLE, SILVER_TABLE, GOLD_TABLE)}

    def previous(table: str) -> DataFrame:
        if not spark.catalog.tableExists(table):
            raise LayerError(f"layer {layer!r} failed: input table {table} does not exist")
        return spark.table(table)

    if layer == "bronze":
        run_layer(layer, lambda: save_table(stamp(source(), load_time), BRONZE_TABLE, paths[BRONZE_TABLE]))
        return LayerResult(layer, BRONZE_TABLE, paths[BRONZE_TABLE])
    if layer == "silver":
        bronze = previous(BRONZE_TABLE)
        run_layer(layer, lambda: save_table(product_silver(bronze), SILVER_TABLE, paths[SILVER_TABLE]))
        return LayerResult(layer, SILVER_TABLE, paths[SILVER_TABLE])
    silver = previous(SILVER_TABLE)
    run_layer(layer, lambda: save_table(product_gold(silver), GOLD_TABLE, paths[GOLD_TABLE]))
    return LayerResult(layer, GOLD_TABLE, paths[GOLD_TABLE])


def layer_report(spark: SparkSession, result: LayerResult, run_date: str) -> DataFrame:
    """One row: layer, run_date, table_name and the stored table's row count."""
    return spark.read.parquet(result.path).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(result.layer).alias("layer"),
        F.lit(run_date).alias("run_date"),
        F.lit(result.table_name).alias("table_name"),
        F.col("row_count"),
    )


def product_revenue_layers(
    spark: SparkSession, events: DataFrame, root: str, load_time: dt.datetime | None = None
) -> DataFrame:
    """Run job C's three layers in turn under ``root``; return gold."""
    result = None
    for layer in LAYERS:
        result = run_product_layer(spark, layer, lambda: events, root, load_time)
    return spark.read.parquet(result.path)


# Job A gold: total price per brand over valid events, all event types.
BRAND_REVENUE_LAYERS_SQL = """
SELECT brand, CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM shop_events WHERE user_id IS NOT NULL AND price > 0
GROUP BY brand ORDER BY total_revenue DESC, brand NULLS FIRST
"""

# Job B gold: rows per event_type after collapsing identical landed lines.
EVENT_COUNT_LAYERS_SQL = """
SELECT event_type, count(*) AS count FROM (SELECT DISTINCT * FROM landing_events) GROUP BY event_type
"""

# Job C silver, as the reports read it (the load time is a parameter of the job).
PRODUCT_SILVER_SQL = """
SELECT *, COALESCE(string_split(category_code, '.')[-1], 'Other') AS product_name FROM (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_session, event_time
      ORDER BY event_time NULLS FIRST, event_type NULLS FIRST, product_id NULLS FIRST,
               category_code NULLS FIRST, brand NULLS FIRST, price NULLS FIRST,
               user_id NULLS FIRST, user_session NULLS FIRST) AS rn
    FROM shop_events WHERE price > 0
  ) WHERE rn = 1
)
"""

# Job C gold: total price per (product_id, product_name) over silver.
PRODUCT_REVENUE_LAYERS_SQL = f"""
SELECT product_id, product_name, CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM ({PRODUCT_SILVER_SQL}) GROUP BY product_id, product_name
"""
