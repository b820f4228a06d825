"""The nightly run: corrections and landed log files go into the click log, and the gold tables follow.

The click log is kept as a :class:`VersionedTable`. A night merges its correction
batches one by one and then appends the lines of its landed files. The gold tables are
sums over events, so a night adds what came and takes away what went; the log isn't
read again for them.

Every step first looks at what is stored, so a night can be run again at any time:
after it was stopped it goes on where it was, and after it finished it changes nothing,
unless a file was delivered again with lines that were missing before.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.columns import MONEY, is_valid_event, percent_rate, utc_date
from clickflow.plans.corrections import INITIAL_LOAD_TIME, merge_by_user_time
from clickflow.plans.landed_log import LINE, different_lines
from clickflow.plans.layers import run_layer
from clickflow.plans.versioned import APPEND, VersionedTable
from clickflow.schema import EVENT_COLUMNS
from clickflow.session import complete_folders, path_exists
from clickflow.sources import landing

#: The gold tables and what each has one row for.
GOLD_KEYS = {"product_metrics": ["product_id", "brand"], "category_metrics": ["category_code"], "daily_metrics": ["event_date"]}
# Kinds of stored landed lines.
GOOD, QUARANTINE = "good", "quarantine"
SUMS = ["events", "views", "purchases", "revenue"]


def _batch_nights(updates: DataFrame) -> DataFrame:
    """Each correction batch with its night, the date of its earliest time."""
    return updates.groupBy("batch_id").agg(utc_date(F.min("batch_time")).alias("night"))


def nights(updates: DataFrame, lines: DataFrame) -> list[dt.date]:
    """Dates with a correction batch or a landed file, in order; as few as days on the calendar."""
    landed = lines.select("source_file").distinct().select(landing.landing_date().alias("night"))
    dates = _batch_nights(updates).select("night").union(landed).distinct().where(F.col("night").isNotNull())
    return sorted(r[0] for r in dates.collect())


def _signed_sum(counted: Column, value: Column | None = None) -> Column:
    return F.coalesce(F.sum(F.when(counted, F.col("sign") if value is None else value * F.col("sign"))), F.lit(0))


class NightlyRun:
    """The click log with its landed lines, quarantine and gold tables, all stored below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = VersionedTable(spark, f"{self.root}/log", EVENT_COLUMNS)

    def start(self, events: DataFrame) -> None:
        """Store the click log that the first night begins with, unless there is one."""
        if not path_exists(self.spark, f"{self.root}/log/log"):
            self.log.create(events, INITIAL_LOAD_TIME)

    def run(self, night: dt.date, updates: DataFrame, lines: DataFrame) -> None:
        """Run one night, given all corrections and landed lines there are. An error names the layer that failed."""
        run_layer("bronze", lambda: self._correct(night, updates))
        run_layer("bronze", lambda: self._add_lines(night, lines))
        run_layer("gold", self._refresh_gold)

    def _correct(self, night: dt.date, updates: DataFrame) -> None:
        batches = [r["batch_id"] for r in _batch_nights(updates).where(F.col("night") == F.lit(night)).collect()]
        if batches:
            merge_by_user_time(self.log, updates.where(F.col("batch_id").isin(batches)))

    def _add_lines(self, night: dt.date, lines: DataFrame) -> None:
        """Append the night's new good lines to the log, and write its new bad ones to quarantine with a reason.

        Lines are stored under the number of the version they are about to make. A load that
        was stopped made no version, so the next one writes over what it left.
        """
        landed = lines.where(landing.landing_date() == F.lit(night))
        parsed = landing.parse_lines(different_lines(landed), keep=[LINE]).where(~F.col("is_header"))
        loaded = self.lines()
        if loaded is not None:
            # A digest has the file's name in it, so only lines of the same night can be the same.
            known = loaded.where(landing.landing_date() == F.lit(night)).select(LINE)
            parsed = parsed.join(known, LINE, "left_anti").select(*parsed.columns)
        stored = f"{self.root}/lines/load={self.log.current_version() + 1}"
        kind = F.when(F.col("reject_reason").isNull(), GOOD).otherwise(QUARANTINE)
        parsed.withColumn("kind", kind).write.mode("overwrite").partitionBy("kind").parquet(stored)
        new = self.spark.read.schema(f"{parsed.drop('kind').schema.toDDL()}, kind string").parquet(stored)
        if not new.isEmpty():
            end = dt.datetime.combine(night + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
            self.log.append(new.where(F.col("kind") == GOOD), end)

    def lines(self) -> DataFrame | None:
        """All landed lines loaded so far, typed and as they were; those of kind ``quarantine`` have a reason."""
        loads = [r[0] for r in self.log.log().where(F.col("operation") == APPEND).select("version").collect()]
        return self.spark.read.parquet(f"{self.root}/lines").where(F.col("load").isin(loads)) if loads else None

    def _refresh_gold(self) -> None:
        """Bring the gold tables up to the log's version, each by a job of its own at the same time."""
        version, oldest = self.log.current_version(), self.log.oldest_readable()
        known = {t: complete_folders(self.spark, f"{self.root}/gold/{t}", "version-") for t in GOLD_KEYS}
        behind = {t: max((v for v in found if v >= oldest), default=None) for t, found in known.items() if version not in found}
        changes = {v: self._changes_since(v, version) for v in set(behind.values())}
        with ThreadPoolExecutor(len(GOLD_KEYS)) as jobs:
            for done in [jobs.submit(self._write_gold, t, v, changes[v], version) for t, v in behind.items()]:
                done.result()

    def _changes_since(self, before: int | None, version: int) -> DataFrame:
        """Valid events that came (sign 1) and went (-1) since version ``before``; without one, all there are."""
        if before is None:
            changes = self.log.read_version(version).withColumn("sign", F.lit(1))
        else:
            changes = self.log.differences(before, version)
        return changes.where(is_valid_event()).withColumn("event_date", utc_date())

    def _write_gold(self, table: str, before: int | None, changes: DataFrame, version: int) -> None:
        path, keys, bought = f"{self.root}/gold/{table}", GOLD_KEYS[table], F.col("event_type") == "purchase"
        sums = changes.groupBy(*keys).agg(
            F.sum("sign").alias("events"),
            _signed_sum(F.col("event_type") == "view").alias("views"),
            _signed_sum(bought).alias("purchases"),
            _signed_sum(bought, F.col("price").cast(MONEY)).cast("decimal(38,2)").alias("revenue"),
        )
        if before is not None:
            stored = self.spark.read.parquet(f"{path}/version-{before}")
            sums = stored.unionByName(sums).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUMS])
        # A group is gone once its last event is.
        sums.where("events > 0").write.mode("overwrite").parquet(f"{path}/version-{version}")

    def gold(self, table: str) -> DataFrame:
        """One of the gold tables as the last night left it."""
        path = f"{self.root}/gold/{table}"
        sums = self.spark.read.parquet(f"{path}/version-{complete_folders(self.spark, path, 'version-')[-1]}")
        revenue = F.col("revenue").cast("double")
        if table == "daily_metrics":
            return sums.select("event_date", revenue.alias("daily_revenue"), F.col("purchases").alias("daily_purchases"), F.col("views").alias("daily_views"))
        return sums.select(*GOLD_KEYS[table], "views", "purchases", revenue.alias("revenue"), percent_rate("purchases", "views").alias("conversion_rate"))
