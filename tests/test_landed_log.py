"""Landed files are added to the click log once, however often they are delivered or loaded."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickflow.plans import landed_log
from clickflow.session import new_work_dir
from clickflow.sources.tables import read_events, read_landing


def test_loading_again_adds_nothing(spark, small_dir):
    root = new_work_dir(spark, "test_landed_log")
    events, lines = read_events(spark, small_dir), read_landing(spark, small_dir)
    landed_log.start_log(events, f"{root}/log")
    part = F.pmod(F.xxhash64("source_file"), F.lit(2))
    counts = []
    for rows in (lines.where(part == 1), lines.where(part == 0), lines, lines.withColumn("source_file", F.regexp_replace("source_file", r"(_retry)?\.csv$", "_retry.csv"))):
        landed_log.add_lines(spark, rows, f"{root}/log", f"{root}/quarantine")
        counts.append((landed_log.read_log(spark, f"{root}/log").count(), spark.read.parquet(f"{root}/quarantine").count()))
    assert counts[1] == counts[2] == counts[3] and events.count() < counts[0][0] < counts[1][0]
