"""Scores of likely buyers against who did buy, in months the model hasn't seen."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickflow import jobs
from clickflow.plans import buyers
from clickflow.plans.models import ModelInputError
from clickflow.session import new_work_dir
from clickflow.sources.tables import read_events


def ranked_above(scores: list[tuple[float, bool]]) -> float:
    """How often a buyer scores higher than another user, ties counting half."""
    those = [s for s, buys in scores if buys]
    others = [s for s, buys in scores if not buys]
    return sum((a > b) + (a == b) / 2 for a in those for b in others) / (len(those) * len(others))


def test_buyers_score_higher(spark, medium_dir):
    scored = jobs.next_month_buyers(spark, medium_dir)
    landed = jobs.landing_typed_ingest(spark, medium_dir).where("event_type = 'purchase'")
    bought = {r[0] for r in landed.select("user_id").distinct().collect()}
    scores = {r["user_id"]: r["score"] for r in scored.collect()}
    november = read_events(spark, medium_dir).where("user_id IS NOT NULL AND event_time >= '2024-11-01' AND event_time < '2024-12-01'")
    assert scores.keys() == {r[0] for r in november.select("user_id").distinct().collect()} and len(scores) == scored.count()
    assert all(0 <= s <= 1 for s in scores.values())
    assert ranked_above([(s, user in bought) for user, s in scores.items()]) > 0.53
    assert {r["user_id"]: r["score"] for r in jobs.next_month_buyers(spark, medium_dir).collect()} == scores


def test_only_behaviour_in_the_month_counts(spark, small_dir):
    events, root = read_events(spark, small_dir), new_work_dir(spark, "test_buyers")
    october, november = dt.date(2024, 10, 31), dt.date(2024, 11, 5)
    buyers.fit(events, october, root)
    scores = {r["user_id"]: r["score"] for r in buyers.score(events, november, root).collect()}
    renamed = events.where("event_time >= '2024-11-01' AND event_time < '2024-12-01'").withColumn("user_id", -F.col("user_id"))
    assert {-r["user_id"]: r["score"] for r in buyers.score(renamed.repartition(3), november, root).collect()} == scores
    with pytest.raises(ModelInputError, match="2024-10"):
        buyers.fit(events.where("event_type = 'view'"), october, f"{root}/views")
