"""Recommendations follow the tastes of similar users and leave out what a user has bought."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from clickflow import jobs
from clickflow.plans import recommendations
from clickflow.schema import EVENT_SCHEMA
from clickflow.session import new_work_dir
from clickflow.sources.tables import read_events


def _events(spark, actions):
    at = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(at, kind, product, None, None, 1.0, user, "s") for user, kind, product in actions], EVENT_SCHEMA)


@pytest.mark.parametrize("offered", [recommendations.OFFERED, 12])  # of 12, some have bought nearly as many
def test_users_get_products_of_their_own_kind(spark, monkeypatch, offered):
    monkeypatch.setattr(recommendations, "OFFERED", offered)
    # Invented shoppers: even users look at products 0 to 19, odd ones at 100 to 119; each buys some.
    actions = [(u, "purchase" if (u + p) % 4 == 0 else "view", p + 100 * (u % 2)) for u in range(40) for p in range(20) if (u * 7 + p * 3) % 5]
    actions += [(50, "purchase", p) for p in range(15)] + [(None, "view", 3)]
    got = recommendations.recommend(_events(spark, actions), new_work_dir(spark, "test_recommend"), k=4).collect()
    bought = {(u, p) for u, kind, p in actions if kind == "purchase"}
    assert not bought & {(r["user_id"], r["product_id"]) for r in got}
    assert sorted((r["user_id"], r["rank"]) for r in got) == [(u, k) for u in [*range(40), 50] for k in range(1, 5)]
    assert all((r["product_id"] >= 100) == (r["user_id"] % 2 == 1) for r in got)


def test_no_events_no_recommendations(spark):
    assert recommendations.recommend(_events(spark, []), new_work_dir(spark, "test_recommend")).count() == 0


def test_every_user_gets_ten_products(spark, small_dir):
    got = jobs.product_recommendations(spark, small_dir)
    users = read_events(spark, small_dir).where("user_id IS NOT NULL AND event_type != 'remove_from_cart'").select("user_id").distinct()
    assert got.groupBy("user_id").count().where("count = 10").count() == users.count()


def test_offers_hold_what_all_products_would_give(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(recommendations, "OFFERED", 80)  # of 340 products
    known = recommendations.preferences(read_events(spark, medium_dir))
    model = ALS(userCol="user_id", itemCol="product_id", ratingCol="interest", implicitPrefs=True, rank=16, maxIter=4, seed=7).fit(known)
    best = model.recommendForAllUsers(10).select("user_id", F.explode("recommendations.product_id").alias("product_id"))
    found = recommendations.ranked_offers(model, known.select("user_id", F.lit(10).alias("wanted")).distinct())
    assert found.count() == best.count()
    assert found.join(best, ["user_id", "product_id"]).count() >= 0.93 * best.count()
