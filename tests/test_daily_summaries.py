"""Stored summaries and totals of days against exact counts over the log."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickflow import jobs
from clickflow.plans import daily_summaries, user_totals
from clickflow.session import new_work_dir
from clickflow.sources.tables import read_events


def day(k: int) -> dt.date:
    return dt.date(2024, 10, 1) + dt.timedelta(days=k)


def test_rolling_users_are_close_to_exact_counts(spark, medium_dir):
    active = {}
    events = read_events(spark, medium_dir)
    for r in events.where("user_id IS NOT NULL").select(F.to_date("event_time").alias("d"), "user_id").distinct().collect():
        active.setdefault(r["d"], set()).add(r["user_id"])
    first, last = min(active), max(active)
    found = {r["event_date"]: r for r in jobs.rolling_active_users(spark, medium_dir).collect()}
    assert sorted(found) == [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]
    for date, r in found.items():
        for n in (7, 30):
            exact = len(set().union(*(active.get(date - dt.timedelta(days=k), ()) for k in range(n))))
            assert r[f"users_{n}d"] == pytest.approx(exact, rel=0.05)


def made_up_events(spark, rows: list[tuple]):
    """Rows of day, user and product, made up for the test."""
    made = [(dt.datetime.combine(day(d), dt.time(23, 59, 59), dt.timezone.utc), u, p, 1.5) for d, u, p in rows]
    return spark.createDataFrame(made, "event_time timestamp, user_id long, product_id long, price double")


def test_user_days_merge_and_stay_apart(spark):
    path = f"{new_work_dir(spark, 'test_user_days')}/users"
    events = made_up_events(spark, [(0, 1, 1), (0, 1, 1), (0, 2, 1), (3, 2, 1), (3, 3, 1), (3, None, 1)])
    daily_summaries.add_user_days(events, path)
    stored = {r["event_date"]: bytes(r["users"]) for r in daily_summaries.read_user_days(spark, path).collect()}
    for _ in range(2):  # adding a day again changes nothing
        daily_summaries.add_user_days(made_up_events(spark, [(40, 9, 1)]), path)
    days = daily_summaries.read_user_days(spark, path)
    assert {r["event_date"]: bytes(r["users"]) for r in days.where(F.col("event_date") < F.lit(day(40))).collect()} == stored
    between = lambda *ends: daily_summaries.users_between(days, *ends).first()["users"]
    assert [between(), between(day(0), day(3)), between(day(1), day(3)), between(day(4), day(9))] == [4, 3, 2, 0]
    rolling = {r["event_date"]: (r["users_7d"], r["users_30d"]) for r in daily_summaries.rolling_users(days).collect()}
    assert len(rolling) == 41
    assert [rolling[day(k)] for k in (0, 3, 7, 10, 35, 40)] == [(2, 2), (3, 3), (2, 3), (0, 3), (0, 0), (1, 1)]


def test_frequent_products_stay_within_the_error(spark, medium_dir):
    events = read_events(spark, medium_dir)
    path = f"{new_work_dir(spark, 'test_product_days')}/products"
    daily_summaries.add_product_days(events, path)
    days = daily_summaries.read_product_days(spark, path)
    rows = events.select(F.to_date("event_time"), "product_id").collect()
    for first, last in ((None, None), (day(3), day(9)), (day(20), day(20)), (dt.date(2020, 1, 1), dt.date(2020, 2, 1))):
        exact = Counter(p for d, p in rows if (first is None or first <= d) and (last is None or d <= last))
        total = exact.total()
        found = {r["product_id"]: r["events"] for r in daily_summaries.frequent_products(days, first, last).collect()}
        assert {p for p, n in exact.items() if n >= 0.005 * total} <= found.keys()
        assert all(exact[p] >= 0.0025 * total and abs(exact[p] - n) <= 0.001 * total for p, n in found.items())
        assert found or not total
    assert jobs.frequent_products_by_range(spark, medium_dir).columns == ["product_id", "events"]


def test_totals_are_carried_from_day_to_day(spark):
    path = new_work_dir(spark, "test_totals")
    events = made_up_events(spark, [(0, 1, 1), (0, 1, 1), (0, None, 1), (2, 1, 1), (2, 2, 1), (5, None, 1), (5, 2, 1)])
    upto = lambda k: events.where(F.col("event_time") < F.lit(day(k + 1)).cast("timestamp"))
    user_totals.add_days(upto(0), path)
    # Days already held are neither read again nor changed, whatever is given for them.
    user_totals.add_days(upto(2).where("user_id = 1 OR event_time > '2024-10-02'"), path)
    for _ in range(2):
        user_totals.add_days(events.where("event_time > '2024-10-04'"), path)
    assert user_totals.last_day(spark, path) == day(5)
    found = {(r["user_id"], r["event_date"]): tuple(r)[2:] for r in user_totals.read_days(spark, path).collect()}
    assert found == {
        (1, day(0)): (2, 2, 3.0), (None, day(0)): (1, 1, 1.5), (1, day(2)): (1, 3, 4.5),
        (2, day(2)): (1, 1, 1.5), (None, day(5)): (1, 2, 3.0), (2, day(5)): (1, 2, 3.0),
    }
    user_totals.add_days(events.limit(0), path)
    assert user_totals.read_days(spark, path).count() == 6
