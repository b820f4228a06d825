"""The nightly run against a plain replay of the same nights, row by row."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickflow.operators import metrics
from clickflow.plans.layers import LayerError
from clickflow.plans.nightly import NightlyRun, nights
from clickflow.schema import EVENT_COLUMNS
from clickflow.session import new_work_dir
from clickflow.sources.landing import SAME_LINE_SQL, _sql_parsed
from clickflow.sources.tables import read_events, read_landing, read_updates
from tests import oracle

TYPED_LINES_SQL = _sql_parsed(SAME_LINE_SQL) + """
SELECT CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS night,
       ts, event_type, pid, category_code, brand, pr, uid, user_session FROM q WHERE good
"""
TIME, USER = EVENT_COLUMNS.index("event_time"), EVENT_COLUMNS.index("user_id")


def replayed(folder: str, last: dt.date) -> Counter:
    """The click log after the nights up to ``last``, in plain Python."""
    con = oracle.duck(folder)
    columns = ", ".join(EVENT_COLUMNS)
    log = oracle.rows_of_duck(con, f"SELECT {columns} FROM shop_events")[1]
    lines = oracle.rows_of_duck(con, TYPED_LINES_SQL)[1]
    batches = {}
    for batch, when, *row in oracle.rows_of_duck(con, f"SELECT batch_id, batch_time, {columns} FROM event_updates")[1]:
        batches.setdefault(batch, []).append((when, tuple(row)))
    batch_nights = {batch: min(when for when, _ in rows).date() for batch, rows in batches.items()}
    for night in sorted({*batch_nights.values(), *(line[0] for line in lines)}):
        if night > last:
            break
        for batch in sorted(b for b, n in batch_nights.items() if n == night):
            source = {}
            for _, row in batches[batch]:
                key = (row[USER], row[TIME])
                least = min(row, source.get(key, row), key=lambda r: [(v is not None, v) for v in r])
                source[key] = least
            there = {(r[USER], r[TIME]) for r in log if r[USER] is not None}
            log = [source.get((r[USER], r[TIME]), r) if r[USER] is not None else r for r in log]
            log += [row for key, row in source.items() if key not in there]
        log += [line[1:] for line in lines if line[0] == night]
    return Counter(log)


def rows(df) -> Counter:
    return Counter(oracle.rows_of_spark(df))


def test_nights_match_a_plain_replay(spark, odd_dir):
    updates, lines = read_updates(spark, odd_dir), read_landing(spark, odd_dir)
    run = NightlyRun(spark, new_work_dir(spark, "test_nightly"))
    run.start(read_events(spark, odd_dir))
    *_, last = some = nights(updates, lines)[:4]  # a file is delivered twice in the fourth
    for night in some:
        run.run(night, updates, lines)
    log = run.log.read_current()
    assert rows(log) == replayed(odd_dir, last)
    for table in ("product_metrics", "category_metrics", "daily_metrics"):
        fresh = getattr(metrics, table)(log)
        assert run.gold(table).columns == fresh.columns and rows(run.gold(table)) == rows(fresh)


def test_stopped_and_repeated_nights(spark, small_dir, monkeypatch):
    updates, lines = read_updates(spark, small_dir), read_landing(spark, small_dir)
    first, second = nights(updates, lines)[:2]
    once, stopped = (NightlyRun(spark, new_work_dir(spark, "test_nightly")) for _ in range(2))
    for run in (once, stopped):
        run.start(read_events(spark, small_dir).where("event_time >= '2024-11-20'"))
    for night in (first, second):
        once.run(night, updates, lines)

    def fail(*_):
        raise OSError("made up: the disk is full")

    for step, layer in ((("_refresh_gold",), "gold"), (("log", "append"), "bronze")):
        owner = stopped if len(step) == 1 else stopped.log
        with monkeypatch.context() as broken, pytest.raises(LayerError, match=layer):
            broken.setattr(owner, step[-1], fail)
            stopped.run(first if layer == "gold" else second, updates, lines)
    part = F.col("line_no") % 2 == 0
    stopped.run(second, updates, lines.where(part))  # the rest of the lines is delivered later
    for night in (first, second):
        stopped.run(night, updates, lines)
    assert rows(stopped.log.read_current()) == rows(once.log.read_current())
    assert all(rows(stopped.gold(t)) == rows(once.gold(t)) for t in ("product_metrics", "daily_metrics"))
    versions = stopped.log.current_version()
    stopped.run(second, updates, lines)
    assert stopped.log.current_version() == versions
    bad = [run.lines().where("kind = 'quarantine' AND reject_reason IS NOT NULL").count() for run in (once, stopped)]
    assert bad[0] == bad[1] > 0
