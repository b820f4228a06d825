"""Correction jobs against a brute-force pandas version of the same rules."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickflow import jobs
from clickflow.operators import merge
from clickflow.plans import corrections
from clickflow.plans.versioned import VersionNotReadableError
from clickflow.schema import EVENT_COLUMNS
from clickflow.session import new_work_dir
from clickflow.sources.tables import read_events, read_updates
from tests import oracle

SCALES = ["sf0.001", "odd"]


def _frame(scale: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(oracle.data_dir(scale), f"{name}.parquet"))


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df[EVENT_COLUMNS].astype(object).itertuples(index=False):
        out.append(tuple(oracle._norm_value(None if pd.isna(v) else v) for v in rec))
    return out


def _python_rows(df: pd.DataFrame, schema) -> list[tuple]:
    """Rows of ``df`` as plain Python values Spark accepts for ``schema``."""

    def value(v, kind):
        if pd.isna(v):
            return None
        if isinstance(v, pd.Timestamp):
            return v.to_pydatetime()
        return kind(v)

    kinds = {"bigint": int, "double": float, "string": str, "timestamp": lambda v: v}
    casts = [kinds[f.dataType.simpleString()] for f in schema.fields]
    return [
        tuple(value(v, k) for v, k in zip(rec, casts))
        for rec in df[[f.name for f in schema.fields]].astype(object).itertuples(index=False)
    ]


def _merge(target: pd.DataFrame, source: pd.DataFrame, keys: list[str]) -> tuple[pd.DataFrame, int, int] | None:
    """Standard MERGE of ``source`` into ``target``; None when a target row matches two source rows."""
    src_ok = source.dropna(subset=keys)
    tgt_keys = {tuple(k) for k in target.dropna(subset=keys)[keys].itertuples(index=False)}
    counts = src_ok.groupby(keys).size()
    if any(k in tgt_keys and n > 1 for k, n in counts.items()):
        return None
    by_key = {tuple(r[keys]): r for _, r in src_ok.iterrows()}
    updated = 0
    rows = []
    for _, r in target.iterrows():
        k = tuple(r[keys])
        if not any(pd.isna(x) for x in k) and k in by_key:
            rows.append(by_key[k][EVENT_COLUMNS])
            updated += 1
        else:
            rows.append(r[EVENT_COLUMNS])
    inserted = [
        r[EVENT_COLUMNS]
        for _, r in source.iterrows()
        if any(pd.isna(x) for x in r[keys]) or tuple(r[keys]) not in tgt_keys
    ]
    out = pd.DataFrame(rows + inserted, columns=EVENT_COLUMNS)
    return out, len(inserted), updated


def _batches_by_hand(scale: str):
    table = _frame(scale, "shop_events")[EVENT_COLUMNS]
    updates = _frame(scale, "event_updates")
    history = [(0, len(table), 0, len(table))]
    tables = [table]
    for bid in sorted(updates["batch_id"].unique()):
        merged = _merge(table, updates[updates["batch_id"] == bid][EVENT_COLUMNS], ["user_session", "event_time"])
        if merged is None:
            continue
        table, ins, upd = merged
        history.append((len(history), ins, upd, len(table)))
        tables.append(table)
    return tables, history


@pytest.mark.parametrize("scale", SCALES)
def test_batches_by_session_time_match_brute_force(spark, scale):
    tables, history = _batches_by_hand(scale)
    scale_dir = oracle.data_dir(scale)
    got = jobs.upsert_batches_by_session_time(spark, scale_dir)
    assert got.columns == EVENT_COLUMNS
    assert not oracle.diff(oracle.rows_of_spark(got), _rows(tables[-1]))


@pytest.mark.parametrize("scale", SCALES)
def test_history_versions_and_retention(spark, scale):
    tables, history = _batches_by_hand(scale)
    scale_dir = oracle.data_dir(scale)
    table = corrections.corrected_table(
        spark, read_events(spark, scale_dir), read_updates(spark, scale_dir), new_work_dir(spark, "test_versions")
    )
    log = corrections.load_history(table).collect()
    assert [(r.version, r.rows_inserted, r.rows_updated, r.rows_total) for r in log] == history
    assert log[0].operation == "WRITE" and log[0].timestamp == dt.datetime(2024, 12, 1)
    assert all(r.operation == "MERGE" for r in log[1:])
    for v in {0, 1, len(history) - 1} & set(range(len(history))):
        assert not oracle.diff(oracle.rows_of_spark(table.read_version(v)), _rows(tables[v]))
    with pytest.raises(VersionNotReadableError):
        table.read_version(len(history))
    with pytest.raises(VersionNotReadableError):
        table.read_at(dt.datetime(2024, 11, 30, 23, 59, 59))
    at = dt.datetime(2024, 12, 3, 12)
    expect_v = max(r.version for r in log if r.timestamp <= at)
    assert table.version_at(at) == expect_v

    counts = corrections.version_row_counts(table).collect()[0]
    assert (counts.current_rows, counts.version0_rows) == (len(tables[-1]), len(tables[0]))
    assert counts.added_rows == len(tables[-1]) - len(tables[0])

    # A restart applies nothing twice.
    again = corrections.corrected_table(spark, read_events(spark, scale_dir), read_updates(spark, scale_dir), table.root)
    assert again.current_version() == table.current_version()

    now = dt.datetime(2024, 12, 11)
    h = max(r.version for r in log if r.timestamp <= now - dt.timedelta(hours=168))
    readable = corrections.retain(table, now).collect()
    assert [(r.version, r.readable_rows) for r in readable] == [
        (v, len(tables[v])) for v in range(h, len(history))
    ]
    if h > 0:
        with pytest.raises(VersionNotReadableError):
            table.read_version(h - 1)
    assert not oracle.diff(oracle.rows_of_spark(table.read_version(h)), _rows(tables[h]))
    assert not oracle.diff(oracle.rows_of_spark(table.read_current()), _rows(tables[-1]))


def _changes_by_hand(scale: str, after: int, upto: int) -> list[tuple]:
    """Merges every batch on user and second into a list of rows that remember their values at version ``after``."""
    keys = ["user_id", "event_time"]
    names = [c for c in EVENT_COLUMNS if c not in keys]
    rows = [[None, r, r] for r in _frame(scale, "shop_events")[EVENT_COLUMNS].astype(object).to_dict("records")]
    updates = _frame(scale, "event_updates").sort_values(EVENT_COLUMNS, na_position="first")
    for version, batch in enumerate(sorted(updates["batch_id"].unique()), 1):
        if version > upto:
            break
        source = updates[updates["batch_id"] == batch].groupby(keys, dropna=False, sort=False).head(1)[EVENT_COLUMNS].astype(object)
        source = {tuple(None if pd.isna(r[k]) else r[k] for k in keys): r for r in source.to_dict("records")}
        used = set()
        for row in rows:
            key = tuple(row[2][k] for k in keys)
            if not pd.isna(key[0]) and key in source:
                used.add(key)
                row[2] = source[key]
                row[0] = row[0] or ("update" if version > after else None)
        rows += [["insert" if version > after else None, {}, r] for k, r in source.items() if k not in used]
        if version == after:
            rows = [[None, r, r] for _, _, r in rows]
    value = lambda v: oracle._norm_value(None if v is None or pd.isna(v) else v)
    return [
        (change, *[value(new[k]) for k in keys], *[value(side.get(c)) for c in names for side in (old, new)]) for change, old, new in rows if change
    ]


@pytest.mark.parametrize("scale", SCALES)
def test_changes_between_versions_match_brute_force(spark, scale):
    folder = oracle.data_dir(scale)
    table = corrections.corrected_by_user_time(spark, read_events(spark, folder), read_updates(spark, folder), new_work_dir(spark, "test_changes"))
    last = table.current_version()
    for after, upto in ((0, last), (2, 4), (last - 1, last)):
        got = corrections.changes_between(table, after, upto)
        assert not oracle.diff(oracle.rows_of_spark(got), _changes_by_hand(scale, after, upto))
    # Old values taken out of the older version and new ones added give the newer one.
    changed = corrections.changes_between(table, 1, last)
    sides = [changed.select(*[c if c in corrections.USER_TIME_KEYS else F.col(f"{s}_{c}").alias(c) for c in EVENT_COLUMNS], "change") for s in ("old", "new")]
    kept = table.read_version(1).exceptAll(sides[0].where("change = 'update'").drop("change"))
    assert not oracle.diff(oracle.rows_of_spark(kept.unionAll(sides[1].drop("change"))), oracle.rows_of_spark(table.read_current()))
    for after, upto in ((0, last + 1), (-1, 1)):
        with pytest.raises(VersionNotReadableError):
            corrections.changes_between(table, after, upto)


@pytest.mark.parametrize("scale", SCALES)
def test_incremental_daily_gold_equals_full_recompute(spark, scale):
    scale_dir = oracle.data_dir(scale)
    got = jobs.daily_metrics_incremental_refresh(spark, scale_dir)
    tables, _ = _batches_by_hand(scale)
    schema = read_events(spark, scale_dir).schema
    final = spark.createDataFrame(_python_rows(tables[-1], schema), schema)
    from clickflow.operators.metrics import daily_metrics

    want = oracle.rows_of_spark(daily_metrics(final).select(*corrections.DAILY_COLUMNS))
    assert not oracle.diff(oracle.rows_of_spark(got), want)


def test_daily_gold_catches_up_after_retention(spark, small_dir):
    from clickflow.operators.metrics import daily_metrics

    events = read_events(spark, small_dir)
    updates = read_updates(spark, small_dir).where("batch_id <= 3")
    table = corrections.corrected_table(spark, events, updates.where("batch_id <= 2"), new_work_dir(spark, "test_gold_table"))
    gold = corrections.DailyGold(spark, new_work_dir(spark, "test_gold"))
    gold.start(table.read_version(0))
    assert table.purge_before(dt.datetime(2025, 1, 1)) > 0
    table.apply_batches(updates, corrections.SESSION_TIME_KEYS)
    assert gold.refresh(table) and not gold.refresh(table)
    want = daily_metrics(table.read_current()).select(*corrections.DAILY_COLUMNS)
    assert sorted(map(tuple, gold.read().collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_by_user_time_matches_brute_force(spark, scale):
    events = _frame(scale, "shop_events")[EVENT_COLUMNS]
    updates = _frame(scale, "event_updates")
    keys = ["user_id", "event_time"]
    ordered = updates.sort_values(
        ["batch_id"] + EVENT_COLUMNS, ascending=[False] + [True] * len(EVENT_COLUMNS), na_position="first"
    )
    source = ordered.groupby(keys, dropna=False, sort=False).head(1)[EVENT_COLUMNS]
    merged = _merge(events, source, keys)
    assert merged is not None
    want, _, _ = merged
    got = jobs.upsert_by_user_time(spark, oracle.data_dir(scale))
    assert got.columns == EVENT_COLUMNS
    assert not oracle.diff(oracle.rows_of_spark(got), _rows(want))


def test_small_upserts_dont_move_the_target(spark, odd_dir):
    events, updates = read_events(spark, odd_dir), read_updates(spark, odd_dir)
    source = corrections.corrections_per_user_time(updates)
    small = merge.upsert(events, source, corrections.USER_TIME_KEYS)
    large = merge.upsert(events, source, corrections.USER_TIME_KEYS, broadcast_bytes=-1)
    assert not oracle.diff(oracle.rows_of_spark(small), oracle.rows_of_spark(large))
    plans = [df._jdf.queryExecution().executedPlan().toString().split("== Initial")[0] for df in (small, large)]
    assert "BroadcastHashJoin" in plans[0] and "FullOuter" not in plans[0] and "FullOuter" in plans[1]
