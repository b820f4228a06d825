"""Upserts (SQL ``MERGE``) written as joins.

Semantics follow standard ``MERGE ... WHEN MATCHED THEN UPDATE SET * WHEN NOT
MATCHED THEN INSERT *``:

* keys compare with ``=``, so a NULL key never matches and such a source row
  is inserted;
* every matching target row is updated, so repeated target rows stay repeated;
* a matched row takes all of the source row's values, NULLs included;
* source rows matching nothing are all inserted, repeated keys included;
* one target row matching two source rows is an error;
* source columns the target lacks are not stored.

The source of an upsert is a correction batch, mostly much smaller than the
target. If its measured size allows, every task gets a copy of it and the target
isn't shuffled; else an upsert is one full outer join. A merge into a versioned
table stores the matching pairs and finds unmatched source rows against those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MATCHED = "_matched"

#: A source of up to this many bytes is sent to every task of the target.
BROADCAST_BYTES = 64 * 1024 * 1024


class MultipleMatchError(ValueError):
    """A target row matched more than one source row."""


def key_present(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def latest_per_key(source: DataFrame, keys: list[str], version_col: str, columns: list[str]) -> DataFrame:
    """One row per ``keys`` (NULL keys equal): highest ``version_col``, then the least row of ``columns``.

    A single aggregation of a struct minimum, so it combines map-side; the
    output has ``columns`` only.
    """
    order = [(-F.col(version_col)).alias("_neg_version")] + [F.col(c) for c in columns]
    picked = source.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_pick"))
    return picked.select(*[F.col(f"_pick.{c}").alias(c) for c in columns])


def multiply_matched_keys(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Source keys that occur more than once and match at least one target row.

    Repeated source keys are few and found by an aggregation of the source
    alone; only they are then looked up in the target (a semi join).
    """
    repeated = (
        source.where(key_present(keys)).groupBy(*keys).count().where(F.col("count") > 1).select(*keys)
    )
    return repeated.join(target.select(*keys), on=keys, how="left_semi")


def matched_rows(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Each target row that matches, paired with its source row.

    Output: the target's columns prefixed ``t_`` and the source's columns
    prefixed ``s_``; one row per matching (target row, source row) pair.
    """
    t = target.where(key_present(keys)).select(*[F.col(c).alias(f"t_{c}") for c in target.columns])
    s = source.where(key_present(keys)).select(*[F.col(c).alias(f"s_{c}") for c in source.columns])
    cond = None
    for k in keys:
        eq = F.col(f"t_{k}") == F.col(f"s_{k}")
        cond = eq if cond is None else cond & eq
    return t.join(s, on=cond, how="inner")


def unmatched_source(source: DataFrame, matched_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose key matched no target row; NULL-key rows always count as unmatched."""
    return source.join(matched_keys.select(*keys).distinct(), on=keys, how="left_anti").select(*source.columns)


def upsert(target: DataFrame, source: DataFrame, keys: list[str], broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """The target after merging ``source`` into it on ``keys``.

    ``source`` must not have two rows for a key that matches a target row; use
    :func:`multiply_matched_keys` to check first, or deduplicate the source.
    The result has the target's columns in the target's order.
    """
    cols = target.columns
    there = target.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in cols if c not in keys])
    new = source.select(*cols).withColumn(_MATCHED, F.lit(True))
    small = held_bytes(source) <= broadcast_bytes
    # NULL keys match nothing, so such rows of either side stay as they are.
    joined = there.join(F.broadcast(new), on=keys, how="left") if small else there.join(new, on=keys, how="full")
    merged = joined.select(
        *[F.col(c) if c in keys else F.when(F.col(_MATCHED), F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c) for c in cols]
    )
    if not small:
        return merged
    hit = target.select(*keys).join(F.broadcast(source.select(*keys)), on=keys, how="left_semi")
    return merged.unionByName(unmatched_source(source.select(*cols), hit, keys))


def held_bytes(rows: DataFrame) -> int:
    """About how much memory ``rows`` take: their text, and sixteen bytes a column."""
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in rows.dtypes if kind == "string"]
    return rows.agg(F.sum(sum(texts, F.lit(16 * len(rows.columns)).cast("long")))).first()[0] or 0
