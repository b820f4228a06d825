"""Shards that all hold the same mixture of sources.

Rows are ranked within their source in a seeded random order. Sorted by
fractional rank, every stretch of the whole sequence has each source in its
overall share, so equal cuts give shards with the same mixture.

No task ranks a whole source: a source is cut into hash buckets, rows are
numbered within a bucket, and the buckets' sizes say where each one begins.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.storing import stored

#: Least number of stretches that are numbered on their own, for each source and for the whole.
STRETCHES = 1024
#: Rows of a stretch, on average, if there are more rows than that takes.
STRETCH_ROWS = 100_000


def _numbered(rows: DataFrame, group: list[str], stretch: str, order: list[Column], name: str) -> DataFrame:
    """Number rows from 0 in ``name`` by stretch, then ``order``, within ``group``; ``name_of`` has the group's size."""
    sizes = rows.groupBy(*group, stretch).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy(stretch)
    sizes = sizes.select(
        *group, stretch,
        (F.sum("_n").over(before) - F.col("_n")).alias("_before"),
        F.sum("_n").over(before.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(f"{name}_of"),
    )
    within = Window.partitionBy(*group, stretch).orderBy(*order)
    return (
        rows.withColumn("_within", F.row_number().over(within))
        .join(sizes, [*group, stretch])
        .withColumn(name, F.col("_before") + F.col("_within") - 1)
        .drop("_before", "_within", stretch)
    )


def mixture_shards(
    docs: DataFrame, shards: int = 8, *, seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """Give each row a ``shard`` from 0 and a gapless ``slot`` from 0 within it.

    Shards' row counts are at most one apart, and each source's rows too are
    spread evenly. Returns the id, ``size`` (the text's UTF-8 bytes plus 1),
    ``text_crc32``, ``shard`` and ``slot``. Rows without a source count as a
    source of their own; a NULL text has no bytes; repeated rows each get a slot;
    other columns are left out; an empty table gives an empty one.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("_source"),
    )
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col("text_crc32")), 1)
    rows = stored(rows.withColumn("_drawn", drawn), "shard-rows")
    stretches = max(STRETCHES, rows.count() // STRETCH_ROWS)
    rows = rows.withColumn("_part", F.floor(F.col("_drawn") / float(2**63) * stretches).cast("int"))
    ties = [F.col(c) for c in ("_drawn", id_col, "text_crc32", "size")]
    ranked = _numbered(rows, ["_source"], "_part", ties, "_rank")
    share = (F.col("_rank") + 0.5) / F.col("_rank_of")
    ranked = ranked.withColumn("_share", share).withColumn("_part", F.floor(F.col("_share") * stretches).cast("int"))
    ranked = stored(ranked.withColumn("_all", F.lit(0)).drop("_rank", "_rank_of"), "shard-ranks")
    placed = _numbered(ranked, ["_all"], "_part", [F.col("_share"), F.col("_source"), *ties], "_place")
    # The first (rows mod shards) shards take one row more.
    least, larger = F.floor(F.col("_place_of") / shards), F.col("_place_of") % shards
    in_larger = F.col("_place") < larger * (least + 1)
    rest = F.col("_place") - larger * (least + 1)
    return placed.select(
        id_col, "size", "text_crc32",
        F.when(in_larger, F.floor(F.col("_place") / (least + 1))).otherwise(larger + F.floor(rest / least)).cast("int").alias("shard"),
        F.when(in_larger, F.col("_place") % (least + 1)).otherwise(rest % least).cast("long").alias("slot"),
    )
