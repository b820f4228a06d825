"""Nearest neighbours of vectors, by cross-polytope hashing.

A vector's direction is turned by a pseudo-random rotation (random signs and a
fast Hadamard transform, three times) and hashed to the closest of the signed
axes. Near vectors mostly share an axis in one of several such tables. A search
also probes the next closest axes. All candidates met are ranked by their true
distance. A query that meets too few of them is compared with all vectors.

Equal vectors are searched once. Of those only the smallest ids can be among the
nearest, so that a vector which a third of all rows hold stays one small row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.storing import stored
from clickflow.llm.texts import group_starts, map_groups

#: Vectors of one bucket, and queries looking into it, that meet in one task on average.
BUCKET_ROWS = 4000


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the length is a power of two."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, size // (2 * half), 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, size)
        half *= 2
    return rows / np.sqrt(size)


def rotated(rows: np.ndarray, table: int) -> np.ndarray:
    """The rows in the pseudo-random rotation of one table, padded to a power of two."""
    size = 1 << max(rows.shape[1] - 1, 1).bit_length()
    turned = np.zeros((len(rows), size), np.float32)
    turned[:, : rows.shape[1]] = rows
    signs = np.random.default_rng(table).choice(np.array([-1, 1], np.float32), (3, size))
    for sign in signs:
        turned = hadamard(turned * sign)
    return turned


def closest_axes(rows: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The signed axes closest to each row, closest first: ``2 * axis``, plus 1 on the negative side."""
    turned = rotated(rows, table)
    probes = min(probes, turned.shape[1])
    axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :probes]
    return 2 * axes + (np.take_along_axis(turned, axes, axis=1) < 0)


def _usable(vector: Column, size: int) -> Column:
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size(vector) == size) & fine & F.exists(vector, lambda x: x != 0)


def _digest(vector: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(vector.tobytes())


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    raw = column.to_pylist()
    return np.frombuffer(b"".join(raw), np.float64).reshape(len(raw), -1)


def _distinct_vectors(rows: DataFrame, keep: int) -> DataFrame:
    """Each vector once: ``key``, ``vector``, its ``keep`` smallest ids and the ``first`` of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[bytes, list[int]] = defaultdict(list)
            for vector, i in zip(batch["vector"].to_pylist(), batch["id"].to_pylist()):
                held[np.array(vector, np.float64).tobytes()].append(i)
            yield pa.RecordBatch.from_pydict({
                "key": pa.array([xxhash.xxh3_128_digest(v) for v in held], pa.binary()),
                "vector": pa.array([*held], pa.binary()),
                "ids": pa.array([sorted(i)[:keep] for i in held.values()], pa.list_(pa.int64())),
            })

    found = rows.mapInArrow(run, "key binary, vector binary, ids array<long>").groupBy("key").agg(
        F.any_value("vector").alias("vector"), F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, keep).alias("ids")
    )
    return found.withColumn("first", F.col("ids")[0])


def _keyed(rows: DataFrame) -> DataFrame:
    """``id`` and ``key`` of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_digest(np.array(v, np.float64)) for v in batch["vector"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "key": pa.array(keys, pa.binary())})

    return rows.select("id", "vector").mapInArrow(run, "id long, key binary")


def _hashed(vectors: DataFrame, tables: int, probes: int, splits: int, teams: int, asks: bool) -> DataFrame:
    """A row for each bucket that a vector lies in, or that a query looks into.

    Large buckets are split by id, and so are many queries into teams. Each part
    of a bucket meets each team in a group of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            data = _matrix(batch["vector"])
            data = data / np.abs(data).max(axis=1, keepdims=True)
            data /= np.linalg.norm(data, axis=1, keepdims=True)
            for table in range(tables):
                for axes in closest_axes(data, table, probes).T:
                    own = np.abs(batch["first"].to_numpy()) % (teams if asks else splits)
                    for other in range(splits if asks else teams):
                        split, team = (other, own) if asks else (own, other)
                        bucket = ((axes.astype(np.int64) * tables + table) * splits + split) * teams + team
                        yield pa.RecordBatch.from_pydict({
                            "bucket": pa.array(bucket), "asks": pa.array([asks] * len(bucket)), "first": batch["first"], "vector": batch["vector"]
                        })

    return vectors.select("first", "vector").mapInArrow(run, "bucket long, asks boolean, first long, vector binary")


def _ranked(buckets: DataFrame, keep: int) -> DataFrame:
    """For each query the ``keep`` nearest vectors of each bucket that it looks into."""

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        asks, ids, vectors = np.array(table["asks"].to_pylist()), table["first"].to_numpy(), _matrix(table["vector"])
        starts = group_starts(table["bucket"].to_numpy())
        found: list[tuple[np.ndarray, ...]] = []
        for start, end in zip(starts, starts[1:]):
            own = np.arange(start, end)
            queries, rows = own[asks[start:end]], own[~asks[start:end]]
            if not len(rows):
                continue
            for query in queries:
                apart = np.sqrt(((vectors[rows] - vectors[query]) ** 2).sum(axis=1))
                near = np.lexsort((ids[rows], apart))[:keep]
                found.append((np.full(len(near), ids[query]), ids[rows[near]], apart[near]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query", "first", "score"])

    return map_groups(buckets, None, ["bucket"], run, "query long, first long, score double")


def _blocks(known: DataFrame, queries: DataFrame) -> DataFrame:
    """Groups of bounded size in which each query meets every vector once, as ``_ranked`` takes them."""
    blocks, teams = (rows.count() // BUCKET_ROWS + 1 for rows in (known, queries))

    def dealt(rows: DataFrame, asks: bool) -> DataFrame:
        own = F.pmod(F.xxhash64("first"), F.lit(teams if asks else blocks))
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit((blocks if asks else teams) - 1).cast("long")))
        placed = rows.select("first", "vector", own.alias("own"), other.alias("other"))
        block, team = ("other", "own") if asks else ("own", "other")
        return placed.select((F.col(block) * teams + F.col(team)).alias("bucket"), F.lit(asks).alias("asks"), "first", "vector")

    return dealt(known, False).unionByName(dealt(queries, True))


def _closest(ranked: DataFrame, known: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` nearest rows of each query (``query``, ``score``, ``other``), from the nearest vectors of its buckets."""
    best = Window.partitionBy("query").orderBy("score", "first")
    found = ranked.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= keep)
    found = found.join(known.select("first", F.explode("ids").alias("other")), "first").select("query", "score", "other")
    best = Window.partitionBy("query").orderBy("score", "other")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= keep).drop("place")


def nearest(
    vectors: DataFrame,
    is_query: Column,
    *,
    neighbours: int = 10,
    tables: int = 12,
    probes: int = 12,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The nearest other rows of every row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, the id and ``score``, the Euclidean
    distance in double precision; of equal distances the smaller id comes first.
    The search is approximate: more ``tables`` and ``probes`` find more of the
    true neighbours and cost more. There are always ``neighbours`` rows for a query,
    or all others if the table has fewer. Vectors that are NULL, zero, of another length
    than most, or hold NULL or non-finite components take no part, nor do rows
    without an id. Ids are whole numbers; other columns are left out.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks")
    ).where("id IS NOT NULL AND size(vector) > 0")
    most = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(_usable(F.col("vector"), most["size"] if most else 1))
    known = stored(_distinct_vectors(rows, neighbours + 1), "distinct-vectors")
    asked = stored(_keyed(rows.where("asks")).join(known.select("key", "first"), "key").select("id", F.col("first").alias("query")), "queries")
    room = 2 * (most["size"] if most else 1) * BUCKET_ROWS
    splits, teams = known.count() // room + 1, asked.count() * probes // room + 1
    queries = known.join(asked.select(F.col("query").alias("first")).distinct(), "first", "left_semi")
    buckets = _hashed(known, tables, 1, splits, teams, False).unionByName(_hashed(queries, tables, probes, splits, teams, True))

    # One neighbour more than asked for, as a query finds itself.
    keep = neighbours + 1
    found = stored(_closest(_ranked(buckets, keep), known, keep), "neighbours")
    enough = min(keep, known.agg(F.sum(F.size("ids"))).first()[0] or 0)
    short = found.groupBy("query").count().where(F.col("count") < enough).select(F.col("query").alias("first"))
    lacking = stored(known.join(short, "first", "left_semi"), "lacking-queries")
    if not lacking.isEmpty():
        whole = _closest(_ranked(_blocks(known, lacking), keep), known, keep)
        found = found.join(lacking.select(F.col("first").alias("query")), "query", "left_anti").unionByName(whole)
    own = Window.partitionBy("id").orderBy("score", "other")
    return (
        asked.join(found, "query").where("id != other").withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= neighbours)
        .select(F.col("id").alias("query_id"), "rank", F.col("other").alias(id_col), "score")
    )
