"""Near copies among documents, by b-bit MinHash.

Each document becomes a set of word shingles, and the set a signature: the
smallest value under each of 128 hash functions. Groups of four minima serve as
band keys; documents that share one are candidates. Of each minimum only the
low four bits are kept beside them. They agree by chance one time in sixteen,
so the share of equal ones, corrected for that, estimates the similarity and
rules out most candidates. The others are compared on their full sets.

Copies are never paired with each other one by one. Equal sets count as one
from the start, and comparing stops as soon as two documents are connected. The
texts of a large group meet in blocks, each with one text that all blocks get.
Mostly that connects the group, and only what is left apart meets the rest of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.components import connected_components
from clickflow.llm.storing import sifted, stored
from clickflow.llm.texts import MIX_A, WordHashes, group_starts, hashed_words, map_groups, slices, window_hashes, with_utf8

FUNCTIONS = 128
BAND = 4
LOW_BITS = 4
#: Documents compared at a time; larger groups are cut into blocks.
BLOCK = 1000
#: Candidates of one band key that one task looks through; those of larger ones all count as candidates.
CROWD = 20_000

MULTIPLIERS = np.random.default_rng(5).integers(0, 2**32, FUNCTIONS, dtype=np.uint32) | np.uint32(1)
_NIBBLE_ONES = np.uint64(0x1111111111111111)


def shingle_sets(texts: list[bytes | None], words: int, hashes: WordHashes) -> list[np.ndarray]:
    """Sorted distinct shingles of each text, as hashes. A shorter text is one shingle, an empty one none."""
    found, starts = hashed_words(texts, hashes, lower=True)
    sets = []
    for start, end in zip(starts, starts[1:]):
        own = found[start:end]
        sets.append(np.unique(window_hashes(own, min(words, len(own)))) if len(own) else own)
    return sets


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set, not empty, under each hash function."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    return np.min([(values[k : k + 4096] * MULTIPLIERS).min(axis=0) for k in range(0, len(values), 4096)], axis=0)


def packed_low_bits(minimum: np.ndarray) -> np.ndarray:
    """Low bits of minima (rows of 128) packed into 64 bytes a row, taken above the lowest, which an odd factor leaves alone."""
    low = (minimum >> np.uint32(12) & np.uint32(15)).astype(np.uint8)
    return np.ascontiguousarray(low[..., ::2] << 4 | low[..., 1::2])


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity estimated from packed low bits, as eight 64-bit words a signature, corrected for chance."""
    apart = one ^ others
    apart |= apart >> np.uint64(2)
    apart |= apart >> np.uint64(1)
    agree = 1 - np.bitwise_count(apart & _NIBBLE_ONES).sum(axis=-1) / FUNCTIONS
    chance = 2.0**-LOW_BITS
    return (agree - chance) / (1 - chance)


def linked(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each member the first one that ``near`` connects it to: each is compared only with those not yet reached."""
    first, left = np.arange(size), np.arange(size)
    while len(left):
        root, queue, left = left[0], [int(left[0])], left[1:]
        while queue and len(left):
            hit = near(queue.pop(), left)
            first[left[hit]] = root
            queue += left[hit].tolist()
            left = left[~hit]
    return first


def stars(ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from the smallest id of each connected set to its other ids."""
    least = ids.copy()
    np.minimum.at(least, first, ids)
    centre = least[first]
    return centre[centre != ids], ids[centre != ids]


def _profiles(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """Set size, set digest, packed signature and band keys of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            sets = shingle_sets(batch["utf8"].to_pylist(), words, hashes)
            least = np.array([minima(s) if len(s) else np.zeros(FUNCTIONS, np.uint32) for s in sets], np.uint32)
            keys = band_keys(least)
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"],
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                "signature": pa.array([row.tobytes() for row in packed_low_bits(least)], pa.binary()),
                "bands": pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
            })

    source = with_utf8(docs.withColumn("id", F.col(id_col).cast("long")), ["id"], text_col)
    return source.mapInArrow(run, "id long, n_shingles long, digest binary, signature binary, bands array<long>")


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of minima, different from band to band."""
    bands = least.reshape(len(least), FUNCTIONS // BAND, BAND).astype(np.uint64)
    keys = np.arange(FUNCTIONS // BAND, dtype=np.uint64) + np.zeros((len(least), 1), np.uint64)
    for k in range(BAND):
        keys = (keys ^ bands[..., k]) * MIX_A
        keys ^= keys >> np.uint64(32)
    return keys


def _candidates(profiles: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between documents that share a band key and look similar enough."""
    chance_of_less = 6 * (percent / 100 * (1 - percent / 100) / FUNCTIONS) ** 0.5
    least = percent / 100 - chance_of_less
    entries = profiles.select("id", F.explode("bands").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
    entries = stored(entries.join(shared, "key"), "band-entries")
    crowded = entries.where(F.col("n") > CROWD).select(F.col("first").alias("a"), F.col("id").alias("b"))
    few = entries.where(F.col("n") <= CROWD).select("key", "id").join(profiles.select("id", "signature"), "id")

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids = table["id"].to_numpy()
        marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint64).reshape(len(ids), -1)
        starts = group_starts(table["key"].to_numpy())
        sizes = np.diff(starts)
        two = starts[:-1][sizes == 2]
        two = two[estimated_similarity(marks[two], marks[two + 1]) >= least]
        a, b = [ids[two]], [ids[two + 1]]
        for start, size in zip(starts[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            own = marks[start : start + size]
            one, other = stars(ids[start : start + size], linked(size, lambda k, rest: estimated_similarity(own[k], own[rest]) >= least))
            a.append(one)
            b.append(other)
        yield pa.RecordBatch.from_pydict({"a": pa.array(np.concatenate(a)), "b": pa.array(np.concatenate(b))})

    return map_groups(few, None, ["key"], run, "a long, b long").unionByName(crowded).distinct()


def _first_meetings(groups: DataFrame) -> DataFrame:
    """Where documents of candidate groups meet first: in blocks, each of which also gets the group's smallest document."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    places = F.when(F.col("node") == F.col("component"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    return groups.join(sizes, "component").select("component", "node", F.transform(places, lambda k: F.struct(k.alias("low"), k.alias("high"))).alias("places"))


def _second_meetings(groups: DataFrame, parts: DataFrame) -> DataFrame:
    """Where documents meet that are in one candidate group but not yet in one of the connected ``parts``.

    The largest connected part of a group needs no more links within itself. So
    only the rest is dealt into blocks that meet each other and all of that part.
    """
    large = groups.groupBy("component").count().where(F.col("count") > BLOCK).select("component")
    members = groups.join(large, "component")
    members = stored(members.join(parts.withColumnRenamed("component", "part"), "node", "left").withColumn("part", F.coalesce("part", "node")), "group-parts")
    sizes = members.groupBy("component", "part").count().groupBy("component").agg(
        F.max(F.struct("count", "part")).alias("most"), F.sum("count").alias("n")
    )
    sizes = sizes.where(F.col("n") > F.col("most.count")).select(
        "component", F.col("most.part").alias("core"),
        F.ceil(F.col("most.count") / BLOCK).cast("int").alias("cores"), F.ceil((F.col("n") - F.col("most.count")) / BLOCK).cast("int").alias("rests"),
    )
    drawn, in_core = F.xxhash64("node"), F.col("part") == F.col("core")
    own = F.when(in_core, F.col("rests") + F.pmod(drawn, F.col("cores"))).otherwise(F.pmod(drawn, F.col("rests"))).cast("int")
    met = F.sequence(F.lit(0), F.col("rests") + F.when(in_core, 0).otherwise(F.col("cores")) - 1)
    places = F.transform(F.filter(met, lambda k: k != F.col("own")), lambda k: F.struct(F.least("own", k).alias("low"), F.greatest("own", k).alias("high")))
    return members.join(sizes, "component").withColumn("own", own).select("component", "node", places.alias("places"))


def _confirmed(docs: DataFrame, groups: DataFrame, words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """The parts of the candidate groups (``node``, ``component``) that links between full sets connect, in the same form."""
    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).cast("string").cast("binary").alias("utf8"))

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids = table["node"].to_numpy()
        starts = group_starts(*(table[k].to_numpy() for k in ("component", "low", "high")))
        hashes, links = WordHashes(), []
        for start, end in zip(starts.tolist(), starts[1:].tolist()):
            sets = shingle_sets(table["utf8"].slice(start, end - start).to_pylist(), words, hashes)
            links.append(stars(ids[start:end], linked(end - start, _overlap(sets, percent))))
        a, b = (np.concatenate(ends) for ends in zip(*links))
        yield pa.RecordBatch.from_pydict({"a": pa.array(a), "b": pa.array(b)})

    def compared(meetings: DataFrame) -> DataFrame:
        wanted, _ = sifted(texts, meetings, "node")
        rows = wanted.join(meetings, "node").withColumn("place", F.explode("places")).select("component", "place.*", "node", "utf8")
        return map_groups(rows, None, ["component", "low", "high"], run, "a long, b long")

    parts = connected_components(compared(_first_meetings(groups)))
    more = compared(stored(_second_meetings(groups, parts), "second-meetings"))
    return connected_components(parts.select(F.col("component").alias("a"), F.col("node").alias("b")).unionByName(more))


def _overlap(sets: list[np.ndarray], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Whether a set and each of some others share at least ``percent`` of what either has."""
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.cumsum(np.r_[0, sizes])
    marked = np.zeros(len(values), bool)

    def near(one: int, rest: np.ndarray) -> np.ndarray:
        fits = 100 * np.minimum(sizes[rest], sizes[one]) >= percent * np.maximum(sizes[rest], sizes[one])
        marked[codes[bounds[one] : bounds[one + 1]]] = True
        both = np.array([np.count_nonzero(marked[codes[bounds[k] : bounds[k + 1]]]) if ok else 0 for k, ok in zip(rest.tolist(), fits.tolist())])
        marked[codes[bounds[one] : bounds[one + 1]]] = False
        return fits & (100 * both >= percent * (sizes[rest] + sizes[one] - both))

    return near


def near_copy_groups(
    docs: DataFrame, *, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents linked by near copies: ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Words are lower-cased (A to Z) and cut at white space. Two documents are linked
    if ``percent`` of the shingles that either has are in both; a chain of links
    makes one group, named by its smallest id, which is kept. A text of fewer words
    than a shingle is one shingle. Without words a document has none and is alone.
    Rows are told apart by id (whole numbers): rows that repeat an id are one
    document, and one without an id stays as it is. Other columns are left out.
    """
    profiles = stored(_profiles(docs, shingle_words, id_col, text_col), "profiles")
    single = profiles.where("digest IS NOT NULL AND id IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("id"), F.any_value("signature").alias("signature"), F.any_value("bands").alias("bands")
    )
    single = stored(single, "distinct-sets")
    candidates = stored(connected_components(_candidates(single, percent)), "candidate-groups")
    groups = _confirmed(docs, candidates, shingle_words, percent, id_col, text_col)
    named = single.select("digest", F.col("id").alias("node")).join(groups, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component")
    )
    own = profiles.select("id", "n_shingles", "digest").join(named, "digest", "left")
    component = F.coalesce(F.col("component"), F.col("id"))
    return own.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
