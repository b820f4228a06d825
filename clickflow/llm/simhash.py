"""Near copies among documents, by SimHash and covering locality-sensitive hashing.

A document's fingerprint has 64 bits, each the majority vote of its shingles'
hashes. Documents are linked if their fingerprints differ in few bits. To find
all such pairs, every fingerprint is entered into several tables, keyed by some
of its bits. The masks that choose them cover all small differences: each bit
has a vector of ``radius + 1`` binary digits, and the mask of a digit pattern
holds the bits whose vector has an odd overlap with it. As ``radius`` vectors
can't span all patterns, at least one mask avoids any ``radius`` given bits, so
two fingerprints that differ only there share a key. No pair is left to chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.components import connected_components
from clickflow.llm.near_copies import linked, stars
from clickflow.llm.storing import stored
from clickflow.llm.texts import ASCII_LOWER, group_starts, map_groups, slices, with_utf8
from clickflow.operators.joins import salted_join

BITS = 64
SEED = 42
#: Fingerprints of one key that meet in one task; those of larger keys are dealt into blocks that meet in pairs.
BLOCK = 10_000
#: Hashes whose bits are counted at a time.
CHUNK = 1 << 14


def shingle_hashes(text: bytes | None, words: int) -> np.ndarray:
    """Hash of every run of ``words`` words, repeats included; a shorter text is one run, an empty one none."""
    found = (text or b"").translate(ASCII_LOWER).split()
    if not found:
        return np.zeros(0, np.uint64)
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = min(words, len(found)) - 1
    cuts = map(slice, starts[: len(found) - last].tolist(), ends[last:].tolist())
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[cut], SEED) for cut in cuts), np.uint64, len(found) - last)


def fingerprint(hashes: np.ndarray) -> int:
    """The bits set in more than half of the hashes; 0 without any."""
    votes = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), CHUNK):
        packed = hashes[k : k + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(packed, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one avoids any ``radius`` bits."""
    patterns = range(1, 2 ** (radius + 1))
    vectors = [k % len(patterns) + 1 for k in range(BITS)]
    return [sum(1 << k for k, own in enumerate(vectors) if (own & pattern).bit_count() % 2) for pattern in patterns]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprints(docs: DataFrame, shingle_words: int = 4, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``fingerprint``, its 64 bits as a signed whole number, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = [fingerprint(shingle_hashes(text, shingle_words)) for text in batch["utf8"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "fingerprint": pa.array(np.array(bits, np.uint64).view(np.int64))})

    source = with_utf8(docs.withColumn("id", F.col(id_col).cast("long")), ["id"], text_col)
    return source.mapInArrow(run, "id long, fingerprint long").withColumnRenamed("id", id_col)


def near_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all different ``fingerprint`` values within ``radius`` bits of each other."""
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))) for mask in covering_masks(radius)])
    entries = distinct.select("fingerprint", F.posexplode(keys).alias("mask", "key"))
    crowds = entries.groupBy("mask", "key").count().where(F.col("count") > BLOCK)
    crowds = crowds.select("mask", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    blocks = F.coalesce(F.col("blocks"), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    dealt = entries.join(crowds, ["mask", "key"], "left").select("fingerprint", "mask", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("met"))
    dealt = dealt.select("fingerprint", "mask", "key", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"))

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        marks = table["fingerprint"].to_numpy()
        bits = marks.view(np.uint64)
        starts = group_starts(*(table[k].to_numpy() for k in ("mask", "key", "low", "high")))
        sizes = np.diff(starts)
        two = starts[:-1][sizes == 2]
        two = two[np.bitwise_count(bits[two] ^ bits[two + 1]) <= radius]
        a, b = [marks[two]], [marks[two + 1]]
        for start, size in zip(starts[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            group = bits[start : start + size]
            one, other = stars(marks[start : start + size], linked(size, lambda k, rest: np.bitwise_count(group[k] ^ group[rest]) <= radius))
            a.append(one)
            b.append(other)
        yield pa.RecordBatch.from_pydict({"a": pa.array(np.concatenate(a)), "b": pa.array(np.concatenate(b))})

    return map_groups(dealt, None, ["mask", "key", "low", "high"], run, "a long, b long").distinct()


def similar_documents(
    docs: DataFrame, *, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents by their fingerprints: ``fingerprint`` and ``component_id`` for every row.

    Words are lower-cased (A to Z) and cut at white space. Documents whose
    fingerprints differ in at most ``radius`` bits are linked; a chain of links
    makes one group, named by its smallest id. A text of fewer words than a
    shingle is one shingle. NULL, empty and blank texts have the fingerprint zero
    and are linked like any other. Rows are told apart by id (whole numbers): rows
    that repeat an id stay, and rows without one are grouped too, but name no group.
    An empty table gives an empty one. Other columns are left out.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col=id_col, text_col=text_col).withColumnRenamed(id_col, "id"), "fingerprints")
    # One row for each fingerprint, so that exact copies never meet one another.
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    groups = connected_components(near_fingerprints(distinct, radius)).withColumnRenamed("node", "fingerprint")
    named = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    names = stored(salted_join(named, names, ["component"]).select("fingerprint", "component_id"), "group-names")
    return salted_join(prints, names, ["fingerprint"]).select(F.col("id").alias(id_col), "fingerprint", "component_id")
