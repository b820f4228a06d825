"""Removing passages that an earlier document already has.

A passage counts as repeated from 13 words on. Comparing all runs of 13 words
would move several times the text. Instead only runs of seven words are compared
first, and only those at positions whose remainder by seven is in a difference
cover: for any two positions some common shift below seven brings both into the
cover, so two equal passages always share such an anchor. Around the anchors
that several documents have, matches are then extended to whole windows.

Equal hashes meet in one task. A task that reads texts sends each hash once,
whatever the number of its documents that have it, so that a passage found in
a third of all documents stays small there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.storing import sifted, stored
from clickflow.llm.texts import WordHashes, group_starts, hashed_words, map_groups, mixed, ranges, slices, window_hashes, with_utf8

#: Bits of an anchor's hash: few enough to move little, enough to tell 10^13 anchors apart for the most part.
ANCHOR_BITS = 48

#: Bytes of text whose hashes are compared at a time.
PART_BYTES = 64_000_000

_SENT = "part int, known boolean, codes binary, ids binary, others binary"


def difference_cover(period: int) -> list[int]:
    """Remainders such that every difference modulo ``period`` is one between two of them."""
    cover = [0]
    reached = {0}
    while len(reached) < period:
        new = {x: {(x - c) % period for c in cover} | {(c - x) % period for c in cover} for x in range(period)}
        best = max(range(period), key=lambda x: len(new[x] - reached))
        cover.append(best)
        reached |= new[best]
    return sorted(cover)


class Windows:
    """Runs of words of a slice of documents, none of them across two documents."""

    def __init__(self, texts: list[bytes | None], length: int, hashes: WordHashes) -> None:
        self.length = length
        self.period = (length + 1) // 2
        self.words, self.starts = hashed_words(texts, hashes)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.starts))

    def runs_of(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of runs of this length within one document, and their hashes."""
        codes = window_hashes(self.words, length)
        inside = np.flatnonzero(self.owner[: len(codes)] == self.owner[length - 1 :]) if len(codes) else np.zeros(0, np.int64)
        return inside, codes[inside]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the short runs at cover positions."""
        at, codes = self.runs_of(self.length - self.period + 1)
        place = (at - self.starts[self.owner[at]]) % self.period
        chosen = np.isin(place, difference_cover(self.period))
        return at[chosen], codes[chosen] >> np.uint64(64 - ANCHOR_BITS)

    def around(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whole windows that hold one of the anchors at these positions."""
        at, codes = self.runs_of(self.length)
        held = np.zeros(len(self.words) + 1, np.int64)
        held[anchors + 1] = 1
        held = np.cumsum(held)
        chosen = held[at + self.period] > held[at]
        return at[chosen], codes[chosen]

    def found(self, at: np.ndarray, codes: np.ndarray, told: list[list[int] | None]) -> np.ndarray:
        """Of the runs at these positions, those whose hash is among the ones told for their document."""
        counts = np.array([len(t) if t else 0 for t in told], np.int64)
        flat = np.array([c for t in told if t for c in t], np.int64).view(np.uint64)
        salt = mixed(np.arange(1, len(told) + 1, dtype=np.uint64))
        return at[np.isin(codes ^ salt[self.owner[at]], flat ^ np.repeat(salt, counts))]


def _sent(ids: np.ndarray, codes: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Hashes of a slice on their way to the task that compares them.

    The smallest document with a hash asks for all others of the slice, which
    already know that an earlier document has it.
    """
    order = np.lexsort((ids, codes))
    ids, codes = ids[order], codes[order]
    new = np.ones(len(ids), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (ids[1:] != ids[:-1])
    ids, codes = ids[new], codes[new]
    starts = group_starts(codes)
    asks = np.zeros(len(ids), bool)
    asks[starts[:-1]] = True
    others = np.zeros(len(ids), np.uint8)
    others[starts[:-1]] = np.diff(starts) > 1
    rows: dict[str, list] = {"part": [], "known": [], "codes": [], "ids": [], "others": []}
    for known in (False, True):
        chosen = np.flatnonzero(asks != known)
        part = (mixed(ids[chosen].view(np.uint64) if known else codes[chosen]) % np.uint64(parts)).astype(np.int64)
        by_part = np.lexsort((ids[chosen], part))  # equal ids beside each other take little room
        chosen, part = chosen[by_part], part[by_part]
        bounds = group_starts(part)
        for start, end in zip(bounds, bounds[1:]):
            own = chosen[start:end]
            for name, value in zip(rows, (int(part[start]), known, codes[own].tobytes(), ids[own].tobytes(), b"" if known else others[own].tobytes())):
                rows[name].append(value)
    types = (pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary())
    yield pa.RecordBatch.from_pydict({k: pa.array(v, t) for (k, v), t in zip(rows.items(), types)})


def _compared(sent: DataFrame, earlier: bool) -> DataFrame:
    """``id`` and the array ``codes`` of its hashes that another document has, or an earlier one."""

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        known = np.array(table["known"].to_pylist(), bool)
        read = lambda name, kind, rows: np.frombuffer(b"".join(table[name].take(pa.array(rows)).to_pylist()), kind)
        yield pa.RecordBatch.from_pydict({"id": pa.array(read("ids", np.int64, np.flatnonzero(known))), "code": pa.array(read("codes", np.int64, np.flatnonzero(known)))})
        asking = np.flatnonzero(~known)
        if not len(asking):
            return
        ids, codes, others = read("ids", np.int64, asking), read("codes", np.uint64, asking), read("others", np.uint8, asking)
        order = np.lexsort((ids, codes))
        ids, codes, others = ids[order], codes[order], others[order]
        starts = group_starts(codes)
        first, sizes = starts[:-1], np.diff(starts)
        if earlier:
            told = np.repeat(ids[first], sizes) < ids
        else:
            told = np.repeat((ids[first] != ids[starts[1:] - 1]) | (np.add.reduceat(others, first, dtype=np.int64) > 0), sizes)
        yield pa.RecordBatch.from_pydict({"id": pa.array(ids[told]), "code": pa.array(codes[told].view(np.int64))})

    return map_groups(sent, None, ["part"], run, "id long, code long").groupBy("id").agg(F.collect_list("code").alias("codes"))


def remove_repeats(docs: DataFrame, *, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a run of ``window`` words that a document with a smaller id has too.

    Returns the id, ``n_words``, ``n_removed`` and ``kept_text``, the other words
    joined by one space. Runs are judged on the texts as given, not on what is left.
    Ids are whole numbers. Rows with the same id don't count as earlier than each
    other; a row without an id keeps its words and removes none. A NULL or empty
    text has no words. Other columns are left out.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    parts = max(size // PART_BYTES, 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    texts = with_utf8(docs.withColumn("id", F.col(id_col).cast("long")), ["id"], text_col)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            runs = Windows(batch["utf8"].to_pylist(), window, hashes)
            at, codes = runs.anchors()
            yield from _sent(batch["id"].to_numpy()[runs.owner[at]], codes, parts)

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            runs = Windows(batch["utf8"].to_pylist(), window, hashes)
            at, codes = runs.around(runs.found(*runs.anchors(), batch["codes"].to_pylist()))
            yield from _sent(batch["id"].to_numpy()[runs.owner[at]], codes, parts)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            raw = batch["utf8"].to_pylist()
            runs = Windows(raw, window, hashes)
            told = batch["codes"].to_pylist()
            covered = np.zeros(len(runs.words), bool)
            if any(told):
                at = runs.found(*runs.runs_of(window), told)
                covered[ranges(at, np.full(len(at), window))] = True
            kept = []
            for text, start, end in zip(raw, runs.starts, runs.starts[1:]):
                words = (text or b"").split()
                gone = covered[start:end]
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words).decode())
            removed = np.diff(np.r_[0, np.cumsum(covered)][runs.starts])
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "n_words": pa.array(np.diff(runs.starts)), "n_removed": pa.array(removed), "kept_text": pa.array(kept, pa.string())
            })

    with_id = texts.where("id IS NOT NULL")
    shared = stored(_compared(with_id.mapInArrow(anchors, _SENT), earlier=False), "shared-anchors")
    possible, _ = sifted(with_id, shared, "id")
    repeats = stored(_compared(possible.join(shared, "id").mapInArrow(extended, _SENT), earlier=True), "repeated-windows")
    possible, others = sifted(texts, repeats, "id")
    told = possible.join(repeats, "id", "left").unionByName(others.withColumn("codes", F.lit(None).cast("array<long>")))
    return told.mapInArrow(cleaned, "id long, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col)
