"""Helpers for operators that read whole texts in Arrow batches.

Texts travel as UTF-8 bytes. Words are runs of bytes other than space and the
control characters 0x09 to 0x0D, which is exactly how ``bytes.split`` cuts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text handled at a time, which bounds a task's memory whatever a batch holds.
SLICE_BYTES = 2_000_000

#: Rows of an Arrow batch. Spark's default of 10,000 suits numbers, not texts of up to megabytes.
BATCH_ROWS = 1000

#: Words remembered by a worker before it starts afresh.
MAX_REMEMBERED = 400_000

ASCII_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

MIX_A = np.uint64(0x9E3779B97F4A7C15)
MIX_B = np.uint64(0xC2B2AE3D27D4EB4F)


def batch_fewer_rows(docs: DataFrame) -> None:
    """Lower the session's ``spark.sql.execution.arrow.maxRecordsPerBatch`` to ``BATCH_ROWS`` if it is larger."""
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, BATCH_ROWS)


def with_utf8(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and the text as UTF-8 bytes (NULL stays NULL) in ``utf8``."""
    batch_fewer_rows(docs)
    return docs.select(*keep, F.col(text_col).cast("string").cast("binary").alias("utf8"))


def slices(batches: Iterator[pa.RecordBatch], text: str = "utf8", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has about ``limit`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.array([0 if v is None else v for v in pc.binary_length(batch[text]).to_pylist()], dtype=np.int64)
        part = np.cumsum(sizes) // limit
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], batch.num_rows]):
            yield batch.slice(int(start), int(end - start))
    pa.default_memory_pool().release_unused()  # the worker lives on after the task


class WordHashes(dict):
    """64-bit hash of each word, remembered per worker."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > MAX_REMEMBERED:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def hashed_words(texts: list[bytes | None], hashes: WordHashes, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts on end, and where each text starts (one more entry closes the last)."""
    found = []
    for text in texts:
        words = (text or b"").translate(ASCII_LOWER).split() if lower else (text or b"").split()
        found.append(hashes.of(words))
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(f) for f in found], out=starts[1:])
    return (np.concatenate(found) if found else np.zeros(0, np.uint64)), starts


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(32))) * MIX_A
    values = (values ^ (values >> np.uint64(29))) * MIX_B
    return values ^ (values >> np.uint64(32))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` word hashes, by its first position."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = (out + words[k : k + n]) * MIX_A
        out ^= out >> np.uint64(31)
    return out


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for ``count`` steps, for each pair, on end."""
    total = int(counts.sum())
    first = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    return first + np.arange(total)


def map_groups(
    df: DataFrame, partitions: int | None, keys: list[str], fn: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Bring rows with equal ``keys`` together and hand ``fn`` tables of whole groups.

    One call gets many small groups, sorted by key, so that groups of two rows
    don't each cost a call. A group must be small enough for one task.
    """
    dealt = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            if held and _key(held[-1], -1, keys) != _key(batch, 0, keys):
                yield from fn(pa.Table.from_batches(held))
                held = []
            change = _last_change(batch, keys)
            if change:
                yield from fn(pa.Table.from_batches([*held, batch.slice(0, change)]))
                held = []
            held.append(batch.slice(change))
        if held:
            yield from fn(pa.Table.from_batches(held))

    return dealt.sortWithinPartitions(*keys).mapInArrow(run, schema)


def _key(batch: pa.RecordBatch, row: int, keys: list[str]) -> tuple:
    return tuple(batch[k][row if row >= 0 else batch.num_rows + row].as_py() for k in keys)


def _last_change(batch: pa.RecordBatch, keys: list[str]) -> int:
    """First row of the last group in the batch."""
    last, low, high = _key(batch, -1, keys), 0, batch.num_rows - 1
    while low < high:  # rows are sorted, so the last group is a suffix
        middle = (low + high) // 2
        low, high = (low, middle) if _key(batch, middle, keys) == last else (middle + 1, high)
    return low


def group_starts(*columns: np.ndarray) -> np.ndarray:
    """Start of each run of equal keys, and the end."""
    n = len(columns[0])
    new = np.ones(n, bool)
    if n:
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.r_[np.flatnonzero(new), n]
