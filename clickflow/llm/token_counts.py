"""Counting the tokens of a document's sections.

Cutting a text into sections first and encoding each would give other tokens
than training sees. So every document is encoded once, as a whole, and its
tokens are laid out over the text. A token belongs to the section in which it
begins, also if it runs on into the next one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.bpe import codec, read_spec
from clickflow.llm.texts import slices, with_utf8


def line_bounds(text: bytes) -> np.ndarray:
    """Start of each line in bytes, and the end of the text; a line ends after its newline."""
    starts = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.unique(np.r_[0, starts, len(text)])


def characters_before(text: bytes) -> np.ndarray:
    """Number of characters that begin before each byte, and in the whole text."""
    return np.r_[0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)]


def section_tokens(
    docs: DataFrame, tokenizer: str | None = None, *, sections_col: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokens that begin in each section of every whole text.

    Returns the id, ``section`` from 0, its ``start`` and ``end`` in code points
    (end exclusive), ``n_tokens``, and ``runs_on``, whether its last token ends
    beyond it. Sections are the text's lines, or the array of structs ``start``,
    ``end`` in ``sections_col``; those may overlap or leave gaps, are cut to the
    text, and may be empty. A NULL or empty text has no lines, and sections given
    for it have no tokens. Repeated rows give repeated results; other columns are
    left out.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer))
    given = F.col(sections_col) if sections_col else F.lit(None)
    kind = "array<struct<start: bigint, end: bigint>>"
    source = with_utf8(docs.withColumn("_sections", given.cast(kind)), [id_col, "_sections"], text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = codec(spec.value)
        lengths = np.array([len(p) for p in tool.pieces])
        for batch in slices(batches):
            texts = [t or b"" for t in batch["utf8"].to_pylist()]
            wanted = batch["_sections"].to_pylist() if sections_col else [None] * len(texts)
            found = []
            for row, (text, ids, sections) in enumerate(zip(texts, tool.encode([t.decode() for t in texts]), wanted)):
                ends = np.cumsum(lengths[np.frombuffer(ids, "<u4")])
                begins = np.r_[0, ends[:-1]] if len(ends) else ends
                before = characters_before(text)
                if sections_col:
                    spans = [s for s in sections or [] if s and s["start"] is not None and s["end"] is not None]
                    chars = np.array([(s["start"], s["end"]) for s in spans], np.int64).reshape(-1, 2).clip(0, before[-1])
                    low, high = np.searchsorted(before[1:], chars, side="right").T if len(text) else chars.T
                else:
                    bounds = line_bounds(text)
                    low, high = bounds[:-1], bounds[1:]
                first, stop = np.searchsorted(begins, low), np.searchsorted(begins, high)
                stop = np.maximum(first, stop)
                runs_on = (stop > first) & (np.r_[0, ends][stop] > high)
                found.append((np.full(len(low), row), np.arange(len(low)), before[low], before[high], stop - first, runs_on))
            row, *columns = (np.concatenate(c) for c in zip(*found))
            names = ["section", "start", "end", "n_tokens", "runs_on"]
            yield pa.RecordBatch.from_pydict({id_col: batch[id_col].take(pa.array(row))} | {n: pa.array(c) for n, c in zip(names, columns)})

    own = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_col}` {own}, section long, start long, end long, n_tokens long, runs_on boolean")
