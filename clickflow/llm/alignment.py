"""Aligning the tokens that two tokenizers make of the same texts.

Where a token of either ends at the same byte, both can be cut. Those cuts are
found by divide and conquer: in each interval the common end nearest the middle
is looked for by bisecting the other tokenizer's ends, and both halves are
treated alike, until an interval has no common end and becomes a group. All
intervals of many texts advance together as arrays, as texts on end are just
one longer interval.

Tokens whose bytes overlap are linked. How many documents hold a linked pair
tells which pairs belong together. Texts are handled in blocks: only a block's
different pairs are counted, and only their totals come back to it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.bpe import MAX_KNOWN, BytePairCodec, read_spec
from clickflow.llm.storing import stored
from clickflow.llm.texts import group_starts, ranges, slices, with_utf8

#: How pieces show a space.
SPACE = "▁"
SPACED_WORD = re.compile(" +[^ ]*")


def piece_bytes(piece: str) -> bytes:
    """The bytes that a piece stands for: U+2581 is a space, and ``<0xHH>`` one byte."""
    if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
        return bytes.fromhex(piece[3:5])
    return piece.replace(SPACE, " ").encode()


def _common(a: np.ndarray, b: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the ends ``a[at]`` are among ``b``, found by bisection."""
    return b[np.searchsorted(b, a[at])] == a[at]


def _nearest_cuts(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each interval ``low:high`` of ``a`` the place nearest its middle whose end is in ``b`` too, or -1."""
    middle = (low + high) // 2
    cuts = np.where(_common(a, b, middle), middle, -1)
    left, reach = np.flatnonzero(cuts < 0), 2
    while len(left):
        start, stop = np.maximum(middle[left] - reach, low[left]), np.minimum(middle[left] + reach + 1, high[left])
        tried = ranges(start, stop - start)
        away = np.abs(tried - np.repeat(middle[left], stop - start))
        away = np.where(_common(a, b, tried), away << 32 | tried, np.iinfo(np.int64).max)
        best = np.minimum.reduceat(away, np.r_[0, np.cumsum(stop - start)[:-1]])
        hit = best < np.iinfo(np.int64).max
        cuts[left[hit]] = best[hit] & 0xFFFFFFFF
        left = left[~hit & ((start > low[left]) | (stop < high[left]))]
        reach *= 4
    return cuts


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``a`` of the token ends that are in ``b`` too; both end at the same byte."""
    if not len(a):
        return np.zeros(0, np.int64)
    found = [np.array([len(a) - 1])]
    low, high = np.array([0]), np.array([len(a) - 1])
    while True:
        inside = low < high
        low, high = low[inside], high[inside]
        if not len(low):
            return np.sort(np.concatenate(found))
        cuts = _nearest_cuts(a, b, low, high)
        some = cuts >= 0
        found.append(cuts[some])
        # Halves stay in order, so that bisecting moves steadily through the ends. An interval without a cut leaves two empty ones.
        halves = [low, np.where(some, cuts + 1, high)], [np.where(some, cuts, low), high]
        low, high = (np.stack(side, axis=1).ravel() for side in halves)


class PieceCodec:
    """A sentencepiece model that remembers how it encodes words.

    A word is taken with the spaces before it. Unless a piece has a space behind
    another character, no merge joins two words, so each is encoded once.
    """

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.pieces = [piece_bytes(name) for name in names]
        self.words_apart = not any(SPACE in name.lstrip(SPACE) for name in names)
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode new words; one whose bytes the pieces don't keep gets no ids."""
        # The model puts a space before a text itself. A last space alone can't be given to it without a word.
        given = [w[1:] if w != " " else "a " for w in words]
        for word, ids in zip(words, self.model.encode(given, num_threads=1)):
            ids = ids[-1:] if word == " " else ids
            fits = b"".join(map(self.pieces.__getitem__, ids)) == word.encode()
            self.known[word] = np.array(ids, "<u4").tobytes() if fits else b""

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of texts that start with a space, as little-endian unsigned 32-bit integers."""
        if len(self.known) > MAX_KNOWN or not self.words_apart:
            self.known.clear()
        cut = [SPACED_WORD.findall(t) if self.words_apart else [t] for t in texts]
        self._learn([w for w in set().union(*cut) if w not in self.known])
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]


class Aligner:
    """Both tokenizers, and the bytes and printed forms of their tokens."""

    def __init__(self, spec: str, model: bytes) -> None:
        self.first = BytePairCodec(spec)
        self.first.special = {}  # their names in a text are plain text
        self.second = PieceCodec(model)
        self.lengths = [np.array([len(p) for p in own.pieces]) for own in (self.first, self.second)]
        # Each id as text, with what follows it within a group and at the end of its part.
        sizes = zip(map(len, self.lengths), (b",|", b",;"))
        self.printed = [b"%d%c" % (i, c) for size, ends in sizes for i in range(size) for c in ends]

    def encode(self, texts: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text by both tokenizers; none if the second doesn't keep all bytes, as the first always does."""
        spaced = [" " + t.decode() for t in texts]
        first, second = ([np.frombuffer(ids, "<u4").astype(np.int64) for ids in own.encode(spaced)] for own in (self.first, self.second))
        for k, (text, ids) in enumerate(zip(texts, second)):
            if not text or self.lengths[1][ids].sum() <= len(text):
                first[k] = second[k] = np.zeros(0, np.int64)
        return first, second

    def align(self, texts: list[bytes], digest: bool) -> tuple[dict[str, list], dict[str, np.ndarray]]:
        """Counts and groups of each text, and the linked pairs of all: each pair once, its texts, and how often they hold it."""
        first, second = self.encode(texts)
        a, b = np.concatenate(first), np.concatenate(second)
        bounds = [np.r_[0, np.cumsum([len(ids) for ids in own])] for own in (first, second)]
        a_ends, b_ends = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        cuts = shared_cuts(a_ends, b_ends)
        b_cuts = np.searchsorted(b_ends, a_ends[cuts])
        per_text = np.diff(np.searchsorted(cuts, bounds[0]))

        a_last, b_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_last[cuts], b_last[b_cuts] = 1, 1
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        line = np.zeros(len(a) + len(b), np.int64)  # groups on end, those tokens of the first before those of the second
        line[np.arange(len(a)) + np.r_[0, b_cuts + 1][a_group]] = 2 * a + a_last
        line[np.arange(len(b)) + (cuts + 1)[b_group]] = 2 * (len(self.lengths[0]) + b) + b_last
        groups = []
        for start, stop in zip(bounds[0] + bounds[1], (bounds[0] + bounds[1])[1:]):
            shown = b"".join(map(self.printed.__getitem__, line[start:stop].tolist()))[:-1]
            groups.append(sha256(shown).hexdigest() if digest and shown else shown.decode())

        # Between two neighbouring ends, of whichever tokenizer, lies the overlap of one pair.
        ends = np.concatenate([a_ends, b_ends])
        ends.sort(kind="stable")
        ends = ends[group_starts(ends)[:-1]]
        a_at = np.searchsorted(a_ends, ends)
        owner = np.searchsorted(bounds[0], a_at, side="right") - 1
        pairs = a[a_at] << 32 | b[np.searchsorted(b_ends, ends)]
        order = np.argsort(pairs, kind="stable")  # texts stay in order within a pair
        pairs, owner_sorted = pairs[order], owner[order]
        starts = group_starts(pairs, owner_sorted)
        pairs, held_by, times = pairs[starts[:-1]], owner_sorted[starts[:-1]], np.diff(starts)
        new = group_starts(pairs)
        texts_of = {
            "n_a": np.diff(bounds[0]), "n_b": np.diff(bounds[1]), "n_groups": per_text, "n_links": np.bincount(owner, minlength=len(texts)), "groups": groups
        }
        return texts_of, {"pairs": pairs[new[:-1]], "holders": np.diff(new), "texts": held_by, "times": times}


@lru_cache(maxsize=1)
def aligner(spec: str, model: bytes) -> Aligner:
    """The aligner of two tokenizer files' contents, built once per worker."""
    return Aligner(spec, model)


def _blocks(docs: DataFrame, tokenizer: str | None, model: str | None, digest: bool, id_col: str, text_col: str) -> DataFrame:
    """Blocks of aligned texts with their linked pairs."""
    context = docs.sparkSession.sparkContext
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        files = context.broadcast((read_spec(tokenizer), file.read()))
    source = with_utf8(docs, [id_col], text_col)
    names = ["n_a", "n_b", "n_groups", "n_links", "groups"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(*files.value)
        for batch in slices(batches):
            counts, links = tool.align([t or b"" for t in batch["utf8"].to_pylist()], digest)
            own = pa.StructArray.from_arrays([batch[id_col], *(pa.array(counts[n]) for n in names)], names=["id", *names])
            whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_pydict({
                "docs": whole(own),
                "pairs": whole(pa.array(links["pairs"])),
                "holders": whole(pa.array(links["holders"].astype(np.int32))),
                "texts": pa.array([links["texts"].astype("<u4").tobytes()]),
                "times": pa.array([links["times"].astype("<u4").tobytes()]),
            })
        for own in (tool.first, tool.second):
            own.known.clear()  # the worker lives on after the task

    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(
        run,
        f"docs array<struct<id: {kind}, n_a: long, n_b: long, n_groups: long, n_links: long, groups: string>>, "
        "pairs array<long>, holders array<int>, texts binary, times binary",
    )


def align_tokenizers(
    docs: DataFrame, tokenizer: str | None = None, model: str | None = None, *, digest: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Align the tokens of every whole text by a byte-level BPE tokenizer (a) and a sentencepiece model (b).

    Returns the id, the numbers of tokens (``n_a``, ``n_b``), of ``groups`` between
    common token ends and of links between overlapping tokens, and how the links
    fare in the corpus: ``count_sum`` adds up how many documents hold each link's
    pair, and ``n_best`` counts links whose pair is the commonest of its a token.
    ``groups`` reads ``a1,a2|b1;a3|b2``, or is its SHA-256 with ``digest``.

    Both tokenizers see the text after a space, and special tokens' names as plain
    text. Texts that are NULL or empty, or that a tokenizer doesn't keep to the
    byte, have no tokens: zeros and empty groups. Every row is a document of its
    own, even if it repeats an id. Other columns are left out. The files default
    to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """
    blocks = _blocks(docs, tokenizer, model, digest, id_col, text_col)
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()), "aligned-blocks")
    held = blocks.select("block", F.explode(F.arrays_zip("pairs", "holders")).alias("one")).select("block", F.col("one.pairs").alias("pair"), "one.holders")
    totals = stored(held.groupBy("pair").agg(F.sum("holders").alias("total")), "pair-totals")
    a_token = F.shiftright("pair", 32).alias("a")
    best = totals.groupBy(a_token).agg(F.max("total").alias("most"))
    known = totals.select("*", a_token).join(best, "a").select("pair", "total", (F.col("total") == F.col("most")).alias("is_best"))
    told = held.join(known, "pair").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("pair", "total", "is_best"))).alias("known"))
    joined = blocks.join(told, "block", "left").select("docs", "holders", "texts", "times", F.col("known.total").alias("total"), F.col("known.is_best").alias("is_best"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = {n: batch[n][row] for n in ("docs", "holders", "texts", "times", "total", "is_best")}
                docs = own["docs"].values
                counted = np.zeros((2, len(docs)), np.int64)
                if own["total"].is_valid:
                    holders = own["holders"].values.to_numpy()
                    texts, times = (np.frombuffer(own[n].as_py(), "<u4").astype(np.int64) for n in ("texts", "times"))
                    for k, n in enumerate(("total", "is_best")):
                        values = np.repeat(own[n].values.to_numpy(zero_copy_only=False).astype(np.int64), holders)
                        np.add.at(counted[k], texts, times * values)
                fields = dict(zip((f.name for f in docs.type), docs.flatten()))
                yield pa.RecordBatch.from_pydict(
                    {n: fields[n] for n in ("id", "n_a", "n_b", "n_groups", "n_links")}
                    | {"n_best": pa.array(counted[1]), "count_sum": pa.array(counted[0]), "groups": fields["groups"]}
                )

    kind = docs.schema[id_col].dataType.simpleString()
    found = joined.mapInArrow(run, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
    return found.withColumnRenamed("id", id_col)
