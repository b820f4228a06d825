"""Byte-level BPE encoding and decoding of whole texts.

Encoding speculates and verifies. Greedy longest match proposes tokens for all
new words of a slice at once. Two neighbouring tokens can stand side by side in
a true encoding only if no merge across their border would have come before the
merges that built them; that is checked for all distinct pairs of the slice
with array operations. Words in which a pair fails are merged step by step.

Token ids travel as little-endian unsigned 32-bit integers in a binary column,
a quarter of the size of an array of longs and ready to hash or store.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from clickflow.llm.texts import slices, with_utf8

#: How byte-level BPE vocabularies with this pre-tokeniser cut a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

NEVER = np.int64(2**62)
NO_RANK = 2**62
#: Words a worker remembers before it starts afresh.
MAX_KNOWN = 400_000
#: Up to this many bytes, exact merging searches all neighbours for the next merge.
SHORT_WORD = 64
#: A byte that valid UTF-8 never holds, put between words.
BORDER = b"\xff"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: itself if printable, else from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class BytePairCodec:
    """A tokenizer file of the byte-level BPE kind, ready to encode and decode."""

    def __init__(self, spec: str) -> None:
        parsed = json.loads(spec)
        letters, vocab = byte_letters(), parsed["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        pieces = {i: bytes(letters[c] for c in t) for t, i in vocab.items()}
        pieces |= {i: t.encode() for t, i in self.special.items()}
        size = max(pieces) + 1
        self.pieces = [pieces.get(i, b"") for i in range(size)]
        self.born = np.full(size, -1, np.int64)  # the merge that makes a token
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.ranks: dict[tuple[int, int], int] = {}
        self.made: list[int] = []
        for rank, pair in enumerate(parsed["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            made = vocab[a + b]
            self.ranks[vocab[a], vocab[b]] = rank
            self.made.append(made)
            self.born[made], self.left[made], self.right[made] = rank, vocab[a], vocab[b]
        keys = np.array([a << 32 | b for a, b in self.ranks], np.int64)
        order = np.argsort(keys)
        self.merge_keys = keys[order]
        self.merge_ranks = np.array([*self.ranks.values()], np.int64)[order]
        single = {self.pieces[i][0]: i for i in vocab.values() if len(self.pieces[i]) == 1}
        self.single_ids = [single[b] for b in range(256)]
        # Tokens that merging alone never makes are not proposed.
        made = np.flatnonzero(self.born >= 0)
        whole = self.compatible(self.left[made], self.right[made], self.born[made])
        self.trie = ahocorasick.Automaton()
        for i in [*made[whole].tolist(), *self.single_ids]:
            if self.pieces[i] != BORDER:
                self.trie.add_word(self.pieces[i].decode("latin-1"), (len(self.pieces[i]), i))
        self.trie.make_automaton()
        self.known: dict[str, bytes] = {}

    def rank_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a << 32 | b
        at = np.minimum(np.searchsorted(self.merge_keys, keys), len(self.merge_keys) - 1)
        return np.where(self.merge_keys[at] == keys, self.merge_ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` stay apart when their joined bytes are merged.

        Time runs backwards: the later made of the two tokens at the border is
        taken apart, until both are single bytes. At each moment a merge across
        the border must not come before the one that next uses up either token;
        of equal merges the left one comes first. ``before`` looks only at merges
        older than the given one.
        """
        good = np.ones(len(a), bool)
        at = np.arange(len(a))
        x, y = a.astype(np.int64), b.astype(np.int64)
        until_x = np.full(len(a), NEVER) if before is None else before.astype(np.int64)
        until_y = until_x - (before is not None)
        while len(at):
            rank = self.rank_of(x, y)
            crossed = (rank < until_x) & (rank <= until_y)
            good[at[crossed]] = False
            born_x, born_y = self.born[x], self.born[y]
            undo_x = born_x > born_y
            until_x, until_y = np.where(undo_x, born_x, until_x), np.where(undo_x, until_y, born_y)
            x, y = np.where(undo_x, self.right[x], x), np.where(undo_x, y, self.left[y])
            more = ~crossed & ((born_x >= 0) | (born_y >= 0))
            at, x, y, until_x, until_y = at[more], x[more], y[more], until_x[more], until_y[more]
        return good

    def merged(self, word: bytes) -> list[int]:
        """Exact encoding of one word: always the lowest-ranked merge, leftmost first."""
        ids = list(map(self.single_ids.__getitem__, word))
        if len(ids) > SHORT_WORD:
            return self._merged_long(ids)
        rank_of = self.ranks.get
        ranks = list(map(rank_of, zip(ids, ids[1:]), repeat(NO_RANK)))
        while ranks and (least := min(ranks)) != NO_RANK:
            k = ranks.index(least)
            ids[k : k + 2] = [self.made[least]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank_of((ids[k - 1], ids[k]), NO_RANK)
            if k < len(ranks):
                ranks[k] = rank_of((ids[k], ids[k + 1]), NO_RANK)
        return ids

    def _merged_long(self, ids: list[int]) -> list[int]:
        """The same with a queue, for runs of letters where a search per merge would take too long."""
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        queue: list[tuple[int, int, int, int]] = []

        def offer(k: int) -> None:
            if k >= 0 and after[k] >= 0 and (rank := self.ranks.get((ids[k], ids[after[k]]))) is not None:
                heapq.heappush(queue, (rank, k, ids[k], ids[after[k]]))

        for k in range(len(ids)):
            offer(k)
        while queue:
            rank, k, a, b = heapq.heappop(queue)
            if ids[k] != a or (n := after[k]) < 0 or ids[n] != b:
                continue
            ids[k], ids[n], after[k] = self.made[rank], -1, after[n]
            if after[n] >= 0:
                before[after[n]] = k
            offer(k)
            offer(before[k])
        return [i for i in ids if i >= 0]

    def learn(self, words: list[str]) -> None:
        """Encode words not seen before and remember them."""
        coded = [w.encode() for w in words]
        joined = BORDER.join(coded).decode("latin-1")
        found = list(self.trie.iter_long(joined))
        ends = np.fromiter((e for e, _ in found), np.int64, len(found)) + 1
        sizes = np.fromiter((v[0] for _, v in found), np.int64, len(found))
        ids = np.fromiter((v[1] for _, v in found), np.int64, len(found))
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        word_ends = np.cumsum(lengths + 1) - 1
        owner = np.searchsorted(word_ends, ends)
        good = np.bincount(owner, sizes, len(words)) == lengths
        beside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(ids[beside] << 32 | ids[beside + 1], return_inverse=True)
        good[owner[beside[~self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[which]]]] = False
        packed = ids.astype("<u4").tobytes()
        stops = np.searchsorted(owner, np.arange(len(words)), side="right") * 4
        start = 0
        for word, raw, stop, fits in zip(words, coded, stops.tolist(), good.tolist()):
            self.known[word] = packed[start:stop] if fits else np.array(self.merged(raw), "<u4").tobytes()
            start = stop

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
        cut = []
        for text in texts:
            parts: list[str | int] = [text]
            for token, i in self.special.items():
                if token in text:
                    parts = [x for p in parts for x in (self._around(p, token, i) if isinstance(p, str) else [p])]
            cut.append([SPLIT.findall(p) if isinstance(p, str) else p for p in parts])
        fresh = {w for parts in cut for words in parts if isinstance(words, list) for w in words if w not in self.known}
        if fresh:
            self.learn(list(fresh))
        return [
            b"".join(
                b"".join(map(self.known.__getitem__, words)) if isinstance(words, list) else words.to_bytes(4, "little")
                for words in parts
            )
            for parts in cut
        ]

    @staticmethod
    def _around(text: str, token: str, i: int) -> list[str | int]:
        first, *rest = text.split(token)
        return [first, *(x for r in rest for x in (i, r))]

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids; bytes that aren't UTF-8 become U+FFFD."""
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.pieces.__getitem__, tokens)).decode("utf-8", "replace")


_CODECS: dict[str, BytePairCodec] = {}


def codec(spec: str) -> BytePairCodec:
    """The codec of a tokenizer file's content, built once per worker."""
    if spec not in _CODECS:
        _CODECS.clear()
        _CODECS[spec] = BytePairCodec(spec)
    return _CODECS[spec]


def read_spec(path: str | None = None) -> str:
    """Content of a tokenizer file; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_documents(
    docs: DataFrame, tokenizer: str | None = None, *, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """Encode every whole text: the id column and ``ids``, with ``decoded`` if asked for.

    ``ids`` holds little-endian unsigned 32-bit token ids. ``decoded`` is the text
    rebuilt from them. A NULL or empty text gives no ids and an empty text. Rows
    are independent: repeated rows give repeated results, other columns are left
    out, and an empty table gives an empty one. Special tokens' names within a
    text count as those tokens.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = codec(spec.value)
        for batch in slices(batches):
            ids = tool.encode([(t or b"").decode() for t in batch["utf8"].to_pylist()])
            columns = {id_col: batch[id_col], "ids": pa.array(ids, pa.binary())}
            if decode:
                columns["decoded"] = pa.array(map(tool.decode, ids), pa.string())
            yield pa.RecordBatch.from_pydict(columns)
        tool.known.clear()  # the worker lives on after the task

    source = with_utf8(docs, [id_col], text_col)
    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_col}` {kind}, ids binary" + ", decoded string" * decode)


def decode_documents(encoded: DataFrame, tokenizer: str | None = None, *, id_col: str = "doc_id") -> DataFrame:
    """The texts of packed token ids: the id column and ``text``; NULL ids give an empty text."""
    spec = encoded.sparkSession.sparkContext.broadcast(read_spec(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = codec(spec.value)
        for batch in slices(batches, "ids"):
            texts = [tool.decode(i or b"") for i in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_pydict({id_col: batch[id_col], "text": pa.array(texts, pa.string())})

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(run, f"`{id_col}` {kind}, text string")
