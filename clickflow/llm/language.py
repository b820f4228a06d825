"""Language identification by prediction by partial matching over bytes.

For each language a context tree says how often each byte followed the last
one, two or three bytes. A byte that a context has never seen costs an escape,
and then what it costs in the next shorter context. A text's language is the one
whose tree would encode it in the fewest bits. The counts stay as learned while
texts are scored, so a text is scored with table lookups alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.texts import slices, with_utf8

UNKNOWN = "und"
#: Text scored at a time: every byte takes several numbers for each language.
SCORED_BYTES = 1_000_000
LETTER = regex.compile(r"\p{L}")
#: Stands before a text, so that its first bytes have a context.
BEFORE = b"   "
FOLDED = np.array([c + 32 if 65 <= c <= 90 else 32 if c in (9, 10, 11, 12, 13) else c for c in range(256)], np.uint8)


def _grams(texts: list[bytes]) -> np.ndarray:
    """Each byte with the three before it, as one number, for all texts."""
    letters = FOLDED[np.frombuffer(b"".join(BEFORE + t for t in texts), np.uint8)].astype(np.uint32)
    grams = letters[:-3] << 24 | letters[1:-2] << 16 | letters[2:-1] << 8 | letters[3:]
    starts = np.cumsum([0, *(len(t) + 3 for t in texts)])[1:-1]
    across = np.zeros(len(grams), bool)
    for k in range(3):
        across[starts - 3 + k] = True
    return grams[~across]


@dataclass
class ContextTrees:
    """Code lengths in bits by context, byte and language."""

    languages: list[str]
    symbols: np.ndarray  # number of each folded byte, 0 for bytes never seen in training
    contexts: np.ndarray  # row of the longest known context for each three symbols
    bits: np.ndarray  # (contexts x symbols, languages)

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each text (not empty) takes in each language; a long text's pieces are added up."""
        padded = [BEFORE + t for t in texts]
        if max(map(len, padded)) <= 2 * SCORED_BYTES:
            return self._bits(padded)
        pieces = ([self._bits([t[k : k + SCORED_BYTES + 3]])[0] for k in range(0, len(t) - 3, SCORED_BYTES)] for t in padded)
        return np.array([np.sum(own, axis=0) for own in pieces])

    def _bits(self, padded: list[bytes]) -> np.ndarray:
        """Bits of each text but for its first three bytes, which are only context."""
        size = int(self.symbols.max()) + 1
        joined = self.symbols[FOLDED[np.frombuffer(b"".join(padded), np.uint8)]]
        row = self.contexts[(joined[:-3] * size + joined[1:-2]) * size + joined[2:-1]]
        cost = self.bits[row * size + joined[3:]]
        ends = np.cumsum([len(t) for t in padded]) - 3
        starts = np.r_[0, ends[:-1] + 3]
        bounds = np.c_[starts, ends].ravel()
        return np.add.reduceat(np.vstack([cost, np.zeros((1, cost.shape[1]), cost.dtype)]), bounds, axis=0, dtype=np.float64)[::2]


def _by_context(context: np.ndarray, symbol: np.ndarray, count: np.ndarray, rows: int, size: int, shorter: np.ndarray) -> np.ndarray:
    """Probability of each symbol in each context, escaping to ``shorter`` for those it hasn't seen."""
    seen = np.zeros((rows, size))
    np.add.at(seen, (context, symbol), count)
    total, kinds = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
    escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
    return np.where(seen > 0, seen / np.maximum(total + kinds, 1), escape * shorter)


def grow_trees(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> ContextTrees:
    """Trees from each language's four-byte sequences and their counts."""
    languages = sorted(counts)
    every = np.unique(np.concatenate([counts[x][0] for x in languages])) if languages else np.zeros(0, np.uint32)
    used = np.unique(np.r_[[(every >> s) & 255 for s in (0, 8, 16, 24)]].astype(np.uint8).ravel())
    used = np.union1d(used, [32]).astype(np.uint8)
    size = len(used) + 1
    symbols = np.zeros(256, np.int32)
    symbols[used] = np.arange(1, size)

    def numbers(grams: np.ndarray) -> list[np.ndarray]:
        return [symbols[(grams >> s) & 255].astype(np.int64) for s in (24, 16, 8, 0)]

    a, b, c, _ = numbers(every)
    long = np.unique((a * size + b) * size + c)
    short = np.arange(size**3) % size**2  # the last two symbols of three
    contexts = short + len(long)
    contexts[long] = np.arange(len(long))
    bits = np.zeros(((len(long) + size**2) * size, len(languages)), np.float32)
    for k, language in enumerate(languages):
        grams, times = counts[language]
        a, b, c, d = numbers(grams)
        none = np.zeros(len(d), np.int64)
        p0 = _by_context(none, d, times, 1, size, np.full((1, size), 1 / size))
        p1 = _by_context(c, d, times, size, size, p0)
        p2 = _by_context(b * size + c, d, times, size**2, size, np.tile(p1, (size, 1)))
        p3 = _by_context(np.searchsorted(long, (a * size + b) * size + c), d, times, len(long), size, p2[long % size**2])
        bits[:, k] = -np.log2(np.vstack([p3, p2])).ravel()
    return ContextTrees(languages, symbols, contexts.astype(np.int32), bits)


def learn_languages(
    labelled: DataFrame, *, documents_per_language: int = 500, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> ContextTrees:
    """Learn a tree for each language named in ``lang_col``.

    Learns from about ``documents_per_language`` rows of each, chosen by a hash of
    their id and text. Rows without a text or language teach nothing. Spark counts
    the sequences; the driver gets each distinct four-byte sequence once per language.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    if not sizes:
        return grow_trees({})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(1_000_000 * documents_per_language / n) + 1)])
    drawn = F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(1_000_000)) < share[F.col(lang_col)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, langs = batch["utf8"].to_pylist(), np.array(batch["lang"].to_pylist(), object)
            for lang in sorted(set(langs)):
                grams, times = np.unique(_grams([t for t, x in zip(texts, langs) if x == lang]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": pa.array(grams.astype(np.int64)), "n": pa.array(times)})

    sample = with_utf8(rows.where(drawn).withColumn("lang", F.col(lang_col)), ["lang"], text_col)
    found = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    langs = np.array(found["lang"].to_pylist(), object)
    grams, times = found["gram"].to_numpy().astype(np.uint32), found["n"].to_numpy()
    return grow_trees({lang: (grams[langs == lang], times[langs == lang]) for lang in set(langs)})


def identify_language(docs: DataFrame, trees: ContextTrees, *, id_col: str = "doc_id", text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """``lang_pred`` and ``score`` for every whole text, and the text itself if asked for.

    The score is the language's probability among those learned, given the code
    lengths. A text that is NULL or has no letter is ``und`` with score 0, as is
    any text if no language was learned. Of equal lengths the first language by
    name wins. Repeated rows give repeated results; other columns are left out.
    """
    known = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = known.value
        for batch in slices(batches, limit=SCORED_BYTES):
            texts = [t or b"" for t in batch["utf8"].to_pylist()]
            langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            able = [k for k, t in enumerate(texts) if LETTER.search(t.decode())] if tool.languages else []
            if able:
                bits = tool.code_lengths([texts[k] for k in able])
                best = bits.argmin(axis=1)
                less = bits.min(axis=1, keepdims=True) - bits
                scores[able] = 1 / np.exp2(np.maximum(less, -1000)).sum(axis=1)
                for k, lang in zip(able, best.tolist()):
                    langs[k] = tool.languages[lang]
            columns = {id_col: batch[id_col], "lang_pred": pa.array(langs), "score": pa.array(scores)}
            if keep_text:
                columns["text"] = batch["utf8"].cast(pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    source = with_utf8(docs, [id_col], text_col)
    return source.mapInArrow(run, f"`{id_col}` {source.schema[id_col].dataType.simpleString()}, lang_pred string, score double" + ", text string" * keep_text)
