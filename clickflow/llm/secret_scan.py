"""Finding passwords, keys and tokens in texts.

Three patterns find secrets that look alike everywhere. Others are only random
looking strings. Two character Markov models tell these from ordinary
identifiers: one learned from strings known to be random and from keys drawn from
the usual alphabets, one from the other long strings of the same documents and
from names put together from their words. A string, or the part of it that looks most
random, is taken for a secret if the first model explains it much better than the
second.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.texts import batch_fewer_rows, slices, with_utf8

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Strings that the models judge, and the length from which they do.
SHORTEST = 16
STRING = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")

#: What a string is cut into: a key never begins with "=", but may end with it, and may hold the other marks.
PART = re.compile(r"[^=]+(?:=+$)?")
PIECE = re.compile(r"[A-Za-z0-9]+")
#: Pieces that are words, even if the documents' own words look different.
PLAIN = re.compile(r"[A-Za-z][a-z]{4,}|[A-Z]{5,}")
#: A piece that is so much likelier to be ordinary (in nats) ends a key.
ORDINARY = 6.0
#: So few characters between a key and the end of its part belong to the key.
EDGE = 4

#: A word of letters alone, of which names are made.
WORD = re.compile(r"(?<!\S)[A-Za-z]{2,15}(?![^\s.,;:!?])")
#: What keys are drawn from: base62, both kinds of base64, and either case with digits.
ALPHABETS = [
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
]

KINDS = ["assign", "access", "hex", "model"]
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CODE = {c: k for k, c in enumerate(LETTERS)}

Span = tuple[int, int, int]  # start, place in KINDS, end


def rule_spans(text: str) -> list[Span]:
    """Spans of the three patterns in code points, by start, then kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def strings_beside(text: str, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Long strings that no span, of spans sorted by start, touches."""
    reached = k = 0  # the furthest end of the spans that begin before the string ends
    for m in STRING.finditer(text):
        while k < len(spans) and spans[k][0] < m.end():
            reached = max(reached, spans[k][2])
            k += 1
        if reached <= m.start():
            yield m.span()


def drawn_keys(count: int) -> list[str]:
    """``count`` random keys over each alphabet, the same in every run."""
    draw = random.Random(count)
    return ["".join(draw.choices(letters, k=32)) for letters in ALPHABETS for _ in range(count)]


def joined_names(text: str, count: int = 4) -> list[str]:
    """Names as programs, paths and settings have them: words of the text joined, with a number or date among them."""
    draw, names = random.Random(zlib.crc32(text.encode())), []
    for _ in range(count if text else 0):
        at = draw.randrange(len(text))
        words = WORD.findall(text, at, at + 100)[1:4]
        if not words:
            continue
        mark = draw.choice(["", "_", "-", "/", "=", "+"])
        case = str.capitalize if not mark else draw.choice([str, str, str.upper, str.capitalize])
        date = mark.join([str(draw.randint(1900, 2099)), f"{draw.randint(1, 12):02}", f"{draw.randint(1, 31):02}"])
        number = draw.choice([str(draw.randint(0, 9)), str(draw.randint(10, 999)), date[:4], date])
        words = [case(w) for w in words]
        words.insert(draw.randint(0, len(words)), number)
        names.append(mark.join(words))
    return names


class RandomnessModel:
    """Log-likelihood ratio of two first-order character models, per character."""

    def __init__(self, random: list[str], ordinary: list[str], threshold: float = 1.0) -> None:
        self.ratio = self._learned(random) - self._learned(ordinary)
        self.threshold = threshold

    @staticmethod
    def _learned(samples: list[str]) -> np.ndarray:
        """Log probabilities of each next character; what a pair's counts leave open, the characters' own counts fill."""
        counts = np.zeros((len(LETTERS), len(LETTERS)))
        for text in samples:
            codes = [CODE[c] for c in text if c in CODE]
            np.add.at(counts, (codes[:-1], codes[1:]), 1)
        single = counts.sum(axis=0) + 0.5
        return np.log((counts + 5 * single / single.sum()) / (counts.sum(axis=1, keepdims=True) + 5))

    def score(self, text: str) -> float:
        codes = [CODE[c] for c in text]
        return float(self.ratio[codes[:-1], codes[1:]].mean())

    def is_secret(self, text: str) -> bool:
        """Random by the models, and mixing digits with letters as generated keys do."""
        return any(c.isdigit() for c in text) and any(c.isalpha() for c in text) and self.score(text) > self.threshold

    def secrets(self, text: str) -> list[tuple[int, int]]:
        """Where the secrets in a string are: keys without the names and paths joined to them, or else the whole string."""
        codes = [CODE[c] for c in text]
        upto = [0.0, *np.cumsum(self.ratio[codes[:-1], codes[1:]]).tolist()]
        found = []
        for part in PART.finditer(text):
            first, last = part.span()
            own = []
            for start, end in self._stretches(text, upto, first, last):
                start, end = first if start - first < EDGE else start, last if last - end < EDGE else end
                if end - start >= SHORTEST and self.is_secret(text[start:end]):
                    own.append((start, end))
            if not own and last - first >= SHORTEST and self.is_secret(text[first:last]):
                own = [(first, last)]
            found += own
        return found or ([(0, len(text))] if self.is_secret(text) else [])

    @staticmethod
    def _stretches(text: str, upto: list[float], first: int, last: int) -> Iterator[tuple[int, int]]:
        """Runs of whole pieces that are likelier random than ordinary, given the sums of the ratio up to each character."""
        start = end = -1
        for piece in PIECE.finditer(text, first, last):
            a, b = piece.span()
            plain = PLAIN.fullmatch(text, a, b)
            if start >= 0 and (plain or upto[b - 1] < upto[end - 1] - ORDINARY or upto[b - 1] <= upto[start]):
                yield start, end
                start = -1
            if start < 0:
                if not plain and upto[b - 1] > upto[a]:
                    start, end = a, b
            elif upto[b - 1] > upto[end - 1]:
                end = b
        if start >= 0:
            yield start, end


def labelled_strings(docs: DataFrame, *, documents: int = 3000, strings: int = 20000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Strings of a sample of documents: ``string`` and ``random``, true for values that a pattern marks as secret.

    Names joined from the documents' words are among the others: few texts hold
    enough identifiers to learn from.

    The sample is about ``documents`` rows, chosen by a hash of their id and text,
    and at most ``strings`` strings.
    """
    total = max(docs.count(), 1)
    drawn = F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(1_000_000)) < int(1_000_000 * documents / total) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for text in batch["utf8"].to_pylist():
                text = (text or b"").decode()
                spans = rule_spans(text)
                found += [(m[2], True) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
                found += [(text[a:b], True) for a, kind, b in spans if kind]
                found += [(text[a:b], False) for a, b in strings_beside(text, spans)]
                found += [(name, False) for name in joined_names(text)]
            yield pa.RecordBatch.from_pydict({"string": pa.array([s for s, _ in found], pa.string()), "random": pa.array([r for _, r in found], pa.bool_())})

    return with_utf8(docs.where(drawn), [], text_col).mapInArrow(run, "string string, random boolean").limit(strings)


def train(samples: DataFrame) -> RandomnessModel:
    """Fit the two models to labelled strings (``string``, ``random``); the sample is bounded, so the driver fits them.

    Patterns mostly find hex and digits, so each other alphabet gets as many keys as there are random strings.
    """
    rows = [(r["string"], r["random"]) for r in samples.select("string", "random").toLocalIterator() if r["string"]]
    found = [s for s, r in rows if r]
    return RandomnessModel(found + drawn_keys(max(len(found), 300)), [s for s, r in rows if not r])


def _scanned(text: str, model: RandomnessModel | None) -> list[Span]:
    spans = rule_spans(text)
    if model:
        spans = sorted([*spans, *((a + x, 3, a + y) for a, b in strings_beside(text, spans) for x, y in model.secrets(text[a:b]))])
    return spans


def find_secrets(docs: DataFrame, model: RandomnessModel | None = None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every whole text: the id and ``secrets``, an array of ``kind``, ``start`` and ``end``.

    Spans are in code points, end exclusive, by start, then in the order of
    ``KINDS``. Spans of one kind never overlap. A NULL or empty text has none;
    repeated rows give repeated results; other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches):
            found = [
                [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in _scanned((t or b"").decode(), model)]
                for t in batch["utf8"].to_pylist()
            ]
            yield pa.RecordBatch.from_pydict({id_col: batch[id_col], "secrets": pa.array(found, kind)})

    source = with_utf8(docs, [id_col], text_col)
    return source.mapInArrow(run, f"`{id_col}` {source.schema[id_col].dataType.simpleString()}, secrets array<struct<kind: string, start: bigint, end: bigint>>")


def redact(docs: DataFrame, model: RandomnessModel | None = None, *, mark: str = "[SECRET]", text_col: str = "text") -> DataFrame:
    """The documents with every secret replaced by ``mark``; all rows and columns stay, NULL texts too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            at = whole.schema.get_field_index(text_col)
            for batch in slices([whole], text_col):
                texts = [None if t is None else _without(t, _scanned(t, model), mark) for t in batch[text_col].to_pylist()]
                yield batch.set_column(at, text_col, pa.array(texts, pa.string()))

    batch_fewer_rows(docs)
    return docs.mapInArrow(run, docs.schema)


def _without(text: str, spans: list[Span], mark: str) -> str:
    out, done = [], 0
    for start, _, end in spans:
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])
