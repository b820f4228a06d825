"""Quality rules for documents, and verdicts on the hosts they come from.

Each document is measured on its own. How often a host's documents fail a rule
says more than one document, but a rate over a few documents says little, so it
is shrunk towards the rate of all hosts: a beta distribution fitted to the
hosts' rates serves as the prior. A host whose shrunk rate is too high for any
rule takes all of its documents with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.storing import stored
from clickflow.llm.texts import WordHashes, hashed_words, mixed, slices, window_hashes, with_utf8

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that begin a character and aren't white space.
WORD_CHAR = ~_SPACE & ((np.arange(256) & 0xC0) != 0x80)
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def rules() -> dict[str, Column]:
    """What each rule calls a failure, from the measures."""
    words = F.col("n_words")
    return {
        "short": words < 50,
        "repetitive": 100 * F.col("n_repeat_words") > 50 * words,
        "symbols": 10 * F.col("n_symbols") > 3 * words,
        "repeated_lines": 20 * F.col("n_dup_lines") > words,
    }


def _sums(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Number of set flags between each start and the next."""
    return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][starts])


def measure(texts: list[bytes | None], hashes: WordHashes) -> dict[str, np.ndarray]:
    """The measures of each text; NULL and empty texts have 0 of everything.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, and
    ``n_repeat_words`` words in three-word windows that the text has twice or more.
    """
    texts = [t or b"" for t in texts]
    letters = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([0, *map(len, texts)])
    words, starts = hashed_words(texts, hashes)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(starts))
    windows = window_hashes(words, 3)
    inside = np.flatnonzero(owner[: len(windows)] == owner[2:]) if len(windows) else np.zeros(0, np.int64)
    _, which, times = np.unique(windows[inside] + mixed(owner[inside] + np.uint64(1)), return_inverse=True, return_counts=True)
    again = inside[times[which] > 1]
    repeated = np.zeros(len(words), bool)
    for k in range(3):
        repeated[again + k] = True
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
    return {
        "n_words": np.diff(starts),
        "word_chars": _sums(WORD_CHAR[letters], ends),
        "n_symbols": _sums(SYMBOL[letters], ends),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": _sums(repeated, starts),
    }


def measured(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and the measures of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            found = measure(batch["utf8"].to_pylist(), hashes)
            yield pa.RecordBatch.from_pydict({k: batch[k] for k in keep} | {k: pa.array(found[k]) for k in MEASURES})

    source = with_utf8(docs, keep, text_col)
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "utf8"]
    return source.mapInArrow(run, ", ".join([*schema, *(f"{m} long" for m in MEASURES)]))


def host_rates(judged: DataFrame, failed: list[str], host: str) -> DataFrame:
    """Documents of each host, and for each rule in ``failed`` its shrunk failure rate.

    The prior's mean and weight follow from the mean and variance of the hosts'
    own rates. With fewer than two hosts, or with no more spread than chance
    explains, hosts are taken to be alike and the prior weighs as much as the
    mean host's documents.
    """
    hosts = judged.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").alias("n"), *[F.sum(F.col(f).cast("long")).alias(f) for f in failed]
    )
    hosts = stored(hosts, "host-failures")
    rate = {f: F.col(f) / F.col("n") for f in failed}
    found = hosts.agg(
        F.avg("n").alias("n"), F.avg(1 / F.col("n")).alias("inverse"),
        *[F.avg(rate[f]).alias(f"mean_{f}") for f in failed], *[F.var_pop(rate[f]).alias(f"var_{f}") for f in failed],
    ).first()
    shrunk = []
    for f in failed:
        mean, spread = found[f"mean_{f}"] or 0.0, found[f"var_{f}"] or 0.0
        chance = mean * (1 - mean)
        beyond = spread - chance * (found["inverse"] or 0.0)
        weight = chance / beyond - 1 if beyond > 0 and chance > beyond else found["n"] or 1.0
        shrunk.append(((F.col(f) + mean * weight) / (F.col("n") + weight)).alias(f))
    return hosts.select(host, "n", *shrunk)


def judge(docs: DataFrame, *, max_rate: float = 0.5, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The measures of each document, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of them in repeated
    three-word windows. Others are kept unless their host's shrunk failure rate
    exceeds ``max_rate`` for any rule. Documents without a host are judged alone.
    Repeated rows are judged alike and each counts for its host; other columns
    are left out; an empty table gives an empty one.
    """
    tests = rules()
    rows = measured(docs.withColumn("_host", F.col(host_col).cast("string")), [id_col, "_host"], text_col)
    rows = stored(rows, "document-measures")
    judged = rows.select("_host", *[test.alias(name) for name, test in tests.items()])
    rates = host_rates(judged, list(tests), "_host")
    bad = rates.where(F.greatest(*[F.col(t) for t in tests], F.lit(0.0)) > max_rate).select("_host", F.lit(True).alias("_bad"))
    base = tests["short"] | tests["repetitive"]
    return rows.join(bad, "_host", "left").select(
        id_col, *MEASURES, base.alias("base_failed"), (~base & F.col("_bad").isNull()).alias("kept")
    )
