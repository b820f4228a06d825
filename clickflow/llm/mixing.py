"""Mixing sources to target weights.

Each source's share of all tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they are) and the results are scaled to sum to 1. The
exponent is found by bisection: the flattest mixture in which no source is
repeated too often, or the one whose entropy meets a target.

The weights are then realised in full passes. Every source gets a token budget
in proportion to its weight, large enough that the least repeated source is used
up once, so no document is lost. Each pass over a source is a new random order
of all its documents; the last one ends where the budget does.
"""

from __future__ import annotations

import base64
import math
import os
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.bpe import SPLIT
from clickflow.llm.storing import stored
from clickflow.llm.texts import batch_fewer_rows


def tempered(tokens: dict[str, int], exponent: float) -> dict[str, float]:
    """Weights of sources with these token counts; the largest count is scaled to 1 first, so nothing overflows."""
    most = max(tokens.values())
    raised = {s: (n / most) ** exponent for s, n in tokens.items()}
    total = sum(raised.values())
    return {s: r / total for s, r in raised.items()}


def entropy(weights: dict[str, float]) -> float:
    """In nats."""
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def passes(tokens: dict[str, int], weights: dict[str, float]) -> dict[str, float]:
    """How often each source is gone through if the least repeated one is used up once."""
    rates = {s: weights[s] / tokens[s] for s in tokens}
    least = min(rates.values())
    return {s: r / least for s, r in rates.items()}


def fitting_exponent(tokens: dict[str, int], *, max_passes: float = 2.0, target_entropy: float | None = None) -> float:
    """The smallest exponent that repeats no source over ``max_passes`` times, or the one that gives ``target_entropy``.

    Both fall as the exponent grows from 0 to 1. A target out of reach gives the closer end.
    """
    def too_flat(exponent: float) -> bool:
        weights = tempered(tokens, exponent)
        if target_entropy is not None:
            return entropy(weights) > target_entropy
        return max(passes(tokens, weights).values()) > max_passes

    low, high = 0.0, 1.0
    if not too_flat(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, built once per worker."""
    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT.pattern, mergeable_ranks=known, special_tokens={})


def token_count(text: Column, ranks: str | None = None) -> Column:
    """Number of tokens of a text (NULL: none) by a byte-level BPE rank file, by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``."""
    with open(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        content = SparkSession.getActiveSession().sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = _encoding(content.value).encode_ordinary
        return pa.array([len(encode(t.as_py() or "")) for t in texts], pa.int64())

    return count(text)


def _last_draws(drawn: DataFrame, rest: dict[str, int]) -> dict[str, int]:
    """For each source that begins a pass it doesn't finish, the last draw that its budget reaches.

    Sums by block find the block in which the budget ends; only that one is put in order.
    """
    left = F.create_map(*[F.lit(x) for s, n in rest.items() for x in (s, n)])[F.col("source")]
    drawn = drawn.select("source", "tokens", "draw", F.shiftright("draw", 53).alias("block"), left.alias("left")).where("left > 0")
    upto = Window.partitionBy("source").orderBy("block")
    blocks = drawn.groupBy("source", "block").agg(F.sum("tokens").alias("own"))
    blocks = blocks.withColumn("before", F.sum("own").over(upto) - F.col("own"))
    upto = Window.partitionBy("source", "block").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        drawn.join(blocks, ["source", "block"]).where("before < left AND left <= before + own")
        .withColumn("before", F.col("before") + F.coalesce(F.sum("tokens").over(upto), F.lit(0)))
        .where("before < left").groupBy("source").agg(F.max("draw"))
    )
    return {r[0]: r[1] for r in ends.collect()}


def mix_sources(
    docs: DataFrame,
    *,
    max_passes: float = 2.0,
    target_entropy: float | None = None,
    tokens: Column | None = None,
    seed: int = 11,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """All documents, repeated so that their sources meet the weights.

    Adds ``mix_pass``, from 0, and ``mix_order``, from 0 to 1, by which the rows
    sort into the mixed sequence; documents that have such a column are refused.
    All other columns and every row stay. ``tokens`` says how many tokens a document
    has, by default :func:`token_count` of its text; every document counts one at
    least. Rows without a source form a source of their own, repeated rows count
    each, and an empty table gives an empty one. With ``target_entropy``,
    ``max_passes`` is not looked at. The driver holds one number for each source,
    not for each document.
    """
    if clash := {"mix_pass", "mix_order"}.intersection(docs.columns):
        raise ValueError(f"the documents already have a column {', '.join(sorted(clash))}")
    batch_fewer_rows(docs)
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source")
    digest = F.xxhash64(id_col, text_col).alias("digest")
    size = tokens if tokens is not None else token_count(F.col(text_col).cast("string"))
    sizes = docs.select(source, digest, F.greatest(F.coalesce(size, F.lit(1)).cast("long"), F.lit(1)).alias("tokens"))
    sizes = stored(sizes, "document-sizes")
    counts = {r[0]: r[1] for r in sizes.groupBy("source").agg(F.sum("tokens")).collect()}
    if not counts:
        return docs.withColumns({"mix_pass": F.lit(0), "mix_order": F.lit(0.0)})
    weights = tempered(counts, fitting_exponent(counts, max_passes=max_passes, target_entropy=target_entropy))
    repeats = {s: max(1.0, r) for s, r in passes(counts, weights).items()}
    full = {s: int(r + 1e-9) for s, r in repeats.items()}

    def drawn(number: Column) -> Column:
        """A document's place in one pass over its source."""
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), number, F.col("digest")), 1)

    whole = F.create_map(*[F.lit(x) for s, n in full.items() for x in (s, n)])[F.col("source")]
    last = _last_draws(sizes.withColumn("draw", drawn(whole)), {s: int(counts[s] * max(0.0, repeats[s] - full[s])) for s in counts})
    reached = F.create_map(*[F.lit(x) for s in counts for x in (s, last.get(s, -1))])[F.col("source")]
    count = whole + (drawn(whole) <= reached).cast("int")
    rate = F.create_map(*[F.lit(x) for s, r in repeats.items() for x in (s, r)])[F.col("source")]
    mixed = docs.select(F.struct("*").alias("doc"), source, digest).withColumn("mix_pass", F.explode(F.sequence(F.lit(0), count - 1)))
    place = (F.col("mix_pass") + drawn(F.col("mix_pass")) / float(2**63)) / rate
    # The document in which a budget ends may begin just beyond it.
    return mixed.select("doc.*", "mix_pass", F.least(place, F.lit(1.0)).alias("mix_order"))
