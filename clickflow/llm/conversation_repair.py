"""Repairing the turns of conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant turns
by turns, and is empty or ends with the assistant. Turns may be kept, given
another role, deleted or inserted, each at a price. With four states of what may
come next, one turn is a 4 x 4 table of prices from state to state, and tables
chain by min-plus products.

Faulty logs repeat themselves: the same role and fault many times in a row. Such a
run is one symbol and a length, and its table a product of cached binary powers.

The plan of a conversation is made from one letter a turn, gathered in segments
first; texts never meet in one task. Its edits then go back to the stored turns.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.storing import stored
from clickflow.llm.texts import batch_fewer_rows, slices

#: Turns of a conversation whose letters are gathered at a time.
SEGMENT = 1 << 16

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# What may come next: at the start, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn of each role, where one may stand; None where it may not.
AFTER = {
    "s": (SYSTEM, None, None, None),
    "u": (USER, USER, None, USER),
    "a": (None, None, ASSISTANT, None),
    "o": (None, None, None, None),
}
#: Prices of ending in each state, with the turns that must still be inserted.
ENDING = (0, 2 * INSERT, INSERT, 0)
NEVER = 10**15

# Codes of edits: keep, delete, make it a user's or an assistant's turn, insert one of either before it.
# The audit shows them as one letter each, and of equally cheap edits the first in its alphabet is taken.
SHOWN = str.maketrans("DuaKUA", "DIIKRR")

# A turn's symbol: the first letter of its role, or "o" for others; upper case if its text is cut short;
# "x" for a blank or repeated turn, which has to go.
GONE = "x"

#: Roles that may stand side by side.
FOLLOWS = {("s", "u"), ("u", "a"), ("a", "u")}

WORD = r"[^\x20\x09-\x0D]"


def edits_of(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Ways to deal with one turn in a state: code, price and next state."""
    yield "D", DELETE, state
    if symbol == GONE:
        return
    extra = TRUNCATED if symbol.isupper() else 0
    if (after := AFTER[symbol.lower()][state]) is not None:
        yield "K", extra, after
    for code, role in (("U", "u"), ("A", "a")):
        if (after := AFTER[role][state]) is not None:
            yield code, extra + RELABEL, after


def insert_of(state: int) -> tuple[str, int]:
    """The turn that can be inserted in a state, and the state after it."""
    role = "a" if state == USER else "u"
    return role, AFTER[role][state]


Table = tuple[tuple[int, ...], ...]
SAME: Table = tuple(tuple(0 if a == b else NEVER for b in range(4)) for a in range(4))


def chained(one: Table, two: Table) -> Table:
    """Min-plus product: the least price from state to state through both."""
    return tuple(tuple(min(min(map(int.__add__, row, column)), NEVER) for column in zip(*two)) for row in one)


def before(table: Table, after: tuple[int, ...]) -> tuple[int, ...]:
    """Prices of going on from each state, given those behind the table."""
    return tuple(min(min(map(int.__add__, row, after)), NEVER) for row in table)


@lru_cache(maxsize=None)  # nine symbols, and powers up to the length of a segment
def power(symbol: str, exponent: int) -> Table:
    """The table of ``2 ** exponent`` equal turns."""
    if exponent:
        half = power(symbol, exponent - 1)
        return chained(half, half)
    rows = []
    for start in range(4):
        row, state, paid = [NEVER] * 4, start, 0
        for _ in range(4):  # up to three inserts lead to every state that inserts can reach
            for _, price, after in edits_of(symbol, state):
                row[after] = min(row[after], paid + price)
            state, paid = insert_of(state)[1], paid + INSERT
        rows.append(tuple(row))
    return tuple(rows)


def runs(symbols: str) -> list[tuple[str, int]]:
    """Equal neighbours as powers of two: symbol and exponent, in order."""
    found = []
    for symbol, own in itertools.groupby(symbols):
        length = sum(1 for _ in own)
        found += [(symbol, k) for k in range(length.bit_length()) if length >> k & 1]
    return found


@lru_cache(maxsize=20_000)
def unrolled(symbol: str, exponent: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """Edits of ``2 ** exponent`` equal turns and the state behind them, given the prices from there.

    Of the cheapest edits those whose audit comes first. A block is split in
    halves, and equal halves are worked out once.
    """
    if exponent:
        half = power(symbol, exponent - 1)
        first, middle = unrolled(symbol, exponent - 1, state, level(before(half, after)))
        second, last = unrolled(symbol, exponent - 1, middle, after)
        return first + second, last
    left = before(power(symbol, 0), after)
    codes = ""
    while True:
        ways = [(code.translate(SHOWN), code, then) for code, price, then in edits_of(symbol, state) if price + after[then] == left[state]]
        role, then = insert_of(state)
        if INSERT + left[then] == left[state]:
            ways.append(("I", role, then))
        _, code, state = min(ways)
        codes += code
        if code not in "ua":
            return codes, state


def level(prices: tuple[int, ...]) -> tuple[int, ...]:
    """Prices above the least one, so that equal choices look alike."""
    least = min(prices)
    return tuple(p if p >= NEVER else p - least for p in prices)


def edits(symbols: str, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """Codes of the cheapest edits of turns that start in ``state``, given the prices behind them, and the last state."""
    parts = runs(symbols)
    prices = [level(after)]
    for symbol, exponent in reversed(parts):
        prices.append(level(before(power(symbol, exponent), prices[-1])))
    found = []
    for (symbol, exponent), behind in zip(parts, prices[-2::-1]):
        codes, state = unrolled(symbol, exponent, state, behind)
        found.append(codes)
    return "".join(found), state


def plan(segments: list[str]) -> tuple[int, list[str]]:
    """The least cost of repairing a conversation, and the edits of each segment of its symbols."""
    prices = [ENDING]
    for symbols in reversed(segments):
        after = prices[-1]
        for symbol, exponent in reversed(runs(symbols)):
            after = before(power(symbol, exponent), after)
        prices.append(after)
    found, state = [], START
    for symbols, after in zip(segments, prices[-2::-1]):
        codes, state = edits(symbols, state, after)
        found.append(codes)
    found[-1] += {SYSTEM: "ua", USER: "a"}.get(state, "")
    return prices[-1][START], found


def _marked(turns: DataFrame) -> DataFrame:
    """Place, conversation, turn, role's first letter, first fault and symbol of every turn."""
    text = F.md5(F.col("text").cast("binary"))
    first = turns.groupBy("conv_id", "role", text.alias("digest")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    ends_well = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    fault = F.when(~F.col("text").rlike(WORD), "blank").when(F.col("is_first").isNull(), "duplicate").when(~ends_well, "truncated")
    initial = F.substring("role", 1, 1)
    marked = turns.join(first, "place", "left").select(
        "place", "conv_id", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"), fault.alias("fault")
    )
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper("initial"))
    return marked.withColumn("symbol", F.coalesce(symbol, "initial"))


def _segments(marked: DataFrame) -> DataFrame:
    """Turns of a conversation in pieces of bounded length: their places, and their symbols and roles as text."""
    faults = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    turns = F.array_sort(F.collect_list(F.struct("place", "symbol", "initial"))).alias("turns")
    gathered = marked.groupBy("conv_id", F.floor(F.col("place") / SEGMENT).alias("segment")).agg(turns, *faults)
    return gathered.select(
        "conv_id", "segment", F.col("turns.place").alias("places"), F.col("turns.place")[0].alias("head"),
        F.array_join("turns.symbol", "").alias("symbols"), F.array_join("turns.initial", "").alias("initials"), "blank", "duplicate", "truncated",
    )


def _plans(segments: DataFrame) -> DataFrame:
    """Cost, edits and bad neighbours of every conversation."""
    own = segments.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("head", "symbols", "initials"))).alias("own"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")]
    )
    kept = ["conv_id", "blank", "duplicate", "truncated"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs, audits, illegal, edited = [], [], [], []
            for parts in batch["own"].to_pylist():
                cost, codes = plan([p["symbols"] for p in parts])
                roles = "".join(p["initials"] for p in parts)
                costs.append(cost)
                audits.append("".join(codes).translate(SHOWN))
                illegal.append(sum(pair not in FOLLOWS for pair in zip(roles, roles[1:])))
                edited.append([{"head": p["head"], "codes": c} for p, c in zip(parts, codes)])
            kind = pa.list_(pa.struct([("head", pa.int64()), ("codes", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(edited, kind)],
                names=[*kept, "illegal", "cost", "audit", "edits"],
            )

    kind = own.schema["conv_id"].dataType.simpleString()
    return own.select(*kept, "own").mapInArrow(
        run, f"conv_id {kind}, blank long, duplicate long, truncated long, illegal long, cost long, audit string, edits array<struct<head: long, codes: string>>"
    )


class Repair(NamedTuple):
    """``report`` has a row for each conversation, ``turns`` the repaired turns, in order by ``place`` and ``part``."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Find faulty turns in conversations (``conv_id``, ``turn``, ``role``, ``text``) and repair each at the least cost.

    Turns are taken in order of ``turn`` (NULL first), then role and text. One is
    blank without a visible character, a duplicate if role and text occurred before
    in its conversation, and truncated if it doesn't end in ``.``, ``!`` or ``?``; the
    first fault counts. Blank and duplicate turns are deleted. A truncated turn may
    stay at a price. Inserted turns have an empty text.

    The report counts faults, pairs of neighbours whose roles don't follow each
    other (``illegal``) and missing turn numbers (``gaps``), and gives the ``cost`` and
    the edits (``audit``): D delete, I insert, K keep, R give another role.
    NULL roles and texts count as one space. Rows without a ``conv_id`` form one
    conversation. An empty table gives empty ones; other columns are left out.
    """
    batch_fewer_rows(turns)
    order = ["conv_id", "turn", "role", "text"]
    given = turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # Long conversations lie in several partitions, and places follow the order across them.
    sorted_turns = given.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(sorted_turns.withColumn("place", F.monotonically_increasing_id()), "placed-turns")
    segments = stored(_segments(_marked(placed)), "turn-segments")
    plans = stored(_plans(segments), "repair-plans")

    numbers = placed.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy(F.col("conv_id").alias("own_id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    )
    report = plans.join(numbers, F.col("conv_id").eqNullSafe(F.col("own_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )

    codes = plans.select(F.explode("edits").alias("edit")).select("edit.*").join(segments.select("head", "places"), "head")
    each = F.regexp_extract_all("codes", F.lit(r"([ua]*[DKUA](?:[ua]*\z)?)"))
    codes = codes.select(F.explode(F.arrays_zip("places", each.alias("codes"))).alias("turn")).select(F.col("turn.places").alias("place"), "turn.codes")
    edited = placed.join(codes, "place").select("*", F.posexplode(F.split("codes", "")).alias("part", "code")).where("code NOT IN ('D', '')")
    role = F.when(F.col("code") == "K", F.col("role")).when(F.lower("code") == "u", "user").otherwise("assistant")
    text = F.when(F.col("code").isin("u", "a"), "").otherwise(F.col("text"))
    return Repair(report, edited.select("conv_id", "place", "part", role.alias("role"), text.alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 (lower-case hex) of each conversation's turns as ``role:text``, joined by line breaks.

    A digest of a whole conversation can only be made turn by turn, so one task
    reads it, but holds no more than a batch of it.
    """
    lines = turns.select("conv_id", "place", "part", F.concat_ws(":", "role", "text").cast("binary").alias("line"))
    dealt = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", "line")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, digests, current = [], [], None
        for batch in slices(batches, "line"):
            for name, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if not names or names[-1] != name:
                    if current:
                        digests.append(current.hexdigest())
                    if len(digests) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(names, batch["conv_id"].type), pa.array(digests)], names=["conv_id", "digest"])
                        names, digests = [], []
                    names.append(name)
                    current = sha256(line)
                else:
                    current.update(b"\n" + line)
            kind = batch["conv_id"].type
        if names:
            yield pa.RecordBatch.from_arrays([pa.array(names, kind), pa.array([*digests, current.hexdigest()])], names=["conv_id", "digest"])

    return dealt.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, digest string")
