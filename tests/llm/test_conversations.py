"""Repaired conversations against every cheapest sequence of edits, found by search.

All conversations here are made up for the test.
"""

import random
import re
from hashlib import sha256
from itertools import pairwise

from clickflow.llm import conversation_repair
from clickflow.llm.conversation_repair import conversation_digests, plan, repair_conversations

TURNS = "conv_id long, turn long, role string, text string, place long, cost string"


def first_faults(turns: list[tuple]) -> list[str | None]:
    seen, faults = set(), []
    for _, role, text in turns:
        shown = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def cheapest(turns: list[tuple], faults: list[str | None]) -> tuple[int, str, tuple]:
    """Least cost, least letters and repaired turns, by the best edits so far for each last role, with at most three inserts at a place."""
    best = {"": (0, "", ())}
    names = {"u": "user", "a": "assistant"}
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}

    def offer(into: dict, last: str, way: tuple) -> None:
        into[last] = min(into.get(last, way), way)

    def with_inserts(states: dict) -> dict:
        found = dict(states)
        for last, (cost, letters, made) in states.items():
            for _ in range(3):
                last = follow[last]
                cost, letters, made = cost + 3, letters + "I", (*made, names[last] + ":")
                offer(found, last, (cost, letters, made))
        return found

    for (_, role, text), fault in zip(turns, faults):
        after: dict = {}
        for last, (cost, letters, made) in with_inserts(best).items():
            offer(after, last, (cost + 4, letters + "D", made))
            if fault not in ("blank", "duplicate"):
                extra, then = 3 if fault else 0, follow[last]
                if role[:1] == then or (role[:1] == "s" and not last):
                    offer(after, role[:1], (cost + extra, letters + "K", (*made, f"{role}:{text}")))
                offer(after, then, (cost + extra + 3, letters + "R", (*made, f"{names[then]}:{text}")))
        best = after
    return min(way for last, way in with_inserts(best).items() if last in ("", "a"))


def made_up_conversations(count: int = 120) -> list[tuple]:
    draw = random.Random(4)
    rows = []
    for conv in range(count):
        for turn in range(draw.choice([1, 2, 3, 5, 9, 14])):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = draw.choice(["Yes.", "No!", "cut of", "", " \t", None, f"Number {turn}. ", f"is {turn}"])
            for _ in range(draw.choice([1, 1, 1, 2])):
                rows.append((conv, draw.choice([turn, turn, turn, turn + 3, None]), role, text, 7, "x"))
    rows += [(None, 1, "user", "Hi.", 7, "x"), (None, 2, "assistant", "Hello.", 7, "x")]
    rows += [(900, k, "user", f"Are you there {k}?", 7, "x") for k in range(500)]
    return rows


def check(spark, rows: list[tuple]) -> None:
    report, turns = repair_conversations(spark.createDataFrame(rows, TURNS))
    found = {r["conv_id"]: r for r in report.collect()}
    digests = {r["conv_id"]: r["digest"] for r in conversation_digests(turns).collect()}
    conversations: dict = {}
    for conv, turn, role, text, *_ in rows:
        conversations.setdefault(conv, []).append((turn, role or " ", " " if text is None else text))
    assert found.keys() == conversations.keys()
    for conv, own in conversations.items():
        own.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        faults, numbers = first_faults(own), {t[0] for t in own} - {None}
        cost, audit, repaired = cheapest(own, faults)
        row = found[conv]
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert row["illegal"] == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(own))
        assert (row["cost"], row["audit"]) == (cost, audit)
        assert digests.get(conv, sha256(b"").hexdigest()) == sha256("\n".join(repaired).encode()).hexdigest()


def test_repairs_are_the_cheapest(spark, monkeypatch):
    rows = made_up_conversations()
    check(spark, rows)
    monkeypatch.setattr(conversation_repair, "SEGMENT", 4)  # so that conversations have several segments
    check(spark, rows)


def test_segments_dont_change_a_plan():
    draw = random.Random(6)
    for _ in range(200):
        symbols = "".join(draw.choice("suaoSUAOx") * draw.choice([1, 1, 2, 9, 70]) for _ in range(6))
        cut = draw.randrange(1, len(symbols))
        cost, (whole,) = plan([symbols])
        again, parts = plan([symbols[:cut], symbols[cut:]])
        assert cost == again and whole == "".join(parts)


def test_no_conversations(spark):
    report, turns = repair_conversations(spark.createDataFrame([], TURNS))
    assert report.count() == 0 and turns.count() == 0 and conversation_digests(turns).count() == 0
