"""SimHash groups against comparing all fingerprints."""

import random
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from clickflow.llm import simhash
from clickflow.llm.simhash import covering_masks, near_fingerprints, similar_documents

DOCS = "doc_id long, text string, id long, fingerprint string, component string"


def plain_fingerprint(text: str | None, length: int = 4) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[k : k + length]) for k in range(max(len(words) - length + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in prints}
    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def made_up_documents() -> list[tuple]:
    """Invented word lists, each with copies in which some words differ, and odd texts."""
    draw = random.Random(2)
    texts: list = []
    for _ in range(30):
        words = [draw.choice("abcdeé") * draw.randint(1, 9) for _ in range(draw.choice([1, 3, 4, 5, 400]))]
        for changed in (0, 0, 1, 2, 5, 40):
            own = list(words)
            for _ in range(changed):
                own[draw.randrange(len(own))] = draw.choice("XYZ")
            texts.append(draw.choice([" ", "\n", "\t "]).join(own))
    texts += [None, "", " \n", "A B", "a b"]
    return [(5 * k, t, 1, "x", None) for k, t in enumerate(texts)]


def test_groups_match_brute_force(spark, monkeypatch):
    rows = made_up_documents()
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    want = components(prints, 4)
    assert len(set(want.values())) < len(set(prints.values())) < len(rows)
    for block in (simhash.BLOCK, 2):  # crowded keys cut into blocks give the same
        monkeypatch.setattr(simhash, "BLOCK", block)
        found = similar_documents(spark.createDataFrame(rows, DOCS)).collect()
        assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in found} == prints
        assert {r["doc_id"]: r["component_id"] for r in found} == want


def test_all_close_fingerprints_are_linked(spark):
    draw = random.Random(9)
    values = []
    for _ in range(40):
        centre = draw.getrandbits(64)
        values += [centre] + [centre ^ sum(1 << b for b in draw.sample(range(64), draw.choice([3, 4, 5, 9]))) for _ in range(12)]
    rows = [(v - 2**64 if v >> 63 else v,) for v in values]
    links = near_fingerprints(spark.createDataFrame(rows, "fingerprint long"), 4).collect()
    linked = components({k: v for k, v in enumerate(values)}, 4)
    place = {v: k for k, (v,) in enumerate(rows)}
    joined = {k: k for k in linked}
    for r in links:
        low, high = sorted((joined[place[r["a"]]], joined[place[r["b"]]]))
        joined = {k: low if g == high else g for k, g in joined.items()}
    assert joined == linked


def test_masks_avoid_any_bits():
    for radius in (1, 2):
        masks = covering_masks(radius)
        for bits in combinations(range(64), radius):
            assert any(not mask & sum(1 << b for b in bits) for mask in masks)


def test_odd_rows(spark):
    rows = [(None, "a b", 1, "", ""), (7, "a b", 1, "", ""), (7, "a b", 1, "", ""), (3, "A  b", 1, "", ""), (None, "c", 1, "", "")]
    found = similar_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 3), (3, 3), (7, 3), (7, 3)]
    assert similar_documents(spark.createDataFrame([], DOCS)).count() == 0
    assert similar_documents(spark.range(3).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"))).select("component_id").distinct().count() == 1
