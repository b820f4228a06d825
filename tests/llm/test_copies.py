"""Near copies, repeated passages, components and neighbours against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from clickflow.llm import near_copies, neighbours, substrings
from clickflow.llm.components import connected_components
from clickflow.llm.neighbours import nearest

DOCS = "doc_id long, text string, id long, digest string, codes string"


def made_up_documents(count: int = 150) -> list[tuple]:
    """Documents of random words, invented for this test: copies, edited copies, shared passages and odd rows."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 4)))
    passage, texts = [word() for _ in range(40)], []
    for k in range(count):
        if k % 5 and k > 5:
            words = texts[draw.randrange(len(texts) // 2)].split()
            for _ in range(draw.choice([0, 1, 3, 12])):
                if words:
                    words[draw.randrange(len(words))] = word()
        else:
            words = [word() for _ in range(draw.choice([1, 2, 3, 12, 13, 14, 80, 300]))]
        if k % 7 == 0:
            words[len(words) // 2 :] = passage[draw.randrange(20) :]
        texts.append(draw.choice([" ", "\n", "\t "]).join(words))
    texts += [None, "", " \n ", "A B", "a b", "a b"]
    return [(3 * k, t, 7, "x", None) for k, t in enumerate(texts)]


def shingles(text: str | None, length: int) -> set:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[k : k + length]) for k in range(max(len(words) - length + 1, 1))} if words else set()


def smallest_linked(rows: list[tuple], length: int, percent: int) -> dict[int, int]:
    sets = {r[0]: shingles(r[1], length) for r in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_copies_match_brute_force(spark, monkeypatch):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, DOCS)
    for length, percent in ((3, 85), (5, 80)):
        want = smallest_linked(rows, length, percent)
        found = {r["doc_id"]: r for r in near_copies.near_copy_groups(docs, shingle_words=length, percent=percent).collect()}
        assert {i: r["component_id"] for i, r in found.items()} == want
        assert all(r["kept"] == (want[i] == i) for i, r in found.items())
    # Groups cut into blocks, and band keys too crowded to look through, give the same.
    monkeypatch.setattr(near_copies, "BLOCK", 3)
    monkeypatch.setattr(near_copies, "CROWD", 4)
    again = near_copies.near_copy_groups(docs, shingle_words=5, percent=80)
    assert {r["doc_id"]: r["component_id"] for r in again.collect()} == want


def test_a_chain_of_near_copies_longer_than_a_block_stays_one_group(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 4)
    # Neighbours share 85 % of their shingles, documents further apart less than 80 %.
    rows = [(k, " ".join(f"w{j}" for j in range(8 * k, 8 * k + 100)), 1, "", "") for k in range(30)]
    found = near_copies.near_copy_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == 30 and {r["component_id"] for r in found} == {0}


def test_near_copies_of_odd_rows(spark):
    rows = [(None, "a b c", 1, "", ""), (None, "a b c", 1, "", ""), (5, "a b c", 1, "", ""), (5, "a b c", 1, "", ""), (9, "a b c", 1, "", "")]
    found = near_copies.near_copy_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in found) == [(0, 5), (0, 5), (5, 5), (5, 5), (9, 5)]
    assert near_copies.near_copy_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_passages_match_brute_force(spark):
    rows = made_up_documents()
    words = {r[0]: (r[1] or "").encode().split() for r in rows}
    first: dict = {}
    for i, own in words.items():
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k : k + 13]), i)
    found = {r["doc_id"]: r for r in substrings.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(found) == len(rows)
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < i for j in range(13)}
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone).decode()
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept_text"]) == (len(own), len(gone), kept)
    assert substrings.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_rows_with_one_id_or_none_dont_remove_each_others_words(spark):
    text = " ".join(map(str, range(20)))
    rows = [(1, text, 1, "", ""), (1, text, 1, "", ""), (None, text, 1, "", ""), (2, text, 1, "", "")]
    found = substrings.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in found) == [(0, 0), (1, 0), (1, 0), (2, 20)]


def test_cover_reaches_every_difference():
    for period in range(1, 20):
        cover = substrings.difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    pairs = chain.unionByName(spark.createDataFrame([(100, 90), (90, 100), (70, 70)], "a long, b long"))
    found = {r["node"]: r["component"] for r in connected_components(pairs).collect()}
    assert found == {**{k: 1 for k in range(1, 61)}, 90: 90, 100: 90}


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(3)
    data = draw.normal(size=(400, 16)).round(2)
    data[50:200] = data[50]  # a vector that many rows share
    rows = [(k, v.tolist(), 1) for k, v in enumerate(data)]
    odd = [(1000, None, 1), (1100, [0.0] * 16, 1), (1200, [float("nan")] * 16, 1), (1300, [None] * 16, 1), (1400, [1.0], 1), (None, data[1].tolist(), 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    found = nearest(vectors, F.col("vec_id") % 20 == 0, tables=16, probes=16).toPandas().sort_values(["query_id", "rank"])
    hits = total = 0
    for query in range(0, 400, 20):
        apart = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        apart[query] = np.inf
        want = np.lexsort((np.arange(400), apart))[:10]
        own = found[found.query_id == query]
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own.score, apart[own.vec_id], atol=1e-12)
        hits, total = hits + len({*own.vec_id} & {*want.tolist()}), total + 10
    assert set(found.query_id) == set(range(0, 400, 20))
    assert hits / total >= 0.95
    assert nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_every_query_gets_its_neighbours_in_small_tables_and_beside_clusters(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 50)  # so that all vectors are several blocks
    draw = np.random.default_rng(5)
    cluster = draw.normal(size=64) + draw.normal(size=(300, 64)) / 1000
    for data in (draw.normal(size=(9, 64)), np.vstack([draw.normal(size=(60, 64)), cluster])):
        vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(data)], "vec_id long, embedding array<double>")
        found = nearest(vectors, F.col("vec_id") < 60, tables=2, probes=2).toPandas().sort_values(["query_id", "rank"])
        for query in range(min(len(data), 60)):
            own = found[found.query_id == query]
            assert own["rank"].tolist() == list(range(1, min(10, len(data) - 1) + 1))
            if len(data) == 9:
                apart = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
                assert own.vec_id.tolist() == np.argsort(apart)[1:].tolist()
