"""The corpus pipeline on a few documents, odd rows among them."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from clickflow.llm.storing import stored
from clickflow.session import new_work_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the of and to in is that it was for on are with they this have from one had words but what some we can".split()
GERMAN = "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch es an werden aus er hat".split()
SECRET = "kq83hfzT27bxPw0Z"  # made up for this test


def made_up_documents() -> list[tuple]:
    """Invented texts in two languages, with copies, a near copy, a secret and odd rows."""
    draw = random.Random(4)
    rows = []
    for k in range(60):
        words = [draw.choice(GERMAN if k % 3 == 0 else ENGLISH) for _ in range(120)]
        rows.append((k, " ".join(words), "de" if k % 3 == 0 else "en", "rare" if k % 10 == 0 else "web", 0))
    near = rows[7][1].rsplit(" ", 2)[0] + " at last"
    rows[9] = (9, rows[9][1] + f" password: {SECRET}", *rows[9][2:])
    rows += [(100, rows[5][1], "en", "web", 0), (101, near, "en", "web", 0), rows[8], (8, rows[11][1] + " " + rows[12][1], None, None, None)]
    rows += [(102, None, "en", "web", 0), (103, "", None, None, 0), (104, "12 34 %", "en", "web", 2), (None, rows[13][1] + " the end", None, None, None)]
    return rows


@pytest.fixture(scope="module")
def folder(spark):
    path = new_work_dir(spark, "test_corpus")
    spark.createDataFrame(made_up_documents(), COLUMNS).write.parquet(f"{path}/documents.parquet")
    return path


def test_stages_keep_clean_documents_and_their_columns(spark, folder):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, COLUMNS)
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")], name
        docs = spark.createDataFrame(docs.collect(), COLUMNS)
        left.append(sorted((r["doc_id"] if r["doc_id"] is not None else -1 for r in docs.collect())))
    known, unlike, clean, mixed = left
    assert known == sorted(-1 if r[0] is None else r[0] for r in rows if r[0] not in (102, 103, 104))
    # Document 8 has a second row with another text; both stay, the repeated row goes.
    assert unlike == sorted([-1, 8, *range(60)])
    assert clean == unlike and set(mixed) == set(clean) and len(mixed) > len(clean)
    texts = [r["text"] for r in docs.where("doc_id = 9").collect()]
    assert texts and all("[SECRET]" in t and SECRET not in t for t in texts)


def test_whole_run_gives_tokens_that_decode_to_the_text(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    texts = {r[1] for r in made_up_documents()}
    assert {r["doc_id"] for r in found} == {None, *range(60)}
    assert all(r["text"] in texts or "[SECRET]" in r["text"] or r["doc_id"] is None for r in found)
    assert all(4 * r["n_tokens"] == len(r["ids"]) > 0 for r in found)


def test_no_documents(spark):
    empty = new_work_dir(spark, "test_no_corpus")
    spark.createDataFrame([], COLUMNS).write.parquet(f"{empty}/documents.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_a_copy_takes_no_other_text_of_its_id_along(spark, folder):
    """The texts are made up for this test."""
    one, two, three = (" ".join(f"{c}{k}" for k in range(50)) for c in "abc")
    rows = [(1, one), (2, one), (2, two), (3, two), (None, one), (None, three), (None, three)]
    docs = spark.createDataFrame([(i, text, "en", "web", 0) for i, text in rows], COLUMNS)
    found = corpus_pipeline.without_near_copies(spark, docs, folder).collect()
    assert {(r["doc_id"], r["text"]) for r in found} == {(1, one), (2, two), (None, three)} and len(found) == 3


def test_mixed_documents_come_in_mixed_order(spark, folder):
    rows = [(k, f"text {k}", "en", "web" if k < 800 else "rare", 0) for k in range(1000)]
    found = corpus_pipeline.mixed_sources(spark, spark.createDataFrame(rows, COLUMNS), folder).collect()
    assert len(found) > 1000 and all(a["doc_id"] != b["doc_id"] for a, b in zip(found, found[1:]))
    for k in range(0, 1000, 250):
        assert 30 < sum(r["source"] == "rare" for r in found[k : k + 250]) < 120


def test_without_labels_no_text_is_lost_and_given_labels_stay(spark, folder):
    rows = made_up_documents()
    bare = spark.createDataFrame([(r[0], r[1], None, *r[3:]) for r in rows], COLUMNS)
    kept = corpus_pipeline.known_language(spark, bare, folder).collect()
    assert len(kept) == len(rows) - 3 and not any(r["lang"] for r in kept)
    odd = [(i, text, "xx" if i == 7 else lang, *rest) for i, text, lang, *rest in rows]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(odd, COLUMNS), folder).collect()
    assert [r["lang"] for r in kept if r["doc_id"] == 7] == ["xx"] and all(r["lang"] for r in kept)


def test_columns_with_the_stages_own_names_keep_their_values(spark, folder):
    names = ["lang_pred", "score", "doc", "rest", "row", "digest", "_source", "mix_pass", "mix_order", "tokens", "utf8", "id"]
    docs = spark.createDataFrame(made_up_documents(), COLUMNS).selectExpr("*", *[f"concat('{n} ', doc_id) AS {n}" for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        docs = stored(docs, "test-stage")
    rows = docs.where("doc_id IS NOT NULL").collect()
    assert len(rows) > 50 and all(r[n] == f"{n} {r['doc_id']}" for r in rows for n in names)
