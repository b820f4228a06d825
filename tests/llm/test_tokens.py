"""Encoding, decoding and section counts against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickflow.llm.bpe import BytePairCodec, decode_documents, encode_documents, read_spec
from clickflow.llm.token_counts import section_tokens

SCHEMA = "doc_id long, text string, ids string, n_tokens long"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(read_spec())


def made_up_texts() -> list[str]:
    """Random letters and odd characters, invented for this test."""
    draw = random.Random(4)
    parts = ["a", "b", "the", " ", "  ", "\n", "'s", "é", "中", "🙂", "́", "7", "²", ".", "_", "<|endoftext|>", "\x00", " "]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 60))) for _ in range(2000)]
    return [*texts, "", "a" * 5000, "ab" * 3000, " " * 999, "<|endoftext|>", "word " * 20000]


def test_same_ids_and_text_as_the_library(codec, library):
    texts = made_up_texts()
    for text, ids in zip(texts, codec.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert codec.decode(ids) == library.decode(want, skip_special_tokens=False) == text


def test_every_token_boundary_is_judged_as_merging_does(codec):
    draw = np.random.default_rng(1)
    a, b = draw.integers(0, 50256, (2, 3000))
    for x, y, apart in zip(a.tolist(), b.tolist(), codec.compatible(a, b).tolist()):
        whole = codec.merged(codec.pieces[x] + codec.pieces[y])
        if codec.merged(codec.pieces[x]) == [x] and codec.merged(codec.pieces[y]) == [y]:
            assert apart == (whole == [x, y])


def test_cut_off_bytes_decode_to_the_replacement_mark(codec, library):
    ids = codec.encode(["🙂"])[0][:4]
    assert codec.decode(ids) == library.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


def test_documents_round_trip(spark):
    rows = [(1, "Hello  world", "x", 5), (1, "Hello  world", "x", 5), (None, "é", None, None), (3, None, None, 0), (4, "", None, 0)]
    coded = encode_documents(spark.createDataFrame(rows, SCHEMA))
    assert coded.columns == ["doc_id", "ids"]
    back = sorted((r["doc_id"] or 0, r["text"]) for r in decode_documents(coded).collect())
    assert back == [(0, "é"), (1, "Hello  world"), (1, "Hello  world"), (3, ""), (4, "")]
    assert encode_documents(spark.createDataFrame([], SCHEMA), decode=True).count() == 0


def test_section_tokens_sum_to_the_whole_text(spark, codec):
    texts = ["one two\n\n\n three\nfour", "é中\n🙂 x", "\n", None, "", "no line end"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = section_tokens(docs).toPandas()
    for i, text in enumerate(texts):
        own = found[found.doc_id == i].sort_values("section")
        assert own.n_tokens.sum() == len(codec.encode([text or ""])[0]) // 4
        assert "".join((text or "")[a:b] for a, b in zip(own.start, own.end)) == (text or "")
    assert section_tokens(docs.limit(0)).count() == 0


def test_token_across_a_border_counts_where_it_begins(spark):
    rows = [(1, " hello world", [(0, 3), (3, 12), (5, 5), (0, 99)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, parts array<struct<start: long, end: long>>")
    found = section_tokens(docs, sections_col="parts").orderBy("section").collect()
    assert [(r["n_tokens"], r["runs_on"]) for r in found] == [(1, True), (1, False), (0, False), (2, False)]
