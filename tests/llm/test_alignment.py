"""Aligned tokens against plain loops over the tokenizer libraries' own output."""

import os
import random
from bisect import bisect_left
from collections import Counter
from hashlib import sha256

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from clickflow.llm.alignment import align_tokenizers, shared_cuts
from clickflow.llm.bpe import byte_letters

DOCS = "doc_id long, text string, id string, pairs long"


def made_up_texts() -> list:
    draw = random.Random(3)
    parts = ["the ", "Straße ", "naïve", "\n", "  ", "😀", "x" * 9, "12345 ", "<|endoftext|>", "</s>", "<0x41>", "don't ", "日本語", "\t", ".", "ation "]
    texts = ["".join(draw.choice(parts) for _ in range(draw.choice([1, 3, 30, 200]))) for _ in range(60)]
    return [*texts, texts[0], None, "", " ", "▁", "a▁b", "ﬁ", "é", "​", "a\0b", "😀" * 3000]


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends))


def expected(texts: list) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters, rows, holders = byte_letters(), [], Counter()
    for text in texts:
        ids = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        a = [bytes(letters[c] for c in first.id_to_token(i)) for i in ids[0]]
        b = [bytes.fromhex(p[3:5]) if len(p) == 6 and p[:3] == "<0x" else p.replace("▁", " ").encode() for p in map(second.id_to_piece, ids[1])]
        if not text or not b"".join(a) == b"".join(b) == b" " + text.encode():
            rows.append(([], [], [], []))
            continue
        links, k = [], 0
        own = spans(a), spans(b)
        for i, (low, high) in zip(ids[0], own[0]):
            while own[1][k][1] <= low:
                k += 1
            j = k
            while j < len(b) and own[1][j][0] < high:
                links.append((i, ids[1][j]))
                j += 1
        holders.update(set(links))
        ends = sorted({e for _, e in own[0]} & {e for _, e in own[1]})
        groups = [([], []) for _ in ends]
        for side in (0, 1):
            for i, (_, end) in zip(ids[side], own[side]):
                groups[bisect_left(ends, end)][side].append(str(i))
        groups = ["|".join(map(",".join, group)) for group in groups]
        rows.append((ids[0], ids[1], groups, links))
    most: dict = {}
    for (i, _), n in holders.items():
        most[i] = max(most.get(i, 0), n)
    return [
        (len(a), len(b), len(g), len(l), sum(holders[p] == most[p[0]] for p in l), sum(holders[p] for p in l), ";".join(g)) for a, b, g, l in rows
    ]


def test_alignment_matches_plain_loops(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], DOCS).repartition(5)
    want = expected(texts)
    assert sum(w[0] == 0 for w in want) >= 4 and sum(w[2] > 3 for w in want) > 40
    found = {r["doc_id"]: tuple(r)[1:] for r in align_tokenizers(docs).collect()}
    for k, row in enumerate(want):
        assert found[k][:6] == row[:6], texts[k]
        assert found[k][6] == row[6]
    digests = {r["doc_id"]: r["groups"] for r in align_tokenizers(docs, digest=True).collect()}
    assert digests == {k: sha256(row[6].encode()).hexdigest() if row[6] else "" for k, row in enumerate(want)}


def test_shared_cuts_are_all_common_ends():
    draw = np.random.default_rng(4)
    for size in (1, 2, 50, 5000):
        for share in (0.0, 0.02, 0.6):
            a, b = (np.unique(np.r_[draw.integers(0, 20 * size, size), 20 * size]) for _ in range(2))
            b = np.unique(np.r_[b, a[draw.random(len(a)) < share]])
            assert a[shared_cuts(a, b)].tolist() == np.intersect1d(a, b).tolist()


def test_no_documents(spark):
    assert align_tokenizers(spark.createDataFrame([], DOCS)).count() == 0
    blank = spark.createDataFrame([(1, None, "", 1), (1, "", "", 1)], DOCS)
    assert [tuple(r) for r in align_tokenizers(blank).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")] * 2
