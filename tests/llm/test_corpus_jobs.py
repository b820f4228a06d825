"""Jobs over the stored documents, odd ones included, against plain versions of what they return."""

import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
from tokenizers import Tokenizer

from clickflow.llm import corpus_jobs
from clickflow.sources.tables import read_table
from tests.llm.test_alignment import expected
from tests.llm.test_simhash import components, plain_fingerprint

# The patterns as they are stated, without the minimum lengths.
ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": (ASSIGNED, 2, 12), "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]+", 0, 16)}


def documents(spark, folder: str) -> list:
    return read_table(spark, folder, "documents").select("doc_id", "text").collect()


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def words_of(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().split()]


def test_token_digests(spark, odd_dir):
    tool = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tool.no_truncation()
    tool.no_padding()
    want = []
    for row in documents(spark, odd_dir):
        ids = tool.encode(row["text"] or "", add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        want.append((row["doc_id"], len(ids), sha256(packed).hexdigest(), digest(tool.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, corpus_jobs.token_digests(spark, odd_dir).collect())) == sorted(want)


def test_document_near_copies(spark, odd_dir):
    sets, holders = {}, defaultdict(list)
    for row in documents(spark, odd_dir):
        words = words_of("".join(c.lower() if "A" <= c <= "Z" else c for c in row["text"] or ""))
        sets[row["doc_id"]] = {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    group = {i: i for i in sets}

    def root(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for one in sorted(sets):
        shared = Counter(other for shingle in sets[one] for other in holders[shingle])
        for other, both in shared.items():
            if 100 * both >= 85 * (len(sets[one]) + len(sets[other]) - both):
                low, high = sorted((root(one), root(other)))
                group[high] = low
        for shingle in sets[one]:
            holders[shingle].append(one)
    want = [(i, len(sets[i]), root(i), root(i) == i) for i in sets]
    assert len({w[2] for w in want}) < len(want)
    assert sorted(map(tuple, corpus_jobs.document_near_copies(spark, odd_dir).collect())) == sorted(want)


def test_document_shards(spark, odd_dir):
    texts = {r["doc_id"]: r["text"] for r in documents(spark, odd_dir)}
    found = corpus_jobs.document_shards(spark, odd_dir).collect()
    slots = defaultdict(list)
    for r in found:
        raw = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["law"], r["grown_shard"]) == (len(raw) + 1, "rows", None)
        assert texts[r["doc_id"]] is None or r["text_crc32"] == zlib.crc32(raw)
        slots[r["shard"]].append(r["slot"])
    assert sorted(r["doc_id"] for r in found) == sorted(texts) and sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_document_secrets(spark, odd_dir):
    want = {}
    for row in documents(spark, odd_dir):
        spans = [
            (m.start(), k, f"{kind}:{m.start()}:{m.end()}")
            for k, (kind, (pattern, part, shortest)) in enumerate(PATTERNS.items())
            for m in re.finditer(pattern, row["text"] or "") if len(m[part]) >= shortest
        ]
        listed = [s[2] for s in sorted(spans)]
        counts = Counter(s.split(":")[0] for s in listed)
        want[row["doc_id"]] = (*[counts[kind] for kind in PATTERNS], digest(",".join(listed)), listed)
    rows = corpus_jobs.document_secrets(spark, odd_dir).collect()
    assert len(rows) == len(want) and any(w[4] for w in want.values())
    for r in rows:
        *counted, listed = want[r["doc_id"]]
        assert [r["n_assign"], r["n_access"], r["n_hex"], r["base_sha256"]] == counted
        assert [s for s in r["spans"].split(",") if s and not s.startswith("model")] == listed


def test_document_languages(spark, odd_dir):
    given = {r["doc_id"]: r for r in read_table(spark, odd_dir, "documents").select("doc_id", "text", "lang").collect()}
    rows = corpus_jobs.document_languages(spark, odd_dir).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(given)
    known = {r["lang"] for r in given.values() if r["lang"]}
    judged = right = 0
    for r in rows:
        text, lang = given[r["doc_id"]]["text"], given[r["doc_id"]]["lang"]
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) and 0 <= r["score"] <= 1
        lettered = any(c.isalpha() for c in text or "")
        assert r["lang_pred"] in known if lettered else r["lang_pred"] == "und"
        if r["held_out"] and lang and lettered:
            judged, right = judged + 1, right + (r["lang_pred"] == lang)
    assert right >= 0.95 * judged > 0


def test_document_repeats(spark, odd_dir):
    words = {r["doc_id"]: words_of(r["text"]) for r in documents(spark, odd_dir)}
    first: dict = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    want = []
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < i for j in range(13)}
        want.append((i, len(own), len(gone), digest(" ".join(w for k, w in enumerate(own) if k not in gone))))
    assert any(w[2] for w in want)
    assert sorted(map(tuple, corpus_jobs.document_repeats(spark, odd_dir).collect())) == sorted(want)


def test_nearest_vectors(spark, medium_dir):
    rows = read_table(spark, medium_dir, "embeddings").select("vec_id", "embedding").collect()
    fine = [r for r in rows if r["embedding"] and all(x is not None and np.isfinite(x) for x in r["embedding"]) and any(r["embedding"])]
    ids, vectors = np.array([r["vec_id"] for r in fine]), np.array([r["embedding"] for r in fine], np.float64)
    found = defaultdict(list)
    for r in sorted(corpus_jobs.nearest_vectors(spark, medium_dir).collect(), key=lambda r: r["rank"]):
        found[r["query_id"]].append((r["score"], r["vec_id"]))
    assert sorted(found) == sorted(ids[ids % 100 == 0])
    met = 0
    for query, near in found.items():
        apart = np.sqrt(((vectors - vectors[ids == query]) ** 2).sum(axis=1))
        true = dict(zip(ids.tolist(), apart.tolist()))
        best = sorted((d, i) for i, d in true.items() if i != query)[:10]
        assert len(near) == len(best) and near == sorted(near)
        assert np.allclose([d for d, _ in near], [true[i] for _, i in near], rtol=1e-12)
        met += len({i for _, i in near} & {i for _, i in best})
    assert met >= 0.9 * 10 * len(found)


def test_line_tokens(spark, odd_dir):
    """Lines together have all tokens of their document, each counted where its first byte lies."""
    tool = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = defaultdict(list)
    for r in corpus_jobs.line_tokens(spark, odd_dir).collect():
        found[r["doc_id"]].append((r["start"], r["end"], r["n_tokens"]))
    for row in documents(spark, odd_dir):
        text, lines = row["text"] or "", sorted(found[row["doc_id"]])
        begins = [a for a, _ in tool.encode(text, add_special_tokens=False).offsets]
        assert "".join(text[a:b] for a, b, _ in lines) == text and sum(n for *_, n in lines) == len(begins)
        if text.isascii():
            assert [n for *_, n in lines] == [sum(a <= x < b for x in begins) for a, b, _ in lines]


def test_mixed_documents(spark, odd_dir):
    sources = dict(read_table(spark, odd_dir, "documents").select("doc_id", "source").collect())
    found = corpus_jobs.mixed_documents(spark, odd_dir).collect()
    times = Counter(r["doc_id"] for r in found)
    assert times.keys() == sources.keys() and set(times.values()) <= {1, 2}
    assert all(r["source"] == sources[r["doc_id"]] for r in found)


def test_aligned_tokens(spark, odd_dir):
    rows = documents(spark, odd_dir)
    want = [(r["doc_id"], *w[:6], sha256(w[6].encode()).hexdigest() if w[6] else "") for r, w in zip(rows, expected([r["text"] for r in rows]))]
    found = corpus_jobs.aligned_tokens(spark, odd_dir)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def test_document_fingerprints(spark, odd_dir):
    rows = documents(spark, odd_dir)
    prints = {k: plain_fingerprint(r["text"]) for k, r in enumerate(rows)}
    ids = [r["doc_id"] for r in rows]
    least: dict = {}
    groups = components(prints, 4)
    for k, group in groups.items():
        if ids[k] is not None:
            least[group] = min(least.get(group, ids[k]), ids[k])
    want = [(ids[k], f"{prints[k]:016x}", least.get(groups[k])) for k in prints]
    found = corpus_jobs.document_fingerprints(spark, odd_dir).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)
