"""Exact and near duplicates and fingerprints, against brute force."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from chanlake.llm import exact_dedup, ngram_join, order_minhash
from chanlake.llm.ngram_join import differing_bits, near_duplicate_groups, parity_sketch, representatives, search
from chanlake.llm.order_minhash import fingerprint
from chanlake.llm.words import hash_words, white_space_gaps

SCHEMA = "doc_id long, text string, copies string"


def test_largest_id_of_equal_texts_stays(spark):
    rows = [(1, "Ab É", "x"), (3, "aB É", "y"), (2, "ab é", "z"), (4, None, None), (5, "", None), (None, "", None), (3, "aB É", "y")]
    got = exact_dedup.distinct_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.id, r.copies, r.document.copies) for r in got if r.id != 5) == [(2, 1, "z"), (3, 3, "y")]
    assert [(r.copies, r.document.text) for r in got if r.id == 5] == [(3, "")]
    assert exact_dedup.distinct_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_spill_files_give_the_same_rows(monkeypatch):
    monkeypatch.setattr(exact_dedup, "MEMORY_BYTES", 5000)
    texts = [f"text {i % 700}" for i in range(2000)]
    digest = [exact_dedup.hashlib.sha256(t.encode()).hexdigest() for t in texts]
    rows = pa.table({"text_sha256": digest, "id": list(range(2000)), "copies": [1] * 2000, "document": [{"text": t} for t in texts]})
    got = pa.Table.from_batches(exact_dedup.GraceTable(0).distinct(iter(rows.to_batches(max_chunksize=20))))
    assert sorted(got["id"].to_pylist()) == list(range(1300, 2000)) and sum(got["copies"].to_pylist()) == 2000


def brute_force(texts: dict, words: int, percent: int) -> dict:
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in texts}


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    base = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(60)] for _ in range(4)]
    texts = {0: None, 1: "", 2: " \t", 3: "Two words", 4: "two WORDS"}
    for i in range(5, 90):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(60)] = f"new{rng.randint(0, 5)}"
        texts[i] = " ".join(words)
    frame = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, node long")
    expected = brute_force(texts, 4, 85)
    got = near_duplicate_groups(spark, frame, 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    kept = representatives(spark, frame, 4, 85)
    assert {r.doc_id for r in kept.collect()} == {root for _, root in expected.values()} and kept.columns == frame.columns


def test_search_and_sketches_equal_set_operations():
    rng = np.random.default_rng(5)
    values = np.unique(rng.integers(-(2**63), 2**63, 700))
    query = values[:600]
    candidates = [np.sort(rng.choice(values, n, replace=False)) for n in (1, 30, 500, 550, 600, 650, 690, 700)]
    common = [len(np.intersect1d(query, c)) for c in candidates]
    for percent in (30, 70, 80, 90):
        linked = [i for i, c in enumerate(candidates) if 100 * common[i] >= percent * (len(c) + len(query) - common[i])]
        assert search(query, candidates, percent) == linked
    for n, c in zip(common, candidates, strict=True):
        assert differing_bits(parity_sketch(query), parity_sketch(c)) <= len(query) + len(c) - 2 * n
    assert differing_bits(parity_sketch(query), parity_sketch(query)) == 0


def test_long_sketches_leave_only_pairs_that_may_link(spark):
    rng = np.random.default_rng(6)
    passage = rng.integers(-(2**63), 2**63, 40)
    sets = []
    for n in (900, 1020, 1030, 2000, 4090, 4100, 9000, 300_000):
        one = np.append(rng.integers(-(2**63), 2**63, n), passage)
        near = np.append(one[: -n // 30], rng.integers(-(2**63), 2**63, n // 30))
        sets += [np.unique(x) for x in (one, near, np.append(rng.integers(-(2**63), 2**63, n), passage))]
    nodes, members = [], []
    for i, x in enumerate(sets):
        sketch = parity_sketch(x)
        carried = ngram_join.carried_sketch(sketch, len(x))
        assert len(carried) * 64 <= ngram_join.MOST_CARRIED_BITS
        nodes.append((i, ngram_join.fold(sketch, ngram_join.LEAST_SKETCH_BITS // 8).tolist(), carried.tolist()))
        members.append((7, i, len(x), 0, i))
    nodes = spark.createDataFrame(nodes, "node long, folded array<long>, carried array<long>")
    members = spark.createDataFrame(members, "shingle long, node long, size long, place long, root long")
    for percent in (60, 85):
        pairs = {(r.a, r.b) for r in ngram_join._open_pairs(members, nodes, percent).collect()}
        linked = {
            (a, b)
            for a in range(len(sets))
            for b in range(a + 1, len(sets))
            if 100 * (n := len(np.intersect1d(sets[a], sets[b]))) >= percent * (len(sets[a]) + len(sets[b]) - n)
        }
        assert linked <= pairs and len(linked) == 8
    assert pairs - linked <= {(21, 23), (22, 23), (21, 22)}  # only the sketches of the longest texts are full


def test_rows_with_null_or_repeated_ids_are_decided_by_their_texts(spark):
    # Made up for the test: three texts, each with a near copy, and texts without one.
    texts = {c: " ".join(f"{c}{i}" for i in range(60)) for c in "abcdefg"}
    near = {c: t + " end" for c, t in texts.items()}
    rows = [(1, texts["a"]), (None, near["a"]), (None, texts["b"]), (None, texts["c"]), (2, texts["d"]), (2, near["d"])]
    rows += [(3, texts["e"]), (4, near["e"]), (4, texts["f"]), (None, texts["g"]), (None, texts["g"])]
    kept = representatives(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text[0], r.doc_id or 0) for r in kept) == [("a", 1), ("b", 0), ("c", 0), ("d", 2), ("e", 3), ("f", 4), ("g", 0)]


def test_no_documents(spark):
    assert near_duplicate_groups(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fingerprints_follow_order_and_content():
    def equal(a: str, b: str) -> int:
        x, y = fingerprint(a), fingerprint(b)
        return sum(x[k : k + 8] == y[k : k + 8] != "0" * 8 for k in range(0, 512, 8))

    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklm", k=7)) for _ in range(200)]
    text, moved = " ".join(words), " ".join(words[100:] + words[:100])
    assert equal(text, text) == 64 > equal(text, text[:-300]) > equal(text, " ".join(sorted(words)))
    assert equal(text, moved) < 50
    assert fingerprint(None) == fingerprint("") and fingerprint("a") != fingerprint("b")


def test_long_texts_have_the_fingerprint_of_all_their_parts(monkeypatch):
    # Made up for the test: a text of which one lane has a single k-mer among the least hashes.
    text = "".join(random.Random(9094).choices("abcdefghijklm", k=2100))
    quick = fingerprint(text)
    monkeypatch.setattr(order_minhash, "LONG_TEXT", len(text))
    assert quick == fingerprint(text)


def test_hashing_words_takes_little_memory():
    text = "word " * 10 + "longer" * 20 + " "
    texts = [text * 20_000]
    hash_words(texts, white_space_gaps())  # powers are kept from call to call
    tracemalloc.start()
    hash_words(texts, white_space_gaps())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 * len(texts[0])
