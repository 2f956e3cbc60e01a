"""Near-duplicate groups against all pairs; the texts are made up for the tests."""

import os
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import near_duplicates as near
from quarry.sources.tables import read_table

WORDS = [f"w{i}" for i in range(3_000)]


def sets_of(texts):
    out = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out.append({tuple(words[i: i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    return out


def all_pairs(texts):
    sets, root = sets_of(texts), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if root[i] != root[j] and min(len(sets[i]), len(sets[j])) * 100 >= 80 * max(len(sets[i]), len(sets[j]), 1):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return {i: (len(s), r, i == r) for i, (s, r) in enumerate(zip(sets, root))}


def found(spark, texts):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id bigint, text string, kept string")
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_duplicates(docs).collect()}


def edited(words, at):
    return " ".join(words[:at] + ["new"] + words[at + 1:])


@pytest.mark.parametrize("block", [4, 512])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    texts = [None, "", " \n", "a b", "A  b", "b a", "a b c d", "a b c d e", " ".join(WORDS * 20), " ".join(WORDS * 20 + ["end"])]
    for n in (7, 8, 24, 60, 400):
        texts += [edited(WORDS[:n], k) for k in range(0, n, max(n // 12, 1))] + [" ".join(WORDS[:n])] * 3
    # One template with differing ends: alike, but mostly below the threshold.
    texts += [" ".join(WORDS[1_000:1_060] + WORDS[2_000 + 11 * i: 2_000 + 11 * i + 11 + i % 7]) for i in range(40)]
    assert found(spark, texts) == all_pairs(texts)


def test_documents_of_odd_table(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "odd"), "documents")
    rows = docs.select("doc_id", "text").orderBy("doc_id").collect()
    place = {r.doc_id: i for i, r in enumerate(rows)}
    if len(place) == len(rows):
        expected = all_pairs([r.text for r in rows])
        got = {place[r.doc_id]: (r.n_shingles, place[r.component_id], r.kept) for r in near.near_duplicates(docs).collect()}
        assert got == expected


def test_rows_without_id_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (5, "a b c d"), (5, "x y"), (9, "x y"),
                                  (5, " ".join(WORDS[:50])), (12, " ".join(WORDS[:51]))], "doc_id bigint, text string")
    got = sorted((tuple(r) for r in near.near_duplicates(docs).collect()), key=str)
    assert got == [(12, 48, 3, False), (3, 1, 3, True), (5, 1, 3, False), (5, 1, 3, False), (5, 47, 3, False), (9, 1, 3, False), (None, 1, None, True)]
    assert near.near_duplicates(docs.where(F.lit(False))).count() == 0


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    for size, shared in ((5, 4), (40, 30), (3_000, 2_700)):
        errors = []
        for _ in range(20):
            both = rng.integers(0, 2**63, 2 * size - shared, dtype=np.uint64)
            x, y = near.similarity_sketches([both[:size], both[size - shared:]])
            errors.append((x == y).mean() - shared / len(both))
        assert abs(np.mean(errors)) < 0.04 and np.max(np.abs(errors)) < 0.15
