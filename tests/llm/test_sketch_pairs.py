"""Comparing all groups of a batch at once finds the same pairs as comparing every two rows."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import ngram_join


@pytest.mark.parametrize("batch_rows", [1, 7, 1000])
def test_pairs_equal_all_pairs(batch_rows):
    random = np.random.default_rng(5)
    rows = []
    for bucket, (i, j, size) in enumerate([(0, 0, 1), (0, 0, 12), (0, 1, 9), (1, 1, 2), (0, 2, 30)]):
        for node in random.permutation(1000)[:size].tolist():
            # Few shingles from a small range, so that some sets are close and some are not.
            shingles = np.unique(random.integers(0, 14, 12)).astype(np.uint64)
            sketch = np.column_stack([ngram_join.sketches(shingles, np.array([len(shingles)])), [len(shingles)]])
            rows.append({"bucket": bucket, "i": i, "j": j, "block": int(random.choice([i, j])), "node": node,
                         "component": node % 5, "sketch": sketch.tobytes()})
    expected = set()
    for x, y in itertools.combinations(rows, 2):
        if x["bucket"] == y["bucket"] and x["component"] != y["component"] and (x["i"] == x["j"] or x["block"] != y["block"]):
            a, b = (np.frombuffer(r["sketch"], np.uint64)[None] for r in (x, y))
            if ngram_join._may_be_similar(a, b)[0]:
                expected.add((min(x["node"], y["node"]), max(x["node"], y["node"])))
    batches = pa.Table.from_pylist(rows).combine_chunks().to_batches(max_chunksize=batch_rows)
    found = [tuple(p.values()) for batch in ngram_join._possible_pairs(iter(batches)) for p in batch.to_pylist()]
    assert expected and set(found) == expected
