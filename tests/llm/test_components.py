"""Connected components and sketches: right groups, without more work or memory than needed."""

import tracemalloc

import numpy as np
import pytest

from quarry.llm import ngram_join
from quarry.llm.components import components


@pytest.mark.parametrize("edges, expected, passes", [
    ([(1, 2), (3, 1), (7, 8), (8, 8)], {1: 1, 2: 1, 3: 1, 7: 7, 8: 7}, 0),
    ([(2, 3), (1, 3), (4, 5), (5, 6), (6, 7)], {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4, 7: 4}, None),
    ([], {}, 0),
])
def test_every_node_gets_its_smallest_reachable_one(spark, monkeypatch, edges, expected, passes):
    frame = spark.createDataFrame(edges, "a bigint, b bigint")
    written, checkpoint = [], type(frame).checkpoint
    monkeypatch.setattr(type(frame), "checkpoint", lambda self: written.append(1) or checkpoint(self))
    found = components(frame).collect()
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected
    assert passes is None or len(written) == passes + 1


def test_sketches_of_many_short_texts_stay_small():
    sizes = np.full(10_000, 3)
    shingles = np.arange(30_000, dtype=np.uint64)
    tracemalloc.start()
    found = ngram_join.sketches(shingles, sizes)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.shape == (10_000, ngram_join.SKETCH_LONGS) and peak < 50_000_000
