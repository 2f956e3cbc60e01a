"""Benchmark passages inside documents, found by greedy string tiling.

A document and a benchmark item that share a run of words are compared. The
longest run free in both is marked as a tile, again and again, so passages are
found whole, in parts or in another order. What counts is the share of the item's
words under tiles.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import shingle_hashes, slices, word_hashes
from quarry.sources.tables import read_table

#: Shortest tile in words; items with fewer words must occur whole.
TILE_WORDS = 4
#: Share of an item's words that must lie under tiles.
COVERAGE = 0.5
#: Characters of benchmark text sent to the workers at once; more are sent in turn.
BLOCK_CHARACTERS = 20_000_000


@dataclass
class _Items:
    ids: list
    words: list[np.ndarray]
    seeds: dict[int, tuple[np.ndarray, np.ndarray]]  # by tile length: sorted hashes, their items


def _normal_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, at, _, _ = word_hashes(pc.utf8_lower(texts), punctuation=False)
    return words, at


def _items(ids: list, texts: list[str]) -> _Items:
    words, at = _normal_words(pa.array(texts, pa.string()))
    own = [words[a:b] for a, b in zip(at, at[1:])]
    seeds = {}
    for n in sorted({min(len(w), TILE_WORDS) for w in own if len(w)}):
        found = [(shingle_hashes(w, np.array([0, len(w)]), n)[0], i) for i, w in enumerate(own) if min(len(w), TILE_WORDS) == n]
        hashes = np.concatenate([h for h, _ in found])
        of = np.concatenate([np.full(len(h), i) for h, i in found])
        order = np.argsort(hashes, kind="stable")
        seeds[n] = hashes[order], of[order]
    return _Items(ids, own, seeds)


def tiled_share(doc: np.ndarray, item: np.ndarray, n: int) -> float:
    """Share of the item's word hashes under tiles of at least ``n`` words."""
    own = shingle_hashes(item, np.array([0, len(item)]), n)[0]
    other = shingle_hashes(doc, np.array([0, len(doc)]), n)[0]
    near = np.flatnonzero(np.isin(other, own))
    order = np.argsort(own, kind="stable")
    lo, hi = (np.searchsorted(own[order], other[near], side) for side in ("left", "right"))
    d = np.repeat(near, hi - lo)
    i = order[np.arange(len(d)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo) + np.repeat(lo, hi - lo)]
    by_diagonal = np.lexsort((i, d - i))
    d, i = d[by_diagonal], i[by_diagonal]
    marked_doc, marked_item = np.zeros(len(doc), bool), np.zeros(len(item), bool)
    while len(d):
        first = np.flatnonzero(np.append(True, (np.diff(i) != 1) | (np.diff(d) != 1)))
        size = np.diff(np.append(first, len(d)))
        for at in first[size == size.max()]:
            x, y, words = d[at], i[at], size.max() + n - 1
            if not (marked_doc[x: x + words].any() or marked_item[y: y + words].any()):
                marked_doc[x: x + words] = marked_item[y: y + words] = True
        free = ~np.any([marked_doc[d + k] | marked_item[i + k] for k in range(n)], axis=0)
        d, i = d[free], i[free]
    return float(marked_item.mean())


def _matches(texts: pa.Array, items: _Items, coverage: float) -> list[list[dict]]:
    words, at = _normal_words(texts)
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    for n, (seeds, of) in items.seeds.items():
        hashes, h_at = shingle_hashes(words, at, n)
        place = np.minimum(np.searchsorted(seeds, hashes), len(seeds) - 1)
        hit = np.flatnonzero(seeds[place] == hashes)
        owner = np.searchsorted(h_at, hit, "right") - 1
        for doc in np.unique(owner).tolist():
            found = np.unique(hashes[hit[owner == doc]])
            lo, hi = np.searchsorted(seeds, found, "left"), np.searchsorted(seeds, found, "right")
            wanted = np.concatenate([of[a:b] for a, b in zip(lo, hi)])
            for item, seen in zip(*np.unique(wanted, return_counts=True)):
                # Each distinct seed can cover n words at most.
                if seen * n < coverage * len(items.words[item]) and len(np.unique(items.words[item])) == len(items.words[item]):
                    continue
                share = tiled_share(words[at[doc]: at[doc + 1]], items.words[item], n)
                if share >= coverage:
                    out[doc].append({"item_id": items.ids[item], "coverage": share})
    return out


def _matcher(items: Broadcast, coverage: float):
    @F.arrow_udf("array<struct<item_id:bigint,coverage:double>>")
    def matches(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch([texts], names=["text"])
        out = [m for piece in slices(batch, "text") for m in _matches(piece.column(0), items.value, coverage)]
        return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64())])))

    return matches


def with_benchmark_matches(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, out: str = "matches") -> DataFrame:
    """Add the column ``out``: the benchmark items (item_id, text) of which at least
    ``coverage`` lies in the row's text, as an array of item_id and coverage.

    Words are compared without case and ASCII punctuation. Null and blank texts
    match nothing; repeated rows are judged alike; every other column stays. The
    benchmark goes to the workers in blocks of bounded size, one after another.
    """
    benchmark = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).dropna(subset=["text"]).distinct()
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // BLOCK_CHARACTERS + 1
    found = [F.array().cast("array<struct<item_id:bigint,coverage:double>>")]
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        if not rows:
            continue
        items = docs.sparkSession.sparkContext.broadcast(_items([r[0] for r in rows], [r[1] for r in rows]))
        found.append(_matcher(items, coverage)(F.col("text").cast("string")))
    return docs.withColumn(out, F.concat(*found))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and how much of it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.item_id", "m.coverage")
