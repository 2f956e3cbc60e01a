"""Scores of texts by a bigram model held in a log-frequency Bloom filter.

N-gram counts are rounded down to steps that grow by about a half. An n-gram with
the s-th step is entered s times, under the numbers 1 to s, so probing number
after number until one is missing gives its step back. The filter has room for every
n-gram of the training texts. It goes to the workers in blocks, which they load one
after another when there are several.

Exact word counts, for the plain unigram score, go out in the same blocks, so
texts and their words are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quarry.llm.labelled import in_fold
from quarry.llm.words import mixed, slices, word_hashes
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import read_table

#: Size up to which parts of the model are sent together; a larger part goes alone.
BLOCK_BYTES = 2**26
#: Tokens that a task holds while it loads one block after another.
HELD_TOKENS = 8_000_000
PROBES = 5
#: Bits for each entry, for about 0.5 % false hits.
BITS_PER_ENTRY = 12
#: Small parts get more: in a few bits, false hits follow one upon another.
LEAST_BITS = 2**12
#: Weight of the bigram estimate against the unigram one.
BIGRAM_WEIGHT = 0.2
FLUSH = 1_000_000

_STEPS = np.unique([0, 1, *(x << k for k in range(45) for x in (2, 3))])
_HASH = np.uint64(2**48 - 1)
_END = np.uint64(0x5BD1E995A7F3)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """48-bit hashes of each text's words and one end token, and each text's first."""
    words, at, _, _ = word_hashes(texts)
    return np.insert(words >> np.uint64(16), at[1:], _END), at + np.arange(len(at))


def _bigrams(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    before = np.concatenate([[_END], words[:-1]]).astype(np.uint64)
    before[at[:-1]] = _END
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + words, 11) >> np.uint64(16)


def _counted(hashes: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    """Distinct 48-bit hashes with their counts in the upper 16 bits; larger counts
    take several entries."""
    if counts is None:
        hashes, counts = np.unique(hashes, return_counts=True)
    out = []
    while len(hashes):
        out.append(np.minimum(counts, 65_535).astype(np.uint64) << np.uint64(48) | hashes)
        hashes, counts = hashes[counts > 65_535], counts[counts > 65_535] - 65_535
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _summed(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes, ascending, and their total counts."""
    if not len(entries):
        return entries, np.zeros(0, np.int64)
    order = np.argsort(entries & _HASH)
    hashes, counts = (entries & _HASH)[order], (entries >> np.uint64(48)).astype(np.int64)[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    return hashes[first], np.add.reduceat(counts, first)


def _ordered(hashes: np.ndarray, parts: int) -> np.ndarray:
    """A number for each hash, no two alike, that ascends part by part and within a part."""
    return hashes % np.uint64(parts) * np.uint64(2**48 // parts + 1) + hashes // np.uint64(parts)


def _count_blocks(parts: int):
    """The counted words and bigrams of the texts, for each part of the hash space."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        singles, pairs, count = [], [], 0

        def blocks() -> pa.RecordBatch:
            columns = [pa.array(range(parts), pa.int32())]
            for held in (singles, pairs):
                grams = _counted(np.concatenate(held))
                held.clear()
                part = (grams & _HASH).astype(np.int64) % parts
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                columns.append(pa.array([grams[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()))
            return pa.RecordBatch.from_arrays(columns, names=["part", "words", "bigrams"])

        for batch in batches:
            for piece in slices(batch, "text"):
                words, at = tokens(piece.column("text"))
                singles.append(words)
                pairs.append(_bigrams(words, at))
                count += len(words)
                if count > FLUSH:
                    yield blocks()
                    count = 0
        if count:
            yield blocks()
    return run


def _entries(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram once for each step up to its own."""
    steps = np.searchsorted(_STEPS, counts, "right") - 1
    number = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps) + 1
    return np.repeat(hashes, steps), number


def _bits(hashes: np.ndarray, number: np.ndarray, size: np.ndarray | int) -> Iterator[np.ndarray]:
    h = mixed(hashes + np.uint64(1 << 50) * np.asarray(number, np.uint64), 14)
    step = mixed(h, 15) | np.uint64(1)
    for k in range(PROBES):
        yield ((h + np.uint64(k) * step) % np.asarray(size, np.uint64)).astype(np.int64)


def _part_model(parts: int):
    def run(table: pa.Table) -> pa.Table:
        """One part's exact word counts and its share of the filter."""
        words, counts = _summed(np.frombuffer(b"".join(table.column("words").to_pylist()), np.uint64))
        pairs, pair_counts = _summed(np.frombuffer(b"".join(table.column("bigrams").to_pylist()), np.uint64))
        entries, number = _entries(np.concatenate([words, pairs]), np.concatenate([counts, pair_counts]))
        bits = np.zeros(max(-(-len(entries) * BITS_PER_ENTRY // 8) * 8, LEAST_BITS), bool)
        for place in _bits(entries, number, len(bits)) if len(entries) else ():
            bits[place] = True
        return pa.table({
            "part": table.column("part")[:1], "total": pa.array([int(counts.sum())], pa.int64()), "known": pa.array([len(words)], pa.int64()),
            "bits": [np.packbits(bits).tobytes()], "words": [_ordered(words, parts).tobytes()], "counts": [counts.astype(np.int64).tobytes()]})
    return run


@dataclass
class ModelBlock:
    """The filters and word counts of some parts of the hash space, one behind the other."""

    bits: np.ndarray
    first: np.ndarray  # bit at which each part begins
    size: np.ndarray  # bits of each part; 0 for parts of other blocks
    words: np.ndarray  # ascending, by _ordered
    counts: np.ndarray

    def exact(self, words: np.ndarray) -> np.ndarray:
        """Counts of word hashes; 0 outside the block."""
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        wanted = _ordered(words, len(self.size))
        place = np.minimum(np.searchsorted(self.words, wanted), len(self.words) - 1)
        return np.where(self.words[place] == wanted, self.counts[place], 0)

    def steps(self, hashes: np.ndarray) -> np.ndarray:
        """Steps of n-gram hashes, by probes for one after another; 0 outside the block."""
        part = hashes.astype(np.int64) % len(self.size)
        steps = np.zeros(len(hashes), np.uint8)
        open_ = np.flatnonzero(self.size[part])
        while len(open_):
            hit = np.ones(len(open_), bool)
            own = part[open_]
            for place in _bits(hashes[open_], steps[open_] + 1, self.size[own]):
                at = self.first[own] + place
                hit &= (self.bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
            open_ = open_[hit]
            steps[open_] += 1
            open_ = open_[steps[open_] < len(_STEPS) - 1]
        return steps


def _model_blocks(shares: Iterable[Row], parts: int) -> Iterator[ModelBlock]:
    """The shares (part, bits, words, counts) put together up to BLOCK_BYTES."""
    held, total = [], 0
    joined = lambda name, kind: np.frombuffer(b"".join(r[name] for r in held), kind)

    def block() -> ModelBlock:
        held.sort(key=lambda r: r.part)
        first, size = np.zeros(parts, np.int64), np.zeros(parts, np.int64)
        own = [r.part for r in held]
        size[own] = [len(r.bits) * 8 for r in held]
        first[own] = np.cumsum(size[own]) - size[own]
        return ModelBlock(joined("bits", np.uint8), first, size, joined("words", np.uint64), joined("counts", np.int64))

    for share in shares:
        own = len(share.bits) + len(share.words) + len(share["counts"])
        if held and total + own > BLOCK_BYTES:
            yield block()
            held, total = [], 0
        held.append(share)
        total += own
    if held:
        yield block()


def _counts(blocks: list[Broadcast], pieces: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For the hashes of each piece's words and bigrams: the exact counts of the words,
    and the rounded counts of both. Every block is loaded once."""
    exact = [np.zeros(len(words), np.int64) for words, _ in pieces]
    steps = [np.zeros(len(words) + len(pairs), np.uint8) for words, pairs in pieces]
    for shared in blocks:
        block = shared.value
        for (words, pairs), counts, found in zip(pieces, exact, steps):
            counts += block.exact(words)
            found += block.steps(np.concatenate([words, pairs]))
        if len(blocks) > 1:
            # A broadcast keeps what it has loaded; only one block is to be in memory.
            del block
            vars(shared).pop("_value", None)
    return ((counts, _STEPS[found]) for counts, found in zip(exact, steps))


def _scores(counts: np.ndarray, back: np.ndarray, at: np.ndarray, total: int, distinct: int) -> np.ndarray:
    """log10 probability of each token sequence, from the counts of its distinct
    words and then of its bigrams. No count exceeds the ``total`` of all tokens,
    whatever the filter says, so no probability exceeds 1."""
    counts, size = np.minimum(counts, total), total + distinct + 1
    own, pair = counts[: len(counts) - len(back)][back], counts[len(counts) - len(back):]
    # Every text ends with the end token, which also stands before the next one.
    before = np.concatenate([own[-1:], own[:-1]])
    plain = (own + 1) / size
    chance = (1 - BIGRAM_WEIGHT) * plain + BIGRAM_WEIGHT * np.where(before > 0, np.minimum(pair / np.maximum(before, 1), 1), plain)
    total = np.concatenate([[0.0], np.cumsum(np.log10(chance))])
    return total[at[1:]] - total[at[:-1]]


def scored_texts(docs: DataFrame, learned: str) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row.

    The model learns from rows where the boolean column ``learned`` is true. Tokens
    are words with A-Z lower-cased and one end for each text; a null text has the
    end alone. ``n_known`` counts tokens that occur in the training rows;
    ``base_score`` is their exact add-one unigram log10 probability and ``score``
    that of the bigram model. Repeated rows are scored alike.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce(F.col(learned), F.lit(False)).alias("learned"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    models = (
        docs.where("learned").select("text")
        .mapInArrow(_count_blocks(parts), "part int, words binary, bigrams binary")
        .groupBy("part").applyInArrow(_part_model(parts), "part int, total bigint, known bigint, bits binary, words binary, counts binary")
        .checkpoint()
    )
    total, distinct = (int(n or 0) for n in models.agg(F.sum("total"), F.sum("known")).first())
    shares = models.select("part", "bits", "words", "counts").toLocalIterator()
    blocks = [spark.sparkContext.broadcast(b) for b in _model_blocks(shares, parts)]
    size = np.log10(total + distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def scored() -> Iterator[pa.RecordBatch]:
            for (ids, at, back, _), (exact, counts) in zip(held, _counts(blocks, [h[-1] for h in held])):
                # Every text has a token, its end.
                known, logs = (np.add.reduceat(x[back], at[:-1]) for x in ((exact > 0).astype(np.int64), np.log10(exact + 1.0)))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(at)), pa.array(known), pa.array(logs - np.diff(at) * size), pa.array(_scores(counts, back, at, total, distinct))],
                    names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

        for batch in batches:
            for piece in slices(batch, "text"):
                words, at = tokens(piece.column("text"))
                single, back = np.unique(words, return_inverse=True)
                held.append((piece.column("doc_id"), at, back.astype(np.int32), (single, _bigrams(words, at))))
                count += len(words)
                if len(blocks) < 2 or count > HELD_TOKENS:
                    yield from scored()
                    held, count = [], 0
        if held:
            yield from scored()

    scores = docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, n_known bigint, base_score double, score double")
    return scores.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    return scored_texts(docs.withColumn("learned", F.col("doc_id").isNotNull() & ~held_out), "learned").withColumn("held_out", held_out)
