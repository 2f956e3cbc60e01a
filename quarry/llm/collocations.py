"""Phrases whose words belong together, mined by dynamic itemset counting.

The texts are dealt over shards, which are scanned in turn, again and again. Words
are counted from the start. A longer phrase is counted from the first scan after both
its shorter parts (without its last word and without its first) were frequent, so
several lengths are counted in one scan. A phrase is done when every shard has been
scanned once since then, and the scans end when all are done.

A phrase counts as frequent once a single shard holds its share of the threshold.
Whatever reaches the threshold in all shards together reaches its share in one of them.
So no counts are carried from scan to scan, only a filter of fixed size with the
phrases found frequent. It only grows, and each shard remembers by which filter it was
last scanned, so a phrase is counted in every shard once. The last cycle counts the
longest phrases, and those found frequent before once more, now exactly. False hits
of the filter let it count more than it need, no less.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.key_filter import FILTER_BITS, key_filter, maybe_in
from quarry.llm.words import mixed, slices, span_hashes, text_bytes
from quarry.session import new_run_dir
from quarry.sources.tables import read_table

MIN_COUNT = 30
LONGEST = 4
#: A phrase gives way to a longer one that holds it and has this share of its count.
COVERED_PERCENT = 80
BEST_PER_LANGUAGE = 2_000
SHARDS = 3
SLICE_BYTES = 4_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_BREAK
_WORD[[0x20, 0x09]] = False


def spaced_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words in lower case, each followed by one space, as one run of bytes; where
    each word starts in it (and the last one ends), its piece of text and its text."""
    raw, at = text_bytes(texts)
    inside = _WORD[raw]
    edge = np.ones(len(raw) + 1, bool)
    np.not_equal(inside[1:], inside[:-1], out=edge[1: len(raw)])
    edge[at] = True
    first, end = np.flatnonzero(edge[:-1] & inside), np.flatnonzero(edge[1:] & inside) + 1
    of = np.searchsorted(at, first, side="right") - 1
    piece = np.cumsum(_BREAK[raw])[first] + of if len(first) else of
    start = np.concatenate([[0], np.cumsum(end - first + 1)])
    source = np.repeat(first - start[:-1], end - first + 1) + np.arange(start[-1])
    joined = _LOWER[raw[np.minimum(source, max(len(raw) - 1, 0))]] if len(first) else np.zeros(0, np.uint8)
    joined[start[1:] - 1] = 0x20
    return joined, start, piece, of


def _texts_at(joined: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.Array:
    """The given byte ranges as strings."""
    at = np.concatenate([[0], np.cumsum(end - first)])
    data = joined[np.repeat(first - at[:-1], end - first) + np.arange(at[-1])]
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


class _Phrases:
    """All phrases of a slice of texts, by the number of their words."""

    def __init__(self, part: pa.RecordBatch):
        self.joined, self.start, self.piece, self.text = spaced_words(part.column("text"))
        _, at = text_bytes(part.column("lang"))
        self.tongue = span_hashes(part.column("lang"), 1)(at[:-1], at[1:])[self.text]
        self.hashes = span_hashes(pa.array([self.joined.tobytes().decode()], pa.large_string()))

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of language and phrase for each first word, and whether one piece of text holds it."""
        at = np.arange(max(len(self.text) - n + 1, 0))
        return mixed(self.hashes(self.start[at], self.start[at + n] - 1) + self.tongue[at], 2), self.piece[at] == self.piece[at + n - 1]


def _scanned(words_too: bool, now, before) -> Callable:
    """Counts, slice by slice, of words (if ``words_too``) and of the phrases, except the
    longest, whose two parts are in the filter ``now`` and were not both in ``before``.
    ``part`` tells which of them can be parts of phrases that are scanned."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", SLICE_BYTES):
                phrases = _Phrases(piece)
                keys, counted = phrases.of(1)
                if not words_too:
                    counted = counted & False
                for n in range(1, LONGEST):
                    distinct, times = np.unique(keys[counted], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(distinct.view(np.int64)), pa.array(np.full(len(distinct), n < LONGEST - 1)), pa.array(times.astype(np.int64))],
                        names=["key", "part", "f"])
                    seen, done = (maybe_in(f.value, keys) for f in (now, before))
                    wanted = seen[:-1] & seen[1:] & ~(done[:-1] & done[1:])
                    if n == LONGEST - 1 or not seen.any():
                        break
                    keys, whole = phrases.of(n + 1)
                    counted = wanted & whole
    return run


def _exact(frequent) -> Callable:
    """Counts, slice by slice, of the phrases in a filter, of the longest ones whose two
    parts are in it, and of all words (as no phrase)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                phrases, tongues = _Phrases(part), part.column("lang")
                rows = lambda text, phrase, n, f: pa.RecordBatch.from_arrays(
                    [tongues.take(pa.array(text)), phrase, pa.array(np.full(len(text), n, np.int32)), pa.array(f.astype(np.int64))],
                    names=["lang", "phrase", "words", "f"])
                used, sizes = np.unique(phrases.text, return_counts=True)
                yield rows(used, pa.nulls(len(used), pa.string()), 0, sizes)
                known = np.zeros(0, bool)
                for n in range(1, LONGEST + 1):
                    keys, counted = phrases.of(n)
                    known = counted & (maybe_in(frequent.value, keys) if n < LONGEST else known[:-1] & known[1:])
                    at = np.flatnonzero(known)
                    _, first, times = np.unique(keys[at], return_index=True, return_counts=True)
                    at = at[first]
                    yield rows(phrases.text[at], _texts_at(phrases.joined, phrases.start[at], phrases.start[at + n] - 1), n, times)
    return run


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, shards: int = SHARDS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """(lang, phrase, words, f): how often each phrase of up to four words occurs, for all
    with ``min_count`` occurrences or more; and per language, with a null phrase, the
    number of its words."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "collocations")
    docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"),
                F.pmod(F.monotonically_increasing_id(), F.lit(shards)).alias("shard")).where("text <> ''").write.partitionBy("shard").option("compression", "zstd").parquet(f"{folder}/texts")
    texts = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/texts")
    share, filters = -(-min_count // shards), [np.zeros(filter_bits // 64, np.uint64)]
    for step in count():
        before = filters[step - shards] if step >= shards else filters[0] * 0
        if step >= shards and np.array_equal(filters[step], before):
            break
        sent = [spark.sparkContext.broadcast(f) for f in (filters[step], before)]
        found = texts.where(F.col("shard") == step % shards).select("lang", "text").mapInArrow(
            _scanned(step < shards, *sent), "key bigint, part boolean, f bigint")
        path = f"{folder}/frequent/step={step}"
        found.groupBy("key", "part").agg(F.sum("f").alias("f")).where(F.col("f") >= share).select("key", "part").write.parquet(path)
        filters.append(filters[step] | key_filter(spark.read.parquet(path).where("part").select("key"), filter_bits))
        for b in sent:
            b.destroy()
    frequent = key_filter(spark.read.parquet(f"{folder}/frequent").select("key"), filter_bits)
    counted = texts.select("lang", "text").mapInArrow(_exact(spark.sparkContext.broadcast(frequent)), "lang string, phrase string, words int, f bigint")
    counted.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).where((F.col("f") >= min_count) | (F.col("words") == 0)).write.parquet(f"{folder}/counts")
    return spark.read.parquet(f"{folder}/counts")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, best: int = BEST_PER_LANGUAGE, **scan) -> DataFrame:
    """The phrases of each language that stand out most: lang, rank, phrase, its count a,
    the counts l and r of its two parts, the number n of words in the language, score.

    Phrases have two to four words within a piece of text between punctuation marks or
    line breaks. The score compares a phrase with its parts at its weakest cut. A phrase
    that mostly occurs within a longer one is left out. A null text has no words and a
    null language is ``und``; repeated rows count each time; no texts give no rows.
    """
    counts = phrase_counts(docs, min_count, **scan)
    frequent, sizes = counts.where("words > 0"), counts.where("words = 0").select("lang", F.col("f").alias("n"))

    long = frequent.where("words > 2").withColumn("w", F.split("phrase", " "))
    inner = F.expr("flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), s -> array_join(slice(w, s, k), ' '))))")
    holders = long.select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    own = frequent.where("words > 1").withColumnRenamed("f", "a").join(holders, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (wide("longer") * 100 < wide("a") * COVERED_PERCENT))

    part = lambda name, n: frequent.select("lang", F.col("phrase").alias(name), F.col("f").alias(n))
    cuts = own.select("lang", "phrase", "words", "a", F.explode(F.expr("sequence(1, words - 1)")).alias("k")).withColumns({
        "head": F.expr("substring_index(phrase, ' ', k)"), "tail": F.expr("substring_index(phrase, ' ', k - words)")})
    cuts = cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
    cuts = cuts.withColumn("score", F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("c"))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "c.l", "c.r", "c.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of every language in ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
