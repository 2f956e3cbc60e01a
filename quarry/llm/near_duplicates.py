"""Near-duplicate documents by fast similarity sketching, banding and verification.

Exact copies are merged first, over the whole table. Every distinct set of word
shingles then gets a sketch of ``COORDINATES`` values. In each round all shingles are
hashed into bins, and a bin keeps the smallest value of the first round that
reaches it; should bins stay empty after as many rounds as there are bins, one
more round for each bin fills it for certain. Two sets agree in a coordinate
with the probability of their Jaccard similarity, and the share of equal coordinates
is as concentrated around it as for independent ones.

Bands of coordinates are buckets in which similar documents meet. Each document
is first compared with the one it meets most often among the smallest of its
buckets, which joins groups of near copies without comparing all pairs. What
remains are buckets with documents of different groups. They are compared in
blocks: first by their sketches, which leaves the documents that look similar to
another one, then by their full sets. A block returns only links that join
groups, so no list of pairs grows with the square of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.key_filter import key_filter, maybe_in
from quarry.llm.words import mixed, shingle_hashes, slices, word_hashes
from quarry.session import new_run_dir
from quarry.sources.tables import read_table

SHINGLE_WORDS = 4
#: Two sets are similar when 100 * intersection >= 80 * union.
PERCENT = 80
#: 42 bands of 6 values miss a pair at the threshold in 3 of a million cases.
BANDS, ROWS = 42, 6
COORDINATES = BANDS * ROWS
#: Similar sets agree in fewer coordinates than this in 1 of 100,000 cases.
LIKELY = int(0.69 * COORDINATES)
#: Documents, and shingles of their sets, that one block of a bucket or of partners holds.
BLOCK, BLOCK_SHINGLES = 4_096, 4_000_000
SLICE_BYTES = 4_000_000


def shingle_sets(texts: pa.Array, n: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted hashes."""
    words, at, _, _ = word_hashes(texts)
    hashes, at = shingle_hashes(words, at, n)
    return [np.unique(hashes[a:b]) for a, b in zip(at, at[1:])]


def similarity_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of coordinates for each set; no set may be empty."""
    t = COORDINATES
    sizes = np.array([len(s) for s in sets])
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    sketch = np.full(len(sets) * t, 2**64 - 1, np.uint64)
    filled = np.zeros(len(sets) * t, bool)
    for round_ in range(2 * t):
        values = mixed(elements, 100 + round_)
        if round_ < t:
            bins = owner * t + (((values >> np.uint64(32)) * np.uint64(t)) >> np.uint64(32)).astype(np.int64)
        else:
            bins = owner * t + (round_ - t)
        fresh = ~filled[bins]
        np.minimum.at(sketch, bins[fresh], values[fresh])
        filled[bins[fresh]] = True
        open_ = ~filled.reshape(-1, t).all(axis=1)
        if not open_.any():
            break
        keep = open_[owner]
        if not keep.all():
            elements, owner = elements[keep], owner[keep]
    return sketch.reshape(-1, t)


def band_hashes(sketch: np.ndarray) -> np.ndarray:
    total = np.zeros((len(sketch), BANDS), np.uint64)
    for row in range(ROWS):
        total += mixed(sketch[:, row::ROWS], row)
    return mixed(total + np.arange(BANDS, dtype=np.uint64), 9).view(np.int64)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The size of each text's set, two sums that stand for its content, its sketch and its bands."""
    for batch in batches:
        for piece in slices(batch, "text", SLICE_BYTES):
            sets = shingle_sets(piece.column("text"))
            sizes = np.array([len(s) for s in sets])
            sums = [pa.array([int(mixed(s, seed).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()) for seed in (6, 7)]
            # Smaller sets are similar to equal ones only.
            large = sizes * (100 - PERCENT) >= PERCENT
            sketch = similarity_sketches([s for s, yes in zip(sets, large) if yes]) if large.any() else np.zeros((0, COORDINATES), np.uint64)
            short, bands = (iter(rows) for rows in (mixed(sketch, 8).astype(np.uint8), band_hashes(sketch)))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(sizes, pa.int64()), *sums,
                 pa.array([next(short).tobytes() if yes else None for yes in large], pa.binary()),
                 pa.array([next(bands) if yes else None for yes in large], pa.list_(pa.int64()))],
                names=["doc_id", "size", "c1", "c2", "sketch", "bands"])


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with equal keys, from sorted rows; a run may span batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        cuts = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        same = bool(held) and all(held[-1].column(k)[-1] == batch.column(k)[0] for k in keys)
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if held and not (a == 0 and same):
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.concat_batches(held)


def pair_batch(found: list[tuple[int, int]] | np.ndarray) -> pa.RecordBatch:
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _likely_partners(group: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """For every row of two blocks of a bucket, the rows of other components that look
    similar. A pair that meets in several buckets counts in the first of its bands."""
    nodes, parts, sizes, blocks = (group.column(c).to_numpy() for c in ("node", "component", "size", "block"))
    sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(len(nodes), BANDS, ROWS)
    i, j, band = (group.column(c)[0].as_py() for c in ("i", "j", "band"))
    for x in np.flatnonzero(blocks == i):
        others = np.flatnonzero((blocks == j) & (parts != parts[x]) & ((nodes > nodes[x]) | (i != j))
                                & (100 * np.minimum(sizes, sizes[x]) >= PERCENT * np.maximum(sizes, sizes[x])))
        same = sketch[others] == sketch[x]
        yield x, others[(same.sum(axis=(1, 2)) >= LIKELY) & (same.all(axis=2).argmax(axis=1) == band)]


def _likely_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that look similar to another one of their two blocks."""
    for group in sorted_groups(batches, ["bucket", "i", "j"]):
        likely = np.zeros(group.num_rows, bool)
        for x, near in _likely_partners(group):
            likely[near] = True
            likely[x] |= len(near) > 0
        if likely.any():
            yield group.filter(pa.array(likely))


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _joining_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between different components of two blocks, found on the full sets.
    Components that a link has joined are not compared again."""
    for group in sorted_groups(batches, ["bucket", "i", "j"]):
        nodes, sets = group.column("node").to_numpy(), [np.frombuffer(s.as_buffer(), np.uint64) for s in group.column("shingles")]
        joined, found = group.column("component").to_numpy().copy(), []
        for x, near in _likely_partners(group):
            for y in near:
                if joined[x] != joined[y] and _similar(sets[x], sets[y], PERCENT):
                    found.append((nodes[x], nodes[y]))
                    joined[joined == joined[y]] = joined[x]
        if found:
            yield pair_batch(found)


def _confirmed(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of a document with its partners; its own set comes with them."""
        for group in sorted_groups(batches, ["a", "part"]):
            own = group.column("a")[0].as_py()
            rows = [(b, np.frombuffer(s.as_buffer(), np.uint64)) for b, s in zip(group.column("b").to_pylist(), group.column("shingles"))]
            centres = [s for b, s in rows if b == own]
            found = [(own, b) for b, s in rows if b != own and any(_similar(c, s, percent) for c in centres)]
            if found:
                yield pair_batch(found)
    return run


def _sets_of(wanted, words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(maybe_in(wanted.value, batch.column("key").to_numpy())))
            for piece in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array([s.tobytes() for s in shingle_sets(piece.column("text"), words)], pa.binary())],
                    names=["node", "shingles"])
    return run


def with_sets(docs: DataFrame, rows: DataFrame, path: str, words: int) -> DataFrame:
    """``rows`` with the shingle set of each ``node``. A filter picks the texts whose sets
    are needed, so the texts themselves are not shuffled."""
    spark = docs.sparkSession
    wanted = spark.sparkContext.broadcast(key_filter(rows.select(F.xxhash64("node"))))
    docs.where("doc_id IS NOT NULL").select("doc_id", "text", F.xxhash64("doc_id").alias("key")).mapInArrow(
        _sets_of(wanted, words), "node bigint, shingles binary").write.parquet(path)
    wanted.destroy()
    return rows.join(spark.read.schema("node bigint, shingles binary").parquet(path), "node")


def _blocks() -> F.Column:
    """How many blocks the documents of a group need, by their number and size."""
    return F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("size") / BLOCK_SHINGLES))


def confirmed_links(docs: DataFrame, pairs: DataFrame, folder: str, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The pairs (a, b, size of b) whose full sets of ``words``-word shingles are similar. The set of ``b`` travels to its
    partner ``a``, and the set of ``a`` once to each block of its partners."""
    spark = docs.sparkSession
    blocks = pairs.groupBy("a").agg(_blocks().alias("blocks"))
    partners = pairs.join(blocks, "a").select("a", F.pmod(F.xxhash64("b"), "blocks").alias("part"), F.col("b").alias("node"))
    own = blocks.select("a", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("part"), F.col("a").alias("node"))
    partners.unionByName(own).write.parquet(f"{folder}/partners")
    rows = with_sets(docs, spark.read.parquet(f"{folder}/partners"), f"{folder}/sets", words).withColumnRenamed("node", "b")
    rows.select("a", "part", "b", "shingles").repartition("a", "part").sortWithinPartitions("a", "part").mapInArrow(
        _confirmed(percent), "a bigint, b bigint").write.parquet(f"{folder}/links")
    return spark.read.schema("a bigint, b bigint").parquet(f"{folder}/links")


def _dealt(rows: DataFrame) -> DataFrame:
    return rows.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")


def in_blocks(buckets: DataFrame, sketches: DataFrame) -> DataFrame:
    """The documents of buckets that hold several components, with their sketches. A large bucket
    is cut into blocks, and every two blocks (i, j) meet in a group of their own."""
    apart = buckets.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"), _blocks().alias("blocks"))
    cells = buckets.join(apart.where("x <> y").select("bucket", "blocks"), "bucket").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    cells = cells.select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "band", "block", "node", "size", "component")
    return _dealt(cells.join(sketches.select("node", "sketch"), "node"))


def links_across_groups(docs: DataFrame, buckets: DataFrame, sketches: DataFrame, folder: str) -> DataFrame:
    """Links between documents that share a bucket (band, bucket, node, size, component) but
    not their component."""
    spark = docs.sparkSession
    rows = in_blocks(buckets, sketches)
    rows.mapInArrow(_likely_members, rows.schema).write.parquet(f"{folder}/members")
    rows = with_sets(docs, spark.read.parquet(f"{folder}/members"), f"{folder}/sets", SHINGLE_WORDS)
    _dealt(rows).mapInArrow(_joining_links, "a bigint, b bigint").write.parquet(f"{folder}/links")
    return spark.read.schema("a bigint, b bigint").parquet(f"{folder}/links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Words are runs of non-space characters with A-Z lower-cased; a text of fewer than
    four words is one shingle, a null or blank text has none and links with nothing.
    ``component_id`` is the smallest doc_id reachable through similar documents, and
    ``kept`` marks the one document of each group that has it. Rows that share a doc_id
    share its links. A row without doc_id is counted but not linked: its
    component_id is null, and it is kept. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs.mapInArrow(_sketched, "doc_id bigint, size bigint, c1 bigint, c2 bigint, sketch binary, bands array<bigint>").write.parquet(f"{folder}/sketches")
    contents = spark.read.parquet(f"{folder}/sketches")
    firsts = contents.where("size > 0 AND doc_id IS NOT NULL").groupBy("size", "c1", "c2").agg(F.min("doc_id").alias("node"), F.max("doc_id").alias("last"))
    later = contents.join(firsts.where("node < last").drop("last"), ["size", "c1", "c2"]).where("doc_id <> node")
    copies = later.select(F.col("node").alias("a"), F.col("doc_id").alias("b")).distinct()

    sketches = contents.where("sketch IS NOT NULL AND doc_id IS NOT NULL").join(
        later.select("doc_id", "c1", "c2"), ["doc_id", "c1", "c2"], "left_anti").withColumnRenamed("doc_id", "node")
    buckets = sketches.select("node", "size", F.posexplode("bands").alias("band", "bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last").drop("last")
    buckets.join(shared, "bucket").write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")

    met = buckets.where("node <> a").groupBy("node", "size", "a").agg(F.count(F.lit(1)).alias("times"))
    nearest = met.groupBy("node").agg(F.max_by("a", F.struct("times", -F.col("a"))).alias("a"), F.max("size").alias("size")).select(
        "a", F.col("node").alias("b"), "size")
    links = confirmed_links(docs, nearest, f"{folder}/nearest")
    found = components(links)
    buckets.join(found, "node", "left").select("band", "bucket", "node", "size", F.coalesce("component", "node").alias("component")).write.parquet(f"{folder}/components")
    more = links_across_groups(docs, spark.read.parquet(f"{folder}/components"), sketches, f"{folder}/across")

    found = components(copies.unionByName(links).unionByName(more)).withColumnRenamed("node", "doc_id")
    return contents.select("doc_id", F.col("size").alias("n_shingles")).join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, group and fate of every document in ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
