"""Near-duplicate documents by exact Jaccard similarity of word shingles.

Exact copies are merged first, over the whole table. The join then partitions the
universe of shingles. Document sizes fall into bands whose bounds grow by a third, so
that similar documents lie in one band or two neighbouring ones. Within a band at most
H shingles of two similar documents differ. Hashing shingles into more than H segments
leaves at least one segment equal in both (pigeonhole), so the content of each segment
is a signature.

Costs decide what a document emits. Mostly one signature for every non-empty
segment is enough. Where so many segments are empty that the pigeonhole bound
would fail, the document also emits every segment with one shingle deleted,
and where even that can't make up for them, its empty segments as well.

Each document is first compared with the one it meets most often among the smallest
of its signatures, which joins groups of near copies. What remains are signatures
shared by documents of different groups. There are more segments than the bound needs,
so similar documents share at least ``spare + 1`` signatures: a document that has no
more than ``spare`` left has no partner, and any other meets each partner in one of its
rarest ones, all but ``spare``. Only in those are documents compared, block by block, by
sketches that never rule out a similar pair, and then on their full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.key_filter import key_filter, maybe_in
from quarry.llm.near_duplicates import confirmed_links, in_blocks, pair_batch, shingle_sets
from quarry.llm.words import mixed, slices
from quarry.session import new_run_dir
from quarry.sources.tables import read_table

SHINGLE_WORDS = 5
#: Two sets are similar when 100 * intersection >= 75 * union.
PERCENT = 75
#: Documents of one signature that a task hands on for grouping; others are known to be in a group.
HANDED_ON = 8
#: Segments beyond the pigeonhole bound, as a share of it.
SPARE = 0.25
#: Signatures gathered in a task before they are handed on.
FLUSH = 400_000
#: Shingles whose signatures are grouped in one piece.
PART_SHINGLES = 2_000_000
SKETCH_LONGS = 32


def _band_tops() -> np.ndarray:
    tops = [1]
    while tops[-1] < 2**40:
        tops.append(max(tops[-1] + 1, tops[-1] * 4 // 3))
    return np.array(tops)


_TOPS = _band_tops()


def sketches(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Bits that count the shingles of each text modulo 2, as 64-bit integers. Two
    sketches differ in no more places than the sets do."""
    width = 64 * SKETCH_LONGS
    bit = (mixed(shingles, 7) >> np.uint64(32)).astype(np.int64) % width
    place, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) * width + bit, return_counts=True)
    odd = np.zeros(len(sizes) * width, bool)
    odd[place[times & 1 == 1]] = True
    return np.packbits(odd).view(np.int64).reshape(len(sizes), SKETCH_LONGS)


def _joined_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shingle sets of some texts one behind the other, and their sizes."""
    sets = shingle_sets(texts, SHINGLE_WORDS)
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.array([len(s) for s in sets], np.int64)


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The size of each text's set, two sums that stand for its content, and its sketch with the size behind it."""
    for batch in batches:
        for piece in slices(batch, "text"):
            shingles, sizes = _joined_sets(piece.column("text"))
            at = np.concatenate([[0], np.cumsum(sizes)])
            sums = []
            for seed in (6, 8):
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles, seed), dtype=np.uint64)])
                sums.append(pa.array((total[at[1:]] - total[at[:-1]]).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(sizes), *sums, pa.array([s.tobytes() for s in np.column_stack([sketches(shingles, sizes), sizes])], pa.binary())],
                names=["doc_id", "size", "c1", "c2", "sketch"])


def signatures(shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signature, position of its document, and the document's spare segments
    (below 0: none), for the documents' own size bands and the ones below."""
    own = np.searchsorted(_TOPS, sizes)
    out = []
    for band, wanted in ((own, sizes > 0), (own - 1, (own > 0) & (sizes * PERCENT <= 100 * _TOPS[own - 1]))):
        docs = np.flatnonzero(wanted)
        if not len(docs):
            continue
        bound = _TOPS[band[docs]] // 3
        m = bound + 1 + np.ceil(bound * SPARE).astype(np.int64)
        base = np.concatenate([[0], np.cumsum(m)])
        owner = np.repeat(np.arange(len(docs)), sizes[docs])
        elements = shingles[np.repeat(wanted, sizes)]
        segment = ((mixed(elements, 2) >> np.uint64(33)).astype(np.int64) * m[owner]) >> 31
        place = base[owner] + segment
        value = mixed(elements, 3)
        content = np.zeros(base[-1], np.uint64)
        np.add.at(content, place, value)
        filled = np.bincount(place, minlength=base[-1]) > 0
        of = np.repeat(np.arange(len(docs)), m)
        tag = mixed(((band[docs] << 40)[of] + np.arange(base[-1]) - base[of]).astype(np.uint64), 4)
        empty = m - np.add.reduceat(filled, base[:-1])
        spare = m - bound - 1 - empty
        sparse = 2 * empty >= 2 * m - bound
        emitted = np.flatnonzero(filled | sparse[of])
        out.append((mixed(content[emitted] + tag[emitted], 5), docs[of[emitted]], spare[of[emitted]]))
        shorter = np.flatnonzero((spare < 0)[owner])
        left = content[place[shorter]] - value[shorter]
        shorter, left = shorter[left != 0], left[left != 0]
        out.append((mixed(left + tag[place[shorter]], 5), docs[owner[shorter]], np.full(len(shorter), -1)))
    if not out:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*out))


def _runs(signature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place in, and size of, the run of equal values that each sorted signature belongs to."""
    first = np.flatnonzero(np.append(True, signature[1:] != signature[:-1])[: len(signature)])
    size = np.diff(np.append(first, len(signature)))
    return np.arange(len(signature)) - np.repeat(first, size), np.repeat(size, size)


_BLOCK = {"key": "int", "part": "int", "docs": "binary", "spares": "binary", "counts": "binary", "signatures": "binary"}


def _block(key: int, part: int, signature: np.ndarray, doc: np.ndarray, spare: np.ndarray) -> tuple:
    """Signatures with their documents, each document once."""
    order = np.lexsort((spare, doc))
    signature, doc, spare = signature[order], doc[order], spare[order]
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (spare[1:] != spare[:-1])))
    return (key, part, doc[first].tobytes(), spare[first].astype(np.int32).tobytes(),
            np.diff(np.append(first, len(doc))).astype(np.int32).tobytes(), signature.tobytes())


def _signature_blocks(parts: int, wanted) -> Callable:
    """The signatures of the documents in the filter ``wanted``, in blocks for each part of
    their space, where a part and 32 bits stand for a signature. Of a signature that many
    documents of a task share only some go there; the others, known to be in a group, go
    out evenly (part -1)."""
    def blocks(held: list[tuple]) -> pa.RecordBatch:
        signature, doc, spare = (np.concatenate(x) for x in zip(*held))
        held.clear()
        signature = (signature >> np.uint64(32)) % np.uint64(parts) << np.uint64(32) | signature & np.uint64(2**32 - 1)
        order = np.lexsort((doc, signature))
        signature, doc, spare = signature[order], doc[order], spare[order]
        known = _runs(signature)[0] >= HANDED_ON
        out = [_block(int(signature[known][0]) % parts, -1, signature[known], doc[known], spare[known])] if known.any() else []
        signature, doc, spare = signature[~known], doc[~known], spare[~known]
        part = (signature >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])).tolist()
        for a, b in zip(cuts, [*cuts[1:], len(part)]):
            out.append(_block(int(part[a]), int(part[a]), signature[a:b].astype(np.uint32), doc[a:b], spare[a:b]))
        types = [pa.int32() if t == "int" else pa.binary() for t in _BLOCK.values()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), types)], names=list(_BLOCK))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            batch = batch.filter(pa.array(maybe_in(wanted.value, batch.column("key").to_numpy())))
            for piece in slices(batch, "text"):
                signature, doc, spare = signatures(*_joined_sets(piece.column("text")))
                if len(signature):
                    held.append((signature, piece.column("doc_id").to_numpy()[doc], spare.astype(np.int32)))
                    count += len(signature)
                if count > FLUSH:
                    yield blocks(held)
                    count = 0
        if held:
            yield blocks(held)
    return run


def _shared(table: pa.Table) -> pa.Table:
    """The signatures of one part that several documents have, and those known to be."""
    parts = table.column("part").to_numpy()

    def column(name: str, kind: type, rows: np.ndarray) -> np.ndarray:
        return np.frombuffer(b"".join(v.as_buffer() for v in table.column(name).filter(pa.array(rows))), kind)

    out = []
    for rows, kind in ((parts < 0, np.uint64), (parts >= 0, np.uint32)):
        signature, counts = column("signatures", kind, rows), column("counts", np.int32, rows)
        order = np.arange(len(signature))
        if kind is np.uint32:
            # All rows of a key with a part have the same one.
            order = np.argsort(signature, kind="stable")
            signature = signature[order]
            again = signature[1:] == signature[:-1]
            several = np.append(again, False)[: len(order)] | np.append(False, again)[: len(order)]
            order, signature = order[several], signature[several].astype(np.uint64) | np.uint64(int(parts.max()) << 32 if rows.any() else 0)
        entry = np.searchsorted(np.cumsum(counts), order, "right")
        out.append((signature, column("docs", np.int64, rows)[entry], column("spares", np.int32, rows)[entry]))
    signature, doc, spare = (np.concatenate(x) for x in zip(*out))
    return pa.table({"bucket": signature.view(np.int64), "node": doc, "spare": spare})


def _may_be_similar(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether sketches with their sizes leave it open that the sets are similar."""
    small, large = (f(x[..., -1], y[..., -1]).astype(np.int64) for f in (np.minimum, np.maximum))
    differ = np.bitwise_count(x[..., :-1] ^ y[..., :-1]).sum(axis=-1, dtype=np.int64)
    return (100 * small >= PERCENT * large) & (differ * (100 + PERCENT) <= (small + large) * (100 - PERCENT))


def _starts(rows: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Where each run of rows with equal keys begins."""
    columns = [rows.column(k).to_numpy() for k in keys]
    return np.append(0, np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1)


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Sorted rows again, in batches that never cut a run of equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            rows = pa.concat_batches([*held, batch])
            last = int(_starts(rows, keys)[-1])
            if last:
                yield rows.slice(0, last)
            held = [rows.slice(last)]
    yield from held


def _possible_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of different components in two blocks that sizes and sketches don't rule
    out. All groups of a batch are compared at once: each row with the next one of its
    group, then with the one after that, and so on."""
    keys = ["bucket", "i", "j"]
    for rows in _whole_groups(batches, keys):
        nodes, parts, blocks = (rows.column(c).to_numpy() for c in ("node", "component", "block"))
        one_block = rows.column("i").to_numpy() == rows.column("j").to_numpy()
        sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(len(nodes), SKETCH_LONGS + 1)
        ends = np.append(_starts(rows, keys)[1:], len(nodes))
        following = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(nodes)) - 1
        x, step = np.flatnonzero(following), 1
        while len(x):
            y = x + step
            meet = (parts[x] != parts[y]) & (one_block[x] | (blocks[x] != blocks[y]))
            a, b = x[meet], y[meet]
            near = _may_be_similar(sketch[a], sketch[b])
            a, b = nodes[a[near]], nodes[b[near]]
            if len(a):
                yield pair_batch(np.column_stack([np.minimum(a, b), np.maximum(a, b)]))
            step += 1
            x = x[following[x] >= step]


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b, their sketches x, y) that sizes and sketches don't rule out."""
    for batch in batches:
        x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(-1, SKETCH_LONGS + 1) for c in "xy")
        yield batch.select(["a", "b"]).filter(pa.array(_may_be_similar(x, y)))


def _rarest(members: DataFrame) -> DataFrame:
    """Of signatures (bucket, node, spare, component) shared across components, those in which a
    document can meet a partner for the first time: all but its ``spare`` most common."""
    groups = members.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy("node", "spare")
    return (
        members.join(groups.where("x <> y").select("bucket", "n"), "bucket")
        .withColumn("left", F.count(F.lit(1)).over(own)).where("left > spare")
        .withColumn("place", F.row_number().over(own.orderBy("n", "bucket"))).where("place <= left - spare")
        .select(F.lit(0).alias("band"), "bucket", "node", "component").distinct()
    )


def _nearest(shared: DataFrame) -> DataFrame:
    """(a, b): for each document b the one it meets most often among the smallest of its signatures."""
    least = shared.groupBy("bucket").agg(F.min("node").alias("a"))
    met = shared.join(least, "bucket").where("node <> a").groupBy("node", "a").agg(F.count(F.lit(1)).alias("times"))
    return met.groupBy("node").agg(F.max_by("a", F.struct("times", -F.col("a"))).alias("a")).select("a", F.col("node").alias("b"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Words are runs of non-space characters with A-Z lower-cased; a text of fewer
    than five words is one shingle, a null or blank text has none and links with
    nothing. ``component_id`` is the smallest doc_id reachable through similar
    documents. Rows that share a doc_id share its links; a row without doc_id is
    counted but not linked, and its component_id is null. Other columns of
    ``docs`` are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "similar-documents")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs.mapInArrow(_contents, "doc_id bigint, size bigint, c1 bigint, c2 bigint, sketch binary").write.parquet(f"{folder}/contents")
    contents = spark.read.parquet(f"{folder}/contents")
    # One document stands for all with the same set.
    content = ["size", "c1", "c2"]
    firsts = contents.where("size > 0 AND doc_id IS NOT NULL").groupBy(*content).agg(F.min("doc_id").alias("node"), F.max("doc_id").alias("last"))
    firsts.write.parquet(f"{folder}/firsts")
    firsts = spark.read.parquet(f"{folder}/firsts")
    copies = contents.join(firsts.where("node < last"), content).where("doc_id <> node").select(F.col("node").alias("a"), F.col("doc_id").alias("b"))

    parts = max((firsts.agg(F.sum("size")).first()[0] or 0) // PART_SHINGLES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    wanted = spark.sparkContext.broadcast(key_filter(firsts.select(F.xxhash64("node"))))
    docs.where("doc_id IS NOT NULL").select("doc_id", "text", F.xxhash64("doc_id").alias("key")).mapInArrow(
        _signature_blocks(parts, wanted), ", ".join(f"{n} {t}" for n, t in _BLOCK.items())
    ).groupBy("key").applyInArrow(_shared, "bucket bigint, node bigint, spare int").write.parquet(f"{folder}/shared")
    wanted.destroy()
    shared = spark.read.parquet(f"{folder}/shared")

    # Rows that share an id may differ in size; this one only sets the number of blocks.
    sizes = firsts.groupBy("node").agg(F.max("size").alias("size"))
    sketched = contents.where("size > 0").select(F.col("doc_id").alias("node"), "sketch").distinct()

    def confirmed(pairs: DataFrame, step: str) -> DataFrame:
        return confirmed_links(docs, pairs.join(sizes.withColumnRenamed("node", "b"), "b").select("a", "b", "size"), f"{folder}/{step}", SHINGLE_WORDS, PERCENT)

    _nearest(shared).join(sketched.toDF("a", "x"), "a").join(sketched.toDF("b", "y"), "b").mapInArrow(
        _possible, "a bigint, b bigint").distinct().write.parquet(f"{folder}/near")
    found = components(confirmed(spark.read.schema("a bigint, b bigint").parquet(f"{folder}/near"), "nearest"))
    _rarest(shared.join(found, "node", "left").select("bucket", "node", "spare", F.coalesce("component", "node").alias("component"))).join(
        sizes, "node").write.parquet(f"{folder}/rarest")
    in_blocks(spark.read.parquet(f"{folder}/rarest"), sketched).mapInArrow(_possible_pairs, "a bigint, b bigint").distinct().write.parquet(f"{folder}/pairs")
    pairs = spark.read.schema("a bigint, b bigint").parquet(f"{folder}/pairs")
    # One partner for each document first; then only pairs that would still join groups.
    joined = lambda found: found.select(F.col("component").alias("a"), F.col("node").alias("b"))
    found = components(joined(found).unionByName(confirmed(pairs.groupBy("b").agg(F.min("a").alias("a")), "first")))
    group = lambda n: F.coalesce(f"{n}_of", n)
    rest = pairs.join(found.toDF("a", "a_of"), "a", "left").join(found.toDF("b", "b_of"), "b", "left").where(group("a") != group("b"))
    links = joined(found).unionByName(confirmed(rest.select("a", "b"), "rest"))

    found = components(copies.unionByName(links)).withColumnRenamed("node", "doc_id")
    return contents.select("doc_id", F.col("size").alias("n_shingles")).join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and near-duplicate group of every document in ``documents``."""
    return similar_documents(read_table(spark, data_dir, "documents"))
