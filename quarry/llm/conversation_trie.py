"""Prefix trie of conversations: which beginnings are shared, and what sharing saves.

A node is a distinct sequence of first turns. Totals of subtrees are computed by
time-forward processing: nodes are sorted by reverse level order, and each
passes its totals to its parent through a priority queue, whose order is the
order in which the nodes come. The trie is cut into shards first. Nodes with
many conversations form the top; every subtree below it lies within one shard
and is processed there. Its root then passes its totals to the top, which is
small and is processed last, in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import new_run_dir
from quarry.sources.tables import read_table

#: A node with more conversations than this belongs to the top of the trie ...
SHARD_CONVERSATIONS = 2_000
#: ... or with more, where the top would get larger than this: one task processes it.
TOP_NODES = 500_000
#: Turns of a conversation that are numbered in one go; longer ones are spread over tasks.
CHUNK = 4_096

KEY, PARENT, SHARD = ["k1", "k2"], ["p1", "p2"], ["s1", "s2"]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _running(df: DataFrame, group: str, chunk: F.Column, order: list[str], sums: dict[str, F.Column], combine) -> DataFrame:
    """Add running totals within ``group``, chunk by chunk. Only one row for each
    chunk is ordered by whole groups, so a very long group keeps many tasks busy."""
    df = df.withColumn("_chunk", chunk)
    inside = Window.partitionBy(group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = df.groupBy(group, "_chunk").agg(*(combine(c).alias(f"_{n}") for n, c in sums.items()))
    chunks = chunks.select(group, "_chunk", *(F.coalesce(combine(F.col(f"_{n}")).over(before), F.lit(0)).alias(f"_{n}") for n in sums))
    return df.select("*", *(combine(c).over(inside).alias(n) for n, c in sums.items())).join(chunks, [group, "_chunk"]).drop("_chunk")


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, h1, h2, chars) of every turn: its place from 1, two hashes of
    role and text, and the length of the text.

    Turns are ordered by ``turn``, null first, and equal ones by role and text. A
    null role or text counts as empty; a row without conv_id belongs nowhere.
    """
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    chunk = F.coalesce(F.floor(F.col("turn") / CHUNK), F.lit(-2**62))
    turns = _running(turns, "conv_id", chunk, [F.col("turn").asc_nulls_first(), "role", "text"], {"place": F.lit(1)}, F.sum)
    return turns.select("conv_id", (F.col("place") + F.col("_place")).alias("place"), F.xxhash64("role", "text").alias("h1"),
                        F.xxhash64(F.lit("2"), "text", "role").alias("h2"), F.length("text").cast("bigint").alias("chars"))


def with_shared_heads(turns: DataFrame) -> DataFrame:
    """Numbered turns of conversations that start alike: the first 0 to 5 turns of
    each are those of the first conversation in its block of 100 ids. The number
    follows from the id. Conversations left without turns have one row with place 0."""
    h = F.pmod(F.crc32(F.col("conv_id").cast("string").cast("binary")), F.lit(6)).cast("int")
    convs = turns.select("conv_id").distinct().select("conv_id", (F.col("conv_id") - F.pmod("conv_id", F.lit(100))).alias("base"), h.alias("h"))
    heads = turns.where("place <= 5").withColumnRenamed("conv_id", "base")
    lengths = heads.groupBy("base").agg(F.max("place").alias("length"))
    convs = convs.join(lengths, "base", "left").withColumn("taken", F.least("h", F.coalesce("length", F.lit(0))))
    first = convs.select("conv_id", "base", "taken").join(heads, "base").where("place <= taken").select(*turns.columns)
    own = turns.join(convs.select("conv_id", "h", "taken"), "conv_id").where("place > h")
    own = own.withColumn("place", F.col("place") - F.col("h") + F.col("taken")).select(*turns.columns)
    none = F.lit(0).cast("bigint")
    empty = convs.select("conv_id", *(none.alias(c) for c in turns.columns[1:]))
    return first.unionByName(own).unionByName(empty)


def _pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of all subtrees, for nodes that come shard by shard in reverse level
    order. The queue holds at most the nodes of two levels of one subtree."""
    queue: list[tuple] = []
    for batch in batches:
        names = ["depth", *KEY, *PARENT, *SHARD, "n_convs", "chars", "n_children", "n_leaves", "saved_tokens"]
        totals = []
        for depth, k1, k2, p1, p2, s1, s2, n, chars, children, leaves, saved in zip(*(batch.column(c).to_pylist() for c in names)):
            while queue and queue[0][:3] == (-depth, k1, k2):
                *_, more, below = heappop(queue)
                children, leaves, saved = children + 1, leaves + more, saved + below
            leaves, saved = leaves or 1, saved + (n - 1) * chars
            totals.append((children, leaves, saved))
            if (k1, k2) != (s1, s2):
                heappush(queue, (1 - depth, p1, p2, leaves, saved))
        for name, values in zip(names[-3:], zip(*totals) if totals else [()] * 3):
            batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(values, pa.int64()))
        yield batch


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, from rows sorted by node and id."""
    node, digest = None, None
    for batch in batches:
        k1, k2, ids = (batch.column(c).to_numpy() for c in (*KEY, "conv_id"))
        starts = np.flatnonzero(np.append(True, (k1[1:] != k1[:-1]) | (k2[1:] != k2[:-1]))[: len(ids)])
        done = []
        for a, b in zip(starts, np.append(starts[1:], len(ids))):
            text = ",".join(map(str, ids[a:b].tolist())).encode()
            if (k1[a], k2[a]) == node:
                digest.update(b"," + text)
            else:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (k1[a], k2[a]), hashlib.sha256(text)
        yield _digest_rows(done)
    if node is not None:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                      names=[*KEY, "ends_sha256"])


def prefix_trie(turns: DataFrame, shard_conversations: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, place, h1, h2, chars); a row
    with place 0 stands for a conversation as such.

    Columns: conv_id (smallest member), depth, parent_conv_id (the parent's, null
    for the root), n_convs, n_children, n_leaves, saved_tokens (characters that need
    not be stored or processed again below here) and ends_sha256 (of the sorted ids
    of the conversations that end here). No conversations give no node.
    """
    spark = turns.sparkSession
    folder = new_run_dir(spark, "conversation-trie")
    # A node's key combines the hashes of its turns with their places by exclusive or;
    # without the last turn's hash it is the parent's key.
    turns = turns.withColumn("e1", F.when(F.col("place") > 0, F.xxhash64("h1", "place")).otherwise(0)).withColumn(
        "e2", F.when(F.col("place") > 0, F.xxhash64("place", "h2")).otherwise(0))
    sums = {"k1": F.col("e1"), "k2": F.col("e2")}
    path = _running(turns, "conv_id", F.floor(F.col("place") / CHUNK), ["place"], sums, F.bit_xor)
    path = path.select("conv_id", F.col("place").alias("depth"), *(F.col(k).bitwiseXOR(F.col(f"_{k}")).alias(k) for k in KEY), "e1", "e2", "chars")
    path.write.parquet(f"{folder}/paths")
    path = spark.read.parquet(f"{folder}/paths")

    limit = max(shard_conversations, path.count() // TOP_NODES)
    top_keys = path.groupBy(*KEY).count().where(F.col("count") > limit).select(*KEY, F.lit(True).alias("top"))
    marked = path.join(top_keys, KEY, "left").withColumn("top", F.col("top").isNotNull() | (F.col("depth") == 0))
    # The first node of a conversation below the top is the root of its shard.
    roots = marked.where("NOT top").groupBy("conv_id").agg(F.min(F.struct("depth", *KEY)).alias("r")).select(
        "conv_id", F.col("r.k1").alias("r1"), F.col("r.k2").alias("r2"))
    below = marked.where("NOT top").join(roots, "conv_id")
    none = F.lit(0).cast("bigint")

    def nodes(rows: DataFrame, shard: list) -> DataFrame:
        return rows.groupBy("depth", *KEY).agg(
            F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("chars").alias("chars"),
            F.min("e1").alias("e1"), F.min("e2").alias("e2"), *(s.alias(n) for s, n in zip(shard, SHARD))
        ).withColumns({p: F.col(k).bitwiseXOR(F.col(e)) for p, k, e in zip(PARENT, KEY, ("e1", "e2"))}).drop("e1", "e2")

    def subtree_totals(rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(*SHARD, F.col("depth").desc(), *KEY).mapInArrow(_pass_up, rows.schema)

    shards = nodes(below, [F.min("r1"), F.min("r2")]).withColumns({c: none for c in ("n_children", "n_leaves", "saved_tokens")})
    subtree_totals(shards.repartition(*SHARD)).write.parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")
    is_root = (F.col("k1") == F.col("s1")) & (F.col("k2") == F.col("s2"))
    passed = shards.where(is_root).groupBy(*PARENT).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    top = nodes(marked.where("top"), [F.min(none), F.min(none)]).join(passed.toDF(*KEY, *passed.columns[2:]), KEY, "left").fillna(0)
    subtree_totals(top.select(*shards.columns).coalesce(1)).write.parquet(f"{folder}/top")
    top = spark.read.parquet(f"{folder}/top")

    # Nodes below the top have parents of bounded size in their shard, or one of the few top nodes.
    parents = lambda df: df.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    inner = shards.where(~is_root).join(parents(shards), [*PARENT, "depth"])
    outer = shards.where(is_root).unionByName(top).join(F.broadcast(parents(top)), [*PARENT, "depth"], "left")
    last = path.groupBy("conv_id").agg(F.max(F.struct("depth", *KEY)).alias("l")).select("conv_id", "l.k1", "l.k2")
    ends = last.repartition(*KEY).sortWithinPartitions(*KEY, "conv_id").mapInArrow(_digests, "k1 bigint, k2 bigint, ends_sha256 string")
    return inner.unionByName(outer).join(ends, KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))


def shared_beginnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of the table ``conversations``, its conversations given shared heads."""
    return prefix_trie(with_shared_heads(numbered_turns(read_table(spark, data_dir, "conversations"))))
