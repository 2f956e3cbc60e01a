"""Connected components of an edge table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def _all_stars(edges: DataFrame) -> bool:
    """Whether each larger end ``a`` has one edge, and is no other edge's smaller end."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    counts = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return counts.where("up + down > 1 AND up > 0").count() == 0


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b, both bigint).

    ``component`` is the smallest node reachable. Every pass points nodes at the
    smallest neighbour, first among larger ones, then among smaller ones, and
    writes the edge table to the checkpoint folder; the number of passes grows
    with the logarithm of the longest path. Edges that lead straight to the
    smallest node need no pass. The edges of one node meet in one task, which
    sorts them and can spill them.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    least = F.min("b").over(Window.partitionBy("a"))
    while not _all_stars(edges):
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        large = both.select("a", "b", F.least("a", least).alias("m")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = large.select("a", "b", least.alias("m"))
        edges = small.select(F.inline(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b"))))).where("a <> b").distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
