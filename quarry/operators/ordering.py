"""Positions in a global order without funnelling rows through one task.

A window with ``orderBy`` but no ``partitionBy`` moves every row to a single
partition. These helpers instead range-partition the rows, count each range,
turn the per-range totals (one row per partition, a proven-small table) into
offsets, and number rows inside each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

ID_CHUNK = 100_000


def with_offsets(df: DataFrame, order: list[Column], weight: str | None = None,
                 out: str = "offset", group: str | None = None) -> DataFrame:
    """Add ``out`` = total weight (row count when ``weight`` is None) of all rows
    strictly before each row in ``order``; with ``group`` (a column of few
    distinct values) the running total restarts in every group. ``order``
    (within a group) must be a total order."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = F.col(weight) if weight else F.lit(1).cast("bigint")
    keys = [F.col(group).asc_nulls_first()] + list(order) if group else list(order)
    by = ["_range", group] if group else ["_range"]
    ranged = (
        df.repartitionByRange(parts, *keys)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_w", w.cast("bigint"))
        .checkpoint(eager=True)
    )
    per_range = ranged.groupBy(*by).agg(F.sum("_w").alias("_range_total"))
    # One row per range partition (and group): tiny by construction.
    earlier = Window.partitionBy(*by[1:]).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_range.withColumn("_range_start", F.sum("_range_total").over(earlier)).select(
        *by, F.coalesce("_range_start", F.lit(0)).cast("bigint").alias("_range_start")
    )
    inside = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(starts), by)
        .withColumn(out, F.col("_range_start") + F.coalesce(F.sum("_w").over(inside), F.lit(0)))
        .drop("_range", "_range_start", "_w")
    )


def expand_counted_rows(keys: DataFrame, count: str, offset: str, id_col: str) -> DataFrame:
    """One output row per unit of ``count`` with consecutive ids
    ``offset + 1 .. offset + count``; hot keys are cut into chunks of at most
    ``ID_CHUNK`` ids before exploding so no task expands a whole hot key."""
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = keys.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col(count) / ID_CHUNK) - 1))
    ).withColumn("_lo", F.col(offset) + F.col("_chunk") * ID_CHUNK + 1).withColumn(
        "_hi", F.least(F.col(offset) + F.col(count), F.col("_lo") + ID_CHUNK - 1)
    )
    return (
        chunks.repartition(parts)
        .withColumn(id_col, F.explode(F.sequence("_lo", "_hi")))
        .drop("_chunk", "_lo", "_hi", count, offset)
    )
