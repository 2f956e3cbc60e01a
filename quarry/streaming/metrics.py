"""The hourly video metrics table kept current from the message stream.

Each micro-batch reduces its rows to the latest per (video_id, hour), merges
them with the stored rows of the months it touches, and replaces only those
month partitions. The merge takes the row with the latest collected_at (then
partition and offset), so replaying a batch changes nothing and late rows
update their own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.timeparts import month_label, utc_date, utc_hour
from quarry.operators.social import route_messages
from quarry.sources.tables import overwrite_partitions, table_exists, write_table
from quarry.streaming.events import run_to_end

METRIC_COLUMNS = ["video_id", "hour", "like_count", "comment_count", "view_count", "share_count", "collected_at"]
_ORDER = ["collected_at", "partition", "offset"]


def metric_rows(records: DataFrame) -> DataFrame:
    """Routed video messages as hourly observations with their month."""
    routed = route_messages(records, keep=["partition", "offset"]).where(
        F.col("id").isNotNull() & F.col("collected_at").isNotNull()
    )
    return routed.select(
        F.col("id").alias("video_id"), utc_hour(F.col("collected_at")).alias("hour"),
        "like_count", "comment_count", "view_count", "share_count", "collected_at", "partition", "offset",
    ).withColumn("month", month_label(utc_date(F.col("hour"))))


def latest_per_hour(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("month", "video_id", "hour").agg(
        F.max(F.struct(*_ORDER, "like_count", "comment_count", "view_count", "share_count")).alias("r")
    )
    return best.select(
        "month", "video_id", "hour", "r.like_count", "r.comment_count", "r.view_count", "r.share_count",
        "r.collected_at", "r.partition", "r.offset",
    )


def upsert_hourly(batch: DataFrame, batch_id: int, table: str) -> None:
    spark = batch.sparkSession
    fresh = latest_per_hour(batch).persist()
    months = [r["month"] for r in fresh.select("month").distinct().collect()]
    if not months:
        fresh.unpersist()
        return
    merged = fresh
    if table_exists(spark, table):
        stored = spark.read.parquet(table).where(F.col("month").isin(months))
        merged = latest_per_hour(stored.unionByName(fresh))
    # The merge reads the partitions it replaces, so it is staged first.
    staged = f"{table}_staging/batch={batch_id}"
    write_table(merged, staged)
    fresh.unpersist()
    overwrite_partitions(spark.read.parquet(staged), table, ["month"], sort_within=["video_id", "hour"])


def hourly_metrics_query(records: DataFrame, table: str, checkpoint: str) -> None:
    # Few large files are read by few tasks; the messages are dealt out before they are parsed.
    each = lambda df, bid: upsert_hourly(metric_rows(df.hint("rebalance")), bid, table)
    run_to_end(records.writeStream.foreachBatch(each), checkpoint)


def read_hourly_metrics(spark, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*METRIC_COLUMNS)
