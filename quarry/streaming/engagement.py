"""Streaming jobs over the creator topic: scoring, sinks and the source.

The source subscribes to the topic. With Kafka it is the Kafka source; with a
folder topic it is a file stream over landed record files. "Latest" start is
resolved once, on the first start, as the highest offset per topic partition
already present; it is stored beside the checkpoint so a restart resumes
instead of re-resolving.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scoring import raw_engagement_score
from quarry.operators.social import VIDEO_COLUMNS, route_messages
from quarry.sources.topic import RECORD_SCHEMA, Topic
from quarry.streaming.events import run_to_end
from quarry.sources.tables import table_exists

SCORED_COLUMNS = ["partition", "offset", *VIDEO_COLUMNS, "engagement_score"]


def message_stream(spark: SparkSession, topic, starting: str = "earliest", checkpoint: str | None = None,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Records of the topic as a stream: key, value, topic, partition, offset, timestamp."""
    if isinstance(topic, Topic) and topic.is_kafka:
        return (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", starting)
            .options(**topic.options)
            .load()
        )
    folder = topic.folder if isinstance(topic, Topic) else str(topic)
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(folder)
    if starting != "latest":
        return stream
    if checkpoint is None:
        raise ValueError("a latest start needs the checkpoint folder to keep its offsets")
    start_path = f"{checkpoint}/starting_offsets"
    if not table_exists(spark, start_path):
        # One row per topic partition: a small, bounded table.
        (
            spark.read.schema(RECORD_SCHEMA).parquet(folder)
            .groupBy("partition").agg(F.max("offset").alias("start_offset"))
            .coalesce(1).write.parquet(start_path)
        )
    starts = spark.read.parquet(start_path)
    return (
        stream.join(F.broadcast(starts), "partition", "left")
        .where(F.col("start_offset").isNull() | (F.col("offset") > F.col("start_offset")))
        .drop("start_offset")
        .select("key", "value", "topic", "partition", "offset", "timestamp")
    )


def scored_messages(records: DataFrame) -> DataFrame:
    """Video messages with the unguarded engagement score, tagged by partition and offset."""
    routed = route_messages(records, keep=["partition", "offset"])
    return routed.withColumn(
        "engagement_score",
        raw_engagement_score(F.col("like_count"), F.col("comment_count"), F.col("share_count"), F.col("view_count")),
    ).select(*SCORED_COLUMNS)


def append_sink_query(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet folder through the exactly-once file sink."""
    writer = stream.writeStream.format("parquet").option("path", path).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_to_end(writer, checkpoint)


def write_batch_once(batch: DataFrame, batch_id: int, table: str, jdbc_url: str | None = None,
                     jdbc_table: str | None = None, jdbc_properties: dict | None = None) -> None:
    """Append one micro-batch so that a replayed batch id adds nothing.

    Committed batch ids are recorded in ``<table>_batches`` after the rows are
    written, and a batch whose id is recorded is skipped. In a folder table
    the rows land in the batch's own ``batch_id`` partition with dynamic
    overwrite, so a batch that failed between writing and recording replaces
    its own rows when retried. In a database, a retry appends only the rows that
    the table does not have for this batch.
    """
    spark = batch.sparkSession
    props = jdbc_properties or {}
    name = jdbc_table or table
    if jdbc_url:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        # Appending no rows creates the table before the first batch.
        rows.limit(0).write.mode("append").jdbc(jdbc_url, name, properties=props)
        stored = spark.read.jdbc(jdbc_url, name, properties=props)
        rows_not_stored(rows, stored, batch_id).write.mode("append").jdbc(jdbc_url, name, properties=props)
        return
    if batch_recorded(spark, table, batch_id):
        return
    write_batch_rows(batch, batch_id, table)
    record_batch(spark, table, batch_id)


def rows_not_stored(rows: DataFrame, stored: DataFrame, batch_id: int) -> DataFrame:
    """The rows of a batch that an earlier try has not written, by their place in the topic."""
    return rows.join(stored.where(F.col("batch_id") == batch_id).select("partition", "offset"), ["partition", "offset"], "left_anti").select(*rows.columns)


def batch_recorded(spark: SparkSession, table: str, batch_id: int) -> bool:
    log = f"{table}_batches"
    return table_exists(spark, log) and spark.read.parquet(log).where(F.col("batch_id") == batch_id).limit(1).count() > 0


def write_batch_rows(batch: DataFrame, batch_id: int, table: str) -> None:
    """The batch's rows into its own partition of a folder table, replacing it."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id").parquet(table)
    )


def record_batch(spark: SparkSession, table: str, batch_id: int) -> None:
    spark.createDataFrame([(batch_id,)], "batch_id bigint").coalesce(1).write.mode("append").parquet(f"{table}_batches")


def table_sink_query(stream: DataFrame, table: str, checkpoint: str, **jdbc) -> None:
    writer = stream.writeStream.foreachBatch(lambda df, bid: write_batch_once(df, bid, table, **jdbc))
    run_to_end(writer, checkpoint)
