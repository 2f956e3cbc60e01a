"""The creator topic: Kafka when brokers are configured, else a folder.

A folder topic holds Parquet files with Kafka's record columns (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``), so the same
decoding runs on either. Publishing to Kafka asks for acknowledgement by all
in-sync replicas and retries a failed send up to three times; a folder
publish retries the whole write up to three times. A retried write may add
identical copies, which readers treat as one message.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISH_RETRIES = 3
RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


@dataclass
class Topic:
    """Where messages go: a Kafka topic, or a folder standing in for one."""

    name: str
    bootstrap_servers: str | None = None
    folder: str | None = None
    options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return bool(self.bootstrap_servers)


def _as_topic(target) -> Topic:
    return target if isinstance(target, Topic) else Topic(name="creators", folder=str(target))


def publish_messages(messages: DataFrame, target, retries: int = PUBLISH_RETRIES) -> None:
    """Write (key, value) text messages to the topic."""
    topic = _as_topic(target)
    records = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    if topic.is_kafka:
        (
            records.write.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("topic", topic.name)
            .option("kafka.acks", "all")
            .option("kafka.retries", str(retries))
            .options(**topic.options)
            .save()
        )
        return
    landed = records.select(
        "key", "value", F.lit(topic.name).alias("topic"),
        F.pmod(F.xxhash64("key"), F.lit(8)).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"), F.current_timestamp().alias("timestamp"),
    )
    for attempt in range(retries + 1):
        try:
            landed.write.mode("append").parquet(topic.folder)
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(2 ** attempt)


def read_topic(spark: SparkSession, target) -> DataFrame:
    """Batch read of everything on the topic."""
    topic = _as_topic(target)
    if topic.is_kafka:
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .options(**topic.options)
            .load()
        )
    return spark.read.schema(RECORD_SCHEMA).parquet(topic.folder)
