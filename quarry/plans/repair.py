"""Bring the creator tables and the creator topic back in line.

A collection run stores new rows and then publishes them. One that stops in between
leaves rows that only one side knows: readers of the topic miss creators and videos,
or the tables miss what was announced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import social as SO
from quarry.session import new_run_dir
from quarry.sources.tables import write_table
from quarry.sources.topic import publish_messages, read_topic

PLACE = ["partition", "offset"]


def one_sided(users: DataFrame, videos: DataFrame, told_users: DataFrame, told_videos: DataFrame) -> DataFrame:
    """(entity, id, missing_in, seen_at) for ids that only the tables or only the topic
    hold. A user counts as seen at its latest time, a video at its first."""
    sides = [
        rows.where("id IS NOT NULL").select(
            F.lit(entity).alias("entity"), "id", F.col(time).alias("at"), F.lit(stored).alias("stored"))
        for entity, time, rows, stored in (
            ("user", "updated_at", users, True), ("video", "collected_at", videos, True),
            ("user", "updated_at", told_users, False), ("video", "collected_at", told_videos, False))]
    every = sides[0].unionByName(sides[1]).unionByName(sides[2]).unionByName(sides[3])
    return every.groupBy("entity", "id").agg(
        F.bool_or("stored").alias("in_table"), F.bool_and("stored").alias("only_table"), F.min("at").alias("first"), F.max("at").alias("last"),
    ).where("in_table = only_table").select(
        "entity", "id", F.when(F.col("in_table"), "topic").otherwise("table").alias("missing_in"),
        F.when(F.col("entity") == "user", F.col("last")).otherwise(F.col("first")).alias("seen_at"))


def first_messages(videos: DataFrame) -> DataFrame:
    """One row per video id: its earliest sighting, those without a time last."""
    rest = [c for c in videos.columns if c not in ("id", "collected_at", *PLACE)]
    order = F.struct(F.col("collected_at").isNull().alias("untimed"), "collected_at", *PLACE, *rest)
    first = videos.groupBy("id").agg(F.min(order).alias("_r"))
    return first.select("id", "_r.collected_at", *(F.col(f"_r.{c}").alias(c) for c in PLACE + rest))


def repair_topic_and_tables(spark: SparkSession, users_path: str, videos_path: str, topic) -> DataFrame:
    """Publish stored rows that the topic lacks, store what only the topic holds, and
    return what was missing where.

    A missing user is stored from its latest message, a missing video from its first.
    Rows that both sides hold are neither written nor published. After a repair that
    stopped midway, the next one finds what is left.
    """
    users, videos = spark.read.parquet(users_path), spark.read.parquet(videos_path)
    run = new_run_dir(spark, "topic-repair")
    # Messages are parsed once; later steps read their fields.
    records = read_topic(spark, topic)
    write_table(SO.route_user_messages(records, keep=PLACE), f"{run}/told_users")
    write_table(SO.route_messages(records, keep=PLACE), f"{run}/told_videos")
    told_users, told_videos = spark.read.parquet(f"{run}/told_users"), spark.read.parquet(f"{run}/told_videos")
    write_table(one_sided(users, videos, told_users, told_videos), f"{run}/missing")
    missing = spark.read.parquet(f"{run}/missing")

    def lacking(rows: DataFrame, entity: str, side: str) -> DataFrame:
        return rows.join(missing.where((F.col("entity") == entity) & (F.col("missing_in") == side)).select("id"), "id", "left_semi")

    # What goes into each side is settled before either side changes.
    write_table(SO.encode_messages(lacking(users, "user", "topic"), lacking(videos, "video", "topic")), f"{run}/to_publish")
    newest = SO.newest_rows(lacking(told_users, "user", "table"), ["id"], ["updated_at", *PLACE])
    write_table(newest.select(*SO.USER_COLUMNS), f"{run}/new_users")
    write_table(first_messages(lacking(told_videos, "video", "table")).select(*SO.VIDEO_COLUMNS), f"{run}/new_videos")
    publish_messages(spark.read.parquet(f"{run}/to_publish"), topic)
    for rows, path in (("new_users", users_path), ("new_videos", videos_path)):
        spark.read.parquet(f"{run}/{rows}").write.mode("append").parquet(path)
    return missing
