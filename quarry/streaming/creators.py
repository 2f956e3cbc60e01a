"""Creator tables kept current from the topic.

* ``engagement_windows_query``: engagement per creator and hour. The latest
  state of every video in its hour goes into a store partitioned by hour, and
  the windows of the hours that a micro-batch touches are rebuilt from it.
* ``scoreboard_query``: one table of profiles and one of videos, each with the
  newest message per id. ``creator_scoreboard`` puts them together.

Both keep the newest message by its own time, then by its place in the topic.
So neither the order of arrival nor a replayed batch changes a result. Few large
files are read by few tasks, so messages are dealt out before they are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.messages import USER_FIELDS, VIDEO_FIELDS
from quarry.functions.timeparts import utc_date, utc_hour_of_day
from quarry.operators import social as SO
from quarry.sources.tables import overwrite_partitions, replace_partitions
from quarry.streaming.events import run_to_end

PLACE = ["partition", "offset"]
COUNTERS = ["like_count", "comment_count", "share_count", "view_count"]
#: Ids are dealt over this many partitions of a keyed table; a batch rewrites those it touches.
KEY_PARTITIONS = 16


# ---------------------------------------------------------------- hourly windows


def _with_hour(df: DataFrame, time: str) -> DataFrame:
    hour = F.lpad(utc_hour_of_day(F.col(time)).cast("string"), 2, "0")
    return df.withColumn("hour", F.concat_ws("T", utc_date(F.col(time)).cast("string"), hour))


def update_windows(messages: DataFrame, states: str, windows: str) -> None:
    """Add a batch of topic records to the video states, and rebuild the windows
    of its hours. Other hours are neither read nor written."""
    spark = messages.sparkSession
    routed = SO.route_messages(messages.hint("rebalance"), keep=PLACE).dropna(subset=["id", "user_id", "collected_at"])
    newest = SO.newest_rows(_with_hour(routed, "collected_at"), ["hour", "user_id", "id"], ["collected_at", *PLACE])
    newest = newest.select("user_id", "id", "collected_at", *PLACE, *COUNTERS, "hour").persist()
    # One label for each hour that the batch spans.
    hours = [r["hour"] for r in newest.select("hour").distinct().collect()]
    if hours:
        newest.hint("rebalance", "hour").write.mode("append").partitionBy("hour").parquet(states)
        touched = spark.read.parquet(states).where(F.col("hour").isin(hours))
        fresh = SO.creator_engagement_windows(touched)
        overwrite_partitions(_with_hour(fresh, "window_start"), windows, ["hour"], sort_within=["user_id"])
    newest.unpersist()


def engagement_windows_query(records: DataFrame, states: str, windows: str, checkpoint: str) -> None:
    run_to_end(records.writeStream.foreachBatch(lambda df, _id: update_windows(df, states, windows)), checkpoint)


def read_windows(spark: SparkSession, windows: str) -> DataFrame:
    return spark.read.parquet(windows).drop("hour")


# ---------------------------------------------------------------- scoreboard


def upsert_newest(rows: DataFrame, table: str, batch_id: int, time: str, partitions: int = KEY_PARTITIONS) -> None:
    """Merge rows into a table that holds the newest row per ``id`` (by ``time``,
    then place in the topic). Only the partitions of the batch's ids are rewritten."""
    keyed = rows.where("id IS NOT NULL").withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(partitions)).cast("int"))
    newest = lambda df: SO.newest_rows(df, ["bucket", "id"], [time, *PLACE])
    fresh = newest(keyed).persist()
    replace_partitions(fresh, table, "bucket", f"{table}_staging/batch={batch_id}",
                       lambda stored, fresh: newest(stored.unionByName(fresh)))
    fresh.unpersist()


def update_creators(messages: DataFrame, batch_id: int, users: str, videos: str) -> None:
    """Bring the users and videos tables up to date with a batch of topic records."""
    messages = messages.hint("rebalance")
    upsert_newest(SO.route_user_messages(messages, keep=PLACE), users, batch_id, "updated_at")
    owned = SO.route_messages(messages, keep=PLACE).where("user_id IS NOT NULL")
    upsert_newest(owned, videos, batch_id, "collected_at")


def scoreboard_query(records: DataFrame, users: str, videos: str, checkpoint: str) -> None:
    run_to_end(records.writeStream.foreachBatch(lambda df, bid: update_creators(df, bid, users, videos)), checkpoint)


def read_creators(spark: SparkSession, users: str, videos: str) -> tuple[DataFrame, DataFrame]:
    """The users and videos tables, empty where no such message has come yet."""
    place = "partition int, offset bigint, bucket int"
    return (spark.read.schema(f"{USER_FIELDS}, {place}").parquet(users),
            spark.read.schema(f"{VIDEO_FIELDS}, {place}").parquet(videos))


def creator_scoreboard(users: DataFrame, videos: DataFrame) -> DataFrame:
    """Profile, video totals and engagement of every creator with a profile or a video."""
    totals = SO.engagement_totals(videos.groupBy("user_id"))
    profiles = users.select(F.col("id").alias("user_id"), "username", "display_name", "follower_count")
    return profiles.join(totals, "user_id", "full_outer").select(
        "user_id", "username", "display_name", "follower_count", F.coalesce("videos", F.lit(0)).alias("videos"),
        "likes", "comments", "shares", "views", "engagement")
