"""Daily gains of creators, from cumulative counters of repeated fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.cleaning import epoch_seconds
from quarry.functions.timeparts import utc_date
from quarry.operators.social import video_entries

#: Counters of a list entry and the gains made from them.
VIDEO_GAINS = {"playCount": "views_gain", "diggCount": "likes_gain", "commentCount": "comments_gain", "shareCount": "shares_gain"}
GAINS = ["followers_gain", *VIDEO_GAINS.values()]


def _previous(column: str, *keys: str) -> F.Column:
    """The last value before this fetch that is not NULL."""
    earlier = Window.partitionBy(*keys).orderBy("collected_at").rowsBetween(Window.unboundedPreceding, -1)
    return F.last(column, ignorenulls=True).over(earlier)


def follower_gains(profiles: DataFrame) -> DataFrame:
    """Per fetch: its follower count and the difference to the one before."""
    fetches = profiles.groupBy("username", "collected_at").agg(F.max("userInfo.stats.followerCount").alias("followers"))
    return fetches.withColumn("followers_gain", F.col("followers") - _previous("followers", "username"))


def video_gains(video_lists: DataFrame) -> DataFrame:
    """Per fetch and video: how far each counter moved since its value before.

    A counter's first value counts whole when the video is younger than the
    account's first fetched list: all of it was gained while we watched. An older
    video's first value gives no gain.
    """
    lists = video_lists.select("username", "collected_at", "videos")
    watched = lists.groupBy("username").agg(F.min("collected_at").alias("watched_since"))
    seen = video_entries(lists).where("v.id IS NOT NULL").groupBy("username", F.col("v.id").alias("id"), "collected_at").agg(
        *(F.max(f"v.stats.{c}").alias(c) for c in VIDEO_GAINS),
        F.min(F.timestamp_seconds(epoch_seconds(F.col("v.createTime")))).alias("created"))
    video = Window.partitionBy("username", "id")
    seen = seen.join(watched, "username").withColumn("is_new", F.min("created").over(video) > F.col("watched_since"))
    gains = (
        (F.col(c) - F.coalesce(_previous(c, "username", "id"), F.when(F.col("is_new"), F.lit(0)))).alias(g)
        for c, g in VIDEO_GAINS.items())
    return seen.select("username", "collected_at", *gains)


def creator_daily_growth(profiles: DataFrame, video_lists: DataFrame) -> DataFrame:
    """Followers and gains per account and UTC day with a fetch. A day's gains are
    NULL when no counter could be compared; falling counters give negative gains."""
    parts = [follower_gains(profiles), video_gains(video_lists), video_lists.select("username", "collected_at").distinct()]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    latest = F.max(F.when(F.col("followers").isNotNull(), F.struct("collected_at", "followers")))
    return rows.groupBy("username", utc_date(F.col("collected_at")).alias("day")).agg(
        latest.alias("last"), *(F.sum(g).alias(g) for g in GAINS)).select(
        "username", "day", F.col("last.followers").alias("followers"), *GAINS)
