"""Landed API responses stored as JSON lines, read with fixed nested schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.messages import TIMESTAMP_READ, TIMESTAMP_TEXT
from quarry.operators.social import PROFILE_SCHEMA, VIDEO_LIST_SCHEMA

JSON_READ = {"mode": "PERMISSIVE", "timestampFormat": TIMESTAMP_READ + "XXX", "timeZone": "UTC"}
JSON_WRITE = {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_TEXT + "XXX", "timeZone": "UTC"}


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PROFILE_SCHEMA).options(**JSON_READ).json(path)


def read_video_lists(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VIDEO_LIST_SCHEMA).options(**JSON_READ).json(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**JSON_WRITE).json(path)


def payload_overview(profiles: DataFrame, video_lists: DataFrame) -> DataFrame:
    """One row per landed response: kind, username, collected_at, the profile's
    user id, and the length of a video list."""
    p = profiles.select(
        F.lit("profile").alias("kind"), "username", "collected_at",
        F.col("userInfo.user.id").alias("user_id"), F.lit(None).cast("int").alias("n_videos"),
    )
    v = video_lists.select(
        F.lit("videos").alias("kind"), "username", "collected_at", F.lit(None).cast("string").alias("user_id"),
        F.size("videos").alias("n_videos"),
    ).withColumn("n_videos", F.when(F.col("n_videos") >= 0, F.col("n_videos")).cast("int"))
    return p.unionByName(v)
