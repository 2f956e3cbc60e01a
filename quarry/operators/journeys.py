"""What users looked at before they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.timeparts import utc_hour


def with_next_purchase(events: DataFrame) -> DataFrame:
    """Add ``bought_at``: the time of the same user's first purchase at or after
    each event, NULL when none follows.

    A user's events are searched hour by hour, so that a very busy user is spread
    over many tasks. Where no purchase follows within the hour, the first purchase
    of a later hour is taken from a table with one row per user and hour.
    """
    hourly = events.withColumn("_hour", utc_hour(F.col("event_time"))).withColumn(
        "_purchase", F.when(F.col("event_type") == "purchase", F.col("event_time")))
    # Latest first: a running minimum then covers the event itself, its ties and all that follows.
    following = Window.partitionBy("user_id", "_hour").orderBy(F.col("event_time").desc())
    later = Window.partitionBy("user_id").orderBy(F.col("_hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = hourly.groupBy("user_id", "_hour").agg(F.min("_purchase").alias("_first")).select(
        "user_id", "_hour", F.min("_first").over(later).alias("_later"))
    return (
        hourly.withColumn("_next", F.min("_purchase").over(following))
        .join(hours, ["user_id", "_hour"])
        .withColumn("bought_at", F.coalesce("_next", "_later"))
        .drop("_hour", "_purchase", "_next", "_later")
    )


def purchase_journeys(events: DataFrame) -> DataFrame:
    """For every purchase the views and clicks of the same user since the purchase
    before. ``events`` holds each event once. Purchases at the same time share a
    journey; events without a user belong to none."""
    known = events.where(F.col("user_id").isNotNull() & F.col("event_type").isin("view", "click", "purchase"))
    known = known.select("event_id", "user_id", "event_type", "event_time", "content_id", "amount")
    steps = with_next_purchase(known).where("event_type <> 'purchase' AND bought_at IS NOT NULL")
    last = F.max(F.when(F.col("content_id").isNotNull(), F.struct("event_time", "event_id", "content_id")))
    journeys = steps.groupBy("user_id", F.col("bought_at").alias("event_time")).agg(
        F.count_if(F.col("event_type") == "view").alias("views"), F.count_if(F.col("event_type") == "click").alias("clicks"),
        F.min("event_time").alias("journey_start"), last.alias("last"))
    purchases = known.where("event_type = 'purchase'").select("event_id", "user_id", "event_time", "amount")
    return purchases.join(journeys, ["user_id", "event_time"], "left").select(
        "event_id", "user_id", "event_time", "amount", F.coalesce("views", F.lit(0)).alias("views"),
        F.coalesce("clicks", F.lit(0)).alias("clicks"), "journey_start", F.col("last.content_id").alias("last_content_id"))
