"""Hours in which tracked accounts were not collected."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.timeparts import utc_hour

HOUR_SECONDS = 3600


def collection_gaps(handles: DataFrame, profiles: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Unbroken runs of UTC hours in [start, end) without a successful profile fetch.

    ``handles`` has one column, handle. A fetch succeeds when its response has a user id;
    repeated rows of one fetch count once. ``failed_fetches`` counts the fetches
    within a gap. Only hours with a fetch are held, not every hour of every account:
    a gap lies between two collected hours, and the hours around the period count as
    collected for that.
    """
    hour = dt.timedelta(hours=1)
    edges = F.array(F.lit(start - hour), F.lit(end))
    accounts = handles.select("handle").distinct()
    found = F.col("userInfo.user.id").isNotNull()
    fetches = profiles.where((F.col("collected_at") >= F.lit(start)) & (F.col("collected_at") < F.lit(end))).groupBy(
        F.col("username").alias("handle"), "collected_at").agg(F.bool_or(found).alias("found"))
    hours = fetches.groupBy("handle", utc_hour(F.col("collected_at")).alias("hour")).agg(
        F.bool_or("found").alias("collected"), F.count(F.lit(1)).alias("fetches"))
    known = hours.join(accounts, "handle", "left_semi").unionByName(
        accounts.select("handle", F.explode(edges).alias("hour"), F.lit(True).alias("collected"), F.lit(0).cast("bigint").alias("fetches")))

    collected_hour = F.when(F.col("collected"), F.col("hour"))
    earlier = Window.partitionBy("handle").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    between = known.withColumn("after", F.max(collected_hour).over(earlier)).where("after IS NOT NULL").groupBy("handle", "after").agg(
        F.max(collected_hour).alias("until"), F.coalesce(F.sum(F.when(~F.col("collected"), F.col("fetches"))), F.lit(0)).alias("failed_fetches"))
    missed = F.floor((F.unix_seconds("until") - F.unix_seconds("after")) / HOUR_SECONDS) - 1
    return between.select(
        "handle", (F.col("after") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"), missed.alias("missed_hours"), "failed_fetches"
    ).where("missed_hours > 0")
