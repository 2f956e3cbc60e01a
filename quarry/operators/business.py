"""Monthly figures of the business, in total and by what the orders have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.cleaning import UNICODE_SPACE
from quarry.functions.timeparts import month_start

#: Each breakdown with the column that names its groups; the total has one group.
BREAKDOWNS = {"total": None, "channel": "channel", "subject": "subject_name", "package": "package_name"}


def sales_channel(source: F.Column) -> F.Column:
    """A typed order source without outer white space, in lower case; NULL when empty."""
    return F.nullif(F.lower(F.trim(source, F.lit(UNICODE_SPACE))), F.lit(""))


def monthly_business_metrics(facts: DataFrame) -> DataFrame:
    """Orders, revenue and refunds per month, breakdown and group, with the revenue
    of the calendar month before (NULL without an order then).

    ``facts`` has order_date, amount, channel, subject_name and package_name. Facts
    without a value form a group of their own, so every breakdown adds up to the total.
    All breakdowns come from one pass and one shuffle of partial sums.
    """
    groups = F.array(*(
        F.struct(F.lit(name).alias("breakdown"), (F.col(column) if column else F.lit(None).cast("string")).alias("group_name"))
        for name, column in BREAKDOWNS.items()))
    money = lambda c: F.sum(c).cast("decimal(20,2)")
    months = facts.select(month_start(F.col("order_date")).alias("month"), "amount", F.inline(groups)).groupBy(
        "month", "breakdown", "group_name").agg(
        F.count(F.lit(1)).alias("orders"), money("amount").alias("revenue"),
        money(F.least("amount", F.lit(0).cast("decimal(10,2)"))).alias("refunds"))
    number = F.year("month") * 12 + F.month("month")
    before = Window.partitionBy("breakdown", "group_name").orderBy(number).rangeBetween(-1, -1)
    return months.withColumn("previous_revenue", F.max("revenue").over(before))
