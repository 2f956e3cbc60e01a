"""Sales reports over the tables that order loads have stored.

The sheet is not read again. Orders are grouped by the ids they carry, names are
joined to the totals, and a report on a date range reads only its months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.timeparts import month_start
from quarry.operators import reports as R
from quarry.plans import orders as O


def _course_names(spark: SparkSession, load: O.OrderLoad) -> DataFrame:
    subjects = spark.read.parquet(load.path("subjects"))
    return spark.read.parquet(load.path("courses")).join(subjects, "subject_id").select("course_id", *R.COURSE_KEY)


def _course_totals(orders: DataFrame, *keys) -> DataFrame:
    return orders.where(F.col("course_id").isNotNull()).groupBy(*keys, "course_id").agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("amount").cast("decimal(20,2)").alias("total_revenue"))


def courses_by_month(spark: SparkSession, load: O.OrderLoad, k: int = 5) -> DataFrame:
    """The k best-selling courses of every stored month."""
    totals = _course_totals(spark.read.parquet(load.path("orders")), month_start(F.col("order_date")).alias("month"))
    return R.best_of_months(totals.join(_course_names(spark, load), "course_id"), k)


def courses_in_range(spark: SparkSession, load: O.OrderLoad, start, end, k: int = 5) -> DataFrame:
    """The k best-selling courses with start <= order_date < end."""
    totals = _course_totals(O.facts_between(spark, load.path("orders"), start, end))
    return R.best_courses(totals.join(_course_names(spark, load), "course_id").drop("course_id"), k)


def packages_by_subject(spark: SparkSession, load: O.OrderLoad, k: int = 3) -> DataFrame:
    """The k most popular packages of every subject, by the stored package links."""
    packages = spark.read.parquet(load.path("packages"))
    orders = spark.read.parquet(load.path("orders")).where(F.col("package_id").isNotNull()).groupBy("package_id").agg(
        F.count(F.lit(1)).alias("orders")).join(packages, "package_id")
    links = spark.read.parquet(load.path("package_courses")).join(_course_names(spark, load), "course_id")
    courses = R.package_subject_courses(links.join(packages, "package_id"))
    return R.best_packages(R.package_popularity(orders, courses), k)


def _report(found: DataFrame, name: str, group, rank: str, item: str, orders: str) -> DataFrame:
    measures = {"total_revenue": "decimal(20,2)", "subject_courses_count": "bigint"}
    return found.select(
        F.lit(name).alias("report"), group.alias("group_name"), F.col(rank).cast("int").alias("item_rank"),
        F.col(item).alias("item_name"), "subject_name", F.col(orders).cast("bigint").alias("order_count"),
        *((F.col(m) if m in found.columns else F.lit(None)).cast(kind).alias(m) for m, kind in measures.items()))


def sales_reports(spark: SparkSession, load: O.OrderLoad, start=O.RANGE_START, end=O.RANGE_END) -> DataFrame:
    """All three reports as one table, told apart by ``report``. The range report
    is labelled with the month of ``start``."""
    monthly = _report(courses_by_month(spark, load), "courses_by_month", F.col("month"), "sales_rank", "course_name", "sales_count")
    ranged = _report(courses_in_range(spark, load, start, end), "courses_in_range", F.lit(str(start)[:7]), "sales_rank",
                     "course_name", "sales_count")
    packages = _report(packages_by_subject(spark, load), "packages_by_subject", F.col("subject_name"), "popularity_rank",
                       "package_name", "order_count")
    return monthly.unionByName(ranged).unionByName(packages)
