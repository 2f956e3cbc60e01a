"""Bring stored orders to the state of a newer export of the same sheet.

A sheet has no row ids, and equal lines are separate sales, so the stored
orders and the export are two multisets. Both are counted per distinct fact.
Where the counts agree nothing is touched. Where the export has more copies,
new orders are added; where it has fewer, the stored orders with the highest
ids go. Only months with a difference are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.timeparts import month_label
from quarry.operators import dimensions as D
from quarry.operators import facts as FX
from quarry.operators import sheet as S
from quarry.operators.ordering import with_offsets
from quarry.plans import orders as O
from quarry.sources.tables import overwrite_partitions, write_table

CHANGE_SCHEMA = (
    "order_date date, amount decimal(10,2), course_name string, subject_name string, package_name string, "
    "copies_before bigint, copies_after bigint"
)


def _fact_key() -> F.Column:
    """One text for all columns of a fact, so that NULL equals NULL in joins."""
    return F.to_json(F.struct(*FX.FACT_COLUMNS))


def fact_differences(stored: DataFrame, export: DataFrame) -> DataFrame:
    """Distinct facts whose number of copies differs, with ``before`` and ``after``."""
    sides = stored.select(*FX.FACT_COLUMNS, F.lit(1).alias("before"), F.lit(0).alias("after")).unionByName(
        export.select(*FX.FACT_COLUMNS, F.lit(0).alias("before"), F.lit(1).alias("after")))
    return sides.groupBy(*FX.FACT_COLUMNS).agg(F.sum("before").alias("before"), F.sum("after").alias("after")).where(
        F.col("before") != F.col("after"))


def reconciled_orders(stored: DataFrame, differences: DataFrame, last_id: int) -> DataFrame:
    """``stored`` without the orders that went and with those that came, which are
    numbered after ``last_id``. Of equal orders those with the lowest ids stay."""
    marked = stored.withColumn("_key", _fact_key()).join(
        differences.select(_fact_key().alias("_key"), "before", "after"), "_key", "left")
    columns = ["order_id", *FX.FACT_COLUMNS]
    staying = marked.where("after IS NULL OR after > before")
    # Equal orders are ranked by their place in one global order, not in a window
    # for each fact: a single fact may hold a large share of all orders.
    shrinking = with_offsets(marked.where("after < before"), [F.col("_key"), F.col("order_id")], out="_place")
    first = shrinking.groupBy("_key").agg(F.min("_place").alias("_first"))
    kept = shrinking.join(first, "_key").where(F.col("_place") - F.col("_first") < F.col("after"))
    added = FX.numbered_facts(differences.where("after > before").select(
        *FX.FACT_COLUMNS, (F.col("after") - F.col("before")).alias("_n")))
    added = added.withColumn("order_id", F.col("order_id") + F.lit(last_id))
    return staying.select(*columns).unionByName(kept.select(*columns)).unionByName(added.select(*columns))


def named_changes(differences: DataFrame, dims: D.Dimensions) -> DataFrame:
    """The differences with names instead of ids."""
    courses = dims.courses.join(dims.subjects, "subject_id").select("course_id", "course_name", "subject_name")
    names = ["order_date", "amount", "course_name", "subject_name", "package_name"]
    return (
        differences.join(courses, "course_id", "left").join(dims.packages, "package_id", "left")
        .groupBy(*names).agg(F.sum("before").alias("copies_before"), F.sum("after").alias("copies_after"))
        .where("copies_before <> copies_after")
    )


def sync_order_sheet(spark: SparkSession, export: DataFrame, known: tuple[DataFrame, DataFrame, DataFrame],
                     out_dir: str, as_of=O.ORDER_AS_OF) -> DataFrame:
    """Make the orders in ``out_dir`` equal to the accepted lines of ``export``
    and return what changed: one row per fact, with its copies before and after.

    Orders in both keep their ids, and ids of removed orders are not used again.
    The last changes are also stored as ``order_changes``. Syncing the same export
    once more finds no difference and leaves the orders as they are. Links of
    packages and quarantined lines follow the export; dimensions only grow.
    """
    load = O.OrderLoad(out_dir)
    lines, counts = O.stage_lines(spark, export, load, as_of)
    feeding = S.feeding_lines(lines)
    dims, new_names = O.store_dimensions(spark, feeding, known, load, "append")
    write_table(D.package_course_bridge(feeding, dims), load.path("package_courses"))
    write_table(S.rejected_lines(lines), load.path("quarantine"))
    write_table(O.load_summary_rows(spark, counts, dims, spark.read.parquet(load.path("package_courses")), new_names),
                load.path("load_summary"))

    orders = spark.read.parquet(load.path("orders"))
    facts = FX.fact_rows(FX.named_facts(S.accepted_lines(lines)), dims)
    write_table(fact_differences(orders, facts), load.path("_next/differences"))
    differences = spark.read.parquet(load.path("_next/differences"))
    # One label for each calendar month with a difference.
    months = {r["m"] for r in differences.select(month_label(F.col("order_date")).alias("m")).distinct().collect()}
    if not months:
        return spark.createDataFrame([], CHANGE_SCHEMA)

    last_id = O.last_order_id(spark, load)
    fresh = reconciled_orders(orders.where(F.col("month").isin(sorted(months))), differences, last_id)
    staged = load.path("_next/orders")
    write_table(fresh.withColumn("month", month_label(F.col("order_date"))), staged)
    fresh = spark.read.parquet(staged)
    left = {r["month"]: r["top"] for r in fresh.groupBy("month").agg(F.max("order_id").alias("top")).collect()}
    write_table(spark.createDataFrame([(max([last_id, *left.values()]),)], "order_id bigint"), load.path("last_order_id"))
    write_table(named_changes(differences, dims), load.path("order_changes"))
    overwrite_partitions(fresh, load.path("orders"), ["month"], sort_within=["order_date"])
    for month in sorted(months - set(left)):
        # No order of this month is left; its partition becomes an empty file.
        write_table(fresh.limit(0).drop("month"), load.path(f"orders/month={month}"))
    return spark.read.parquet(load.path("order_changes"))
