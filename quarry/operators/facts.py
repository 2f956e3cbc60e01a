"""Order facts: one row per accepted sheet line, with stable order ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.dimensions import Dimensions
from quarry.operators.ordering import expand_counted_rows, with_offsets

DEFAULT_USER_ID = 1000
DEFAULT_PAYMENT_STATUS = "completed"

FACT_COLUMNS = ["user_id", "course_id", "package_id", "order_date", "amount", "payment_status"]


def named_facts(accepted: DataFrame, *more: F.Column) -> DataFrame:
    """Accepted lines as facts keyed by names: order_date, amount, the course
    (name and first subject, both NULL unless both exist) and package_name, then
    ``more`` columns of the line."""
    has_course = F.col("course_name").isNotNull() & F.col("first_subject").isNotNull()
    return accepted.select(
        F.col("order_day").alias("order_date"),
        F.col("amount_value").alias("amount"),
        F.when(has_course, F.col("course_name")).alias("course_name"),
        F.when(has_course, F.col("first_subject")).alias("subject_name"),
        F.col("duration").alias("package_name"),
        *more,
    )


def resolve_ids(named: DataFrame, dims: Dimensions) -> DataFrame:
    """Attach course_id (first subject's course) and package_id; lines are
    never multiplied because each lookup holds one row per name."""
    with_course = named.join(dims.course_lookup(), ["course_name", "subject_name"], "left")
    return with_course.join(dims.package_lookup(), ["package_name"], "left")


def fact_rows(named: DataFrame, dims: Dimensions, user_id: int = DEFAULT_USER_ID,
              payment_status: str = DEFAULT_PAYMENT_STATUS) -> DataFrame:
    """The fact-table rows (without order_id)."""
    return resolve_ids(named, dims).select(
        F.lit(user_id).cast("bigint").alias("user_id"),
        F.col("course_id").cast("bigint"),
        F.col("package_id").cast("bigint"),
        F.col("order_date"),
        F.col("amount").cast("decimal(10,2)"),
        F.lit(payment_status).alias("payment_status"),
    )


def counted_facts(facts: DataFrame) -> DataFrame:
    """Each distinct fact with its number of copies ``_n``."""
    return facts.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))


def numbered_facts(counted: DataFrame) -> DataFrame:
    """Every copy of the counted facts, with order_id = 1..N in ascending
    (order_date, course_id nulls first, package_id nulls first, amount);
    identical facts take consecutive ids.

    The distinct facts get running offsets without a single-partition window,
    and each expands back to its copies in bounded chunks. The ids depend only
    on the rows, not on file splits or partition counts.
    """
    order = [
        F.col("order_date").asc(),
        F.col("course_id").asc_nulls_first(),
        F.col("package_id").asc_nulls_first(),
        F.col("amount").asc_nulls_first(),
        F.col("user_id").asc_nulls_first(),
        F.col("payment_status").asc_nulls_first(),
    ]
    keyed = with_offsets(counted, order, weight="_n", out="_off")
    return expand_counted_rows(keyed, "_n", "_off", "order_id").select("order_id", *FACT_COLUMNS)


def assign_order_ids(facts: DataFrame) -> DataFrame:
    """The facts with their order_id (see ``numbered_facts``)."""
    return numbered_facts(counted_facts(facts))
