"""Order-sheet lines: positional naming, NA mapping, cleaning and quarantine.

A sheet line goes through these steps, each a narrow (shuffle-free) projection:

1. ``conform_columns``: the first seven columns are named by position.
2. ``map_na``: cells equal to a pandas default NA string become NULL.
3. ``drop_empty_lines``: lines whose seven named columns are all NULL vanish.
4. ``clean_lines``: subjects split, amount cleaned, date parsed, reasons set.

Lines with a name-length reason never feed the dimensions; lines with any
reason are quarantined instead of loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import cleaning as C
from quarry.functions.timeparts import utc_date

SHEET_COLUMNS = ["name", "source", "order_date", "amount", "subjects", "course_name", "duration"]

# Column limits of the dimension and fact tables.
COURSE_NAME_MAX = 255
PACKAGE_NAME_MAX = 255
SUBJECT_NAME_MAX = 100

REASON_AMOUNT = "amount_out_of_range"
REASON_COURSE = "course_name_too_long"
REASON_PACKAGE = "duration_too_long"
REASON_SUBJECT = "subject_too_long"
NAME_REASONS = [REASON_COURSE, REASON_PACKAGE, REASON_SUBJECT]


def conform_columns(df: DataFrame, names: list[str] = SHEET_COLUMNS) -> DataFrame:
    """Name the first ``len(names)`` columns by position as strings, drop the
    rest, and add NULL columns when the input is narrower. The input may have
    any column names, repeated ones too."""
    placed = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    return placed.select(*(
        (F.col(f"_{i}") if i < len(df.columns) else F.lit(None)).cast("string").alias(n) for i, n in enumerate(names)))


def map_na(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL for every cell equal to an NA token, in ``columns`` (default all)."""
    columns = df.columns if columns is None else columns
    return df.select(*[C.na_to_null(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def drop_empty_lines(df: DataFrame, columns: list[str] = SHEET_COLUMNS) -> DataFrame:
    """Drop lines whose ``columns`` are all NULL; repeated lines stay repeated."""
    return df.na.drop(how="all", subset=columns)


def sheet_lines(raw: DataFrame) -> DataFrame:
    """Raw sheet -> the seven named columns, NA-mapped, empty lines removed."""
    return drop_empty_lines(map_na(conform_columns(raw)))


def _as_of_date(as_of) -> F.Column:
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of[:10])
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return F.lit(as_of)


def clean_lines(lines: DataFrame, as_of) -> DataFrame:
    """Add the cleaned values and the rejection reasons of each line.

    Added columns: ``subject_list`` (ordered, stripped), ``first_subject``,
    ``amount_value`` decimal(10,2) (NULL when too large), ``order_day`` date
    (``as_of`` when unparsable), ``date_defaulted``, ``reasons`` (sorted,
    distinct) and ``name_rejected``.
    """
    staged = lines.withColumn("subject_list", C.split_subjects(F.col("subjects")))
    staged = C.with_money(staged, "amount", "amount_value", "_fits")
    staged = C.with_order_timestamp(staged, "order_date", "_ts")
    staged = staged.withColumn("_day", utc_date(F.col("_ts"))).drop("_ts")
    reasons = F.array_compact(
        F.array(
            F.when(~F.col("_fits"), F.lit(REASON_AMOUNT)),
            F.when(F.length("course_name") > COURSE_NAME_MAX, F.lit(REASON_COURSE)),
            F.when(F.length("duration") > PACKAGE_NAME_MAX, F.lit(REASON_PACKAGE)),
            F.when(
                F.exists(F.col("subject_list"), lambda s: F.length(s) > SUBJECT_NAME_MAX),
                F.lit(REASON_SUBJECT),
            ),
        )
    )
    return (
        staged.withColumn("first_subject", F.get(F.col("subject_list"), 0))
        .withColumn("date_defaulted", F.col("_day").isNull())
        .withColumn("order_day", F.coalesce(F.col("_day"), _as_of_date(as_of)))
        .withColumn("reasons", F.array_sort(F.array_distinct(reasons)))
        .withColumn("name_rejected", F.exists(F.col("reasons"), lambda r: r.isin(NAME_REASONS)))
        .drop("_fits", "_day")
    )


def feeding_lines(cleaned: DataFrame) -> DataFrame:
    """Lines that feed the dimensions: no name-length reason (amount
    rejections still feed)."""
    return cleaned.where(~F.col("name_rejected"))


def accepted_lines(cleaned: DataFrame) -> DataFrame:
    """Lines that load as facts: no reason at all."""
    return cleaned.where(F.size("reasons") == 0)


def rejected_lines(cleaned: DataFrame) -> DataFrame:
    """Quarantine rows: the seven columns as after NA mapping, with reasons."""
    return cleaned.where(F.size("reasons") > 0).select(*SHEET_COLUMNS, "reasons")
