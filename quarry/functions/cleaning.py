"""Cleaning expressions for hand-typed order sheets and creator rosters.

Every function returns a Column built from Spark's built-in expressions, so
the work stays inside whole-stage code generation; none of them uses a Python
UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The pandas default NA strings (keep_default_na=True); a sheet cell equal to
# one of them is treated as missing.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# A plain decimal number after space removal and comma-to-point: optional
# sign, digits with optional fraction or a leading point, optional exponent.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# The characters Python's str.strip() removes (those with str.isspace()).
UNICODE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Largest absolute amount that fits decimal(10,2) is below 10^8.
MONEY_LIMIT = 100_000_000


def na_to_null(c: Column) -> Column:
    """The cell, or NULL when it equals an NA token."""
    return F.when(~c.isin(NA_TOKENS), c)


def number_text(c: Column) -> Column:
    """Typed amount text with ASCII spaces deleted and commas turned to points."""
    return F.translate(c, ", ", ".")


def without_fraction(number: Column) -> Column:
    """A plain number's text cut at its point, so that no cast can round it up. One
    with an exponent stays as it is, since its point may still move."""
    return F.when(number.rlike("[eE]"), number).otherwise(F.regexp_replace(number, r"^([+-]?)(\d*)\.\d*", "$10$2"))


def is_plain_number(c: Column) -> Column:
    return F.coalesce(number_text(c).rlike(PLAIN_NUMBER), F.lit(False))


def money_value(c: Column) -> Column:
    """Exact value rounded half away from zero to cents as decimal(38,2).

    NULL for junk text, and NULL for a plain number too large for 38 digits.
    """
    return F.when(is_plain_number(c), number_text(c).try_cast("decimal(38,2)"))


def money_fits(c: Column) -> Column:
    """False when the text is a plain number whose cents value is 10^8 or more."""
    v = money_value(c)
    return ~(is_plain_number(c) & (v.isNull() | (F.abs(v) >= F.lit(MONEY_LIMIT))))


def clean_amount(c: Column) -> Column:
    """decimal(10,2) money: 0.00 for junk or missing text, NULL when too large."""
    v = money_value(c)
    return (
        F.when(~is_plain_number(c), F.lit(0).cast("decimal(10,2)"))
        .when(money_fits(c), v.cast("decimal(10,2)"))
        .otherwise(F.lit(None).cast("decimal(10,2)"))
    )


def clean_amount_whole(c: Column) -> Column:
    """bigint amount truncated toward zero; 0 for junk, missing or out of range."""
    exact = F.when(is_plain_number(c), without_fraction(number_text(c)).try_cast("decimal(38,18)"))
    return F.coalesce(exact.try_cast("bigint"), F.lit(0).cast("bigint"))


# Order-date layouts in priority order: ISO yyyy-M-d, then month-first
# M/d/yyyy and M.d.yyyy, then day-first d/M/yyyy and d.M.yyyy; each may carry
# a trailing " H:mm:ss". The separator decides the family, so the order only
# matters within the slash and dot families (month-first wins).
_TIME = r"( \d{1,2}:\d{2}:\d{2})?\z"
ISO_DATE = r"^\d{4}-\d{1,2}-\d{1,2}" + _TIME
SLASH_DATE = r"^\d{1,2}/\d{1,2}/\d{4}" + _TIME
DOT_DATE = r"^\d{1,2}\.\d{1,2}\.\d{4}" + _TIME
_DATE_PARTS = "[-/.: ]"


def date_parts(c: Column) -> Column:
    """The numeric fields of a date text, split at its separators."""
    return F.split(c, _DATE_PARTS)


def timestamp_from_parts(c: Column, parts: Column) -> Column:
    """UTC timestamp of a date text given its split fields: the first layout
    that reads the whole text as a real date and time (midnight without a
    time), NULL when none does."""

    def p(i: int) -> Column:
        return F.get(parts, i).cast("int")

    timed = F.size(parts) == 6
    hour = F.when(timed, p(3)).otherwise(F.lit(0))
    minute = F.when(timed, p(4)).otherwise(F.lit(0))
    second = F.when(timed, p(5)).otherwise(F.lit(0))

    def stamp(y: Column, m: Column, d: Column) -> Column:
        return F.try_make_timestamp(y, m, d, hour, minute, second, F.lit("UTC"))

    month_first = stamp(p(2), p(0), p(1))
    day_first = stamp(p(2), p(1), p(0))
    # make_timestamp rolls second 60 into the next minute; a clock never shows it.
    return F.when(
        second < 60,
        F.coalesce(
            F.when(c.rlike(ISO_DATE), stamp(p(0), p(1), p(2))),
            F.when(c.rlike(SLASH_DATE), F.coalesce(month_first, day_first)),
            F.when(c.rlike(DOT_DATE), F.coalesce(month_first, day_first)),
        ),
    )


def parse_order_timestamp(c: Column) -> Column:
    """UTC timestamp of an order-date text, NULL when no layout reads it.
    For whole tables prefer ``with_order_timestamp``, which splits once."""
    return timestamp_from_parts(c, date_parts(c))


def with_order_timestamp(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out`` = the parsed UTC timestamp of column ``src``.

    The split fields are bound in their own projection first; the optimizer
    keeps that projection because its output is used many times, so each text
    is split once rather than once per field.
    """
    staged = df.withColumn("_date_parts", date_parts(F.col(src)))
    return staged.withColumn(out, timestamp_from_parts(F.col(src), F.col("_date_parts"))).drop("_date_parts")


def with_money(df: DataFrame, src: str, value_out: str, fits_out: str) -> DataFrame:
    """Add the decimal(10,2) amount and its fit flag of column ``src``, with
    the cleaned text and its exact value bound once."""
    staged = df.withColumn("_num", number_text(F.col(src))).withColumn(
        "_plain", F.coalesce(F.col("_num").rlike(PLAIN_NUMBER), F.lit(False))
    ).withColumn("_exact", F.when(F.col("_plain"), F.col("_num").try_cast("decimal(38,2)")))
    fits = ~(F.col("_plain") & (F.col("_exact").isNull() | (F.abs(F.col("_exact")) >= F.lit(MONEY_LIMIT))))
    staged = staged.withColumn(fits_out, fits)
    value = (
        F.when(~F.col("_plain"), F.lit(0).cast("decimal(10,2)"))
        .when(F.col(fits_out), F.col("_exact").cast("decimal(10,2)"))
        .otherwise(F.lit(None).cast("decimal(10,2)"))
    )
    return staged.withColumn(value_out, value).drop("_num", "_plain", "_exact")


def split_subjects(c: Column) -> Column:
    """Ordered list of comma-separated items stripped of Unicode whitespace,
    empty items dropped; NULL gives an empty list."""
    items = F.transform(F.split(c, ","), lambda s: F.trim(s, F.lit(UNICODE_SPACE)))
    return F.when(c.isNull(), F.array().cast("array<string>")).otherwise(
        F.filter(items, lambda s: s != F.lit(""))
    )


def resolve_handle(url: Column, username: Column) -> Column:
    """Text after the first '@' of the url up to the next '@', '?' or '/',
    when non-empty; else the configured username."""
    return F.coalesce(F.nullif(F.regexp_extract(url, r"@([^@?/]*)", 1), F.lit("")), username)


def epoch_seconds(c: Column) -> Column:
    """Whole seconds of an epoch-seconds text, fraction dropped; NULL when
    missing, unparsable or beyond year 9999."""
    t = F.trim(c)
    secs = F.when(t.rlike(PLAIN_NUMBER), without_fraction(t).try_cast("decimal(38,6)")).try_cast("bigint")
    return F.when(F.abs(secs) <= F.lit(253402300799), secs)


def epoch_seconds_text(c: Column) -> Column:
    """Timestamp from epoch-seconds text; 1970-01-01 when there is none."""
    return F.timestamp_seconds(F.coalesce(epoch_seconds(c), F.lit(0).cast("bigint")))
