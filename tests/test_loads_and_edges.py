"""Appended loads, repeated names, and texts at the edge of a pattern."""

from pyspark.sql import functions as F

from quarry.functions.cleaning import clean_amount, clean_amount_whole, epoch_seconds_text
from quarry.operators.dimensions import Dimensions
from quarry.operators.sheet import conform_columns
from quarry.plans.orders import known_dimensions, raw_sheet, run_order_etl
from quarry.sources.tables import table_exists
from quarry.streaming.engagement import rows_not_stored


def test_second_sheet_keeps_the_links_of_the_first(spark, sf001, tmp_path):
    sheet = raw_sheet(spark, sf001)
    known = known_dimensions(spark, sf001)
    halves = [sheet.where(F.pmod(F.xxhash64(*sheet.columns), F.lit(2)) == i) for i in (0, 1)]
    out = str(tmp_path / "orders")
    run_order_etl(spark, halves[0], *known, out, mode="append")
    links = {tuple(r) for r in spark.read.parquet(f"{out}/package_courses").collect()}
    stored = [spark.read.parquet(f"{out}/{t}") for t in ("subjects", "courses", "packages")]
    run_order_etl(spark, halves[1], *stored, out, mode="append")
    after = [tuple(r) for r in spark.read.parquet(f"{out}/package_courses").collect()]
    assert links < set(after) and len(after) == len(set(after))


def test_course_under_a_repeated_subject_name_has_an_id(spark):
    subjects = spark.createDataFrame([(1, "Math"), (2, "Math")], "subject_id bigint, subject_name string")
    courses = spark.createDataFrame([(7, "Algebra", 2)], "course_id bigint, course_name string, subject_id bigint")
    dims = Dimensions(subjects, courses, None, None, None, None)
    assert [r.course_id for r in dims.course_lookup().collect()] == [7]


def test_line_breaks_and_long_fractions(spark):
    df = spark.createDataFrame([("100\n",), ("0." + "9" * 19,), ("-1.99",), (".5",), ("1.5e1",)], "a string")
    rows = df.select(clean_amount(F.col("a")), clean_amount_whole(F.col("a"))).collect()
    assert rows[0][0] == 0 and [r[1] for r in rows] == [0, 0, -1, 0, 15]
    late = spark.createDataFrame([("1770381500.9999999",)], "t string").select(F.unix_seconds(epoch_seconds_text(F.col("t"))))
    assert late.first()[0] == 1770381500


def test_retried_batch_adds_only_missing_rows(spark):
    rows = spark.createDataFrame([(0, 1, 5), (0, 2, 5)], "partition int, offset bigint, batch_id bigint")
    stored = spark.createDataFrame([(0, 1, 5), (0, 2, 4)], "partition int, offset bigint, batch_id bigint")
    assert [tuple(r) for r in rows_not_stored(rows, stored, 5).collect()] == [(0, 2, 5)]


def test_columns_are_named_by_place_whatever_they_are_called(spark):
    odd = spark.createDataFrame([("a", "b", "c", "d")], "`x``y` string, `X``Y` string, `p.q` string, `` string")
    assert tuple(conform_columns(odd).first()) == ("a", "b", "c", "d", None, None, None)


def test_missing_table_is_told_from_a_broken_one(spark, tmp_path):
    assert not table_exists(spark, str(tmp_path / "none"))
    spark.range(1).write.parquet(str(tmp_path / "some"))
    assert table_exists(spark, str(tmp_path / "some"))
