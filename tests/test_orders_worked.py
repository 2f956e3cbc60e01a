"""A small sheet worked by hand: cleaning, quarantine, dimensions, reports, ids."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators import dimensions as D
from quarry.operators import facts as FX
from quarry.operators import sheet as S
from quarry.operators.ordering import with_offsets
from quarry.plans import orders as O

from result_rows import rows_of

AS_OF = "2023-03-15"
# Made-up sheet lines; line 8 is too large, line 9 is empty, line 10 holds
# NA strings only and line 11 a subject name over 100 characters.
SHEET = [
    ("a", "tg", "2023-01-10", "1 500,50", "Math, Physics", "Intensive", "3m", None, None),
    ("b", "tg", "2023-01-20", "2000", "Physics, Math", "Intensive", "3m", None, None),
    ("c", "tg", "2023-01-31", "1000", "Math", "Intensive", "3m", None, None),
    ("d", "tg", "2023-01-05", "900", "Math", "Basics", "3m", None, None),
    ("e", "tg", "2023-02-01", "free", ", Chemistry", "Basics", "9m", None, None),
    ("f", "tg", "oops", None, "Math", "Basics", None, None, None),
    ("g", "tg", "2023-02-02", "700", "Biology", None, "9m", None, None),
    ("h", "tg", "2023-02-03", "100000000", "Math", "Basics", "9m", None, None),
    (None, None, None, None, None, None, None, "note", None),
    ("N/A", "NULL", "nan", "", "NA", "<NA>", "None", None, None),
]
COLS = "name string, source string, order_date string, amount string, subjects string, course_name string, duration string, col_8 string, col_9 string"
EMPTY_SUBJECTS = "subject_id bigint, subject_name string"
EMPTY_COURSES = "course_id bigint, course_name string, subject_id bigint"
EMPTY_PACKAGES = "package_id bigint, package_name string"


@pytest.fixture(scope="module")
def cleaned(spark):
    raw = spark.createDataFrame(SHEET, COLS)
    return O.cleaned_sheet(raw, AS_OF)


def test_lines_and_quarantine(spark, cleaned):
    assert cleaned.count() == 8
    rejected = S.rejected_lines(cleaned).collect()
    assert [(r["name"], r["reasons"]) for r in rejected] == [("h", ["amount_out_of_range"])]


def test_dimensions_and_ids(spark, cleaned):
    known_s = spark.createDataFrame([(7, "Physics")], EMPTY_SUBJECTS)
    known_c = spark.createDataFrame([(40, "Intensive", 7)], EMPTY_COURSES)
    known_p = spark.createDataFrame([], EMPTY_PACKAGES)
    dims = D.upsert_dimensions(S.feeding_lines(cleaned), known_s, known_c, known_p)
    assert rows_of(dims.subjects) == [(7, "Physics"), (8, "Biology"), (9, "Chemistry"), (10, "Math")]
    assert rows_of(dims.courses) == [(40, "Intensive", 7), (41, "Basics", 9), (42, "Basics", 10), (43, "Intensive", 10)]
    assert rows_of(dims.packages) == [(1, "3m"), (2, "9m")]
    bridge = D.package_course_bridge(S.feeding_lines(cleaned), dims)
    assert bridge.count() == 5
    # A second load with the output as known tables renumbers nothing.
    again = D.upsert_dimensions(S.feeding_lines(cleaned), dims.subjects, dims.courses, dims.packages)
    assert rows_of(again.courses) == rows_of(dims.courses)
    assert again.new_courses.count() == 0

    facts = FX.assign_order_ids(FX.fact_rows(FX.named_facts(S.accepted_lines(cleaned)), dims))
    got = rows_of(facts)
    assert [r[0] for r in got] == list(range(1, 8))
    by_id = {r[0]: r for r in got}
    # First ids go to the earliest date; the defaulted date (as_of) is last.
    assert by_id[1][4] == dt.date(2023, 1, 5)
    assert by_id[7][4] == dt.date(2023, 3, 15)
    assert all(r[1] == 1000 and r[6] == "completed" for r in got)


def test_offsets_match_brute_force(spark):
    vals = [(i % 7, f"k{(i * 37) % 11}", (i * 13) % 5 + 1) for i in range(300)]
    df = spark.createDataFrame(vals, "a int, b string, w int")
    for parts in ("3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        got = with_offsets(df, [F.col("a"), F.col("b"), F.col("w")], weight="w", out="off").collect()
        ordered = sorted(vals)
        expect, run = {}, 0
        for row in ordered:
            expect.setdefault(row, run)
            run += row[2]
        for r in got:
            first = expect[(r["a"], r["b"], r["w"])]
            dup = ordered.count((r["a"], r["b"], r["w"]))
            assert first <= r["off"] < first + dup * r["w"]
        assert sorted(r["off"] for r in got) == sorted(
            expect[row] + k * row[2] for row in set(ordered) for k in range(ordered.count(row)))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
