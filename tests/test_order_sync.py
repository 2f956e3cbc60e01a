"""Appended sheets, newer exports of one sheet, and reports on what is stored.
The order lines are made up for the tests."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.plans import order_reports, orders
from quarry.plans.order_sync import sync_order_sheet
from quarry.session import new_run_dir

from result_rows import rows_of

SHEET = "name string, source string, order_date string, amount string, subjects string, course_name string, duration string"


def sheet(spark, *lines):
    return spark.createDataFrame([("n", "s", *line) for line in lines], SHEET)


@pytest.fixture(scope="module")
def known(spark):
    return (spark.createDataFrame([(1, "Math"), (5, "Art")], "subject_id bigint, subject_name string"),
            spark.createDataFrame([(3, "Counting", 1)], "course_id bigint, course_name string, subject_id bigint"),
            spark.createDataFrame([(2, "3m")], "package_id bigint, package_name string"))


def named(spark, load):
    return Counter((str(r.order_date), str(r.amount), r.course_name, r.subject_name, r.package_name)
                   for r in orders.read_loaded_facts(spark, load).collect())


def test_second_sheet_never_renames_stored_orders(spark, known):
    out = new_run_dir(spark, "rename")
    first = sheet(spark, ("2025-01-01", "10", "Math", "Algebra", "6m"))
    second = sheet(spark, ("2025-01-02", "20", "Art, Music", "Drawing", "9m"))
    orders.run_order_etl(spark, first, *known, out, mode="append")
    load = orders.run_order_etl(spark, second, *known, out, mode="append")
    assert named(spark, load) == Counter({("2025-01-01", "10.00", "Algebra", "Math", "6m"): 1,
                                          ("2025-01-02", "20.00", "Drawing", "Art", "9m"): 1})


def test_known_rows_give_way_to_stored_ids(spark, known):
    """A later known table uses stored ids for other names, and holds a stored name under another id."""
    out = new_run_dir(spark, "clash")
    orders.run_order_etl(spark, sheet(spark, ("2025-01-01", "10", "Music", "Singing", "6m")), *known, out, mode="append")
    clash = (spark.createDataFrame([(6, "Dance"), (9, "Music")], "subject_id bigint, subject_name string"),
             spark.createDataFrame([(4, "Tango", 6), (8, "Piano", 9)], "course_id bigint, course_name string, subject_id bigint"),
             spark.createDataFrame([(3, "12m")], "package_id bigint, package_name string"))
    lines = sheet(spark, ("2025-01-01", "10", "Dance", "Tango", "12m"), ("2025-01-01", "10", "Music", "Piano", "6m"))
    load = orders.run_order_etl(spark, lines, *clash, out, mode="append")
    assert sorted(k[2:] for k in named(spark, load)) == [("Piano", "Music", "6m"), ("Singing", "Music", "6m"), ("Tango", "Dance", "12m")]
    for table, key in (("subjects", "subject_id"), ("courses", "course_id"), ("packages", "package_id")):
        ids = [r[key] for r in spark.read.parquet(load.path(table)).collect()]
        assert len(ids) == len(set(ids))


def test_sync_follows_the_export_and_keeps_ids(spark, known):
    out = new_run_dir(spark, "sync")
    same, twice, gone = ("2025-01-01", "10", "Math", "Algebra", "6m"), ("2025-01-02", "20", "", "", ""), ("2025-03-01", "5", "Art", "Drawing", "6m")
    new = ("2025-02-01", "7", "Music", "Singing", "9m")
    load = orders.run_order_etl(spark, sheet(spark, same, same, twice, twice, twice, gone), *known, out, mode="append")
    before = {r.order_id: r for r in spark.read.parquet(load.path("orders")).collect()}
    export = sheet(spark, new, twice, same, same, new)
    changes = {(str(r.order_date), r.course_name, r.copies_before, r.copies_after) for r in sync_order_sheet(spark, export, known, out).collect()}
    assert changes == {("2025-01-02", None, 3, 1), ("2025-03-01", "Drawing", 1, 0), ("2025-02-01", "Singing", 0, 2)}
    after = {r.order_id: r for r in spark.read.parquet(load.path("orders")).collect()}
    assert {k: after[k] for k in after if k in before} == {k: before[k] for k in before if k in after}
    assert len(before.keys() & after.keys()) == 3 and min(after.keys() - before.keys()) > max(before)
    assert sum(named(spark, load).values()) == len(after) == 5

    files = sorted(spark.read.parquet(load.path("orders")).inputFiles())
    assert sync_order_sheet(spark, export, known, out).count() == 0
    assert sorted(spark.read.parquet(load.path("orders")).inputFiles()) == files
    # The highest ids go, and are not given out again.
    sync_order_sheet(spark, sheet(spark, same), known, out)
    sync_order_sheet(spark, sheet(spark, same, new), known, out)
    assert max(r.order_id for r in spark.read.parquet(load.path("orders")).collect()) > max(after)


@pytest.fixture(scope="module")
def delivered(spark, sf001, known):
    out, raw = new_run_dir(spark, "deliveries"), orders.raw_sheet(spark, sf001)
    for part in (0, 1):
        half = raw.where(F.pmod(F.xxhash64("order_date", "amount"), F.lit(2)) == part)
        load = orders.run_order_etl(spark, half, *orders.known_dimensions(spark, sf001), out, mode="append")
    return load


def test_stored_reports_equal_reports_on_the_sheet(spark, sf001, delivered):
    assert rows_of(order_reports.courses_by_month(spark, delivered)) == rows_of(orders.top_courses_by_month(spark, sf001))
    found = order_reports.courses_in_range(spark, delivered, orders.RANGE_START, orders.RANGE_END)
    assert rows_of(found) == rows_of(orders.top_courses_in_range(spark, sf001))
    assert rows_of(order_reports.packages_by_subject(spark, delivered)) == rows_of(orders.top_packages_by_subject(spark, sf001))


def test_range_report_reads_only_its_month(spark, delivered):
    ranged = orders.facts_between(spark, delivered.path("orders"), "2025-01-01", "2025-02-01")
    plan = ranged._jdf.queryExecution().executedPlan()
    assert "PartitionFilters: [isnotnull(month" in plan.toString()
    assert {r.month for r in ranged.select("month").distinct().collect()} == {"2025-01"}
