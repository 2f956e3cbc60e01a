"""Two loads of the same sheet into one folder: ids stay, facts append."""

from pyspark.sql import functions as F

from quarry.plans import orders
from quarry.session import new_run_dir

from result_rows import rows_of


def test_second_load_renumbers_nothing_and_continues_ids(spark, sf001):
    out = new_run_dir(spark, "two-loads")
    raw = orders.raw_sheet(spark, sf001)
    first = orders.run_order_etl(spark, raw, *orders.known_dimensions(spark, sf001), out_dir=out, mode="overwrite")
    dims_before = {t: rows_of(spark.read.parquet(first.path(t))) for t in ("subjects", "courses", "packages")}
    facts_before = spark.read.parquet(first.path("orders")).count()
    known = [spark.read.parquet(first.path(t)) for t in ("subjects", "courses", "packages")]
    second = orders.run_order_etl(spark, raw, *known, out_dir=out, mode="append")
    for t, rows in dims_before.items():
        assert rows_of(spark.read.parquet(second.path(t))) == rows
    summary = {r["metric"]: r["value"] for r in spark.read.parquet(second.path("load_summary")).collect()}
    assert summary["new_subjects"] == summary["new_courses"] == summary["new_packages"] == 0
    assert summary["sheet_lines"] == summary["empty_lines"] + summary["facts_loaded"] + summary["lines_rejected"]
    ids = spark.read.parquet(second.path("orders")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("order_id").alias("d"), F.min("order_id").alias("lo"),
        F.max("order_id").alias("hi")).first()
    assert ids["n"] == ids["d"] == ids["hi"] == 2 * facts_before and ids["lo"] == 1
