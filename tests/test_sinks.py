"""Readers and writers on files the tests build: CSV line shapes, malformed
JSON lines, append versus overwrite, and month rewrites."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.plans import orders
from quarry.session import new_run_dir
from quarry.sources.payloads import read_profiles
from quarry.sources.sheets import read_order_csv

from result_rows import rows_of

FACTS = "order_id bigint, user_id bigint, course_id bigint, package_id bigint, order_date date, amount decimal(10,2), payment_status string"


def _write(path, text):
    with open(f"{path}/part.csv", "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_lines_are_padded_and_trimmed_by_position(spark, tmp_path):
    folder = str(tmp_path)
    # Made-up sheet lines: a short line, a long line, a quoted comma, NA text
    # and surrounding blanks that must stay.
    _write(folder, 'a,tg,2024-01-02\n'
                   'b,tg,2024-01-03,"1 490,00",Math,X,3m,n1,n2,extra1,extra2\n'
                   'c, tg ,N/A,,NULL,"Y, the course",9m\n')
    rows = {r["name"]: r for r in read_order_csv(spark, folder, header=False).collect()}
    assert rows["a"]["amount"] is None and rows["a"]["col_9"] is None
    assert rows["b"]["amount"] == "1 490,00" and rows["b"]["col_9"] == "n2"
    assert rows["c"]["source"] == " tg " and rows["c"]["order_date"] is None
    assert rows["c"]["subjects"] is None and rows["c"]["course_name"] == "Y, the course"


def test_malformed_json_lines_give_nulls(spark, tmp_path):
    folder = str(tmp_path)
    with open(f"{folder}/part.json", "w") as fh:
        # Made-up responses: one good, one cut off, one with a wrong type.
        fh.write('{"username": "a", "collected_at": "2026-02-10T01:02:03.000004Z", '
                 '"userInfo": {"user": {"id": "1"}}}\n')
        fh.write('{"username": "b", "collected_at": \n')
        fh.write('{"username": "c", "collected_at": "2026-02-10T01:00:00.000000Z", "userInfo": 5}\n')
    rows = read_profiles(spark, folder).collect()
    assert len(rows) == 3
    good = [r for r in rows if r["username"] == "a"][0]
    assert good["userInfo"]["user"]["id"] == "1"
    assert good["collected_at"] == dt.datetime(2026, 2, 10, 1, 2, 3, 4)
    assert [r["userInfo"] for r in rows if r["username"] == "c"] == [None]


def test_append_doubles_and_overwrite_keeps_one_copy(spark):
    target = new_run_dir(spark, "append") + "/orders"
    facts = spark.createDataFrame(
        [(1, 1000, 5, None, dt.date(2025, 1, 2), Decimal("10.00"), "completed"),
         (2, 1000, 5, None, dt.date(2025, 1, 2), Decimal("10.00"), "completed")], FACTS)
    orders.append_rows(facts, target, batch_rows=1)
    orders.append_rows(facts, target, batch_rows=1)
    assert spark.read.parquet(target).count() == 4
    orders.append_rows(facts, target, mode="overwrite")
    assert rows_of(spark.read.parquet(target)) == rows_of(facts)


def test_rewriting_a_month_replaces_only_that_month(spark):
    path = new_run_dir(spark, "months") + "/orders"
    facts = spark.createDataFrame(
        [(1, 1000, 1, 1, dt.date(2025, 1, 5), Decimal("1.00"), "completed"),
         (2, 1000, 1, 1, dt.date(2025, 2, 5), Decimal("2.00"), "completed"),
         (3, 1000, 1, 1, dt.date(2025, 2, 6), Decimal("3.00"), "completed")], FACTS)
    orders.write_month_partitions(facts, path)
    orders.write_month_partitions(facts.where(F.col("order_id") == 3), path)
    got = {r["order_id"]: r["month"] for r in spark.read.parquet(path).collect()}
    assert got == {1: "2025-01", 3: "2025-02"}
