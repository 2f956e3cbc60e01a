"""Physical-plan properties: built-in expressions only, top-k before the
shuffle, partition pruning on stored facts."""

import pytest

from quarry.plans import events, orders, social
from quarry.session import new_run_dir


def _plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [orders.top_courses_by_month, orders.top_packages_by_subject,
                                 orders.monthly_course_sales, orders.split_invalid_rows,
                                 social.flatten_videos, social.decode_messages, social.hourly_collection_replay,
                                 events.late_events, events.window_aggregates])
def test_no_python_functions(spark, sf001, job, capsys):
    plan = _plan(job(spark, sf001), capsys)
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf001, capsys):
    plan = _plan(orders.top_courses_by_month(spark, sf001), capsys)
    assert "WindowGroupLimit" in plan
    # The partial limit runs on the map side, before rows are shuffled by month.
    assert "row_number(), 5, Partial" in plan


def test_range_reads_only_its_months(spark, sf001, capsys):
    path = new_run_dir(spark, "plan-check") + "/orders"
    orders.write_month_partitions(orders.assign_order_ids(spark, sf001), path)
    df = orders.facts_between(spark, path, "2025-01-01", "2025-02-01")
    plan = _plan(df, capsys)
    assert "PartitionFilters: [isnotnull(month" in plan and "2025-01" in plan
    months = {r["month"] for r in df.select("month").distinct().collect()}
    assert months == {"2025-01"}
