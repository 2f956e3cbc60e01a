"""Strict decoding of topic messages; all values are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quarry.functions import messages as M
from quarry.operators import social as SO
from quarry.streaming.metrics import metric_rows

GOOD = {"type": "video_data", "data": {"id": "7", "user_id": "u", "caption": "c", "view_count": 5,
                                       "collected_at": "2026-02-10T01:02:03.5"}}


def decoded(spark, *values):
    rows = [(0, i, v if v is None else bytearray(v.encode())) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "partition int, offset bigint, value binary")
    return sorted(SO.decode_messages(messages).collect(), key=lambda r: r.offset)


def test_one_json_object_and_nothing_else(spark):
    text = json.dumps(GOOD)
    kept, padded, *broken = decoded(
        spark, text, f"  {text}\n", text.replace('"', "'"), text + " x", text + text, text + "] x", f"{text},{text}",
        f"[{text}]", text[:-1], '"video_data"', "5", "", None)
    for row in (kept, padded):
        assert (row.msg_type, row.id, row.view_count) == ("video_data", "7", 5)
        assert row.collected_at == dt.datetime(2026, 2, 10, 1, 2, 3, 500000)
    assert all(set(tuple(r)[2:]) == {None} for r in broken)


@pytest.mark.parametrize("field, value", [
    ("id", 7), ("user_id", True), ("caption", ["c"]), ("view_count", "5"), ("view_count", 5.0), ("view_count", 5.5),
    ("view_count", 2**63), ("view_count", None), ("collected_at", 1770000000), ("collected_at", "yesterday"),
    ("collected_at", "2026-02-30T00:00:00"), ("collected_at", "10:00"),
])
def test_field_of_another_type_is_null(spark, field, value):
    (row,) = decoded(spark, json.dumps(GOOD | {"data": GOOD["data"] | {field: value}}))
    assert row.msg_type == "video_data" and row[field] is None
    assert [row[f] for f in ("id", "user_id", "caption", "view_count") if f != field] == [
        GOOD["data"][f] for f in ("id", "user_id", "caption", "view_count") if f != field]


def test_type_must_be_text_and_data_an_object(spark):
    number, missing, flat = decoded(spark, json.dumps(GOOD | {"type": 3}), '{"data": {"id": "7"}}', '{"type": "video_data", "data": 4}')
    assert (number.msg_type, number.id) == (None, "7")
    assert (missing.msg_type, missing.id) == (None, "7")
    assert (flat.msg_type, flat.id) == ("video_data", None)


@pytest.mark.parametrize("text, expected", [
    ("2026-02-10T10:00:00Z", "2026-02-10 10:00:00"), ("2026-02-10T10:00:00+05:00", "2026-02-10 05:00:00"),
    ("2026-02-10 10:00", "2026-02-10 10:00:00"), ("2026-02-10T10:00:00.123456", "2026-02-10 10:00:00.123456"),
])
@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_times_without_zone_are_utc(spark, text, expected, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        frame = spark.createDataFrame([(text,)], "t string").select(F.unix_micros(M.iso_time(F.col("t"))).alias("us"))
        micros = frame.first().us
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    wanted = dt.datetime.fromisoformat(expected).replace(tzinfo=dt.timezone.utc)
    assert micros == int(wanted.timestamp()) * 1_000_000 + wanted.microsecond


@pytest.mark.parametrize("rows", [metric_rows, lambda m: SO.creator_engagement_windows(SO.route_messages(m, keep=["partition", "offset"]))])
def test_filters_do_not_parse_a_message_again(spark, capsys, rows):
    rows(spark.range(1).selectExpr("string(id) AS value", "0 AS partition", "id AS offset")).explain()
    assert capsys.readouterr().out.count("parseJson(") == 1
