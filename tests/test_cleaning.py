"""Hand-worked cases for the cleaning expressions, with odd inputs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.functions import cleaning as C
from quarry.functions.scoring import engagement_score, raw_engagement_score


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


AMOUNTS = [
    ("1 500,50", Decimal("1500.50"), 1500),
    ("-12,9", Decimal("-12.90"), -12),
    ("1e3", Decimal("1000.00"), 1000),
    ("1,234.56", Decimal("0.00"), 0),
    ("free", Decimal("0.00"), 0),
    ("12d", Decimal("0.00"), 0),
    (None, Decimal("0.00"), 0),
    ("1 500", Decimal("0.00"), 0),
    ("1_000", Decimal("0.00"), 0),
    ("inf", Decimal("0.00"), 0),
    (" 1 990,00", Decimal("1990.00"), 1990),
    ("0.125", Decimal("0.13"), 0),
    ("-0.125", Decimal("-0.13"), 0),
    ("99999999.99", Decimal("99999999.99"), 99999999),
]


@pytest.mark.parametrize("text,money,whole", AMOUNTS)
def test_amounts(spark, text, money, whole):
    assert _one(spark, [text], C.clean_amount) == [money]
    assert _one(spark, [text], C.clean_amount_whole) == [whole]
    assert _one(spark, [text], C.money_fits) == [True]


@pytest.mark.parametrize("text", ["100000000", "99999999.995", "-1e8", "1e400"])
def test_amounts_too_large(spark, text):
    assert _one(spark, [text], C.money_fits) == [False]
    assert _one(spark, [text], C.clean_amount) == [None]


def test_whole_amount_keeps_large_values(spark):
    assert _one(spark, ["100000000", "1e25"], C.clean_amount_whole) == [100000000, 0]


DATES = [
    ("2023-02-13", dt.datetime(2023, 2, 13)),
    ("02/13/2023", dt.datetime(2023, 2, 13)),
    ("13.02.2023", dt.datetime(2023, 2, 13)),
    ("01.02.2023", dt.datetime(2023, 1, 2)),
    ("1.2.2023", dt.datetime(2023, 1, 2)),
    ("13/2/2023", dt.datetime(2023, 2, 13)),
    ("2024-09-01 14:45:49", dt.datetime(2024, 9, 1, 14, 45, 49)),
    ("22.6.2025 22:34:05", dt.datetime(2025, 6, 22, 22, 34, 5)),
    ("31.02.2023", None),
    ("2025-13-01", None),
    ("2025/02/30", None),
    ("tbd", None),
    ("2024-09-01 25:00:00", None),
    ("2024-09-01 10:00:60", None),
    (" 2024-09-01", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", DATES)
def test_dates(spark, text, expected):
    got = _one(spark, [text], C.parse_order_timestamp)[0]
    assert got == expected


def test_subjects(spark):
    got = _one(spark, ["Math, Physics,,", ", Chemistry", "Math,\tLaw", " Химия ", None, "Math, Math"],
               C.split_subjects)
    assert got == [["Math", "Physics"], ["Chemistry"], ["Math", "Law"], ["Химия"], [], ["Math", "Math"]]


def test_handles(spark):
    df = spark.createDataFrame(
        [("https://h/@a_b?x=1",), ("https://h/@a/video/1",), ("a@b@c",), ("https://h/",), ("https://h/@",), (None,)],
        "url string",
    )
    got = [r[0] for r in df.select(C.resolve_handle(F.col("url"), F.lit("given"))).collect()]
    assert got == ["a_b", "a", "b", "given", "given", "given"]


SCORES = [
    ((10, 5, 1, 100), 0.4, 0.4),
    ((10, 5, 1, 0), 0.0, None),
    ((10, 5, 1, None), 0.0, None),
    ((10, 5, 1, -100), 0.0, -0.4),
    ((None, 5, 1, 100), None, None),
    ((0, 0, 500000000, 1000000000), 2.5, 2.5),
]


@pytest.mark.parametrize("counters,view_score,stream_score", SCORES)
def test_scores(spark, counters, view_score, stream_score):
    df = spark.createDataFrame([counters], "l bigint, c bigint, s bigint, v bigint")
    a, b = df.select(
        engagement_score(F.col("l"), F.col("c"), F.col("s"), F.col("v")),
        raw_engagement_score(F.col("l"), F.col("c"), F.col("s"), F.col("v")),
    ).first()
    assert a == pytest.approx(view_score) if view_score is not None else a is None
    assert b == pytest.approx(stream_score) if stream_score is not None else b is None


def test_epoch_text(spark):
    got = _one(spark, ["1770381500", "1770381500.0", None, "soon", "99999999999999"], C.epoch_seconds_text)
    assert got[0] == got[1] == dt.datetime(2026, 2, 6, 12, 38, 20)
    assert got[2] == got[3] == got[4] == dt.datetime(1970, 1, 1)
