"""The cleaning expressions against plain-Python versions over every distinct
text of the landed sheets (the odd copy included)."""

import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from quarry.functions.cleaning import NA_TOKENS
from quarry.plans import orders as O

PLAIN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
LAYOUTS = [
    (re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})"), (1, 2, 3)),
    (re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4})"), (3, 1, 2)),
    (re.compile(r"(\d{1,2})\.(\d{1,2})\.(\d{4})"), (3, 1, 2)),
    (re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4})"), (3, 2, 1)),
    (re.compile(r"(\d{1,2})\.(\d{1,2})\.(\d{4})"), (3, 2, 1)),
]
TIME = re.compile(r" (\d{1,2}):(\d{2}):(\d{2})")


def py_timestamp(text):
    if text is None:
        return None
    for rx, (yi, mi, di) in LAYOUTS:
        m = rx.match(text)
        if not m:
            continue
        rest = text[m.end():]
        hms = (0, 0, 0)
        if rest:
            t = TIME.fullmatch(rest)
            if not t:
                continue
            hms = tuple(int(x) for x in t.groups())
        try:
            return dt.datetime(int(m.group(yi)), int(m.group(mi)), int(m.group(di)), *hms)
        except ValueError:
            continue
    return None


def py_money(text):
    if text is None:
        return Decimal("0.00"), True
    t = text.replace(" ", "").replace(",", ".")
    if not PLAIN.fullmatch(t):
        return Decimal("0.00"), True
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, False
    if abs(v) >= 10 ** 8:
        return None, False
    return v, True


def py_whole(text):
    if text is None:
        return 0
    t = text.replace(" ", "").replace(",", ".")
    if not PLAIN.fullmatch(t):
        return 0
    v = int(Decimal(t))
    return v if -(2 ** 63) <= v < 2 ** 63 else 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dates_match_python(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = O.clean_timestamps_or_null(spark, d).collect()
    assert got
    for r in got:
        assert r["order_ts"] == py_timestamp(r["date_text"]), r["date_text"]
    defaulted = {r["date_text"]: (r["order_date"], r["defaulted"]) for r in O.clean_dates_with_default(spark, d).collect()}
    for text, (day, flag) in defaulted.items():
        ts = py_timestamp(text)
        assert flag == (ts is None)
        assert day == (ts.date() if ts else dt.date(2026, 3, 1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amounts_match_python(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    for r in O.clean_amounts(spark, d).collect():
        assert (r["amount"], r["fits"]) == py_money(r["amount_text"]), r["amount_text"]
    for r in O.clean_amounts_whole(spark, d).collect():
        assert r["amount"] == py_whole(r["amount_text"]), r["amount_text"]


def test_subjects_match_python(spark, data_root):
    d = os.path.join(data_root, "odd")
    for r in O.split_subjects(spark, d).collect():
        text = r["subjects_text"]
        expect = [] if text is None or text in NA_TOKENS else [s.strip() for s in text.split(",") if s.strip()]
        assert r["subject_list"] == expect, text
