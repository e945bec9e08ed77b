"""Scalar text, number and month rules on hand-made cells."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.months import full_month_label, is_month_label, month_start
from shelfwise.functions.numbers import crore_label, parse_amount, round_half_even, row_unit_cost
from shelfwise.functions.text import (
    clean_text,
    collapse_spaces,
    drop_every_dot_zero,
    drop_trailing_dot_zero,
    null_tokens,
    store_code_key,
    upper_text,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "cell, expected",
    [(" \tabc ", "abc"), ("　", None), ("", None), (None, None), (" a  b ", "a  b")],
)
def test_clean_text_trims_unicode_space(spark, cell, expected):
    assert one(spark, clean_text, cell) == expected


def test_upper_and_collapse(spark):
    assert one(spark, upper_text, "  orvita\thealth  - x ") == "ORVITA\tHEALTH  - X"
    assert one(spark, collapse_spaces, "  orvita\thealth  - x ") == "ORVITA HEALTH - X"


@pytest.mark.parametrize("cell, every, trailing", [("105.0", "105", "105"), ("10.05", "105", "10.05"), ("6000", "6000", "6000")])
def test_dot_zero_rules(spark, cell, every, trailing):
    assert one(spark, drop_every_dot_zero, cell) == every
    assert one(spark, drop_trailing_dot_zero, cell) == trailing


@pytest.mark.parametrize(
    "cell, key",
    [("005", "5"), ("5", "5"), ("5.0", "5"), ("X1:005", "5"), ("000", "0"), ("AREA1:06000", "6000"), (" 0006001 ", "6001"), ("A:", None)],
)
def test_store_code_key(spark, cell, key):
    assert one(spark, store_code_key, cell) == key


@pytest.mark.parametrize("cell, expected", [("#N/A", None), ("nan", None), (" N/A ", None), ("560001", "560001"), ("NAGPUR", "NAGPUR")])
def test_null_tokens(spark, cell, expected):
    assert one(spark, null_tokens, cell) == expected


@pytest.mark.parametrize(
    "cell, expected",
    [
        ("12", "12"), (" 5 ", "5"), ("12.0", "12"), ("-0.004", "-0.004"), ("1.234560E+03", "1234.56"),
        ("1e-10", "1E-10"), (".5", "0.5"), ("abc", "0"), ("NIL", "0"), ("1,200", "0"), ("#VALUE!", "0"),
        ("", "0"), (None, "0"), ("NaN", "0"), ("8774.370000877538", "8774.370000877538"),
    ],
)
def test_parse_amount(spark, cell, expected):
    assert one(spark, parse_amount, cell) == Decimal(expected)


@pytest.mark.parametrize("cell, expected", [("1.015", "1.02"), ("1.025", "1.02"), ("-0.004", "0.00"), ("2.675", "2.68")])
def test_half_even_rounding(spark, cell, expected):
    assert one(spark, lambda c: round_half_even(parse_amount(c), 2, "decimal(18,2)"), cell) == Decimal(expected)


@pytest.mark.parametrize(
    "cost, qty, expected",
    [("5988.97", "40", "149.7242"), ("288.03", "8", "36.0038"), ("100", "0", "0"), ("100", "-2", "0"), ("10", "3", "3.3333"),
     ("1", "0.000000001", "1000000000"), ("3", "2.0000000000004", "1.5")],
)
def test_row_unit_cost_exact_half_even(spark, cost, qty, expected):
    df = spark.createDataFrame([(cost, qty)], "c string, q string")
    got = df.select(row_unit_cost(parse_amount("c"), parse_amount("q")).alias("u")).first()["u"]
    assert got == Decimal(expected)


@pytest.mark.parametrize(
    "label, date, full",
    [("June 2026", dt.date(2026, 6, 1), "June 2026"), ("Jun 2026", dt.date(2026, 6, 1), "June 2026"),
     ("Feb 2026", dt.date(2026, 2, 1), "February 2026"), ("Junio 2026", None, None), ("June 26", None, None)],
)
def test_month_labels(spark, label, date, full):
    assert one(spark, month_start, label) == date
    assert one(spark, full_month_label, label) == full
    assert one(spark, is_month_label, label) == (date is not None)


def test_crore_label_half_up(spark):
    assert one(spark, crore_label, Decimal("1234.565"), "decimal(20,3)") == "1,234.57 Cr"
