"""Typed readings of delivered text."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cinelake.functions import parsing


@pytest.mark.parametrize(
    "text, expected",
    [
        ("123000", 123000.0), ("123000.0", 123000.0), ("1.23E+05", 123000.0), (" 42 ", 42.0),
        ("-7", -7.0), ("NaN", "nan"), ("Infinity", math.inf), ("12,500,000", None), ("", None),
        ("/x.jpg", None), ("12d", None), ("0x10", None), ("None", None), (None, None),
    ],
)
def test_amounts(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parsing.as_amount(F.col("t")).alias("v")).collect()[0].v
    if expected == "nan":
        assert math.isnan(got)
    else:
        assert got == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2013-04-05", dt.date(2013, 4, 5)), ("2013-02-30", None), ("2013/04/05", None), ("20130405", None),
        ("TBA", None), ("2013", None), ("05-04-2013", None), (" 2013-04-05", None), (None, None),
    ],
)
def test_release_dates(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parsing.as_release_date(F.col("t")).alias("v")).collect()[0].v
    assert got == expected


@pytest.mark.parametrize(
    "text, digit_id, long_id, signed",
    [
        ("00123", True, 123, 123), ("-42", False, None, -42), (" 123", False, None, 123), ("12.0", False, None, None),
        ("99999999999999999999", True, None, None), ("abc", False, None, None), ("", False, None, None), ("12\n", False, None, 12),
    ],
)
def test_ids(spark, text, digit_id, long_id, signed):
    row = spark.createDataFrame([(text,)], "t string").select(
        parsing.is_digit_id(F.col("t")).alias("d"),
        parsing.as_long_id(F.col("t")).alias("l"),
        parsing.as_signed_long(F.col("t")).alias("s"),
    ).collect()[0]
    assert (bool(row.d), row.l, row.s) == (digit_id, long_id, signed)


def test_financial_test_rejects_non_finite_and_edges(spark):
    values = [(1000.0,), (1001.0,), (float("nan"),), (float("inf"),), (None,), (-5.0,)]
    df = spark.createDataFrame(values, "v double")
    kept = [r.v for r in df.where(parsing.is_real_amount_above(F.col("v"), 1000)).collect()]
    assert kept == [1001.0]
