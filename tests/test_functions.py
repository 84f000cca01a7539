"""Column expressions on small rows built here, odd rows included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ledgerloom.functions.dates import birth_number_parts, date_from_yymmdd
from ledgerloom.functions.numbers import account_number, exact_mean, exact_ratio, int_from_text
from ledgerloom.functions.text import code_key, is_owner, unquote


def column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_unquote_and_code_key(spark):
    values = ['"OWNER"\r', '"OWNER"', "OWNER\r\r", '""', '"', 'a"b', '"a"b"', None, '" vklad "']
    assert column(spark, values, unquote) == ["OWNER", "OWNER", "OWNER", "", '"', 'a"b', 'a"b', None, " vklad "]
    assert column(spark, ['"vklad "\r', '" Prijem"', None], code_key) == ["VKLAD", "PRIJEM", None]


def test_owner_type(spark):
    values = ["OWNER", " owner", "OWNERSHIP", "DISPONENT", None]
    assert column(spark, values, is_owner) == [True, True, True, False, False]


def test_yymmdd_dates(spark):
    values = ["691231", "700101", "930230", "960229", "9601", "96013a", "", None, "0001011"]
    assert column(spark, values, date_from_yymmdd) == [
        dt.date(2069, 12, 31), dt.date(1970, 1, 1), None, dt.date(1996, 2, 29), None, None, None, None, None,
    ]


def test_birth_numbers(spark):
    # Birth numbers made up for the test, including malformed ones.
    values = ["706213", "450204", "40562", "2O0615", "995101", "805002", "7013", None, "75131"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    gender, birth = birth_number_parts(F.col("v"))
    got = [tuple(r) for r in df.select(gender, birth).collect()]
    assert got == [
        ("f", dt.date(1970, 12, 13)),
        ("m", dt.date(1945, 2, 4)),
        ("f", dt.date(1940, 6, 2)),
        ("m", None),
        ("f", dt.date(1999, 1, 1)),
        ("f", None),
        ("f", None),
        ("m", None),
        ("f", None),
    ]


def test_integers_round_half_away_from_zero(spark):
    values = ["700.5", "-2.50", "-0.40", "0.4", "12", "", "abc", None, " 7 "]
    assert column(spark, values, int_from_text) == [701, -3, 0, 0, 12, 0, 0, 0, 7]


def test_account_numbers(spark):
    values = ["00123", "12345678901234567890", "123456789012345678901", "", "12a", None]
    assert column(spark, values, account_number) == ["123", "12345678901234567890", None, None, None, None]


def test_exact_mean_and_ratio(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (1, None), (2, None)], "g int, v int")
    rows = {
        r.g: r.m
        for r in df.groupBy("g").agg(exact_mean(F.col("v"), 4, "decimal(14,4)").alias("m")).collect()
    }
    assert rows == {1: Decimal("1.5000"), 2: None}
    third = spark.range(1).select(
        exact_ratio(F.lit(1), F.lit(3), 8, "decimal(20,8)").alias("a"),
        exact_ratio(F.lit(-2), F.lit(3), 2, "decimal(20,2)").alias("b"),
        exact_ratio(F.lit(1), F.lit(0), 2, "decimal(20,2)").alias("c"),
        exact_ratio(F.lit(5), F.lit(8), 2, "decimal(20,2)").alias("d"),
    ).first()
    assert tuple(third) == (Decimal("0.33333333"), Decimal("-0.67"), None, Decimal("0.63"))
