"""Text parsing never raises and reads exactly the documented shapes."""

import math

import pytest
from pyspark.sql import functions as F

from gustlake.functions import text
from gustlake.spec import TURBINES

from .helpers import naive, utc


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "value, expected",
    [
        (" 2 ", 2),
        ("17.0", 17),
        ("1.9", 1),
        ("+5", 5),
        ("007", 7),
        ("-4", -4),
        ("0", 0),
        ("1e1", None),
        ("T17", None),
        ("", None),
        (None, None),
        (".5", None),
        ("-2147483648", -2147483648),
        ("2147483648", None),
        ("987654321", 987654321),
    ],
)
def test_integer_part(spark, value, expected):
    assert _one(spark, text.integer_part, value) == expected


@pytest.mark.parametrize(
    "value, expected",
    [
        ("2022-03-01 00:00:00", utc(2022, 3, 1)),
        ("2026-02-01 10:15:00", utc(2026, 2, 1, 10, 15)),
        ("2022-3-1 0:00:00", None),
        ("2022-03-01T00:00:00", None),
        ("2022-02-30 00:00:00", None),
        ("2022-03-01 00:00:00 ", None),
        (" 2022-03-01 00:00:00", None),
        ("2022-03-01 00:00:00.000", None),
        ("2022-03-01 24:00:00", None),
        ("2022-03-01 10:00:60", None),
        ("not-a-time", None),
        ("", None),
        (None, None),
    ],
)
def test_strict_timestamp(spark, value, expected):
    got = _one(spark, text.strict_timestamp, value)
    assert naive(got) == naive(expected)


def test_strict_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("2022-03-01 00:00:00",)], "v string")
        micros = df.select(F.unix_micros(text.strict_timestamp("v")).alias("m")).first()["m"]
        day = df.select(text.utc_date(text.strict_timestamp("v")).alias("d")).first()["d"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(utc(2022, 3, 1).timestamp()) * 1_000_000
    assert str(day) == "2022-03-01"


@pytest.mark.parametrize(
    "value, expected",
    [
        ("10.5", 10.5),
        (" 7 ", 7.0),
        ("1e3", 1000.0),
        ("-0.4", -0.4),
        ("5.", 5.0),
        (".5", 0.5),
        ("NaN", "nan"),
        ("Infinity", math.inf),
        ("-Infinity", -math.inf),
        ("7,5", None),
        ("calm", None),
        ("n/a", None),
        ("1d", None),
        ("0x10", None),
        ("", None),
        (" ", None),
        ("\t", None),
        (None, None),
    ],
)
def test_decimal_number(spark, value, expected):
    got = _one(spark, text.decimal_number, value)
    if expected == "nan":
        assert math.isnan(got)
    else:
        assert got == expected


@pytest.mark.parametrize(
    "value, expected",
    [(None, False), ("", False), ("   ", False), ("\t", True), ("x", True), (" 1 ", True)],
)
def test_has_text_trims_only_spaces(spark, value, expected):
    assert _one(spark, text.has_text, value) is expected


@pytest.mark.parametrize(
    "path, expected",
    [
        ("/landing/wind/data_group_7.csv", 7),
        ("/landing/archive/old_data_group_07.csv", 7),
        ("/landing/wind/DATA_GROUP_3.csv", None),
        ("/landing/wind/data_group_3.csv.gz", None),
        ("/landing/wind/data_group_3_retry.csv", None),
        ("/landing/wind/unknown.csv", None),
        ("/landing/wind/data_group_99999999999.csv", None),
        (None, None),
    ],
)
def test_file_group(spark, path, expected):
    assert _one(spark, lambda c: text.file_group(c, TURBINES.file_pattern), path) == expected


@pytest.mark.parametrize(
    "ident, expected", [(1, 1), (5, 1), (6, 2), (0, 0), (-2147483648, -429496729), (None, None)]
)
def test_expected_group_is_64_bit(spark, ident, expected):
    assert _one(spark, lambda c: text.expected_group(c, 5), ident, "int") == expected
