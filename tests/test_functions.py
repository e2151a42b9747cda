from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeledger.functions import amount_text, clean_key, exact_amount, float32_amount, strip_quotes


@pytest.mark.parametrize(
    "raw, cleaned",
    [
        ('"007"', "7"),
        ('"00"7', "7"),
        ("100", "100"),
        ("0A1", "A1"),
        ("-007", "-007"),
        ("000", ""),
        ("0", ""),
        ("", ""),
        (" 007", " 007"),
        ('"0043"', "43"),
        ('"00B2"', "B2"),
    ],
)
def test_clean_key(spark, raw, cleaned):
    got = spark.createDataFrame([(raw,)], "v string").select(clean_key("v")).first()[0]
    assert got == cleaned


def test_strip_quotes_keeps_everything_else(spark):
    got = spark.createDataFrame([(' "a" b"" ',), (None,)], "v string").select(strip_quotes("v")).collect()
    assert [r[0] for r in got] == [" a b ", None]


EXACT_CASES = [
    ("0.1", Decimal("0.10")),
    ("19.99", Decimal("19.99")),
    ("131072.01", Decimal("131072.01")),
    ("1234567.89", Decimal("1234567.89")),
    ("16777217", Decimal("16777217.00")),
    ("0.005", Decimal("0.01")),
    ("-0.005", Decimal("-0.01")),
    ("-5.25", Decimal("-5.25")),
    ("1e3", Decimal("1000.00")),
    ("1.2345E+03", Decimal("1234.50")),
    ('" 12.5 "', Decimal("12.50")),
    ("12.5f", None),
    ("", None),
    ("1,5", None),
    ("12,50", None),
    ("5.00-", None),
    ("7.25-", None),
    ("N/A", None),
    ("NaN", None),
    ("Infinity", None),
    ("1e39", None),
    ("0E+38", Decimal("0.00")),
    ("-.0e99999999999", Decimal("0.00")),
    ("1e-99999999999", Decimal("0.00")),
    ("1e99999999999", None),
    ("9999999999999999.995", None),
    ("9999999999999999.994", Decimal("9999999999999999.99")),
]


@pytest.mark.parametrize("text, expected", EXACT_CASES)
def test_exact_amount(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(exact_amount(amount_text(F.col("t")))).first()[0]
    assert got == expected


FLOAT32_CASES = [
    ("0.1", Decimal("0.10000000149011612")),
    ("19.99", Decimal("19.989999771118164")),
    ("131072.01", Decimal("131072.015625")),
    ("1234567.89", Decimal("1234567.875")),
    ("16777217", Decimal("16777216")),
    ("0.005", Decimal("0.004999999888241291")),
    ("-5.25", Decimal("-5.25")),
    ("1e3", Decimal("1000")),
    ("12.5f", Decimal("12.5")),
    ("", None),
    ("1,5", None),
    ("5.00-", None),
    ("NaN", None),
    ("Infinity", None),
    ("1e39", None),
]


@pytest.mark.parametrize("text, expected", FLOAT32_CASES)
def test_float32_amount(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(float32_amount(amount_text(F.col("t")))).first()[0]
    assert got == expected


def test_float32_type_keeps_eighteen_places(spark):
    df = spark.createDataFrame([("0.1",)], "t string").select(float32_amount(F.col("t")).alias("a"))
    assert df.schema["a"].dataType.simpleString() == "decimal(38,18)"
    assert str(df.first()[0]) == "0.100000001490116120"
