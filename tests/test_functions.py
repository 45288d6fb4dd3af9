"""Scalar conversions and text helpers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vitrine.functions import parse_amount, parse_int, parse_wall_time, strip, wall_time_date


def test_parse_amount(spark):
    df = spark.createDataFrame(
        [("12.50",), ("12",), ("1.005",), ("12,50",), (" 1.5",), ("1.23456789E7",), ("1.0E8",),
         ("99999999.99",), ("100000000.00",), ("-3.5",), ("abc",), (None,), ("",)],
        "s string",
    )
    got = [r[0] for r in df.select(parse_amount(F.col("s"))).collect()]
    assert got == [
        Decimal("12.50"), Decimal("12.00"), Decimal("1.01"), None, None, Decimal("12345678.90"),
        None, Decimal("99999999.99"), None, Decimal("-3.50"), None, None, None,
    ]


def test_parse_int(spark):
    df = spark.createDataFrame(
        [("7",), ("-1",), ("0",), ("2.0",), (" 7",), ("2147483648",), ("x",), (None,)], "s string"
    )
    got = [r[0] for r in df.select(parse_int(F.col("s"))).collect()]
    assert got == [7, -1, 0, None, None, None, None, None]


def test_wall_time_is_independent_of_session_zone(spark):
    df = spark.createDataFrame([("2024-03-05 00:01:00.123456",), ("2024-03-05 00:01:00",), ("bad",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        micros = [r[0] for r in df.select(F.unix_micros(parse_wall_time(F.col("s")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    base = int(dt.datetime(2024, 3, 5, 0, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert micros == [base + 123456, base, None]
    dates = [r[0] for r in df.select(wall_time_date(F.col("s"))).collect()]
    assert dates == [dt.date(2024, 3, 5), dt.date(2024, 3, 5), None]


def test_wall_time_in_source_zone(spark):
    df = spark.createDataFrame([("2024-03-05 00:01:00",)], "s string")
    v = df.select(F.unix_micros(parse_wall_time(F.col("s"), "America/Sao_Paulo"))).first()[0]
    assert v == int(dt.datetime(2024, 3, 5, 3, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_strip_removes_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([("\t 2 AB1  ",), ("  ",), (None,), ("a b",)], "s string")
    assert [r[0] for r in df.select(strip(F.col("s"))).collect()] == ["2 AB1", "", None, "a b"]


def test_amounts_are_plain_decimals(spark):
    rows = spark.createDataFrame([("1.5E3",), ("5\n",), ("1.23456789E7",), ("7",)], "a string")
    assert [str(r[0]) for r in rows.select(parse_amount(rows["a"])).collect()] == ["None", "None", "12345678.90", "7.00"]
