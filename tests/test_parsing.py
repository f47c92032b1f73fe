"""Counter, timestamp and duration parsing, including malformed forms."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chanlake.functions.parsing import parse_counter, parse_duration, parse_timestamp


def _one(spark, raw, parser):
    df = spark.createDataFrame([(raw,)], "raw string")
    value, error = parser(F.col("raw"))
    return df.select(value.alias("v"), error.alias("e")).first()


@pytest.mark.parametrize(
    "raw, expected",
    [("12", 12), ("3000000000", 3000000000), ("007", 7), ("9223372036854775807", 9223372036854775807)],
)
def test_counter_valid(spark, raw, expected):
    row = _one(spark, raw, lambda c: parse_counter(c, "viewCount", True))
    assert row.v == expected and row.e is None


@pytest.mark.parametrize("raw", ["1.5", "0x10", "", " 12", "12 ", "12\n", "1.2e6", "-1", "9223372036854775808", "١٢"])
@pytest.mark.parametrize("required", [True, False])
def test_counter_malformed(spark, raw, required):
    row = _one(spark, raw, lambda c: parse_counter(c, "likeCount", required))
    assert row.v is None and row.e


def test_counter_absent(spark):
    assert _one(spark, None, lambda c: parse_counter(c, "likeCount", False)) == (0, None)
    row = _one(spark, None, lambda c: parse_counter(c, "viewCount", True))
    assert row.v is None and row.e


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_timestamp_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = _one(spark, "2022-03-13T02:30:00Z", lambda c: parse_timestamp(c, "publishedAt"))
        assert row.v == dt.datetime(2022, 3, 13, 2, 30, 0) and row.e is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "raw",
    [
        "2022-03-13T02:30:00.5Z",
        "2022-03-13T02:30:00+02:00",
        "2022-03-13T02:30:00",
        "2022-02-30T10:00:00Z",
        "2022-01-01T24:00:00Z",
        "2022-1-01T00:00:00Z",
        "",
        None,
    ],
)
def test_timestamp_rejected(spark, raw):
    row = _one(spark, raw, lambda c: parse_timestamp(c, "publishedAt"))
    assert row.v is None and row.e


@pytest.mark.parametrize(
    "raw, secs",
    [
        ("PT15S", 15),
        ("PT4M13S", 253),
        ("PT1H2M3S", 3723),
        ("PT90M", 5400),
        ("P0D", 0),
        ("P1DT2H", 93600),
        ("P1W", 604800),
        ("PT1.9S", 1),
        ("PT3M7.5S", 187),
        ("P2W3DT4H5M6S", 2 * 604800 + 3 * 86400 + 4 * 3600 + 5 * 60 + 6),
    ],
)
def test_duration_valid(spark, raw, secs):
    row = _one(spark, raw, lambda c: parse_duration(c, "duration"))
    assert row.v == secs and row.e is None


@pytest.mark.parametrize(
    "raw", ["P", "PT", "P1M", "P1Y", "-PT5S", "4:13", "PT1.S", "P1DT", "pt5s", "PT5", "P1.5D", "", None, "PT99999999999999999999S"]
)
def test_duration_rejected(spark, raw):
    row = _one(spark, raw, lambda c: parse_duration(c, "duration"))
    assert row.v is None and row.e


def test_trailing_line_break_is_an_error(spark):
    for parser, raw in ((parse_timestamp, "2020-01-02T03:04:05Z\n"), (parse_duration, "PT15S\n")):
        row = _one(spark, raw, lambda c, parser=parser: parser(c, "field"))
        assert row.v is None and row.e
