"""Scalar functions: time conversions, calendar parts, rounding, text staging and checked casts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge.functions import casts, time


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr).first()[0]


def test_millis_conversions(spark):
    ts = 1541106106796
    row = spark.createDataFrame([(ts,)], "ts long").select(
        time.millis_to_timestamp("ts"), time.millis_to_second_truncated("ts"),
        time.millis_to_second_rounded("ts"), time.format_second("ts")).first()
    assert row[0] == dt.datetime(2018, 11, 1, 21, 1, 46, 796000)
    assert row[1] == dt.datetime(2018, 11, 1, 21, 1, 46)
    assert row[2] == dt.datetime(2018, 11, 1, 21, 1, 47)
    assert row[3] == "2018-11-01 21:01:46"


@pytest.mark.parametrize("ms,second", [(1764620446500, 46), (1764620447500, 48), (1764620446499, 46)])
def test_rounding_ties_to_even(spark, ms, second):
    got = one(spark, time.millis_to_second_rounded("ts"), ms, "ts long")
    assert got.second == second


def test_parts_do_not_depend_on_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = spark.createDataFrame([(1764633599999,)], "ts long").select(
            time.format_second("ts"), *time.calendar_parts(time.utc_wall_clock("ts"), "monday0")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row[0] == "2025-12-01 23:59:59"
    assert tuple(row[1:]) == (23, 1, 49, 12, 2025, 0)


def test_weekday_conventions_on_a_sunday(spark):
    sunday = dt.datetime(2018, 11, 25, 12, 0)
    df = spark.createDataFrame([(sunday,)], "t timestamp_ntz")
    got = df.select(*[time.weekday(F.col("t"), c) for c in time.WEEKDAY_CONVENTIONS]).first()
    assert tuple(got) == (6, 0, 1)


def test_iso_week_beside_calendar_year(spark):
    ms = int(dt.datetime(2025, 12, 31, 10, tzinfo=dt.timezone.utc).timestamp() * 1000)
    parts = spark.createDataFrame([(ms,)], "ts long").select(
        *time.calendar_parts(time.utc_wall_clock("ts"), None)).first().asDict()
    assert parts["week"] == 1 and parts["year"] == 2025 and parts["month"] == 12


@pytest.mark.parametrize("value,ok", [("12", True), ("+5", True), ("-7", True), ("", False), (" 5", False),
                                      ("5 ", False), ("12a", False), ("2147483648", False), ("1.0", False),
                                      (None, False)])
def test_int_check(spark, value, ok):
    assert one(spark, casts.is_int32_text("s"), value, "s string") is ok


@pytest.mark.parametrize("value,ok", [("495.3073", True), ("NaN", True), ("Infinity", True), ("-1", True),
                                      ("1e5", True), (".5", True), ("12a.5", False), ("", False), (" 1", False),
                                      ("1.2.3", False)])
def test_float_check(spark, value, ok):
    assert one(spark, casts.is_float_text("s"), value, "s string") is ok


def test_cast_failures_one_row_per_field(spark):
    df = spark.createDataFrame([("f1", "x", "1"), ("f2", "2", "")], "source_file string, a string, b string")
    got = sorted(casts.cast_failures(df, {"a": "int", "b": "int"}, ["source_file"]).collect())
    assert [tuple(r) for r in got] == [("f1", "a", "x"), ("f2", "b", "")]
