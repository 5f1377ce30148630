"""Late files, repeated loads and day-by-day loads, on rows made up for these tests."""

import pytest
from builders import SONG_DIM_SCHEMA, USER_DIM_SCHEMA, events, play, record, records

from starforge.functions.casts import is_float_text, is_int32_text
from starforge.specs import struct


def test_numbers_with_a_line_break_do_not_pass(spark):
    rows = spark.createDataFrame([("5",), ("5\n",), ("1.5\n",), ("1.5",)], "t string")
    assert [tuple(r) for r in rows.select(is_int32_text("t"), is_float_text("t")).collect()] == [
        (True, True), (False, False), (False, False), (False, True)]


def daily_inputs(spark):
    day = "log_data/2025/12/2025-12-0{}-events-s000.json".format
    log = events(spark, [play(day(1), 0, level="free"), play(day(1), 1, song="Unknown", userId="8", ts=1764600000000),
                         play(day(2), 0, level="paid", ts=1764700000000), play(day(2), 1, ts=1541106106796), play(day(2), 2, ts=None)])
    recs = records(spark, [record("s1"), record("s2", song_id=None)])
    return recs, log, spark.createDataFrame([], USER_DIM_SCHEMA), spark.createDataFrame([], SONG_DIM_SCHEMA)
