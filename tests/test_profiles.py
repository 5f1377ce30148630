"""The profiles differ on purpose; hand-built rows tell them apart."""

import datetime as dt

from builders import USER_DIM_SCHEMA, events, play, record, records
from starforge.plans import relational as rel


def users_of(df):
    return {r.user_id: (r.first_name, r.level) for r in df.collect()}


def test_same_plays_in_two_files_take_the_last_files_first_play(spark):
    ev = events(spark, [play("d1", 0, level="free"), play("d1", 1, level="paid"),
                        play("d2", 0, level="paid"), play("d2", 1, level="free")])
    dim = spark.createDataFrame([("7", "Stored", "Name", "M", "free")], USER_DIM_SCHEMA)
    assert users_of(rel.build_users(ev, dim)) == {"7": ("Stored", "paid")}


def test_user_id_zero_is_real_and_blank_is_not(spark):
    ev = events(spark, [play("d1", 0, userId="0"), play("d1", 1, userId="")])
    dim = spark.createDataFrame([], USER_DIM_SCHEMA)
    assert set(users_of(rel.build_users(ev, dim))) == {"0"}


def test_time_key_is_rounded_but_parts_are_not(spark):
    ms = int(dt.datetime(2018, 11, 1, 23, 59, 59, 796000, tzinfo=dt.timezone.utc).timestamp() * 1000)
    row = rel.build_time(events(spark, [play("d1", 0, ts=ms)])).first()
    assert row.start_time == dt.datetime(2018, 11, 2, 0, 0, 0) and row.hour == 23 and row.day == 1


def test_relational_song_duration_rounds_half_up(spark):
    recs = records(spark, [record("s1", duration=200.5), record("s2", song_id="SO2", duration=200.49)])
    got = {r.song_id: r.duration for r in rel.build_songs(recs).collect()}
    assert got == {"SO1": 201, "SO2": 200}


def test_stored_songs_win_over_the_catalog(spark):
    recs = records(spark, [record("s1", title="New title")])
    stored = spark.createDataFrame([("SO1", "Stored title", "AR1", 1999, 10)],
                                   "song_id string, title string, artist_id string, year int, duration int")
    assert [r.title for r in rel.build_songs(recs, stored).collect()] == ["Stored title"]
