"""The lake star: full rebuilds written as Parquet folders.

Two rule sets: ``sql`` (distinct rows, as the SQL build states them) and ``df`` (one row per
key from its first record, as the DataFrame build means them). Songs are split into folders
by (year, artist_id) and time by (year, month); the DataFrame build also splits the fact by
the play's (year, month).
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.time import calendar_parts, format_second, millis_to_timestamp, utc_wall_clock
from starforge.operators.dedupe import distinct_rows, first_by_key
from starforge.operators.filters import plays
from starforge.operators.keys import unique_ids
from starforge.operators.matching import join_on_title, join_on_title_artist
from starforge.sinks import (
    read_parquet,
    read_partitioned,
    read_small_folders,
    row_counts,
    run_concurrently,
    write_ordered,
    write_parquet,
    write_partitioned,
    write_small_folders,
)
from starforge.specs import (
    ARRIVAL_ORDER,
    ARTISTS_SCHEMA,
    SONGPLAYS_MILLIS_SCHEMA,
    SONGPLAYS_SCHEMA,
    SONGS_SCHEMA,
    TIME_TEXT_NO_WEEKDAY_SCHEMA,
    TIME_TEXT_SCHEMA,
    USERS_SCHEMA,
)

SONG_VALUES = ["song_id", "title", "artist_id", "year", "duration"]
def artist_values() -> list:
    return [
    F.col("artist_id"),
    F.col("artist_name").alias("name"),
    F.col("artist_location").alias("location"),
    F.col("artist_latitude").alias("latitude"),
    F.col("artist_longitude").alias("longitude"),
    ]


def user_values() -> list:
    return [
    F.col("userId").alias("user_id"),
    F.col("firstName").alias("first_name"),
    F.col("lastName").alias("last_name"),
    F.col("gender"),
    F.col("level"),
    ]

SONGS_SPLIT = ["year", "artist_id"]
TIME_SPLIT = ["year", "month"]
FACT_SPLIT = ["year", "month"]
FACT_ORDER = ["user_id", "session_id"]


def songs_sql(records: DataFrame) -> DataFrame:
    """Distinct raw song rows; NULL ids stay."""
    return distinct_rows(records, SONG_VALUES)


def songs_df(records: DataFrame) -> DataFrame:
    """One row per song id (NULL is one id) from its first record."""
    return first_by_key(records, ["song_id"], ARRIVAL_ORDER, SONG_VALUES[1:]).select(*SONG_VALUES)


def artists_sql(records: DataFrame) -> DataFrame:
    """Distinct raw artist rows with a known id; empty locations stay empty."""
    return distinct_rows(records.where(F.col("artist_id").isNotNull()), artist_values())


def artists_df(records: DataFrame) -> DataFrame:
    """One row per artist id (NULL is one id) from its first record."""
    firsts = first_by_key(records, ["artist_id"], ARRIVAL_ORDER,
                          ["artist_name", "artist_location", "artist_latitude", "artist_longitude"])
    return firsts.select(*artist_values())


def users_sql(events: DataFrame) -> DataFrame:
    """Distinct user rows of plays with a user id; a level change gives two rows."""
    return distinct_rows(plays(events).where(F.col("userId").isNotNull()), user_values())


def users_df(events: DataFrame) -> DataFrame:
    """One row per user id (NULL is one id) from the user's first play."""
    firsts = first_by_key(plays(events), ["userId"], ARRIVAL_ORDER, ["firstName", "lastName", "gender", "level"])
    return firsts.select(*user_values())


def _time(events: DataFrame, weekday: str | None) -> DataFrame:
    seconds = (plays(events).where(F.col("ts").isNotNull())
               .select(F.floor(F.col("ts") / F.lit(1000)).alias("_s")).distinct())
    wall = utc_wall_clock(F.col("_s") * F.lit(1000))
    return seconds.select(format_second(F.col("_s") * F.lit(1000)).alias("start_time"), *calendar_parts(wall, weekday))


def time_sql(events: DataFrame) -> DataFrame:
    """One row per play second with a text key; weekday Sunday 1 to Saturday 7."""
    return _time(events, "sunday1")


def time_df(events: DataFrame) -> DataFrame:
    """One row per play second with a text key; no weekday."""
    return _time(events, None)


def songplays_sql(events: DataFrame, records: DataFrame) -> DataFrame:
    """Plays paired with every record of their title and artist name; location is the artist's."""
    pairs = join_on_title_artist(plays(events), records)
    return unique_ids(pairs.select(
        millis_to_timestamp("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        F.col("artist_location").alias("location"),
        F.col("userAgent").alias("user_agent"),
    ), "songplay_id").select(*SONGPLAYS_SCHEMA.fieldNames())


def songplays_df(events: DataFrame, records: DataFrame) -> DataFrame:
    """Plays paired with every record of their title; start_time stays epoch milliseconds;
    year and month are those of the play in UTC.

    A merge join leaves all pairs of a title next to each other, where their repeated ids take little room."""
    songs = records.select("title", "song_id", "artist_id").hint("merge")
    pairs = join_on_title(plays(events), songs)
    wall = utc_wall_clock("ts")
    return unique_ids(pairs.select(
        F.col("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        F.year(wall).alias("year"),
        F.month(wall).alias("month"),
    ), "songplay_id").select(*SONGPLAYS_MILLIS_SCHEMA.fieldNames())


# How each lake table is built and laid out under each rule set.
LAKE_TABLES = {
    "sql": {
        "songs": (songs_sql, SONGS_SCHEMA, SONGS_SPLIT, None),
        "artists": (artists_sql, ARTISTS_SCHEMA, None, None),
        "users": (users_sql, USERS_SCHEMA, None, None),
        "time": (time_sql, TIME_TEXT_SCHEMA, TIME_SPLIT, None),
        "songplays": (songplays_sql, SONGPLAYS_SCHEMA, None, FACT_ORDER),
    },
    "df": {
        "songs": (songs_df, SONGS_SCHEMA, SONGS_SPLIT, None),
        "artists": (artists_df, ARTISTS_SCHEMA, None, None),
        "users": (users_df, USERS_SCHEMA, None, None),
        "time": (time_df, TIME_TEXT_NO_WEEKDAY_SCHEMA, TIME_SPLIT, None),
        "songplays": (songplays_df, SONGPLAYS_MILLIS_SCHEMA, FACT_SPLIT, None),
    },
}
CATALOG_TABLES = ("songs", "artists")
# A play can match many songs. Such rows are too many to be shuffled; they go into their few folders as they come.
MULTIPLIED_TABLES = ("songplays",)


def build(rules: str, table: str, records: DataFrame, events: DataFrame) -> DataFrame:
    fn = LAKE_TABLES[rules][table][0]
    if table in CATALOG_TABLES:
        return fn(records)
    if table == "songplays":
        return fn(events, records)
    return fn(events)


def write_table(df: DataFrame, path: str, split: list[str] | None, order: list[str] | None, gather: bool = True) -> str:
    """Replace a lake table: split into folders (see ``write_partitioned`` for ``gather``), ordered, or plain."""
    if split == SONGS_SPLIT:
        return write_small_folders(df, path, split)
    if split:
        return write_partitioned(df, path, split, gather=gather)
    if order:
        return write_ordered(df, path, order)
    return write_parquet(df, path)


def read_table(spark: SparkSession, rules: str, table: str, path: str) -> DataFrame:
    """Read a lake table back with its declared schema (folder values keep their types)."""
    _, schema, split, _ = LAKE_TABLES[rules][table]
    if split == SONGS_SPLIT:
        return read_small_folders(spark, path, schema)
    return read_partitioned(spark, path, schema, split) if split else read_parquet(spark, path, schema)


def rebuild(spark: SparkSession, rules: str, records: DataFrame, events: DataFrame, out: str) -> DataFrame:
    """Build and replace all five tables under ``out`` (written as concurrent jobs, the fact last);
    row counts read back from what was written."""
    writes = {table: partial(write_table, build(rules, table, records, events), f"{out}/{table}", split, order, table not in MULTIPLIED_TABLES)
              for table, (_, _, split, order) in LAKE_TABLES[rules].items()}
    # How many folders a task keeps open is set for the session: it must not apply to tables of many folders.
    last = [writes.pop(table) for table in MULTIPLIED_TABLES]
    run_concurrently(*writes.values())
    run_concurrently(*last)
    written = {table: read_table(spark, rules, table, f"{out}/{table}") for table in LAKE_TABLES[rules]}
    return row_counts(spark, written)


def partition_census(spark: SparkSession, out: str) -> DataFrame:
    """Folders of the split tables of a ``sql`` rebuild at ``out``, with rows per folder."""
    songs = read_table(spark, "sql", "songs", f"{out}/songs").groupBy("year", "artist_id").agg(
        F.count(F.lit(1)).alias("rows"))
    time = read_table(spark, "sql", "time", f"{out}/time").groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"))
    return songs.select(F.lit("songs").alias("table_name"), "year", "artist_id",
                        F.lit(None).cast("int").alias("month"), "rows").unionByName(
        time.select(F.lit("time").alias("table_name"), "year", F.lit(None).cast("string").alias("artist_id"),
                    "month", "rows"))
