"""The relational star: dimensions merged into stored tables with keys, and a fact matched on
title, artist name and whole-second length.

Arrival order is (source_file, line_in_file). "First" and "last" picks are aggregations, the
fact's surrogate key is a dense numbering built from per-block counts, and merges are joins
against the stored dimension, so nothing gathers a hot user or song in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.time import (
    calendar_parts,
    millis_to_second_rounded,
    millis_to_timestamp,
    utc_wall_clock,
    utc_wall_clock_of,
)
from starforge.functions.numeric import round_half_up_int
from starforge.operators.dedupe import first_by_key
from starforge.operators.filters import known_user, plays
from starforge.operators.keys import dense_ids_in_place, insert_ignore
from starforge.operators.matching import (
    attach_artist_name,
    lookup_song,
    lookup_song_left,
    one_song_per_match_key,
)
from starforge.operators.ordering import preview
from starforge.session import new_work_dir
from starforge.sinks import write_parquet
from starforge.specs import ARRIVAL_ORDER, SONGPLAYS_SCHEMA

USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]


def first_song_records(records: DataFrame) -> DataFrame:
    """Each non-NULL song id with its first record in arrival order (duration unrounded)."""
    return first_by_key(records.where(F.col("song_id").isNotNull()), ["song_id"], ARRIVAL_ORDER,
                        ["title", "artist_id", "year", "duration"])


def build_songs(records: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Insert new catalog songs into ``target``: stored rows win; a song's first record counts."""
    new = first_song_records(records).select(
        "song_id", "title", "artist_id", "year", round_half_up_int("duration").alias("duration")
    )
    if target is None:
        return new
    stored = target.select("song_id", "title", "artist_id", "year", F.col("duration").cast("int").alias("duration"))
    return insert_ignore(stored, new, ["song_id"])


def build_artists(records: DataFrame) -> DataFrame:
    """One row per non-NULL artist id from its first record; locations and coordinates as stored."""
    first = first_by_key(records.where(F.col("artist_id").isNotNull()), ["artist_id"], ARRIVAL_ORDER,
                         ["artist_name", "artist_location", "artist_latitude", "artist_longitude"])
    return first.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def build_songs_with_artist(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs with their artist's name, the shape the play lookup matches against."""
    return attach_artist_name(songs, artists)


def _merge_users(play_users: DataFrame, target: DataFrame) -> DataFrame:
    """Merge per-user (first_*, level) rows into a stored users table.

    A stored user keeps names and gender and takes the plays' level; a new user is inserted
    from its first play; stored users without plays are unchanged.
    """
    stored = target.select(*USER_COLUMNS).withColumn("_stored", F.lit(True))
    both = stored.join(play_users.withColumn("_played", F.lit(True)), on="user_id", how="full_outer")
    stored_row = F.col("_stored").isNotNull()
    return both.select(
        "user_id",
        F.when(stored_row, F.col("first_name")).otherwise(F.col("p_first_name")).alias("first_name"),
        F.when(stored_row, F.col("last_name")).otherwise(F.col("p_last_name")).alias("last_name"),
        F.when(stored_row, F.col("gender")).otherwise(F.col("p_gender")).alias("gender"),
        F.when(F.col("_played").isNotNull(), F.col("p_level")).otherwise(F.col("level")).alias("level"),
    )


def newest_file() -> Column:
    """Order in which plays decide a level: files in turn, and of each file a user's first play."""
    return F.struct(F.col("source_file"), -F.col("line_in_file"))


def play_user_marks(events: DataFrame, level_order: Column) -> DataFrame:
    """Per play user ``first`` (place and names of the first play) and ``last`` (level, and place in
    ``level_order``, of the play that decides it). Marks of several loads merge by minimum and maximum."""
    return known_user(plays(events)).groupBy(F.col("userId").alias("user_id")).agg(
        F.min(F.struct(*ARRIVAL_ORDER, "firstName", "lastName", "gender")).alias("first"),
        F.max(F.struct(level_order.alias("place"), "level")).alias("last"))


def merge_marks(marks: DataFrame, target: DataFrame) -> DataFrame:
    """Merge ``play_user_marks``, of one load or many, into a stored users table."""
    merged = marks.groupBy("user_id").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return _merge_users(_named(merged), target)


def _named(marks: DataFrame) -> DataFrame:
    return marks.select("user_id", F.col("first.firstName").alias("p_first_name"), F.col("first.lastName").alias("p_last_name"),
                        F.col("first.gender").alias("p_gender"), F.col("last.level").alias("p_level"))


def build_users(events: DataFrame, target: DataFrame) -> DataFrame:
    """Merge play users file by file: only a user's first play in a file counts, files apply in order.

    So the level is that of the user's first play in the last file holding their plays:
    the maximum over (source_file ascending, line_in_file descending).
    """
    return _merge_users(_named(play_user_marks(events, newest_file())), target)


def build_users_notebook(events: DataFrame, target: DataFrame) -> DataFrame:
    """Merge play users play by play: the level is that of the user's last play."""
    return _merge_users(_named(play_user_marks(events, F.struct(*ARRIVAL_ORDER))), target)


def timed_plays(events: DataFrame) -> DataFrame:
    return plays(events).where(F.col("ts").isNotNull())


def build_time(events: DataFrame) -> DataFrame:
    """One row per play second rounded half to even; parts come from the unrounded time of the
    second's first play, so 23:59:59.796 keys the next midnight with hour 23."""
    keyed = timed_plays(events).select(
        millis_to_second_rounded("ts").alias("start_time"), "ts", *ARRIVAL_ORDER
    )
    first = keyed.groupBy("start_time").agg(F.min_by("ts", F.struct(*ARRIVAL_ORDER)).alias("ts"))
    return first.select("start_time", *calendar_parts(utc_wall_clock("ts"), "monday0"))


def build_time_notebook(events: DataFrame) -> DataFrame:
    """One row per play millisecond, weekday Monday 0 to Sunday 6."""
    keys = timed_plays(events).select(millis_to_timestamp("ts").alias("start_time")).distinct()
    return keys.select("start_time", *calendar_parts(utc_wall_clock_of("start_time"), "monday0"))


def match_catalog(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """(title, name, duration) -> lowest song_id and its artist, from songs with whole-second durations."""
    return one_song_per_match_key(build_songs_with_artist(songs, artists), ["title", "name", "duration"])


def _fact_values(matched: DataFrame, start_time, *more: str) -> DataFrame:
    """The fact's columns but for its id, after the columns that put it in order."""
    return matched.select(
        *ARRIVAL_ORDER,
        *more,
        start_time.alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def _numbered(facts: DataFrame, start_id: int = 1, more: tuple = (), files_by: str = "source_file") -> DataFrame:
    """Number facts densely in arrival order: files by ``files_by``, then lines. They are stored first:
    the numbering reads its input twice, and the match with the catalog should run once."""
    path = write_parquet(facts, new_work_dir(facts.sparkSession, "matched-plays"))
    stored = facts.sparkSession.read.schema(facts.schema).parquet(path)
    return dense_ids_in_place(stored, files_by, "line_in_file", "songplay_id", start=start_id).select(*more, *SONGPLAYS_SCHEMA.fieldNames())


def match_plays(events: DataFrame, catalog: DataFrame, more: tuple = ()) -> DataFrame:
    """The fact without ids: plays with a time, matched on title, artist name and rounded length;
    misses dropped. For questions that don't need ids; ``more`` names event columns to keep."""
    return _fact_values(lookup_song(timed_plays(events), catalog), millis_to_second_rounded("ts"), *more)


def build_songplays(events: DataFrame, catalog: DataFrame, start_id: int = 1, more: tuple = ()) -> DataFrame:
    """The matched plays, numbered densely from ``start_id`` in arrival order; ``more`` as in ``match_plays``."""
    return _numbered(match_plays(events, catalog, tuple(c for c in more if c not in ARRIVAL_ORDER)), start_id, more)


def build_songplays_as_landed(events: DataFrame, catalog: DataFrame, start_id: int = 1) -> DataFrame:
    """The matched plays, numbered in the order in which their files landed (``landed_at``), whatever
    the files are named."""
    landed = match_plays(events, catalog, ("landed_at",)).withColumn("landing", F.struct("landed_at", "source_file"))
    return _numbered(landed, start_id, files_by="landing")


# How many plays are looked at first for the first facts.
FIRST_PLAYS = 1000


def first_songplays(events: DataFrame, catalog: DataFrame, n: int) -> DataFrame:
    """The ``n`` facts with the smallest ids, in order. Only these are numbered, not the whole fact.

    They mostly lie among the earliest plays, so these are matched first, and the whole log only if they
    hold fewer than ``n`` facts.
    """
    earliest = timed_plays(events).orderBy(*ARRIVAL_ORDER).limit(FIRST_PLAYS)
    path = write_parquet(earliest, new_work_dir(events.sparkSession, "earliest-plays"))
    first = preview(match_plays(events.sparkSession.read.schema(earliest.schema).parquet(path), catalog), n, ARRIVAL_ORDER)
    if first.count() < n:
        first = preview(match_plays(events, catalog), n, ARRIVAL_ORDER)
    place = F.row_number().over(Window.orderBy(*ARRIVAL_ORDER)).cast("long")
    return first.withColumn("songplay_id", place).select(*SONGPLAYS_SCHEMA.fieldNames()).orderBy("songplay_id")


def notebook_catalog(records: DataFrame) -> DataFrame:
    """First record per song joined to the artists, one song per exact (title, name, duration)."""
    songs = first_song_records(records).select("song_id", "title", "artist_id", "duration")
    return one_song_per_match_key(attach_artist_name(songs, build_artists(records)), ["title", "name", "duration"])


def build_songplays_notebook(events: DataFrame, records: DataFrame) -> DataFrame:
    """Every play, matched on title, artist name and exact length; misses keep NULL ids."""
    matched = lookup_song_left(plays(events), notebook_catalog(records))
    return _numbered(_fact_values(matched, millis_to_timestamp("ts")))


def catalog_of(records: DataFrame) -> DataFrame:
    """The match catalog of song records alone (no stored songs)."""
    return match_catalog(build_songs(records), build_artists(records))
