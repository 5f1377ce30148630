"""Questions analysts ask of the relational star: activity per day and subscription level,
and the most played songs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.time import utc_wall_clock_of


def plays_by_day_and_level(facts: DataFrame) -> DataFrame:
    """Per UTC day of the fact's start time and level: plays, distinct listeners, distinct sessions.

    Distinct counts run as two-phase aggregations, so a hot user is combined map-side.
    """
    day = F.to_date(utc_wall_clock_of("start_time")).alias("day")
    return facts.groupBy(day, "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(F.nullif("user_id", F.lit(""))).alias("listeners"),
        F.countDistinct("user_id", "session_id").alias("sessions"),
    )


def top_songs(facts: DataFrame, songs: DataFrame, artists: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most played songs (ties by song_id), with title and artist name.

    Plays are counted per song first; the top ``n`` is taken from those counts and only
    then joined to the dimensions, so the joins see ``n`` rows.
    """
    counts = facts.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    top = counts.orderBy(F.col("plays").desc(), F.col("song_id")).limit(n)
    named = (top.join(songs.select("song_id", "title", "artist_id"), on="song_id", how="left")
             .join(artists.select("artist_id", F.col("name").alias("artist_name")), on="artist_id", how="left"))
    return named.select("song_id", "title", "artist_name", "plays").orderBy(F.col("plays").desc(), "song_id")
