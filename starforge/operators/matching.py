"""Matching plays to the catalog. Log records carry no song or artist id, so a play is matched
by title, artist name and, under some rules, length. All matches are equi-joins that Spark
plans itself; adaptive execution splits a hot song's partition when one song gets many plays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.numeric import round_half_even


def attach_artist_name(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Each song with its artist row's name; songs whose artist has no row drop out."""
    return songs.join(artists.select("artist_id", "name"), on="artist_id", how="inner").select(
        "song_id", "title", "artist_id", "name", "duration"
    )


def one_song_per_match_key(catalog: DataFrame, key: list[str]) -> DataFrame:
    """Reduce a catalog to one song per match key: the lowest song_id (text order) and its artist."""
    return (
        catalog.groupBy(*key)
        .agg(F.min(F.struct("song_id", "artist_id")).alias("_m"))
        .select(*key, F.col("_m.song_id").alias("song_id"), F.col("_m.artist_id").alias("artist_id"))
    )


def title_artist_length_condition(plays: DataFrame, catalog: DataFrame, length: Column) -> Column:
    return (
        (plays["song"] == catalog["title"])
        & (plays["artist"] == catalog["name"])
        & (length == catalog["duration"])
    )


def lookup_song(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner match on title, artist name and length rounded half to even to whole seconds.

    ``catalog`` holds (title, name, duration int, song_id, artist_id) with one row per
    (title, name, duration), so no play gains rows.
    """
    cond = title_artist_length_condition(plays, catalog, round_half_even(plays["length"]))
    return plays.join(catalog, cond, "inner").select(plays["*"], catalog["song_id"], catalog["artist_id"])


def lookup_song_left(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left match on title, artist name and exact length; misses keep NULL ids."""
    cond = title_artist_length_condition(plays, catalog, plays["length"])
    return plays.join(catalog, cond, "left").select(plays["*"], catalog["song_id"], catalog["artist_id"])


def join_on_title(plays: DataFrame, songs: DataFrame, song_col: str = "song", title_col: str = "title") -> DataFrame:
    """Pair each play with every song of its title, whatever the artist; shared titles multiply rows."""
    return plays.join(songs, plays[song_col] == songs[title_col], "inner")


def join_on_title_artist(plays: DataFrame, records: DataFrame) -> DataFrame:
    """Pair each play with every catalog record of its title and artist name."""
    cond = (plays["song"] == records["title"]) & (plays["artist"] == records["artist_name"])
    return plays.join(records, cond, "inner")
