"""Analyst queries over the relational star built from a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.jobs.relational import SONGPLAYS_RELATIONAL_SQL, _FIRST_SONGS
from starforge.plans import analytics, relational as rel
from starforge.sources import tables as raw

TOP_SONGS = 10


def plays_by_day_and_level(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, listeners and sessions per day and level in the relational fact."""
    catalog = rel.catalog_of(raw.song_records(spark, folder))
    return analytics.plays_by_day_and_level(rel.match_plays(raw.activity_log(spark, folder), catalog))


def top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The most played songs in the relational fact, with title and artist."""
    records = raw.song_records(spark, folder)
    songs, artists = rel.build_songs(records), rel.build_artists(records)
    facts = rel.match_plays(raw.activity_log(spark, folder), rel.match_catalog(songs, artists))
    return analytics.top_songs(facts, songs, artists, TOP_SONGS)


# Plays, listeners and sessions per UTC day and level.
PLAYS_BY_DAY_AND_LEVEL_SQL = f"""SELECT CAST(start_time AS DATE) AS day, level, count(*) AS plays,
  count(DISTINCT nullif(user_id, '')) AS listeners, count(DISTINCT (user_id, session_id)) AS sessions
FROM ({SONGPLAYS_RELATIONAL_SQL}) GROUP BY ALL"""

# The ten most played songs.
TOP_SONGS_SQL = f"""WITH {_FIRST_SONGS},
counts AS (SELECT song_id, count(*) AS plays FROM ({SONGPLAYS_RELATIONAL_SQL}) WHERE song_id IS NOT NULL GROUP BY song_id)
SELECT c.song_id, s.title, a.name AS artist_name, c.plays FROM counts c
LEFT JOIN first_songs s ON c.song_id = s.song_id LEFT JOIN artists_rel a ON s.artist_id = a.artist_id
ORDER BY c.plays DESC, c.song_id LIMIT {TOP_SONGS}"""
