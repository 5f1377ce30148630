"""Check and report jobs over a folder of raw tables; ``*_SQL`` constants state results in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.jobs.relational import _FIRST_SONGS
from starforge.operators.ordering import first_record_per_file as first_records
from starforge.plans import audits
from starforge.session import new_work_dir
from starforge.sinks import read_parquet, write_parquet
from starforge.sources import tables as raw
from starforge.specs import struct
from pyspark.sql.types import IntegerType, StringType

FIRST_RECORD_COLUMNS = ["source_file", "line_in_file", "num_songs", "artist_id", "artist_latitude", "artist_longitude",
                        "artist_location", "artist_name", "song_id", "title", "duration", "year"]
QUARANTINE_SCHEMA = struct(("source_file", StringType()), ("line_in_file", IntegerType()), ("reason", StringType()))


def catalog_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Song ids that are NULL or repeat across catalog records."""
    return audits.catalog_key_check(raw.song_records(spark, folder))


def user_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Play user ids missing from the stored users."""
    return audits.play_user_orphans(raw.activity_log(spark, folder), raw.user_dim(spark, folder))


def delete_restrict_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored users that plays still reference."""
    return audits.delete_restricted_users(raw.activity_log(spark, folder), raw.user_dim(spark, folder))


def input_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every input file with its kind, record count and whether an earlier load finished it."""
    return audits.file_manifest(raw.song_records(spark, folder), raw.activity_log(spark, folder),
                                raw.event_csv(spark, folder), raw.loaded_files(spark, folder))


def quarantine_bad_events(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside log rows that cannot be loaded, with reasons; loadable rows are written apart."""
    root = new_work_dir(spark, "quarantine")
    bad, good = audits.quarantine(raw.activity_log(spark, folder))
    write_parquet(good, f"{root}/loadable")
    path = write_parquet(bad, f"{root}/quarantined")
    return read_parquet(spark, path, QUARANTINE_SCHEMA)


def match_rate_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per day and how many match under each of the four rules."""
    return audits.match_rates(raw.activity_log(spark, folder), raw.song_records(spark, folder))


def approx_listeners_per_song(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct listeners per title (within 5%, exact for small counts in practice)."""
    return audits.approx_listeners(raw.activity_log(spark, folder))


def dense_play_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Plays numbered densely from 1 in arrival order."""
    return audits.dense_play_ids(raw.activity_log(spark, folder))


def unique_play_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Plays with unique 64-bit ids."""
    return audits.unique_play_ids(raw.activity_log(spark, folder))


def event_time_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each log row's event time as an instant and as UTC text."""
    return audits.event_time_columns(raw.activity_log(spark, folder))


def first_record_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """The first record of every song file."""
    return first_records(raw.song_records(spark, folder)).select(*FIRST_RECORD_COLUMNS)


# Song ids that are NULL or held by several records.
CATALOG_KEY_CHECK_SQL = """SELECT song_id, count(*) AS records FROM song_records
GROUP BY song_id HAVING count(*) > 1 OR song_id IS NULL"""

# Play user ids without a stored user.
USER_ORPHANS_SQL = """SELECT userId AS user_id, count(*) AS plays FROM activity_log
WHERE page = 'NextSong' AND userId <> '' AND userId NOT IN (SELECT user_id FROM user_dim WHERE user_id IS NOT NULL)
GROUP BY userId"""

# Stored users referenced by a play.
DELETE_RESTRICT_CHECK_SQL = """SELECT user_id FROM user_dim
WHERE user_id IN (SELECT userId FROM activity_log WHERE page = 'NextSong')"""

# Input files with kind, records and load state.
INPUT_FILE_MANIFEST_SQL = """WITH f AS (
  SELECT source_file AS file_path, 'song' AS file_kind, count(*) AS records FROM song_records GROUP BY source_file
  UNION ALL SELECT source_file, 'log', count(*) FROM activity_log GROUP BY source_file
  UNION ALL SELECT source_file, 'csv', count(*) FROM event_csv GROUP BY source_file)
SELECT file_path, file_kind, records, file_path IN (SELECT file_path FROM loaded_files) AS loaded FROM f"""

# One row per (row, failed rule).
QUARANTINE_BAD_EVENTS_SQL = """SELECT source_file, line_in_file, 'null_ts' AS reason FROM activity_log WHERE ts IS NULL
UNION ALL SELECT source_file, line_in_file, 'page_case' FROM activity_log WHERE lower(page) = 'nextsong' AND page <> 'NextSong'
UNION ALL SELECT source_file, line_in_file, 'play_no_song' FROM activity_log WHERE page = 'NextSong' AND (song IS NULL OR artist IS NULL)
UNION ALL SELECT source_file, line_in_file, 'play_bad_length' FROM activity_log WHERE page = 'NextSong' AND (length IS NULL OR NOT length > 0)
UNION ALL SELECT source_file, line_in_file, 'play_no_user' FROM activity_log WHERE page = 'NextSong' AND userId = ''"""

# Plays per UTC day and matches under each rule.
MATCH_RATE_BY_RULE_SQL = f"""WITH {_FIRST_SONGS},
rounded AS (SELECT DISTINCT title, name, duration FROM songs_with_artist),
exact AS (SELECT DISTINCT s.title, a.name, s.duration FROM first_songs s JOIN artists_rel a ON s.artist_id = a.artist_id),
p AS (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, song, artist, length FROM activity_log
      WHERE page = 'NextSong' AND ts IS NOT NULL)
SELECT day, count(*) AS plays,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM rounded r WHERE r.title = p.song AND r.name = p.artist AND r.duration = round_even(p.length, 0))) AS matched_rounded,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM exact e WHERE e.title = p.song AND e.name = p.artist AND e.duration = p.length)) AS matched_exact,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM song_records s WHERE s.title = p.song)) AS matched_title,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM song_records s WHERE s.title = p.song AND s.artist_name = p.artist)) AS matched_title_artist
FROM p GROUP BY day"""

# Exact distinct listeners per title, the value the estimate approaches.
EXACT_LISTENERS_PER_SONG_SQL = """SELECT song AS song_title, count(DISTINCT userId) AS listeners FROM activity_log
WHERE page = 'NextSong' AND song IS NOT NULL AND userId <> '' GROUP BY song"""

# Plays numbered in arrival order.
DENSE_PLAY_IDS_SQL = """SELECT source_file, line_in_file,
  CAST(row_number() OVER (ORDER BY source_file, line_in_file) AS BIGINT) AS songplay_id
FROM activity_log WHERE page = 'NextSong'"""

# Event time as an instant and as UTC text.
EVENT_TIME_COLUMNS_SQL = """SELECT source_file, line_in_file, make_timestamp(ts * 1000) AS timestamp,
  strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H:%M:%S') AS datetime FROM activity_log"""

# The record at position 0 of each song file.
FIRST_RECORD_PER_FILE_SQL = """SELECT DISTINCT ON (source_file) source_file, line_in_file, num_songs, artist_id,
  artist_latitude, artist_longitude, artist_location, artist_name, song_id, title, duration, year
FROM song_records WHERE line_in_file = 0"""
