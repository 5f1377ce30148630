"""Relational-profile jobs over a folder of raw tables.

Each job takes (spark, folder) where ``folder`` holds the raw tables as Parquet, and returns a
DataFrame. Jobs that must store a table write it under a fresh folder below the shared root
(``spark.checkpoint.dir``) and return what they read back. The ``*_SQL`` constants state each
result in DuckDB SQL over the same tables; the tests compare them with the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.plans import daily_load, relational as rel
from starforge.plans import relational_load as load
from starforge.session import new_work_dir
from starforge.sinks import read_parquet, write_parquet
from starforge.sources import tables as raw
from starforge.specs import SONGPLAYS_SCHEMA


def songs_relational(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new catalog songs into the stored songs; stored rows win, first record per song."""
    return rel.build_songs(raw.song_records(spark, folder), raw.song_dim(spark, folder))


def artists_relational(spark: SparkSession, folder: str) -> DataFrame:
    """Artists dimension from each artist's first catalog record."""
    return rel.build_artists(raw.song_records(spark, folder))


def songs_with_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog songs with their artist's name, the shape the play lookup matches against."""
    records = raw.song_records(spark, folder)
    return rel.build_songs_with_artist(rel.build_songs(records), rel.build_artists(records))


def users_relational(spark: SparkSession, folder: str) -> DataFrame:
    """Merge play users into the stored users: names stay, level of the first play in the last file."""
    return rel.build_users(raw.activity_log(spark, folder), raw.user_dim(spark, folder))


def users_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """Merge play users into the stored users play by play: level of the last play."""
    return rel.build_users_notebook(raw.activity_log(spark, folder), raw.user_dim(spark, folder))


def time_relational(spark: SparkSession, folder: str) -> DataFrame:
    """Time dimension keyed by the rounded play second, parts from the unrounded time."""
    return rel.build_time(raw.activity_log(spark, folder))


def time_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """Time dimension keyed by the play millisecond."""
    return rel.build_time_notebook(raw.activity_log(spark, folder))


def songplays_relational(spark: SparkSession, folder: str) -> DataFrame:
    """The relational fact, written as the songplays table and read back."""
    facts = rel.build_songplays(raw.activity_log(spark, folder), rel.catalog_of(raw.song_records(spark, folder)))
    path = write_parquet(facts, f"{new_work_dir(spark, 'songplays')}/songplays")
    return read_parquet(spark, path, SONGPLAYS_SCHEMA)


def songplays_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """Every play, matched on exact length; misses keep NULL ids."""
    return rel.build_songplays_notebook(raw.activity_log(spark, folder), raw.song_records(spark, folder))


def songplays_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five facts by songplay_id."""
    return rel.first_songplays(raw.activity_log(spark, folder), rel.catalog_of(raw.song_records(spark, folder)), 5)


def _store_inputs(spark: SparkSession, folder: str):
    records = raw.song_records(spark, folder)
    events = raw.activity_log(spark, folder)
    return load.RawInputs(records, events), raw.user_dim(spark, folder), raw.song_dim(spark, folder), raw.loaded_files(spark, folder)


def relational_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental, key-checked star load into a new store; row counts of the five tables."""
    inputs, users, songs, loaded = _store_inputs(spark, folder)
    root = new_work_dir(spark, "relational-store")
    record = load.run_load(spark, inputs, root, users, songs, loaded)
    return load.star_counts(spark, record)


def relational_load_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """The star load run twice on one store, as after a restart; the second run changes nothing."""
    inputs, users, songs, loaded = _store_inputs(spark, folder)
    root = new_work_dir(spark, "relational-store")
    load.run_load(spark, inputs, root, users, songs, loaded)
    record = load.run_load(spark, inputs, root, users, songs, loaded)
    return load.star_counts(spark, record)


DAILY_SCHEMA = "day date, facts_added bigint, users_total bigint, time_total bigint"


def incremental_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the catalog, then the log one file date at a time; report growth per date.

    The file date is the YYYY-MM-DD in the log file's name. The store starts from the stored
    dimensions, with no file marked as loaded. Only the sizes come back to the driver.
    """
    rows = list(daily_load.load_by_day(spark, raw.song_records(spark, folder), raw.activity_log(spark, folder),
                                       raw.user_dim(spark, folder), raw.song_dim(spark, folder), new_work_dir(spark, "daily-store")))
    return spark.createDataFrame(rows, DAILY_SCHEMA)


_FIRST_SONGS = """
first_songs AS (
  SELECT song_id, title, artist_id, year, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY source_file, line_in_file) AS rn
    FROM song_records WHERE song_id IS NOT NULL) WHERE rn = 1
),
artists_rel AS (
  SELECT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY source_file, line_in_file) AS rn
    FROM song_records WHERE artist_id IS NOT NULL) WHERE rn = 1
),
songs_with_artist AS (
  SELECT s.song_id, s.title, s.artist_id, a.name, CAST(round(s.duration) AS INTEGER) AS duration
  FROM first_songs s JOIN artists_rel a ON s.artist_id = a.artist_id
)"""

# New songs inserted into song_dim: stored rows win, first record per song, duration rounded half up.
SONGS_RELATIONAL_SQL = f"""WITH {_FIRST_SONGS}
SELECT song_id, title, artist_id, year, CAST(duration AS INTEGER) AS duration FROM song_dim
UNION ALL
SELECT song_id, title, artist_id, year, CAST(round(duration) AS INTEGER) FROM first_songs
WHERE song_id NOT IN (SELECT song_id FROM song_dim)"""

# First catalog record per artist.
ARTISTS_RELATIONAL_SQL = f"WITH {_FIRST_SONGS} SELECT * FROM artists_rel"

# First record per song joined to the artists' names.
SONGS_WITH_ARTIST_SQL = f"WITH {_FIRST_SONGS} SELECT * FROM songs_with_artist"

_USERS_MERGE = """
plays AS (SELECT * FROM {events} WHERE page = 'NextSong' AND userId <> ''),
firsts AS (SELECT userId, firstName, lastName, gender FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY source_file, line_in_file) AS rn FROM plays) WHERE rn = 1),
levels AS (SELECT userId, level FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY {level_order}) AS rn FROM plays) WHERE rn = 1),
play_users AS (SELECT f.userId AS user_id, f.firstName, f.lastName, f.gender, l.level
  FROM firsts f JOIN levels l ON f.userId = l.userId)
SELECT coalesce(d.user_id, p.user_id) AS user_id,
  CASE WHEN d.user_id IS NOT NULL THEN d.first_name ELSE p.firstName END AS first_name,
  CASE WHEN d.user_id IS NOT NULL THEN d.last_name ELSE p.lastName END AS last_name,
  CASE WHEN d.user_id IS NOT NULL THEN d.gender ELSE p.gender END AS gender,
  CASE WHEN p.user_id IS NOT NULL THEN p.level ELSE d.level END AS level
FROM user_dim d FULL OUTER JOIN play_users p ON d.user_id = p.user_id"""

# Users merged file by file: level of the first play in the user's last file.
USERS_RELATIONAL_SQL = "WITH " + _USERS_MERGE.format(events="activity_log", level_order="source_file DESC, line_in_file ASC")

# Users merged play by play: level of the last play.
USERS_NOTEBOOK_SQL = "WITH " + _USERS_MERGE.format(events="activity_log", level_order="source_file DESC, line_in_file DESC")

_PARTS = """CAST(hour(w) AS INTEGER) AS hour, CAST(day(w) AS INTEGER) AS day, CAST(week(w) AS INTEGER) AS week,
  CAST(month(w) AS INTEGER) AS month, CAST(year(w) AS INTEGER) AS year"""

# One row per rounded play second; parts from the unrounded time of its first play.
TIME_RELATIONAL_SQL = f"""WITH k AS (
  SELECT CAST(round_even(ts / 1000, 0) AS BIGINT) AS sec, ts,
    row_number() OVER (PARTITION BY CAST(round_even(ts / 1000, 0) AS BIGINT) ORDER BY source_file, line_in_file) AS rn
  FROM activity_log WHERE page = 'NextSong' AND ts IS NOT NULL),
f AS (SELECT make_timestamp(sec * 1000000) AS start_time, make_timestamp(ts * 1000) AS w FROM k WHERE rn = 1)
SELECT start_time, {_PARTS}, CAST(isodow(w) - 1 AS INTEGER) AS weekday FROM f"""

# One row per play millisecond.
TIME_NOTEBOOK_SQL = f"""WITH f AS (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time
  FROM activity_log WHERE page = 'NextSong' AND ts IS NOT NULL)
SELECT start_time, {_PARTS.replace('(w)', '(start_time)')}, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday FROM f"""

# Plays matched on title, artist and half-even rounded length, numbered in arrival order.
SONGPLAYS_RELATIONAL_SQL = f"""WITH {_FIRST_SONGS},
catalog AS (SELECT title, name, duration, min(song_id) AS song_id, arg_min(artist_id, song_id) AS artist_id
  FROM songs_with_artist GROUP BY title, name, duration),
matched AS (SELECT p.*, c.song_id, c.artist_id FROM activity_log p JOIN catalog c
  ON p.song = c.title AND p.artist = c.name AND round_even(p.length, 0) = c.duration
  WHERE p.page = 'NextSong' AND p.ts IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY source_file, line_in_file) AS BIGINT) AS songplay_id,
  make_timestamp(CAST(round_even(ts / 1000, 0) AS BIGINT) * 1000000) AS start_time,
  userId AS user_id, level, song_id, artist_id, sessionId AS session_id, location, userAgent AS user_agent
FROM matched"""

# The five facts with the smallest ids.
SONGPLAYS_PREVIEW_SQL = f"SELECT * FROM ({SONGPLAYS_RELATIONAL_SQL}) WHERE songplay_id <= 5 ORDER BY songplay_id"

# Every play matched on exact length, misses kept with NULL ids.
SONGPLAYS_NOTEBOOK_SQL = f"""WITH {_FIRST_SONGS},
catalog AS (SELECT s.title, a.name, s.duration, min(s.song_id) AS song_id, arg_min(s.artist_id, s.song_id) AS artist_id
  FROM first_songs s JOIN artists_rel a ON s.artist_id = a.artist_id GROUP BY s.title, a.name, s.duration),
matched AS (SELECT p.*, c.song_id, c.artist_id FROM activity_log p LEFT JOIN catalog c
  ON p.song = c.title AND p.artist = c.name AND p.length = c.duration
  WHERE p.page = 'NextSong')
SELECT CAST(row_number() OVER (ORDER BY source_file, line_in_file) AS BIGINT) AS songplay_id,
  make_timestamp(ts * 1000) AS start_time,
  userId AS user_id, level, song_id, artist_id, sessionId AS session_id, location, userAgent AS user_agent
FROM matched"""

# Table sizes after the incremental star load: only files missing from loaded_files are merged.
RELATIONAL_STAR_LOAD_SQL = f"""WITH
pending_records AS (SELECT * FROM song_records WHERE source_file NOT IN (SELECT file_path FROM loaded_files)),
pending_events AS (SELECT * FROM activity_log WHERE source_file NOT IN (SELECT file_path FROM loaded_files)),
new_songs AS (SELECT song_id, title, artist_id, year, CAST(round(duration) AS INTEGER) AS duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY source_file, line_in_file) AS rn
  FROM pending_records WHERE song_id IS NOT NULL) WHERE rn = 1 AND song_id NOT IN (SELECT song_id FROM song_dim)),
songs AS (SELECT song_id, title, artist_id, year, CAST(duration AS INTEGER) AS duration FROM song_dim
  UNION ALL SELECT * FROM new_songs),
artists AS (SELECT artist_id, artist_name AS name FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY source_file, line_in_file) AS rn
  FROM song_records WHERE artist_id IS NOT NULL) WHERE rn = 1),
catalog AS (SELECT s.title, a.name, s.duration, min(s.song_id) AS song_id
  FROM songs s JOIN artists a ON s.artist_id = a.artist_id GROUP BY s.title, a.name, s.duration),
facts AS (SELECT p.source_file FROM pending_events p JOIN catalog c
  ON p.song = c.title AND p.artist = c.name AND round_even(p.length, 0) = c.duration
  WHERE p.page = 'NextSong' AND p.ts IS NOT NULL),
times AS (SELECT DISTINCT CAST(round_even(ts / 1000, 0) AS BIGINT) AS sec FROM pending_events
  WHERE page = 'NextSong' AND ts IS NOT NULL),
users AS (WITH {_USERS_MERGE.format(events="pending_events", level_order="source_file DESC, line_in_file ASC")})
SELECT 'songplays' AS table_name, count(*) AS row_count FROM facts
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'songs', count(*) FROM songs
UNION ALL SELECT 'artists', count(*) FROM artists
UNION ALL SELECT 'time', count(*) FROM times"""

# The rerun adds nothing: the same sizes as one load.
RELATIONAL_LOAD_RERUN_SQL = RELATIONAL_STAR_LOAD_SQL

# Per file date, after merging that date's log files in date order (no file marked loaded):
# the new facts of the date, and the users and time keys stored so far.
INCREMENTAL_DAILY_LOAD_SQL = f"""WITH {_FIRST_SONGS},
all_songs AS (SELECT song_id, title, artist_id, CAST(duration AS INTEGER) AS duration FROM song_dim
  UNION ALL SELECT song_id, title, artist_id, CAST(round(duration) AS INTEGER) FROM first_songs
  WHERE song_id NOT IN (SELECT song_id FROM song_dim)),
catalog AS (SELECT DISTINCT s.title, a.name, s.duration FROM all_songs s JOIN artists_rel a ON s.artist_id = a.artist_id),
dated AS (SELECT *, TRY_CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS file_day FROM activity_log),
days AS (SELECT DISTINCT file_day AS day FROM dated WHERE file_day IS NOT NULL),
facts AS (SELECT e.file_day FROM dated e JOIN catalog c
  ON e.song = c.title AND e.artist = c.name AND round_even(e.length, 0) = c.duration
  WHERE e.page = 'NextSong' AND e.ts IS NOT NULL),
first_user_day AS (SELECT userId, min(file_day) AS first_day FROM dated
  WHERE page = 'NextSong' AND userId <> '' AND userId NOT IN (SELECT user_id FROM user_dim) GROUP BY userId),
first_second_day AS (SELECT CAST(round_even(ts / 1000, 0) AS BIGINT) AS sec, min(file_day) AS first_day FROM dated
  WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1)
SELECT d.day,
  (SELECT count(*) FROM facts f WHERE f.file_day = d.day) AS facts_added,
  (SELECT count(*) FROM user_dim) + (SELECT count(*) FROM first_user_day u WHERE u.first_day <= d.day) AS users_total,
  (SELECT count(*) FROM first_second_day t WHERE t.first_day <= d.day) AS time_total
FROM days d"""
