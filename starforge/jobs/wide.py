"""Query-first jobs over the CSV activity log; ``*_SQL`` constants state the results in DuckDB SQL."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans import wide
from starforge.session import new_work_dir
from starforge.sinks import (
    bucket_lookups,
    buckets_read,
    create_namespace,
    is_complete,
    read_csv_text,
    row_counts,
    write_csv_quoted,
    write_parquet,
)
from starforge.sources import tables as raw
from starforge.specs import EXTRACT_COLUMNS, LOOKUP_TABLES, struct
from pyspark.sql.types import StringType

# The user whose first session the three lookups ask about.
LOOKUP_USER = 26
# Files of a stored lookup table by its partition key; fixed, so that later loads can add to it.
LOOKUP_BUCKETS = 16
EXTRACT_SCHEMA = struct(*[(c, StringType()) for c in EXTRACT_COLUMNS])


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return wide.valid_plays(raw.event_csv(spark, folder))


def play_extract_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the CSV logs' plays into one quoted CSV extract and read it back as text."""
    path = write_csv_quoted(wide.play_extract(raw.event_csv(spark, folder)), f"{new_work_dir(spark, 'extract')}/play_extract")
    return read_csv_text(spark, path, EXTRACT_SCHEMA)


def validate_csv_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Every (play row, field) whose text does not convert to the number its table needs."""
    return wide.invalid_fields(raw.event_csv(spark, folder))


def _stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One lookup table, stored by its keys in a fresh database."""
    root = new_work_dir(spark, name)
    database = create_namespace(spark, f"lookup_{uuid.uuid4().hex[:12]}", root)
    return wide.store_lookup_table(spark, wide.LOOKUP_BUILDERS[name](_valid(spark, folder)), database, name,
                                   LOOKUP_TABLES[name], LOOKUP_BUCKETS, root)


def plays_by_session(spark: SparkSession, folder: str) -> DataFrame:
    """Plays keyed by (session_id, item_in_session), one row per key."""
    return _stored(spark, folder, "song_details")


def plays_by_user_session(spark: SparkSession, folder: str) -> DataFrame:
    """Plays keyed by (user_id, session_id, item_in_session) with the listener's names."""
    return _stored(spark, folder, "song_details_user")


def listeners_by_song(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners keyed by (song_title, user_id)."""
    return _stored(spark, folder, "user_details")


def listeners_per_song(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listeners of every title."""
    return wide.listeners_per_song(wide.listeners_by_song(_valid(spark, folder)))


def _first_session(valid: DataFrame):
    return wide.first_session_of(wide.plays_by_user_session(valid), LOOKUP_USER)


def session_item_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """What was played at the first position of the lookup user's first session."""
    valid = _valid(spark, folder)
    table = wide.plays_by_session(valid)
    key = _first_session(valid)
    if key is None:
        return table.limit(0).select("artist", "song_title", "song_length")
    return wide.session_item(table, *key)


def session_playlist(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup user's first session in play order."""
    valid = _valid(spark, folder)
    table = wide.plays_by_user_session(valid)
    key = _first_session(valid)
    session = key[0] if key else None
    return wide.session_playlist(table, LOOKUP_USER, session)


def song_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Every listener of the title played at the lookup user's first session position."""
    valid = _valid(spark, folder)
    title = None
    key = _first_session(valid)
    if key is not None:
        hit = wide.session_item(wide.plays_by_session(valid), *key).select("song_title").collect()
        title = hit[0][0] if hit else None
    return wide.song_listeners(wide.listeners_by_song(valid), title)


def _lookups(tables: dict[str, DataFrame]) -> list[tuple[str, DataFrame]]:
    """The three lookups on the given tables, by name; none if the lookup user has no plays."""
    key = wide.first_session_of(tables["song_details_user"], LOOKUP_USER)
    if key is None:
        return []
    item = wide.session_item(tables["song_details"], *key)
    title = item.select("song_title").first()[0]
    return [("session_item_lookup", item.withColumn("item_in_session", F.lit(key[1]))),
            ("session_playlist", wide.session_playlist(tables["song_details_user"], LOOKUP_USER, key[0]).withColumn("user_id", F.lit(LOOKUP_USER))),
            ("song_listeners", wide.song_listeners(tables["user_details"], title).withColumn("song_title", F.lit(title)))]


LOOKUP_ANSWERS = ("lookup string, item_in_session int, user_id int, artist string, song_title string, song_length float, "
                  "user_first_name string, user_last_name string, buckets_read int")


def lookup_by_stored_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store the three lookup tables by their keys and answer the three lookups from them, each from one bucket."""
    tables = {name: _stored(spark, folder, name) for name in wide.LOOKUP_BUILDERS}
    path, columns = f"{new_work_dir(spark, 'answers')}/answers", LOOKUP_ANSWERS.split(", ")
    with bucket_lookups(spark):
        for lookup, answer in _lookups(tables):
            answer = answer.withColumns({"lookup": F.lit(lookup), "buckets_read": F.lit(buckets_read(answer))})
            write_parquet(answer.select(*(
                (F.col(name) if name in answer.columns else F.lit(None)).cast(kind).alias(name) for name, kind in map(str.split, columns))), path, "append")
    return spark.read.schema(LOOKUP_ANSWERS).parquet(path) if tables and is_complete(spark, path) else spark.createDataFrame([], LOOKUP_ANSWERS)


# Rows below the first text are the first delivery of CSV logs; those from the second on are the next one.
FIRST_BELOW, SECOND_FROM = "event_data/2026", "event_data/2025-12-15"


def wide_tables_second_load(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the lookup tables from a first delivery of CSV logs, add a second one that overlaps it, and report what changed."""
    root, valid = new_work_dir(spark, "wide"), _valid(spark, folder)
    database = create_namespace(spark, f"wide_{uuid.uuid4().hex[:12]}", f"{root}/tables")
    first, second = (wide.build_lookup_tables(valid.where(part)) for part in (F.col("source_file") < FIRST_BELOW, F.col("source_file") >= SECOND_FROM))
    rows = []
    for name, spec in LOOKUP_TABLES.items():
        where = (database, name, spec, LOOKUP_BUCKETS, f"{root}/tables")
        wide.store_lookup_table(spark, first[name], *where)
        before, replaced, added = wide.add_to_lookup_table(spark, second[name], *where)
        rows.append((name, before, replaced, added, spark.table(f"`{database}`.`{name}`").count()))
    return spark.createDataFrame(rows, "table_name string, rows_first long, rows_replaced long, rows_added long, row_count long")


def wide_tables_load(spark: SparkSession, folder: str) -> DataFrame:
    """Extract, report failed casts, store the three lookup tables once per key, answer the
    three lookups from the stored tables; returns the stored tables' sizes."""
    root = new_work_dir(spark, "wide")
    csv = raw.event_csv(spark, folder)
    extract_path = write_csv_quoted(wide.play_extract(csv), f"{root}/play_extract")
    write_parquet(wide.invalid_fields(csv), f"{root}/cast_failures")
    database = create_namespace(spark, f"wide_{uuid.uuid4().hex[:12]}", f"{root}/tables")
    stored = {}
    for name, df in wide.build_lookup_tables(wide.valid_plays(csv)).items():
        stored[name] = wide.store_lookup_table(spark, df, database, name, LOOKUP_TABLES[name], LOOKUP_BUCKETS,
                                               f"{root}/tables")
    for lookup, answer in _lookups(stored):
        with bucket_lookups(spark):
            write_parquet(answer, f"{root}/answers/{lookup}")
    counts = {"play_extract": read_csv_text(spark, extract_path, EXTRACT_SCHEMA)}
    counts.update(stored)
    return row_counts(spark, counts)


_INT_OK = "coalesce(regexp_full_match({c}, '[+-]?[0-9]+') AND try_cast({c} AS INTEGER) IS NOT NULL, false)"
_FLOAT_OK = ("coalesce(regexp_full_match({c}, '[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)'), false)")
_CHECKS = {"itemInSession": _INT_OK, "sessionId": _INT_OK, "userId": _INT_OK, "length": _FLOAT_OK}
_PLAYS = "SELECT * FROM event_csv WHERE artist <> ''"

# The eleven text columns of CSV plays.
PLAY_EXTRACT_CSV_SQL = f"SELECT {', '.join(EXTRACT_COLUMNS)} FROM ({_PLAYS})"

# Fields of CSV plays whose text does not convert.
VALIDATE_CSV_CASTS_SQL = "\nUNION ALL\n".join(
    f"SELECT source_file, '{c}' AS field, {c} AS value FROM ({_PLAYS}) WHERE NOT {check.format(c=c)}"
    for c, check in _CHECKS.items()
)

_VALID = f"SELECT * FROM ({_PLAYS}) WHERE " + " AND ".join(check.format(c=c) for c, check in _CHECKS.items())
_REST = "auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, status, ts, userId"
_REST_DESC = ", ".join(f"{c} DESC" for c in _REST.split(", "))

# One row per (session, item); the last row in replacement order wins.
PLAYS_BY_SESSION_SQL = f"""SELECT session_id, item_in_session, artist, song_title, song_length FROM (
  SELECT CAST(sessionId AS INTEGER) AS session_id, CAST(itemInSession AS INTEGER) AS item_in_session,
    artist, song AS song_title, CAST(length AS FLOAT) AS song_length,
    row_number() OVER (PARTITION BY CAST(sessionId AS INTEGER), CAST(itemInSession AS INTEGER)
      ORDER BY source_file DESC, song DESC, artist DESC, {_REST_DESC}) AS rn
  FROM ({_VALID})) WHERE rn = 1"""

# One row per (user, session, item) with names.
PLAYS_BY_USER_SESSION_SQL = f"""SELECT user_id, session_id, item_in_session, artist, song_title, user_first_name, user_last_name FROM (
  SELECT CAST(userId AS INTEGER) AS user_id, CAST(sessionId AS INTEGER) AS session_id,
    CAST(itemInSession AS INTEGER) AS item_in_session, artist, song AS song_title,
    firstName AS user_first_name, lastName AS user_last_name,
    row_number() OVER (PARTITION BY CAST(userId AS INTEGER), CAST(sessionId AS INTEGER), CAST(itemInSession AS INTEGER)
      ORDER BY source_file DESC, song DESC, artist DESC, {_REST_DESC}) AS rn
  FROM ({_VALID})) WHERE rn = 1"""

# One row per (title, user).
LISTENERS_BY_SONG_SQL = f"""SELECT song_title, user_id, user_first_name, user_last_name FROM (
  SELECT song AS song_title, CAST(userId AS INTEGER) AS user_id, firstName AS user_first_name, lastName AS user_last_name,
    row_number() OVER (PARTITION BY song, CAST(userId AS INTEGER) ORDER BY source_file DESC, firstName DESC, lastName DESC) AS rn
  FROM ({_VALID})) WHERE rn = 1"""

# Distinct listeners per title.
LISTENERS_PER_SONG_SQL = f"SELECT song_title, count(*) AS listeners FROM ({LISTENERS_BY_SONG_SQL}) GROUP BY song_title"

_KEY = f"""key AS (SELECT session_id AS s, min(item_in_session) AS i FROM ({PLAYS_BY_USER_SESSION_SQL})
  WHERE user_id = {LOOKUP_USER} AND session_id = (SELECT min(session_id) FROM ({PLAYS_BY_USER_SESSION_SQL}) WHERE user_id = {LOOKUP_USER})
  GROUP BY session_id)"""

# The play at the lookup user's first session position.
SESSION_ITEM_LOOKUP_SQL = f"""WITH {_KEY}
SELECT artist, song_title, song_length FROM ({PLAYS_BY_SESSION_SQL}) t JOIN key ON t.session_id = key.s AND t.item_in_session = key.i"""

# The lookup user's first session in play order.
SESSION_PLAYLIST_SQL = f"""WITH {_KEY}
SELECT item_in_session, artist, song_title, user_first_name, user_last_name FROM ({PLAYS_BY_USER_SESSION_SQL}) t
JOIN key ON t.session_id = key.s WHERE t.user_id = {LOOKUP_USER} ORDER BY item_in_session"""

# Listeners of the title found by the session-item lookup.
SONG_LISTENERS_SQL = f"""SELECT user_id, user_first_name, user_last_name FROM ({LISTENERS_BY_SONG_SQL})
WHERE song_title = (SELECT song_title FROM ({SESSION_ITEM_LOOKUP_SQL})) ORDER BY user_id"""

# Sizes of the extract and the three stored tables.
WIDE_TABLES_LOAD_SQL = f"""SELECT 'play_extract' AS table_name, count(*) AS row_count FROM ({_PLAYS})
UNION ALL SELECT 'song_details', count(*) FROM ({PLAYS_BY_SESSION_SQL})
UNION ALL SELECT 'song_details_user', count(*) FROM ({PLAYS_BY_USER_SESSION_SQL})
UNION ALL SELECT 'user_details', count(*) FROM ({LISTENERS_BY_SONG_SQL})"""

# The answers of the three lookups in one table; each reads one bucket.
LOOKUP_BY_STORED_TABLE_SQL = f"""WITH {_KEY}
SELECT 'session_item_lookup' AS lookup, (SELECT i FROM key) AS item_in_session, CAST(NULL AS INTEGER) AS user_id, artist, song_title,
  song_length, CAST(NULL AS VARCHAR) AS user_first_name, CAST(NULL AS VARCHAR) AS user_last_name, 1 AS buckets_read FROM ({SESSION_ITEM_LOOKUP_SQL})
UNION ALL SELECT 'session_playlist', item_in_session, {LOOKUP_USER}, artist, song_title, NULL, user_first_name, user_last_name, 1 FROM ({SESSION_PLAYLIST_SQL})
UNION ALL SELECT 'song_listeners', NULL, user_id, NULL, song_title, NULL, user_first_name, user_last_name, 1
  FROM ({SONG_LISTENERS_SQL}), (SELECT song_title FROM ({SESSION_ITEM_LOOKUP_SQL}))"""

# Keys of the first delivery, of both, and only of the second, per lookup table.
WIDE_TABLES_SECOND_LOAD_SQL = "\nUNION ALL\n".join(f"""SELECT '{name}' AS table_name, count(*) FILTER (first > 0) AS rows_first,
  count(*) FILTER (first > 0 AND second > 0) AS rows_replaced, count(*) FILTER (first = 0 AND second > 0) AS rows_added, count(*) AS row_count
FROM (SELECT count(*) FILTER (source_file < '{FIRST_BELOW}') AS first, count(*) FILTER (source_file >= '{SECOND_FROM}') AS second
  FROM ({_VALID}) GROUP BY {key})""" for name, key in {
    "song_details": "CAST(sessionId AS INTEGER), CAST(itemInSession AS INTEGER)",
    "song_details_user": "CAST(userId AS INTEGER), CAST(sessionId AS INTEGER), CAST(itemInSession AS INTEGER)",
    "user_details": "song, CAST(userId AS INTEGER)"}.items())
