"""Schemas, column orders and widths of the raw inputs and of the tables built from them.

Everything here is data about tables; no Spark job runs in this module.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def struct(*fields: tuple[str, object]) -> StructType:
    """Nullable struct from (name, type) pairs."""
    return StructType([StructField(n, t, True) for n, t in fields])


# The eighteen fields of one activity-log event, in the log's own order.
EVENT_FIELDS = struct(
    ("artist", StringType()),
    ("auth", StringType()),
    ("firstName", StringType()),
    ("gender", StringType()),
    ("itemInSession", IntegerType()),
    ("lastName", StringType()),
    ("length", DoubleType()),
    ("level", StringType()),
    ("location", StringType()),
    ("method", StringType()),
    ("page", StringType()),
    ("registration", DoubleType()),
    ("sessionId", IntegerType()),
    ("song", StringType()),
    ("status", IntegerType()),
    ("ts", LongType()),
    ("userAgent", StringType()),
    ("userId", StringType()),
)

# The ten fields of one song-catalog record, in the record's own order.
SONG_FIELDS = struct(
    ("num_songs", IntegerType()),
    ("artist_id", StringType()),
    ("artist_latitude", DoubleType()),
    ("artist_longitude", DoubleType()),
    ("artist_location", StringType()),
    ("artist_name", StringType()),
    ("song_id", StringType()),
    ("title", StringType()),
    ("duration", DoubleType()),
    ("year", IntegerType()),
)

# The seventeen text columns of a CSV activity log (the event fields without userAgent).
CSV_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts", "userId",
]
CSV_FIELDS = struct(*[(c, StringType()) for c in CSV_COLUMNS])

# Columns of the eleven-field play extract taken from the CSV log.
EXTRACT_COLUMNS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "sessionId", "song", "userId",
]

# Where a row came from: its file and zero-based line; together they give arrival order.
ARRIVAL_ORDER = ["source_file", "line_in_file"]

# Staging column filled by each event field, position by position.
STAGING_EVENT_COLUMNS = [
    ("artist", "artist_name"),
    ("auth", "auth"),
    ("firstName", "user_first_name"),
    ("gender", "gender"),
    ("itemInSession", "item_in_session"),
    ("lastName", "user_last_name"),
    ("length", "song_length"),
    ("level", "user_level"),
    ("location", "artist_location"),
    ("method", "method"),
    ("page", "page"),
    ("registration", "registration"),
    ("sessionId", "session_id"),
    ("song", "song_title"),
    ("status", "status"),
    ("ts", "ts_timestamp"),
    ("userAgent", "user_agent"),
    ("userId", "user_id"),
]

# Declared text widths of the staging tables, in UTF-8 bytes; other text columns take 256.
DEFAULT_TEXT_WIDTH = 256
STAGING_EVENT_WIDTHS = {"artist_name": 500, "artist_location": 500, "song_title": 500, "gender": 1}
STAGING_SONG_WIDTHS = {"artist_location": 500, "artist_name": 500, "title": 500}


@dataclass(frozen=True)
class TableSpec:
    """A star or lookup table: its schema, key and physical layout."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    distribute_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    references: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


SONGPLAYS_SCHEMA = struct(
    ("songplay_id", LongType()),
    ("start_time", TimestampType()),
    ("user_id", StringType()),
    ("level", StringType()),
    ("song_id", StringType()),
    ("artist_id", StringType()),
    ("session_id", IntegerType()),
    ("location", StringType()),
    ("user_agent", StringType()),
)
USERS_SCHEMA = struct(
    ("user_id", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("gender", StringType()),
    ("level", StringType()),
)
SONGS_SCHEMA = struct(
    ("song_id", StringType()),
    ("title", StringType()),
    ("artist_id", StringType()),
    ("year", IntegerType()),
    ("duration", DoubleType()),
)
SONGS_INT_DURATION_SCHEMA = struct(
    ("song_id", StringType()),
    ("title", StringType()),
    ("artist_id", StringType()),
    ("year", IntegerType()),
    ("duration", IntegerType()),
)
ARTISTS_SCHEMA = struct(
    ("artist_id", StringType()),
    ("name", StringType()),
    ("location", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)
TIME_SCHEMA = struct(
    ("start_time", TimestampType()),
    ("hour", IntegerType()),
    ("day", IntegerType()),
    ("week", IntegerType()),
    ("month", IntegerType()),
    ("year", IntegerType()),
    ("weekday", IntegerType()),
)
TIME_TEXT_SCHEMA = struct(
    ("start_time", StringType()),
    ("hour", IntegerType()),
    ("day", IntegerType()),
    ("week", IntegerType()),
    ("month", IntegerType()),
    ("year", IntegerType()),
    ("weekday", IntegerType()),
)
TIME_TEXT_NO_WEEKDAY_SCHEMA = struct(*[(f.name, f.dataType) for f in TIME_TEXT_SCHEMA.fields[:-1]])
SONGPLAYS_MILLIS_SCHEMA = struct(
    *[(f.name, LongType() if f.name == "start_time" else f.dataType) for f in SONGPLAYS_SCHEMA.fields],
    ("year", IntegerType()),
    ("month", IntegerType()),
)

STAGING_EVENTS_SCHEMA = struct(
    ("event_id", LongType()),
    *[(staged, EVENT_FIELDS[src].dataType) for src, staged in STAGING_EVENT_COLUMNS],
)
STAGING_SONGS_SCHEMA = struct(
    ("song_id", StringType()),
    *[(f.name, f.dataType) for f in SONG_FIELDS.fields if f.name != "song_id"],
)

SONG_DETAILS_SCHEMA = struct(
    ("session_id", IntegerType()),
    ("item_in_session", IntegerType()),
    ("artist", StringType()),
    ("song_title", StringType()),
    ("song_length", FloatType()),
)
SONG_DETAILS_USER_SCHEMA = struct(
    ("user_id", IntegerType()),
    ("session_id", IntegerType()),
    ("item_in_session", IntegerType()),
    ("artist", StringType()),
    ("song_title", StringType()),
    ("user_first_name", StringType()),
    ("user_last_name", StringType()),
)
USER_DETAILS_SCHEMA = struct(
    ("song_title", StringType()),
    ("user_id", IntegerType()),
    ("user_first_name", StringType()),
    ("user_last_name", StringType()),
)

COUNTS_SCHEMA = struct(("table_name", StringType()), ("row_count", LongType()))
LOADED_FILES_SCHEMA = struct(
    ("file_path", StringType()), ("file_kind", StringType()), ("loaded_at", TimestampType())
)

# Relational star: keys and the references the fact must satisfy.
RELATIONAL_STAR = {
    "songplays": TableSpec(
        "songplays", SONGPLAYS_SCHEMA, key=("songplay_id",),
        references={"user_id": ("users", "user_id"), "song_id": ("songs", "song_id"),
                    "artist_id": ("artists", "artist_id"), "start_time": ("time", "start_time")},
    ),
    "users": TableSpec("users", USERS_SCHEMA, key=("user_id",)),
    "songs": TableSpec("songs", SONGS_INT_DURATION_SCHEMA, key=("song_id",)),
    "artists": TableSpec("artists", ARTISTS_SCHEMA, key=("artist_id",)),
    "time": TableSpec("time", TIME_SCHEMA, key=("start_time",)),
}

# Warehouse star: distribution and sort keys of each table (keys are informational there).
WAREHOUSE_STAR = {
    "songplays": TableSpec("songplays", SONGPLAYS_SCHEMA, distribute_by=("song_id",), sort_by=("songplay_id",)),
    "users": TableSpec("users", USERS_SCHEMA, distribute_by=("user_id",)),
    "songs": TableSpec("songs", SONGS_SCHEMA, distribute_by=("artist_id",), sort_by=("artist_id",)),
    "artists": TableSpec("artists", ARTISTS_SCHEMA, distribute_by=("artist_id",)),
    "time": TableSpec("time", TIME_SCHEMA, distribute_by=("start_time",), sort_by=("start_time",)),
}

# Query-first lookup tables: partition key, then clustering key.
LOOKUP_TABLES = {
    "song_details": TableSpec(
        "song_details", SONG_DETAILS_SCHEMA, key=("session_id", "item_in_session"),
        distribute_by=("session_id",), sort_by=("item_in_session",),
    ),
    "song_details_user": TableSpec(
        "song_details_user", SONG_DETAILS_USER_SCHEMA, key=("user_id", "session_id", "item_in_session"),
        distribute_by=("user_id",), sort_by=("session_id", "item_in_session"),
    ),
    "user_details": TableSpec(
        "user_details", USER_DETAILS_SCHEMA, key=("song_title", "user_id"),
        distribute_by=("song_title",), sort_by=("user_id",),
    ),
}
