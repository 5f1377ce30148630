"""Small hand-built inputs with the raw tables' schemas. All names, titles and ids are made up for the tests."""

from __future__ import annotations

from starforge.specs import CSV_COLUMNS, EVENT_FIELDS, SONG_FIELDS, struct
from pyspark.sql.types import IntegerType, StringType

EVENT_SCHEMA = struct(("source_file", StringType()), ("line_in_file", IntegerType()),
                      *[(f.name, f.dataType) for f in EVENT_FIELDS.fields])
RECORD_SCHEMA = struct(("source_file", StringType()), ("line_in_file", IntegerType()),
                       *[(f.name, f.dataType) for f in SONG_FIELDS.fields])
CSV_SCHEMA = struct(("source_file", StringType()), *[(c, StringType()) for c in CSV_COLUMNS])
USER_DIM_SCHEMA = "user_id string, first_name string, last_name string, gender string, level string"
SONG_DIM_SCHEMA = "song_id string, title string, artist_id string, year int, duration int"


def play(file: str, line: int, **kw) -> dict:
    base = {"source_file": file, "line_in_file": line, "page": "NextSong", "auth": "Logged In",
            "userId": "7", "firstName": "Ann", "lastName": "Lee", "gender": "F", "level": "free",
            "sessionId": 1, "itemInSession": line, "method": "PUT", "status": 200,
            "song": "Song A", "artist": "Band A", "length": 200.0, "ts": 1541106106796,
            "location": "Town, ST", "userAgent": '"Agent"'}
    base.update(kw)
    return base


def record(file: str, line: int = 0, **kw) -> dict:
    base = {"source_file": file, "line_in_file": line, "num_songs": 1, "artist_id": "AR1",
            "artist_latitude": None, "artist_longitude": None, "artist_location": "",
            "artist_name": "Band A", "song_id": "SO1", "title": "Song A", "duration": 200.0, "year": 0}
    base.update(kw)
    return base


def frame(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def events(spark, rows):
    return frame(spark, EVENT_SCHEMA, rows)


def records(spark, rows):
    return frame(spark, RECORD_SCHEMA, rows)
