"""Query-first tables from the CSV activity log.

Plays are the CSV rows with a non-empty artist. Before typing, every numeric field is checked;
rows with a field that does not convert are reported and kept out. Each lookup table holds
one row per key: rows sharing a key replace one another in arrival order (the row of the
greatest source_file wins; inside one file a fixed text order decides), which is an
aggregation per key and so partially combined before the shuffle. Stored tables are laid out
by their partition key and sorted by their clustering key, so a lookup reads one bucket.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.casts import all_cast, cast_failures
from starforge.operators.filters import has_artist, key_lookup
from starforge.operators.keys import upsert_rows
from starforge.sinks import save_laid_out, write_parquet
from starforge.specs import CSV_COLUMNS, EXTRACT_COLUMNS, TableSpec

# Numeric fields of a CSV play and the type each lookup table needs them as.
CAST_FIELDS = {"itemInSession": "int", "sessionId": "int", "userId": "int", "length": "float"}


def play_extract(csv_events: DataFrame) -> DataFrame:
    """The eleven text columns of every CSV play, copied unchanged; repeats kept."""
    return has_artist(csv_events).select(*EXTRACT_COLUMNS)


def invalid_fields(csv_events: DataFrame) -> DataFrame:
    """One row per (play row, field) whose text does not convert: source_file, field, value."""
    return cast_failures(has_artist(csv_events), CAST_FIELDS, ["source_file"])


def valid_plays(csv_events: DataFrame) -> DataFrame:
    """CSV plays whose numeric fields all convert."""
    return has_artist(csv_events).where(all_cast(csv_events, CAST_FIELDS))


def _replacement_order(first: list[str]) -> F.Column:
    """Arrival order for replacements: source_file, then the given text columns, then the rest as text."""
    rest = [c for c in CSV_COLUMNS if c not in first]
    return F.struct("source_file", *first, *rest)


def _one_per_key(rows: DataFrame, key: list[str], values: list[str], order: F.Column) -> DataFrame:
    winner = F.max_by(F.struct(*values), order).alias("_w")
    return rows.groupBy(*key).agg(winner).select(*key, *[F.col(f"_w.{v}").alias(v) for v in values])


def _int(c: str) -> F.Column:
    return F.col(c).try_cast("int")


def session_rows(valid: DataFrame) -> DataFrame:
    """Typed plays keyed by (session_id, item_in_session), each with its replacement order."""
    return valid.select(
        _int("sessionId").alias("session_id"),
        _int("itemInSession").alias("item_in_session"),
        F.col("artist"),
        F.col("song").alias("song_title"),
        F.col("length").try_cast("float").alias("song_length"),
        _replacement_order(["song", "artist"]).alias("_order"),
    )


SESSION_VALUES = ["artist", "song_title", "song_length"]


def one_row_per_session_key(rows: DataFrame) -> DataFrame:
    """The last row per (session_id, item_in_session) in replacement order, order kept."""
    return _one_per_key(rows, ["session_id", "item_in_session"], SESSION_VALUES + ["_order"], F.col("_order"))


def plays_by_session(valid: DataFrame) -> DataFrame:
    """One row per (session_id, item_in_session): artist, song_title, song_length (32-bit float)."""
    return one_row_per_session_key(session_rows(valid)).drop("_order")


def plays_by_user_session(valid: DataFrame) -> DataFrame:
    """One row per (user_id, session_id, item_in_session) with the listener's names."""
    rows = valid.select(
        _int("userId").alias("user_id"),
        _int("sessionId").alias("session_id"),
        _int("itemInSession").alias("item_in_session"),
        F.col("artist"),
        F.col("song").alias("song_title"),
        F.col("firstName").alias("user_first_name"),
        F.col("lastName").alias("user_last_name"),
        _replacement_order(["song", "artist"]).alias("_order"),
    )
    return _one_per_key(rows, ["user_id", "session_id", "item_in_session"],
                        ["artist", "song_title", "user_first_name", "user_last_name"], F.col("_order"))


def listeners_by_song(valid: DataFrame) -> DataFrame:
    """One row per (song_title, user_id); repeat listens collapse."""
    rows = valid.select(
        F.col("song").alias("song_title"),
        _int("userId").alias("user_id"),
        F.col("firstName").alias("user_first_name"),
        F.col("lastName").alias("user_last_name"),
        F.struct("source_file", "firstName", "lastName").alias("_order"),
    )
    return _one_per_key(rows, ["song_title", "user_id"], ["user_first_name", "user_last_name"], F.col("_order"))


def listeners_per_song(listeners: DataFrame) -> DataFrame:
    """Distinct listeners per title (titles compare as exact text)."""
    return listeners.groupBy("song_title").agg(F.count(F.lit(1)).alias("listeners"))


def session_item(table: DataFrame, session_id, item_in_session) -> DataFrame:
    """Artist, title and length played at one session position."""
    return (key_lookup(table, session_id=session_id, item_in_session=item_in_session)
            .select("artist", "song_title", "song_length"))


def session_playlist(table: DataFrame, user_id, session_id) -> DataFrame:
    """A user's plays in one session in play order, with the user's names."""
    return (key_lookup(table, user_id=user_id, session_id=session_id)
            .orderBy("item_in_session")
            .select("item_in_session", "artist", "song_title", "user_first_name", "user_last_name"))


def song_listeners(table: DataFrame, title: str) -> DataFrame:
    """Every listener of one title, by user id."""
    return (key_lookup(table, song_title=title).orderBy("user_id")
            .select("user_id", "user_first_name", "user_last_name"))


def first_session_of(by_user_session: DataFrame, user_id) -> tuple | None:
    """(smallest session_id of the user, smallest item of that session), or None.

    Runs on the executors and brings back two integers.
    """
    user_rows = key_lookup(by_user_session, user_id=user_id)
    row = user_rows.agg(F.min(F.struct("session_id", "item_in_session")).alias("m")).collect()[0]["m"]
    return None if row is None else (row["session_id"], row["item_in_session"])


def store_lookup_table(spark: SparkSession, df: DataFrame, database: str, name: str, spec: TableSpec,
                       buckets: int, root: str) -> DataFrame:
    """Store a lookup table once per key, bucketed by its partition key and sorted by its
    clustering key; when the table exists, rows replace stored rows by key (an upsert).

    Each version goes to a new folder under ``root`` and the table name is then pointed at
    it, so stored rows being merged are never overwritten while they are read.
    """
    table = f"`{database}`.`{name}`"
    path = f"{root}/{name}/v-{uuid.uuid4().hex[:12]}"
    if spark.catalog.tableExists(f"{database}.{name}"):
        merged = upsert_rows(spark.table(table), df, list(spec.key))
        staging = f"`{database}`.`{name}_next`"
        save_laid_out(merged, staging, spec, buckets, path=path, mode="overwrite")
        # One statement makes the new version current, so a stop at any point keeps a whole table.
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {table}")
        spark.sql(f"DROP TABLE {staging}")
    else:
        save_laid_out(df, table, spec, buckets, path=path, mode="overwrite")
    return spark.table(table)


def add_to_lookup_table(spark: SparkSession, df: DataFrame, database: str, name: str, spec: TableSpec,
                        buckets: int, root: str) -> tuple[int, int, int]:
    """Merge rows (one per key) into a stored lookup table: its rows before, and how many of the new
    rows replaced a stored one or came with a new key. All are counted from what is stored."""
    table = spark.table(f"`{database}`.`{name}`")
    before, path = table.count(), f"{root}/{name}/new-{uuid.uuid4().hex[:12]}"
    new = spark.read.schema(df.schema).parquet(write_parquet(df, path))
    added = store_lookup_table(spark, new, database, name, spec, buckets, root).count() - before
    return before, new.count() - added, added


LOOKUP_BUILDERS = {
    "song_details": plays_by_session,
    "song_details_user": plays_by_user_session,
    "user_details": listeners_by_song,
}


def build_lookup_tables(valid: DataFrame) -> dict[str, DataFrame]:
    return {name: fn(valid) for name, fn in LOOKUP_BUILDERS.items()}

