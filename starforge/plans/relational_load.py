"""Incremental, key-checked load of the relational star.

A load reads the raw catalog and log, skips every file its manifest lists as loaded, merges
the rest into the stored dimensions, appends matched plays, checks keys and references, and
only then commits. Each committed load is a new version folder under the store's root; a
one-row commit record, appended to ``<root>/commits``, names the current version. A run that
stops before its commit leaves the previous version current, so a rerun loads each unfinished
file exactly once and skips every file a committed run finished.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.checks import ConstraintViolation, duplicate_keys, orphans
from starforge.operators.filters import concat_batches, plays
from starforge.plans import relational as rel
from starforge.session import new_work_dir
from starforge.sinks import read_parquet, run_concurrently, write_parquet
from starforge.specs import (
    COUNTS_SCHEMA,
    LOADED_FILES_SCHEMA,
    RELATIONAL_STAR,
    struct,
)
from pyspark.sql.types import ArrayType, LongType, StringType

STAR_TABLES = ("songplays", "users", "songs", "artists", "time")
# One row per committed version: its folder, the next fact id, and table sizes after it. ``dropped``
# names folders of earlier versions whose rows no longer count, since this version holds what stays of them.
COMMITS_SCHEMA = struct(
    ("version", LongType()), ("path", StringType()), ("next_id", LongType()),
    ("songplays", LongType()), ("users", LongType()), ("songs", LongType()), ("artists", LongType()),
    ("time", LongType()), ("songplays_added", LongType()),
    ("songs_path", StringType()), ("artists_path", StringType()), ("dropped", ArrayType(StringType())),
)
# Dimensions that only the catalog changes: a load with no pending catalog record keeps
# pointing at the folders of an earlier version instead of rewriting them.
CATALOG_DIMENSIONS = ("songs", "artists")


@dataclass
class RawInputs:
    """The raw inputs of one load."""

    records: DataFrame
    events: DataFrame


@dataclass
class StarState:
    """Stored tables a load merges into.

    Dimensions are whole tables of the last version; the fact, the time keys and the manifest
    are the union of every committed version's new rows, in ``folders``.
    """

    users: DataFrame
    songs: DataFrame
    time: DataFrame | None
    songplays: DataFrame | None
    loaded_files: DataFrame
    version: int = 0
    folders: dict | None = None
    last: dict | None = None


# What the star needs of a play.
PLAY_COLUMNS = ("source_file", "line_in_file", "page", "ts", "userId", "firstName", "lastName", "gender", "level",
                "song", "artist", "length", "sessionId", "location", "userAgent")
APPENDED = ("songplays", "time", "loaded_files")
# Stored beside each fact, so that a log file's facts can be found again when the file is replaced.
FACT_SOURCE = ("source_file",)


def committed(spark: SparkSession, root: str) -> list[dict]:
    """Commit records of a store, oldest first (one small row per committed load); empty for a new store."""
    try:
        commits = spark.read.schema(COMMITS_SCHEMA).parquet(f"{root}/commits")
    except Exception as exc:  # a store with no commit yet has no commits folder
        if "PATH_NOT_FOUND" in str(exc):
            return []
        raise
    return [r.asDict() for r in commits.orderBy("version").collect()]


def _schema(name: str):
    return LOADED_FILES_SCHEMA if name == "loaded_files" else RELATIONAL_STAR[name].schema


def appended_folders(commits: list[dict]) -> dict[str, list[str]]:
    """The folders that together hold each append-only table after the given commits."""
    dropped = {folder for c in commits for folder in c["dropped"] or ()}
    return {name: [f for c in commits if (f := f"{c['path']}/{name}") not in dropped] for name in APPENDED}


def read_state(spark: SparkSession, root: str, initial_users: DataFrame, initial_songs: DataFrame,
               initial_loaded: DataFrame) -> StarState:
    """The committed state of a store, or the initial stored dimensions for a new store."""
    commits = committed(spark, root)
    initial_loaded = initial_loaded.select("file_path", "file_kind", F.col("loaded_at").cast("timestamp"))
    if not commits:
        return StarState(users=initial_users, songs=initial_songs, time=None, songplays=None,
                         loaded_files=initial_loaded)
    last, folders = commits[-1], appended_folders(commits)

    def appended(name):
        return spark.read.schema(_schema(name)).parquet(*folders[name])

    return StarState(
        users=read_parquet(spark, f"{last['path']}/users", RELATIONAL_STAR["users"].schema),
        songs=read_parquet(spark, last["songs_path"], RELATIONAL_STAR["songs"].schema),
        time=appended("time"), songplays=appended("songplays"),
        loaded_files=initial_loaded.unionByName(appended("loaded_files")),
        version=len(commits), folders=folders, last=last,
    )


def rejected_rows(records: DataFrame, events: DataFrame) -> DataFrame:
    """Records and plays that cannot be loaded: a song without id, a play without time."""
    songs = records.where(F.col("song_id").isNull()).select(
        "source_file", "line_in_file", F.lit("song_without_id").alias("reason"))
    untimed = plays(events).where(F.col("ts").isNull()).select(
        "source_file", "line_in_file", F.lit("play_without_ts").alias("reason"))
    return songs.unionByName(untimed)


def stage_pending(inputs: RawInputs, loaded: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store what a load has to do, so that all its tables are built without reading the log again.

    Returns the pending files (``file_path``, ``file_kind``), their records, and their plays with
    the columns that the star needs.
    """
    spark = inputs.events.sparkSession
    root = new_work_dir(spark, "pending")
    named = concat_batches(*(df.select(F.col("source_file").alias("file_path"), F.lit(kind).alias("file_kind")).distinct()
                             for df, kind in ((inputs.records, "song"), (inputs.events, "log"))))
    write_parquet(named.join(loaded.select("file_path"), on="file_path", how="left_anti"), f"{root}/files")
    files = spark.read.schema(named.schema).parquet(f"{root}/files")

    def rows_of(df: DataFrame, kind: str) -> DataFrame:
        new = files.where(F.col("file_kind") == kind).select(F.col("file_path").alias("source_file"))
        return df.join(new, on="source_file", how="left_semi")

    staged = {"records": rows_of(inputs.records, "song"), "plays": rows_of(plays(inputs.events).select(*PLAY_COLUMNS), "log")}
    write_all({f"{root}/{name}": df for name, df in staged.items()})
    return files, *(spark.read.schema(df.schema).parquet(f"{root}/{name}") for name, df in staged.items())


def merge_step(inputs: RawInputs, state: StarState, all_records: DataFrame) -> dict[str, DataFrame]:
    """Tables of the next version: whole dimensions, and only the new facts, time keys and files."""
    files, records, events = stage_pending(inputs, state.loaded_files)
    reuse = state.last is not None and not records.limit(1).collect()
    if reuse:
        songs = state.songs
        artists = read_parquet(records.sparkSession, state.last["artists_path"], RELATIONAL_STAR["artists"].schema)
    else:
        songs = rel.build_songs(records, state.songs)
        artists = rel.build_artists(all_records)
    users = rel.build_users(events, state.users)
    new_time = rel.build_time(events)
    if state.time is not None:
        new_time = new_time.join(state.time.select("start_time"), on="start_time", how="left_anti")
    start = state.last["next_id"] if state.last else 1
    facts = rel.build_songplays(events, rel.match_catalog(songs, artists), start, more=FACT_SOURCE)
    finished = files.withColumn("loaded_at", F.current_timestamp())
    tables = {
        "songplays": facts, "users": users, "songs": songs, "artists": artists, "time": new_time,
        "loaded_files": finished, "rejected": rejected_rows(records, events),
    }
    if reuse:
        for name in CATALOG_DIMENSIONS:
            del tables[name]
    return tables


def write_all(outputs: dict[str, DataFrame]) -> None:
    """Write independent tables as concurrent Spark jobs (the scheduler runs them side by side)."""
    run_concurrently(*[partial(write_parquet, df, path) for path, df in outputs.items()])


def audit_version(spark: SparkSession, path: str, folders: dict[str, list[str]], carried: dict | None = None) -> dict[str, int]:
    """Check keys and references of a written version and count its rows, in one Spark job.

    Dimensions are checked whole; the fact and time keys only in this version's new rows,
    which are disjoint from older ones by construction (ids continue, keys are anti-joined).
    Returns offender counts under ``key:<table>`` and ``ref:<column>`` and the row counts of
    the whole dimensions and of the new fact and time rows.
    """
    star = read_star(spark, folders)
    new = {name: read_parquet(spark, f"{path}/{name}", RELATIONAL_STAR[name].schema) for name in ("songplays", "time")}
    carried = carried or {}
    parts = []

    def count_as(df, label):
        parts.append(df.agg(F.count(F.lit(1)).cast("long").alias("n")).select(F.lit(label).alias("what"), "n"))

    for name, spec in RELATIONAL_STAR.items():
        if name not in carried:
            count_as(duplicate_keys(new.get(name, star[name]), list(spec.key)), f"key:{name}")
    # The time table only grows; bound it to the new facts' seconds so Parquet statistics
    # skip the parts of older loads instead of joining every stored second.
    low, high = new["songplays"].agg(F.min("start_time"), F.max("start_time")).first()
    parents = dict(star)
    parents["time"] = star["time"].where(F.col("start_time").between(low, high)) if low is not None else star["time"].limit(0)
    for col, (parent, parent_col) in RELATIONAL_STAR["songplays"].references.items():
        count_as(orphans(new["songplays"], parents[parent], col, parent_col,
                         no_reference=("",) if col == "user_id" else ()), f"ref:{col}")
    for name in STAR_TABLES:
        if name not in carried:
            count_as(new.get(name, star[name]), f"rows:{name}")
    audit = {r["what"]: r["n"] for r in concat_batches(*parts).collect()}
    audit.update({f"rows:{name}": n for name, n in carried.items()})
    return audit


def run_load(spark: SparkSession, inputs: RawInputs, root: str, initial_users: DataFrame,
             initial_songs: DataFrame, initial_loaded: DataFrame, all_records: DataFrame | None = None,
             check: bool = True) -> dict:
    """Merge one batch of raw inputs into the store at ``root``; returns the new commit record.

    A failing key or reference check raises before the commit, so the version never
    becomes current and the stored tables stay as they were.
    """
    state = read_state(spark, root, initial_users, initial_songs, initial_loaded)
    tables = merge_step(inputs, state, all_records if all_records is not None else inputs.records)
    return _store_version(spark, root, state, tables, check=check)


def _store_version(spark: SparkSession, root: str, state: StarState, tables: dict[str, DataFrame],
                   dropped: tuple = (), check: bool = True) -> dict:
    """Write, check and commit the next version; catalog dimensions without a new table are carried on."""
    version = state.version + 1
    path = f"{root}/v{version:06d}"
    write_all({f"{path}/{name}": df for name, df in tables.items()})
    dims = {name: f"{path}/{name}" if name in tables else state.last[f"{name}_path"] for name in CATALOG_DIMENSIONS}
    folders = {name: [f for f in (state.folders or {}).get(name, []) if f not in dropped] + [f"{path}/{name}"] for name in APPENDED}
    folders |= {"users": [f"{path}/users"]} | {name: [folder] for name, folder in dims.items()}
    carried = {name: state.last[name] for name in CATALOG_DIMENSIONS if name not in tables}
    audit = audit_version(spark, path, folders, carried)
    if check:
        bad = {k: v for k, v in audit.items() if not k.startswith("rows:") and v}
        if bad:
            raise ConstraintViolation(f"load {path} breaks keys or references: {bad}")
    last = state.last or {"next_id": 1, "songplays": 0, "time": 0}
    gone = {name: sum(spark.read.schema(_schema(name)).parquet(f).count() for f in dropped if f.endswith(f"/{name}")) for name in ("songplays", "time")}
    record = {
        "version": version, "path": path,
        "next_id": last["next_id"] + audit["rows:songplays"],
        "songplays": last["songplays"] - gone["songplays"] + audit["rows:songplays"],
        "users": audit["rows:users"], "songs": audit["rows:songs"], "artists": audit["rows:artists"],
        "time": last["time"] - gone["time"] + audit["rows:time"],
        "songplays_added": audit["rows:songplays"] - gone["songplays"],
        "songs_path": dims["songs"], "artists_path": dims["artists"], "dropped": list(dropped),
        "folders": folders,
    }
    commit = spark.createDataFrame([tuple(record[f] for f in COMMITS_SCHEMA.fieldNames())], COMMITS_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return record


def replace_log_files(spark: SparkSession, root: str, files: DataFrame, log: DataFrame, initial_users: DataFrame) -> dict:
    """Take back what log files added to the store at ``root`` and load their new content instead.

    ``files`` names them (``source_file``); ``log`` is the whole log as it is now. Facts of other files
    keep their ids, and only versions that hold facts of replaced files are written again. Users and
    time depend on the first and last play in the whole log, so they are built from it anew, from the
    files that the store has loaded. Returns the new commit record; a run that stops before its
    commit changes nothing, and replacing the same files again changes no table.
    """
    commits = committed(spark, root)
    if not commits:
        raise ValueError(f"nothing has been loaded into {root}")
    last, folders = commits[-1], appended_folders(commits)
    users, songs, artists = (read_parquet(spark, path, RELATIONAL_STAR[name].schema) for name, path in (
        ("users", f"{last['path']}/users"), ("songs", last["songs_path"]), ("artists", last["artists_path"])))
    listed = spark.read.schema(LOADED_FILES_SCHEMA).parquet(*folders["loaded_files"])
    state = StarState(users=users, songs=songs, time=None, songplays=None, loaded_files=listed, version=len(commits), folders=folders, last=last)

    files = files.select("source_file").distinct()
    fact_schema = struct(*((f.name, f.dataType) for f in _schema("songplays").fields), ("source_file", StringType()))
    folder = F.regexp_extract("_metadata.file_path", r"([^/]+)/songplays/[^/]+$", 1)
    stored = spark.read.schema(fact_schema).parquet(*folders["songplays"])
    versions = {r[0] for r in stored.select("source_file", folder.alias("version")).join(files, "source_file", "left_semi").select("version").distinct().collect()}
    touched = [f for f in folders["songplays"] if f.split("/")[-2] in versions]

    ours = log.join(listed.select(F.col("file_path").alias("source_file")).unionByName(files).distinct(), "source_file", "left_semi")
    arrived = log.join(files, "source_file", "left_semi")
    facts = rel.build_songplays(arrived, rel.match_catalog(songs, artists), last["next_id"], more=FACT_SOURCE)
    if touched:
        kept = spark.read.schema(fact_schema).parquet(*touched).join(files, "source_file", "left_anti")
        facts = kept.unionByName(facts)
    new_names = files.select(F.col("source_file").alias("file_path")).join(listed, "file_path", "left_anti")
    tables = {
        "songplays": facts, "users": rel.build_users(ours, initial_users), "time": rel.build_time(ours),
        "loaded_files": new_names.select("file_path", F.lit("log").alias("file_kind"), F.current_timestamp().alias("loaded_at")),
        "rejected": plays(arrived).where("ts IS NULL").select("source_file", "line_in_file", F.lit("play_without_ts").alias("reason")),
    }
    return _store_version(spark, root, state, tables, dropped=(*touched, *folders["time"]))


def read_star(spark: SparkSession, folders: dict[str, list[str]]) -> dict[str, DataFrame]:
    """The five star tables, each from the folders that hold it."""
    return {name: spark.read.schema(_schema(name)).parquet(*folders[name]) for name in STAR_TABLES}


def read_committed_star(spark: SparkSession, record: dict) -> dict[str, DataFrame]:
    """The five star tables as of a commit record."""
    return read_star(spark, record["folders"])


def star_counts(spark: SparkSession, record: dict) -> DataFrame:
    """(table_name, row_count) of the five star tables after a commit, as counted from the
    written files when the load was checked."""
    return spark.createDataFrame([(name, record[name]) for name in STAR_TABLES], COUNTS_SCHEMA)
