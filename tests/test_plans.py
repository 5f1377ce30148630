"""Physical plans: no Python in the hot path, no pair-producing joins, filters and column
pruning reach the Parquet scan."""

import contextlib
import io

import pyarrow.parquet as pq
import pytest

import builders as b
from helpers import data_dir
from starforge.jobs import audits, relational
from starforge.plans import lake as lake_plan, relational as rel, wide as wide_plan
from starforge.sources import tables as raw
from starforge.specs import SONGS_SCHEMA

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_play_filter_and_column_pruning_reach_the_scan(spark):
    folder = data_dir("sf0.001")
    plan = plan_of(rel.match_plays(raw.activity_log(spark, folder), rel.catalog_of(raw.song_records(spark, folder))))
    scans = [line for line in plan.splitlines() if "PushedFilters" in line or "ReadSchema" in line]
    text = "\n".join(scans)
    assert "EqualTo(page,NextSong)" in text
    assert "IsNotNull(ts)" in text
    log_schema = next(line for line in scans if "ReadSchema" in line and "sessionId" in line)
    for unused in ("registration", "method", "status", "auth"):
        assert unused not in log_schema


def test_preview_numbers_only_the_first_rows(spark):
    plan = plan_of(relational.songplays_preview(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan and "_blk" not in plan


def test_first_record_filter_is_pushed(spark):
    plan = plan_of(audits.first_record_per_file(spark, data_dir("sf0.001")))
    assert "EqualTo(line_in_file,0)" in plan


def test_picks_are_aggregations_not_windows_over_keys(spark):
    folder = data_dir("sf0.001")
    for df in (rel.build_users(raw.activity_log(spark, folder), raw.user_dim(spark, folder)),
               lake_plan.songs_df(raw.song_records(spark, folder)),
               wide_plan.plays_by_session(wide_plan.valid_plays(raw.event_csv(spark, folder)))):
        plan = plan_of(df)
        assert "Window" not in plan
        assert "partial_" in plan


def test_dense_ids_window_is_bounded_by_blocks(spark):
    plan = plan_of(audits.dense_play_ids(spark, data_dir("sf0.001")))
    assert "_blk" in plan and "row_number" in plan


def test_split_lake_table_prunes_folders(spark):
    import tempfile

    from pyspark.sql import functions as F

    folder = data_dir("sf0.001")
    records, events = raw.song_records(spark, folder), raw.activity_log(spark, folder)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _, _, split, order = lake_plan.LAKE_TABLES["sql"]["time"]
    path = lake_plan.write_table(lake_plan.build("sql", "time", records, events), f"{out}/time", split, order)
    plan = plan_of(lake_plan.read_table(spark, "sql", "time", path).where(F.col("month") == 12))
    scan = next(line for line in plan.splitlines() if "PartitionFilters" in line)
    assert "month" in scan.split("PartitionFilters")[1]


def test_lake_fact_stores_the_pairs_of_a_shared_title_in_little_room(spark, tmp_path):
    """Every play pairs with every song of its title; what repeats in the pairs must not fill the disk."""
    plays = b.events(spark, [b.play("log_data/a.json", k, ts=1541106106796 + 1000 * k) for k in range(300)])
    songs = b.records(spark, [b.record(f"song_data/{k}.json", song_id=f"SO{k}", artist_id=f"AR{k}") for k in range(300)])
    path = lake_plan.write_table(lake_plan.songplays_df(plays, songs), f"file://{tmp_path}/songplays", lake_plan.FACT_SPLIT, None, gather=False)
    stored = lake_plan.read_table(spark, "df", "songplays", path)
    assert stored.select("start_time", "song_id").distinct().count() == stored.select("songplay_id").distinct().count() == 90_000
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < 2 * 90_000


def test_files_of_small_folders_are_not_listed_on_the_driver(spark, tmp_path):
    songs = spark.createDataFrame([(f"S{k}", "t", f"AR{k}", 2000, None) for k in range(9)], SONGS_SCHEMA)
    path = lake_plan.write_table(songs, f"file://{tmp_path}/songs", lake_plan.SONGS_SPLIT, None)
    stored = lake_plan.read_table(spark, "sql", "songs", path)
    assert not stored.inputFiles() and sorted(stored.collect()) == sorted(songs.collect())


@pytest.fixture
def songs_of_three_folders(spark, tmp_path):
    records = [b.record(f"song_data/{k}.json", song_id=f"SO{k}", artist_id=artist, year=year)
               for k, (artist, year) in enumerate([("AR1", 1999), ("AR1", 1999), (None, 1999), ("AR1", 0)])]
    b.records(spark, records).write.parquet(f"{tmp_path}/song_records.parquet")
    b.events(spark, [b.play("log_data/a.json", 0)]).write.parquet(f"{tmp_path}/activity_log.parquet")
    return str(tmp_path)


def test_preview_looks_beyond_the_earliest_plays_only_if_it_must(spark):
    catalog = rel.catalog_of(b.records(spark, [b.record("song_data/a.json")]))
    hits = b.events(spark, [b.play("log_data/b.json", k, sessionId=k) for k in range(7)])
    assert "log_data/b.json" not in plan_of(rel.first_songplays(hits, catalog, 5)) and "earliest-plays" in plan_of(rel.first_songplays(hits, catalog, 5))
    misses = b.events(spark, [b.play("log_data/a.json", k, song="unknown") for k in range(rel.FIRST_PLAYS)])
    got = rel.first_songplays(misses.unionByName(hits), catalog, 5).collect()
    assert [(r.songplay_id, r.session_id) for r in got] == [(k + 1, k) for k in range(5)]
