"""Load behaviour: reruns, interruptions, failing checks, incremental steps and rebuilds."""

import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, rows_of
from starforge.operators.checks import ConstraintViolation
from starforge.plans import lake, relational_load as load
from starforge.sources import tables as raw


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def inputs(spark, folder, days=None):
    records, events = raw.song_records(spark, folder), raw.activity_log(spark, folder)
    if days:
        events = events.where(F.substring("source_file", 18, 10).isin(*days))
    return records, events, raw.user_dim(spark, folder), raw.song_dim(spark, folder), raw.loaded_files(spark, folder)


def star_rows(spark, record):
    star = load.read_committed_star(spark, record)
    return {name: sorted(rows_of(df), key=repr) for name, df in star.items()}


DAYS = ["2025-12-01", "2025-12-02", "2025-12-03"]


def test_rerun_changes_nothing(spark):
    records, events, users, songs, loaded = inputs(spark, data_dir("odd"), DAYS)
    root = scratch()
    first = load.run_load(spark, load.RawInputs(records, events), root, users, songs, loaded)
    before = star_rows(spark, first)
    second = load.run_load(spark, load.RawInputs(records, events), root, users, songs, loaded)
    assert second["songplays_added"] == 0
    assert star_rows(spark, second) == before


def test_day_by_day_equals_one_load(spark):
    records, events, users, songs, loaded = inputs(spark, data_dir("sf0.001"), DAYS)
    nothing = loaded.where(F.lit(False))
    single = load.run_load(spark, load.RawInputs(records, events), scratch(), users, songs, nothing)
    root = scratch()
    load.run_load(spark, load.RawInputs(records, events.where(F.lit(False))), root, users, songs, nothing, records)
    for day in DAYS:
        step = load.run_load(spark, load.RawInputs(records.where(F.lit(False)),
                                                   events.where(F.substring("source_file", 18, 10) == day)),
                             root, users, songs, nothing, records)
    assert star_rows(spark, step) == star_rows(spark, single)


def test_interrupted_run_completes_on_rerun(spark, monkeypatch):
    records, events, users, songs, loaded = inputs(spark, data_dir("sf0.001"), DAYS)
    whole = load.run_load(spark, load.RawInputs(records, events), scratch(), users, songs, loaded)
    root = scratch()

    def crash(*args, **kwargs):
        raise RuntimeError("stopped before commit")

    with monkeypatch.context() as m:
        m.setattr(load, "audit_version", crash)
        with pytest.raises(RuntimeError):
            load.run_load(spark, load.RawInputs(records, events), root, users, songs, loaded)
    assert load.committed(spark, root) == []
    again = load.run_load(spark, load.RawInputs(records, events), root, users, songs, loaded)
    assert star_rows(spark, again) == star_rows(spark, whole)


def test_failing_key_check_stops_before_commit(spark):
    records, events, _, songs, loaded = inputs(spark, data_dir("sf0.001"), DAYS[:1])
    twice = spark.createDataFrame([("1", "A", "B", "F", "free"), ("1", "C", "D", "M", "paid")],
                                  "user_id string, first_name string, last_name string, gender string, level string")
    root = scratch()
    with pytest.raises(ConstraintViolation):
        load.run_load(spark, load.RawInputs(records, events), root, twice, songs, loaded)
    assert load.committed(spark, root) == []


def test_lake_rebuild_twice_gives_the_same_counts(spark):
    records, events = raw.song_records(spark, data_dir("sf0.001")), raw.activity_log(spark, data_dir("sf0.001"))
    out = scratch()
    first = sorted(lake.rebuild(spark, "sql", records, events, out).collect())
    assert sorted(lake.rebuild(spark, "sql", records, events, out).collect()) == first


def test_lake_rebuild_with_no_match_writes_a_readable_empty_fact(spark):
    records = raw.song_records(spark, data_dir("sf0.001")).withColumn("title", F.lit("no such title"))
    events = raw.activity_log(spark, data_dir("sf0.001"))
    counts = dict(lake.rebuild(spark, "df", records, events, scratch()).collect())
    assert counts["songplays"] == 0 and counts["songs"] > 0
