"""Keyed writes, surrogate keys, checks and matching operators on hand-built rows."""

from pyspark.sql import functions as F

from builders import events, play, record, records
from starforge.operators import checks, dedupe, keys, matching


def test_dense_ids_ignore_partitioning_and_cross_blocks(spark):
    rows = [(f"f{f}", i) for f in range(3) for i in range(0, 50, 2)]
    df = spark.createDataFrame(rows, "source_file string, line_in_file int")
    want = {(f, i): n + 1 for n, (f, i) in enumerate(sorted(rows))}
    for shaped in (df, df.repartition(7), df.coalesce(1), df.orderBy(F.rand(3))):
        got = keys.dense_ids(shaped, "source_file", "line_in_file", "id", block_rows=8).collect()
        assert {(r.source_file, r.line_in_file): r.id for r in got} == want


def test_dense_ids_start_after_stored_maximum(spark):
    df = spark.createDataFrame([("a", 0), ("a", 1)], "source_file string, line_in_file int")
    assert sorted(r.id for r in keys.dense_ids(df, "source_file", "line_in_file", "id", start=41).collect()) == [41, 42]


def test_ids_in_place_equal_dense_ids_without_shuffling_rows(spark):
    far = [("a", i) for i in (0, 1, 63, 64, 127, 16383, 16384, 70000)] + [("b", i) for i in range(5, 400, 3)]
    for rows in (far, far + [("a", 63), ("a", 63), ("b", 8), (None, 3), ("b", None)]):
        df = spark.createDataFrame(rows, "source_file string, line_in_file int").withColumn("wide", F.col("line_in_file") * 2).repartition(5)
        got = keys.dense_ids_in_place(df, "source_file", "line_in_file", "id", start=7)
        want = keys.dense_ids(df, "source_file", "line_in_file", "id", start=7)
        assert sorted(got.select("id", *df.columns).collect()) == sorted(want.select("id", *df.columns).collect())
    stored = spark.createDataFrame(far, "source_file string, line_in_file int")
    plan = keys.dense_ids_in_place(stored, "source_file", "line_in_file", "id")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Window" not in plan.split("BroadcastExchange")[0]


def test_first_and_last_by_key_follow_order(spark):
    df = spark.createDataFrame([("k", "b", 2, "late"), ("k", "a", 9, "early"), (None, "a", 1, "null-key")],
                               "k string, f string, n int, v string")
    first = {r.k: r.v for r in dedupe.first_by_key(df, ["k"], ["f", "n"], ["v"]).collect()}
    last = {r.k: r.v for r in dedupe.last_by_key(df, ["k"], ["f", "n"], ["v"]).collect()}
    assert first == {"k": "early", None: "null-key"} and last == {"k": "late", None: "null-key"}


def test_insert_ignore_keeps_stored_rows_and_is_idempotent(spark):
    target = spark.createDataFrame([("1", "old")], "id string, v string")
    new = spark.createDataFrame([("1", "new"), ("2", "two")], "id string, v string")
    once = keys.insert_ignore(target, new, ["id"])
    twice = keys.insert_ignore(once, new, ["id"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [("1", "old"), ("2", "two")]


def test_upsert_rows_new_wins_then_last_in_order(spark):
    target = spark.createDataFrame([("1", "stored"), ("3", "kept")], "id string, v string")
    new = spark.createDataFrame([("1", "x", 1), ("1", "y", 2), ("2", "z", 1)], "id string, v string, o int")
    got = sorted(keys.upsert_rows(target, new, ["id"], ["o"]).collect())
    assert got == [("1", "y"), ("2", "z"), ("3", "kept")]


def test_unique_ids_are_distinct(spark):
    df = spark.range(1000).repartition(5)
    ids = keys.unique_ids(df, "uid")
    assert ids.select("uid").distinct().count() == 1000


def test_checks_report_duplicates_nulls_and_orphans(spark):
    parent = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    dup = sorted(checks.duplicate_keys(parent, ["k"]).collect(), key=str)
    assert [(r.k, r.records) for r in dup] == [("a", 2), (None, 1)]
    child = spark.createDataFrame([("b",), ("c",), (None,), ("",)], "ref string")
    orphan = [r.ref for r in checks.orphans(child, parent, "ref", "k", no_reference=("",)).collect()]
    assert orphan == ["c"]
    used = [r.k for r in checks.referenced_keys(parent.distinct(), child, "k", "ref").collect()]
    assert used == ["b"]


def test_lookup_song_rounds_half_to_even_and_never_adds_rows(spark):
    catalog = spark.createDataFrame([("Song A", "Band A", 200, "SO1", "AR1"), ("Song A", "Band A", 202, "SO2", "AR1")],
                                    "title string, name string, duration int, song_id string, artist_id string")
    ev = events(spark, [play("f", 0, length=200.5), play("f", 1, length=201.5), play("f", 2, length=199.5)])
    got = sorted((r.line_in_file, r.song_id) for r in matching.lookup_song(ev, catalog).collect())
    assert got == [(0, "SO1"), (1, "SO2"), (2, "SO1")]
    assert matching.lookup_song_left(ev, catalog).count() == ev.count()


def test_title_join_fans_out_and_title_artist_join_does_not(spark):
    recs = records(spark, [record("s1", song_id="SO1", artist_name="Band A"),
                           record("s2", song_id="SO2", artist_name="Band B", artist_id="AR2")])
    ev = events(spark, [play("f", 0)])
    assert matching.join_on_title(ev, recs.select("title", "song_id")).count() == 2
    assert matching.join_on_title_artist(ev, recs).count() == 1


def test_upsert_columns_updates_listed_columns_even_to_null(spark):
    from starforge.operators.keys import upsert_columns

    target = spark.createDataFrame([("1", "Old", "free")], "id string, name string, level string")
    new = spark.createDataFrame([("1", "New", None, 1), ("2", "Two", "paid", 1)], "id string, name string, level string, o int")
    got = sorted(upsert_columns(target, new, ["id"], ["level"], ["o"]).collect())
    assert got == [("1", "Old", None), ("2", "Two", "paid")]
    again = sorted(upsert_columns(spark.createDataFrame(got, "id string, name string, level string"), new, ["id"], ["level"], ["o"]).collect())
    assert again == got


def test_positional_projection_and_batches(spark):
    from starforge.operators.filters import concat_batches, project, project_positions

    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert project_positions(df, [0, 2], ["x", "z"]).columns == ["x", "z"]
    assert project(df, {"s": F.col("a") + F.col("b"), "c": "c"}).first() == (3, 3)
    assert concat_batches(df, df).count() == 2


def test_preview_sort_lookup_and_counts(spark):
    from starforge.operators.dedupe import count_rows, dedupe_by_key
    from starforge.operators.filters import key_lookup
    from starforge.operators.ordering import preview, sort_by

    df = spark.createDataFrame([("10", 1), ("8", 2), ("9", 3), ("8", 4)], "id string, n int")
    assert [r.id for r in sort_by(df, "id").collect()] == ["10", "8", "8", "9"]
    assert [r.n for r in preview(df, 2, ["n"]).collect()] == [1, 2]
    assert preview(df, 3).count() == 3
    assert [r.n for r in key_lookup(df, id="9").collect()] == [3]
    assert count_rows(df).first().row_count == 4
    assert dedupe_by_key(df, ["id"]).count() == 3


def test_event_time_column_helpers(spark):
    from starforge.functions.time import with_event_datetime, with_event_timestamp

    df = spark.createDataFrame([(1764620458436,)], "ts long")
    row = with_event_datetime(with_event_timestamp(df)).first()
    assert row.datetime == "2025-12-01 20:20:58" and row.timestamp.microsecond == 436000
