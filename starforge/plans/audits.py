"""Checks and reports over the raw tables: keys, references, input files, bad rows, match
rates per rule, listener counts, and the two kinds of play ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.time import format_second, millis_to_timestamp, utc_wall_clock
from starforge.operators.checks import duplicate_keys, orphans, referenced_keys
from starforge.operators.filters import PLAY_PAGE, is_play, known_user, plays
from starforge.operators.keys import dense_ids, unique_ids
from starforge.plans import relational as rel


def catalog_key_check(records: DataFrame) -> DataFrame:
    """Song ids that are NULL or held by more than one record, with their record counts."""
    return duplicate_keys(records, ["song_id"], count_name="records")


def play_user_orphans(events: DataFrame, users: DataFrame) -> DataFrame:
    """Play user ids with no stored user, with their play counts ('' is no reference).

    Plays are counted per user before the anti-join, so the join sees one row per user.
    """
    per_user = known_user(plays(events)).groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("plays"))
    return orphans(per_user, users, "user_id", "user_id", no_reference=("",))


def delete_restricted_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Stored users that plays still reference, so a restricted delete must refuse them."""
    return referenced_keys(users.select("user_id"), plays(events), "user_id", "userId")


def file_manifest(records: DataFrame, events: DataFrame, csv_events: DataFrame, loaded: DataFrame) -> DataFrame:
    """Every input file named by the raw tables, with its kind, record count and load state."""
    def per_file(df, kind):
        return df.groupBy(F.col("source_file").alias("file_path")).agg(
            F.count(F.lit(1)).cast("long").alias("records")).withColumn("file_kind", F.lit(kind))

    files = per_file(records, "song").unionByName(per_file(events, "log")).unionByName(per_file(csv_events, "csv"))
    done = loaded.select("file_path").distinct().withColumn("_loaded", F.lit(True))
    return files.join(done, on="file_path", how="left").select(
        "file_path", "file_kind", "records", F.coalesce("_loaded", F.lit(False)).alias("loaded"))


def quarantine(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the log into (one row per (row, failed rule) with a reason code, loadable rows)."""
    play = is_play("page")
    rules = [
        ("null_ts", F.col("ts").isNull()),
        ("page_case", (F.lower("page") == F.lit(PLAY_PAGE.lower())) & ~play),
        ("play_no_song", play & (F.col("song").isNull() | F.col("artist").isNull())),
        ("play_bad_length", play & (F.col("length").isNull() | ~(F.col("length") > 0))),
        ("play_no_user", play & (F.col("userId") == F.lit(""))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in rules]), lambda r: r.isNotNull())
    tagged = events.withColumn("_reasons", reasons)
    bad = tagged.where(F.size("_reasons") > 0).select(
        "source_file", "line_in_file", F.explode("_reasons").alias("reason"))
    good = tagged.where(F.size("_reasons") == 0).drop("_reasons")
    return bad, good


def match_rates(events: DataFrame, records: DataFrame) -> DataFrame:
    """Per UTC day, plays and how many find a song under each matching rule.

    Plays are first reduced to counts per (day, song, artist, length), so the four joins
    against the distinct match keys of each rule move one row per distinct play shape.
    """
    shapes = (
        plays(events).where(F.col("ts").isNotNull())
        .groupBy(F.to_date(utc_wall_clock("ts")).alias("day"), "song", "artist", "length")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rounded = rel.match_catalog(rel.build_songs(records), rel.build_artists(records)) \
        .select(F.col("title").alias("r_title"), F.col("name").alias("r_name"), F.col("duration").alias("r_dur"))
    exact = rel.notebook_catalog(records) \
        .select(F.col("title").alias("e_title"), F.col("name").alias("e_name"), F.col("duration").alias("e_dur"))
    titles = records.select(F.col("title").alias("t_title")).where(F.col("t_title").isNotNull()).distinct()
    pairs = records.select(F.col("title").alias("p_title"), F.col("artist_name").alias("p_name")) \
        .where(F.col("p_title").isNotNull() & F.col("p_name").isNotNull()).distinct()
    flagged = (
        shapes
        .join(rounded, (F.col("song") == F.col("r_title")) & (F.col("artist") == F.col("r_name"))
              & (F.bround("length") == F.col("r_dur")), "left")
        .join(exact, (F.col("song") == F.col("e_title")) & (F.col("artist") == F.col("e_name"))
              & (F.col("length") == F.col("e_dur")), "left")
        .join(titles, F.col("song") == F.col("t_title"), "left")
        .join(pairs, (F.col("song") == F.col("p_title")) & (F.col("artist") == F.col("p_name")), "left")
    )

    def matched(col):
        return F.sum(F.when(F.col(col).isNotNull(), F.col("n")).otherwise(F.lit(0))).cast("long")

    return flagged.groupBy("day").agg(
        F.sum("n").cast("long").alias("plays"),
        matched("r_title").alias("matched_rounded"),
        matched("e_title").alias("matched_exact"),
        matched("t_title").alias("matched_title"),
        matched("p_title").alias("matched_title_artist"),
    )


# Logarithm of the sketch's size: its standard error is below 1% for large audiences, and small
# ones are counted almost exactly.
LISTENER_SKETCH_BITS = 14


def approx_listeners(events: DataFrame, bits: int = LISTENER_SKETCH_BITS) -> DataFrame:
    """Estimated distinct listeners per title, by one sketch that is merged map-side."""
    listened = known_user(plays(events)).where(F.col("song").isNotNull())
    return listened.groupBy(F.col("song").alias("song_title")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", bits)).cast("double").alias("listeners"))


def dense_play_ids(events: DataFrame) -> DataFrame:
    """Plays numbered 1, 2, 3, ... in arrival order."""
    return dense_ids(plays(events).select("source_file", "line_in_file"), "source_file", "line_in_file", "songplay_id")


def unique_play_ids(events: DataFrame) -> DataFrame:
    """Plays with a unique 64-bit id, gaps allowed."""
    return unique_ids(plays(events).select("source_file", "line_in_file"), "play_id")


def event_time_columns(events: DataFrame) -> DataFrame:
    """Each log row's event time as a millisecond instant and as UTC text to the second."""
    return events.select("source_file", "line_in_file", millis_to_timestamp("ts").alias("timestamp"),
                         format_second("ts").alias("datetime"))
