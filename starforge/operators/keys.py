"""Keyed writes and surrogate keys re-expressed as DataFrame operations.

Parquet tables have no MERGE, primary key or identity column, so inserts that ignore
conflicts, upserts and dense numbering are compositions of joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import ensure_checkpoint_dir

# Rows per numbering block of ``dense_ids``: bounds the size of every window partition.
DENSE_BLOCK_ROWS = 1 << 16

# Positions that ``dense_ids_in_place`` notes in one 64-bit number, and how many of these it keeps together.
WORD_POSITIONS = 64
BLOCK_WORDS = 256


def insert_ignore(target: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """ON CONFLICT DO NOTHING: stored rows win; ``new`` must already hold one row per key."""
    fresh = new.join(target.select(*key), on=key, how="left_anti")
    return target.unionByName(fresh.select(*target.columns))


def upsert_rows(target: DataFrame, new: DataFrame, key: list[str], order: list[str] = ()) -> DataFrame:
    """Insert-or-replace by key: a new row replaces the stored one; among new rows the one last in
    ``order`` wins (not needed where each key is new once)."""
    cols = [c for c in target.columns if c not in key]
    stored = target.select(*key, *cols, F.lit(0).alias("_batch"), *[F.lit(None).cast(new.schema[o].dataType).alias(o) for o in order])
    incoming = new.select(*key, *cols, F.lit(1).alias("_batch"), *order)
    both = stored.unionByName(incoming)
    win = F.max_by(F.struct(*cols), F.struct("_batch", *order)).alias("_w")
    return both.groupBy(*key).agg(win).select(*key, *[F.col(f"_w.{c}").alias(c) for c in cols])


def upsert_columns(target: DataFrame, new: DataFrame, key: list[str], update: list[str], order: list[str]) -> DataFrame:
    """ON CONFLICT DO UPDATE of some columns: ``update`` columns take the value of the last row
    in ``order`` (even NULL); the other columns keep the first value (the stored row's, when
    there is one). Stored rows come before every new row."""
    cols = [c for c in target.columns if c not in key]
    kept = [c for c in cols if c not in update]
    stored = target.select(*key, *cols, F.lit(0).alias("_batch"),
                           *[F.lit(None).cast(new.schema[o].dataType).alias(o) for o in order])
    both = stored.unionByName(new.select(*key, *cols, F.lit(1).alias("_batch"), *order))
    position = F.struct("_batch", *order)
    picked = both.groupBy(*key).agg(
        F.min_by(F.struct(*kept), position).alias("_k") if kept else F.lit(None).alias("_k"),
        F.max_by(F.struct(*update), position).alias("_u"),
    )
    return picked.select(*key, *[F.col(f"_k.{c}").alias(c) for c in kept],
                         *[F.col(f"_u.{c}").alias(c) for c in update]).select(*target.columns)


def unique_ids(df: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Unique 64-bit ids with gaps, computed without a shuffle."""
    return df.withColumn(name, F.monotonically_increasing_id() + F.lit(start))


def running_offsets(sizes: DataFrame, order: list[str], size_col: str, name: str) -> DataFrame:
    """Add the sum of ``size_col`` over all rows before each row in ``order`` (a prefix sum).

    The rows are range-partitioned by ``order``; each partition sums its own rows in order,
    and the per-partition totals (one row per partition, at most ``spark.sql.shuffle.partitions``
    rows, so safe to broadcast) give every partition its starting offset. No step puts all
    rows in one task. Range bounds come from sampling, so the partitioned rows are
    checkpointed once (reliably, in the shared checkpoint folder) and both uses read the
    same partition ids.
    """
    spark = sizes.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = sizes.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    before_in_part = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(size_col).over(before_in_part), F.lit(0)))
    totals = local.groupBy("_part").agg(F.sum(size_col).alias("_total"))
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_part", F.coalesce(F.sum("_total").over(earlier_parts), F.lit(0)).alias("_start"))
    return (local.join(F.broadcast(starts), on="_part", how="inner")
            .withColumn(name, F.col("_start") + F.col("_local"))
            .drop("_part", "_local", "_start"))


def dense_ids(df: DataFrame, group_col: str, pos_col: str, name: str, start: int = 1,
              block_rows: int = DENSE_BLOCK_ROWS) -> DataFrame:
    """Number rows 1, 2, 3, ... (from ``start``) in (group_col, pos_col) order, without gaps.

    A global ``row_number`` would run in one task. Instead rows fall into blocks of
    (group, pos div block_rows); a parallel prefix sum over the small table of block sizes
    gives each block its offset, and a ``row_number`` inside each block (at most
    ``block_rows`` rows, so a hot group is split over many blocks) adds the rest. The result
    does not depend on how the input is partitioned; rows that tie on the order are numbered
    in an arbitrary order.
    """
    keyed = df.withColumn("_blk", F.floor(F.col(pos_col) / F.lit(block_rows)))
    sizes = keyed.groupBy(group_col, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = running_offsets(sizes, [group_col, "_blk"], "_n", "_off").drop("_n")
    in_block = Window.partitionBy(group_col, "_blk").orderBy(pos_col)
    return (
        keyed.join(offsets, on=[group_col, "_blk"], how="inner")
        .withColumn(name, (F.lit(start) - 1 + F.col("_off") + F.row_number().over(in_block)).cast("long"))
        .drop("_blk", "_off")
    )


def dense_ids_in_place(df: DataFrame, group_col: str, pos_col: str, name: str, start: int = 1) -> DataFrame:
    """Number rows as ``dense_ids`` does, but leave them where they are: for wide, stored rows.

    Only the positions are shuffled. One bit for each position says whether a row has it, and every
    64 of them know how many rows come before. This table goes to all tasks (about a fifth of a byte for each
    position), where a row's number is the rows before its 64 bits plus the bits up to its own. Only
    rows near others of the same position are gathered and counted there.
    """
    bit = F.pmod(F.col(pos_col), F.lit(WORD_POSITIONS)).cast("int")
    own_bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    keyed = df.withColumn("_word", F.floor(F.col(pos_col) / F.lit(WORD_POSITIONS)))
    words = keyed.groupBy(group_col, "_word").agg(F.count(F.lit(1)).alias("_n"), F.bit_or(own_bit).alias("_bits"))
    words = running_offsets(words, [group_col, "_word"], "_n", "_off").where(F.col("_word").isNotNull())
    shared = F.col("_n") > F.bit_count("_bits")
    block, place = F.floor(F.col("_word") / F.lit(BLOCK_WORDS)), F.pmod(F.col("_word"), F.lit(BLOCK_WORDS)).cast("int")
    word = F.struct(F.col("_off").alias("off"), F.when(~shared, F.col("_bits")).alias("bits"))
    blocks = words.groupBy(group_col, block.alias("_blk")).agg(
        F.min("_off").alias("_base"), F.map_from_entries(F.collect_list(F.struct(place, word))).alias("_words"))
    places = F.sequence(F.lit(0), F.array_max(F.map_keys("_words")))
    blocks = blocks.select(
        group_col, "_blk", "_base",
        F.transform(places, lambda k: (F.try_element_at("_words", k)["off"] - F.col("_base")).cast("int")).alias("_offs"),
        F.transform(places, lambda k: F.try_element_at("_words", k)["bits"]).alias("_bits"))

    found = keyed.withColumn("_blk", block).join(F.broadcast(blocks), [group_col, "_blk"])
    found = found.withColumns({"_off": F.lit(start - 1) + F.col("_base") + F.get("_offs", place), "_bits": F.get("_bits", place)})

    def numbered(rows: DataFrame, within: Column) -> DataFrame:
        return rows.withColumn(name, (F.col("_off") + within).cast("long")).select(*df.columns, name)

    alone = F.bit_count(F.call_function("shiftleft", F.col("_bits"), F.lit(WORD_POSITIONS - 1) - bit))
    if words.where(shared).isEmpty():
        return numbered(found, alone)
    in_word = Window.partitionBy(group_col, "_word").orderBy(pos_col)
    return numbered(found.where(F.col("_bits").isNotNull()), alone).unionByName(
        numbered(found.where(F.col("_bits").isNull()), F.row_number().over(in_word)))
