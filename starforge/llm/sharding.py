"""Weighted rendezvous hashing of stable record keys, built from Spark SQL functions only.

Every shard draws a number for every key, and the highest one wins the record. A new shard can
only win records for itself, so all others stay where they were.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, functions as F

from starforge.operators.keys import running_offsets

# Keys in a numbering block: bounds the rows that one task sorts.
BLOCK_KEYS = 1 << 16


def shard_of(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of a key among ``weights`` (shard number to weight); null keys count as one key.

    A shard's draw is -ln(u) / weight with u uniform from the key's and shard's hash: the
    smallest draw wins, with a probability in proportion to the weight; ties go to the lower shard.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("shards need positive weights")
    draws = [F.struct((-F.log((F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + 1) / F.lit(2.0**53))
                       / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard"))
             for shard, weight in sorted(weights.items())]
    return (F.least(*draws) if len(draws) > 1 else draws[0]).shard


def number_in_shards(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... within each ``shard``, by ascending integer ``key``.

    Blocks of neighbouring keys are counted first, so that no task sorts a whole shard. With sparse
    keys there may be as many blocks as rows, so their sizes are summed up in parallel too. Rows
    that repeat a key get slots of their own; null keys come first. A column ``slot`` is replaced.
    """
    # The rows travel as one column, so that their names can't clash with those used here.
    blocked = rows.drop("slot").select("shard", F.col(key).alias("key"), F.struct("*").alias("row")).withColumn(
        "block", F.coalesce(F.floor(F.col("key") / BLOCK_KEYS), F.lit(-(1 << 62))))
    sizes = blocked.groupBy("shard", "block").agg(F.count("*").alias("n"))
    starts = running_offsets(sizes, ["shard", "block"], "n", "start").drop("n")
    shards = starts.groupBy("shard").agg(F.min("start").alias("first"))  # one row for each shard
    within = Window.partitionBy("shard", "block").orderBy("key")
    return (blocked.withColumn("at", F.row_number().over(within) - 1).join(starts, ["shard", "block"]).join(F.broadcast(shards), "shard")
            .select("row.*", (F.col("start") - F.col("first") + F.col("at")).cast("long").alias("slot")))


def write_shards(rows: DataFrame, path: str) -> None:
    """Write rows with a ``shard`` into one folder for each shard; large shards get several files."""
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
