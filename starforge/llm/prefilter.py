"""Keep rows that don't matter for a join from being shuffled for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# One bit for each hash of a key: 8 MB to broadcast, whatever the size of the tables.
FILTER_BITS = 1 << 26


def likely_in(rows: DataFrame, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows whose ``key`` is in ``keys``, and some others: the more, the more keys there are.

    For use before a join of large rows with few keys. Null keys are treated like any other.
    """
    def place() -> Column:
        return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1

    bit = F.bitmap_bit_position(place())
    marks = keys.groupBy(F.bitmap_bucket_number(place()).alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(marks), F.bitmap_bucket_number(place()) == F.col("_bucket"))
            .where(F.call_function("getbit", byte, (bit % 8).cast("int")) == 1).drop("_bucket", "_marks"))
