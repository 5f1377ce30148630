"""Deduplication and picking one row per key.

"First" and "last" follow an explicit total order (for raw rows: source_file, then
line_in_file). Picking is an aggregation (``min_by`` / ``max_by`` over a struct), not a window:
it combines partially on the map side, so a key that holds a third of all rows still reaches
the shuffle as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, cols: list) -> DataFrame:
    """Rows distinct over the selected columns or expressions; NULLs compare as equal."""
    return df.select(*cols).distinct()


def _pick(df: DataFrame, key: list[str], order: list, cols: list[str] | None, fn) -> DataFrame:
    cols = cols if cols is not None else [c for c in df.columns if c not in key]
    picked = fn(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(o) if isinstance(o, str) else o for o in order]))
    return df.groupBy(*key).agg(picked.alias("_picked")).select(*key, *[F.col(f"_picked.{c}").alias(c) for c in cols])


def first_by_key(df: DataFrame, key: list[str], order: list, cols: list[str] | None = None) -> DataFrame:
    """One row per key: the row first in ``order``. A NULL key forms one group."""
    return _pick(df, key, order, cols, F.min_by)


def last_by_key(df: DataFrame, key: list[str], order: list, cols: list[str] | None = None) -> DataFrame:
    """One row per key: the row last in ``order``."""
    return _pick(df, key, order, cols, F.max_by)


def dedupe_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    """One arbitrary row per key (``dropDuplicates``); use ``first_by_key`` for a repeatable choice."""
    return df.dropDuplicates(key)


def count_rows(df: DataFrame, name: str = "row_count") -> DataFrame:
    """A one-row frame holding the row count, computed on the executors."""
    return df.agg(F.count(F.lit(1)).alias(name))
