"""Ordering, previews and first-record selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by(df: DataFrame, *cols: str) -> DataFrame:
    """A total sort (range exchange, then sort); text ids sort as text, so '10' precedes '8'."""
    return df.orderBy(*cols)


def preview(df: DataFrame, n: int = 5, order: list[str] | None = None) -> DataFrame:
    """n rows of a table; with ``order`` the first n in that order (a top-n, not a full sort)."""
    if order:
        return df.orderBy(*order).limit(n)
    return df.limit(n)


def first_record_per_file(records: DataFrame, file_col: str = "source_file", index_col: str = "line_in_file") -> DataFrame:
    """The record at position 0 of each file; later records of multi-record files drop.

    The position filter reaches the Parquet scan; identical copies of a record collapse.
    """
    return records.where(F.col(index_col) == 0).dropDuplicates([file_col])
