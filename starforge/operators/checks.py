"""Key and reference checks that a database would enforce, returned as offender tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: list[str], count_name: str = "records") -> DataFrame:
    """Keys held by more than one row, and a NULL key if any row has one, with their row counts."""
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias(count_name))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    return counts.where((F.col(count_name) > 1) | any_null)


def orphans(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str,
            no_reference: tuple = ()) -> DataFrame:
    """Child rows whose reference is not NULL, not a value meaning 'no reference', and has no parent."""
    refs = child.where(F.col(child_col).isNotNull())
    if no_reference:
        refs = refs.where(~F.col(child_col).isin(*no_reference))
    keys = parent.select(F.col(parent_col).alias(child_col)).where(F.col(child_col).isNotNull())
    return refs.join(keys, on=child_col, how="left_anti")


def referenced_keys(parent: DataFrame, child: DataFrame, parent_col: str, child_col: str) -> DataFrame:
    """Parent keys that at least one child row refers to (so a restricted delete must refuse them)."""
    used = child.select(F.col(child_col).alias(parent_col)).distinct()
    return parent.join(used, on=parent_col, how="left_semi")


class ConstraintViolation(RuntimeError):
    """Raised when a key or reference check fails before tables are replaced."""


def assert_primary_key(df: DataFrame, key: list[str], table: str) -> None:
    """Fail when the key repeats or is NULL. Runs one aggregation job."""
    bad = duplicate_keys(df, key).limit(1).collect()
    if bad:
        raise ConstraintViolation(f"{table}: key {key} repeats or is NULL, e.g. {bad[0].asDict()}")


def assert_references(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str,
                      table: str, no_reference: tuple = ()) -> None:
    """Fail when a reference has no parent row."""
    bad = orphans(child, parent, child_col, parent_col, no_reference).select(child_col).limit(1).collect()
    if bad:
        raise ConstraintViolation(f"{table}.{child_col}: {bad[0][0]!r} has no parent row")
