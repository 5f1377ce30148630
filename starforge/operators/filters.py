"""Row filters of the activity log. Each is a plain predicate, so Catalyst pushes it into the scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAY_PAGE = "NextSong"


def is_play(page_col: str = "page") -> Column:
    """A play is an event on page 'NextSong', compared exactly (case matters)."""
    return F.col(page_col) == F.lit(PLAY_PAGE)


def plays(events: DataFrame, page_col: str = "page") -> DataFrame:
    """Keep play events only."""
    return events.where(is_play(page_col))


def not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``; an empty string passes."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def known_user(events: DataFrame, user_col: str = "userId") -> DataFrame:
    """Drop events of logged-out visitors, whose user id is ''. Id '0' is a real user."""
    return events.where(F.col(user_col) != F.lit(""))


def has_artist(events: DataFrame, artist_col: str = "artist") -> DataFrame:
    """CSV plays are the rows with a non-empty artist."""
    return events.where(F.col(artist_col) != F.lit(""))


def key_lookup(df: DataFrame, **equals) -> DataFrame:
    """AND of equalities on key columns, e.g. a partition key and a clustering key."""
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def project(df: DataFrame, mapping: dict) -> DataFrame:
    """Select, rename and derive: {output name: input column name or Column}."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def project_positions(df: DataFrame, positions: list[int], names: list[str] | None = None) -> DataFrame:
    """Keep columns by position (0-based), optionally renaming them."""
    picked = df.select(*[df.columns[i] for i in positions])
    return picked.toDF(*names) if names else picked


def concat_batches(*frames: DataFrame) -> DataFrame:
    """Concatenate batches with the same columns, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
