"""Rounding as the stored tables need it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c) -> Column:
    """Nearest whole number, ties to even (200.5 gives 200), as a double."""
    return F.bround(_col(c))


def round_half_up_int(c) -> Column:
    """Nearest whole number, ties away from zero (200.5 gives 201), as a 32-bit integer."""
    return F.round(_col(c)).cast("int")
