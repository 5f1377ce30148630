"""Checked casts from text to numbers.

A field converts only if its whole text is a number of the target kind: Spark's own casts
forgive surrounding white space, so the text is checked with a pattern as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then digits. Only \z is the end of the text: $ also matches before a last line break.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal or exponent number, NaN or Infinity, optionally signed.
FLOAT_PATTERN = r"^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_int32_text(c) -> Column:
    """True when the text is an optional sign and digits within the 32-bit range; never NULL."""
    c = _col(c)
    return F.coalesce(c.rlike(INTEGER_PATTERN) & c.try_cast("int").isNotNull(), F.lit(False))


def is_float_text(c) -> Column:
    """True when the text is a decimal or exponent number, NaN or Infinity; never NULL."""
    return F.coalesce(_col(c).rlike(FLOAT_PATTERN), F.lit(False))


def checks_for(target: str):
    if target == "int":
        return is_int32_text
    if target == "float":
        return is_float_text
    raise ValueError(f"unknown cast target {target!r}")


def cast_failures(df, fields: dict[str, str], keep: list[str]):
    """One row per (row, field) whose text does not convert: the ``keep`` columns, field, value."""
    checks = F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(name).alias("value"), checks_for(t)(name).alias("ok"))
        for name, t in fields.items()
    ])
    return (
        df.select(*keep, F.inline(F.filter(checks, lambda x: ~x["ok"])))
        .drop("ok")
    )


def all_cast(df, fields: dict[str, str]) -> Column:
    """True when every listed field of the row converts."""
    cond = F.lit(True)
    for name, t in fields.items():
        cond = cond & checks_for(t)(name)
    return cond
