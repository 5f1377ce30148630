"""Short fingerprints of texts that stay similar when a text is edited.

Every three neighbouring bytes, and the same with one byte left out, are hashed into buckets. The
fingerprint states for each bucket in which quartile of the counts it lies (two bits), after one
byte for the logarithm of the length. Two fingerprints are compared by the distance between their
quartiles and lengths, as a likeness from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType

from starforge.llm import text_bytes

BUCKETS = 256
GROUP_BYTES = 1 << 18
# Length steps per doubling of the text, and the steps at which lengths count as unlike.
STEPS_PER_DOUBLING = 8
LENGTH_STEPS = 32
# A random pair of texts of one language still agrees in part; this distance counts as likeness 0.
MAX_MEAN_DISTANCE = 1.25


def _digests(column: pa.Array) -> Iterator[np.ndarray]:
    """One row of bytes for each text: the length step, then four buckets to a byte."""
    for first, end, data, offsets in text_bytes.groups(column, GROUP_BYTES):
        rows = end - first
        counts = np.zeros(rows * BUCKETS, np.int64)
        sizes = np.diff(offsets)
        wide = data.astype(np.uint32)
        row = np.repeat(np.arange(rows, dtype=np.int64) * BUCKETS, sizes)
        left = np.repeat(offsets[1:], sizes) - np.arange(len(data))  # bytes to the end of the text
        for b, c in ((1, 2), (1, 3), (2, 3)):
            n = max(len(data) - c, 0)
            triplets = (wide[:n] | wide[b: b + n] << 8 | wide[c: c + n] << 16) * np.uint32(2654435761) + np.uint32(c * 77 + b)
            cells = row[:n] + ((triplets ^ triplets >> 15) * np.uint32(2246822519) >> 24)
            counts += np.bincount(cells[left[:n] > c], minlength=len(counts))
        counts = counts.reshape(rows, BUCKETS)
        ordered = np.sort(counts, axis=1)
        quartiles = sum((counts > ordered[:, [BUCKETS * k // 4 - 1]]).astype(np.uint8) for k in (1, 2, 3))
        packed = quartiles[:, 0::4] | quartiles[:, 1::4] << 2 | quartiles[:, 2::4] << 4 | quartiles[:, 3::4] << 6
        steps = np.minimum(np.round(np.log2(sizes + 1) * STEPS_PER_DOUBLING), 255).astype(np.uint8)
        yield np.hstack([steps[:, None], packed])


def fingerprint_texts(texts: pa.Array) -> pa.Array:
    """The fingerprints of texts that are already in a task, for use in its own functions."""
    return pa.array([row.tobytes().hex() for digests in _digests(texts) for row in digests], pa.string())


@F.arrow_udf(StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return fingerprint_texts(texts)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text as hexadecimal text; null counts as empty.

    Equal texts have equal fingerprints, and so have all texts under three bytes of one length.
    """
    return _fingerprint(text)


def _parts(fingerprints: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(fingerprints)), np.uint8).reshape(-1, 1 + BUCKETS // 4)
    return raw[:, 0].astype(np.int16), np.stack([raw[:, 1:] >> s & 3 for s in (0, 2, 4, 6)], axis=2).astype(np.int8)


@F.pandas_udf(DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    both = (a.notna() & b.notna()).to_numpy()
    result = np.full(len(a), np.nan)
    if both.any():
        (len_a, a_codes), (len_b, b_codes) = _parts(a[both]), _parts(b[both])
        distance = np.abs(a_codes - b_codes).mean(axis=(1, 2)) / MAX_MEAN_DISTANCE
        lengths = np.maximum(np.abs(len_a - len_b) - 1, 0) / LENGTH_STEPS
        result[both] = np.clip(1 - distance - lengths, 0, 1)
    return pd.Series(result).astype(object).where(both, None)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1 (equal ones: 1); null if either is null."""
    return _likeness(a, b)


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint`` of the whole ``text`` to every document; one of that name is replaced."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))
