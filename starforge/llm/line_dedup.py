"""Remove lines that an earlier document already holds, batch by batch.

The hashes of all lines seen so far lie in sorted runs: tables bucketed and sorted by hash. A new
batch is anti-joined with the runs, which need no shuffle for it, and adds a run of its own new
hashes. Two runs of one level are merged into one of the next level before the next batch, so that
the number of runs grows with the logarithm of the batches and each hash is rewritten as often.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from starforge.llm.text_bytes import SPACES
from starforge.session import new_work_dir

MIN_LINE_CHARS = 10
SORTED_SCANS = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


@dataclass(frozen=True)
class Run:
    """One sorted table of line hashes."""

    level: int
    table: str
    buckets: int


def _line_keys(text: str | None) -> list[bytes | None]:
    """A 128-bit hash for each line of a text; None for lines too short to count as repeated."""
    keys: list[bytes | None] = []
    for line in (text or "").encode().lower().split(b"\n"):
        line = line.strip(SPACES)
        long = len(line) >= MIN_LINE_CHARS and (len(line) >= 4 * MIN_LINE_CHARS or len(line.decode()) >= MIN_LINE_CHARS)
        keys.append(hashlib.blake2b(line, digest_size=16).digest() if long else None)
    return keys


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, hashes = [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            own = set(_line_keys(text.as_py())) - {None}
            ids += [doc_id] * len(own)
            hashes += own
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes, pa.binary())], ["doc_id", "line"])


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns in: the rest of a row, text, repeated hashes. Columns out: the rest, what is left, counts."""
    for batch in batches:
        rows = []
        for text, repeated in zip(batch.column("text"), batch.column("repeated"), strict=True):
            text = text.as_py()
            gone = set(repeated.as_py() or ())
            lines = (text or "").split("\n")
            left = [x for x, key in zip(lines, _line_keys(text), strict=True) if key not in gone] if gone else lines
            rows.append(("\n".join(left) if gone else text, len(lines), len(lines) - len(left)))
        kept, n, dropped = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("rest"), pa.array(kept, pa.string()), pa.array(n, pa.int64()), pa.array(dropped, pa.int64())],
            ["rest", "text", "n_lines", "n_dropped"])


@contextmanager
def _sorted_scans(spark: SparkSession):
    """Let scans of a run say that it is sorted, so that joins merge it as it is.

    Spark believes this of tables with one file to a bucket, as runs have.
    """
    saved = {name: spark.conf.get(name) for name in SORTED_SCANS}
    for name, value in SORTED_SCANS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in saved.items():
            spark.conf.set(name, value)


def _save_run(hashes: DataFrame, level: int, buckets: int) -> Run:
    """Write hashes, one partition to a bucket, as a sorted run in a fresh folder of the shared root."""
    run = Run(level, f"line_run_{uuid.uuid4().hex[:12]}", buckets)
    (hashes.write.bucketBy(buckets, "line").sortBy("line")
     .option("path", new_work_dir(hashes.sparkSession, run.table)).saveAsTable(run.table))
    return run


def _new_run(hashes: DataFrame) -> Run:
    """Write new hashes as a run of the lowest level.

    It has as many buckets as Spark's shuffles have partitions, so they grow with the cluster's
    setting and a join with a run shuffles only the batch.
    """
    buckets = int(hashes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _save_run(hashes.repartition(buckets, "line"), 0, buckets)


def _compact(spark: SparkSession, runs: list[Run]) -> list[Run]:
    """Merge two runs of one level into one of the next level, until all are of different levels."""
    while pair := next(([a, b] for a, b in combinations(runs, 2) if a.level == b.level), None):
        with _sorted_scans(spark):
            merged = _save_run(_merged(spark, *pair), pair[0].level + 1, pair[0].buckets)
        runs = [r for r in runs if r not in pair] + [merged]
        for run in pair:
            spark.sql(f"DROP TABLE {run.table}")  # the files of an external table stay
    return runs


def _merged(spark: SparkSession, a: Run, b: Run) -> DataFrame:
    """The hashes of two runs, which share none, merged bucket by bucket without a shuffle or a sort."""
    merged = spark.table(a.table).join(spark.table(b.table), "line", "full_outer")
    return merged if a.buckets == b.buckets else merged.repartition(a.buckets, "line")


def _with_seen(keys: DataFrame, runs: list[Run]) -> DataFrame:
    """Add ``seen``: whether any run holds the line. The lines are sorted once and merged with each run in turn."""
    keys = keys.withColumn("seen", F.lit(False))
    for run in runs:
        held = keys.sparkSession.table(run.table).select("line", F.lit(True).alias("held"))
        keys = keys.join(held, "line", "left").select("line", "first", "last", (F.col("seen") | F.col("held").isNotNull()).alias("seen"))
    return keys


def dedup_batch(docs: DataFrame, runs: list[Run], path: str) -> tuple[DataFrame, list[Run]]:
    """Drop repeated lines from one batch of documents and add its lines to the runs.

    A line counts as seen if an earlier batch, or a document of this batch with a smaller
    ``doc_id``, holds it; letter case (A-Z) and white space around it do not matter. Lines under
    ten characters always stay, and so do repeats within the document that holds a line first.

    Writes the batch to ``path`` and returns it with ``n_lines`` and ``n_dropped``, and the new
    runs. A null text counts as one empty line and stays null. ``doc_id`` is an integer key; rows
    that repeat one are cleaned alike, and a row without one keeps all its lines.
    """
    spark = docs.sparkSession
    runs = _compact(spark, runs)
    lines = (docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
             .mapInArrow(_hash_lines, "doc_id long, line binary"))
    lines_path = new_work_dir(spark, "line-hashes")
    lines.write.parquet(lines_path)
    lines = spark.read.parquet(lines_path)

    keys_path = new_work_dir(spark, "line-keys")
    with _sorted_scans(spark):
        _with_seen(lines.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), runs).write.parquet(keys_path)
    keys = spark.read.parquet(keys_path)
    repeated = (lines.join(keys.where("seen OR first < last"), "line").where("seen OR doc_id > first")
                .groupBy("doc_id").agg(F.collect_list("line").alias("repeated")))

    columns = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    # The other columns travel as one, so that their names can't clash with those used here.
    rows = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in columns)).alias("rest"))
    schema = StructType([rows.schema["rest"], *StructType.fromDDL("text string, n_lines long, n_dropped long").fields])
    (rows.join(repeated, "doc_id", "left").select("rest", "text", "repeated").mapInArrow(_drop_lines, schema)
     .select("rest.*", "text", "n_lines", "n_dropped").write.parquet(path))
    return spark.read.parquet(path), [*runs, _new_run(keys.where("NOT seen").select("line"))]


def dedup_lines(docs: DataFrame, batches: int) -> DataFrame:
    """Run ``dedup_batch`` over all documents, in batches of neighbouring ``doc_id`` (null: the first)."""
    spark = docs.sparkSession
    cuts = docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    cuts = sorted({int(c) for c in cuts})
    root, runs, key = new_work_dir(spark, "line-dedup"), [], F.col("doc_id")
    parts = []
    for i, (low, high) in enumerate(zip([None, *cuts], [*cuts, None], strict=True)):
        above, below = F.lit(True) if low is None else key > low, F.lit(True) if high is None else key <= high
        batch = docs.where(above & below | key.isNull() if low is None else above & below)
        part, runs = dedup_batch(batch, runs, f"{root}/batch={i}")
        parts.append(part)
    for run in runs:
        spark.sql(f"DROP TABLE {run.table}")
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result
