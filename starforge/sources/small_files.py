"""Read very many small files.

Spark's own file scans list all files on the driver, keep them there, and take some milliseconds
for each when it is read. Here tasks do both, and the driver sees no file at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

# Rows of several files are handed on together.
ROWS_AT_ONCE = 5000


def read_small_files(spark: SparkSession, root: str, ending: str, read: Callable[[pafs.FileSystem, str], pa.Table],
                     schema) -> DataFrame:
    """All rows that ``read`` finds in the files below ``root``, at any depth, whose names have this ``ending``.

    As in Spark's scans, names starting with ``.`` or ``_`` are hidden, but for folders named ``_column=value``.
    The two upper levels of folders are listed one after the other, each spread over all tasks; what lies
    deeper is listed where it is read.
    """
    def entries(fs: pafs.FileSystem, folder: str) -> Iterator[tuple[str, bool]]:
        for info in fs.get_file_info(pafs.FileSelector(folder)):
            name, is_folder = info.base_name, info.type == pafs.FileType.Directory
            hidden = name.startswith(".") or (name.startswith("_") and "=" not in name)
            if not hidden and (is_folder or name.endswith(ending)):
                yield info.path, is_folder

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pafs.FileSystem.from_uri(root)
        for batch in batches:
            for path, is_folder in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found = list(entries(fs, path or base)) if is_folder else [(path, False)]
                for k in range(0, len(found), ROWS_AT_ONCE):
                    paths, folders = zip(*found[k:k + ROWS_AT_ONCE], strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(folders, pa.bool_())], ["path", "is_folder"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = pafs.FileSystem.from_uri(root)
        tables, size = [], 0
        for batch in batches:
            left = list(zip(*(column.to_pylist() for column in batch.columns), strict=True))
            while left:
                path, is_folder = left.pop()
                if is_folder:
                    left.extend(entries(fs, path))
                    continue
                table = read(fs, path)
                if table.num_rows:
                    tables.append(table)
                    size += table.num_rows
                if size >= ROWS_AT_ONCE:
                    yield from pa.concat_tables(tables).combine_chunks().to_batches()
                    tables, size = [], 0
        if tables:
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = spark.createDataFrame([("", True)], "path string, is_folder boolean").coalesce(1)
    for _ in range(2):
        found = found.mapInArrow(listed, "path string, is_folder boolean").repartition(tasks)
    return found.mapInArrow(rows, schema)
