"""Read stored tables: the raw inputs kept as Parquet, and tables written by earlier loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("activity_log", "event_csv", "song_records", "user_dim", "song_dim", "loaded_files", "file_landings")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def activity_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "activity_log")


def event_csv(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_csv")


def song_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "song_records")


def user_dim(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_dim")


def song_dim(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "song_dim")


def loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loaded_files")


def file_landings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "file_landings")


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int = 0, upper: int = 0,
              num_partitions: int = 1) -> DataFrame:
    """Read a whole relational table; give a numeric partition column to read it in parallel."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=num_partitions,
                               properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})
