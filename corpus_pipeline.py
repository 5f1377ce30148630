"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is stored before the next
stage reads it: a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.llm import classifier, jobs, line_dedup, ngram_join, packing, quality_rules
from starforge.session import new_work_dir
from starforge.sources.tables import read_table


def apply_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove junk lines, and documents that break the quality rules.

    Null and empty texts have too few words and go. Repeated rows are judged alike, and rows
    without an id like any other.
    """
    return quality_rules.keep_good(docs)


def classify(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that the classifier, fitted to the raw labelled documents, holds for bad.

    Null and empty texts get a score like any other, and equal texts the same one. A score at the
    threshold passes.
    """
    trees = jobs.quality_model(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return docs.where(classifier.score(F.col("text"), trees) >= classifier.THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that an earlier document holds, and documents without a word left.

    Rows that repeat an id are cleaned alike; rows without one keep all their lines. Null and empty
    texts have no word and go.
    """
    kept = line_dedup.dedup_lines(docs, jobs.LINE_BATCHES).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id.

    Rows without an id or without words are no copies of anything and stay. Rows that repeat an id
    stay or go together.
    """
    return ngram_join.drop_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences.

    Each row is packed, also one that repeats an id or has none; null and empty texts take up their
    end mark. Texts of equal length are packed by ascending id.
    """
    return packing.pack(docs, jobs.byte_length(F.col("text")), jobs.SEQUENCE_COSTS)


STAGES = [
    ("quality rules", apply_rules),
    ("quality classifier", classify),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder, each to what the one before has kept."""
    root, docs = new_work_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
