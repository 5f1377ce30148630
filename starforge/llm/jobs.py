"""Apply the text operators to a folder of tables: (spark, folder) to DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.llm import (classifier, filter_audit, hard_negatives, line_dedup, ngram_join, packing, quality_rules,
                           sentencepiece_nbest, sharding, token_counts, warc)
from starforge.session import new_work_dir
from starforge.sinks import read_parquet
from starforge.sources.tables import read_table

SHARDS = 16
LINE_BATCHES = 4
SEGMENTATIONS = 3
VOCABULARY_FILE = "piece_bpe_32k.model"
# What a sequence of so many bytes costs to train on, against one of 2048: longer ones save steps
# until attention outweighs that.
SEQUENCE_COSTS = {2048: 1.0, 4096: 1.9, 8192: 3.7, 16384: 7.7}

# Tokens that a model reads at once, and the steps into which one unit of a vector is cut for whole scores.
CONTEXT_TOKENS = 4096
VECTOR_STEPS = 256.0
LABELS = 10


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by id: their labels are for measuring only."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> classifier.Trees:
    """A quality classifier fitted to the labels that are not held out."""
    return classifier.train(docs, labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being good, and the decision at the library's threshold."""
    docs = read_table(spark, folder, "documents")
    score = classifier.score(F.col("text"), quality_model(docs, read_table(spark, folder, "labels")))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= classifier.THRESHOLD).cast("int"))


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return ngram_join.near_copies(read_table(spark, folder, "documents"), n=3, percent=90).withColumnRenamed("n_grams", "n_shingles")


def segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, its next best segmentations, and whether decoding restores the text."""
    vocabulary = sentencepiece_nbest.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    docs = sentencepiece_nbest.encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary, SEGMENTATIONS)
    restored = sentencepiece_nbest.decode(F.col("pieces"), vocabulary) == F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.size("pieces").alias("n_pieces"), "score", "pieces", "others", restored.alias("restored"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of bytes, each with an end mark."""
    return packing.pack(read_table(spark, folder, "documents"), byte_length(F.col("text")), SEQUENCE_COSTS)


def byte_length(text: Column) -> Column:
    """Length of a text for a byte-level model: its UTF-8 bytes and an end mark."""
    return F.coalesce(F.octet_length(text), F.lit(0)) + 1


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into web archives, and list the records as read back from them."""
    return warc.archive_pages(read_table(spark, folder, "pages"), new_work_dir(spark, "warc")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents into their shards, and list them as read back from there: each one's place, and its shard if there were one more."""
    docs = read_table(spark, folder, "documents")
    key, weights = F.col("doc_id"), dict.fromkeys(range(SHARDS), 1.0)
    placed, path = docs.withColumn("shard", sharding.shard_of(key, weights)), new_work_dir(spark, "shards")
    sharding.write_shards(placed, path)
    rows = read_parquet(spark, path, placed.schema).select(
        "doc_id", byte_length(F.col("text")).cast("long").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", sharding.shard_of(key, weights | {SHARDS: 1.0}).alias("grown_shard"))
    return sharding.number_in_shards(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one holds: counts, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs, LINE_BATCHES).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the verdict of the quality rules for every document."""
    judged = quality_rules.judge(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *(f"quality_rules.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it is longer than a model reads at once."""
    counter = token_counts.load_counter(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    text = F.col("text")
    counted = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), token_counts.n_tokens(text, counter).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def training_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector and its five nearest ones of the same label.

    A seventh of the labels is moved on by one, as noise that the mining has to live with. Vectors
    with a component that is null or not finite take no part.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % LABELS).otherwise(F.col("label"))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = read_table(spark, folder, "embeddings").where(usable).select(
        F.col("vec_id").alias("id"), label.alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * VECTOR_STEPS)).alias("vector"))
    return hard_negatives.mine(rows, F.col("id") % 100 == 0)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, in every order.

    A: few words. B: few different words. C: many capitals. D: a symbol. E: text of an earlier document.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(text, 256).alias("text_key"), filter_audit.text_counts(F.col("text")).alias("c"))
    marks = read_table(spark, folder, "labels").where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("is_good"), F.max(F.col("toxic") == 1).alias("is_toxic"))
    conditions = [F.expr(c) for c in (
        "c.n_words < 50", "100 * c.n_distinct_words < 65 * c.n_words", "100 * c.n_capitals > 5 * c.n_chars", "c.n_symbols > 0")]
    failed = filter_audit.failure_counts(docs.join(marks, "doc_id", "left"), conditions, {"good": F.col("is_good"), "toxic": F.col("is_toxic")})
    return filter_audit.order_effects(failed, "ABCDE")
