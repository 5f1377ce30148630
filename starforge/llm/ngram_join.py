"""Find groups of documents whose sets of word n-grams are nearly equal, exactly counted.

All n-grams have one global order, that of their hashes. Documents that may be alike are brought
together; there the order is cut into fragments, the overlap of each pair is counted in one
fragment after the other, and the sum decides. Which documents come together is told by bands of
minimal hashes: a pair at the threshold is overlooked with a chance below one in a million, and
pairs that merely share a passage seldom meet, however many documents hold it.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starforge.llm import text_bytes
from starforge.llm.graph import components
from starforge.llm.prefilter import likely_in
from starforge.session import new_work_dir

BAND_ROWS = 8
MISS_CHANCE = 1e-6
# Bounds of a block of documents that are compared with each other or with another block.
BLOCK_DOCS = 1000
BLOCK_GRAMS = 1_500_000
# Documents that every block of a cluster is compared with, so that groups reach across blocks.
COMMON_DOCS = 16
# Cells of the table of documents by n-grams that stands for one fragment of the order.
FRAGMENT_CELLS = 1 << 21


def _gram_sets(texts: pa.Array, n: int, hasher: text_bytes.SpanHasher) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text, in global order. Fewer than n words are one n-gram."""
    for first, end, data, offsets in text_bytes.groups(texts):
        starts, ends, bounds = text_bytes.word_bounds(data, offsets)
        words = hasher.spans(hasher.prefix(data), starts, ends)
        grams = np.zeros(max(len(words) - n + 1, 0), np.uint64)
        for k in range(n):
            grams = text_bytes.mix(grams * np.uint64(3) + words[k: k + len(grams)])
        for low, high in itertools.pairwise(bounds.tolist()):
            if high - low >= n:
                yield np.unique(grams[low: high - n + 1])
            elif high > low:
                short = np.array([high - low], np.uint64)
                for k in range(low, high):
                    short = text_bytes.mix(short * np.uint64(3) + words[k])
                yield short
            else:
                yield np.empty(0, np.uint64)


def _signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: ``n_grams``, two numbers that tell equal sets, and one key for each band."""
    bands = max(1, math.ceil(math.log(MISS_CHANCE) / math.log(1 - min(percent / 100, 0.999) ** BAND_ROWS)))
    random = np.random.RandomState(11)
    flips = random.randint(0, 2**32, bands * BAND_ROWS, np.uint64).astype(np.uint32)
    factors = random.randint(0, 2**32, bands * BAND_ROWS, np.uint64).astype(np.uint32) | np.uint32(1)

    def band_keys(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        top = (grams >> np.uint64(32)).astype(np.uint32)
        keys = np.empty((len(bounds), bands), np.uint64)
        for band in range(bands):
            key = np.full(len(bounds), band, np.uint64)
            for k in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
                key = text_bytes.mix(key * np.uint64(3) + np.minimum.reduceat((top ^ flips[k]) * factors[k], bounds))
            keys[:, band] = key
        return keys

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = text_bytes.SpanHasher(fold_case=True)
        for batch in batches:
            sets = iter(_gram_sets(batch.column(1), n, hasher))
            for at in range(0, batch.num_rows, 256):
                part = list(itertools.islice(sets, 256))
                sizes = np.array([len(s) for s in part])
                filled = np.flatnonzero(sizes)
                keys, sums = np.empty((0, bands), np.uint64), np.zeros((2, len(part)), np.uint64)
                if len(filled):
                    grams, bounds = np.concatenate(part), (np.cumsum(sizes) - sizes)[filled]
                    keys = band_keys(grams, bounds)
                    sums[0, filled], sums[1, filled] = np.add.reduceat(grams, bounds), np.add.reduceat(text_bytes.mix(grams), bounds)
                ends = np.cumsum(np.where(sizes > 0, bands, 0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), pa.array(sizes, pa.int64()), *(pa.array(s.view(np.int64)) for s in sums),
                     pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(keys.ravel().view(np.int64)))],
                    ["doc_id", "n_grams", "sum_a", "sum_b", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_grams long, sum_a long, sum_b long, bands array<long>")


def _candidates(sets: DataFrame) -> DataFrame:
    """Clusters of documents linked by common band keys: ``doc_id``, ``cluster``."""
    keyed = sets.select("doc_id", F.explode("bands").alias("band"))
    shared = (keyed.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n"))
              .where("n > 1"))
    more = keyed.join(shared.where("n > 2").select("band", "a"), "band").select("a", F.col("doc_id").alias("b"))
    edges = shared.select("a", "b").union(more).where("a < b")
    return components(edges).select(F.col("vertex").alias("doc_id"), F.col("component").alias("cluster"))


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest index of those it is linked to, directly or through others."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    grams, owners = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(grams, kind="stable")
    grams, owners = grams[order], owners[order]
    new = np.ones(len(grams), bool)
    new[1:] = grams[1:] != grams[:-1]
    number = np.cumsum(new) - 1
    shared = np.bincount(number)[number] > 1
    owners, number = owners[shared], np.unique(number[shared], return_inverse=True)[1]

    overlap, width = np.zeros((n, n), np.float32), max(FRAGMENT_CELLS // n, 1)
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        part = slice(*np.searchsorted(number, [low, low + width]))
        fragment = np.zeros((n, min(width, int(number[-1]) + 1 - low)), np.float32)
        fragment[owners[part], number[part] - low] = 1
        overlap += fragment @ fragment.T
    overlap = overlap.astype(np.int64)
    link = 100 * overlap >= percent * (sizes[:, None] + sizes - overlap)
    np.fill_diagonal(link, True)
    label = np.arange(n)
    while True:
        least = np.where(link, label, n).min(axis=1)
        least = np.minimum(least, least[least])
        if (least == label).all():
            return label
        label = least


def _blocks(docs: DataFrame, *keys: str) -> DataFrame:
    """How many blocks the documents of a group are cut into."""
    return docs.groupBy(*keys).agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_grams") / BLOCK_GRAMS)).cast("int").alias("blocks"))


def _tile(i: Column, j: Column) -> Column:
    return F.struct(F.least(i, j).alias("i"), F.greatest(i, j).alias("j"))


def _blocks_with_common(clusters: DataFrame) -> DataFrame:
    """Tiles in which each block is compared within itself, and with a few documents common to all
    blocks of its cluster."""
    common = (clusters.groupBy("cluster", F.pmod(F.xxhash64("doc_id"), F.lit(COMMON_DOCS)).alias("k")).agg(F.min("doc_id").alias("doc_id"))
              .select("doc_id", F.lit(True).alias("common")))
    placed = clusters.join(_blocks(clusters, "cluster"), "cluster").join(common, "doc_id", "left")
    block = F.pmod(F.hash("doc_id"), "blocks")
    return placed.select("doc_id", "cluster", F.when(
        F.col("common"), F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: _tile(k, k)))
        .otherwise(F.array(_tile(block, block))).alias("tiles"))


def _strays_with_all(clusters: DataFrame, links: DataFrame) -> DataFrame:
    """Tiles that compare all documents of a cluster which ``links`` leave in different groups.

    In each cluster of several blocks the largest group needs no comparison within itself: only
    the others, the strays, meet all documents. Blocks of strays have numbers below zero.
    """
    large = clusters.join(_blocks(clusters, "cluster").where("blocks > 1").select("cluster"), "cluster")
    within = components(links.join(large.select(F.col("doc_id").alias("a")), "a", "left_semi"))
    grouped = large.join(within.withColumnRenamed("vertex", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    largest = (grouped.groupBy("cluster", "component").agg(F.count("*").alias("n"))
               .groupBy("cluster").agg(F.max_by("component", F.struct("n", "component")).alias("largest")))
    sided = grouped.join(largest, "cluster").withColumn("stray", F.col("component") != F.col("largest"))
    cut = _blocks(sided, "cluster", "stray")
    strays, others = (cut.where(F.col("stray") == side).select("cluster", F.col("blocks").alias(name))
                      for side, name in ((True, "stray_blocks"), (False, "other_blocks")))
    placed = sided.join(strays, "cluster").join(others, "cluster").withColumn("block", F.when(
        F.col("stray"), -1 - F.pmod(F.hash("doc_id"), "stray_blocks")).otherwise(F.pmod(F.hash("doc_id"), "other_blocks")))
    met = F.sequence(-F.col("stray_blocks"), F.when(F.col("stray"), F.col("other_blocks") - 1).otherwise(F.lit(-1)))
    return placed.select("doc_id", "cluster", F.transform(
        F.filter(met, lambda k: k != F.col("block")), lambda k: _tile(k, F.col("block"))).alias("tiles"))


def _links(docs: DataFrame, placed: DataFrame, n: int, percent: int) -> DataFrame:
    """Links that connect all documents of a tile that belong together: ``a``, ``b``.

    ``placed`` has for each document its ``cluster`` and its ``tiles`` there; a task compares one tile.
    """
    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = text_bytes.SpanHasher(fold_case=True)
        for batch in batches:
            sets = iter(_gram_sets(batch.column("text"), n, hasher))
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("cluster"), part.column("tiles"),
                     pa.array([s.tobytes() for s in itertools.islice(sets, part.num_rows)], pa.binary())],
                    ["doc_id", "cluster", "tiles", "grams"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, tile in itertools.groupby(rows, key=lambda row: row[:3]):
            ids, sets = zip(*((row[3], np.frombuffer(row[4], np.uint64)) for row in tile), strict=True)
            ids = np.array(ids)
            root = ids[_linked(list(sets), percent)]
            own = root != ids
            if own.any():
                yield pa.RecordBatch.from_arrays([pa.array(root[own]), pa.array(ids[own])], ["a", "b"])

    return (likely_in(docs.select(F.col("doc_id").cast("long"), "text"), placed).join(placed, "doc_id")
            .mapInArrow(with_sets, "doc_id long, cluster long, tiles array<struct<i:int,j:int>>, grams binary")
            .select("cluster", F.explode("tiles").alias("tile"), "doc_id", "grams")
            .select("cluster", "tile.i", "tile.j", "doc_id", "grams")
            .repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j", "doc_id")
            .mapInArrow(compare, "a long, b long"))


def near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    Words are what stands between white space, with A-Z in lower case. Returns for each document
    ``doc_id``, ``n_grams`` (size of its set) and ``component_id``, the smallest ``doc_id`` that it
    reaches through links, itself included. Null texts and texts without words link to nothing.
    ``doc_id`` is a unique integer; rows that repeat one with the same text give equal rows.
    """
    spark = docs.sparkSession
    root = new_work_dir(spark, "ngram-join")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    sets = stored(_signatures(docs, n, percent), "sets")
    # Stored, so that the join below has a shuffle of its own, in which Spark splits hot groups.
    equal = stored(sets.where("n_grams > 0").groupBy("n_grams", "sum_a", "sum_b").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "equal")
    copies = stored(sets.select("doc_id", "n_grams", "sum_a", "sum_b").join(equal, ["n_grams", "sum_a", "sum_b"])
                    .where("doc_id > first").select("doc_id", "first"), "copies")

    clusters = _candidates(sets.join(copies, "doc_id", "left_anti")).join(sets.select("doc_id", "n_grams"), "doc_id")
    clusters = stored(clusters.distinct(), "clusters")
    links = stored(_links(docs, stored(_blocks_with_common(clusters), "blocks"), n, percent), "links")
    strays = stored(_strays_with_all(clusters, links), "strays")
    if not strays.isEmpty():
        links = links.union(_links(docs, strays, n, percent))
    groups = components(links.union(copies.select("first", "doc_id")))
    return (sets.select("doc_id", "n_grams").join(groups.withColumnRenamed("vertex", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_grams", F.coalesce("component", "doc_id").alias("component_id")))


def drop_near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Keep of each group of near copies the document with the smallest ``doc_id``."""
    gone = near_copies(docs, n, percent).where("component_id < doc_id").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
