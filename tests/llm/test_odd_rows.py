"""Every text operator on rows without ids or texts, repeated rows, clashing names and an empty table.

All rows are made up for these tests.
"""

import pytest
from pyspark.sql import functions as F

from starforge.llm import (classifier, fingerprints, licences, line_dedup, ngram_join, packing, quality_rules,
                           sentencepiece_nbest, sharding, warc)
from starforge.session import new_work_dir

LONG = " ".join(f"w{i} yes" for i in range(60))
IDS = [1, 2, 2, None, None, 5, 6, 9]
TEXTS = [LONG, LONG, LONG, LONG, None, None, "", LONG + " w"]
# Names that the operators use, or could use, for columns of their own.
NAMES = ("_repeated", "repeated", "rest", "row", "doc", "digest", "_digest", "block", "_block", "start", "at", "band", "bands",
         "cluster", "component", "first", "_first", "_gone", "label", "group", "key", "odd name")


@pytest.fixture(scope="module")
def docs(spark):
    schema = "doc_id long, text string, " + ", ".join(f"`{n}` int" for n in NAMES)
    return spark.createDataFrame([(i, t, *range(len(NAMES))) for i, t in zip(IDS, TEXTS, strict=True)], schema)


def scored(docs):
    labels = docs.sparkSession.createDataFrame([(1, 1), (2, 0), (None, 1), (5, None), (77, 1)], "doc_id long, label int")
    return docs.withColumn("score", classifier.score(F.col("text"), classifier.train(docs, labels)))


def sharded(docs):
    return sharding.number_in_shards(docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), {0: 1.0, 1: 1.0})))


@pytest.mark.parametrize("operator", [
    quality_rules.judge, scored, sharded, fingerprints.with_fingerprint,
    lambda docs: line_dedup.dedup_lines(docs, 1), lambda docs: line_dedup.dedup_lines(docs, 3),
    lambda docs: licences.find_licences(docs, licences.known_licences(docs.sparkSession)),
], ids=["rules", "classifier", "shards", "fingerprints", "lines", "lines in batches", "licences"])
def test_all_rows_and_columns_stay(docs, operator):
    found = operator(docs)
    assert sorted(map(str, (r.doc_id for r in found.collect()))) == sorted(map(str, IDS))
    assert {tuple(r) for r in found.select(*(f"`{n}`" for n in NAMES)).collect()} == {tuple(range(len(NAMES)))}
    assert operator(docs.limit(0)).count() == 0


def test_pieces(docs, vocabulary):
    coded = sentencepiece_nbest.encode_documents(docs, vocabulary, 2)
    assert coded.count() == len(IDS) and set(NAMES) < set(coded.columns)
    assert sentencepiece_nbest.encode_documents(docs.limit(0), vocabulary, 2).count() == 0


def test_near_copies_leave_rows_without_ids(docs):
    left = ngram_join.drop_near_copies(docs)
    assert sorted(map(str, (r.doc_id for r in left.collect()))) == ["1", "5", "6", "None", "None"] and left.columns == docs.columns
    assert ngram_join.drop_near_copies(docs.limit(0)).count() == 0


def test_packing_keeps_large_ids_beside_nulls(docs):
    large = docs.withColumn("doc_id", F.col("doc_id") + F.lit((1 << 60) + 1))
    packed = packing.pack(large, F.length("text"), {100: 1.0, 200: 1.9}).collect()
    assert {i for r in packed for i in r.doc_ids} == {None if i is None else i + (1 << 60) + 1 for i in IDS}
    assert sum(r.used for r in packed) == sum(len(t or "") for t in TEXTS)
    assert packing.pack(docs.limit(0), F.length("text"), {100: 1.0}).count() == 0


def test_archives(docs):
    pages = docs.where("doc_id IS NOT NULL").withColumnsRenamed({"doc_id": "page_id", "text": "html"}).withColumn("url", F.lit("u"))
    found = warc.archive_pages(pages, new_work_dir(docs.sparkSession, "odd-pages")).collect()
    assert sorted((r.page_id, r.refers_to) for r in found if r.refers_to) == [(2, 1), (2, 1)] and len(found) == 6
    assert warc.archive_pages(pages.limit(0), new_work_dir(docs.sparkSession, "no-pages")).count() == 0
