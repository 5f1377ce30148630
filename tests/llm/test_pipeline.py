"""Each stage of the pipeline, and all of them, on documents made up for these tests."""

import random

import pytest

import corpus_pipeline as pipeline
from starforge.llm import classifier, jobs
from starforge.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=120):
    draw = random.Random(seed)
    return ". ".join(" ".join(f"word{draw.randint(0, 4000)}" for _ in range(12)) for _ in range(words // 12)) + "."


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark):
    """Good prose and bad shouting, labelled, with a copy, a near copy and empty texts."""
    good, bad = [(i, prose(i)) for i in range(150)], [(i, "BUY!! NOW### " * 40) for i in range(200, 350)]
    near = prose(3).replace("word", "Word", 2) + " end"
    root = new_work_dir(spark, "pipeline-test")
    table(spark, [*good, *bad, (400, prose(1)), (401, near), (402, None), (403, "")]).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i, _ in good + bad], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def ids(docs):
    return sorted((r.doc_id for r in docs.collect()), key=str)


def test_rules_drop_documents_without_words(spark, folder):
    docs = table(spark, [(1, prose(1)), (2, None), (3, ""), (None, prose(2)), (1, prose(1))])
    kept = pipeline.apply_rules(spark, docs, folder)
    assert ids(kept) == [1, 1, None] and kept.columns == docs.columns


def test_classifier_drops_bad_documents(spark, folder):
    docs = table(spark, [(1, prose(900)), (2, "BUY!! NOW### " * 40), (None, prose(901))])
    assert ids(pipeline.classify(spark, docs, folder)) == [1, None]
    assert 0 < classifier.THRESHOLD < 1


def test_documents_that_lose_all_lines_go(spark, folder):
    line = "A line that both documents hold."
    docs = table(spark, [(1, line + "\nand its own end"), (2, line), (3, line + "\nshort"), (4, None), (None, line)])
    kept = pipeline.drop_repeated_lines(spark, docs, folder)
    assert {(r.doc_id, r.text, r.n_chars) for r in kept.collect()} == {
        (1, line + "\nand its own end", len(line) + 16), (3, "short", 5), (None, line, len(line))}
    assert kept.columns == docs.columns


def test_one_of_each_group_of_near_copies_stays(spark, folder):
    docs = table(spark, [(5, prose(1)), (6, prose(1) + " end"), (7, prose(2)), (None, prose(1)), (8, "")])
    assert ids(pipeline.drop_near_copies(spark, docs, folder)) == [5, 7, 8, None]


def test_all_rows_are_packed(spark, folder):
    docs = table(spark, [(1, prose(1)), (1, prose(1)), (None, "x"), (3, None)])
    packed = pipeline.pack(spark, docs, folder).collect()
    assert sum(r.used for r in packed) == 2 * len(prose(1)) + 1 + 4 and all(r.capacity in jobs.SEQUENCE_COSTS for r in packed)


def test_whole_pipeline(spark, folder):
    packed = pipeline.run(spark, folder).collect()
    # The copy, the near copy, the shouting and the empty texts are gone.
    assert sorted({i for r in packed for i in r.doc_ids}) == list(range(150))
