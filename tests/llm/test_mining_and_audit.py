"""Token counts, hard negatives and the filter audit against plain Python versions, on rows made up for these tests."""

import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starforge.llm import filter_audit, hard_negatives, jobs, text_bytes, token_counts
from starforge.session import new_work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def odd_texts(n):
    draw = random.Random(3)
    bits = ["a", "the", " ", "  ", "\n", "▁", "é", "字", " x", "\r", "\t", "\x00", "  \n ", "ing", "A", "#", "<s>", "word "]
    return [None, "", " ", "\n", "x" * 500, *("".join(draw.choices(bits, k=draw.randint(1, 80))) for _ in range(n))]


@pytest.fixture(scope="module")
def counter():
    return token_counts.load_counter(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_counts_of_cut_texts_add_up(counter, monkeypatch):
    monkeypatch.setattr(token_counts, "PART_CHARS", 7)
    monkeypatch.setattr(token_counts, "BATCH_CHARS", 50)
    texts = odd_texts(3000)
    assert counter.count(pa.array(texts)).tolist() == [len(counter.encoder.encode(t or "")) for t in texts]
    assert max(len(list(counter.parts(t or ""))) for t in texts) > 5


def test_token_counts_of_a_long_text(spark, counter):
    long = "Some words, and\nmore of them. " * 60_000
    rows = spark.createDataFrame([(1, long), (2, None), (3, long[:40])], "doc_id long, text string")
    found = {r.doc_id: r.n for r in rows.select("doc_id", token_counts.n_tokens(F.col("text"), counter).alias("n")).collect()}
    assert found == {1: len(counter.encoder.encode(long)), 2: 0, 3: len(counter.encoder.encode(long[:40]))}


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    return [len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall("[#$%&*|]", text))]


def test_text_counts(monkeypatch):
    texts = [*odd_texts(2000), "b" * 300 + " " + "b" * 300 + "c A", "one two " * 90 + "é #"]
    want = [plain_counts(t) for t in texts]
    assert filter_audit.count_texts(pa.array(texts)).tolist() == want
    assert len(filter_audit.count_texts(pa.array([], pa.string()))) == 0
    monkeypatch.setattr(text_bytes, "GROUP_BYTES", 64)
    assert [filter_audit._long_text(*parts_of(t)).tolist() for t in texts[5:]] == want[5:]


def parts_of(text):
    return np.frombuffer(text.encode(), np.uint8), text_bytes.SpanHasher(fold_case=False)


def test_words_with_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr(text_bytes.SpanHasher, "spans", lambda self, prefix, starts, ends: np.zeros(len(starts), np.uint64))
    assert filter_audit.count_texts(pa.array(["aa bb aa cc bb aa", "cc aa"]))[:, 1].tolist() == [3, 2]


def plain_audit(docs, labels):
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    rows = Counter()
    for doc_id, text, source in docs:
        words, distinct, capitals, chars, symbols = plain_counts(text)
        failed = {f for f, fails in zip("ABCDE", (words < 50, 100 * distinct < 65 * words, 100 * capitals > 5 * chars, symbols > 0,
                                                  doc_id is not None and first[text or ""] < doc_id), strict=True) if fails}
        good, toxic = labels.get(doc_id, (0, 0))
        for order in map("".join, permutations("ABCDE")):
            for step, f in enumerate(order, 1):
                earlier, key = failed & set(order[:step - 1]), (source or "", order, step)
                removed = f in failed and not earlier
                for name, n in {"kept": not failed & set(order[:step]), "removed": removed, "redundant": f in failed and bool(earlier),
                                "unique_fails": failed == {f}, "good_lost": removed and good == 1, "toxic_lost": removed and toxic == 1}.items():
                    rows[*key, name] += n
                rows[source or "", f] += removed
    return rows


def test_filter_audit(spark):
    draw = random.Random(8)
    texts = [None, "", "SHOUT " * 60, "same words again " * 30, *(" ".join(f"w{draw.randint(0, 999)}" for _ in range(70)) + end for end in ("", " #", " BIG" * 9))]
    docs = [(i, draw.choice(texts), draw.choice(["a", "b", None])) for i in range(120)]
    docs += [(None, texts[4], "a"), (None, None, "b"), (0, docs[0][1], docs[0][2]), (7, docs[7][1], "b")]
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 130, 2)}
    folder = new_work_dir(spark, "audit")
    spark.createDataFrame(docs, "doc_id long, text string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    found, want = jobs.filter_interactions(spark, folder).collect(), plain_audit(docs, labels)
    assert len(found) == 3 * 600
    for r in found:
        key = (r.part, r.filter_order, r.step)
        assert {n: r[n] for n in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")} == {
            n: want[*key, n] for n in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")}
        assert r.shapley == want[r.part, r.filter_order[r.step - 1]]
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{folder}/none/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/none/labels.parquet")
    assert jobs.filter_interactions(spark, f"{folder}/none").count() == 0


def plain_triplets(rows, anchors, k=5):
    rows = {i: (label, v) for i, label, v in rows}
    found = set()
    for a in anchors & rows.keys():
        label, v = rows[a]
        ranked = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), i, other) for i, (other, w) in rows.items() if i != a)
        for p, positive, _ in [r for r in ranked if r[2] == label][:k]:
            fit = [(s, i) for s, i, other in ranked if other != label and 80 * -p <= 100 * -s <= 100 * -p][:k]
            found |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fit, 1)}
    return found


def made_up_vectors(n, spread):
    """Vectors around a few centres, many of them equal, with labels of uneven size."""
    draw = np.random.RandomState(n)
    centres = draw.randint(-100, 100, (6, 8))
    points = centres[draw.randint(0, 6, n)] + draw.randint(-spread, spread + 1, (n, 8))
    points[::5] = points[0]
    return [(i, int(label), p) for i, (label, p) in enumerate(zip(draw.choice(4, n, p=[0.7, 0.1, 0.1, 0.1]), points.tolist(), strict=True))]


@pytest.mark.parametrize("spread", [3, 60])
def test_hard_negatives(spark, monkeypatch, spread):
    for name, value in {"TREE_ROWS": 150, "LEAF_ROWS": 8, "FANOUT": 3, "BLOCK_ANCHORS": 20}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rows = made_up_vectors(700, spread)
    odd = [(None, 1, [1] * 8), (9001, None, [1] * 8), (9002, 1, None), (30, rows[30][1], rows[30][2]), (9010, 2, [50, 60]), (9020, 3, [])]
    table = spark.createDataFrame(rows + odd, "id long, label int, vector array<long>").repartition(5)
    found = hard_negatives.mine(table, F.col("id") % 10 == 0)
    want = plain_triplets(rows + odd[4:], {i for i in range(0, 9100, 10)})
    got = list(map(tuple, found.collect()))
    assert set(got) == want and len(got) == len(want) > 100
    assert hard_negatives.mine(table.limit(0), F.col("id") % 10 == 0).count() == 0


def test_search_leaves_out_far_boxes():
    draw = np.random.RandomState(1)
    points = np.repeat(draw.randint(-200, 200, (40, 4)), 256, axis=0) + draw.randint(-2, 3, (40 * 256, 4))
    order = hard_negatives.tile(points.astype(float), np.arange(len(points)), np.arange(4))
    tree = hard_negatives.Tree(order, np.zeros(len(order), np.int64), points[order].astype(float))
    least, greatest = tree.intervals(points[:1].astype(float))
    scores = tree.points @ points[0]
    assert least[0, -1] <= scores.min() and greatest[0, -1] >= scores.max()
    fifth = np.sort(scores)[-5]
    assert (greatest[0, : tree.leaves] >= fifth).sum() < tree.leaves / 3
