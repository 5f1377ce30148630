"""Find hard negatives: rows of other labels that score nearly as high with an anchor as its positives do.

Rows are packed into R-trees by sorting and tiling (STR): sorted by one coordinate and cut into slabs,
each slab by the next one, until a tile fills a leaf. From a node's bounding box follow the least and
the greatest inner product that any of its rows can have with an anchor. The search takes the node
with the greatest one first, and leaves out nodes outside the wanted scores or below what is found.

Trees are spread over the cluster. Anchors come in blocks of bounded size; each is sent to all trees,
which return their best rows for every anchor.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from starforge.session import new_work_dir

TREE_ROWS = 1 << 13
LEAF_ROWS = 256
FANOUT = 8
# Rows of one task that packs trees, at most about, and anchors that are sent to all trees at once.
TASK_ROWS = 1 << 20
BLOCK_ANCHORS = 4096
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def tile(points: np.ndarray, rows: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Rows in the order of their leaves: each run of ``LEAF_ROWS`` is a tile."""
    leaves = ceil(len(rows) / LEAF_ROWS)
    if leaves <= 1 or not len(axes):
        return rows
    slabs = ceil(leaves ** (1 / len(axes)))
    rows = rows[np.argsort(points[rows, axes[0]], kind="stable")]
    size = ceil(leaves / slabs) * LEAF_ROWS
    return np.concatenate([tile(points, rows[i: i + size], axes[1:]) for i in range(0, len(rows), size)])


class Tree:
    """An R-tree over tiled rows. Nodes are numbered level by level from the leaves; the root is last."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        self.ids, self.labels, self.points = ids, labels, points
        starts = np.arange(0, len(ids), LEAF_ROWS)
        low, high = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
        self.leaves, lows, highs, self.children, first = len(starts), [low], [high], {}, 0
        while len(low) > 1:
            starts = np.arange(0, len(low), FANOUT)
            above = first + len(low)
            self.children |= {above + k: range(first + s, min(first + s + FANOUT, above)) for k, s in enumerate(starts.tolist())}
            low, high, first = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), above
            lows.append(low)
            highs.append(high)
        self.low, self.high = np.concatenate(lows), np.concatenate(highs)

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score that each anchor can have in each node's box."""
        plus, minus = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return plus @ self.low.T + minus @ self.high.T, plus @ self.high.T + minus @ self.low.T


@dataclass
class Search:
    """What is looked for: for each anchor the ``k`` best rows in each of its score windows.

    Rows must have the anchor's own label or, with ``other``, a different one. A window without rows
    to find has a floor of infinity.
    """

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    floors: np.ndarray
    ceilings: np.ndarray
    other: bool
    k: int

    def run(self, trees: Iterator[Tree]) -> tuple[np.ndarray, np.ndarray]:
        """The best scores (no row: -infinity) and ids, by anchor, window and rank, over some trees."""
        scores = np.full((*self.floors.shape, self.k), -np.inf)
        found = np.zeros(scores.shape, np.int64)
        for tree in trees:
            least, greatest = tree.intervals(self.points)
            for a in range(len(self.ids)):
                self._descend(tree, a, least[a], greatest[a], scores[a], found[a])
        return scores, found

    def _descend(self, tree: Tree, a: int, least: np.ndarray, greatest: np.ndarray, scores: np.ndarray, found: np.ndarray) -> None:
        floors, ceilings = np.maximum(self.floors[a], scores[:, -1]), self.ceilings[a]

        def useful(node: int) -> bool:
            return bool(((greatest[node] >= floors) & (least[node] <= ceilings)).any())

        root = len(greatest) - 1
        queue = [(-greatest[root], root)]
        while queue:
            bound, node = heapq.heappop(queue)
            if -bound < floors.min():
                return
            if not useful(node):
                continue
            if node >= tree.leaves:
                for child in tree.children[node]:
                    if useful(child):
                        heapq.heappush(queue, (-greatest[child], child))
                continue
            rows = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
            values = tree.points[rows] @ self.points[a]
            fits = (tree.labels[rows] != self.labels[a]) if self.other else (tree.labels[rows] == self.labels[a]) & (tree.ids[rows] != self.ids[a])
            fits = np.flatnonzero(fits & (values >= floors.min()) & (values <= ceilings.max()))
            if not len(fits):
                continue
            values, ids = values[fits], tree.ids[rows][fits]
            for w in np.flatnonzero(np.isfinite(floors) | (floors < 0)):
                inside = (values >= floors[w]) & (values <= ceilings[w])
                if inside.any():
                    all_scores, all_ids = np.concatenate([scores[w], values[inside]]), np.concatenate([found[w], ids[inside]])
                    best = np.lexsort((all_ids, -all_scores))[: self.k]
                    scores[w], found[w] = all_scores[best], all_ids[best]
                    floors[w] = max(floors[w], scores[w, -1])


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows; a shorter one counts as ending in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    points = np.zeros((len(vectors), int(sizes.max(initial=0))))
    points[np.arange(points.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return points


def pack(rows: DataFrame) -> DataFrame:
    """Pack rows (``id``, ``label``, ``vector``) into trees, one in each row of the result.

    Of rows with one id the least counts. Rows are dealt to tasks by id, so no common vector or label
    gathers in one of them.
    """
    spark = rows.sparkSession
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    count = rows.count()
    tasks = min(ceil(count / TREE_ROWS), max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(count / TASK_ROWS)))
    single = rows.repartition(max(tasks, 1), "id").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))

    def trees(batches):
        waiting, n = [], 0

        def packed():
            table = pa.Table.from_batches(waiting).combine_chunks()
            points = _matrix(table["vector"].combine_chunks())
            order = tile(points, np.arange(len(points)), np.argsort(-points.var(axis=0), kind="stable"))
            ids, labels = table["id"].to_numpy()[order], table["label"].to_numpy()[order]
            return pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "labels": [labels.tobytes()], "points": [points[order].tobytes()]})

        for batch in batches:
            while len(batch):
                part = batch.slice(0, TREE_ROWS - n)
                waiting.append(part)
                n, batch = n + len(part), batch.slice(len(part))
                if n == TREE_ROWS:
                    yield packed()
                    waiting, n = [], 0
        if n:
            yield packed()

    return single.select("id", F.col("row.label").cast("long").alias("label"), F.col("row.vector").cast("array<double>").alias("vector")).mapInArrow(
        trees, "ids binary, labels binary, points binary")


def _read_trees(batches, width: int) -> Iterator[Tree]:
    for batch in batches:
        for ids, labels, points in zip(*(batch[c] for c in ("ids", "labels", "points")), strict=True):
            ids = np.frombuffer(ids.as_py(), np.int64)
            own = np.frombuffer(points.as_py()).reshape(len(ids), -1)
            points = np.zeros((len(ids), max(width, own.shape[1])))
            points[:, : own.shape[1]] = own
            yield Tree(ids, np.frombuffer(labels.as_py(), np.int64), points[:, :width])


def _best(trees: DataFrame, search: Search) -> DataFrame:
    """``anchor`` and ``window`` (numbers within the search), ``rank``, ``id`` and ``score`` over all trees."""
    def run(batches):
        scores, found = search.run(_read_trees(batches, search.points.shape[1]))
        anchor, window, place = np.nonzero(np.isfinite(scores))
        yield pa.RecordBatch.from_pydict({"anchor": anchor, "window": window, "id": found[anchor, window, place],
                                          "score": scores[anchor, window, place].astype(np.int64)})

    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return trees.mapInArrow(run, "anchor long, window long, id long, score long").withColumn("rank", rank).where(F.col("rank") <= search.k)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_share: float = 0.8) -> DataFrame:
    """The best negatives of every anchor and positive.

    ``rows`` has ``id``, ``label`` and ``vector`` (whole numbers); rows with a null in one of them take
    no part. ``is_anchor`` is a condition on ``id``. A score is an inner product, exact below 2**53. An
    anchor's positives are the other rows of its label with the highest scores, and a positive's
    negatives the rows of other labels with the highest scores from ``least_share`` of the positive's
    up to all of it. Ties go to the smaller id. An anchor without positives, or a positive without
    negatives, gives no row.
    """
    spark, root = rows.sparkSession, new_work_dir(rows.sparkSession, "hard-negatives")
    pack(rows).write.parquet(f"{root}/trees")
    trees = spark.read.parquet(f"{root}/trees")
    anchors = rows.where(is_anchor & F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull())
    anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*").write.parquet(f"{root}/anchors")
    anchors = spark.read.parquet(f"{root}/anchors")
    blocks = ceil(anchors.count() / BLOCK_ANCHORS)
    share = round(100 * least_share)
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).select(
            "id", F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector")).toArrow()
        if not len(own):
            continue
        ids, labels, points = own["id"].to_numpy(), own["label"].to_numpy(), _matrix(own["vector"].combine_chunks())
        everything = np.full((len(ids), 1), np.inf)
        near = _best(trees, Search(ids, labels, points, -everything, everything, False, positives)).toArrow()
        scores, found = np.full((2, len(ids), positives), np.inf), np.zeros((len(ids), positives), np.int64)
        at = near["anchor"].to_numpy(), near["rank"].to_numpy() - 1
        found[at] = near["id"].to_numpy()
        scores[0][at] = -(-share * near["score"].to_numpy() // 100)
        scores[1][at] = near["score"].to_numpy()
        scores[1][np.isinf(scores[0])] = -np.inf
        far = _best(trees, Search(ids, labels, points, scores[0], scores[1], True, negatives))
        names = spark.createDataFrame(pa.table({
            "anchor": np.repeat(np.arange(len(ids)), positives), "window": np.tile(np.arange(positives), len(ids)),
            "anchor_id": np.repeat(ids, positives), "positive_id": found.ravel(),
            "positive_score": np.where(np.isfinite(scores[1]), scores[1], 0).ravel().astype(np.int64)}))
        far.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(F.broadcast(names), ["anchor", "window"]).select(
            *(c.split()[0] for c in MINED.split(", "))).write.parquet(f"{root}/mined/{block}")
    return spark.read.schema(MINED).parquet(f"{root}/mined/*") if blocks else spark.createDataFrame([], MINED)
