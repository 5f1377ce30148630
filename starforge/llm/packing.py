"""Pack documents into training sequences of several permitted lengths.

Documents are packed largest first, each into the open sequence where it leaves the least room.
If none has room, a new sequence is opened at the permitted length that costs least for each
token it can hold. In the end every sequence shrinks to the shortest length that holds its contents.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

# Documents that are packed together; bounds a task's memory, whatever the size of the corpus.
GROUP_DOCS = 50_000


def pack_lengths(items: list[tuple[int, int]], costs: Mapping[int, float]) -> list[tuple[int, int, list[tuple[int, int, int]]]]:
    """Pack (id, length) items; returns (capacity, used, [(id, start, length), ...]) per sequence.

    A document longer than the longest sequence fills as many of those as it can, and its rest is
    packed like a document. Ties go to the smaller id, then to the sequence opened last.
    """
    sizes = sorted(costs)
    longest = sizes[-1]
    sequences: list[list[tuple[int, int, int]]] = []
    room: dict[int, list[int]] = {}  # free tokens to the open sequences that have them
    frees: list[int] = []  # the keys of room, in order
    rests = []
    for key, length in items:
        whole = length // longest if length > longest else 0
        sequences += [[(key, i * longest, longest)] for i in range(whole)]
        if length > whole * longest or not length:
            rests.append((length - whole * longest, key, whole * longest))
    for length, key, start in sorted(rests, key=lambda x: (-x[0], x[1] is not None, x[1])):
        at = bisect_left(frees, length)
        if at < len(frees):
            free = frees[at]
            number = room[free].pop()
            if not room[free]:
                del room[free], frees[at]
        else:
            free = min((s for s in sizes if s >= length), key=lambda s: (costs[s] / s, s))
            number = len(sequences)
            sequences.append([])
        sequences[number].append((key, start, length))
        if free > length:
            if free - length not in room:
                insort(frees, free - length)
            room.setdefault(free - length, []).append(number)
    used = [sum(x[2] for x in content) for content in sequences]
    return [(sizes[bisect_left(sizes, n)], n, content) for n, content in zip(used, sequences, strict=True)]


def pack(docs: DataFrame, length: Column, costs: Mapping[int, float]) -> DataFrame:
    """Pack documents by ``length`` (tokens, null: 0) into sequences; ``costs`` maps each permitted
    sequence length to what one such sequence costs to train on.

    Returns per sequence: ``sequence_id``, ``capacity``, ``used``, and in order ``doc_ids``,
    ``starts`` (first token within the document) and ``lengths``. Every token of every document
    lies in exactly one sequence; empty documents have an entry of length 0. Rows that repeat a
    ``doc_id`` (an integer or null) are packed one by one.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError("sequences need positive lengths and costs")
    costs = dict(costs)
    groups = max(1, math.ceil(docs.count() / GROUP_DOCS))

    numbers = pa.list_(pa.int64())
    schema = pa.schema([("sequence_id", pa.int64()), ("capacity", pa.int64()), ("used", pa.int64()),
                        ("doc_ids", numbers), ("starts", numbers), ("lengths", numbers)])

    def pack_group(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        packed = pack_lengths(list(zip(rows["doc_id"].to_pylist(), rows["n"].to_pylist(), strict=True)), costs)
        first = key[0].as_py() << 36
        return pa.table([range(first, first + len(packed)), [p[0] for p in packed], [p[1] for p in packed],
                         *([[x[k] for x in p[2]] for p in packed] for k in range(3))], schema=schema)

    # Rows without an id are spread by their place. The stated number of partitions keeps Spark from
    # joining groups, small in bytes but not in work, into one task.
    spread = F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.monotonically_increasing_id()))
    return (docs.select(F.col("doc_id").cast("long"), F.coalesce(length, F.lit(0)).cast("long").alias("n"),
                        F.pmod(spread, F.lit(groups)).alias("group"))
            .repartition(4 * groups, "group").groupBy("group")
            .applyInArrow(pack_group, "sequence_id long, capacity long, used long, doc_ids array<long>, starts array<long>, lengths array<long>"))
