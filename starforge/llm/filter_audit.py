"""How document filters overlap: what each removes, and what that depends on their order.

Words, capitals, characters and symbols of a text are counted in one pass of a byte transducer: a
table gives for each state and byte what to count. Distinct words are those that find no equal word
in a hash table, in which equal hashes are checked byte by byte.

Which filters a document fails does not depend on their order, so documents are counted by the set
of filters that they fail, and every order is worked out from those few counts.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from starforge.llm import text_bytes

SYMBOLS = b"#$%&*|"
# What the transducer reports for a byte.
WORD_BEGINS, WORD_ENDED, CAPITAL, CHARACTER, SYMBOL = 1, 2, 4, 8, 16
END = 255  # stands after every text; no byte of UTF-8 has this value
COUNTS = "n_words long, n_distinct_words long, n_capitals long, n_chars long, n_symbols long"


def _transducer() -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte (1: in a word), and the report for each state before it and byte."""
    state = np.ones(256, np.uint8)
    state[[*text_bytes.SPACES, END]] = 0
    seen = np.zeros(256, np.uint8)
    seen[65:91] |= CAPITAL
    seen[[b for b in range(END) if not 128 <= b < 192]] |= CHARACTER
    seen[list(SYMBOLS)] |= SYMBOL
    return state, np.stack([seen | WORD_BEGINS * state, seen | WORD_ENDED * (1 - state)])


STATE, REPORT = _transducer()


def _scan(data: np.ndarray, offsets: np.ndarray, hasher: text_bytes.SpanHasher) -> tuple[np.ndarray, list[np.ndarray]]:
    """The counts of each text in a buffer, and begin and end of the distinct words in ``data``."""
    texts = len(offsets) - 1
    marked = np.insert(data, offsets[1:], END)
    before = np.zeros(len(marked), np.uint8)
    before[1:] = STATE[marked[:-1]]
    report = REPORT[before, marked]
    first = offsets[:-1] + np.arange(texts)  # each text's first byte, moved by the end marks before it
    begins, ends = np.flatnonzero(report & WORD_BEGINS), np.flatnonzero(report & WORD_ENDED)
    rows = np.searchsorted(first, begins, "right") - 1
    begins, ends = begins - rows, ends - rows
    new = _first_uses(data, begins, ends, rows, hasher)
    counts = [np.bincount(rows, minlength=texts), np.bincount(rows[new], minlength=texts)]
    counts += [np.add.reduceat((report & bit != 0).astype(np.int64), first) for bit in (CAPITAL, CHARACTER, SYMBOL)]
    return np.stack(counts, axis=1), [begins[new], ends[new]]


def _first_uses(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, rows: np.ndarray, hasher: text_bytes.SpanHasher) -> np.ndarray:
    """Whether each word is the first of its kind in its text.

    All words enter a table with open slots at once. A word that finds another one in its slot
    is a repeat if both are equal, byte by byte, and else tries the next slot.
    """
    slots = 1 << (2 * len(begins)).bit_length()
    table = np.full(slots, -1)
    hashes = text_bytes.mix(hasher.spans(hasher.prefix(data), begins, ends) + rows.astype(np.uint64))
    slot = (hashes & np.uint64(slots - 1)).astype(np.int64)
    left, new = np.arange(len(begins)), np.zeros(len(begins), bool)
    while len(left):
        free = left[table[slot[left]] < 0][::-1]
        table[slot[free]] = free  # of several words the earliest is written last, and stays
        holder = table[slot[left]]
        new[left[holder == left]] = True
        other = holder != left
        left, holder = left[other], holder[other]
        alike = np.flatnonzero((hashes[left] == hashes[holder]) & (rows[left] == rows[holder])
                               & (ends[left] - begins[left] == ends[holder] - begins[holder]))
        equal = np.zeros(len(left), bool)
        equal[alike] = _same_bytes(data, begins[left[alike]], begins[holder[alike]], (ends - begins)[left[alike]])
        left = left[~equal]
        slot[left] = (slot[left] + 1) & (slots - 1)
    return new


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    if not len(sizes):
        return np.zeros(0, bool)
    first = np.cumsum(sizes) - sizes
    step = np.arange(sizes.sum()) - np.repeat(first, sizes)
    return np.logical_and.reduceat(data[np.repeat(a, sizes) + step] == data[np.repeat(b, sizes) + step], first)


def _long_text(data: np.ndarray, hasher: text_bytes.SpanHasher) -> np.ndarray:
    """The counts of one text of any length, taken in parts that end at white space."""
    total, words, start = np.zeros(5, np.int64), set(), 0
    while start < len(data):
        end = start + text_bytes.GROUP_BYTES
        while end < len(data):
            spaces = np.flatnonzero(STATE[data[end: end + text_bytes.GROUP_BYTES]] == 0)
            if len(spaces):
                end += int(spaces[0])
                break
            end += text_bytes.GROUP_BYTES
        part = data[start:end]
        counts, (begins, ends) = _scan(part, np.array([0, len(part)]), hasher)
        total += counts[0]
        raw = part.tobytes()
        words.update(raw[a:b] for a, b in zip(begins.tolist(), ends.tolist(), strict=True))
        start = end
    total[1] = len(words)
    return total


def count_texts(texts: pa.Array) -> np.ndarray:
    """One row of ``COUNTS`` for each text; null counts as empty."""
    hasher, found = text_bytes.SpanHasher(fold_case=False), []
    for _, _, data, offsets in text_bytes.groups(texts):
        found.append(_scan(data, offsets, hasher)[0] if len(data) <= text_bytes.GROUP_BYTES else _long_text(data, hasher)[None])
    return np.concatenate(found) if found else np.zeros((0, 5), np.int64)


def text_counts(text: Column) -> Column:
    """Words, distinct words, capitals A-Z, characters and symbols of a whole text; null: all 0."""
    @F.arrow_udf(COUNTS)
    def counted(texts: pa.Array) -> pa.Array:
        names = [c.split()[0] for c in COUNTS.split(", ")]
        return pa.StructArray.from_arrays([pa.array(c) for c in count_texts(texts).T.copy()], names)

    return counted(text)


def failure_counts(docs: DataFrame, conditions: list[Column], losses: dict[str, Column]) -> DataFrame:
    """Count the documents of each part by the filters that they fail.

    ``docs`` has ``doc_id``, ``part`` and ``text_key``, a digest of the text. Filter k fails where
    ``conditions[k]`` is true (null: passes), and one more filter, the last, fails documents
    whose text a smaller ``doc_id`` has too. Rows without ``doc_id`` never count as copies, nor do
    repeated rows of the smallest one. Returns ``part``, ``fails`` (bit k: fails filter k), ``docs``
    and, for each of ``losses``, how many of them meet it. Copies are counted before they meet, so a
    text with any number of them is a few rows.
    """
    fails = F.lit(0)
    for k, condition in enumerate(conditions):
        fails = fails + F.when(condition, 1 << k).otherwise(0)
    named = F.col("doc_id").isNotNull()
    kind = docs.select("doc_id", "part", F.when(named, F.col("text_key")).alias("text_key"), fails.alias("fails"),
                       *(F.coalesce(c, F.lit(False)).alias(name) for name, c in losses.items()))
    alike = ["text_key", "part", "fails", *losses]
    rows = kind.groupBy("doc_id", *alike).agg(F.count(F.lit(1)).alias("n"))
    groups = rows.groupBy(*alike).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    smallest = F.min("first.doc_id").over(Window.partitionBy("text_key"))
    split = groups.withColumn("originals", F.when(F.col("text_key").isNull(), F.col("n")).when(
        F.col("first.doc_id") == smallest, F.col("first.n")).otherwise(0))
    both = split.select("part", *losses, F.explode(F.array(
        F.struct(F.col("fails"), F.col("originals").alias("n")),
        F.struct((F.col("fails") + (1 << len(conditions))).alias("fails"), (F.col("n") - F.col("originals")).alias("n")))).alias("c"))
    return both.groupBy("part", F.col("c.fails").alias("fails")).agg(
        F.sum("c.n").alias("docs"), *(F.sum(F.when(F.col(name), F.col("c.n")).otherwise(0)).alias(name) for name in losses))


def order_effects(failed: DataFrame, filters: str, good: str = "good", toxic: str = "toxic") -> DataFrame:
    """What each filter does in every order of ``filters`` (a letter each), from ``failure_counts``.

    Returns for each ``part``, ``filter_order`` and ``step``: documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter, but removed before), ``unique_fails``
    (failing no other filter), the good and toxic ones removed (``good_lost``, ``toxic_lost``), and
    ``shapley``: what its filter removes, summed over all orders.
    """
    orders = np.array(list(permutations(range(len(filters)))))
    names = ["".join(filters[k] for k in order) for order in orders]
    own = (1 << orders).reshape(-1, 1)
    before = (np.cumsum(1 << orders, axis=1) - (1 << orders)).reshape(-1, 1)
    sets = np.arange(1 << len(filters))
    fails, gone = sets & own != 0, sets & before != 0
    keeps, removes, repeats, alone = (m.astype(np.int64) for m in (~fails & ~gone, fails & ~gone, fails & gone, sets == own))
    by_filter = np.stack([removes[(own == 1 << k).ravel()].sum(axis=0) for k in range(len(filters))])[orders.ravel()]
    steps = len(own)

    def work_out(batches):
        for batch in batches:
            for part, counted in zip(batch["part"], batch["counted"], strict=True):
                counts = np.zeros((3, len(sets)), np.int64)
                for c in counted.as_py():
                    counts[:, c["fails"]] = c["docs"], c["good"], c["toxic"]
                docs, fine, harmful = counts
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part.as_py()] * steps), "filter_order": np.repeat(names, len(filters)).tolist(),
                    "step": pa.array(np.tile(np.arange(1, len(filters) + 1), len(names)), pa.int32()),
                    "kept": keeps @ docs, "removed": removes @ docs, "redundant": repeats @ docs, "unique_fails": alone @ docs,
                    "good_lost": removes @ fine, "toxic_lost": removes @ harmful, "shapley": by_filter @ docs})

    per_part = failed.groupBy("part").agg(F.collect_list(
        F.struct("fails", "docs", F.col(good).alias("good"), F.col(toxic).alias("toxic"))).alias("counted"))
    return per_part.mapInArrow(work_out, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                         "unique_fails long, good_lost long, toxic_lost long, shapley long")
