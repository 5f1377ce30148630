"""Encode texts into SentencePiece vocabularies with their N best segmentations, and decode them.

The possible pieces of a text form a lattice. A forward Viterbi pass scores the best way to reach
every place; these scores are exact estimates for an A-star search that runs backward from the end
and so finds segmentations in order of their score. No piece spans the start of a word, so a text's
lattice falls into words: each distinct word is solved once, and the search only runs for words
where a text loses least by not taking the best pieces.
"""

from __future__ import annotations

import heapq
import itertools
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from starforge.llm import text_bytes

# A byte without a piece of its own scores this much below the rarest piece.
UNKNOWN_PENALTY = 10.0
# Distinct words that a task remembers before it starts anew, and those it solves at once.
REMEMBERED_WORDS = 250_000
SOLVED_WORDS = 10_000
# Documents that are encoded or decoded at once.
CODED_DOCS = 128


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes (a space for each word mark), their log probabilities, and ids of raw bytes."""

    pieces: list[bytes]
    scores: np.ndarray
    usable: np.ndarray
    byte_ids: np.ndarray
    leading_space: bool


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file with byte fallback and no text normalisation.

    Unigram models bring log probabilities. BPE models only rank their pieces, so these get the
    probabilities of Zipf's law for their rank.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(os.fspath(path), "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
        raise ValueError("only models that keep texts as they are can be decoded exactly")
    kinds = model.SentencePiece
    usable = np.array([p.type in (kinds.NORMAL, kinds.USER_DEFINED) for p in model.pieces])
    raw = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
    if len(raw) != 256:
        raise ValueError("the model has no pieces for single bytes")
    pieces = [bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE else
              p.piece.replace("▁", " ").encode() if ok else b"" for p, ok in zip(model.pieces, usable, strict=True)]
    if any(b" " in p.lstrip(b" ") or b"\n" in p for p, ok in zip(pieces, usable, strict=True) if ok):
        raise ValueError("pieces that span several words or lines are not supported")
    scores = np.array([p.score for p in model.pieces])
    if model.trainer_spec.model_type != model.trainer_spec.UNIGRAM:
        ranks = np.cumsum(usable)
        scores = np.where(usable, -np.log(np.maximum(ranks, 1) * np.log(len(pieces))), 0)
    return Vocabulary(pieces, scores, usable, np.array([raw[b] for b in range(256)]), rules.add_dummy_prefix)


class Lattices:
    """The lattices of many words: ``edges`` are pieces between places, ``best`` the Viterbi scores."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.hasher = text_bytes.SpanHasher(fold_case=False)
        known = np.flatnonzero(vocabulary.usable)
        content = np.frombuffer(b"".join(vocabulary.pieces[i] for i in known), np.uint8)
        sizes = np.array([len(vocabulary.pieces[i]) for i in known])
        ends = np.cumsum(sizes)
        hashes = self.hasher.spans(self.hasher.prefix(content), ends - sizes, ends)
        order = np.argsort(hashes)
        self.hashes, self.ids, self.longest = hashes[order], known[order], int(sizes.max())
        # Most byte sequences are no piece; this table of the upper hash bits tells so at once.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes >> np.uint64(44)] = True
        self.own_piece = np.zeros(256, bool)
        self.own_piece[[vocabulary.pieces[i][0] for i in known if len(vocabulary.pieces[i]) == 1]] = True
        self.unknown = float(vocabulary.scores[known].min()) - UNKNOWN_PENALTY

    def solve(self, data: np.ndarray, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Find all edges and the best score from each word's start to every place, and to its end."""
        sizes = ends - starts
        first = np.cumsum(sizes + 1) - (sizes + 1)  # a word's first place; it has one more than bytes
        words = np.repeat(np.arange(len(starts)), sizes)
        offsets = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at, left = starts[words] + offsets, sizes[words] - offsets
        open_ = np.arange(len(words))
        raw = np.flatnonzero(~self.own_piece[data[at]])
        found = [(raw, np.ones(len(raw), np.int64), self.v.byte_ids[data[at[raw]]], np.full(len(raw), self.unknown))]
        for length in range(1, self.longest + 1):
            open_ = open_[left[open_] >= length]
            if not len(open_):
                break
            hashes = self.hasher.spans(prefix, at[open_], at[open_] + length)
            likely = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
            hashes = hashes[likely]
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            hit = self.hashes[place] == hashes
            ids = self.ids[place[hit]]
            found.append((open_[likely[hit]], np.full(len(ids), length), ids, self.v.scores[ids]))
        begin, length, self.piece, self.score = (np.concatenate(x) for x in zip(*found, strict=True))
        word, offset = words[begin], offsets[begin]
        order = _order(offset + length)
        word, offset, length, self.piece, self.score = (x[order] for x in (word, offset, length, self.piece, self.score))
        self.first, self.last = first, first + sizes
        self.source, self.target = first[word] + offset, first[word] + offset + length
        self.best = np.full(int(self.last[-1]) + 1 if len(first) else 0, -np.inf)
        self.best[first] = 0
        self.back = np.zeros(len(self.best), np.int64)
        for low, high in self._runs(offset + length):
            reached = self.best[self.source[low:high]] + self.score[low:high]
            np.maximum.at(self.best, self.target[low:high], reached)
            won = np.flatnonzero(reached == self.best[self.target[low:high]]) + low
            self.back[self.target[won]] = won
        # The best score from every place to the word's end, then through each edge.
        order = _order(offset)[::-1]
        rest = np.full(len(self.best), -np.inf)
        rest[self.last] = 0
        for low, high in self._runs(offset[order]):
            edges = order[low:high]
            np.maximum.at(rest, self.source[edges], self.score[edges] + rest[self.target[edges]])
        self.loss = self.best[self.last][word] - (self.best[self.source] + self.score + rest[self.target])
        self.word = word

    @staticmethod
    def _runs(ordered: np.ndarray) -> Iterator[tuple[int, int]]:
        cuts = np.flatnonzero(np.diff(ordered)) + 1
        return itertools.pairwise([0, *cuts.tolist(), len(ordered)]) if len(ordered) else iter(())

    def paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best pieces of all words in a row, how many each word has, and what its second best
        segmentation loses against them (infinite if there is none)."""
        words, place, steps = np.arange(len(self.first)), self.last.copy(), []
        while len(words):
            edge = self.back[place]
            steps.append((words, edge))
            left = self.source[edge] != self.first[words]
            words, place = words[left], self.source[edge][left]
        word = np.concatenate([s[0] for s in steps[::-1]])
        edges = np.concatenate([s[1] for s in steps[::-1]])[np.argsort(word, kind="stable")]
        loss = self.loss.copy()
        loss[edges] = np.inf
        second = np.full(len(self.first), np.inf)
        np.minimum.at(second, self.word, loss)
        return self.piece[edges], np.bincount(word, minlength=len(self.first)), np.maximum(second, 0)

    def n_best(self, n: int) -> Iterator[list[tuple[float, list[int]]]]:
        """The n best segmentations of each word, with scores."""
        order = np.argsort(self.word, kind="stable")
        cuts = np.searchsorted(self.word[order], np.arange(len(self.first) + 1))
        for first, last, low, high in zip(self.first, self.last, cuts[:-1], cuts[1:], strict=True):
            edges = order[low:high]
            yield self._search(n, (self.source[edges] - first).tolist(), (self.target[edges] - first).tolist(),
                               self.piece[edges].tolist(), self.score[edges].tolist(), self.best[first: last + 1].tolist())

    @staticmethod
    def _search(n: int, source: list[int], target: list[int], piece: list[int], score: list[float],
                best: list[float]) -> list[tuple[float, list[int]]]:
        """A-star search from the end of a word back to its start."""
        into: dict[int, list[int]] = {}
        for edge, place in enumerate(target):
            into.setdefault(place, []).append(edge)
        agenda: list[tuple[float, int, int, float, tuple]] = [(-best[-1], 0, len(best) - 1, 0.0, ())]
        count, found = itertools.count(1), []
        while agenda and len(found) < n:
            _, _, place, done, path = heapq.heappop(agenda)
            if place == 0:
                ids = []
                while path:
                    ids.append(path[0])
                    path = path[1]
                found.append((done, ids))
                continue
            for edge in into.get(place, ()):
                to_end = done + score[edge]
                heapq.heappush(agenda, (-(to_end + best[source[edge]]), next(count), source[edge], to_end, (piece[edge], path)))
        return found


def _order(numbers: np.ndarray) -> np.ndarray:
    """A stable order of numbers from 0 on; small ones are sorted by their digits, which is faster."""
    return np.argsort(numbers.astype(np.uint16) if len(numbers) and numbers.max() < 1 << 16 else numbers, kind="stable")


class Encoder:
    """Encodes texts in one task; remembers the words it has solved."""

    def __init__(self, vocabulary: Vocabulary, n_best: int):
        self.v, self.n, self.lattices = vocabulary, n_best, Lattices(vocabulary)
        self.forget()

    def forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)
        self.pieces, self.starts, self.counts = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
        self.scores, self.losses = np.empty(0), np.empty(0)
        self.options: dict[int, list[tuple[float, list[int]]]] = {}

    def learn(self, hashes: np.ndarray, data: np.ndarray, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        self.lattices.solve(data, prefix, starts, ends)
        pieces, counts, losses = self.lattices.paths()
        begin = len(self.pieces) + np.cumsum(counts) - counts
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.pieces = hashes[order], np.concatenate([self.pieces, pieces.astype(np.int32)])
        self.starts, self.counts, self.scores, self.losses = (np.concatenate([a, b])[order] for a, b in (
            (self.starts, begin), (self.counts, counts), (self.scores, self.lattices.best[self.lattices.last]), (self.losses, losses)))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, float, list[dict]]]:
        """For each text its best pieces, their score, and the next best as changes to the best."""
        for first, end, data, offsets in text_bytes.groups(texts):
            if self.v.leading_space:
                filled = np.diff(offsets) > 0
                data = np.insert(data, offsets[:-1][filled], 32)
                offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
            space, line = data == 32, data == 10
            begins = space | line
            begins[1:] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
            begins[offsets[:-1][np.diff(offsets) > 0]] = True
            starts = np.flatnonzero(begins)
            ends = np.append(starts[1:], len(data))[: len(starts)]
            prefix = self.lattices.hasher.prefix(data)
            hashes, where, number = np.unique(self.lattices.hasher.spans(prefix, starts, ends), return_index=True, return_inverse=True)
            if len(self.hashes) > REMEMBERED_WORDS:
                self.forget()
            new = ~np.isin(hashes, self.hashes, assume_unique=True)
            unknown, begin = hashes[new], where[new]
            for at in range(0, len(unknown), SOLVED_WORDS):
                part = begin[at: at + SOLVED_WORDS]
                self.learn(unknown[at: at + SOLVED_WORDS], data, prefix, starts[part], ends[part])
            word = np.searchsorted(self.hashes, hashes)[number]
            counts = self.counts[word]
            after = np.cumsum(counts)
            pieces = self.pieces[np.repeat(self.starts[word] - after + counts, counts) + np.arange(int(counts.sum()))]
            bounds = np.searchsorted(starts, offsets)
            cuts = np.concatenate([[0], after])[bounds]
            nearest = [self._nearest(word[low:high]) + low for low, high in itertools.pairwise(bounds.tolist())]
            self._search_words(np.concatenate([np.empty(0, np.int64), *nearest]), word, data, prefix, starts, ends)
            for row, (low, high) in enumerate(itertools.pairwise(bounds.tolist())):
                a, b = cuts[row], cuts[row + 1]
                others = self._others([(int(after[at] - counts[at] - a), int(counts[at]), int(self.hashes[word[at]])) for at in nearest[row].tolist()])
                yield pieces[a:b], float(self.scores[word[low:high]].sum()), others

    def _nearest(self, words: np.ndarray) -> np.ndarray:
        """Where a text loses least by not taking a word's best pieces. Its n best segmentations differ
        only in n - 1 such words, as each of them alone gives a better one than any other word."""
        k = min(self.n - 1, len(words))
        return np.sort(np.argpartition(self.losses[words], k - 1)[:k]) if k else np.empty(0, np.int64)

    def _search_words(self, at: np.ndarray, word: np.ndarray, data: np.ndarray, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        keys, where = np.unique(self.hashes[word[at]], return_index=True)
        new = [i for i, key in enumerate(keys.tolist()) if key not in self.options]
        if new:
            where = at[where[new]]
            self.lattices.solve(data, prefix, starts[where], ends[where])
            self.options.update(zip(keys[new].tolist(), self.lattices.n_best(self.n), strict=True))

    def _others(self, words: list[tuple[int, int, int]]) -> list[dict]:
        """The segmentations of a text after the best, from those of its nearest words."""
        found: list[tuple[float, tuple]] = [(0.0, ())]
        for place, count, key in words:
            (top, _), *rest = self.options[key]
            found = heapq.nsmallest(self.n, itertools.chain(found, (
                (loss + top - score, (*changes, (place, count, ids))) for loss, changes in found for score, ids in rest)), key=lambda x: x[0])
        return [{"loss": loss, "changes": [dict(zip(("at", "old", "pieces"), c, strict=True)) for c in changes]} for loss, changes in found[1:]]


ENCODED = ("pieces array<int>, score double, "
           "others array<struct<loss:double,changes:array<struct<at:int,old:int,pieces:array<int>>>>>")


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, n_best: int = 1) -> DataFrame:
    """Add the ``n_best`` segmentations of the whole ``text`` to every document.

    ``pieces`` and ``score`` are the best one. Each of ``others`` scores ``loss`` less, and has
    other ``pieces`` in place of the ``old`` ones from ``at`` on. Equal scores come in any order.
    A null text counts as empty, which has no pieces. Columns of these names are replaced.
    """
    docs = docs.drop("pieces", "score", "others")
    change = pa.struct([("at", pa.int32()), ("old", pa.int32()), ("pieces", pa.list_(pa.int32()))])
    other = pa.struct([("loss", pa.float64()), ("changes", pa.list_(change))])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, n_best)
        for batch in batches:
            for at in range(0, batch.num_rows, CODED_DOCS):
                part = batch.slice(at, CODED_DOCS)
                pieces, scores, others = zip(*encoder.encode(part.column("text")), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(pieces, pa.list_(pa.int32())), pa.array(scores, pa.float64()), pa.array(others, pa.list_(other))],
                    [*part.schema.names, "pieces", "score", "others"])

    return docs.mapInArrow(encoded, StructType([*docs.schema.fields, *StructType.fromDDL(ENCODED).fields]))


def decode(pieces: Column, vocabulary: Vocabulary) -> Column:
    """The text that pieces stand for; null gives null, and no pieces give an empty text."""
    content = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)
    sizes = np.array([len(p) for p in vocabulary.pieces])
    begins = np.cumsum(sizes) - sizes

    def texts(lists: pa.Array) -> list[str | None]:
        ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        counts = np.array(lists.value_lengths().fill_null(0))
        lengths = sizes[ids]
        ends = np.cumsum(lengths)
        data = content[np.repeat(begins[ids] - ends + lengths, lengths) + np.arange(int(lengths.sum()))].tobytes()
        cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        skip = int(vocabulary.leading_space)
        return [None if null else data[min(a + skip, b): b].decode() for a, b, null in zip(
            cuts[:-1], cuts[1:], lists.is_null().to_pylist(), strict=True)]

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return pa.array([text for at in range(0, len(lists), CODED_DOCS) for text in texts(lists.slice(at, CODED_DOCS))], pa.string())

    return decoded(pieces)
