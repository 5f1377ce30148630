"""Count the tokens that a SentencePiece model makes of whole texts, without keeping the tokens.

Texts are encoded in batches of about equal bytes. A long text is cut first, only where no token can
lie across the cut, so the counts of its parts add up to that of the whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F
from sentencepiece import SentencePieceProcessor

PART_CHARS = 1 << 14
BATCH_CHARS = 1 << 19
SPACE = "▁"  # how pieces spell a space


class TokenCounter:
    """Counts of one model, which is given as the content of its file."""

    def __init__(self, model: bytes):
        self.encoder = SentencePieceProcessor(model_proto=model)
        ids = range(len(self.encoder))
        pieces = [self.encoder.id_to_piece(i) for i in ids]
        self.prefixed = self.encoder.normalize("a").startswith(SPACE)
        # Pieces hold spaces only at their start, so one can end before a run of spaces. Line breaks
        # that are in no piece become byte tokens of their own.
        cuts = [] if any(SPACE in p.lstrip(SPACE) for p in pieces) else [f"(?<![ {SPACE}])[ {SPACE}](?=.)"]
        if any(map(self.encoder.is_byte, ids)) and not any("\n" in p for p in pieces):
            cuts.append("\n")
        self.cut = re.compile("|".join(cuts) or "(?!)", re.DOTALL)

    def parts(self, text: str) -> Iterator[tuple[str, int]]:
        """The parts of a text, each with the tokens that encoding it alone adds to its count.

        The encoder puts a space before what it is given. That space stands for the one at the cut;
        before a line break it is a token too many.
        """
        start, surplus = 0, 0
        while (found := self.cut.search(text, start + PART_CHARS)) if len(text) - start > PART_CHARS else None:
            yield text[start:found.start()], surplus
            at_space = found[0] != "\n"
            start = found.end() if at_space and self.prefixed else found.start()
            surplus = int(self.prefixed and not at_space)
        yield text[start:], surplus

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null counts as empty, and an empty text has none."""
        counts = np.zeros(len(texts), np.int64)
        rows, batch, size = [], [], 0

        def encode() -> None:
            np.add.at(counts, rows, [len(ids) for ids in self.encoder.encode(batch, num_threads=1)])

        for row, text in enumerate(texts):
            for part, surplus in self.parts(text.as_py() or ""):
                counts[row] -= surplus
                rows.append(row)
                batch.append(part)
                size += len(part)
                if size >= BATCH_CHARS:
                    encode()
                    rows, batch, size = [], [], 0
        if batch:
            encode()
        return counts


def load_counter(path: str) -> TokenCounter:
    """The counter of a SentencePiece model file on the machine that plans the job."""
    with open(path, "rb") as file:
        return TokenCounter(file.read())


def n_tokens(text: Column, counter: TokenCounter) -> Column:
    """Tokens of a whole text, without marks for its begin or end; null and empty texts have 0."""
    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(counter.count(texts), pa.int64())

    return counted(text)
