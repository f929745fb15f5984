"""Packing by minimum bin slack: each window takes the pieces that fill it best.

A task packs its own documents. It keeps the pieces that wait for a place,
counted by length. For each window it takes the longest piece, then finds by
dynamic programming which sums the other lengths can reach: bit s of a number is
set if some of the pieces add up to s, so that one more piece is one shift. The
sum closest to the rest of the window wins, and going back through the steps
tells how many pieces of each length make it up. Equal windows are filled
together, as long as the counts last.

Half a block of tokens always waits until the last documents are in, so there
are lengths to choose from and hardly a window stays short of its capacity. One
that does is filled by cutting a piece. What remains at the end of a task is
split into powers of two, which need no padding either.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.token_pieces import encoded

#: Tokens that wait in a task before windows are filled; bounds its memory beside its longest document.
WAITING = 1 << 22
SCHEMA = pa.schema([(c, pa.int64()) for c in (
    "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])


def closest_fill(counts: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """How many pieces of each length add up closest to ``room``, without exceeding it.

    ``lengths`` are those that have pieces, shortest first. Long pieces are preferred.
    """
    mask, reached, steps = (1 << room + 1) - 1, 1, []
    for at in range(bisect.bisect_right(lengths, room) - 1, -1, -1):
        length, times = lengths[at], 1
        left = min(counts[length], room // length)
        while left:  # 1, 2, 4, ... pieces at once make up every number of them
            times = min(times, left)
            steps.append((reached, length, times))
            reached |= reached << length * times & mask
            left, times = left - times, 2 * times
        if reached >> room:
            break
    total, taken = reached.bit_length() - 1, {}
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + times
            total -= length * times
    return taken


class Packer:
    """Windows of one task: documents come in, filled windows go out as rows."""

    def __init__(self, capacity: int, first_id: int = 0):
        self.capacity, self.sequence = capacity, first_id
        self.waiting: dict[int, list] = {}  # by length: document, start, ids, tokens of the document
        self.counts: dict[int, int] = {}
        self.lengths: list[int] = []
        self.tokens, self.rows = 0, []

    def _wait(self, piece: tuple) -> None:
        n = len(piece[2])
        if not self.counts.get(n):
            bisect.insort(self.lengths, n)
        self.waiting.setdefault(n, []).append(piece)
        self.counts[n] = self.counts.get(n, 0) + 1
        self.tokens += n

    def _take(self, n: int) -> tuple:
        self.counts[n] -= 1
        if not self.counts[n]:
            del self.lengths[bisect.bisect_left(self.lengths, n)]
        self.tokens -= n
        return self.waiting[n].pop()

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, n in pieces:
            self.rows.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), n, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def _cut(self, piece: tuple, at: int) -> tuple:
        """The first tokens of a piece; the others wait again."""
        doc, start, ids, n = piece
        self._wait((doc, start + at, ids[at:], n))
        return doc, start, ids[:at], n

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        """Takes a document; whole windows are cut from the front of a long one."""
        n, whole = len(ids), len(ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            self._place([(doc, start, ids[start:start + self.capacity], n)])
        if whole < n:  # a copy, so that a long document does not stay in memory for its end
            self._wait((doc, whole, ids[whole:].copy(), n))

    def fill(self, least: int) -> None:
        """Fills windows while at least that many tokens, and a whole window, wait."""
        while self.tokens >= max(least, self.capacity):
            longest = self.lengths[-1]
            self.counts[longest] -= 1
            taken = closest_fill(self.counts, self.lengths, self.capacity - longest)
            self.counts[longest] += 1
            taken[longest] = taken.get(longest, 0) + 1
            gap = self.capacity - sum(n * c for n, c in taken.items())
            for _ in range(1 if gap else min(self.counts[n] // c for n, c in taken.items())):
                pieces = [self._take(n) for n in sorted(taken, reverse=True) for _ in range(taken[n])]
                if gap:  # every piece left is longer
                    pieces.append(self._cut(self._take(self.lengths[-1]), gap))
                self._place(pieces)

    def finish(self) -> None:
        """Fills all windows that can be filled and splits the rest into powers of two."""
        self.fill(0)
        while self.tokens:
            room, pieces = 1 << self.tokens.bit_length() - 1, []
            while room:
                piece = self._take(self.lengths[-1])
                pieces.append(self._cut(piece, room) if len(piece[2]) > room else piece)
                room -= len(pieces[-1][2])
            self._place(pieces)

    def batch(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [[]] * len(SCHEMA), schema=SCHEMA)


def fill_sequences(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Packs the token ids of all documents into sequences of ``capacity`` tokens.

    Every document ends with ``end_id``, so an empty or null text is one token.
    Each token lies in exactly one piece. A document is cut where it is longer
    than a sequence, and where no pieces that wait fill a sequence exactly. All
    sequences are full, but for at most one of each smaller power of two per
    task. ``capacity`` must be a power of two itself.

    Returns a row per piece: ``doc_id``, ``start`` (the document's tokens before
    it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.
    Repeated rows and rows without an id are packed like any other; other columns
    are ignored, whatever their names. An empty table gives an empty one.

    Nothing is shuffled: a task numbers its sequences within its own range, so a
    task that runs again replaces exactly the rows it had written.
    """
    if capacity < 1 or capacity & capacity - 1:
        raise ValueError("capacity must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        for doc, ids in encoded(batches, tokenizer, end_id):
            packer.add(doc, ids)
            if packer.tokens > WAITING:
                packer.fill(WAITING // 2)
            if len(packer.rows) > 10_000:
                yield packer.batch()
        packer.finish()
        yield packer.batch()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        pack, ", ".join(f"{c} long" for c in SCHEMA.names))
