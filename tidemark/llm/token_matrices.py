"""Packed matrices of token ids for training.

Every task packs the documents that it reads, block by block, by best-fit
decreasing: a segment tree over the free capacities finds the fullest row that
still holds a piece. Nothing is shuffled, and a block bounds a task's memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.token_pieces import encoded
from tidemark.llm.tokens import piece_lengths

#: Tokens packed together.
BLOCK = 1 << 21
#: Rows handed to Spark at once.
ROWS = 1000
SCHEMA = ("sequence_id long, input_ids binary, position_ids binary, segment_ends array<int>, "
          "doc_ids array<long>, starts array<long>")


class CapacityTree:
    """Rows by free capacity; finds the smallest capacity that is large enough."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: dict[int, list[int]] = defaultdict(list)

    def add(self, capacity: int, row: int) -> None:
        self.rows[capacity].append(row)
        self._change(capacity, 1)

    def _change(self, capacity: int, by: int) -> None:
        at = capacity + self.size
        while at:
            self.count[at] += by
            at >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes and returns (capacity, row) of the best fit, if there is one."""
        at = need + self.size
        while not self.count[at]:
            while at & 1:  # up, until a right neighbour exists
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        capacity = at - self.size
        self._change(capacity, -1)
        return capacity, self.rows[capacity].pop()


def pack_rows(lengths: list[int], width: int) -> list[list[int]]:
    """Best-fit decreasing: for each row, the pieces it holds, in order."""
    tree, rows = CapacityTree(width), []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        capacity, row = tree.take(lengths[piece]) or (width, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        tree.add(capacity - lengths[piece], row)
    return rows


def token_matrices(docs: DataFrame, tokenizer: str, width: int = 2048, end_id: int = 0, id_type: str = "<u2",
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``width`` token ids, ready to be read as a matrix.

    ``input_ids`` and ``position_ids`` are little-endian numbers (``id_type``;
    the type must hold the vocabulary and the width). ``segment_ends`` are the
    cumulative lengths of the row's segments, from 0; position ids restart at
    each; what follows the last is padding with ``end_id``. ``doc_ids`` and
    ``starts`` tell which document a segment is from and how many of its ids
    come before, so that every document can be put together again. Each ends
    with ``end_id``; an empty or null text is that id alone. A table without
    rows gives none.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[tuple[int | None, int, np.ndarray]] = []
        tokens, number = 0, TaskContext.get().partitionId() << 33
        for doc, ids in encoded(batches, tokenizer, end_id):
            start = 0
            for n in piece_lengths(len(ids), width):
                block.append((doc, start, ids[start:start + n].astype(id_type)))
                start += n
            tokens += len(ids)
            if tokens >= BLOCK:
                yield from matrix(block, number)
                number += len(block)  # never fewer than its rows
                block, tokens = [], 0
        if block:
            yield from matrix(block, number)

    def matrix(block: list[tuple[int | None, int, np.ndarray]], number: int) -> Iterator[pa.RecordBatch]:
        rows = pack_rows([len(ids) for _, _, ids in block], width)
        for at in range(0, len(rows), ROWS):
            part = rows[at:at + ROWS]
            ids = np.full((len(part), width), end_id, id_type)
            places = np.zeros((len(part), width), id_type)
            ends = []
            for k, row in enumerate(part):
                end = [0]
                for piece in row:
                    segment = block[piece][2]
                    ids[k, end[-1]:end[-1] + len(segment)] = segment
                    places[k, end[-1]:end[-1] + len(segment)] = np.arange(len(segment))
                    end.append(end[-1] + len(segment))
                ends.append(end)
            yield pa.record_batch({
                "sequence_id": pa.array(range(number + at, number + at + len(part)), pa.int64()),
                "input_ids": pa.array([x.tobytes() for x in ids], pa.binary()),
                "position_ids": pa.array([x.tobytes() for x in places], pa.binary()),
                "segment_ends": pa.array(ends, pa.list_(pa.int32())),
                "doc_ids": pa.array([[block[p][0] for p in row] for row in part], pa.list_(pa.int64())),
                "starts": pa.array([[block[p][1] for p in row] for row in part], pa.list_(pa.int64()))})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(write, SCHEMA)
