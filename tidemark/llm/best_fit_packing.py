"""Best-fit packing of token sequences in bulk-synchronous rounds.

Documents of one length are interchangeable, and so are gaps of one size.
Each round takes the longest documents left, finds for them the smallest gap
that holds them (the successor in the sorted gaps), gives conflicting
documents their gaps by rank, and updates the gaps. A round moves whole runs
of equal documents into runs of equal gaps, so the state is a table of sizes
that ``capacity`` bounds, whatever the number of documents. Spark counts the
documents by length, ranks them within their length in parallel, and looks up
the place that belongs to each rank.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored

#: Pieces that are ranked together by one task.
RANKED = 100_000


class Placement(NamedTuple):
    """Documents of one length, from one rank on: ``per_gap`` to each sequence."""

    length: int
    rank: int
    sequence: int
    offset: int
    per_gap: int


def best_fit(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Places counts[length] documents of each length, longest first.

    The same packing as best-fit decreasing over single documents.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size left -> runs of (first sequence, number)
    sizes: list[int] = []  # the sizes that have gaps, sorted
    out, sequences = [], 0

    def leave(size: int, first: int, number: int) -> None:
        if size and number:
            if size not in gaps:
                bisect.insort(sizes, size)
            gaps.setdefault(size, []).append((first, number))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, number = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[at]
            else:
                size, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            each = size // length
            full = min(number, left // each)
            if full:
                out.append(Placement(length, rank, first, capacity - size, each))
                leave(size - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < number and left:  # the last documents of this length share one gap
                out.append(Placement(length, rank, first + full, capacity - size, left))
                leave(size - left * length, first + full, 1)
                leave(size, first + full + 1, number - full - 1)
                rank, left = rank + left, 0
            else:
                leave(size, first + full, number - full)
    return out


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to every row.

    Each row is a piece of 1 to ``capacity`` tokens; a longer, empty or null
    length raises an error. Sequences are filled from offset 0 without gaps.
    Any other columns pass through; columns of the two new names are replaced.
    Repeated rows are packed one by one.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    n = pieces.count()
    # The part only spreads the ranking of one length over tasks.
    part = F.pmod(F.xxhash64(*[F.col(c) for c, t in pieces.dtypes if not t.startswith("map")]),
                  F.lit(n // RANKED + 1))
    parts = stored(pieces.groupBy(F.col(length_col).alias("l"), part.alias("p")).count(), "length-counts")
    # At most ``capacity`` rows.
    counts = {r.l: r.n for r in parts.groupBy("l").agg(F.sum("count").alias("n")).collect()}
    if any(length is None or not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    placed = sorted(best_fit(counts, capacity))
    before = parts.withColumn("before", F.sum("count").over(Window.partitionBy("l").orderBy("p")) - F.col("count"))
    rank = F.row_number().over(Window.partitionBy(length_col, "_part").orderBy(F.lit(0))) - 1
    ranked = (pieces.withColumn("_part", part).withColumn("_rank", rank.cast("long"))
              .join(before.drop("count"), (F.col(length_col) == F.col("l")) & (F.col("_part") == F.col("p")))
              .withColumn("_rank", F.col("_rank") + F.col("before")).drop("l", "p", "before", "_part"))
    table = np.array(placed, np.int64).reshape(-1, len(Placement._fields))
    scale = np.int64(n + 1)
    keys = table[:, 0] * scale + table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, ranks = batch[length_col].to_numpy().astype(np.int64), batch["_rank"].to_numpy()
            row = table[np.searchsorted(keys, length * scale + ranks, "right") - 1]
            step, slot = np.divmod(ranks - row[:, 1], row[:, 4])
            kept = {c: batch[c] for c in batch.schema.names if c != "_rank"}
            yield pa.record_batch(kept | {"sequence_id": row[:, 2] + step, "offset": row[:, 3] + slot * length})

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")
