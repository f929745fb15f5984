"""Documents as pieces of token ids that fit a sequence."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import Encoder, piece_lengths

#: Rows encoded at once, to bound a worker's memory.
ROWS = 256


def encoded(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id with its token ids, the end id included."""
    encoder = Encoder.at(tokenizer)
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            for doc, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                yield doc, np.append(ids, np.uint32(end_id))


def token_pieces(docs: DataFrame, tokenizer: str, most: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row per piece of each document's token ids, without the ids.

    Every document ends with ``end_id``, so an empty or null text is one
    token. Only documents longer than ``most`` are cut, into pieces of
    ``most`` tokens of which the first may be shorter. Returns ``doc_id``,
    ``piece``, ``start``, ``length`` and ``ids_crc32``, a checksum of the ids
    as little-endian unsigned 32-bit numbers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                            ("length", pa.int64()), ("ids_crc32", pa.int64())])
        for doc, ids in encoded(batches, tokenizer, end_id):
            start = 0
            for k, n in enumerate(piece_lengths(len(ids), most)):
                rows.append((doc, k, start, n, zlib.crc32(ids[start:start + n].tobytes())))
                start += n
            if len(rows) >= 10_000:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")
