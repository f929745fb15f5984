"""Removing every long string that occurs more than once in a corpus.

A suffix array would put equal strings side by side, but it needs many bytes
of work space for each byte of text. Here only a bounded sample of suffixes is
compared, one bucket at a time, and long ties are resolved by ranks (hashes)
of fixed stretches that cover whatever the compared strings share:

1. Each string of ``length`` bytes is represented by its anchor, the sampled
   position in it whose next ``ANCHOR`` bytes hash lowest. Equal strings have
   equal anchors, so a string repeats only inside its anchor's bucket.
   Neighbouring strings mostly share an anchor and are handled as one run.
2. A bucket with one member holds no repeat. A run whose whole text occurs
   twice repeats as a whole. Only runs in between are cut, into blocks of
   ``BLOCK`` strings and then into single strings, and judged the same way.

No step gathers a bucket: all of them count hashes, combined before the
shuffle. What is counted covers the whole corpus, and nothing is capped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored

#: Most bytes that name a bucket (half of the string length, if that is less).
ANCHOR = 200
#: Strings in a block of the second pass.
BLOCK = 8
#: Bytes of text hashed at once.
CHUNK = 1 << 21

RUN = "key long, tag long, doc long, first int, last int, anchor int"
#: What is returned of the parts of a text that stay.
KEPT = {"bytes": b"".join,
        "text": lambda parts: "".join(x.decode("utf-8", "ignore") for x in parts),
        "sha256": lambda parts: hashlib.sha256(b"".join(parts)).hexdigest()}
PLACE = ("doc", "first", "last", "anchor")
_MASK = np.uint64((1 << 22) - 1)


def _power_table(base: int) -> np.ndarray:
    table = np.full(2 * CHUNK + 1, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def _mixed(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hasher:
    """Hashes of any stretch of a text from running sums, modulo 2^64."""

    tables: tuple[np.ndarray, ...] = ()

    def __init__(self, data: bytes | np.ndarray):
        if not Hasher.tables:
            base = 0x9E3779B97F4A7C15
            codes = np.random.default_rng(7).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
            Hasher.tables = codes, _power_table(base), _power_table(pow(base, -1, 1 << 64))
        codes, self.up, down = Hasher.tables
        self.data = np.frombuffer(data, np.uint8)
        self.sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(codes[self.data] * down[:len(self.data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.up[start] + (end - start).astype(np.uint64))


def anchor_runs(text: Hasher, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor: first, last and anchor.

    ``ends`` gives for each byte where its document ends.
    """
    n, size = len(text.data), min(ANCHOR, length // 2 + 1)
    wide = length - size + 1
    if n < length:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(n - size + 1)
    # The order of hashes decides; equal ones go to the leftmost position.
    order = text.of(at, at + size) & ~_MASK | at.astype(np.uint64)
    rows = np.full(-(-len(order) // wide) * wide, np.uint64(2**64 - 1))
    rows[:len(order)] = order
    rows = rows.reshape(-1, wide)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    starts = np.arange(n - length + 1)
    least = np.minimum(behind[starts], ahead[starts + wide - 1])
    starts = starts[starts + length <= ends[:len(starts)]]
    anchor = (least[starts] & _MASK).astype(np.int64)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3
    cut = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(starts) != 1)) + 1
    head, tail = np.r_[0, cut], np.r_[cut, len(starts)] - 1
    return starts[head], starts[tail], anchor[head]


def _pieces(texts: Iterator[tuple[int, bytes]], length: int) -> Iterator[tuple[list, list, list]]:
    """Documents joined up to CHUNK bytes; longer ones in overlapping pieces."""
    docs, offsets, data, size = [], [], [], 0
    for doc, text in texts:
        for start in range(0, max(1, len(text) - length + 1), CHUNK):
            piece = text[start:start + CHUNK + length - 1]
            if size and size + len(piece) > CHUNK:
                yield docs, offsets, data
                docs, offsets, data, size = [], [], [], 0
            docs.append(doc)
            offsets.append(start)
            data.append(piece)
            size += len(piece)
    if docs:
        yield docs, offsets, data


def _run_rows(key, tag, doc, first, last, anchor) -> pa.RecordBatch:
    cast = lambda x: np.ascontiguousarray(x).view(np.int64)
    return pa.record_batch({"key": cast(key), "tag": cast(tag), "doc": doc, "first": first.astype(np.int32),
                            "last": last.astype(np.int32), "anchor": anchor.astype(np.int32)})


def _first_runs(length: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = ((d, t or b"") for b in batches for d, t in zip(b["doc"].to_pylist(), b["text"].to_pylist()))
        size = min(ANCHOR, length // 2 + 1)
        for docs, offsets, data in _pieces(texts, length):
            sizes = np.array([len(x) for x in data])
            ends = np.cumsum(sizes)
            text = Hasher(b"".join(data))
            first, last, anchor = anchor_runs(text, np.repeat(ends, sizes), length)
            if len(first):
                piece = np.searchsorted(ends, first, "right")
                shift = np.array(offsets)[piece] - (ends - sizes)[piece]
                tag = _mixed(text.of(first, last + length) + (anchor - first).astype(np.uint64))
                yield _run_rows(text.of(anchor, anchor + size), tag, np.array(docs, np.int64)[piece],
                                first + shift, last + shift, anchor + shift)
    return runs


def _finer(text: bytes, first: np.ndarray, last: np.ndarray, anchor: np.ndarray, length: int, step: int):
    """Cuts runs into blocks of ``step`` starts, counted from the anchor.

    The key of a block hashes what all its strings share, also where the run
    ends inside the block, so that equal strings always meet.
    """
    low, high = (anchor - last) // step, (anchor - first) // step
    n = high - low + 1
    run = np.repeat(np.arange(len(first)), n)
    block = np.repeat(high, n) - (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
    at = anchor[run]
    begin, end = at - block * step - step + 1, at - block * step
    a, b = np.maximum(begin, first[run]), np.minimum(end, last[run])
    base = int(a.min())
    out_key, out_tag = np.empty(len(a), np.uint64), np.empty(len(a), np.uint64)
    for k in range(base, int(b.max()) + 1, CHUNK // 2):  # a very long text in pieces
        own = (a >= k) & (a < k + CHUNK // 2)
        if own.any():
            # A block's shared bytes begin at most ``step`` bytes off its starts.
            shift = max(0, k - step)
            part = Hasher(text[shift:k + CHUNK // 2 + length + 2 * step])
            out_key[own] = part.of(end[own] - shift, begin[own] - shift + length)
            out_tag[own] = _mixed(part.of(a[own] - shift, b[own] - shift + length) + (at - a)[own].astype(np.uint64))
    # Where a block lies from its anchor belongs to its identity.
    return _mixed(out_key + block.astype(np.uint64)), out_tag, a, b, at


def _judged(runs: DataFrame) -> DataFrame:
    """The runs of buckets with two or more members, with two flags.

    ``repeats``: the whole run occurs elsewhere. ``cut``: to be compared again
    in finer pieces, as parts of it may repeat, or as it stands for all its
    copies where others in the bucket may share a part with them.
    """
    # Both sides of each join are plain tables, so that Spark can split a
    # partition that one very common string fills.
    runs = stored(runs, "runs")
    keys = (runs.groupBy("key").agg(F.count("*").alias("n"), F.min("tag").alias("a"), F.max("tag").alias("b"))
            .where("n > 1").select("key", F.expr("a <> b").alias("differ")))
    shared = stored(runs.join(stored(keys, "shared-keys"), "key"), "shared-runs")
    tags = shared.groupBy("key", "tag").agg((F.count("*") > 1).alias("repeats"), F.min("doc").alias("witness"))
    return shared.join(stored(tags, "shared-tags"), ["key", "tag"]).select(
        *PLACE, "repeats", F.expr("differ and (not repeats or witness = doc)").alias("cut"))


def _by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("doc").agg(F.collect_list(F.struct("first", "last", "anchor", "repeats", "cut")).alias("runs"))


def cut_spans(text: bytes, first: np.ndarray, last: np.ndarray, length: int) -> tuple[list[bytes], list[tuple[int, int]]]:
    """What is left without the strings that start in the given ranges, and the spans cut."""
    spans: list[tuple[int, int]] = []
    for k in np.argsort(first, kind="stable"):
        a, b = int(first[k]), int(last[k]) + length
        if spans and a <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(b, spans[-1][1])
        else:
            spans.append((a, b))
    edges = [0, *(x for span in spans for x in span), len(text)]
    return [text[a:b] for a, b in zip(edges[::2], edges[1::2])], spans


def _columns(runs: pa.ListScalar) -> tuple[np.ndarray, ...]:
    rows = runs.values
    if rows is None:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, bool),) * 2
    return (*(rows.field(c).to_numpy().astype(np.int64) for c in ("first", "last", "anchor")),
            *(rows.field(c).to_numpy(zero_copy_only=False) for c in ("repeats", "cut")))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                   keep: str = "bytes") -> DataFrame:
    """Cuts every byte covered by a string of ``length`` bytes that occurs twice.

    Texts are their UTF-8 bytes; strings lie within one document and may repeat
    within it or overlap. All occurrences are cut, judged on the input.

    Returns a row per document: ``doc_id``, ``n_bytes``, ``spans`` (start and
    end of each cut, in order) and ``kept``. A cut can fall inside a character;
    with ``keep="bytes"`` its other bytes stay, with ``keep="text"`` the result
    is a string without them, and ``keep="sha256"`` gives only the digest of
    the remaining bytes as lower-case hex. Null and short texts lose nothing. Ids must be unique; a row
    with a null id is left out.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"),
                        F.col(text_col).cast("binary").alias("text")).where("doc is not null")
    found = _by_document(_judged(texts.mapInArrow(_first_runs(length), RUN)))
    result = "doc long, n_bytes long, spans array<struct<start:int,end:int>>, kept " + ("binary" if keep == "bytes" else "string")

    def finished(doc: int, text: bytes, first: np.ndarray, last: np.ndarray) -> dict:
        left, spans = cut_spans(text, first, last, length)
        kept = KEPT[keep](left)
        return {"doc": doc, "n_bytes": len(text), "spans": [{"start": a, "end": b} for a, b in spans],
                "kept": kept}

    kind = pa.binary() if keep == "bytes" else pa.string()
    schema = pa.schema([("doc", pa.int64()), ("n_bytes", pa.int64()),
                        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("kept", kind)])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finishes documents without open runs; passes the others on with their text."""
        fields = [*schema, pa.field("text", pa.binary()), pa.field("runs", runs_type)]
        for batch in batches:
            rows = []
            for doc, text, runs in zip(batch["doc"].to_pylist(), batch["text"], batch["runs"]):
                first, last, _, _, cut = _columns(runs)
                raw = text.as_py() or b""
                if not cut.any():
                    rows.append(finished(doc, raw, first, last))
                else:
                    rows.append({"doc": doc, "text": raw, "runs": runs.as_py()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    runs_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("anchor", pa.int32()),
                                    ("repeats", pa.bool_()), ("cut", pa.bool_())]))
    runs_ddl = "runs array<struct<first:int,last:int,anchor:int,repeats:boolean,cut:boolean>>"
    halfway = stored(texts.join(found, "doc", "left").mapInArrow(settle, f"{result}, text binary, {runs_ddl}"), "settled")
    open_docs, closed = halfway.where("runs is not null"), halfway.where("runs is null").drop("text", "runs")

    def cut_finer(step: int):
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for doc, text, runs in zip(batch["doc"].to_pylist(), batch["text"], batch["runs"]):
                    first, last, anchor, _, again = _columns(runs)
                    if again.any():
                        key, tag, a, b, at = _finer(text.as_py(), first[again], last[again], anchor[again], length, step)
                        yield _run_rows(key, tag, np.full(len(a), doc), a, b, at)
        return cut

    blocks = _judged(open_docs.select("doc", "text", "runs").mapInArrow(cut_finer(BLOCK), RUN))
    blocks = stored(blocks, "blocks")
    left = open_docs.select("doc", "text").join(_by_document(blocks.where("cut")), "doc")
    single = _judged(left.mapInArrow(cut_finer(1), RUN)).where("repeats")
    more = _by_document(blocks.where("repeats").unionByName(single)).withColumnRenamed("runs", "more")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, runs, extra in zip(batch["doc"].to_pylist(), batch["text"], batch["runs"], batch["more"]):
                first, last, _, repeats, _ = _columns(runs)
                more_first, more_last, *_ = _columns(extra)
                rows.append(finished(doc, text.as_py(), np.r_[first[repeats], more_first], np.r_[last[repeats], more_last]))
            yield pa.RecordBatch.from_pylist(rows, schema)

    late = open_docs.select("doc", "text", "runs").join(more, "doc", "left").mapInArrow(finish, result)
    return closed.unionByName(late).withColumnRenamed("doc", "doc_id")
