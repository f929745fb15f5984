"""Near-duplicate documents by SimHash and a generalised pigeonhole search.

Two 64-bit fingerprints within ``radius`` bits must agree, in at least one of
``m`` parts, up to that part's threshold, whenever the thresholds add up to
``radius - m + 1`` (a threshold of -1 skips the part). Parts hold bits that are
correlated, so that what is frequent is frequent in few parts; every
fingerprint then picks its own thresholds by dynamic programming over the
estimated number of candidates, and so avoids the parts in which its value is
common. Every candidate is verified by its bit distance.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import LOWER, stored
from tidemark.llm.components import components

#: Shingles hashed at once, which bounds the memory of a very long text.
CHUNK = 1 << 16
#: A value of a part is tracked when it holds over 1/COMMON of all fingerprints.
COMMON = 1000
#: Buckets above this size are compared slice against slice in separate tasks.
SLICE = 20_000
#: Bit distances that take as long as sending one row to a bucket.
DISTANCES = 500


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text over its word shingles, as a signed 64-bit number.

    A-Z are lower-cased; words are runs of anything but ASCII white space. A
    bit is set if it is set in over half of the shingles' XXH64 hashes (seed
    42), repeats included. A text with fewer words than a shingle is hashed
    whole; a null, empty or blank text gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    total, votes = 0, np.zeros(64, np.int64)
    while part := list(map(b" ".join, itertools.islice(runs := iter(runs), CHUNK))):
        h = np.fromiter(map(xxhash.xxh64_intdigest, part, itertools.repeat(42)), "<u8", len(part))
        votes += np.unpackbits(h.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Adds ``fingerprint`` (long) to every row."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", fingerprint(F.col(text_col)))


def correlated_parts(prints: DataFrame, parts: int) -> list[list[int]]:
    """Splits the 64 bits into parts of equal size that hold correlated bits."""
    bits = F.transform(F.sequence(F.lit(0), F.lit(63)),
                       lambda i: F.expr("0D") + F.getbit("fingerprint", i))
    corr = Correlation.corr(prints.select(array_to_vector(bits).alias("bits")), "bits").first()[0]
    corr = np.nan_to_num(np.abs(corr.toArray()))
    free, out = set(range(64)), []
    for k in range(parts, 0, -1):
        size = -(-len(free) // k)
        group = [max(free, key=lambda b: (corr[b, list(free)].sum(), -b))]
        while len(group) < size:
            group.append(max(free - {*group}, key=lambda b: (corr[b, group].sum(), -b)))
        free -= {*group}
        out.append(sorted(group))
    return out


def part_values(prints: np.ndarray, bits: list[int]) -> np.ndarray:
    value = np.zeros(len(prints), np.int64)
    for i, b in enumerate(bits):
        value |= (prints >> np.int64(b) & 1) << np.int64(i)
    return value


def flips(width: int, most: int) -> list[np.ndarray]:
    """For each t up to ``most``, the masks that flip exactly t of the bits."""
    return [np.array([sum(1 << b for b in c) for c in itertools.combinations(range(width), t)], np.int64)
            for t in range(most + 1)]


def thresholds(values: list[np.ndarray], common: list[dict[int, int]], usual: list[float],
               masks: list[list[np.ndarray]], radius: int) -> np.ndarray:
    """Threshold of each part (columns) for each fingerprint (rows).

    The cost of a threshold is the number of probes plus the estimated number
    of fingerprints that they meet; dynamic programming over the parts finds
    the cheapest thresholds that add up to ``radius - parts + 1``.
    """
    n, m = len(values[0]), len(values)
    budget = radius + 1  # every threshold raised by one, so that -1 costs nothing
    best, chosen = np.full((budget + 1, n), np.inf), []
    best[0] = 0
    for value, often, rest, flip in zip(values, common, usual, masks):
        keys = np.array(sorted(often) or [-1], np.int64)
        extra = np.array([often.get(int(k), rest) for k in keys]) - rest
        cost = [np.zeros(n)]
        for mask in flip:
            met = np.full(n, len(mask) * (1 + rest))
            for x in mask:
                at = np.minimum(np.searchsorted(keys, value ^ x), len(keys) - 1)
                met += np.where(keys[at] == value ^ x, extra[at], 0)
            cost.append(cost[-1] + met)
        options = np.stack([np.stack([best[b - t] + cost[t] if 0 <= b - t and t < len(cost) else np.full(n, np.inf)
                                      for t in range(budget + 1)]) for b in range(budget + 1)])
        chosen.append(options.argmin(1))
        best = options.min(1)
    out, left = np.empty((n, m), np.int64), np.full(n, budget)
    for i in reversed(range(m)):
        t = chosen[i][left, np.arange(n)]
        out[:, i] = t - 1
        left -= t
    return out


def bucket_links(prints: np.ndarray, probes: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join everything in a bucket within reach of a probe.

    A spanning forest: never more links than members, however many pairs are near.
    """
    links, free, bits = [], np.ones(len(prints), bool), prints.view(np.uint64)
    for seed in np.flatnonzero(probes):
        if not free[seed]:
            continue
        free[seed], front = False, [seed]
        while front:
            at = front.pop()
            rest = np.flatnonzero(free)
            near = rest[np.bitwise_count(bits[rest] ^ bits[at]) <= radius]
            free[near] = False
            front += near.tolist()
            links += [(int(prints[at]), int(prints[x])) for x in near]
    return links


def part_count(n: int, radius: int) -> int:
    """How many parts make the search among ``n`` fingerprints cheapest.

    Fewer parts are wider, so their buckets are smaller, but then some bits must
    be flipped and a fingerprint is sent to many more buckets.
    """
    def cost(parts: int) -> float:
        flipped, width = radius - parts + 1, 64 // parts
        # Flips are cheapest when spread over the parts.
        each = [flipped // parts + (i < flipped % parts) for i in range(parts)]
        sent = sum(math.comb(width, t) for most in each for t in range(most + 1))
        return sent * (DISTANCES + n / 2**width)
    return min(range(min(2, radius + 1), radius + 2), key=cost)


def search_rows(prints: DataFrame, radius: int = 3) -> DataFrame:
    """The buckets (``part``, ``value``, ``pair``) in which each fingerprint is
    compared, and whether it ``asks`` there for others near it.

    Any two fingerprints within ``radius`` bits share a bucket in which one asks.
    """
    n = prints.count()
    parts = part_count(n, radius)
    groups = correlated_parts(prints, parts) if n > 1 else [list(range(i, 64, parts)) for i in range(parts)]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["fingerprint"].to_numpy()
            for i, bits in enumerate(groups):
                yield pa.record_batch({"part": np.full(len(x), i, np.int32), "value": part_values(x, bits)})

    counts = prints.mapInArrow(split, "part int, value long").groupBy("part", "value").count()
    common: list[dict[int, int]] = [{} for _ in groups]
    # At most COMMON values of each part can pass, whatever the size of the table.
    for part, value, count in counts.where(F.col("count") > max(4, n / COMMON)).collect():
        common[part][value] = count
    usual = [n / 2 ** len(bits) for bits in groups]
    most = [radius if len(bits) <= 16 else radius - parts + 1 for bits in groups]
    large = [np.array([v for v, count in often.items() if count > SLICE], np.int64) for often in common]

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Part, value, fingerprint and whether it asks, for every bucket it may be in."""
        masks = [flips(len(bits), min(t, 2)) for bits, t in zip(groups, most)]
        for batch in batches:
            x = batch["fingerprint"].to_numpy()
            values = [part_values(x, bits) for bits in groups]
            allowed = thresholds(values, common, usual, masks, radius)
            for i, value in enumerate(values):
                for t, flip in enumerate(masks[i]):
                    asks = allowed[:, i] >= t
                    for mask in flip:
                        at = slice(None) if mask == 0 else asks
                        if mask and not asks.any():
                            continue
                        yield i, value[at] ^ mask, x[at], asks[at]

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, v, _, asks in visits(batches):
            met = np.intersect1d(v[asks], large[i])
            yield pa.record_batch({"part": np.full(len(met), i, np.int32), "value": met})

    # Very large buckets in which nobody asks are left out.
    idle = large
    if any(len(v) for v in large):
        busy = {(part, value) for part, value in prints.mapInArrow(asked, "part int, value long").distinct().collect()}
        idle = [np.array([v for v in values if (i, v) not in busy], np.int64) for i, values in enumerate(large)]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, v, f, asks in visits(batches):
            if len(idle[i]):
                kept = ~np.isin(v, idle[i])
                v, f, asks = v[kept], f[kept], asks[kept]
            yield from sliced(i, v, f, asks)

    def sliced(i: int, v: np.ndarray, f: np.ndarray, asks: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Rows of a bucket; those of a very large one meet slice by slice."""
        slices = np.array([-(-common[i].get(int(k), 1) // SLICE) for k in v]) if any(
            c > SLICE for c in common[i].values()) else np.ones(len(v), np.int64)
        own = (f * np.int64(0x9E3779B97F4A7C1) >> np.int64(20)) % slices
        for other in range(int(slices.max(initial=0))):
            k = slices > other
            pair = np.minimum(own, other) * 1_000_003 + np.maximum(own, other)
            yield pa.record_batch({"part": np.full(k.sum(), i, np.int32), "value": v[k], "pair": pair[k],
                                   "fingerprint": f[k], "asks": asks[k]})

    return prints.mapInArrow(probe, "part int, value long, pair long, fingerprint long, asks boolean")


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``u``, ``v`` that connect all distinct fingerprints within ``radius``.

    ``prints`` holds distinct values in the long column ``fingerprint``. Two
    fingerprints are connected by the links exactly if a chain of steps of at
    most ``radius`` bits leads from one to the other.
    """
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_buckets(batches):
            key = np.stack([rows[c] for c in ("part", "value", "pair")])
            cuts = np.flatnonzero((np.diff(key) != 0).any(0)) + 1
            links: list[tuple[int, int]] = []
            for a, b in zip([0, *cuts], [*cuts, key.shape[1]]):
                if b - a > 1 and rows["asks"][a:b].any():
                    links += bucket_links(rows["fingerprint"][a:b], rows["asks"][a:b], radius)
            if links:
                u, v = np.array(links, np.int64).T
                yield pa.record_batch({"u": u, "v": v})

    return (search_rows(prints, radius).repartition("part", "value", "pair")
            .sortWithinPartitions("part", "value", "pair").mapInArrow(verify, "u long, v long"))


def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Joins sorted batches so that no bucket is cut between two of them."""
    held: dict[str, np.ndarray] = {}
    for batch in batches:
        rows = {c: batch[c].to_numpy(zero_copy_only=False) for c in batch.schema.names}
        rows = {c: np.concatenate([held[c], v]) for c, v in rows.items()} if held else rows
        same = np.ones(len(rows["part"]), bool)
        for c in ("part", "value", "pair"):
            same &= rows[c] == rows[c][-1:]
        cut = len(same) - int(same[::-1].argmin()) if not same.all() else 0
        if cut:
            yield {c: v[:cut] for c, v in rows.items()}
        held = {c: v[cut:] for c, v in rows.items()}
    if held and len(held["part"]):
        yield held


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, radius: int = 3) -> DataFrame:
    """Groups documents whose fingerprints are linked by steps of ``radius`` bits.

    Returns a row per input row: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest id in its group. Documents without words
    share fingerprint 0 and are linked like any others. Repeated rows and ids
    each give a row; a null id never names a group unless it has no other.
    Equal fingerprints are one node of the search, so a group of copies costs
    no more than one document.
    """
    rows = stored(with_fingerprint(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
                                   "text", shingle).drop("text"), "fingerprints")
    nodes = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    roots = components(near_links(nodes.select("fingerprint"), radius))
    nodes = (nodes.join(roots, nodes["fingerprint"] == roots["node"], "left")
             .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    names = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(nodes.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
