"""Nearest vectors by inner product, through a hierarchical k-means tree.

The tree is grown on a bounded sample; every vector is then filed in a leaf. A
query visits leaves best bin first: a priority queue always opens the node
whose centre is nearest. How many leaves it visits is widened until, for a
sample of calibration queries, enough of the true neighbours lie in them; the
true ones are found by comparing those queries with all vectors. A query whose
leaves hold too few vectors for a full answer goes on to further leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored

#: Vectors held together by one task.
SHELF = 5_000


class Node(NamedTuple):
    centres: np.ndarray
    children: list  # Node, or the number of a leaf


def _kmeans(x: np.ndarray, k: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(8):
        near = (x @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        centres = np.stack([x[near == i].mean(0) if (near == i).any() else centres[i] for i in range(k)])
    return centres, (x @ centres.T - (centres**2).sum(1) / 2).argmax(1)


def grow(x: np.ndarray, leaf: int, branches: int = 8, seed: int = 0) -> tuple[Node, int]:
    """A tree whose leaves hold about ``leaf`` of the sample, and their number."""
    rng, leaves = np.random.default_rng(seed), 0

    def split(x: np.ndarray):
        nonlocal leaves
        if len(x) > leaf:
            centres, near = _kmeans(x, min(branches, max(2, len(x) // leaf + 1)), rng)
            if np.bincount(near).max() < len(x):  # equal vectors cannot be split
                return Node(centres, [split(x[near == i]) for i in range(len(centres))])
        leaves += 1
        return leaves - 1

    root = split(x)
    return (root if isinstance(root, Node) else Node(np.zeros((1, x.shape[1])), [root])), leaves


def file_in_leaves(root: Node, x: np.ndarray) -> np.ndarray:
    out = np.empty(len(x), np.int64)
    todo: list[tuple[object, np.ndarray]] = [(root, np.arange(len(x)))]
    while todo:
        node, rows = todo.pop()
        if not isinstance(node, Node):
            out[rows] = node
        elif len(rows):
            near = (x[rows] @ node.centres.T - (node.centres**2).sum(1) / 2).argmax(1)
            todo += [(child, rows[near == i]) for i, child in enumerate(node.children)]
    return out


def leaves_in_order(root: Node, query: np.ndarray) -> Iterator[int]:
    """Leaves by best-bin-first traversal."""
    queue, tie = [(0.0, 0, root)], 0
    while queue:
        _, _, node = heapq.heappop(queue)
        if not isinstance(node, Node):
            yield node
            continue
        far = ((node.centres - query)**2).sum(1)
        for distance, child in zip(far, node.children):
            tie += 1
            heapq.heappush(queue, (float(distance), tie, child))


def best(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
         seen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its k rows with the largest inner product, ties to the
    smaller id: positions of the queries, positions of the rows, and scores.

    ``seen`` tells which rows (columns) each query may return.
    """
    out = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
    for at in range(0, len(queries), 256):
        rough = queries[at:at + 256] @ x.T
        rough[query_ids[at:at + 256, None] == ids] = -np.inf
        if seen is not None:
            rough[~seen[at:at + 256]] = -np.inf
        last = np.partition(rough, -k, 1)[:, -k] if len(ids) > k else np.full(len(rough), -np.inf)
        # Matrix products of equal rows can differ in the last digits, so what
        # comes near the last place is scored again, each row alike.
        slack = 1e-9 * np.where(np.isfinite(rough), np.abs(rough), 0).max(1, initial=0)
        q, row = np.nonzero((rough >= (last - slack)[:, None]) & (rough > -np.inf))
        score = (x[row] * queries[at + q]).sum(1)
        order = np.lexsort((ids[row], -score, q))
        q, row, score = q[order], row[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        keep = place < k
        out.append((at + q[keep], row[keep], score[keep]))
    return tuple(np.concatenate(c) for c in zip(*out))


def _matrix(batch: pa.RecordBatch | pa.Table, name: str = "vector") -> np.ndarray:
    column = batch[name]
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            leaf_rows: int = 250, sample: int = 20_000, calibration: int = 200, recall: float = 0.95) -> DataFrame:
    """The ``k`` nearest other vectors of every row for which ``is_query`` holds.

    Nearness is the inner product in double precision. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``. Ties go to the smaller id.
    Vectors that are null, empty, zero, or hold null or non-finite components
    take no part, nor do rows without an id. Vectors are compared with those of
    the same length, each length in a search of its own. ``sample`` bounds the vectors that shape the tree and
    ``calibration`` the queries that set the number of leaves to visit; all
    vectors are indexed and searched.
    """
    x = F.col(vector_col).cast("array<double>")
    usable = (F.size(x) > 0) & F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v)) & F.exists(x, lambda v: v != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), x.alias("vector"), is_query.alias("asks")).where(
        F.col("id").isNotNull()).where(F.coalesce(usable, F.lit(False)))
    rows = stored(rows.withColumn("asks", F.coalesce("asks", F.lit(False))), "vectors")
    norm = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)
    lengths = (rows.groupBy(F.size("vector").alias("size"))
               .agg(F.count("*").alias("n"), F.max(norm).alias("longest"), F.max("asks").alias("asks"))
               .where("asks and n > 1").orderBy("size").collect())
    found = [_nearest_of_length(rows.where(F.size("vector") == x["size"]), x["n"], x["size"], x["longest"], k,
                                leaf_rows, sample, calibration, recall) for x in lengths]
    empty = "query_id long, rank int, vec_id long, score double"
    return reduce(DataFrame.unionByName, found) if found else vectors.sparkSession.createDataFrame([], empty)


def _nearest_of_length(rows: DataFrame, n: int, size: int, longest: float, k: int, leaf_rows: int, sample: int,
                       calibration: int, recall: float) -> DataFrame:
    """The search among ``n`` vectors of ``size`` components and a squared norm of at most ``longest``."""
    def lifted(x: np.ndarray) -> np.ndarray:
        """One more dimension makes all norms equal: nearest is then largest product."""
        return np.c_[x, np.sqrt(np.maximum(longest - (x**2).sum(1), 0))]

    def drawn(df: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
        table = df.orderBy(F.xxhash64("id"), "id").select("id", "vector").limit(most).toArrow()
        return table["id"].to_numpy(), _matrix(table) if len(table) else np.zeros((0, size))

    root, leaves = grow(lifted(drawn(rows, sample)[1]), max(1, round(leaf_rows * min(1, sample / n))))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                yield pa.record_batch({"leaf": file_in_leaves(root, lifted(x)), "id": batch["id"],
                                       "vector": batch["vector"], "asks": batch["asks"]})

    filed = stored(rows.mapInArrow(file, "leaf long, id long, vector array<double>, asks boolean"), "leaves")
    known, known_x = drawn(rows.where("asks"), calibration)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, x, leaf = batch["id"].to_numpy(), _matrix(batch), batch["leaf"].to_numpy()
            q, row, score = best(ids, x, known, known_x, k)
            yield pa.record_batch({"query_id": known[q], "vec_id": ids[row], "score": score, "leaf": leaf[row]})

    true = top(filed.mapInArrow(exact, "query_id long, vec_id long, score double, leaf long"), k).toPandas()
    order = {int(q): {leaf: i for i, leaf in enumerate(leaves_in_order(root, np.append(v, 0)))}
             for q, v in zip(known, known_x)}
    places = np.sort([order[q][leaf] for q, leaf in zip(true["query_id"], true["leaf"])])
    visits = int(places[min(len(places) - 1, int(np.ceil(recall * len(places))))]) + 1 if len(places) else 1
    # Neighbouring leaves share a shelf; a leaf that overflows it fills several.
    # There is at most one count per leaf of the tree.
    counts = np.zeros(leaves, np.int64)
    for leaf, count in filed.groupBy("leaf").count().collect():
        counts[leaf] = count
    shelves, parts, shelf, used = np.zeros(leaves, np.int64), np.ones(leaves, np.int64), 0, 0
    for leaf, count in enumerate(counts):
        if used and used + count > SHELF:
            shelf, used = shelf + 1, 0
        shelves[leaf], parts[leaf] = shelf, max(1, -(-count // SHELF))
        shelf, used = (shelf + parts[leaf], 0) if parts[leaf] > 1 else (shelf, used + count)

    def shelve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, ids = batch["leaf"].to_numpy(), batch["id"].to_numpy()
            yield pa.record_batch({"shelf": shelves[leaf] + ids % parts[leaf], "leaf": leaf, "id": ids,
                                   "vector": batch["vector"]})

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for q, v, x in zip(batch["id"].to_pylist(), batch["vector"].to_pylist(), _matrix(batch) if batch.num_rows else []):
                asked: dict[int, list[int]] = {}
                met = 0
                for place, leaf in enumerate(leaves_in_order(root, np.append(x, 0))):
                    if place >= visits and met > k:  # k others and the query itself
                        break
                    met += counts[leaf]
                    for part in range(parts[leaf]):
                        asked.setdefault(int(shelves[leaf]) + part, []).append(leaf)
                rows += [(on, q, v, seen) for on, seen in asked.items()]
            if rows:
                types = pa.int64(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.int64())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      names=["shelf", "id", "vector", "leaves"])

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own, at = np.unique(held["leaf"], return_inverse=True)
        seen = np.stack([np.isin(own, wanted) for wanted in asked["leaves"]])[:, at]
        ids, queries = held["id"].to_numpy(), asked["id"].to_numpy()
        q, row, score = best(ids, np.stack(held["vector"].to_numpy()), queries, np.stack(asked["vector"].to_numpy()), k, seen)
        return pd.DataFrame({"query_id": queries[q], "vec_id": ids[row], "score": score})

    held = filed.mapInArrow(shelve, "shelf long, leaf long, id long, vector array<double>")
    asked = filed.where("asks").select("id", "vector").mapInArrow(
        ask, "shelf long, id long, vector array<double>, leaves array<long>")
    found = asked.groupBy("shelf").cogroup(held.groupBy("shelf")).applyInPandas(
        compare, "query_id long, vec_id long, score double")
    return top(found, k).select("query_id", "rank", "vec_id", "score")


def top(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
