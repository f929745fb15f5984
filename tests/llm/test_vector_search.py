import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.vector_search import nearest


def brute_force(vectors, k):
    ids = np.array(sorted(vectors))
    x = np.array([vectors[i] for i in ids], np.float64)
    out = {}
    for q in ids[ids % 20 == 0]:
        score = (x * np.array(vectors[q], np.float64)).sum(1)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:k]
        out[int(q)] = [(int(ids[i]), score[i]) for i in order]
    return out


def test_recall_on_a_folder(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    got = {}
    for r in nearest(rows, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = brute_force({r.vec_id: r.embedding for r in rows.collect()}, 20)
    assert got.keys() == want.keys() and {len(v) for v in got.values()} == {20}
    found = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]
    assert np.mean(found) >= 0.9
    for q, row in got.items():
        assert row == sorted(row, key=lambda r: (-r[1], r[0]))


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [3.0, 1.0]),
            (7, [1.0, 0.0]), (6, [1.0, 0.0]), (8, [float("inf"), 1.0]), (9, []), (None, [1.0, 1.0]), (20, [-1.0, 5.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, leaf int")
    out = nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in out] == [
        (0, 1, 5, 3.0), (0, 2, 6, 1.0), (0, 3, 7, 1.0), (0, 4, 20, -1.0),
        (20, 1, 5, 2.0), (20, 2, 0, -1.0), (20, 3, 6, -1.0), (20, 4, 7, -1.0)]
    assert nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_small_clusters_get_full_answers(spark):
    rng = np.random.default_rng(3)
    sizes = [100] * 20 + [4] * 5
    centres = rng.normal(size=(len(sizes), 16))
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    x = np.repeat(centres, sizes, 0) + rng.normal(size=(sum(sizes), 16)) * 0.001
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    out = nearest(table, F.col("vec_id") % 4 == 0, leaf_rows=100).groupBy("query_id").count().collect()
    assert len(out) == len(x) // 4 and {r["count"] for r in out} == {20}


def test_each_length_is_searched(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [1.0, 1.0]), (20, [1.0, 0.0, 1.0]), (3, [0.0, 1.0, 2.0]),
            (40, [1.0, 1.0, 1.0, 1.0])]
    out = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0)
    assert [tuple(r) for r in out.orderBy("query_id", "rank").collect()] == [(0, 1, 1, 2.0), (0, 2, 2, 1.0), (20, 1, 3, 2.0)]


def test_crowded_leaf_is_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.vector_search.SHELF", 50)
    vectors = {i: [1.0, 2.0] if i % 3 else [float(i % 7), 1.0] for i in range(400)}
    out = {}
    for r in nearest(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"),
                     F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = brute_force(vectors, 20)
    assert np.mean([len({*out[q]} & {*want[q]}) / 20 for q in want]) == pytest.approx(1, abs=0.05)
