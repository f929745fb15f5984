import re

import pytest

from tidemark.llm.source_mixing import mix, source_targets

WEIGHTS, SHARE, MOST = (3, 1, 2), 1.5, 2.0


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    left, full = SHARE * sum(sizes.values()), set()
    while True:
        spare = left - sum(MOST * sizes[s] for s in full)
        level = {s: spare * weight[s] / sum(weight[x] for x in names if x not in full)
                 for s in names if s not in full}
        above = {s for s in level if level[s] > MOST * sizes[s]}
        if not above:
            return {s: MOST * sizes[s] if s in full else level[s] for s in names}
        full |= above


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"b": 5, "a": 1000, None: 40, "é": 0}, {"x": 7},
    {f"s{i}": (i * 37) % 101 for i in range(30)}, {None: 10, "A": 90, "a": 30}])
def test_targets_equal_repeated_sharing(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(frame).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def test_mix_reaches_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = mix(docs).collect()
    sizes = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        taken = sum(r.copies * r["size"] for r in own)
        assert abs(taken - own[0].target) <= max(r["size"] for r in own)
        assert max(r.copies for r in own) - min(r.copies for r in own) <= 1
        assert max(r.copies for r in own) <= 2
    assert sorted(rows) == sorted(mix(docs.repartition(5)).collect())


def test_mix_odd_rows(spark):
    rows = [(1, "a b c", None), (1, "a b c", None), (2, None, "x"), (3, "", "x"), (4, "d " * 500, "y"), (None, "e", "y")]
    docs = spark.createDataFrame([(*r, 5, 6) for r in rows],
                                 "doc_id long, text string, source string, size int, h int")
    out = mix(docs).collect()
    assert len(out) == 6 and all(0 <= r.copies <= 2 for r in out)
    assert {r.target for r in out if r.source == "x"} == {0.0}
    assert mix(docs.limit(0)).count() == 0
