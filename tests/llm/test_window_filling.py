import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm import window_filling as wf


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 7), max_size=8), st.integers(0, 90))
def test_no_selection_comes_closer(counts, room):
    taken = wf.closest_fill(counts, sorted(counts), room)
    assert all(0 < c <= counts[n] for n, c in taken.items())
    sums = {0}
    for n, c in counts.items():
        sums |= {s + n * k for s in sums for k in range(c + 1)}
    assert sum(n * c for n, c in taken.items()) == max(s for s in sums if s <= room)


def check(rows, texts, capacity):
    """Every token lies in one piece, and windows have no holes. Returns the windows' sizes."""
    pieces, fill = {}, {}
    for doc, start, length, crc, n, _, _ in rows:
        assert crc == zlib.crc32(texts[doc][start:start + length].tobytes())
        assert n == len(texts[doc]) and length > 0
        pieces.setdefault(doc, []).append((start, length))
    for doc, ids in texts.items():
        at = 0
        for start, length in sorted(pieces[doc]):
            assert start == at
            at += length
        assert at == len(ids)
    for row in sorted(rows, key=lambda r: r[5:]):
        assert row[6] == fill.get(row[5], 0)
        fill[row[5]] = row[6] + row[2]
    assert max(fill.values(), default=0) <= capacity
    return sorted(fill.values())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 100), max_size=60), st.sampled_from([1, 8, 32, 64]), st.integers(0, 300))
def test_only_the_last_windows_are_short(lengths, capacity, waiting):
    texts = {i: np.arange(n, dtype=np.uint32) + i for i, n in enumerate(lengths)}
    packer = wf.Packer(capacity)
    for doc, ids in texts.items():
        packer.add(doc, ids)
        if packer.tokens > waiting:
            packer.fill(waiting // 2)
    packer.finish()
    short = [n for n in check(packer.rows, texts, capacity) if n < capacity]
    assert short == sorted({1 << k for k in range(8) if sum(short) >> k & 1})


def test_few_documents_are_cut():
    rng = random.Random(3)
    texts = {i: np.zeros(min(int(rng.lognormvariate(5, 1)) + 1, 1024), np.uint32) for i in range(20_000)}
    packer = wf.Packer(1024)
    for doc, ids in texts.items():
        packer.add(doc, ids)
    packer.finish()
    assert len(packer.rows) < len(texts) * 1.001


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(wf, "WAITING", 200)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = [(0, None, "x"), (1, "", "x"), (2, "word " * 500, None), *[(i, "some é words " * (i % 9), "x") for i in range(3, 90)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    texts = {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], np.uint32) for i, t, _ in rows}
    out = [tuple(r) for r in wf.fill_sequences(docs.repartition(3), path, 64).collect()]
    sizes = check(out, texts, 64)
    assert all(n & n - 1 == 0 for n in sizes) and sum(n < 64 for n in sizes) <= 18
    assert wf.fill_sequences(docs.limit(0), path, 64).count() == 0
    twice = spark.createDataFrame([(None, "a b c"), (None, "a b c")], "doc_id long, text string")
    assert {r.doc_tokens for r in wf.fill_sequences(twice, path, 64).collect()} == {4}
    with pytest.raises(ValueError):
        wf.fill_sequences(docs, path, 1000)
