import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm import best_fit_packing as bp
from tidemark.llm import tokens
from tidemark.llm.token_pieces import token_pieces


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def one_by_one(lengths, capacity):
    """Best-fit decreasing, a document at a time; the number of sequences."""
    gaps = []
    for n in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= n]
        if fits:
            gaps.remove(min(fits))
            gaps.append(min(fits) - n)
        else:
            gaps.append(capacity - n)
    return len(gaps)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80), st.integers(30, 40))
def test_runs_pack_like_single_documents(lengths, capacity):
    placed = bp.best_fit(dict(Counter(lengths)), capacity)
    assert len({p.sequence for p in placed}) <= len(lengths)
    last = 0
    for p in sorted(placed):
        rest = [q.rank for q in placed if q.length == p.length and q.rank > p.rank]
        n = min(rest, default=Counter(lengths)[p.length]) - p.rank
        last = max(last, p.sequence + -(-n // p.per_gap))
    assert last == one_by_one(lengths, capacity)


def test_pack_leaves_no_holes(spark, monkeypatch):
    monkeypatch.setattr(bp, "RANKED", 300)
    rng = random.Random(1)
    rows = [(i, rng.choice([7, 7, 7, rng.randrange(1, 101)]), "x") for i in range(2000)]
    out = bp.pack(spark.createDataFrame(rows, "id long, length int, offset string"), 100).collect()
    assert sorted((r.id, r.length) for r in out) == [r[:2] for r in rows]
    fill = {}
    for r in sorted(out, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 100
    assert len(fill) == one_by_one([r[1] for r in rows], 100)


def test_pack_rejects_what_cannot_fit(spark):
    with pytest.raises(ValueError):
        bp.pack(spark.createDataFrame([(5,), (11,)], "length int"), 10)
    assert bp.pack(spark.createDataFrame([], "length int"), 10).count() == 0


WHITE = st.sampled_from([" ", "  ", "   ", "\n", " \n", "\n ", "\t", " ", "　", "\r\n", ""])
WORD = st.sampled_from(["a", "the", "It's", "é", "12", "½", "x²", "<|endoftext|>", "...", "日本", "'s", "\x1f", "_"])


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(WORD, WHITE), max_size=12), WHITE)
def test_ids_equal_encoding_the_whole_text(pairs, lead):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = lead + "".join(a + b for a, b in pairs)
    whole = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert tokens.Encoder.at(path).encode([text])[0].tolist() == whole


def test_pieces_of_documents(spark, sf0001, vocabulary):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, None), (-2, "")], docs.schema))
    out = token_pieces(docs, vocabulary, most=100).collect()
    plain = Tokenizer.from_file(vocabulary)
    want = {}
    for r in docs.collect():
        ids = np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % 100 or 100
        cuts = [0, *range(first, len(ids) + 1, 100)]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            want[r.doc_id, k] = (a, b - a, zlib.crc32(ids[a:b].tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in out} == want
