import hashlib
import random
from collections import Counter

import pytest

from tidemark.llm import repeated_spans as rs


def plain(texts, length):
    """Spans cut from each text, by counting every string."""
    count = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if count[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append(bytes(c for c, g in zip(t, gone) if not g))
    return out


def made_up_corpus(rng, n):
    """Texts made up for the test: copies, edited copies, shared passages, loops."""
    new = lambda k: "".join(rng.choice("abcdeé \n") for _ in range(k))
    shared = [new(rng.randrange(20, 200)) for _ in range(4)]
    texts = []
    for _ in range(n):
        kind = rng.random()
        if kind < 0.3 and texts:
            t = list(rng.choice(texts))
            for _ in range(rng.randrange(4)):
                t[rng.randrange(len(t)):][:1] = []
                t.insert(rng.randrange(len(t) + 1), "X")
            texts.append("".join(t))
        elif kind < 0.6:
            texts.append(new(rng.randrange(60)) + rng.choice(shared) + new(rng.randrange(60)))
        elif kind < 0.7:
            texts.append(rng.choice(["ab", "q", "xyz" * 9]) * rng.randrange(1, 60) + "!")
        else:
            texts.append(new(rng.randrange(1, 400)))
    return texts


@pytest.mark.parametrize("seed,length", [(1, 40), (2, 41), (3, 7), (4, 100), (5, 2)])
def test_equals_counting_every_string(spark, monkeypatch, seed, length):
    texts = made_up_corpus(random.Random(seed), 150)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    out = {r.doc_id: r for r in rs.remove_repeats(docs, length=length).collect()}
    want = plain([t.encode() for t in texts], length)
    assert [bytes(out[i].kept) for i in range(len(texts))] == want
    for i, t in enumerate(texts):
        assert sum(s.end - s.start for s in out[i].spans) == len(t.encode()) - len(want[i])


def test_long_text_is_cut_in_pieces(monkeypatch):
    monkeypatch.setattr(rs, "CHUNK", 500)
    monkeypatch.setattr(rs.Hasher, "tables", ())
    rng = random.Random(0)
    text = bytes(rng.choice(b"abc") for _ in range(2300))
    pieces = [(d, o, x) for docs, offs, data in rs._pieces(iter([(1, b""), (2, text), (3, b"abc")]), 50)
              for d, o, x in zip(docs, offs, data)]
    starts = [o + i for d, o, x in pieces if d == 2 for i in range(len(x) - 49)]
    assert starts == list(range(len(text) - 49))
    assert all(text[o:o + len(x)] == x for d, o, x in pieces if d == 2)
    monkeypatch.undo()
    rs.Hasher.tables = ()


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "x" * 900, 0), (4, "é" * 250, 1), (5, "y" * 400, 0), (None, "y" * 400, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first int")
    out = {r.doc_id: r for r in rs.remove_repeats(docs, keep="sha256").collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert {k: r.kept == empty for k, r in out.items()} == {1: True, 2: True, 3: True, 4: True, 5: False}
    assert rs.remove_repeats(docs.limit(0)).count() == 0


def test_text_keeps_only_whole_characters():
    text = "éab".encode() * 2
    assert rs.KEPT["text"](rs.cut_spans(text, rs.np.array([1]), rs.np.array([1]), 4)[0]) == "ab"
