import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import word_runs as wr


def plain_runs(words, shortest):
    """All runs by comparing the sequence with itself at every distance."""
    runs, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(shortest, 2 * period):
                runs.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted(((s, length, p) for (s, length), p in runs.items()), key=lambda r: (r[0], r[2]))


piece = st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=9), st.integers(1, 9))


@settings(max_examples=400, deadline=None)
@given(st.lists(piece, max_size=7), st.sampled_from([2, 3, 4, 7, 12]))
def test_equals_comparing_at_every_distance(pieces, shortest):
    words = [w for part, times in pieces for w in part * times]
    assert wr.periodic_runs(np.array(words, np.int64), shortest) == plain_runs(words, shortest)


def test_runs_within_runs():
    rng = random.Random(5)
    for _ in range(40):
        inner = [rng.randrange(3) for _ in range(rng.randrange(1, 5))]
        outer = inner * rng.randrange(2, 9) + [rng.randrange(50) for _ in range(rng.randrange(12))]
        words = [rng.randrange(9) for _ in range(9)] + outer * rng.randrange(1, 5) + inner * 7
        assert wr.periodic_runs(np.array(words, np.int64)) == plain_runs(words, 12)


def test_one_word_many_times_is_one_run():
    assert wr.periodic_runs(np.zeros(30_000, np.int64)) == [(0, 30_000, 1)]


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(wr, "ROWS", 3)
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n\t", "x"), (4, "buy now " * 20, None), (5, "a\xa0b é " * 9 + "end", "x"),
            (None, "la " * 12, "x"), (6, "once upon a time there was a word and then another one " * 2, "x"),
            (4, "buy now " * 20, None), (7, "eleven " * 11, "x"), (8, "A a " * 6, "x")]
    out = wr.word_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2))
    want = []
    for doc, text, _ in rows:
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = plain_runs(words, 12)
        want.append((doc, len(words), [tuple(r) for r in runs], collapsed(words, runs)))
    key = lambda r: (r[0] or 0, r[1])
    assert sorted([(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in out.collect()], key=key) == sorted(want, key=key)


def test_digest_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "spam " * 40)], "doc_id long, text string")
    assert wr.word_runs(docs, keep="sha256").first().collapsed == hashlib.sha256(b"spam").hexdigest()
    assert wr.word_runs(docs.limit(0)).count() == 0
    with pytest.raises(KeyError):
        wr.word_runs(docs, keep="nothing")
