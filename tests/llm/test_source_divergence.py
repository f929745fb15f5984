import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import source_divergence as sd


def plain_audit(rows, least_docs=10, top=10):
    """The audit of (lang, source, text) rows with Python's whole numbers."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((lang or "", source or "", text or "") for lang, source, text in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        whole = Counter()
        for s in sources:
            whole.update(counts[lang, s])

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(o, sum(f(p[s][t], p[o][t]) for t in kept)) for o in sources - {s}]
            terms = [(t, f(p[s][t], q[t])) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, v, i + 1) for i, (item, v) in enumerate(items[:most])]
    return sorted(out)


def made_up_documents(seed, n):
    """Texts made up for the test, with words that some sources prefer."""
    rng = random.Random(seed)
    words = ["the", "The", "a", "né", "日本", "￿", "\U0001F600x", "b2b", "don't", "Ärger", *[chr(97 + i) * 2 for i in range(20)]]
    for _ in range(n):
        lang, source = rng.choice(["en", "de", None, ""]), rng.choice(["s1", "s1", "s2", "s3", None, "é"])
        own = words[2 * len(source or ""):][:12] if source != "s2" else words
        yield lang, source, rng.choice([None, "", "1 2 3"]) if rng.random() < 0.1 else " ".join(
            rng.choices(own, k=rng.randrange(1, 40)))
    yield "fr", "only", "un mot"
    yield "it", "x", None
    yield "it", "y", "parola"


@pytest.mark.parametrize("seed,top,least", [(1, 10, 10), (2, 2, 3), (3, 1, 60)])
def test_equals_whole_numbers(spark, monkeypatch, seed, top, least):
    monkeypatch.setattr(sd, "COUNTED", 50)
    monkeypatch.setattr(sd, "COMPARED", 20)
    rows = list(made_up_documents(seed, 600))
    docs = spark.createDataFrame([(*r, 7, 8) for r in rows], "lang string, source string, text string, term int, value int")
    out = sd.source_divergence(docs.repartition(5), least_docs=least, top=top)
    assert sorted(map(tuple, out.collect())) == plain_audit(rows, least, top)


def test_given_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    rows = [(r.lang, r.source, r.text) for r in docs.collect()]
    assert sorted(map(tuple, sd.source_divergence(docs).collect())) == plain_audit(rows)


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.integers(0, 6)), max_size=40), st.integers(1, 4), st.randoms())
def test_skyband_keeps_what_fewer_than_k_dominate(pairs, k, rng):
    points = [(n, n + more, t) for t, (n, more) in enumerate(pairs)]
    rng.shuffle(points)
    want = {p for p in points if sum(o[0] >= p[0] and o[1] <= p[1] and o[2] < p[2] for o in points) < k}
    columns = np.array(points, np.int64).reshape(-1, 3).T
    assert {points[i] for i in sd.skyband(*columns, k)} == want


def test_shares_of_large_counts():
    for count, total in [(10**15, 9 * 10**15), (0, 4), (1, 3), (8 * 10**15, 9 * 10**15 - 1)]:
        want = 1 + 10**9 * (count + 2) // total
        assert sd.share(np.array([count]), np.array([total]), np.floor_divide)[0] == want
