import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import simhash_dedup as sd
from tidemark.llm.components import components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    group = {p: p for p in prints}
    for start in prints:
        front = [start]
        while front:
            x = front.pop()
            for y in prints:
                if group[y] != group[start] and (x ^ y).bit_count() <= radius:
                    group[y] = group[start]
                    front.append(y)
    return group


def test_fingerprint_counts_every_shingle():
    for text in ["", None, " \n", "One", "one TWO", "a b c d a b c a b c", "É x\x1fy Z É", "w " * 70_000]:
        assert sd.text_fingerprint(text) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("n,radius", [(400, 3), (3000, 3), (300, 2)])
def test_links_equal_brute_force(spark, n, radius):
    rng = random.Random(n)
    seeds = [rng.getrandbits(64) for _ in range(n // 4)]
    prints = set(seeds)
    while len(prints) < n:  # chains of near values, and one crowded part
        x = rng.choice([*seeds[:20], rng.choice(seeds)])
        for _ in range(rng.randrange(1, 5)):
            x ^= 1 << rng.randrange(64)
        prints.add(x & ~0xFF if rng.random() < 0.2 else x)
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = {r.node: r.root for r in components(sd.near_links(frame, radius)).collect()}
    want = plain_groups(sorted(prints), radius)
    same = {}
    for p, s in zip(prints, signed):
        same.setdefault(want[p], set()).add(found.get(s, s))
    assert all(len(roots) == 1 for roots in same.values())
    assert len({next(iter(r)) for r in same.values()}) == len(same)


def test_large_buckets_meet_slice_by_slice(spark, monkeypatch):
    monkeypatch.setattr(sd, "SLICE", 10)
    base = 0x1234567890ABCDEF
    prints = [base ^ (1 << i) ^ (1 << j) for i in range(30) for j in range(i)]
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    roots = components(sd.near_links(frame)).collect()
    assert {r.root for r in roots} == {min(prints)} and len(roots) == len(prints) - 1


def test_large_buckets_in_which_nobody_asks_are_left_out(spark, monkeypatch):
    monkeypatch.setattr(sd, "SLICE", 10)
    rng = random.Random(5)
    # Bits 0 to 15 are alike in all of them, so the search goes through the others.
    prints = {rng.getrandbits(47) << 16 | 0xABC for _ in range(2000)}
    prints |= {p ^ 1 << 20 ^ 1 << 33 ^ 1 << 50 for p in list(prints)[:100]}
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    rows = sd.search_rows(frame)
    assert rows.groupBy("part", "value", "pair").agg(F.max("asks").alias("asks"), F.count("*").alias("n")).where(
        "not asks and n > 10").isEmpty()
    want, found = plain_groups(sorted(prints), 3), {r.node: r.root for r in components(sd.near_links(frame)).collect()}
    groups = lambda of: sorted(sorted(p for p in prints if of(p) == g) for g in {of(p) for p in prints})
    assert groups(want.get) == groups(lambda p: found.get(p, p))


def test_a_fingerprint_is_sent_to_few_buckets_up_to_large_tables():
    assert [sd.part_count(n, 3) for n in (0, 1000, 300_000, 10**8, 10**9, 10**10)] == [4, 4, 4, 4, 3, 2]
    assert sd.part_count(10**6, 0) == 1


def test_thresholds_keep_the_pigeonhole_sum():
    x = np.random.default_rng(0).integers(0, 2**16, (4, 50))
    out = sd.thresholds(list(x), [{int(x[0, 0]): 10_000}, {}, {}, {}], [3.0] * 4, [sd.flips(16, 2)] * 4, 3)
    assert (out.sum(1) == 0).all() and out[0, 0] == -1


def test_groups_odd_rows(spark):
    rows = [(5, "a b c d"), (3, "A b c D"), (3, "a b c d"), (None, "x y z"), (8, None), (7, ""), (9, "q " * 50)]
    docs = spark.createDataFrame([(*r, 1, "s") for r in rows], "doc_id long, text string, fingerprint int, node string")
    out = sorted(sd.near_duplicates(docs).select("doc_id", "component_id").collect(), key=str)
    assert out == [(3, 3), (3, 3), (5, 3), (7, 7), (8, 7), (9, 9), (None, None)]
    assert sd.near_duplicates(docs.limit(0)).count() == 0


def test_documents_of_a_folder(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    out = {r.doc_id: r for r in sd.near_duplicates(docs).collect()}
    texts = {r.doc_id: plain_fingerprint(r.text) for r in docs.select("doc_id", F.col("text")).collect()}
    assert {k: r.fingerprint % 2**64 for k, r in out.items()} == texts
    groups = plain_groups(sorted(set(texts.values())), 3)
    first = {}
    for k in sorted(texts):
        first.setdefault(groups[texts[k]], k)
    assert {k: r.component_id for k, r in out.items()} == {k: first[groups[p]] for k, p in texts.items()}
