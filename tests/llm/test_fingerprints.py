import random

from pyspark.sql import functions as F

from tidemark.llm import fingerprints as fp


def test_bits_are_a_majority_of_votes(spark):
    rows = [(1, "a b c a b"), (2, " a  b\tc a b "), (3, None), (4, ""), (5, "one"), (6, "x y " * 40_000), (7, "y x")]
    texts = spark.createDataFrame(rows, "id long, text string")
    got = {r.id: r.fingerprint for r in fp.fingerprints(texts, ["id"]).collect()}
    hashes = fp.term_hashes(texts, ["id"]).groupBy("id").agg(F.collect_list("h").alias("h")).collect()
    for r in hashes:
        votes = [x % 2**64 for x in r.h]
        want = sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))
        assert got[r.id] % 2**64 == want, r.id
    assert got[1] == got[2] and got[3] == got[4] == 0 and got[5] != 0
    assert fp.fingerprints(texts.limit(0), ["id"]).count() == 0


def test_tables_find_everything_in_reach(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(60)]
    for v in values[:60]:
        for flips in range(1, 6):
            x = v
            for b in rng.sample(range(64), flips):
                x ^= 1 << b
            values.append(x)
    signed = sorted({v - 2**64 if v >= 2**63 else v for v in values})
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    queries = table.where("fingerprint % 3 = 0")
    for radius, spare in ((3, 2), (1, 1), (4, 3)):
        got = {tuple(r) for r in fp.within(queries, table, radius, spare).collect()}
        want = {(a, b) for a in signed if a % 3 == 0 for b in signed if ((a ^ b) % 2**64).bit_count() <= radius}
        assert got == want
