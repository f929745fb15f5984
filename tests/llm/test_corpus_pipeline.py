import random
from collections import Counter

import pytest

import corpus_pipeline as cp
from tidemark.llm.common import with_row_key

COLUMNS = "doc_id long, text string, source string, n_chars long"


def words(seed, n=120):
    """A made-up text over 400 bytes that shares no passage with another seed's."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """A repeated row, an id with two texts, and rows without an id."""
    rows = [(1, words(1)), (1, words(1)), (2, words(2)), (3, words(3)), (3, words(4)), (4, words(3)),
            (None, words(5)), (None, words(5)), (None, words(2))]
    return spark.createDataFrame([(i, t, "web", len(t)) for i, t in rows], COLUMNS)


def test_one_row_of_each_group_stays_whole(spark, docs):
    want = Counter([(1, words(1)), (2, words(2)), (3, words(3)), (3, words(4)), (None, words(5))])
    once = cp.keep_one_of_each(spark, docs, "")
    assert once.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in once.collect()) == want
    cut = cp.cut_repeated_text(spark, cp.stored(once, "once"), "")
    assert cut.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in cut.collect()) == want


def test_mix_counts_rows_with_one_id_apart(spark, docs):
    taken = cp.mix(docs).groupBy("doc_id", "h").agg({"copies": "sum"}).collect()
    mixed = cp.mix_sources(spark, docs, "").withColumn("h", cp.document_hash("doc_id", "text"))
    assert Counter((r.doc_id, r.h) for r in mixed.collect()) == Counter({(r[0], r[1]): r[2] for r in taken})


def test_passage_shared_by_two_documents_goes(spark):
    rng = random.Random(8)
    passage = " ".join("".join(rng.choices("klmnopqrst", k=rng.randrange(3, 6))) for _ in range(60))
    texts = [words(1), f"{words(2)} {passage} x {words(3)}", f"{passage} y {words(4)}", words(5)]
    docs = spark.createDataFrame([(i, t, "web", len(t)) for i, t in enumerate(texts)], COLUMNS)
    out = {r.doc_id: r for r in cp.cut_repeated_text(spark, docs, "").collect()}
    assert out[0].text == texts[0] and out[3].text == texts[3]
    assert not any(piece in out[i].text for i in (1, 2) for piece in passage.split()[1:-1:10])
    assert out[1].text.startswith(words(2)) and out[2].text.endswith(words(4)) and out[2].n_chars == len(out[2].text)


def test_row_keys_of_stored_rows(spark, docs):
    keys = [[r[0] for r in with_row_key(d).select("_row").collect()] for d in (docs, cp.stored(docs.repartition(4), "keys"))]
    assert all(len(set(k)) == len(k) == 9 for k in keys)
    table = with_row_key(cp.stored(docs.repartition(4), "keys"))
    assert sorted(table.collect(), key=str) == sorted(table.repartition(2).collect(), key=str)


def test_only_good_documents_stay(spark, tmp_path):
    # Made-up junk against made-up prose.
    texts = [("buy $$$ NOW!!! " * 9 if i % 2 else words(i, 60).capitalize() + ".", i % 2) for i in range(80)]
    labels = spark.createDataFrame([(i, 1 - junk, 0) for i, (_, junk) in enumerate(texts[:60])], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(i, t, None, None) for i, (t, _) in enumerate(texts)], COLUMNS)
    assert {r.doc_id for r in cp.keep_good(spark, docs, str(tmp_path)).collect()} == set(range(0, 80, 2))


def test_stages_take_and_return_the_same_columns(spark, sf0001, docs):
    table = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in cp.STAGES:
        for rows in (table.limit(0), spark.createDataFrame([(None,) * len(table.columns)] * 2, table.schema)):
            out = stage(spark, cp.stored(rows, "few"), sf0001)
            assert out.count() <= 2
            assert name == cp.STAGES[-1][0] or out.columns == table.columns


def test_whole_run_places_every_kept_piece(spark, sf0001):
    fill = {}
    for r in sorted(cp.run(spark, sf0001).collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert 0 < max(fill.values()) <= cp.SEQUENCE
