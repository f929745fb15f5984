import os
import random

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm import token_matrices as tm
from tests.llm.test_packing import one_by_one


def test_rows_fit_and_match_best_fit():
    rng = random.Random(3)
    for width in (1, 10, 64):
        lengths = [rng.randrange(1, width + 1) for _ in range(300)]
        rows = tm.pack_rows(lengths, width)
        assert sorted(p for row in rows for p in row) == list(range(300))
        assert max(sum(lengths[p] for p in row) for row in rows) <= width
        assert len(rows) == one_by_one(lengths, width)


def test_documents_come_back(spark, sf0001, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, None), (-2, "")], docs.schema))
    rows = tm.token_matrices(docs, path, width=300).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    parts = {}
    for r in rows:
        ids, places = np.frombuffer(r.input_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(places) == 300 and not ids[r.segment_ends[-1]:].any()
        for a, b, doc, start in zip(r.segment_ends, r.segment_ends[1:], r.doc_ids, r.starts):
            assert places[a:b].tolist() == list(range(b - a))
            parts.setdefault(doc, {})[start] = ids[a:b].tolist()
    plain = Tokenizer.from_file(path)
    for r in docs.collect():
        assert sum((v for _, v in sorted(parts[r.doc_id].items())), []) == [
            *plain.encode(r.text or "", add_special_tokens=False).ids, 0]
    assert tm.token_matrices(docs.limit(0), path).count() == 0
