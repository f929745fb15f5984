import re

import pytest

from tidemark.llm import license_scan as ls


@pytest.mark.parametrize("text,labels,free", [
    ("MIT", ("mit",), True),
    ("GPL-2.0-only OR MIT", ("gpl-2.0-only", "mit"), True),
    ("GPL-2.0-only AND MIT", ("gpl-2.0-only", "mit"), False),
    ("MIT OR GPL-3.0 AND GPL-2.0", ("mit", "gpl-3.0", "gpl-2.0"), True),
    ("(MIT OR GPL-3.0) AND GPL-2.0", ("mit", "gpl-3.0", "gpl-2.0"), False),
    ("GPL-2.0 WITH Classpath-exception-2.0 OR ISC", ("gpl-2.0 with classpath-exception-2.0", "isc"), True),
    ("MIT and that is all", ("mit",), True),
    ("GPL-2.0+ WITH Linux-syscall-note AND BSD-3-Clause", ("gpl-2.0+ with linux-syscall-note", "bsd-3-clause"), False),
    ("GPL-3.0-or-later with thanks", ("gpl-3.0-or-later",), False),
    ("LicenseRef-Ours OR CC-BY-4.0.", ("licenseref-ours", "cc-by-4.0"), True),
    ("((Apache-2.0)) */", ("apache-2.0",), True),
    ("MIT OR", ("mit",), True),
])
def test_expressions(text, labels, free):
    assert ls.parse_expression(text) == ls.Expression(labels, free)


@pytest.mark.parametrize("text", ["", "OR MIT", "(", "(MIT", ")", "--- (", "\t", "see below", "mitigation"])
def test_no_expression(text):
    assert ls.parse_expression(text) is None


def test_notices_add_their_labels(spark):
    text = " and ".join([*ls.BASE, *ls.NOTICES]).title()
    row = ls.license_mentions(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert set(row.labels.split(",")) == {*ls.BASE.values(), *ls.NOTICES.values()}
    assert (row.n_words, row.n_base) == plain(text)[:2] and row.base_labels == "apache,gpl,mit"


@pytest.mark.parametrize("text,labels", [
    ("SPDX-License-Identifier: GPL-2.0 */ x /* SPDX-License-Identifier: MIT", [("gpl-2.0",), ("mit",)]),
    ("SPDX-License-Identifier: MIT OR SPDX-License-Identifier=ISC", [("mit",), ("isc",)]),
    ("SPDX-License-Identifier:\nMIT\r\nSPDX-License-Identifier: MIT AND\nISC", [("mit",)]),
])
def test_every_tag_of_a_line(text, labels):
    assert [x.labels for x in ls.scan_text(text).expressions] == labels


def plain(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = [i for p in ls.BASE for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
    return len(words), len(at), min(at, default=None), max(at, default=None)


def test_documents_of_a_folder(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = {r.doc_id: r for r in ls.license_mentions(docs).collect()}
    want = {r.doc_id: plain(r.text) for r in docs.collect()}
    assert {k: (r.n_words, r.n_base, r.first_word, r.last_word) for k, r in out.items()} == want
    assert any(r.n_base for r in out.values())


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "MIT-License, the mit license\xa0and MIT  LICENSE mit license"), (3, "x " * 200_000),
            (4, "// SPDX-License-Identifier: Apache-2.0 OR GPL-2.0\ngeneral public license general public license"),
            (None, "é MIT\nLICENSE")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int")
    out = ls.license_mentions(docs).collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word) for r in out] == [plain(t) for _, t in rows]
    assert (out[4].base_labels, out[4].labels, out[4].score) == ("gpl", "apache-2.0,gpl,gpl-2.0", 1.0)
    assert (out[0].labels, out[0].score) == ("", 0.0)
    assert ls.license_mentions(docs.limit(0)).count() == 0
