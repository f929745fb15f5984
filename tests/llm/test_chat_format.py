import pytest
from hypothesis import given
from hypothesis import strategies as st

from tidemark.llm import chat_format as cf

# Chat turns in this file are made up for the tests.
PART = st.sampled_from(["\\", "#", "###", "### ", "</turn>", "\n", ":", "h", "t", "é", "assistant", "</turn>\n### user: "])
TEXT = st.lists(PART, max_size=8).map("".join)


@given(st.lists(st.tuples(st.one_of(st.just("assistant"), TEXT), TEXT), max_size=5))
def test_turns_read_back(turns):
    text, loss = cf.format_turns([{"role": r, "text": t} for r, t in turns])
    assert cf.read_turns(text) == turns
    assert [cf.unescape(text[s["start"]:s["end"]]) for s in loss] == [t for r, t in turns if r == "assistant"]


@pytest.mark.parametrize("ddl,row,turns", [
    ("prompt string, completion string", ("a", None), [("user", "a"), ("assistant", "")]),
    ("output string, instruction string, input string", ("o", "i", ""), [("user", "i"), ("assistant", "o")]),
    ("messages array<struct<content:string,role:string>>", ([("hi", "user"), ("yo", None)],), [("user", "hi"), ("", "yo")]),
    ("conversations array<struct<from:string,value:string>>", ([("gpt", "x")],), [("assistant", "x")]),
    ("messages array<struct<content:string,role:string>>", (None,), []),
])
def test_layouts(spark, ddl, row, turns):
    records = spark.createDataFrame([(1, *row)], f"conv_id long, {ddl}")
    assert cf.read_turns(cf.format_conversations(records).first().formatted) == turns


def test_unknown_layout_is_named(spark):
    with pytest.raises(ValueError, match="question"):
        cf.format_conversations(spark.createDataFrame([(1, "a")], "conv_id long, question string"))


def test_rows_of_turns(spark, odd):
    rows = spark.read.parquet(f"{odd}/conversations.parquet")
    out = {r.id: r for r in cf.read_back(cf.format_conversations(cf.turn_rows(rows))).collect()}
    want = {}
    for r in sorted(rows.collect(), key=lambda r: (r.turn is not None, r.turn or 0, r.role is not None, r.role or "",
                                                   r.text is not None, r.text or "")):
        want.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    assert {k: r.turns_sha256 for k, r in out.items()} == {
        k: cf._sha("".join(f"{a}\n{b}\n" for a, b in v)) for k, v in want.items()}
    assert {k: r.loss_sha256 for k, r in out.items()} == {
        k: cf._sha("".join(b for a, b in v if a == "assistant")) for k, v in want.items()}
    assert cf.format_conversations(cf.turn_rows(rows.limit(0))).count() == 0
