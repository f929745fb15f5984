"""Conversations of any known layout as text with marked turns.

Records come as prompts with completions, instructions, message lists or rows
of turns. The hash of a table's nested field paths selects a declarative
mapping, a Spark expression that yields canonical turns (role and text). The
template then writes each turn between control strings; where a text contains
a control string itself, it is escaped, so that the turns read back exactly.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

OPEN, CLOSE = "### ", "</turn>\n"
#: Escapes of the control strings' fixed parts and of the escape sign itself.
_ESCAPES = {"\\": "\\\\", "###": "\\h", "</turn>": "\\t", ":": "\\c"}
_PLAIN = {v[1]: k for k, v in _ESCAPES.items()}
_IN_TEXT = re.compile(r"\\|###|</turn>")
_IN_ROLE = re.compile(r"\\|###|</turn>|:")
_TURN = re.compile(r"### ([^:]*): (.*?)</turn>\n", re.S)
TURNS = "array<struct<role:string,text:string>>"


def field_paths(kind: DataType, path: str = "") -> list[str]:
    """Nested field paths of a schema, such as ``messages[].role``."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    if isinstance(kind, StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{path}.{f.name}".lstrip("."))]
    return [path]


def fingerprint(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _pair(user: str, answer: str) -> str:
    return f"array(named_struct('role', 'user', 'text', {user}), named_struct('role', 'assistant', 'text', {answer}))"


#: Field paths of each known layout, and the expression that gives its turns.
LAYOUTS = {
    ("prompt", "completion"): _pair("prompt", "completion"),
    ("prompt", "response"): _pair("prompt", "response"),
    ("instruction", "output"): _pair("instruction", "output"),
    ("instruction", "input", "output"): _pair("concat_ws('\n\n', instruction, nullif(input, ''))", "output"),
    ("messages[].role", "messages[].content"):
        "transform(messages, m -> named_struct('role', m.role, 'text', m.content))",
    ("conversations[].from", "conversations[].value"):
        "transform(conversations, m -> named_struct('role', CASE m.from WHEN 'human' THEN 'user' "
        "WHEN 'gpt' THEN 'assistant' ELSE m.from END, 'text', m.value))",
    ("turns[].turn", "turns[].role", "turns[].text"):
        "transform(array_sort(turns), m -> named_struct('role', m.role, 'text', m.text))",
}
MAPPINGS = {fingerprint(list(paths)): turns for paths, turns in LAYOUTS.items()}


def canonical_turns(records: DataFrame, id_col: str) -> DataFrame:
    """``id`` and ``turns`` of records in any known layout.

    All columns but the id belong to the layout; an unknown one raises an
    error that names its paths. A null role or text becomes empty.
    """
    paths = field_paths(records.drop(id_col).schema)
    if fingerprint(paths) not in MAPPINGS:
        raise ValueError(f"no mapping for the fields {sorted(paths)}")
    clean = lambda m: F.struct(F.coalesce(m["role"], F.lit("")).alias("role"), F.coalesce(m["text"], F.lit("")).alias("text"))
    turns = F.transform(F.expr(MAPPINGS[fingerprint(paths)]), clean)
    return records.select(F.col(id_col).alias("id"), F.coalesce(turns, F.array().cast(TURNS)).alias("turns"))


def turn_rows(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Gathers a table with a row per turn (``turn``, ``role``, ``text``) into records.

    Turns are ordered by number, a null one first; equal numbers by role, then
    text. A conversation must fit into one row, as its formatted text does.
    """
    turn = F.struct("turn", "role", "text")
    return rows.groupBy(id_col).agg(F.collect_list(turn).alias("turns"))


def format_turns(turns: list[dict[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The marked text, and where in it the loss is taken: the assistant's texts."""
    escape = lambda pattern, text: pattern.sub(lambda m: _ESCAPES[m[0]], text)
    out, loss, at = [], [], 0
    for turn in turns:
        head, text = f"{OPEN}{escape(_IN_ROLE, turn['role'])}: ", escape(_IN_TEXT, turn["text"])
        if turn["role"] == "assistant":
            loss.append({"start": at + len(head), "end": at + len(head) + len(text)})
        out += head, text, CLOSE
        at += len(head) + len(text) + len(CLOSE)
    return "".join(out), loss


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: _PLAIN[m[1]], text, flags=re.S)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a marked text."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(records: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``id``, ``formatted`` and ``loss`` (character spans) of each record."""
    @F.pandas_udf("formatted string, loss array<struct<start:int,end:int>>")
    def write(turns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([format_turns(t) for t in turns], columns=["formatted", "loss"])

    return canonical_turns(records, id_col).withColumn("out", write("turns")).select("id", "out.*")


def read_back(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of what formatted conversations say, read from them alone.

    ``turns_sha256`` covers role, newline, text, newline of each turn;
    ``loss_chars`` and ``loss_sha256`` the unescaped text under the loss mask.
    """
    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(texts: pd.Series, losses: pd.Series) -> pd.DataFrame:
        rows = []
        for text, loss in zip(texts, losses):
            turns = read_turns(text)
            said = "".join(unescape(text[s["start"]:s["end"]]) for s in loss)
            rows.append((len(turns), _sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(said), _sha(said), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.withColumn("read", digest("formatted", "loss")).select("id", "read.*")


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
