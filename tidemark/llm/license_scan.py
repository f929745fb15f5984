"""Licences that texts name, by notice phrases and SPDX identifier tags.

An Aho-Corasick automaton finds all notice phrases and identifier tags in one
pass over the words of a text. What follows a tag is an expression such as
``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``, which a
shunting-yard parser turns into postfix order and evaluates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence wherever their words stand together.
BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notices, found in the same pass. They add labels of their own.
NOTICES = {
    "permission is hereby granted free of charge": "mit-notice",
    "redistribution and use in source and binary forms": "bsd-notice",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "licensed under the apache license version 2 0": "apache-2.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "all rights reserved": "reserved",
    "academic free license": "afl",
    "artistic license": "artistic",
    "boost software license": "bsl",
    "cc0 1 0 universal": "cc0",
    "common development and distribution license": "cddl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "gnu free documentation license": "gfdl",
    "gnu library general public license": "lgpl",
    "isc license": "isc",
    "microsoft public license": "ms-pl",
    "permission to use copy modify and or distribute this software for any purpose": "isc-notice",
    "python software foundation license": "psf",
    "sil open font license": "ofl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
TAG = "spdx license identifier"
#: How the identifiers of known licences begin; a version or variant may follow
#: after a hyphen. LicenseRef and DocumentRef name licences of a project's own.
KNOWN = ("0bsd", "afl", "agpl", "apache", "apsl", "artistic", "blueoak", "bsd", "bsl", "busl", "bzip2", "cc", "cc0",
         "cddl", "cecill", "cpl", "curl", "documentref", "ecl", "efl", "elastic", "epl", "eupl", "fsfap", "ftl", "gfdl",
         "gpl", "hpnd", "icu", "ijg", "ipl", "isc", "json", "lgpl", "libpng", "licenseref", "lppl", "mit", "mpl", "ms",
         "mulanpsl", "naist", "ncsa", "nist", "odbl", "odc", "ofl", "oldap", "openssl", "osl", "pddl", "php",
         "postgresql", "psf", "python", "qpl", "rpl", "ruby", "sissl", "sleepycat", "spl", "sspl", "tcl", "unicode",
         "unlicense", "upl", "vim", "w3c", "wtfpl", "x11", "zend", "zlib", "zpl")
#: Licence families that may be used freely, by the start of their identifier.
FREE = ("mit", "apache", "bsd", "isc", "cc0", "cc-by-4", "cc-by-3", "unlicense", "zlib", "mpl")

#: Anything but ASCII letters, digits and non-ASCII bytes separates words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
               for b in range(256))
_TAG_TEXT = re.compile(r"spdx[^0-9a-z\x80-\U0010ffff]+license[^0-9a-z\x80-\U0010ffff]+identifier[ \t]*[:=]?",
                       re.I)
_LINE = re.compile(r"[^\r\n]*")
_TOKEN = re.compile(r"\s*(\(|\)|[0-9A-Za-z.+:\-]+)")
_RANK = {"or": 1, "and": 2, "with": 3}
_LICENSE = re.compile(rf"(?:{'|'.join(KNOWN)})(?:[-:].+|\+)?")
_EXCEPTION = re.compile(r".*exception.*|.+-note")


class Expression(NamedTuple):
    """What a licence expression names, and whether it allows free use."""

    labels: tuple[str, ...]
    free: bool


def parse_expression(text: str) -> Expression | None:
    """Reads the longest valid expression at the start of a text.

    WITH binds closest, then AND, then OR. OR is free if either side is, AND
    if both are; an exception after WITH leaves its licence as free as it was.
    None if no known licence stands at the start.
    """
    output: list[str] = []
    waiting: list[str] = []
    best, operand_next, at = None, True, 0
    while found := _TOKEN.match(text, at):
        token = found[1].lower().rstrip(".")  # a full stop ends the sentence
        if operand_next:
            if token == "(":
                waiting.append(token)
            elif not (_EXCEPTION if waiting[-1:] == ["with"] else _LICENSE).fullmatch(token):
                break
            else:
                output.append(token)
                operand_next = False
        elif token == ")":
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting:
                break
            waiting.pop()
        elif token in _RANK:
            while waiting and _RANK.get(waiting[-1], 0) >= _RANK[token]:
                output.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        else:
            break
        at = found.end()
        if not operand_next and "(" not in waiting:
            best = [*output, *reversed(waiting)]
    return _evaluate(best) if best else None


def _evaluate(postfix: list[str]) -> Expression:
    stack: list[Expression] = []
    for token in postfix:
        if token not in _RANK:
            stack.append(Expression((token,), token.startswith(FREE)))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append(Expression((f"{left.labels[-1]} with {right.labels[0]}",), left.free))
        else:
            free = left.free or right.free if token == "or" else left.free and right.free
            stack.append(Expression(left.labels + right.labels, free))
    return stack[0]


@cache
def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*BASE, *NOTICES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


class Scan(NamedTuple):
    n_words: int
    places: list[tuple[int, str]]
    expressions: list[Expression]


def scan_text(text: str | None) -> Scan:
    """Number of words, every phrase with its first word's number, and the
    expressions of all tags. A null text has no words."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").translate(_WORDS).split()
    # One character for each byte, so that positions and words stay cheap.
    line = b"".join((b" ", b" ".join(words), b" ")).decode("latin-1")
    places, expressions, word, at = [], [], 0, 0
    for end, phrase in automaton().iter(line):
        start = end - len(phrase) - 1
        word += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
        at = start
        places.append((word, phrase))
    if any(phrase == TAG for _, phrase in places):
        # An expression ends with its line, or where the next tag begins.
        after = (_LINE.match(part)[0] for part in _TAG_TEXT.split(text)[1:])
        expressions = [x for line in after if (x := parse_expression(line))]
    return Scan(len(words), places, expressions)


def license_mentions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences named in each whole text.

    Returns a row per input row: ``doc_id``, ``n_words``, ``n_base`` (places of
    a base phrase), ``first_word`` and ``last_word`` (where the first and last
    of them begin; null without one), ``base_labels``, ``labels`` (with those
    of other notices and of tags) and ``score``. Labels are distinct, sorted
    and comma-joined. The score is 0 for a text that names no licence, 1 if a
    tag's expression allows free use, else 0.5. Null and empty texts have no
    words; repeated rows are scanned one by one.
    """
    names = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = scan_text(text.as_py())
                at = [w for w, phrase in found.places if phrase in BASE]
                base = {BASE[phrase] for _, phrase in found.places if phrase in BASE}
                more = {NOTICES[phrase] for _, phrase in found.places if phrase in NOTICES}
                tags = {label for x in found.expressions for label in x.labels}
                score = max((1.0 if x.free else 0.5 for x in found.expressions), default=0.5 if base | more else 0.0)
                rows.append((doc, found.n_words, len(at), min(at, default=None), max(at, default=None),
                             ",".join(sorted(base)), ",".join(sorted(base | more | tags)), score))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double")
