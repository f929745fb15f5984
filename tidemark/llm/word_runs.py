"""Periodic runs of words: stretches that repeat what they said one period before.

Each text gets a suffix automaton. Appending a word makes every suffix of the
text so far end here, so the path of those suffixes in the tree of links is
recoloured with the new end. Link-cut access finds that path as a few segments
of one colour each: strings up to some length that all ended last at the same
earlier place. If the two ends are no further apart than the string is long,
the string and its earlier copy touch, which makes a square. The squares of one
period that end at consecutive words are one run.

The automaton reads stretches of words rather than single ones. Every run worth
reporting is long enough to repeat such a stretch, and a stretch that occurs
once in its text cannot lie inside a repeated string, so ordinary prose costs no
more than a sort of its hashes.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts handled at once, to bound a worker's memory.
ROWS = 64
RESULT = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


class SuffixAutomaton:
    """States of all substrings of the letters given so far.

    State 0 is the empty string. ``link`` is the state of the longest suffix
    that occurs elsewhere too, ``longest`` the length of a state's longest
    string, ``ends`` the state of the text so far after each letter.
    """

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.longest = [0], [0]
        self.ends: list[int] = []
        self.last = 0

    def _state(self, longest: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.longest.append(longest)
        self.link.append(0)
        return len(self.link) - 1

    def _target(self, p: int, letter: int) -> int:
        """The state for one more letter after p, split off if it holds longer strings."""
        following, link, longest = self.next, self.link, self.longest
        q = following[p][letter]
        if longest[q] == longest[p] + 1:
            return q
        part = self._state(longest[p] + 1, dict(following[q]))
        link[part], link[q] = link[q], part
        while following[p].get(letter) == q:
            following[p][letter] = part
            if p == 0:
                break
            p = link[p]
        return part

    def append(self, letter: int) -> None:
        p, following = self.last, self.next
        if letter in following[p]:  # only after a break: the text so far is known already
            self.last = self._target(p, letter)
        else:
            self.last = state = self._state(self.longest[p] + 1, {})
            while letter not in following[p]:
                following[p][letter] = state
                if p == 0:
                    break
                p = self.link[p]
            else:
                self.link[state] = self._target(p, letter)
        self.ends.append(self.last)

    def break_off(self) -> None:
        """No string reaches over this point."""
        self.last = 0


class LastEnds:
    """The tree of links, cut into paths of states that ended last at one place.

    Each path is a splay tree ordered by depth; ``up`` leads from the top of a
    splay tree to the path above, ``end`` is kept at its top.
    """

    def __init__(self, automaton: SuffixAutomaton):
        self.up, self.longest = list(automaton.link), automaton.longest
        self.above, self.below = [0] * len(self.up), [0] * len(self.up)
        self.end = [-1] * len(self.up)

    def _rotate(self, x: int) -> None:
        up, above, below = self.up, self.above, self.below
        y = up[x]
        z = up[y]
        if above[y] == x:
            inner = above[y] = below[x]
            below[x] = y
        else:
            inner = below[y] = above[x]
            above[x] = y
        if inner:
            up[inner] = y
        up[y], up[x] = x, z
        if z:
            if above[z] == y:
                above[z] = x
            elif below[z] == y:
                below[z] = x

    def _splay(self, x: int) -> None:
        up, above, below, rotate = self.up, self.above, self.below, self._rotate
        while (y := up[x]) and (above[y] == x or below[y] == x):
            z = up[y]
            if z and (above[z] == y or below[z] == y):
                self.end[x] = self.end[z]
                rotate(y if (above[z] == y) == (above[y] == x) else x)
            else:
                self.end[x] = self.end[y]
            rotate(x)

    def access(self, state: int, end: int) -> list[tuple[int, int]]:
        """Lets all suffixes of a state end here. Returns where they ended before,
        longest first: pairs of the longest length and the end."""
        up, below, ends, longest = self.up, self.below, self.end, self.longest
        found, x, child = [], state, 0
        while x:
            self._splay(x)
            before = ends[x]
            if before >= 0:
                found.append((longest[x], before))
            if below[x]:
                ends[below[x]] = before
            below[x] = child
            child, x = x, up[x]
        ends[child] = end
        self._splay(state)
        return found


def repeated(ids: np.ndarray, width: int) -> np.ndarray:
    """Starts of the stretches of ``width`` words that may occur more than once."""
    n = len(ids) - width + 1
    if n < 2:
        return np.zeros(0, np.int64)
    stretch = np.zeros(n, np.uint64)
    for k in range(width):
        stretch = (stretch ^ (stretch >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + n]
    order = np.sort(stretch)
    twice = order[1:][order[1:] == order[:-1]]
    return np.flatnonzero(np.isin(stretch, twice)) if len(twice) else np.zeros(0, np.int64)


def periodic_runs(ids: np.ndarray, shortest: int = 12) -> list[tuple[int, int, int]]:
    """All maximal runs of a sequence as (start, length, smallest period), in order.

    A run holds at least two periods and ``shortest`` elements.
    """
    width = max(1, shortest // 2)
    starts = repeated(ids.astype(np.uint64), width)
    if not len(starts):
        return []
    letters: defaultdict[bytes, int] = defaultdict()
    letters.default_factory = letters.__len__
    automaton, before = SuffixAutomaton(), -2
    ids = np.ascontiguousarray(ids, np.int64)
    for i in starts.tolist():
        if i != before + 1:
            automaton.break_off()
        automaton.append(letters[ids[i:i + width].tobytes()])
        before = i
    tree, open_squares, squares = LastEnds(automaton), {}, []
    for i, state in zip(starts.tolist(), automaton.ends):
        found = tree.access(state, i)
        for (length, end), (shorter, _) in zip(found, [*found[1:], (0, 0)]):
            period = i - end
            # A string of so many letters spans at least as many words as lie between its ends.
            if shorter < max(1, period - width + 1) <= length:
                first, last = open_squares.get(period, (i, -1))
                if last != i - 1 and last >= 0:
                    squares.append((period, first, last))
                    first = i
                open_squares[period] = first, i
    squares += [(period, first, last) for period, (first, last) in open_squares.items()]
    runs = []
    for period, first, last in squares:
        start = first - period - max(1, period - width + 1) + 1
        length = last + width - start
        if length >= max(shortest, 2 * period):
            runs.append((start, length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def kept_words(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Marks the words that no run holds after its first period."""
    edges = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return np.cumsum(edges[:n]) == 0


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 12,
              keep: str = "text") -> DataFrame:
    """The periodic runs of words in each text, and the text without their repeats.

    Words are runs of anything but ASCII white space, numbered from 0. A run is
    a stretch of at least ``shortest`` words and two periods that no
    neighbouring word extends; its period is the smallest one.

    Returns a row per row of ``docs``, in no order: ``doc_id``, ``n_words``,
    ``runs`` (start, length and period, sorted by start, then period) and
    ``collapsed``, the words outside all repeats joined by single spaces, or
    with ``keep="sha256"`` only the digest of its UTF-8 bytes as lower-case hex.
    A null or empty text has no words and no runs. Repeated rows and rows
    without an id are handled like any other; other columns are ignored,
    whatever their names. An empty table gives an empty one.
    """
    finish = {"text": bytes.decode, "sha256": lambda left: hashlib.sha256(left).hexdigest()}[keep]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                counts, until, found, left = [], [0], [], []
                for text in part["text"]:
                    words = (text.as_py() or b"").split()
                    counts.append(len(words))
                    numbers: defaultdict[bytes, int] = defaultdict()
                    numbers.default_factory = numbers.__len__
                    runs = periodic_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), shortest)
                    if runs:
                        words = [words[i] for i in np.flatnonzero(kept_words(len(words), runs)).tolist()]
                    left.append(finish(b" ".join(words)))
                    found += runs
                    until.append(len(found))
                columns = np.array(found, np.int64).reshape(-1, 3).T
                runs = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
                yield pa.record_batch({"doc_id": part["doc_id"], "n_words": pa.array(counts, pa.int64()),
                                       "runs": pa.ListArray.from_arrays(pa.array(until, pa.int32()), runs),
                                       "collapsed": pa.array(left, pa.string())})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("binary").alias("text")).mapInArrow(search, RESULT)
