"""How far the sources of a language differ in their choice of words.

Every source gets a smoothed share of each term of its language. The audit
compares sources by the distance between their shares, and names for each
source the terms that it uses most beyond the language as a whole.

Finding those terms needs no sort of the vocabulary. A term's distance grows
with its count in the source and shrinks with its count in the language, and
ties go to the earlier term; so a term that k others beat in all three respects
is not among the first k. Each partition keeps only terms that fewer than k
others beat (a skyband), the skybands are merged in the same way, and the few
terms left are ranked by exact shares.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored

#: A share of 1.
UNIT = 1_000_000_000
#: Terms that a task counts before it passes them on, and numbers compared at once; both bound its memory.
COUNTED, COMPARED = 1_000_000, 1_000_000
#: Lower-cases A-Z and turns all other ASCII characters but a-z into spaces.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term in each source, and the documents that hold it.

    A term may be passed on several times. Every source also gets a row without a term.
    """
    words: defaultdict[tuple, Counter] = defaultdict(Counter)
    holders: defaultdict[tuple, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in words.items():
            n = len(terms) + 1
            docs = holders[lang, source]
            yield pa.record_batch({
                "lang": pa.repeat(lang, n), "source": pa.repeat(source, n),
                "term": pa.array([None, *terms], pa.binary()).cast(pa.string()),
                "n": pa.array([0, *terms.values()], pa.int64()),
                "docs": pa.array([0, *map(docs.__getitem__, terms)], pa.int64())})
        words.clear(), holders.clear()

    size = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
            found = text.as_py().translate(_LETTERS).split()
            terms = words[lang, source]
            size -= len(terms)
            terms.update(found)
            holders[lang, source].update(set(found))
            size += len(terms)
            if size > COUNTED:
                yield from counted()
                size = 0
    yield from counted()


def skyband(count: np.ndarray, everywhere: np.ndarray, term: np.ndarray, k: int) -> np.ndarray:
    """The places of terms that fewer than k others dominate.

    A term dominates another with at least its count, at most its count
    everywhere, and an earlier place in the order of terms.
    """
    order = np.lexsort((term, everywhere, -count))  # what dominates a term comes before it
    kept = np.zeros(0, np.int64)
    beats = lambda a, b: (everywhere[a] <= everywhere[b][:, None]) & (term[a] < term[b][:, None])
    for at in range(0, len(order), 512):
        block = order[at:at + 512]
        # Whatever k terms dominate is dominated by k terms of the skyband.
        above = beats(kept, block).sum(1)
        block, above = block[above < k], above[above < k]
        inside = np.tril(beats(block, block), -1)
        kept = np.r_[kept, block[above + inside.sum(1) < k]]
    return kept


def skybands(k: int):
    """Keeps the skyband of each source in a partition."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        schema, size, least = None, 0, COUNTED

        def reduced() -> list[pa.RecordBatch]:
            table = pa.Table.from_batches(held, schema).combine_chunks()
            place = pc.rank(table["term"].cast(pa.binary()), tiebreaker="dense").to_numpy()
            group = pc.rank(pc.binary_join_element_wise(
                table["lang"].cast(pa.binary()), table["source"].cast(pa.binary()), b"\0"), tiebreaker="dense").to_numpy()
            count, everywhere = table["n"].to_numpy(), table["lang_n"].to_numpy()
            rows = np.argsort(group, kind="stable")
            parts = np.split(rows, np.flatnonzero(np.diff(group[rows])) + 1)
            kept = [part[skyband(count[part], everywhere[part], place[part], k)] for part in parts]
            return table.take(np.concatenate(kept)).to_batches()

        for batch in batches:
            schema = batch.schema
            held.append(batch)
            size += batch.num_rows
            if size > least:
                held = reduced()
                size = sum(b.num_rows for b in held)
                least = max(COUNTED, 2 * size)
        if size:
            yield from reduced()
    return keep


def share(count, total, whole_division):
    """1 + floor(UNIT * (count + 2) / total), in three steps that stay within 64 bits."""
    left, out = count + 2, 0
    for _ in range(3):
        left = left * 1000
        digits = whole_division(left, total)
        out, left = out * 1000 + digits, left - digits * total
    return out + 1


def compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums the distances of all pairs of sources over the terms of a partition.

    The sums take as much room as the result does.
    """
    sums: dict[str, tuple[list[str], np.ndarray]] = {}
    for batch in batches:
        langs = batch["lang"].to_numpy(zero_copy_only=False)
        for lang in set(langs.tolist()):
            rows = batch.filter(pa.array(langs == lang))
            names, totals = (rows["sources"][0].values.field(c) for c in ("source", "total"))
            n, total = len(names), totals.to_numpy() + 2 * rows["kept_terms"][0].as_py()
            _, acc = sums.setdefault(lang, (names, np.zeros((n, n), np.int64)))
            rows = rows.filter(rows["term"].is_valid())
            step = max(1, COMPARED // n)
            for at in range(0, rows.num_rows, step):
                part = rows["counts"].slice(at, step)
                counts = np.zeros((len(part), n), np.int64)
                entries = part.flatten()
                counts[pc.list_parent_indices(part).to_numpy(),
                       pc.index_in(entries.field("source"), names).to_numpy()] = entries.field("n").to_numpy()
                p = share(counts, total, np.floor_divide).T.copy()
                for i in range(n - 1):
                    gap = p[i] - p[i + 1:]
                    acc[i, i + 1:] += (gap * gap // (p[i] + p[i + 1:])).sum(1)
    for lang, (names, acc) in sums.items():
        acc = acc + acc.T
        for i, name in enumerate(names.to_pylist()):
            others = np.flatnonzero(np.arange(len(names)) != i)
            yield pa.record_batch({"lang": pa.repeat(lang, len(others)), "source": pa.repeat(name, len(others)),
                                   "item": names.take(pa.array(others)), "value": pa.array(acc[i, others])})


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_docs: int = 10, top: int = 10) -> DataFrame:
    """Distances between the sources of each language, and each source's own terms.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z
    lower-cased; a language keeps those that stand in ``least_docs`` of its
    documents. A share is ``p = 1 + floor(10^9 (count + 2) / (N + 2 V))``, with N
    words of V kept terms, and a distance ``floor((p - q)^2 / (p + q))``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``
    (from 1, by value, then by item in UTF-8 order). Part ``pair`` has a row for
    each other source of the language, with the sum of the distances of all kept
    terms. Part ``term`` has the ``top`` terms that the source uses more than its
    language does, with their distance.

    Null texts, languages and sources count as empty strings. A source without
    any kept term is compared all the same; without kept terms in the language
    its distances are 0. Repeated rows count again. Other columns are ignored,
    whatever their names. An empty table gives an empty result.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"),
                       text(text_col).cast("binary").alias("text"))
    found = rows.mapInArrow(count_terms, "lang string, source string, term string, n long, docs long")
    # One shuffle serves both aggregates. A term has a row for each task and source at most.
    terms = (found.repartition("lang", "term").groupBy("lang", "term", "source")
             .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
             .groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("counts"),
                                          F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")))
    terms = stored(terms.where((F.col("docs") >= least_docs) | F.col("term").isNull()).drop("docs"), "terms")

    each = terms.select("lang", "term", "lang_n", F.explode("counts").alias("c")).select(
        "lang", "term", "lang_n", F.col("c.source").alias("source"), F.col("c.n").alias("n"))
    totals = each.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = totals.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"),
                                       F.sum("total").alias("lang_total"))
    langs = stored(langs.join(terms.groupBy("lang").agg(F.count("term").alias("kept_terms")), "lang"), "languages")

    pairs = (terms.join(langs, "lang").select("lang", "term", "counts", "sources", "kept_terms")
             .mapInArrow(compare_sources, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    columns = "lang string, source string, term string, n long, lang_n long"
    points = each.where("term is not null").select("lang", "source", "term", "n", "lang_n")
    best = points.mapInArrow(skybands(top), columns).repartition("lang", "source").mapInArrow(skybands(top), columns)
    source = F.filter("sources", lambda s: s["source"] == F.col("source"))[0]
    whole = lambda a, b: F.call_function("div", a, b)
    p = share(F.col("n"), source["total"] + 2 * F.col("kept_terms"), whole)
    q = share(F.col("lang_n"), F.col("lang_total") + 2 * F.col("kept_terms"), whole)
    shares = best.join(langs, "lang").select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    gap = F.col("p") - F.col("q")
    own = shares.where("p > q").select("lang", "source", "item", whole(gap * gap, F.col("p") + F.col("q")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df, part: df.withColumn("rank", F.row_number().over(order)).select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return ranked(pairs, "pair").unionByName(ranked(own, "term").where(F.col("rank") <= top))
