"""Document fingerprints from DataFrame functions alone.

SimHash: the hash of every term, a pair of neighbouring words, votes on 64
bits, as often as the term occurs. Fingerprints within a few bits are found
through permuted tables: the bits are cut into blocks, and each table leads
with another choice of blocks, on which near fingerprints must agree.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored

_SPACE = r"[\x20\x09-\x0D]+"
#: Two votes are summed in one long: bit j below, bit j + 32 above.
_LANES = (1 << 32) + 1


def term_hashes(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` and ``h``, a row per word pair of each text.

    A single word stands alone; a text without words gives one row with a null.
    """
    words = texts.select(*keys, F.split(F.trim(F.regexp_replace(
        F.coalesce(text_col, F.lit("")), _SPACE, " ")), " ").alias("_words"))
    size = F.size("_words")
    pairs = words.select(*keys, F.slice("_words", 1, F.greatest(size - 1, F.lit(1))).alias("_a"),
                         F.slice("_words", 2, size).alias("_b"))
    each = pairs.select(*keys, F.explode(F.arrays_zip("_a", "_b")).alias("_t"))
    return each.select(*keys, F.when(F.col("_t._a") != "", F.xxhash64("_t._a", "_t._b")).alias("h"))


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (long) of every text.

    A bit is set if it is set in over half of the votes. Equal texts have equal
    fingerprints, whatever their keys; texts without words get 0. Keys must be
    unique: texts that share them are taken as one. Votes are summed before
    the shuffle, so a text of any length moves as one short row.
    """
    sums = term_hashes(texts, keys, text_col).groupBy(*keys).agg(F.count("h").alias("n"), *[
        F.sum(F.shiftrightunsigned("h", j).bitwiseAND(F.lit(_LANES))).alias(f"v{j}") for j in range(32)])
    low = lambda j: F.col(f"v{j}").bitwiseAND(F.lit((1 << 32) - 1))
    high = lambda j: F.shiftrightunsigned(f"v{j}", 32)
    bits = [F.when(side(j) * 2 > F.col("n"), F.lit(1 << j + at if j + at < 63 else -(1 << 63)).cast("long")).otherwise(F.lit(0).cast("long"))
            for at, side in ((0, low), (32, high)) for j in range(32)]
    return sums.select(*keys, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def within(queries: DataFrame, prints: DataFrame, radius: int = 3, spare: int = 2) -> DataFrame:
    """All pairs (``query``, ``fingerprint``) at most ``radius`` bits apart.

    Both tables hold distinct longs in ``fingerprint``. The 64 bits are cut
    into ``radius + spare`` blocks. ``radius`` differing bits leave ``spare``
    blocks alone, so there is a table for each choice of that many blocks,
    sorted by them. More ``spare`` means more tables and longer keys.
    """
    n = radius + spare
    edges = [64 * i // n for i in range(n + 1)]
    masks = [sum((1 << edges[b + 1]) - (1 << edges[b]) for b in choice) for choice in combinations(range(n), spare)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]

    def tables(df: DataFrame, name: str) -> DataFrame:
        lead = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("lead"))
                         for i, m in enumerate(signed)])
        return df.select(F.col("fingerprint").alias(name), F.inline(lead))

    near = tables(queries, "query").join(tables(prints, "fingerprint"), ["table", "lead"]).where(
        F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint"))) <= radius)
    return near.select("query", "fingerprint").distinct()


def edit_report(docs: DataFrame, radius: int = 3) -> DataFrame:
    """How fingerprints tell an edit of a document from another document.

    ``docs`` has ``doc_id`` (unique), ``text``, ``edited`` (another version of
    the text) and ``next_id`` (a document to compare with). Returns the digest
    of the edited text, both fingerprints as hex, their likeness, and that to
    the other document; for every fiftieth document also ``n_near``, how many
    documents lie within ``radius`` bits, itself included. A null text is empty.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    size = F.length(text("text")).cast("long").alias("n_chars")
    both = docs.select("doc_id", "next_id", F.explode(F.array(
        F.struct(F.lit(None).cast("string").alias("sha"), size, text("text").alias("text")),
        F.struct(F.sha2(text("edited").cast("binary"), 256).alias("sha"), size, text("edited").alias("text")))).alias("t"))
    prints = stored(fingerprints(both.select("doc_id", "next_id", "t.*"), ["doc_id", "next_id", "n_chars", "sha"]), "prints")
    own = prints.where("sha is null").select("doc_id", "fingerprint")
    edited = prints.where("sha is not null").withColumnRenamed("fingerprint", "edited_print")
    other = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_print"))
    kinds = own.groupBy("fingerprint").agg(F.count("*").alias("n"))
    near = (within(own.where("doc_id % 50 = 0").select("fingerprint").distinct(), kinds.select("fingerprint"), radius)
            .join(kinds, "fingerprint").groupBy(F.col("query").alias("fingerprint")).agg(F.sum("n").alias("n_near")))
    asked = own.where("doc_id % 50 = 0").join(near, "fingerprint").select("doc_id", "n_near")
    as_hex = lambda c: F.lpad(F.lower(F.hex(c)), 16, "0")
    return (edited.join(own, "doc_id").join(other, "next_id", "left").join(asked, "doc_id", "left")
            .select("doc_id", "n_chars", F.col("sha").alias("edited_sha256"), as_hex("fingerprint").alias("fingerprint"),
                    as_hex("edited_print").alias("edited_fingerprint"),
                    likeness(F.col("fingerprint"), F.col("edited_print")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_print")).alias("near_next"), "n_near"))
