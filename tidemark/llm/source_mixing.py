"""Mixing sources to target weights by thresholds on a document hash.

Every document has a fixed hash. What a source gives beyond whole copies of
itself are the documents whose hash lies below the source's threshold. The
threshold is found from sums of words by source and hash bucket: the bucket
that crosses the budget is split again, until it holds one hash value. Nothing
is sorted, and a larger budget always contains what a smaller one took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored, word_count

#: Bits of the hash that one histogram resolves.
BITS = 12
#: Bits of the hash in all.
HASH_BITS = 60


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2),
                   share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target size of every source.

    ``sizes`` has a row per source: ``source``, ``source_size``. Sources in
    code point order, null last, take the weights in turn and share
    ``share`` times all words. A target stops at ``most`` times the source's
    size; what is above goes to the others by weight, until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    # Sources fill up in the order of cap per weight. Those that come before a
    # source are full when it fills, so its level is what they leave, by weight.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    out = (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                   (F.row_number().over(order) - 1) % len(weights) + 1))
           .withColumn("cap", most * F.col("source_size"))
           .withColumn("budget", share * F.sum("source_size").over(every))
           .withColumn("left", F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
           .withColumn("open", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
           .withColumn("place", F.row_number().over(fill))
           .withColumn("full", F.col("cap") / F.col("weight") <= F.col("left") / F.col("open")))
    level = F.min(F.when(~F.col("full"), F.struct("place", (F.col("left") / F.col("open")).alias("level"))))
    return out.withColumn("level", level.over(every)["level"]).select(
        "source", "source_size", F.when(F.col("full"), F.col("cap"))
        .otherwise(F.col("weight") * F.col("level")).alias("target"))


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def hash_thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Adds ``threshold`` to ``budgets`` (``source``, ``budget``, ...).

    ``rows`` has ``source``, ``size`` and ``h``, a hash below 2^HASH_BITS. The
    words of a source's rows with ``h < threshold`` come as near to its budget
    as whole hash values allow.
    """
    state = budgets.withColumns({"low": F.lit(0).cast("long"), "rest": F.col("budget").cast("double")})
    names = budgets.columns
    for width in range(HASH_BITS - BITS, -1, -BITS):
        edge = state.select(F.col("source").alias("s"), F.col("low").alias("from"))
        inside = rows.join(F.broadcast(edge) if width == HASH_BITS - BITS else edge,
                           _same(F.col("source"), F.col("s")) & (
                               F.shiftright("h", width + BITS) == F.shiftright("from", width + BITS)))
        sums = (inside.groupBy("source", F.shiftright("h", width).alias("bucket"))
                .agg(F.sum("size").alias("words"), F.count("*").alias("n")))
        run = Window.partitionBy("source").orderBy("bucket")
        # The first bucket whose end lies beyond the budget is the one to split.
        crossing = (sums.withColumn("upto", F.sum("words").over(run))
                    .join(state.select(F.col("source").alias("s"), "rest"), _same(F.col("source"), F.col("s")))
                    .where("upto > rest").groupBy("source")
                    .agg(F.min(F.struct("bucket", F.expr("upto - words").alias("before"), "words", "n")).alias("c"))
                    .select(F.col("source").alias("s"), "c.*"))
        state = stored(
            state.select(*names, "low", "rest").join(crossing, _same(F.col("source"), F.col("s")), "left")
            .select(*names, F.coalesce(F.shiftleft("bucket", width), "low").alias("low"),
                    F.expr("rest - coalesce(before, 0)").alias("rest"),
                    # Without a crossing the whole source fits.
                    F.coalesce("words", F.lit(0)).alias("words"), F.coalesce("n", F.lit(0)).alias("n"),
                    F.col("bucket").isNull().alias("whole")), "thresholds")
        if width == 0 or state.where("n > 1").isEmpty():
            break
    step = F.lit(1 << width).cast("long")
    return state.select(*names, F.when(F.col("whole"), F.lit(1 << HASH_BITS))
                        .when(F.expr("rest * 2 >= words and words > 0"), F.col("low") + step)
                        .otherwise(F.col("low")).alias("threshold"))


def document_hash(id_col: str, text_col: str) -> Column:
    """The hash that decides whether a document is taken once more."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - HASH_BITS)


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often each document enters the mix.

    Returns a row per input row: ``doc_id``, ``source``, ``size`` (words; null
    text: 0), ``source_size``, ``target``, ``h`` (its hash) and ``copies``. A document is taken
    whole, floor or ceil of target / source size times. Reruns agree, since
    the choice rests on a hash of the id and the text. Rows equal in both are
    taken alike. A source without words gets a target of 0.
    """
    rows = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
        document_hash(id_col, text_col).alias("h")), "sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    budgets = stored(targets.withColumn("whole", whole.cast("long"))
                     .withColumn("budget", F.greatest(F.expr("target - whole * source_size"), F.lit(0.0))), "targets")
    limits = hash_thresholds(rows, budgets.withColumnRenamed("whole", "full_copies")).withColumnRenamed("source", "s")
    return rows.join(limits, _same(F.col("source"), F.col("s"))).select(
        "doc_id", "source", "size", "source_size", "target", "h",
        (F.col("full_copies") + (F.col("h") < F.col("threshold")).cast("long")).alias("copies"))
