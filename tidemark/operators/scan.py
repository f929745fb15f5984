"""Ordered scans over long series without gathering a series in one task.

A running computation along a series (its row number, a running EWMA) is
usually written as a window partitioned by the series key, which sends the
whole series to one task: a hot symbol holding a third of the rows would then
run on one core. Here the series is cut into blocks, each block is summarised
in parallel, the short list of block summaries is scanned per key, and the
result is joined back so every block finishes on its own:

* :func:`ordered_rank` and :func:`ordered_count` number rows (or count
  non-NULL values) by time blocks (a day by default): per-block counts are
  prefix-summed over the blocks of a key, a list as long as the key's days.
* :func:`running_max` carries the greatest (or the last) value along a series
  in the same way.
* :func:`running_ewma` cuts a series into blocks of R values such that
  ``(1 - alpha)^R`` is below double precision, finishes each block with a
  rescaled running sum, and hands each block what the previous one left, by
  an equi-join: there is no fold along the whole series at all.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.windows import interval_us, pane_start


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps the left key columns."""
    keys = list(keys)
    renamed = right
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"_rk{i}")
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(renamed[f"_rk{i}"]) for i, k in enumerate(keys)])
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_rk{i}" for i in range(len(keys))])


def time_slices(df: DataFrame, n: int, col: str = "arrived_at", name: str = "run") -> DataFrame:
    """Tag rows with ``name`` 0..n-1: equal slices of the ``col`` time range in
    time order (the range is one aggregate row), e.g. to replay a feed in
    ``n`` arrival batches."""
    lo, hi = df.agg(F.unix_micros(F.min(col)), F.unix_micros(F.max(col))).first()
    lo = lo or 0
    span = (hi - lo + 1) if hi is not None else 1
    return df.withColumn(name, F.floor((F.unix_micros(col) - F.lit(lo)) * F.lit(n)
                                       / F.lit(span)).cast("int"))


def ordered_rank(df: DataFrame, keys: Sequence[str], order: str, *,
                 block: str | int = "1 day", name: str = "_rank") -> DataFrame:
    """Add the 1-based position of each row within its key, ordered by the
    timestamp column ``order`` (unique within a key)."""
    keys = list(keys)
    blocked = df.withColumn("_blk", pane_start(F.col(order), interval_us(block)))
    counts = blocked.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = counts.select(*keys, "_blk",
                           F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_before"))
    joined = join_on_keys(blocked, prefix, [*keys, "_blk"])
    within = Window.partitionBy(*keys, "_blk").orderBy(order)
    return (joined.withColumn(name, F.col("_before") + F.row_number().over(within))
            .drop("_blk", "_before"))


def _running_last(ranked: DataFrame, keys: list[str], x: Column, name: str) -> DataFrame:
    """alpha = 1: the last non-NULL value so far, by blocks of rows."""
    blk = ranked.withColumn("_b", F.floor((F.col("_r") - 1) / F.lit(4096)))
    upto = Window.partitionBy(*keys, "_b").orderBy("_r").rowsBetween(
        Window.unboundedPreceding, 0)
    blk = blk.withColumn("_lastin", F.last(x, ignorenulls=True).over(upto))
    summary = blk.groupBy(*keys, "_b").agg(
        F.max_by(x, F.when(x.isNotNull(), F.col("_r"))).alias("_blast"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prev = summary.select(*keys, "_b",
                          F.last("_blast", ignorenulls=True).over(earlier).alias("_prev"))
    joined = join_on_keys(blk, prev, [*keys, "_b"])
    return (joined.withColumn(name, F.coalesce("_lastin", "_prev"))
            .drop("_r", "_b", "_lastin", "_prev"))


def ordered_count(df: DataFrame, keys: Sequence[str], order: str, value: str, *,
                  block: str | int = "1 day", name: str = "_cnt") -> DataFrame:
    """Add, per row, the number of non-NULL ``value`` at or before it within
    its key in ``order``: per-block counts prefix-summed over the short list of
    blocks, plus a running count inside each block."""
    keys = list(keys)
    blocked = df.withColumn("_tblk", pane_start(F.col(order), interval_us(block)))
    counts = blocked.groupBy(*keys, "_tblk").agg(F.count(value).alias("_c"))
    earlier = Window.partitionBy(*keys).orderBy("_tblk").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = counts.select(*keys, "_tblk",
                           F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_before"))
    joined = join_on_keys(blocked, prefix, [*keys, "_tblk"])
    upto = Window.partitionBy(*keys, "_tblk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0)
    return (joined.withColumn(name, F.col("_before") + F.count(value).over(upto))
            .drop("_tblk", "_before"))


def running_max(df: DataFrame, keys: Sequence[str], order: str, value: str, *, own: bool = True,
                block: str | int = "1 day", name: str = "_max") -> DataFrame:
    """Add the greatest non-NULL ``value`` at or before each row of its key in
    ``order`` (only before it, unless ``own``).

    With a struct that starts with ``order`` this is the last value so far. The
    maxima of the blocks are scanned per key, the rows only within their block.
    """
    keys = list(keys)
    blocked = df.withColumn("_tblk", pane_start(F.col(order), interval_us(block)))
    best = blocked.groupBy(*keys, "_tblk").agg(F.max(value).alias("_best"))
    earlier = Window.partitionBy(*keys).orderBy("_tblk").rowsBetween(Window.unboundedPreceding, -1)
    before = best.select(*keys, "_tblk", F.max("_best").over(earlier).alias("_before"))
    upto = Window.partitionBy(*keys, "_tblk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    return (join_on_keys(blocked, before, [*keys, "_tblk"])
            .withColumn(name, F.greatest("_before", F.max(value).over(upto))).drop("_tblk", "_before"))


# Blocks of R prices with (1 - alpha)^R = e^-40 whose factor is not yet 0: the
# smallest double is about e^-745.
_REACH = 19


def running_ewma(df: DataFrame, keys: Sequence[str], order: str, value: str, *,
                 alpha: float = 0.3, name: str = "ewma_slow",
                 time_block: str | int = "1 day") -> DataFrame:
    """Running EWMA of ``value`` along each key in ``order``.

    NULL until the first non-NULL value, which seeds it; each later non-NULL
    value ``x`` gives ``alpha * x + (1 - alpha) * previous``; a NULL value
    keeps the previous result without decay. ``order`` must be unique per key.

    Rows are cut into blocks of ``R`` non-NULL values with
    ``(1 - alpha)^R <= e^-40``. Within a block, with ``k_i`` the block's
    values up to row i, ``e_i = b^k_i * (e_in + S_i)`` where
    ``S_i = sum(alpha * x_j * b^-k_j)`` is a running sum (``b = 1 - alpha``,
    and ``b^-R`` stays far from overflow). Unrolled, what a block receives is
    the sum of ``b^(R*j) * S_R`` over the blocks ``j`` before it, the first of
    which also holds the seed. Beyond ``_REACH`` blocks the factor is 0 in
    double precision, whatever the prices, so each block hands its share to
    that many later ones. No key is ever gathered in one task.
    """
    keys = list(keys)
    a, b = float(alpha), 1.0 - float(alpha)
    x = F.col(value)
    if a <= 0.0:
        first = (df.where(x.isNotNull()).groupBy(*keys)
                 .agg(F.min(order).alias("_t0"), F.min_by(x, order).alias("_x0")))
        return (join_on_keys(df, first, keys, "left")
                .withColumn(name, F.when(F.col(order) >= F.col("_t0"), F.col("_x0"))).drop("_t0", "_x0"))
    if b <= 0.0:
        ranked = ordered_rank(df, keys, order, block=time_block, name="_r")
        return _running_last(ranked, keys, x, name)
    rows = max(1, math.ceil(40.0 / -math.log(b)))
    counted = ordered_count(df, keys, order, value, block=time_block, name="_nn")
    nn = F.col("_nn")
    blk = counted.withColumn("_b", F.when(nn > 0, F.floor((nn - 1) / F.lit(rows))))
    blk = blk.withColumn("_k", nn - F.col("_b") * F.lit(rows))
    upto = Window.partitionBy(*keys, "_b").orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0)
    term = F.lit(a) * x * F.pow(F.lit(b), -F.col("_k"))
    blk = (blk.withColumn("_s", F.coalesce(F.sum(term).over(upto), F.lit(0.0)))
           .withColumn("_f0", F.first(x, ignorenulls=True).over(upto)))
    summary = (blk.where(F.col("_b").isNotNull()).groupBy(*keys, "_b")
               .agg((F.sum(term) + F.when(F.col("_b") == 0, F.min_by(x, F.when(x.isNotNull(), F.col(order))))
                     .otherwise(0.0)).alias("_stot")))
    handed = (summary.withColumn("_j", F.explode(F.sequence(F.lit(1), F.lit(_REACH))))
              .select(*keys, (F.col("_b") + F.col("_j")).alias("_b"),
                      (F.pow(F.lit(b), F.lit(rows) * F.col("_j")) * F.col("_stot")).alias("_part"))
              .groupBy(*keys, "_b").agg(F.sum("_part").alias("_ein")))
    joined = join_on_keys(blk, handed, [*keys, "_b"], "left")
    e0 = F.when(F.col("_b") == 0, F.col("_f0")).otherwise(F.col("_ein"))
    result = F.when(F.col("_b").isNotNull(), F.pow(F.lit(b), F.col("_k")) * (e0 + F.col("_s")))
    return joined.withColumn(name, result).drop("_nn", "_b", "_k", "_s", "_ein", "_f0")


def with_neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, *,
                    before: int = 0, after: int = 0, block: str | int = "1 day",
                    names: tuple[str, str] = ("before", "after")) -> DataFrame:
    """Add the values of the ``before`` rows before each row and of the ``after``
    rows after it, both in order, as arrays; fewer at the ends of a series.

    ``order`` starts with a timestamp and is unique per key; ``value`` holds no
    NULL. A block finds its neighbours inside itself, and is given the last
    values of the blocks before it and the first ones of those after it.
    """
    keys, order = list(keys), list(order)
    # As one value, the key and block can be joined without a further shuffle, NULL keys too.
    inside = Window.partitionBy("_part").orderBy(*order)
    none = F.array().cast(df.select(F.array(value)).schema[0].dataType)
    near = lambda steps: F.array_compact(F.array(*[F.lag(value, k).over(inside) for k in steps])) if steps else none
    part = F.struct(*keys, pane_start(F.col(order[0]), interval_us(block)).alias("_blk"))
    rows = df.withColumn("_part", part).withColumns(
        {"_back": near(range(before, 0, -1)), "_ahead": near(range(-1, -after - 1, -1))})
    last = lambda c, n: F.slice(c, F.greatest(F.size(c) - n, F.lit(0)) + 1, n) if n else none
    first = lambda c, n: F.slice(c, 1, n) if n else none
    own = F.array(value)
    ends = {"_first": F.lag(order[0]).over(inside).isNull(), "_last": F.lead(order[0]).over(inside).isNull()}
    held = lambda end, values: F.first(F.when(F.col(end), values), ignorenulls=True)
    edges = rows.withColumns(ends).where("_first or _last").groupBy("_part").agg(
        held("_last", last(F.concat("_back", own), before)).alias("_tail"),
        held("_first", first(F.concat(own, "_ahead"), after)).alias("_head"))
    # Every block has a row, so that many blocks are enough.
    blocks = Window.partitionBy(*[f"_part.{k}" for k in keys]).orderBy("_part._blk")
    beside = lambda c, n, start, end: F.flatten(F.collect_list(c).over(blocks.rowsBetween(start, end))) if n else none
    edges = edges.select("_part", last(beside("_tail", before, -before, -1), before).alias("_tail"),
                         first(beside("_head", after, 1, after), after).alias("_head"))
    return rows.join(edges, "_part").withColumns({
        names[0]: last(F.concat("_tail", "_back"), before), names[1]: first(F.concat("_ahead", "_head"), after)}
    ).drop("_part", "_back", "_ahead", "_tail", "_head", *(n for n, k in zip(names, (before, after)) if not k))
