"""Trades priced far off the trades around them.

A mistyped price (ten times too high, say) makes its minute's bar and every
window over it unusual. It is told from a real jump by its neighbours: the next
trades go on at the old price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.indicators import median_of
from tidemark.operators.bars import bar_start
from tidemark.operators.scan import with_neighbours


def judge_prints(ticks: DataFrame, *, around: int = 5, least: int = 3, factor: float = 2.0) -> DataFrame:
    """Adds ``reference_price``, the median of the ``around`` ticks on either side,
    and ``is_bad`` where the price is more than ``factor`` times off it.

    ``ticks`` are clean: one row per ``tick_id`` with a price above 0. A tick
    with fewer than ``least`` neighbours is never bad; bad ones still count as
    neighbours.
    """
    near = with_neighbours(ticks, ["symbol"], ["ts", "tick_id"], "price", before=around, after=around, block="1 hour")
    near = near.withColumn("_near", F.concat("before", "after")).withColumn("reference_price", median_of(F.col("_near")))
    price, reference = F.col("price"), F.col("reference_price")
    off = (price > factor * reference) | (factor * price < reference)
    return near.withColumn("is_bad", (F.size("_near") >= least) & off).drop("before", "after", "_near")


def repaired_bars(judged: DataFrame, interval: str = "1 minute") -> DataFrame:
    """OHLCV bars without the bad prints, and the number ``removed`` from each;
    an interval that holds nothing else has no bar."""
    good = ~F.col("is_bad")
    at = F.when(good, F.struct("ts", "tick_id"))
    price = F.when(good, F.col("price"))
    return (judged.groupBy("symbol", bar_start(F.col("ts"), interval).alias("bar_start"))
            .agg(F.min_by("price", at).alias("open"), F.max(price).alias("high"), F.min(price).alias("low"),
                 F.max_by("price", at).alias("close"), F.sum(F.when(good, F.col("size"))).alias("volume"),
                 F.count(price).alias("trades"), F.count_if("is_bad").alias("removed"))
            .where("trades > 0"))
