"""Unusual prices, judged by how each symbol normally moves.

A price inside its own sample of five can never be two deviations from the
mean, so a five-minute window of one-minute bars raises no flag. Here a bar is
compared with the bars before it instead, on a scale learned from past days.

The deviation of a bar is its distance from the median of the last few closes,
as a share of it. A median is not moved by one wrong price, so neither the bar
after a bad one nor the way back from it counts as unusual. The model of a
symbol is the deviation that all but a small share of its past bars stay below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.indicators import median_of
from tidemark.operators.scan import join_on_keys, with_neighbours

#: Closes that a bar is compared with.
RECENT = 3
#: Share of past bars that may deviate more than what counts as usual.
UNUSUAL = 0.02


def deviations(bars: DataFrame) -> DataFrame:
    """Adds ``deviation``, from earlier bars only; NULL for a symbol's first bar.

    ``bars`` has one row per ``symbol`` and ``datetime`` with a ``close`` above 0.
    """
    near = with_neighbours(bars, ["symbol"], ["datetime"], "close", before=RECENT)
    return near.withColumn("deviation", F.abs(F.try_divide(F.col("close"), median_of(F.col("before"))) - 1)).drop("before")


def learn_moves(past: DataFrame, unusual: float = UNUSUAL) -> DataFrame:
    """The usual deviation per symbol, and under a NULL symbol that of all bars."""
    usual = F.percentile_approx("deviation", F.lit(1 - unusual), F.lit(10_000))
    return deviations(past).rollup("symbol").agg(usual.alias("usual")).where("usual > 0")


def score_moves(bars: DataFrame, model: DataFrame) -> DataFrame:
    """Adds ``score``, the deviation in units of the usual one, and ``is_anomaly``
    where it is above 1.

    A symbol that the model does not know is judged by the deviation of all bars.
    A bar with nothing to compare it with scores 0.
    """
    of_all = model.where("symbol is null").select(F.max("usual")).scalar()
    known = join_on_keys(deviations(bars), model.where("symbol is not null"), ["symbol"], "left")
    score = F.coalesce(F.try_divide("deviation", F.coalesce("usual", of_all)), F.lit(0.0))
    return known.withColumns({"score": score, "is_anomaly": score > 1}).drop("deviation", "usual")


def moves(bars: DataFrame) -> DataFrame:
    """Percent change of each close since the bar exactly one minute earlier;
    a bar without one gives no row."""
    last = with_neighbours(bars.select("symbol", "datetime", "close", F.struct("datetime", "close").alias("_bar")),
                           ["symbol"], ["datetime"], "_bar", before=1)
    last = last.withColumn("_last", F.get("before", F.lit(0)))
    return last.where(F.unix_micros("datetime") - F.unix_micros("_last.datetime") == 60_000_000).select(
        "symbol", "datetime", (100 * (F.col("close") / F.col("_last.close") - 1)).alias("move"))


def own_moves(moved: DataFrame) -> DataFrame:
    """Adds ``market_move``, the median of all other symbols' moves at the time (0
    without any), and ``own_move``, what is left of the move without it."""
    ordered, n = F.sort_array(F.collect_list("move")), F.count("*")
    # The median of the others lies beside the middle: four values at most decide it.
    at = moved.groupBy("datetime").agg(F.struct(ordered.alias("all"), n.alias("n")).alias("m")).select(
        "datetime", "m.n", *[F.get("m.all", (F.floor(i) + step).cast("int")).alias(f"_{name}{step}")
                             for name, i in (("a", (F.col("m.n") - 2) / 2), ("b", (F.col("m.n") - 1) / 2)) for step in (0, 1)])
    other = lambda name: F.when(F.col("move") > F.col(f"_{name}0"), F.col(f"_{name}0")).otherwise(F.col(f"_{name}1"))
    market = F.when(F.col("n") > 1, (other("a") + other("b")) / 2).otherwise(0.0)
    return moved.join(at, "datetime").withColumn("market_move", market).select(
        "symbol", "datetime", "move", "market_move", (F.col("move") - F.col("market_move")).alias("own_move"))


def score_own_moves(own: DataFrame, *, recent: int = 60, least: int = 20, threshold: float = 2.0) -> DataFrame:
    """Adds the z-score of each own move against the symbol's ``recent`` ones before
    it, and ``is_anomaly``; both are NULL with fewer than ``least`` or equal ones."""
    near = with_neighbours(own, ["symbol"], ["datetime"], "own_move", before=recent)
    n, past = F.size("before"), F.col("before")
    near = near.withColumn("_mean", F.aggregate(past, F.lit(0.0), lambda a, x: a + x) / F.nullif(n, F.lit(0)))
    squares = F.aggregate(past, F.lit(0.0), lambda a, x: a + (x - F.col("_mean")) * (x - F.col("_mean")))
    judged = (n >= least) & (F.array_min(past) < F.array_max(past))
    z = F.when(judged, F.try_divide(F.col("own_move") - F.col("_mean"), F.sqrt(squares / (n - 1))))
    return near.withColumn("z_score", z).withColumn("is_anomaly", F.abs("z_score") > threshold).drop("before", "_mean")
