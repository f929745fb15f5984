"""Replay of trades on stored suggestions.

A suggestion can be acted on only once its result part has been written, and
only at the next price that is really traded; both are kept apart from the
window the suggestion speaks of, so the replay never looks ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.signals import BEARISH, BULLISH
from tidemark.operators.scan import running_max, with_neighbours
from tidemark.operators.windows import interval_us


def replay_trades(bars: DataFrame, signals: DataFrame, interval: str = "1 minute") -> DataFrame:
    """Gain per symbol of being in the market while its trend is bullish.

    ``bars`` has one row per ``symbol`` and ``bar_start`` (whole intervals) with
    ``open`` and ``close`` above 0. ``signals`` are result rows with ``trend``;
    each is visible from ``modified_at`` on. At a bar, the visible row with the
    newest window decides: in if bullish, out if bearish, no change without a
    trend. A bar gains from its open to the next bar's open, the last one to
    its close. Bars before the first trend don't count; a symbol without
    counted bars has no row. Nothing is deducted for costs.
    """
    at = F.unix_micros("modified_at")
    first_bar = F.timestamp_micros(at + F.pmod(-at, F.lit(interval_us(interval))))
    # What becomes visible between two bars is one row, however many were written.
    news = signals.where("symbol is not null").groupBy("symbol", first_bar.alias("bar_start")).agg(
        F.max(F.struct("window_end", "modified_at", "path", "line_no", "trend")).alias("news"))
    priced = with_neighbours(bars, ["symbol"], ["bar_start"], "open", after=1, names=("before", "later"))
    priced = priced.select("symbol", "bar_start", F.log(F.coalesce(F.get("later", F.lit(0)), "close") / F.col("open")).alias("gain"))
    seen = running_max(priced.join(news, ["symbol", "bar_start"], "full"), ["symbol"], "bar_start", "news", name="current")
    trend = F.col("current.trend")
    moves = seen.where("gain is not null").select(
        "symbol", "bar_start", "gain", F.when(trend.isNotNull(), F.struct("bar_start", trend.alias("trend"))).alias("told"))
    held = running_max(moves, ["symbol"], "bar_start", "told", own=False, name="held")
    state = F.coalesce("told", "held")["trend"]
    is_in, was_in = state == BULLISH, F.coalesce(F.col("held.trend"), F.lit(BEARISH)) == BULLISH
    percent = lambda log_gain: 100 * F.expm1(F.coalesce(log_gain, F.lit(0.0)))
    return held.where(state.isNotNull()).groupBy("symbol").agg(
        F.min("bar_start").alias("first_bar"), F.count(F.lit(1)).alias("bars"), F.count_if(is_in).alias("bars_in"),
        F.count_if(is_in & ~was_in).alias("buys"), percent(F.sum(F.when(is_in, F.col("gain")))).alias("trade_return_pct"),
        percent(F.sum("gain")).alias("hold_return_pct"))
