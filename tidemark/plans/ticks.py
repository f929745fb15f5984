"""Jobs over the trade tick feed (``ticks``).

Ticks arrive in arrival order with redeliveries (exact copies sharing a
``tick_id``), late rows, out-of-session trades and bad prices. Cleaning keeps
one row per ``tick_id`` with a positive price and size; the bars and detectors
work on the clean ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import bars as B
from tidemark.operators import windows as W
from tidemark.operators.prints import judge_prints, repaired_bars
from tidemark.session import stored, use_utc
from tidemark.sources.tables import read_ticks

TICK_COLUMNS = ["tick_id", "symbol", "ts", "price", "size", "venue", "received_at"]
OHLCV_COLUMNS = ["symbol", "bar_start", "open", "high", "low", "close", "volume", "trades"]


def clean_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return B.clean_ticks(read_ticks(spark, tables_dir, TICK_COLUMNS))


def tick_clean(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Distinct ticks with a usable price and size; the dropped ones, with the
    first failing rule, are written to ``quarantine_path`` when given."""
    use_utc(spark)
    ticks = read_ticks(spark, tables_dir, TICK_COLUMNS)
    if quarantine_path:
        B.tick_quarantine(ticks).write.parquet(quarantine_path)
    return B.clean_ticks(ticks)


def tick_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct ticks the cleaner drops, each with the first failing rule
    (no usable price, non-positive price, no size, non-positive size)."""
    use_utc(spark)
    return B.tick_quarantine(read_ticks(spark, tables_dir, TICK_COLUMNS)).select(
        *TICK_COLUMNS, "reason")


def ohlcv_bars(spark: SparkSession, tables_dir: str, interval: str = "1 minute") -> DataFrame:
    """OHLCV bars per symbol from clean ticks, one minute by default."""
    use_utc(spark)
    ticks = B.usable_ticks(read_ticks(spark, tables_dir, ["tick_id", "symbol", "ts", "price",
                                                         "size"]))
    bars = B.to_bars(ticks, ["symbol"], interval=interval, distinct_by="tick_id")
    return bars.select(*OHLCV_COLUMNS)


def bad_print_repair(spark: SparkSession, tables_dir: str, set_aside_path: str | None = None) -> DataFrame:
    """One-minute bars without trades priced far off those around them. These,
    with their reference price, are written to ``set_aside_path`` when given."""
    ticks = clean_ticks(spark, tables_dir).select("tick_id", "symbol", "ts", "price", "size")
    judged = judge_prints(stored(ticks, "clean-ticks"))
    if set_aside_path:
        judged.where("is_bad").drop("is_bad").write.parquet(set_aside_path)
    return repaired_bars(judged).select(*OHLCV_COLUMNS, "removed")


def tick_window_detect(spark: SparkSession, tables_dir: str, *, size: str = "5 minutes",
                       slide: str = "1 minute", alpha: float = 0.3, threshold: float = 2.0,
                       band_width: float = 2.0) -> DataFrame:
    """The detector on every clean trade, ordered by (ts, tick_id)."""
    use_utc(spark)
    ticks = B.usable_ticks(read_ticks(spark, tables_dir, ["tick_id", "symbol", "ts", "price",
                                                         "size"]))
    det = W.detect(ticks, ["symbol"], ts="ts", price="price", order=["ts", "tick_id"],
                   size=size, slide=slide, alpha=alpha, threshold=threshold,
                   band_width=band_width, distinct_by="tick_id")
    return det.select("symbol", *W.DETECT_COLUMNS)


def tick_bar_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detector over one-minute bars built from clean ticks."""
    bars = ohlcv_bars(spark, tables_dir)
    det = W.detect(bars, ["symbol"], ts="bar_start", price="close", order=["bar_start"],
                   size="5 minutes", slide="1 minute")
    return det.select("symbol", *W.DETECT_COLUMNS)


def zscore_percentiles_approx(spark: SparkSession, tables_dir: str,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of abs(z) per symbol from tick-level detection.

    ``percentile_approx`` returns values from the data with a rank error of at
    most ``n / accuracy``; it merges per-partition sketches, so a hot symbol
    never has to be gathered in one place.
    """
    det = tick_window_detect(spark, tables_dir).where(F.col("z_score").isNotNull())
    v = F.abs(F.col("z_score"))
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    return (det.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("symbol", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def active_symbols_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: tick count and HyperLogLog estimates of distinct symbols
    and venues (relative standard deviation ``rsd``)."""
    use_utc(spark)
    ticks = read_ticks(spark, tables_dir, ["symbol", "ts", "venue"])
    return (ticks.groupBy(F.to_date("ts").alias("trade_date"))
            .agg(F.count(F.lit(1)).alias("ticks"),
                 F.approx_count_distinct("symbol", rsd).alias("symbols_est"),
                 F.approx_count_distinct("venue", rsd).alias("venues_est")))
