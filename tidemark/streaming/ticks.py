"""Tick streams: deduplicated trades, closed one-minute bars, and the detector
chained on those bars in the same query.

A watermarked window aggregate collects the ticks of each symbol and minute as a
set: one entry in the state store a minute, in which a repeated tick stands once,
kept until the minute closes. A late tick counts while its minute is open. In
append mode a bar is emitted once its minute has closed; the
detector then windows the emitted bars by their event time
(``window_time`` of the bar, its last microsecond), which puts each bar in the
same sliding windows as its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from tidemark.operators import windows as W
from tidemark.operators.bars import tick_reason
from tidemark.sources.tables import read_ticks

TICK_SCHEMA = StructType([
    StructField("tick_id", LongType()), StructField("symbol", StringType()),
    StructField("ts", TimestampType()), StructField("price", DoubleType()),
    StructField("size", LongType()), StructField("venue", StringType()),
    StructField("received_at", TimestampType()),
])


def stage_ticks(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Write the tick table as Parquet files a tick stream can read."""
    read_ticks(spark, tables_dir).write.parquet(folder)


def tick_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TICK_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def drop_repeated(stream: DataFrame, key: str, ts: str, lateness: str = "10 minutes") -> DataFrame:
    """Pass the first row of each ``key``; repeats are dropped.

    Keys are remembered until the watermark (greatest ``ts`` minus
    ``lateness``) passes them. ``ts`` should be the arrival time: a row whose
    ``ts`` lies behind the watermark is dropped, which by arrival time can
    only be a copy, but by event time may be a late first delivery.
    """
    return stream.withWatermark(ts, lateness).dropDuplicatesWithinWatermark([key])


def tick_bars_stream(ticks: DataFrame, lateness: str = "2 minutes",
                     interval: str = "1 minute") -> DataFrame:
    """Closed OHLCV bars per symbol from a tick stream: ticks failing the
    price and size rules are dropped, repeated tick ids dropped, and a bar is
    emitted once the watermark passes its end. Adds ``_t``, the bar's event
    time for a downstream window."""
    usable = ticks.where(tick_reason(F.col("price"), F.col("size")).isNull()).withWatermark("ts", lateness)
    # Copies of a tick are equal in every column, so a set holds it once.
    minutes = usable.groupBy("symbol", F.window("ts", interval).alias("_w")).agg(
        F.collect_set(F.struct("ts", "tick_id", "price", "size")).alias("_ticks"))
    ticks_of = F.col("_ticks")
    bars = minutes.select(
        "symbol", "_w", F.array_min(ticks_of)["price"].alias("open"), F.array_max(ticks_of["price"]).alias("high"),
        F.array_min(ticks_of["price"]).alias("low"), F.array_max(ticks_of)["price"].alias("close"),
        F.aggregate(ticks_of["size"], F.lit(0).cast("long"), lambda total, size: total + size).alias("volume"),
        F.size(ticks_of).cast("long").alias("trades"))
    return bars.select("symbol", F.col("_w.start").alias("bar_start"), "open", "high", "low",
                       "close", "volume", "trades", F.window_time("_w").alias("_t"))


def tick_detector_stream(ticks: DataFrame, *, size: str = "5 minutes", slide: str = "1 minute",
                         alpha: float = 0.3, threshold: float = 2.0,
                         band_width: float = 2.0) -> DataFrame:
    """Detector windows over the closed bars of a tick stream, in one query."""
    bars = tick_bars_stream(ticks)
    stats = W.window_stats(bars, ["symbol"], ts="_t", price="close", order=["bar_start"],
                           size=size, slide=slide, alpha=alpha, with_ewma=True)
    out = W.add_detector_columns(stats, threshold=threshold, band_width=band_width)
    return out.select("symbol", *W.DETECT_COLUMNS)
