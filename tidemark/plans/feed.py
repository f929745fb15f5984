"""Jobs over the delivered one-minute bar feed (``bar_feed``).

The feed is dirty: rows arrive out of order, files are redelivered (exact
copies with the same ``delivery_id``), bars are revised (same symbol and
minute, a later delivery), symbols come padded or in lower case, and prices
can be NULL or NaN. Readers trim and upper-case symbols and read NaN as NULL;
each job then either counts every delivery or first keeps the latest revision
per symbol and minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.indicators import band_flag, lower_band, upper_band, z_score
from tidemark.operators import bars as B
from tidemark.operators import windows as W
from tidemark.operators.moves import moves, own_moves, score_own_moves
from tidemark.session import stored, use_utc
from tidemark.sources.tables import BAR_VALUE_COLUMNS, read_bar_feed, read_table

BAR_HISTORY_COLUMNS = ["symbol", "datetime", *BAR_VALUE_COLUMNS]


def latest_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bar per symbol and minute: the delivery with the greatest
    ``(arrived_at, delivery_id)``, with the number of deliveries of the key."""
    use_utc(spark)
    feed = read_bar_feed(spark, tables_dir, ["delivery_id", "symbol", "datetime",
                                             *BAR_VALUE_COLUMNS, "arrived_at"])
    return B.latest_revision(feed)


def bar_latest_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivered revision per symbol and minute."""
    return latest_bars(spark, tables_dir).select(
        "symbol", "datetime", *BAR_VALUE_COLUMNS, "delivery_id", "arrived_at", "deliveries")


def window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and 5-minute window sliding by 1: count, mean, deviation,
    latest close and the ordered list of closes, every delivery counted."""
    use_utc(spark)
    feed = read_bar_feed(spark, tables_dir, ["delivery_id", "symbol", "datetime", "close"])
    stats = W.window_stats(feed, ["symbol"], ts="datetime", price="close",
                           order=["datetime", "delivery_id"], size="5 minutes",
                           slide="1 minute", with_ewma=False, with_closes=True,
                           collapse_copies=True)
    return stats.select("symbol", "window_start", "window_end", "n_obs", "mean_close",
                        "std_close", "latest_close", "closes")


def detect_windows_batch(spark: SparkSession, tables_dir: str, *, size: str = "5 minutes",
                         slide: str = "1 minute", alpha: float = 0.3, threshold: float = 2.0,
                         band_width: float = 2.0) -> DataFrame:
    """Batch backfill of the combined detector over the latest bar revisions."""
    bars = latest_bars(spark, tables_dir)
    det = W.detect(bars, ["symbol"], ts="datetime", price="close", order=["datetime"],
                   size=size, slide=slide, alpha=alpha, threshold=threshold,
                   band_width=band_width)
    return det.select("symbol", *W.DETECT_COLUMNS)


def market_adjusted_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute price moves that the rest of the market does not share."""
    bars = latest_bars(spark, tables_dir).where("close > 0 and close < double('inf')")
    return score_own_moves(own_moves(stored(moves(bars), "moves")))


def bar_feed_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered bar with ``valid`` and the first failing rule."""
    use_utc(spark)
    feed = read_bar_feed(spark, tables_dir, ["delivery_id", "symbol", "datetime",
                                             *BAR_VALUE_COLUMNS, "arrived_at"])
    listed = read_table(spark, tables_dir, "instruments", ["symbol"])
    return B.validate_bars(feed, listed).select(
        "delivery_id", "symbol", "datetime", *BAR_VALUE_COLUMNS, "arrived_at", "valid", "reason")


def write_validated(spark: SparkSession, tables_dir: str, valid_path: str,
                    quarantine_path: str) -> None:
    """Write the valid delivered bars to ``valid_path`` and the others, with
    their reason, to ``quarantine_path`` (one pass over the feed, cached
    between the two writes)."""
    checked = bar_feed_validate(spark, tables_dir).persist()
    try:
        checked.where("valid").drop("valid", "reason").write.parquet(valid_path)
        checked.where("NOT valid").drop("valid").write.parquet(quarantine_path)
    finally:
        checked.unpersist()


def bar_feed_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and UTC day: deliveries, bars, repeats, revisions and how late
    the feed delivered (seconds after the bar's minute closed)."""
    use_utc(spark)
    feed = read_bar_feed(spark, tables_dir, ["delivery_id", "symbol", "datetime", "arrived_at"])
    delay = ((F.unix_micros("arrived_at") - F.unix_micros("datetime") - F.lit(60_000_000))
             / F.lit(1e6))
    per_day = (feed.withColumn("trade_date", F.to_date("datetime"))
               .withColumn("_delay", delay)
               .groupBy("symbol", "trade_date")
               .agg(F.count(F.lit(1)).alias("deliveries"),
                    F.count_distinct("datetime").alias("bars"),
                    F.count_distinct("delivery_id").alias("_ids"),
                    F.avg("_delay").alias("mean_delay_seconds"),
                    F.max("_delay").alias("max_delay_seconds"),
                    F.count(F.when(F.col("_delay") > 120, 1)).alias("late")))
    return per_day.select("symbol", "trade_date", "deliveries", "bars",
                          (F.col("deliveries") - F.col("_ids")).alias("repeats"),
                          (F.col("_ids") - F.col("bars")).alias("revisions"),
                          "mean_delay_seconds", "max_delay_seconds", "late")


def ohlcv_rollup(spark: SparkSession, tables_dir: str, interval: str | int = "60 minutes") -> DataFrame:
    """Roll the latest one-minute bars (with a close) up to coarser bars; a
    number is an interval in minutes."""
    interval = f"{interval} minutes" if isinstance(interval, int) else interval
    bars = latest_bars(spark, tables_dir).where(F.col("close").isNotNull())
    return B.rollup_bars(bars, ["symbol"], interval=interval, ts="datetime").select(
        "symbol", "bar_start", "open", "high", "low", "close", "volume", "bars")


def daily_bar_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and UTC day: first, last, mean, deviation, range, change and
    volume of the close, from the latest bars with a close."""
    bars = latest_bars(spark, tables_dir).where(F.col("close").isNotNull())
    day = (bars.withColumn("trade_date", F.to_date("datetime"))
           .groupBy("symbol", "trade_date")
           .agg(F.count(F.lit(1)).alias("bars"),
                F.min_by("close", "datetime").alias("first_close"),
                F.max_by("close", "datetime").alias("last_close"),
                F.avg("close").alias("mean_close"),
                F.stddev_samp("close").alias("std_close"),
                F.min("close").alias("min_close"),
                F.max("close").alias("max_close"),
                F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume")))
    first, last = F.col("first_close"), F.col("last_close")
    change = F.when(first != 0, F.lit(100.0) * (last - first) / first)
    return day.select("symbol", "trade_date", "bars", "first_close", "last_close", "mean_close",
                      "std_close", "min_close", "max_close", change.alias("change_pct"),
                      "volume")


# The grid of the parameter sweep: window sizes in minutes and thresholds.
SWEEP_SIZES_MINUTES = [5, 10, 20, 60]
SWEEP_THRESHOLDS = [1.5, 2.0, 2.5, 3.0]


def parameter_sweep(spark: SparkSession, tables_dir: str,
                    sizes_minutes: list[int] = SWEEP_SIZES_MINUTES,
                    thresholds: list[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """How often the detector flags for each window size and threshold.

    The panes are summarised once and folded into the windows of every size in
    one aggregate; all thresholds are evaluated on the same window rows.
    """
    bars = latest_bars(spark, tables_dir)
    slide = W.interval_us("1 minute")
    panes = W.pane_summaries(bars, ["symbol"], ts="datetime", price="close",
                             order=["datetime"], slide_us=slide, alpha=0.3, with_ewma=False)
    sizes_us = [m * slide for m in sizes_minutes]
    wins = W.windows_from_panes(panes, ["symbol"], size_us=sizes_us, slide_us=slide,
                                alpha=0.3, with_ewma=False)
    if len(sizes_us) == 1:
        wins = wins.withColumn("size_us", F.lit(sizes_us[0]))
    latest, mean, sd = F.col("latest_close"), F.col("mean_close"), F.col("std_close")
    z = z_score(latest, mean, sd)
    aggs = [F.count(F.lit(1)).alias("windows"), F.max(F.abs(z)).alias("max_abs_z")]
    for i, t in enumerate(thresholds):
        aggs.append(F.count(F.when(F.abs(z) > F.lit(t), 1)).alias(f"_z{i}"))
        flag = band_flag(latest, lower_band(mean, sd, t), upper_band(mean, sd, t))
        aggs.append(F.count(F.when(flag, 1)).alias(f"_b{i}"))
    per_size = wins.groupBy("size_us").agg(*aggs)
    grid = F.explode(F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_z{i}").alias("z_flags"),
                 F.col(f"_b{i}").alias("band_flags"))
        for i, t in enumerate(thresholds)]))
    return (per_size.select((F.col("size_us") / F.lit(slide)).cast("int").alias("size_minutes"),
                            "windows", "max_abs_z", grid.alias("_g"))
            .select("size_minutes", "_g.threshold", "windows", "_g.z_flags", "_g.band_flags",
                    "max_abs_z"))


def late_deliveries(feed: DataFrame, *, lateness: str = "2 minutes", size: str = "5 minutes",
                    slide: str = "1 minute", block: str = "1 second", span: str = "1 hour",
                    keys: list[str] | None = None) -> DataFrame:
    """Deliveries that arrive after the stream watermark closed a window
    holding them, as if the feed were processed one delivery at a time in
    ``(arrived_at, delivery_id)`` order with one watermark for all symbols.

    The watermark before a delivery is the greatest ``datetime`` of earlier
    deliveries minus ``lateness``. It is a running maximum over arrival order,
    computed on three levels of arrival time: over the spans, over the blocks
    of a span, and over the rows of a block, so that no task sorts more than a
    block of the feed. With ``keys`` (e.g. ``["symbol"]``) each key has its own
    watermark.
    """
    keys = list(keys or [])
    late_us, size_us, slide_us = (W.interval_us(lateness), W.interval_us(size),
                                  W.interval_us(slide))
    # Redeliveries are exact copies: collapse them (partially, before the
    # shuffle) and keep their number, so a heavily repeated delivery is one
    # row until the report lists its repeats again at the end.
    cols = ["delivery_id", "symbol", "datetime", "arrived_at"]
    rows = feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    rows = rows.withColumn("_blk", W.pane_start(F.col("arrived_at"), W.interval_us(block)))
    blocks = (rows.groupBy(*keys, "_blk").agg(F.max("datetime").alias("_bmax"))
              .withColumn("_span", F.col("_blk") - F.pmod("_blk", F.lit(W.interval_us(span)))))
    spans = blocks.groupBy(*keys, "_span").agg(F.max("_bmax").alias("_smax"))

    def earlier(value: str, *group: str, by: str):
        return F.max(value).over(Window.partitionBy(*group).orderBy(by)
                                 .rowsBetween(Window.unboundedPreceding, -1))
    # One row per span (and key): a short table, scanned in order.
    spans = spans.select(*keys, "_span", earlier("_smax", *keys, by="_span").alias("_spans_before"))
    prefix = (blocks.withColumn("_blocks_before", earlier("_bmax", *keys, "_span", by="_blk"))
              .join(spans, [*keys, "_span"])
              .select(*keys, "_blk", F.greatest("_blocks_before", "_spans_before").alias("_before")))
    inside = Window.partitionBy(*keys, "_blk").orderBy("arrived_at", "delivery_id").rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("_seen", F.max("datetime").over(inside)).join(prefix, [*keys, "_blk"])
    seen = F.greatest("_seen", "_before")
    wm = F.timestamp_micros(F.unix_micros(seen) - F.lit(late_us))
    rows = rows.withColumn("watermark", wm)
    t = F.unix_micros("datetime")
    pane = t - F.pmod(t, F.lit(slide_us))
    wm_us = F.unix_micros("watermark")
    # The windows holding t end at pane + j * slide for j = 1 .. size/slide.
    late = (rows.where(pane + F.lit(slide_us) <= wm_us)
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))))
    closed = F.least(F.lit(size_us // slide_us), F.floor((wm_us - pane) / F.lit(slide_us)))
    return late.select("delivery_id", "symbol", "datetime", "arrived_at", "watermark",
                       F.floor((wm_us - t) / F.lit(1_000_000)).cast("bigint")
                       .alias("lateness_seconds"),
                       closed.cast("int").alias("closed_windows"))


def late_bar_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar deliveries that came after the watermark had closed a window they
    belong to (one watermark for all symbols, 2 minutes behind)."""
    use_utc(spark)
    feed = read_bar_feed(spark, tables_dir, ["delivery_id", "symbol", "datetime", "arrived_at"])
    return late_deliveries(feed)


def watermark_lag_report(spark: SparkSession, tables_dir: str,
                         lateness: str = "2 minutes") -> DataFrame:
    """Per symbol: deliveries, how far its newest bar trails the newest bar of
    the whole feed, and how many of its deliveries arrive late under the one
    shared watermark and under a watermark of its own, to choose between the
    global and the per-symbol detector."""
    use_utc(spark)
    feed = read_bar_feed(spark, tables_dir, ["delivery_id", "symbol", "datetime", "arrived_at"])
    shared = late_deliveries(feed, lateness=lateness).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("late_shared"))
    own = late_deliveries(feed, lateness=lateness, keys=["symbol"]).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("late_own"))
    per = feed.groupBy("symbol").agg(F.count(F.lit(1)).alias("deliveries"),
                                     F.max("datetime").alias("newest_bar"))
    newest = feed.agg(F.max("datetime")).scalar()
    lag = (F.unix_micros(newest) - F.unix_micros("newest_bar")) / F.lit(60_000_000)
    zero = F.lit(0).cast("bigint")
    return (per.join(shared, "symbol", "left").join(own, "symbol", "left")
            .select("symbol", "deliveries", "newest_bar", lag.alias("lag_minutes"),
                    F.coalesce("late_shared", zero).alias("late_shared"),
                    F.coalesce("late_own", zero).alias("late_own")))
