"""Jobs that relate the feeds to reference data: instruments, trading sessions
and the users' watchlist.

Matching a time to the session holding it is a range join. It is written as
an equi-join on (exchange, UTC day) followed by a range filter: each session
is listed once for every UTC day it overlaps (one or two), so a tick meets
only the sessions of its own exchange and day, never every session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.cleaning import clean_symbol
from tidemark.operators.bars import latest_revision
from tidemark.plans.feed import latest_bars
from tidemark.plans.ticks import clean_ticks, ohlcv_bars
from tidemark.session import use_utc
from tidemark.sources.tables import BAR_VALUE_COLUMNS, read_bar_feed, read_table

MINUTE_US = 60_000_000


def sessions_by_day(sessions: DataFrame) -> DataFrame:
    """One row per session and UTC day it overlaps, keyed ``(exchange, _day)``."""
    last_instant = F.col("close_at") - F.expr("INTERVAL 1 MICROSECOND")
    days = F.sequence(F.to_date("open_at"), F.to_date(last_instant))
    return sessions.withColumn("_day", F.explode(days))


def in_session(df: DataFrame, ts: str, sessions: DataFrame) -> DataFrame:
    """Rows of ``df`` (with ``exchange``) inside a session of their exchange,
    with the session's columns added."""
    s = sessions_by_day(sessions).select("exchange", "_day", "session_id", "trade_date",
                                         "open_at", "close_at")
    joined = df.withColumn("_day", F.to_date(ts)).join(s, ["exchange", "_day"])
    return joined.where((F.col("open_at") <= F.col(ts)) & (F.col(ts) < F.col("close_at"))) \
        .drop("_day")


def _sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trading_sessions",
                      ["session_id", "exchange", "trade_date", "open_at", "close_at"])


def _instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "instruments", ["symbol", "exchange"])


def session_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ticks traded inside a regular session of their instrument's venue,
    tagged with the session."""
    ticks = clean_ticks(spark, tables_dir).join(_instruments(spark, tables_dir), "symbol")
    kept = in_session(ticks, "ts", _sessions(spark, tables_dir))
    return kept.select("tick_id", "symbol", "ts", "price", "size", "venue", "session_id",
                       "trade_date")


def watched_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct watched symbols (trimmed, upper-cased) with the greatest
    lookback (NULL means 5 days) and the number of watchlist rows."""
    wl = read_table(spark, tables_dir, "watchlist", ["symbol", "lookback_days"])
    return (wl.select(clean_symbol(F.col("symbol")).alias("symbol"),
                      F.coalesce("lookback_days", F.lit(5)).alias("lookback_days"))
            .groupBy("symbol").agg(F.max("lookback_days").alias("lookback_days"),
                                   F.count(F.lit(1)).alias("watchers")))


def select_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of each watched symbol on its N latest days with bars (N = its
    lookback). Other symbols' deliveries are left out before revisions are
    compared; days are ranked per symbol over the short list of its dates."""
    use_utc(spark)
    watched = watched_symbols(spark, tables_dir).select("symbol", "lookback_days")
    feed = read_bar_feed(spark, tables_dir, ["delivery_id", "symbol", "datetime", *BAR_VALUE_COLUMNS, "arrived_at"])
    bars = latest_revision(feed.join(watched, "symbol")).withColumn("trade_date", F.to_date("datetime"))
    days = bars.select("symbol", "trade_date", "lookback_days").distinct()
    newest_first = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())
    keep = (days.withColumn("_rank", F.dense_rank().over(newest_first))
            .where(F.col("_rank") <= F.col("lookback_days")).select("symbol", "trade_date"))
    return bars.join(keep, ["symbol", "trade_date"]).select(
        "symbol", "datetime", "trade_date", "lookback_days", *BAR_VALUE_COLUMNS)


def bar_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument and session: expected and delivered minutes and the
    longest run of missing minutes. Gaps are measured between neighbouring
    present minutes of one session (a bounded group)."""
    use_utc(spark)
    sessions = _sessions(spark, tables_dir)
    inst = _instruments(spark, tables_dir)
    grid = inst.join(sessions, "exchange").withColumn(
        "expected_minutes",
        ((F.unix_micros("close_at") - F.unix_micros("open_at")) / F.lit(MINUTE_US)).cast("int"))
    bars = latest_bars(spark, tables_dir).select("symbol", "datetime").join(inst, "symbol")
    present = in_session(bars, "datetime", sessions).where(
        F.pmod(F.unix_micros("datetime") - F.unix_micros("open_at"), F.lit(MINUTE_US)) == 0)
    present = present.select("symbol", "session_id", "datetime").distinct()
    prev = F.lag("datetime").over(Window.partitionBy("symbol", "session_id").orderBy("datetime"))
    gaps = present.withColumn(
        "_gap", (F.unix_micros("datetime") - F.unix_micros(prev)) / F.lit(MINUTE_US) - 1)
    per = gaps.groupBy("symbol", "session_id").agg(
        F.count(F.lit(1)).alias("_present"), F.min("datetime").alias("_first"),
        F.max("datetime").alias("_last"), F.max("_gap").alias("_inner"))
    out = grid.join(per, ["symbol", "session_id"], "left")
    lead = (F.unix_micros("_first") - F.unix_micros("open_at")) / F.lit(MINUTE_US)
    tail = (F.unix_micros("close_at") - F.unix_micros("_last")) / F.lit(MINUTE_US) - 1
    longest = F.when(F.col("_present").isNull(), F.col("expected_minutes")).otherwise(
        F.greatest(lead, tail, F.coalesce("_inner", F.lit(0))).cast("int"))
    present_minutes = F.coalesce("_present", F.lit(0)).cast("int")
    return out.select("symbol", "session_id", "trade_date", "expected_minutes",
                      present_minutes.alias("present_minutes"),
                      (F.col("expected_minutes") - present_minutes).alias("missing_minutes"),
                      longest.alias("longest_gap_minutes"))


def bar_reconcile(spark: SparkSession, tables_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Bars built from ticks against the provider's latest bars, per symbol and
    minute: which side has the bar and whether the closes disagree."""
    left = ohlcv_bars(spark, tables_dir).select(
        "symbol", "bar_start", F.col("close").alias("tick_close"),
        F.col("volume").alias("tick_volume"), F.lit(True).alias("_t"))
    right = latest_bars(spark, tables_dir).select(
        "symbol", F.col("datetime").alias("bar_start"), F.col("close").alias("feed_close"),
        F.col("volume").alias("feed_volume"), F.lit(True).alias("_f"))
    both = left.join(right, ["symbol", "bar_start"], "full_outer")
    status = (F.when(F.col("_t") & F.col("_f"), F.lit("both"))
              .when(F.col("_t"), F.lit("ticks_only")).otherwise(F.lit("feed_only")))
    rel = F.when(F.col("feed_close") != 0,
                 F.abs(F.col("feed_close") - F.col("tick_close")) / F.abs(F.col("feed_close")))
    return both.select("symbol", "bar_start", status.alias("status"), "tick_close", "feed_close",
                       rel.alias("rel_diff"), (rel > F.lit(tolerance)).alias("mismatch"),
                       "tick_volume", "feed_volume")


def instrument_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed instrument: tick and bar counts and spans, and whether anyone
    watches it. Each feed is first reduced to one row per symbol."""
    use_utc(spark)
    inst = read_table(spark, tables_dir, "instruments", ["symbol", "exchange"])
    ticks = clean_ticks(spark, tables_dir).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"), F.min("ts").alias("first_tick"),
        F.max("ts").alias("last_tick"))
    bars = latest_bars(spark, tables_dir).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"), F.min("datetime").alias("first_bar"),
        F.max("datetime").alias("last_bar"),
        F.count_distinct(F.to_date("datetime")).alias("bar_days"))
    watched = watched_symbols(spark, tables_dir).select("symbol", F.lit(True).alias("watched"))
    out = inst.join(ticks, "symbol", "left").join(bars, "symbol", "left") \
        .join(watched, "symbol", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("symbol", "exchange", F.coalesce("ticks", zero).alias("ticks"),
                      "first_tick", "last_tick", F.coalesce("bars", zero).alias("bars"),
                      "first_bar", "last_bar", F.coalesce("bar_days", zero).alias("bar_days"),
                      F.coalesce("watched", F.lit(False)).alias("watched"))
