"""Bars: building OHLCV bars from ticks, rolling them up, and cleaning feeds.

Every operator here is a grouped aggregate whose functions (``min_by``,
``max_by``, ``sum``, ``count``...) combine partially on the map side, so the
shuffle carries at most one partial row per group and input partition, and a
hot symbol costs no more than a quiet one per bar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.windows import interval_us, pane_start

BAR_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]


def normalize_bars(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Bars in the library's column names and order.

    ``mapping`` renames source columns (``{"Datetime": "datetime", "Adj Close":
    "adj_close", ...}``); a missing ``adj_close`` or NULL one is the close.
    Columns absent from the source are NULL.
    """
    renamed = df
    for src, dst in (mapping or {}).items():
        renamed = renamed.withColumnRenamed(src, dst)
    have = set(renamed.columns)
    cols = []
    for c in ["symbol", "datetime", *BAR_COLUMNS]:
        if c == "adj_close":
            adj = F.col("adj_close") if "adj_close" in have else F.lit(None).cast("double")
            cols.append(F.coalesce(adj, F.col("close")).alias("adj_close"))
        elif c in have:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast("string" if c == "symbol" else
                                         "timestamp" if c == "datetime" else "double").alias(c))
    return renamed.select(*cols)


def bar_start(ts: Column, interval: str | int) -> Column:
    """Start of the epoch-aligned bar of length ``interval`` holding ``ts``."""
    return F.timestamp_micros(pane_start(ts, interval_us(interval)))


def to_bars(ticks: DataFrame, keys: Sequence[str] = ("symbol",), *, interval: str | int = "1 minute",
            ts: str = "ts", price: str = "price", seq: str = "tick_id",
            size: str | None = "size", distinct_by: str | None = None) -> DataFrame:
    """OHLCV bars per key and interval holding a tick. Rows without a time
    belong to no interval.

    open/close are the prices of the least/greatest ``(ts, seq)``; high and
    low the extremes; ``volume`` the sum of ``size`` (the tick count when
    ``size`` is None); ``trades`` the tick count. Arrival order is irrelevant.

    ``distinct_by`` names a column whose repeated values are exact copies (a
    feed's redeliveries). They are dropped by a partial aggregate that
    collapses copies inside each input partition before the shuffle, so a
    group of copies never meets in one task.
    """
    order = F.struct(F.col(ts), F.col(seq))
    x = F.col(price)
    aggs = [F.min_by(x, order).alias("open"), F.max(x).alias("high"),
            F.min(x).alias("low"), F.max_by(x, order).alias("close"),
            (F.sum(F.col(size)) if size else F.count(F.lit(1))).alias("volume"),
            F.count(F.lit(1)).alias("trades")]
    src = ticks.where(F.col(ts).isNotNull()).withColumn("bar_start", bar_start(F.col(ts), interval))
    if distinct_by:
        src = src.dropDuplicates([*keys, "bar_start", distinct_by])
    return src.groupBy(*keys, "bar_start").agg(*aggs)


def usable_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with a usable price and size, redeliveries still in."""
    return ticks.where(tick_reason(F.col("price"), F.col("size")).isNull())


def rollup_bars(bars: DataFrame, keys: Sequence[str] = ("symbol",), *,
                interval: str | int = "60 minutes", ts: str = "datetime") -> DataFrame:
    """Roll one-minute bars up to coarser epoch-aligned bars.

    open = open of the earliest bar (its close when that open is NULL); close
    = close of the latest bar; high/low over the non-NULL highs, lows and
    closes; volume = sum of non-NULL volumes (0 if none); bars = bars used.
    """
    t = F.col(ts)
    return (bars.withColumn("bar_start", bar_start(t, interval))
            .groupBy(*keys, "bar_start")
            .agg(F.min_by(F.coalesce("open", "close"), t).alias("open"),
                 F.greatest(F.max("high"), F.max("close")).alias("high"),
                 F.least(F.min("low"), F.min("close")).alias("low"),
                 F.max_by("close", t).alias("close"),
                 F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
                 F.count(F.lit(1)).alias("bars")))


def latest_revision(feed: DataFrame, keys: Sequence[str] = ("symbol", "datetime"), *,
                    version: Sequence[str] = ("arrived_at", "delivery_id"),
                    count_as: str | None = "deliveries") -> DataFrame:
    """One row per key: the delivery with the greatest ``version``, values kept
    as delivered (NULLs included), plus the number of deliveries of the key."""
    keys = list(keys)
    value_cols = [c for c in feed.columns if c not in keys]
    ver = F.struct(*[F.col(c) for c in version])
    aggs = [F.max_by(F.struct(*[F.col(c) for c in value_cols]), ver).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = feed.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in value_cols],
                      *([count_as] if count_as else []))


# Quarantine reasons of the tick filter, in the order they are tested.
TICK_REASONS = ["price_missing", "price_not_positive", "size_missing", "size_not_positive"]


def tick_reason(price: Column, size: Column) -> Column:
    return (F.when(price.isNull() | F.isnan(price), F.lit("price_missing"))
            .when(price <= 0, F.lit("price_not_positive"))
            .when(size.isNull(), F.lit("size_missing"))
            .when(size <= 0, F.lit("size_not_positive")))


def classify_ticks(ticks: DataFrame) -> DataFrame:
    """Distinct ticks (redeliveries are exact copies) with a ``reason`` that is
    NULL for a usable tick and names the first failing rule otherwise."""
    return (ticks.dropDuplicates(["tick_id"])
            .withColumn("reason", tick_reason(F.col("price"), F.col("size"))))


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Distinct ticks with a positive price and size; all columns as delivered."""
    cols = ticks.columns
    return classify_ticks(ticks).where(F.col("reason").isNull()).select(*cols)


def tick_quarantine(ticks: DataFrame) -> DataFrame:
    """The distinct ticks the cleaner drops, each with its reason."""
    return classify_ticks(ticks).where(F.col("reason").isNotNull())


# Validation rules of delivered bars, in the order they are tested.
BAR_REASONS = ["close_missing", "close_not_positive", "high_below_low", "volume_negative",
               "unknown_symbol"]


def validate_bars(feed: DataFrame, listed: DataFrame) -> DataFrame:
    """Every delivered bar with ``valid`` and the first failing ``reason``.

    ``listed`` holds one column ``symbol`` of known instruments; it is joined
    by key (a reference table, broadcast when small enough under AQE).
    """
    known = listed.select(F.col("symbol").alias("_known")).distinct()
    joined = feed.join(known, feed["symbol"] == known["_known"], "left")
    reason = (F.when(F.col("close").isNull(), F.lit("close_missing"))
              .when(F.col("close") <= 0, F.lit("close_not_positive"))
              .when(F.col("high").isNotNull() & F.col("low").isNotNull()
                    & (F.col("high") < F.col("low")), F.lit("high_below_low"))
              .when(F.col("volume") < 0, F.lit("volume_negative"))
              .when(F.col("_known").isNull(), F.lit("unknown_symbol")))
    return (joined.withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .drop("_known"))
