"""Sliding event-time windows: statistics, EWMA and the combined detector.

A window is ``[start, start + size)`` with ``start`` on a multiple of ``slide``
counted from the epoch; a row belongs to the ``size / slide`` windows holding
its time, and only windows holding a row give a row.

Batch plan (panes)
------------------
Expanding every input row into ``size / slide`` copies and collecting each
window's prices multiplies the shuffle by that ratio and holds whole windows in
memory. Instead each series is cut into slide-sized *panes*, every pane is
reduced to a small mergeable summary, and each window combines the at most
``size / slide`` summaries of its panes:

* count, sum, min, max and ``M2`` (sum of squared deviations) merge exactly
  with the parallel variance formula ``M2 = sum(M2_j + n_j (mean_j - mean)^2)``;
* the latest price is the pane-latest of the newest pane;
* the EWMA of a pane of ``m`` prices is an affine map
  ``e -> (1 - alpha)^m * e + c`` with ``c = sum(alpha * (1 - alpha)^after_i * x_i)``,
  ``after_i`` counting the pane's prices after row ``i``. ``after_i`` comes
  from a running count over the pane sorted newest first, an external sort
  that spills, so a dense pane never has to fit in memory.

A window's EWMA is the composition of its panes' maps in time order, seeded
by its first price. Unrolled, it is a plain sum: the first pane's seeded value
and every later pane's ``c``, each multiplied by ``(1 - alpha)`` to the power
of the prices after that pane in the window. That count and the window mean
come from window functions over the window's pane rows, so the whole fold runs
as sorts, sums and generated code, with no per-window arrays.

Only the pane summaries are exploded to windows, so the second shuffle carries
``size / slide`` small rows per pane instead of copies of the input. A hot
series is spread over its panes, which hash to different tasks.

Streaming plan
--------------
A stream keeps Spark's own watermarked ``window()`` aggregate, which drops a
late row only from the windows already closed. The ordered price list of an
open window lives in the state store until the watermark closes it.

A flat window (all prices equal) has a deviation of exactly 0 on both paths,
so its z-score is NULL rather than a ratio of rounding errors.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.indicators import (band_flag, ewma_of_array, lower_band, upper_band,
                                           z_flag, z_score)

_UNIT_US = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
    "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}

DETECT_COLUMNS = ["window_start", "window_end", "latest_close", "ewma", "z_score",
                  "is_z_anomaly", "upper_band", "lower_band", "is_band_anomaly", "n_obs"]


def interval_us(interval: str | int) -> int:
    """Microseconds in an interval such as ``'5 minutes'`` or ``'1 hour'``."""
    if isinstance(interval, int):
        return interval
    total = 0
    parts = re.findall(r"(\d+)\s*([a-zA-Z]+)", interval)
    if not re.fullmatch(r"\s*(\d+\s*[a-zA-Z]+\s*)+", interval):
        raise ValueError(f"not an interval: {interval!r}")
    for num, unit in parts:
        unit = unit.lower().rstrip("s")
        if unit not in _UNIT_US:
            raise ValueError(f"unknown unit in interval {interval!r}")
        total += int(num) * _UNIT_US[unit]
    return total


def _interval_str(us: int) -> str:
    return f"{us} microseconds"


def pane_start(ts: Column, slide_us: int) -> Column:
    """Start, in epoch microseconds, of the slide-sized pane holding ``ts``."""
    m = F.unix_micros(ts)
    return m - F.pmod(m, F.lit(slide_us))


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def pane_summaries(df: DataFrame, keys: Sequence[str], *, ts: str, price: str,
                   order: Sequence[str], slide_us: int, alpha: float,
                   with_ewma: bool = True, with_closes: bool = False,
                   distinct_by: str | None = None, collapse_copies: bool = False,
                   sub_slide_us: int | None = None) -> DataFrame:
    """One row per key and pane holding a row, with mergeable statistics.

    Columns: keys, ``_p`` (pane start, epoch us), ``_rows``, ``_n``, ``_s``,
    ``_m2``, ``_mn``, ``_mx``, ``_latest`` and, when asked, ``_first`` and
    ``_c`` (EWMA map of the pane) and ``_closes`` (prices in order).

    ``distinct_by`` names a column whose repeated values are exact copies of
    one row (a feed's redeliveries). They are dropped by a partial aggregate
    that collapses copies inside each input partition before any shuffle, so
    even a group of copies holding a large share of the rows never meets in
    one task.

    ``collapse_copies`` keeps copies but counts them instead of carrying
    them: rows equal in order columns and price become one row of
    multiplicity ``m`` (by a partial aggregate, before the pane shuffle).
    The statistics stay exact: counts and sums are weighted, ``M2`` is taken
    about the pane mean, and ``m`` equal prices act on the EWMA as one map
    ``e -> (1 - alpha)^m * e + x * (1 - (1 - alpha)^m)``.

    ``sub_slide_us`` splits a dense pane for the EWMA rank: rows are ranked
    inside sub-panes of that length, and the count of prices in the pane's
    later sub-panes (a table of at most ``slide / sub_slide`` rows per pane)
    is joined back, so no task sorts more than one sub-pane.
    """
    keys = list(keys)
    x = F.col(price)
    a, b = float(alpha), 1.0 - float(alpha)
    src = df.withColumn("_p", pane_start(F.col(ts), slide_us))
    if distinct_by:
        src = src.dropDuplicates([*keys, "_p", distinct_by])
    if collapse_copies:
        cols = list(dict.fromkeys([*order, price]))
        src = src.groupBy(*keys, "_p", *cols).agg(F.count(F.lit(1)).alias("_m"))
    else:
        src = src.withColumn("_m", F.lit(1).cast("long"))
    m = F.col("_m")
    mx = F.when(x.isNotNull(), m)
    if with_ewma and sub_slide_us:
        from tidemark.operators.scan import join_on_keys
        src = src.withColumn("_q", pane_start(F.col(ts), sub_slide_us))
        in_sub = Window.partitionBy(*keys, "_p", "_q").orderBy(
            *[F.col(c).desc() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
        src = src.withColumn("_after_q", F.coalesce(F.sum(mx).over(in_sub), F.lit(0)))
        subs = src.groupBy(*keys, "_p", "_q").agg(F.coalesce(F.sum(mx), F.lit(0)).alias("_nq"))
        later = Window.partitionBy(*keys, "_p").orderBy(F.col("_q").desc()).rowsBetween(
            Window.unboundedPreceding, -1)
        subs = subs.select(*keys, "_p", "_q",
                           F.coalesce(F.sum("_nq").over(later), F.lit(0)).alias("_later"))
        src = (join_on_keys(src, subs, [*keys, "_p", "_q"])
               .withColumn("_after", F.col("_after_q") + F.col("_later"))
               .drop("_q", "_after_q", "_later"))
    elif with_ewma:
        newest_first = Window.partitionBy(*keys, "_p").orderBy(
            *[F.col(c).desc() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
        src = src.withColumn("_after", F.coalesce(F.sum(mx).over(newest_first), F.lit(0)))
    if collapse_copies:
        pane = Window.partitionBy(*keys, "_p")
        src = src.withColumn("_pmean", F.try_divide(F.sum(m * x).over(pane), F.sum(mx).over(pane)))
        m2 = F.sum(m * (x - F.col("_pmean")) * (x - F.col("_pmean")))
    else:
        m2 = F.var_pop(x) * F.count(x)
    aggs = [
        F.sum(m).alias("_rows"),
        F.coalesce(F.sum(mx), F.lit(0)).alias("_n"),
        F.sum(m * x).alias("_s"),
        m2.alias("_m2"),
        F.min(x).alias("_mn"),
        F.max(x).alias("_mx"),
        F.max_by(x, _order_struct(order)).alias("_latest"),
    ]
    if with_ewma:
        # m equal prices in a row add x * (1 - b^m); one price adds alpha * x.
        gain = F.when(m == 1, F.lit(a)).otherwise(F.lit(1.0) - F.pow(F.lit(b), m))
        aggs += [
            F.min_by(x, F.when(x.isNotNull(), _order_struct(order))).alias("_first"),
            F.sum(gain * F.pow(F.lit(b), F.col("_after")) * x).alias("_c"),
        ]
    if with_closes:
        aggs.append(F.array_sort(F.collect_list(
            F.when(x.isNotNull(), F.struct(*[F.col(c) for c in order], x.alias("_x"),
                                           m.alias("_m"))))
        ).alias("_closes"))
    out = src.groupBy(*keys, "_p").agg(*aggs)
    # Per-pane terms the window fold needs, computed once per pane here in
    # generated code instead of once per (pane, window) in the fold.
    out = out.withColumn("_mean", F.try_divide(F.col("_s"), F.col("_n")))
    if with_ewma:
        n = F.col("_n")
        # The pane's EWMA map e -> _d * e + _c, and its value when the pane
        # holds the window's first price (seeded by that price):
        # first * b^n + c, written so that a one-price pane gives the price.
        out = (out.withColumn("_d", F.pow(F.lit(b), n))
               .withColumn("_seed", F.col("_first") * F.pow(F.lit(b), n - 1)
                           + (F.col("_c") - F.lit(a) * F.pow(F.lit(b), n - 1) * F.col("_first"))))
    return out


def windows_from_panes(panes: DataFrame, keys: Sequence[str], *, size_us: int | Sequence[int],
                       slide_us: int, alpha: float, with_ewma: bool = True,
                       with_closes: bool = False) -> DataFrame:
    """Fold pane summaries into sliding windows.

    Returns keys, ``window_start``, ``window_end``, ``n_obs``, ``mean_close``,
    ``std_close``, ``latest_close`` and, when asked, ``ewma`` and ``closes``.
    Given several sizes, one pass builds the windows of all of them and a
    ``size_us`` column tells them apart.
    """
    sizes = [size_us] if isinstance(size_us, int) else list(size_us)
    if any(s % slide_us for s in sizes):
        raise ValueError("window size must be a whole number of slides")
    keys = list(keys)
    b = 1.0 - float(alpha)
    p = F.col("_p")
    starts = [F.struct(F.lit(s).alias("_size"),
                       F.sequence(p - F.lit(s - slide_us), p, F.lit(slide_us)).alias("_ws"))
              for s in sizes]
    expanded = (panes.withColumn("_sz", F.explode(F.array(*starts)))
                .withColumn("_size", F.col("_sz._size"))
                .withColumn("_w", F.explode(F.col("_sz._ws"))).drop("_sz"))
    # Per (pane, window) row: prices in the window's later panes, and the
    # window's count and mean, from window functions over the window's panes
    # (sorted once, evaluated in generated code).
    group = [*keys, "_size", "_w"]
    whole = Window.partitionBy(*group)
    later = Window.partitionBy(*group).orderBy(F.col("_p").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    n = F.col("_n")
    expanded = (expanded
                .withColumn("_after", F.coalesce(F.sum(n).over(later), F.lit(0)))
                .withColumn("_wn", F.sum(n).over(whole))
                .withColumn("_wmean", F.try_divide(F.sum(F.col("_s")).over(whole), F.col("_wn"))))
    dev = F.col("_mean") - F.col("_wmean")
    aggs = [F.sum(n).alias("n_obs"), F.sum("_s").alias("_s"), F.min("_mn").alias("_mn"),
            F.max("_mx").alias("_mx"), F.max_by("_latest", "_p").alias("latest_close"),
            F.sum(F.when(n > 0, F.col("_m2") + n * dev * dev)).alias("_m2w")]
    if with_ewma:
        # The window's first price seeds the EWMA: its pane contributes its
        # seeded value, every later pane its map constant, each decayed by
        # the prices after it in the window.
        is_first = (F.col("_wn") - F.col("_after") - n) == 0
        term = F.when(n > 0, F.when(is_first, F.col("_seed")).otherwise(F.col("_c"))
                      * F.pow(F.lit(b), F.col("_after")))
        aggs.append(F.sum(term).alias("ewma"))
    if with_closes:
        aggs.append(F.array_sort(F.collect_list(F.struct("_p", "_closes"))).alias("_panes"))
    win = expanded.groupBy(*group).agg(*aggs)
    nn = F.col("n_obs")
    mean = F.when(nn > 0, F.col("_s") / nn)
    std = F.when(nn >= 2, F.when(F.col("_mn") == F.col("_mx"), F.lit(0.0))
                 .otherwise(F.sqrt(F.col("_m2w") / (nn - 1))))
    out = [*keys, *([F.col("_size").alias("size_us")] if len(sizes) > 1 else []),
           F.timestamp_micros(F.col("_w")).alias("window_start"),
           F.timestamp_micros(F.col("_w") + F.col("_size")).alias("window_end"),
           nn, mean.alias("mean_close"), std.alias("std_close"), "latest_close"]
    if with_ewma:
        out.append("ewma")
    if with_closes:
        out.append(F.flatten(F.transform("_panes", lambda q: F.flatten(F.transform(
            q["_closes"], lambda c: F.array_repeat(c["_x"], c["_m"].cast("int")))))).alias("closes"))
    return win.select(*out)


def _stream_window_stats(df: DataFrame, keys: Sequence[str], *, ts: str, price: str,
                         order: Sequence[str], size_us: int, slide_us: int, alpha: float,
                         with_ewma: bool, with_closes: bool) -> DataFrame:
    x = F.col(price)
    win = df.groupBy(*keys, F.window(F.col(ts), _interval_str(size_us),
                                     _interval_str(slide_us)).alias("_win"))
    aggs = [F.count(x).alias("n_obs"), F.avg(x).alias("mean_close"),
            F.stddev_samp(x).alias("_sd"), F.min(x).alias("_mn"), F.max(x).alias("_mx"),
            F.max_by(x, _order_struct(order)).alias("latest_close")]
    if with_ewma or with_closes:
        aggs.append(F.collect_list(F.when(
            x.isNotNull(), F.struct(*[F.col(c) for c in order], x.alias("_x")))).alias("_l"))
    out = win.agg(*aggs)
    std = F.when(F.col("n_obs") >= 2, F.when(F.col("_mn") == F.col("_mx"), F.lit(0.0))
                 .otherwise(F.col("_sd")))
    cols = [*keys, F.col("_win.start").alias("window_start"),
            F.col("_win.end").alias("window_end"), "n_obs", "mean_close",
            std.alias("std_close"), "latest_close"]
    closes = F.transform(F.array_sort("_l"), lambda c: c["_x"])
    if with_ewma:
        cols.append(ewma_of_array(closes, alpha).alias("ewma"))
    if with_closes:
        cols.append(closes.alias("closes"))
    return out.select(*cols)


def window_stats(df: DataFrame, keys: Sequence[str] = (), *, ts: str = "ts",
                 price: str = "price", order: Sequence[str] | None = None,
                 size: str | int = "5 minutes", slide: str | int = "1 minute",
                 alpha: float = 0.3, with_ewma: bool = True,
                 with_closes: bool = False, distinct_by: str | None = None,
                 collapse_copies: bool = False, sub_slide: str | int | None = None) -> DataFrame:
    """Per key and sliding window: ``n_obs`` (non-NULL prices), ``mean_close``,
    ``std_close`` (sample; NULL below 2), ``latest_close`` (price of the newest
    row by ``order``, NULL if that price is NULL), optional ``ewma`` and
    ``closes`` (the non-NULL prices in order).

    ``order`` lists the columns that order rows in time, ``ts`` first; it
    defaults to ``(ts, price)``. A streaming input must carry its watermark.
    """
    order = list(order) if order else [ts, price]
    size_us, slide_us = interval_us(size), interval_us(slide)
    if distinct_by and not df.isStreaming and size_us % slide_us:
        df = df.dropDuplicates([*keys, distinct_by])
    if df.isStreaming or size_us % slide_us:
        return _stream_window_stats(df, keys, ts=ts, price=price, order=order,
                                    size_us=size_us, slide_us=slide_us, alpha=alpha,
                                    with_ewma=with_ewma, with_closes=with_closes)
    panes = pane_summaries(df, keys, ts=ts, price=price, order=order, slide_us=slide_us,
                           alpha=alpha, with_ewma=with_ewma, with_closes=with_closes,
                           distinct_by=distinct_by, collapse_copies=collapse_copies,
                           sub_slide_us=interval_us(sub_slide) if sub_slide else None)
    return windows_from_panes(panes, keys, size_us=size_us, slide_us=slide_us, alpha=alpha,
                              with_ewma=with_ewma, with_closes=with_closes)


def add_detector_columns(stats: DataFrame, *, threshold: float = 2.0,
                         band_width: float = 2.0) -> DataFrame:
    """z-score, bands and both flags from window statistics."""
    latest, mean, sd = F.col("latest_close"), F.col("mean_close"), F.col("std_close")
    return (stats
            .withColumn("z_score", z_score(latest, mean, sd))
            .withColumn("is_z_anomaly", z_flag(F.col("z_score"), threshold))
            .withColumn("upper_band", upper_band(mean, sd, band_width))
            .withColumn("lower_band", lower_band(mean, sd, band_width))
            .withColumn("is_band_anomaly", band_flag(latest, F.col("lower_band"),
                                                     F.col("upper_band"))))


def detect(df: DataFrame, keys: Sequence[str] = (), *, ts: str = "ts",
           price: str = "price", order: Sequence[str] | None = None,
           size: str | int = "5 minutes", slide: str | int = "1 minute",
           alpha: float = 0.3, threshold: float = 2.0, band_width: float = 2.0,
           distinct_by: str | None = None, collapse_copies: bool = False,
           sub_slide: str | int | None = None) -> DataFrame:
    """The combined detector: one row per key and window holding a row, with
    ``latest_close, ewma, z_score, is_z_anomaly, upper_band, lower_band,
    is_band_anomaly, n_obs``. ``distinct_by`` drops exact redeliveries;
    ``sub_slide`` splits dense panes (see :func:`pane_summaries`).
    """
    stats = window_stats(df, keys, ts=ts, price=price, order=order, size=size, slide=slide,
                         alpha=alpha, with_ewma=True, distinct_by=distinct_by,
                         collapse_copies=collapse_copies, sub_slide=sub_slide)
    out = add_detector_columns(stats, threshold=threshold, band_width=band_width)
    return out.select(*keys, *DETECT_COLUMNS)


def ewma_windows(df: DataFrame, keys: Sequence[str] = (), **kw) -> DataFrame:
    """Window EWMA only (the stand-alone EWMA job)."""
    stats = window_stats(df, keys, with_ewma=True, **kw)
    return stats.select(*keys, "window_start", "window_end", "ewma")


def zscore_windows(df: DataFrame, keys: Sequence[str] = (), *, threshold: float = 2.0,
                   **kw) -> DataFrame:
    """Latest close, its z-score and the z flag (``is_anomaly``) per window."""
    stats = window_stats(df, keys, with_ewma=False, **kw)
    z = z_score(F.col("latest_close"), F.col("mean_close"), F.col("std_close"))
    return stats.select(*keys, "window_start", "window_end", "latest_close",
                        z.alias("z_score"), z_flag(z, threshold).alias("is_anomaly"))


def bollinger_windows(df: DataFrame, keys: Sequence[str] = (), *, band_width: float = 2.0,
                      **kw) -> DataFrame:
    """Latest close, Bollinger bands and ``is_outside_band`` per window."""
    stats = window_stats(df, keys, with_ewma=False, **kw)
    up = upper_band(F.col("mean_close"), F.col("std_close"), band_width)
    lo = lower_band(F.col("mean_close"), F.col("std_close"), band_width)
    return stats.select(*keys, "window_start", "window_end", "latest_close",
                        up.alias("upper_band"), lo.alias("lower_band"),
                        band_flag(F.col("latest_close"), lo, up).alias("is_outside_band"))
