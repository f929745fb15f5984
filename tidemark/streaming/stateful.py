"""Streams that keep something of their own for each symbol.

Spark's streaming watermark is one for the whole query, and a running EWMA
across micro-batches has no built-in operator. Both jobs here keep a small
state per symbol in Spark's state store, which writes only what changed and
goes back to the last batch after a failure:

* :func:`start_per_key_detector` judges lateness per symbol: each symbol's
  watermark is its own greatest bar time minus the lateness, so a busy symbol
  never makes a quiet one late. The state is that time and the prices of the
  windows still open.
* :func:`start_live_signals` keeps, per symbol, the end of the newest window
  taken and the smoothed price, and advances them with each new result part.

Results go to a change log (:func:`tidemark.streaming.detector.start_changelog`).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import StructType

from tidemark.functions.indicators import ewma_of_array
from tidemark.functions.signals import with_signals
from tidemark.operators import windows as W
from tidemark.sources.results import parse_lines
from tidemark.streaming import detector as D

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def keyed_state(spark: SparkSession):
    """Queries started inside use the state store that state per key needs."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


class OwnWatermark(StatefulProcessor):
    """Gives out each window of a key once the key's own watermark reaches its end.

    The rows of one key and batch are held in memory together.
    """

    def __init__(self, keys: Sequence[str], size: int, slide: int, lateness: int):
        self.keys, self.size, self.slide, self.lateness = list(keys), size, slide, lateness

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.newest = handle.getValueState("newest", "at long")
        self.open = handle.getListState("open", "at long, tie long, price double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        columns = ["at", "tie", "price"]
        new = pd.concat([pd.DataFrame(self.open.get(), columns=columns), *rows])[columns]
        new = new.astype({"at": "int64", "tie": "int64", "price": "float64"}).sort_values(["at", "tie"])
        if new.empty:
            return
        at, price = new["at"].to_numpy(), new["price"].to_numpy()
        seen = self.newest.get()[0] if self.newest.exists() else None
        newest = int(at[-1]) if seen is None else max(seen, int(at[-1]))
        closed = newest - self.lateness
        panes = np.unique(at - at % self.slide)
        starts = np.unique((panes[:, None] - np.arange(0, self.size, self.slide)).ravel())
        starts = starts[starts + self.size <= closed]
        if seen is not None:
            starts = starts[starts + self.size > seen - self.lateness]
        first, last = np.searchsorted(at, starts), np.searchsorted(at, starts + self.size)
        windows = [price[a:b] for a, b in zip(first, last)]
        self.newest.update((newest,))
        # Only panes of windows that can still close are kept.
        later = new[at - at % self.slide > closed - self.size]
        self.open.put([(a, t, None if p != p else p) for a, t, p in zip(*(later[c].tolist() for c in columns))])
        if len(starts):
            yield pd.DataFrame({**dict(zip(self.keys, key)), "start": starts,
                                "latest_close": [w[-1] for w in windows],
                                "closes": [w[~np.isnan(w)] for w in windows]})


def start_per_key_detector(stream: DataFrame, output_path: str, checkpoint_path: str, *,
                           keys: Sequence[str] = ("symbol",), ts: str = "datetime", price: str = "close",
                           tie: str = "delivery_id", size: str = "5 minutes", slide: str = "1 minute",
                           lateness: str = "2 minutes", alpha: float = 0.3, threshold: float = 2.0,
                           band_width: float = 2.0, available_now: bool = False) -> StreamingQuery:
    """Detector with one watermark per key: closed windows go to the change log
    ``output_path`` (see :func:`tidemark.streaming.detector.last_versions`)."""
    size_us, slide_us = W.interval_us(size), W.interval_us(slide)
    # Rows without a tie-break come first among those of one time.
    rows = stream.where(F.col(ts).isNotNull()).select(
        *keys, F.unix_micros(ts).alias("at"), F.coalesce(F.col(tie).cast("long"), F.lit(-1 << 63)).alias("tie"),
        F.col(price).cast("double").alias("price"))
    of_keys = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keys).schema)
    windows = rows.groupBy(*keys).transformWithStateInPandas(
        OwnWatermark(keys, size_us, slide_us, W.interval_us(lateness)),
        f"{of_keys}, start long, latest_close double, closes array<double>", "Update", "None")
    windows = windows.withColumn("latest_close", F.nanvl("latest_close", F.lit(None)))
    n, total = F.size("closes"), F.aggregate("closes", F.lit(0.0), lambda a, x: a + x)
    stats = windows.withColumns({"n_obs": n.cast("long"), "mean_close": F.when(n > 0, total / n)})
    squares = F.aggregate("closes", F.lit(0.0), lambda a, x: a + (x - F.col("mean_close")) * (x - F.col("mean_close")))
    flat = F.array_min("closes") == F.array_max("closes")
    stats = stats.select(
        *keys, F.timestamp_micros("start").alias("window_start"),
        F.timestamp_micros(F.col("start") + F.lit(size_us)).alias("window_end"), "n_obs", "latest_close", "mean_close",
        F.when(n >= 2, F.when(flat, F.lit(0.0)).otherwise(F.sqrt(squares / (n - 1)))).alias("std_close"),
        ewma_of_array(F.col("closes"), alpha).alias("ewma"))
    found = W.add_detector_columns(stats, threshold=threshold, band_width=band_width)
    with keyed_state(stream.sparkSession):
        return D.start_changelog(found.select(*keys, *W.DETECT_COLUMNS), output_path, checkpoint_path,
                                 available_now=available_now)


LIVE_SCHEMA = (StructType().add("symbol", "string").add("window_end", "timestamp").add("latest_close", "double")
               .add("ewma_slow", "double").add("trend", "string").add("band_signal", "string")
               .add("z_alert", "string").add("suggestion", "string"))
_NUMBERS = ["latest_close", "ewma", "z_score", "upper_band"]


class SmoothedPrice(StatefulProcessor):
    """Advances a symbol's smoothed price by the windows that are newer than the last.

    Parts with a line that is no result are left out as a whole. Of a window
    written twice in one batch the newest version counts.
    """

    def __init__(self, alpha: float):
        self.alpha = alpha

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "end long, smooth double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(rows)
        new = new[new["valid"].groupby(new["path"]).transform("all")]
        end, smooth = self.last.get() if self.last.exists() else (None, None)
        new = new.sort_values(["end", "modified_at", "path", "line_no"]).drop_duplicates("end", keep="last")
        if end is not None:
            new = new[new["end"] > end]
        if new.empty:
            return
        for price in new["latest_close"].dropna():
            smooth = price if smooth is None else self.alpha * price + (1 - self.alpha) * smooth
        newest = new.tail(1)
        self.last.update((int(newest["end"].iloc[0]), None if smooth is None else float(smooth)))
        yield newest.assign(symbol=key[0], ewma_slow=smooth)[["symbol", "end", *_NUMBERS, "is_band_anomaly", "ewma_slow"]]


def live_signals(lines: DataFrame, alpha: float = 0.3) -> DataFrame:
    """The newest window, smoothed price and suggestion of every symbol that a
    batch of result-part lines moves on. ``lines`` is a stream of ``path,
    line_no, line, size_bytes, modified_at``; a part's lines arrive in one batch."""
    rows = parse_lines(lines, also=["size_bytes", "modified_at"]).where("size_bytes > 0").select(
        "symbol", "path", "line_no", F.unix_micros("modified_at").alias("modified_at"),
        F.col("_valid").alias("valid"), F.unix_micros("window_end").alias("end"), *_NUMBERS, "is_band_anomaly")
    moved = rows.groupBy("symbol").transformWithStateInPandas(
        SmoothedPrice(alpha), ", ".join(["symbol string, end long", *[f"{c} double" for c in _NUMBERS],
                                         "is_band_anomaly boolean, ewma_slow double"]), "Update", "None")
    numbers = [F.nanvl(c, F.lit(None)).alias(c) for c in [*_NUMBERS, "ewma_slow"]]
    return with_signals(moved.select("symbol", F.timestamp_micros("end").alias("window_end"), "is_band_anomaly", *numbers)).select(*LIVE_SCHEMA.names)


def start_live_signals(lines: DataFrame, changes_path: str, checkpoint_path: str, *, alpha: float = 0.3,
                       trigger_interval: str | None = "10 seconds", available_now: bool = False) -> StreamingQuery:
    """Keep smoothed price and current suggestion per symbol up to date from a
    result folder read as a stream; read them with :func:`live_view`."""
    with keyed_state(lines.sparkSession):
        return D.start_changelog(live_signals(lines, alpha), changes_path, checkpoint_path,
                                 available_now=available_now, trigger_interval=trigger_interval)


def live_view(spark: SparkSession, changes_path: str) -> DataFrame:
    """The current row of every symbol; none goes back to an older window."""
    return D.last_versions(spark, changes_path, LIVE_SCHEMA, ["symbol"], by=["window_end"])
