"""Jobs that build and maintain bar histories.

* Provider history files are parsed into typed bars (bad lines quarantined)
  and merged across overlapping downloads, the newest download winning.
* Delivered bars are merged into a keyed history table batch by batch.
* A history is exported as per-day folders of bar files the stream reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.feed import latest_bars
from tidemark.plans.ticks import bad_print_repair
from tidemark.operators.scan import time_slices
from tidemark.session import use_utc, work_dir
from tidemark.sources import raw_history as H
from tidemark.sources import keyed_tables as K
from tidemark.sources.bar_files import read_bar_slices, write_bar_slices
from tidemark.sources.tables import BAR_VALUE_COLUMNS, read_bar_feed, read_table

MERGED_COLUMNS = ["symbol", "ts", *BAR_VALUE_COLUMNS, "source_file"]
HISTORY_TABLE_COLUMNS = ["symbol", "datetime", *BAR_VALUE_COLUMNS, "delivery_id", "arrived_at"]


def _history_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "raw_history", ["file_name", "line_no", "line"])


def raw_history_ingest(spark: SparkSession, tables_dir: str,
                       quarantine_path: str | None = None) -> DataFrame:
    """Typed one-minute bars of every history file, one per (file, time)."""
    lines = _history_lines(spark, tables_dir)
    if quarantine_path:
        H.quarantined_lines(lines).write.parquet(quarantine_path)
    return H.history_bars(lines).select(*H.BAR_COLUMNS)


def raw_history_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History lines that are neither header, preamble nor a bar (cut short,
    unparseable time), with file, line number and text."""
    return H.quarantined_lines(_history_lines(spark, tables_dir))


def with_download_date(bars: DataFrame) -> DataFrame:
    """History bars with the file they are from and its date: of a time in
    several downloads, the greatest (date, file name) counts."""
    return bars.select("symbol", "ts", *BAR_VALUE_COLUMNS, F.col("file_name").alias("source_file"),
                       H.download_date(F.col("file_name")).alias("download_date"))


def raw_history_merge(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Parse every history file and upsert the bars into a history table;
    returns the table's content after the merge."""
    root = table_root or work_dir(spark, "bar-history")
    bars = with_download_date(H.history_bars(_history_lines(spark, tables_dir)))
    key, newest = ["symbol", "ts"], ["download_date", "source_file"]
    K.upsert(spark, root, bars, key, newest, near="ts")
    return K.read_newest(spark, root, key, newest).select(*MERGED_COLUMNS)


CONSOLIDATED = ["symbol", "ts", *BAR_VALUE_COLUMNS, "source", "sources"]


def consolidate(sources: dict[str, DataFrame]) -> DataFrame:
    """One bar per symbol and time from several sources, the first named first.

    Each source has one row per ``symbol`` and ``ts`` with ``open`` to ``volume``.
    The first one with a usable close (a finite number above 0) gives the whole
    bar, and ``sources`` counts those that have one.
    """
    rows = []
    for order, (name, bars) in enumerate(sources.items()):
        adjusted = F.coalesce("adj_close", "close") if "adj_close" in bars.columns else F.col("close")
        values = [(adjusted if c == "adj_close" else F.col(c)).cast("double").alias(c) for c in BAR_VALUE_COLUMNS]
        rows.append(bars.where("close > 0 and close < double('inf')").select(
            "symbol", "ts", F.struct(F.lit(order).alias("order"), *values, F.lit(name).alias("source")).alias("bar")))
    best = reduce(DataFrame.unionByName, rows).groupBy("symbol", "ts").agg(
        F.min_by("bar", "bar.order").alias("bar"), F.count("*").cast("int").alias("sources"))
    return best.select("symbol", "ts", "bar.*", "sources").select(*CONSOLIDATED)


def bar_history_consolidate(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """One complete bar history from the live feed, provider downloads and
    trades, written to ``path``, which must not exist yet."""
    out = path or work_dir(spark, "bar-history-whole")
    consolidate({"feed": latest_bars(spark, tables_dir).withColumnRenamed("datetime", "ts"),
                 "provider": raw_history_merge(spark, tables_dir),
                 "ticks": bad_print_repair(spark, tables_dir).withColumnRenamed("bar_start", "ts")}).write.parquet(out)
    return spark.read.parquet(out)


def bar_slice_export(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the latest bar revisions as per-day folders of headered CSV bar
    files, and return what reading them back with the bar schema gives."""
    out = path or work_dir(spark, "bar-slices")
    write_bar_slices(latest_bars(spark, tables_dir), out)
    return read_bar_slices(spark, out)


def bar_history_upsert(spark: SparkSession, tables_dir: str, table_root: str | None = None,
                       batches: int = 3) -> DataFrame:
    """Merge the delivered bars into a keyed bar table in arrival batches
    (equal slices of the arrival times, oldest first); a delivery replaces
    the stored bar only when its (arrived_at, delivery_id) is greater.
    Returns the table afterwards."""
    root = table_root or work_dir(spark, "bar-table")
    feed = read_bar_feed(spark, tables_dir, ["delivery_id", "symbol", "datetime",
                                             *BAR_VALUE_COLUMNS, "arrived_at"])
    feed = time_slices(feed, batches)
    key, newest = ["symbol", "datetime"], ["arrived_at", "delivery_id"]
    for batch in range(batches):
        rows = feed.where(F.col("run") == batch).select(*HISTORY_TABLE_COLUMNS)
        K.upsert(spark, root, rows, key, newest, near="datetime")
    return K.read_newest(spark, root, key, newest).select(*HISTORY_TABLE_COLUMNS)
