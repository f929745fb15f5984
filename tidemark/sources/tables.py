"""Readers for the Parquet tables a job works on.

Every reader selects only the columns the job needs, so the Parquet scan reads
just those columns, and applies the light normalisation every consumer relies
on: symbols trimmed and upper-cased, NaN read as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cleaning import clean_symbol, nan_to_null

BAR_VALUE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]


def url_decoded(path: Column) -> Column:
    """A path with its URI escapes undone; one that has none stays as it is."""
    return F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_bar_feed(spark: SparkSession, tables_dir: str,
                  columns: list[str] | None = None) -> DataFrame:
    """Delivered one-minute bars, every delivery kept (repeats and revisions).

    ``symbol`` is trimmed and upper-cased, NaN prices and volumes become NULL.
    """
    cols = columns or ["delivery_id", "file_name", "symbol", "datetime",
                       *BAR_VALUE_COLUMNS, "arrived_at"]
    df = read_table(spark, tables_dir, "bar_feed", cols)
    out = []
    for c in cols:
        if c == "symbol":
            out.append(clean_symbol(F.col("symbol")).alias("symbol"))
        elif c in BAR_VALUE_COLUMNS:
            out.append(nan_to_null(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def read_ticks(spark: SparkSession, tables_dir: str,
               columns: list[str] | None = None) -> DataFrame:
    cols = columns or ["tick_id", "symbol", "ts", "price", "size", "venue",
                       "received_at"]
    return read_table(spark, tables_dir, "ticks", cols)


def read_events_as_ticks(spark: SparkSession, tables_dir: str,
                         key: str = "event_type") -> DataFrame:
    """The shared event table seen as a tick feed.

    ``ts`` is stored without a time zone; it is read as a UTC instant, which
    is what a plain cast gives once the session zone is UTC (see
    :func:`tidemark.session.use_utc`). Returns ``key, ts, price, seq`` with
    ``seq = event_id`` as tie-break.
    """
    df = read_table(spark, tables_dir, "events", [key, "ts", "value", "event_id"])
    return df.select(
        F.col(key),
        F.col("ts").cast("timestamp").alias("ts"),
        nan_to_null(F.col("value")).alias("price"),
        F.col("event_id").alias("seq"),
    )
