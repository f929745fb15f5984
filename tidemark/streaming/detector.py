"""The detector as a Structured Streaming job.

Bar files are read as a stream with a declared schema. A 2-minute event-time
watermark (one for all symbols) closes windows; Spark's windowed aggregate
keeps each open window's state and, in append mode, writes a window once when
the watermark passes its end. A row that arrives after the watermark passed
one of its windows is left out of that window only. Offsets and window state
live in the checkpoint, so a stopped job resumes where it left off without
writing a window twice.

Update mode instead re-emits a window each time it changes; file sinks reject
it, so changes go to the console, memory, or through ``foreachBatch`` into a
change log whose last versions are a keyed table (see :func:`start_changelog`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from tidemark.functions.cleaning import clean_symbol, nan_to_null
from tidemark.functions.signals import with_signals
from tidemark.operators import windows as W
from tidemark.sources import keyed_tables
from tidemark.sources.bar_files import stream_bars

# The nine columns of the headerless CSV result layout, in order.
CSV_RESULT_COLUMNS = ["window_start", "window_end", "latest_close", "ewma", "z_score",
                      "is_z_anomaly", "upper_band", "lower_band", "is_band_anomaly"]
CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def delivered_bars(spark: SparkSession, path: str, *, symbol: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of bar files of any known layout: symbol trimmed and
    upper-cased, NaN as NULL (see :func:`tidemark.sources.bar_files.stream_bars`)."""
    raw = stream_bars(spark, path, symbol=symbol, max_files_per_trigger=max_files_per_trigger)
    values = ["open", "high", "low", "close", "adj_close", "volume"]
    return raw.select("delivery_id", clean_symbol(F.col("symbol")).alias("symbol"), "datetime",
                      *[nan_to_null(F.col(c)).alias(c) for c in values], "arrived_at")


def detector_stream(bars: DataFrame, keys: Sequence[str] = ("symbol",), *, ts: str = "datetime",
                    price: str = "close", order: Sequence[str] = ("datetime", "delivery_id"),
                    size: str = "5 minutes", slide: str = "1 minute",
                    lateness: str = "2 minutes", alpha: float = 0.3, threshold: float = 2.0,
                    band_width: float = 2.0) -> DataFrame:
    """Watermarked sliding-window detector over a bar stream, or the same
    windows over a batch of deliveries (every delivery counted; repeated
    deliveries are counted, not carried, see ``collapse_copies``)."""
    src = bars.withWatermark(ts, lateness) if bars.isStreaming else bars
    stats = W.window_stats(src, keys, ts=ts, price=price, order=list(order), size=size,
                           slide=slide, alpha=alpha, with_ewma=True,
                           collapse_copies=not bars.isStreaming)
    out = W.add_detector_columns(stats, threshold=threshold, band_width=band_width)
    return out.select(*keys, *W.DETECT_COLUMNS)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_append(df: DataFrame, output_path: str, checkpoint_path: str, *,
                 partition_by: Sequence[str] = ("symbol",), csv_layout: bool = False,
                 available_now: bool = False, trigger_interval: str | None = None,
                 query_name: str | None = None) -> StreamingQuery:
    """Append closed windows to a result folder partitioned by ``partition_by``.

    Parquet by default; ``csv_layout`` writes the headerless nine-column CSV
    parts (window bounds as ``2025-03-03T14:31:00.000Z``, NULL as empty). The
    rows of a partition folder meet in one task, so that a batch adds one file
    to it and not one for every task.
    """
    out = df
    fmt = "parquet"
    writer_opts = {}
    if csv_layout:
        out = df.select(*partition_by, *CSV_RESULT_COLUMNS)
        fmt = "csv"
        writer_opts = {"header": "false", "timestampFormat": CSV_TIME_FORMAT, "nullValue": ""}
    if partition_by:
        out = out.repartition(*partition_by)
    writer = (out.writeStream.outputMode("append").format(fmt).options(**writer_opts)
              .option("path", output_path).option("checkpointLocation", checkpoint_path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, trigger_interval).start()


def read_output(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """What an append query wrote to ``path``, read through the sink's log
    with the query's own schema (empty when nothing was written yet)."""
    return spark.read.schema(like.schema).parquet(path)


def start_detector(spark: SparkSession, input_path: str, output_path: str, checkpoint_path: str,
                   *, symbol: str | None = None, max_files_per_trigger: int | None = None,
                   csv_layout: bool = False, available_now: bool = False,
                   trigger_interval: str | None = None, **params) -> StreamingQuery:
    """The main job: bar files in, closed detector windows appended out."""
    stream = detector_stream(delivered_bars(spark, input_path, symbol=symbol,
                                            max_files_per_trigger=max_files_per_trigger), **params)
    return start_append(stream, output_path, checkpoint_path, csv_layout=csv_layout,
                        available_now=available_now, trigger_interval=trigger_interval)


def alerts_stream(bars: DataFrame, **params) -> DataFrame:
    """Closed detector windows where a flag fires, with their suggestion."""
    stream = detector_stream(bars, **params)
    flagged = stream.where(F.coalesce("is_z_anomaly", F.lit(False))
                           | F.coalesce("is_band_anomaly", F.lit(False)))
    return with_signals(flagged).select(
        "symbol", "window_start", "window_end", "latest_close", "z_score", "upper_band",
        "lower_band", "trend", "band_signal", "z_alert", "suggestion")


def start_alerts(spark: SparkSession, input_path: str, output_path: str, checkpoint_path: str,
                 *, symbol: str | None = None, max_files_per_trigger: int | None = None,
                 available_now: bool = False, **params) -> StreamingQuery:
    """Closed windows where a flag fires, with their suggestion, each sent once
    (append mode with a checkpoint)."""
    alerts = alerts_stream(delivered_bars(spark, input_path, symbol=symbol,
                                          max_files_per_trigger=max_files_per_trigger), **params)
    return start_append(alerts, output_path, checkpoint_path, available_now=available_now)


def start_update_sink(df: DataFrame, sink: str = "console", query_name: str | None = None,
                      checkpoint_path: str | None = None,
                      available_now: bool = False) -> StreamingQuery:
    """Emit changed windows after each batch (update mode) to the console or
    an in-memory table named ``query_name``."""
    writer = df.writeStream.outputMode("update").format(sink)
    if sink == "console":
        writer = writer.option("truncate", "false")
    if query_name:
        writer = writer.queryName(query_name)
    if checkpoint_path:
        writer = writer.option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, None).start()


def start_changelog(df: DataFrame, changes_path: str, checkpoint_path: str, *,
                    available_now: bool = False, trigger_interval: str | None = None) -> StreamingQuery:
    """Update mode into a change log: each batch's changed rows are added to one
    Parquet dataset with the time of the change (``changed_at``).

    A batch that runs again adds its rows again, and a stream with a new
    checkpoint starts over; in both cases the later rows count.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("changed_at", F.current_timestamp()).write.mode("append").parquet(changes_path)
    writer = (df.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint_path))
    return _trigger(writer, available_now, trigger_interval).start()


def last_versions(spark: SparkSession, changes_path: str, schema: StructType, keys: Sequence[str],
                  by: Sequence[str] = ()) -> DataFrame:
    """The last version of every key in a change log of rows of ``schema``; with
    ``by``, the one greatest in those columns."""
    log = keyed_tables.all_versions(spark, changes_path, StructType([*schema, StructField("changed_at", TimestampType())]))
    return keyed_tables.keep_latest(log, keys, [*by, "changed_at"]).select(*schema.names)


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    err = query.exception()
    if err is not None:
        raise err
