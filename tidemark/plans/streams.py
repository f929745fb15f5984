"""Streaming jobs replayed over the tables.

Each job writes the table it reads as files in a new folder under the
session's checkpoint root (the feed a live source would deliver), runs the
streaming query on them with ``availableNow`` triggers (one run, or several
runs on one checkpoint to show restarts) and returns what the query wrote.
The streaming code itself is the same a live deployment runs on a folder that
keeps receiving files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from tidemark.operators import results as R
from tidemark.operators import windows as W
from tidemark.operators.scan import time_slices
from tidemark.plans.events import hourly_event_bars
from tidemark.plans.feed import detect_windows_batch
from tidemark.plans.history import raw_history_merge
from tidemark.plans.results import result_tables
from tidemark.session import use_utc, work_dir
from tidemark.sources import keyed_tables
from tidemark.sources.bar_files import CSV_OPTIONS, write_deliveries, write_plain_bars
from tidemark.sources.results import read_result_folder
from tidemark.sources.tables import read_bar_feed, read_table
from tidemark.streaming import detector as D
from tidemark.streaming import silence
from tidemark.streaming import stateful as S
from tidemark.streaming import ticks as T

DETECT_OUTPUT = ["symbol", *W.DETECT_COLUMNS]


def _raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries as the feed wrote them (symbols and NaN untouched)."""
    use_utc(spark)
    return read_table(spark, tables_dir, "bar_feed")


def _stage_feed(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Write the deliveries as bar files for a stream to read."""
    write_deliveries(_raw_feed(spark, tables_dir), folder)


def combined_detector_stream(spark: SparkSession, tables_dir: str, csv_layout: bool = False) -> DataFrame:
    """The main job over the delivered bars read as one stream: closed windows
    appended to a result folder partitioned by symbol, with a checkpoint."""
    base = work_dir(spark, "detector")
    _stage_feed(spark, tables_dir, f"{base}/feed")
    D.run_to_end(D.start_detector(spark, f"{base}/feed", f"{base}/out", f"{base}/checkpoint",
                                  available_now=True, csv_layout=csv_layout))
    if csv_layout:  # the nine columns of the parts; they do not hold n_obs
        return R.valid_file_rows(*read_result_folder(spark, f"{base}/out")).select("symbol", *D.CSV_RESULT_COLUMNS)
    like = D.detector_stream(D.delivered_bars(spark, f"{base}/feed"))
    return D.read_output(spark, f"{base}/out", like).select(*DETECT_OUTPUT)


def history_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole run from downloads to chart data: the merged provider history
    is written as plain bar files, the main job reads them as a stream, and
    its closed windows get the smoothed price line."""
    base = work_dir(spark, "history-replay")
    write_plain_bars(raw_history_merge(spark, tables_dir).withColumnRenamed("ts", "datetime"), f"{base}/bars")
    D.run_to_end(D.start_detector(spark, f"{base}/bars", f"{base}/out", f"{base}/checkpoint", available_now=True))
    like = D.detector_stream(D.delivered_bars(spark, f"{base}/bars"))
    windows = D.read_output(spark, f"{base}/out", like).select(*DETECT_OUTPUT)
    return R.with_series_ewma(windows).select(*DETECT_OUTPUT, "ewma_slow")


def detector_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main job writing its headerless nine-column CSV parts, read back
    with the result-folder reader (clean parts only): the round trip between
    the detector and everything that reads its folder."""
    base = work_dir(spark, "detector-csv")
    _stage_feed(spark, tables_dir, f"{base}/feed")
    D.run_to_end(D.start_detector(spark, f"{base}/feed", f"{base}/out", f"{base}/checkpoint",
                                  available_now=True, csv_layout=True))
    files, lines = read_result_folder(spark, f"{base}/out")
    return R.valid_file_rows(files, lines).select("symbol", *D.CSV_RESULT_COLUMNS)


def detector_restart(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """The main job stopped and restarted on one checkpoint and result folder:
    the arrival times are cut into ``runs`` equal slices, and before each run
    that slice's deliveries land in the watched folder. Returns everything
    the runs wrote."""
    base = work_dir(spark, "detector-restart")
    feed = time_slices(_raw_feed(spark, tables_dir), runs)
    for run in range(runs):
        write_deliveries(feed.where(F.col("run") == run), f"{base}/feed/run={run}")
        D.run_to_end(D.start_detector(spark, f"{base}/feed", f"{base}/out",
                                      f"{base}/checkpoint", available_now=True))
    like = D.detector_stream(D.delivered_bars(spark, f"{base}/feed"))
    return D.read_output(spark, f"{base}/out", like).select(*DETECT_OUTPUT)


def _update_job(spark: SparkSession, tables_dir: str, name: str, build) -> DataFrame:
    base = work_dir(spark, name)
    _stage_feed(spark, tables_dir, f"{base}/feed")
    stream = build(D.delivered_bars(spark, f"{base}/feed"))
    D.run_to_end(D.start_changelog(stream, f"{base}/changes", f"{base}/checkpoint",
                                   available_now=True))
    return D.last_versions(spark, f"{base}/changes", stream.schema, ["symbol", "window_start"])


_STREAM_WINDOW = dict(ts="datetime", price="close", order=["datetime", "delivery_id"],
                      size="5 minutes", slide="1 minute")


def ewma_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-alone EWMA job in update mode; returns each window's last version."""
    out = _update_job(spark, tables_dir, "ewma-job",
                      lambda b: W.ewma_windows(b.withWatermark("datetime", "2 minutes"), ["symbol"], **_STREAM_WINDOW))
    return out.select("symbol", "window_start", "window_end", "ewma")


def zscore_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-alone z-score job in update mode; returns each window's last version."""
    out = _update_job(spark, tables_dir, "zscore-job",
                      lambda b: W.zscore_windows(b.withWatermark("datetime", "2 minutes"), ["symbol"], **_STREAM_WINDOW))
    return out.select("symbol", "window_start", "window_end", "latest_close", "z_score",
                      "is_anomaly")


def bollinger_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-alone Bollinger job in update mode; returns each window's last version."""
    out = _update_job(spark, tables_dir, "bollinger-job",
                      lambda b: W.bollinger_windows(b.withWatermark("datetime", "2 minutes"), ["symbol"], **_STREAM_WINDOW))
    return out.select("symbol", "window_start", "window_end", "latest_close", "upper_band",
                      "lower_band", "is_outside_band")


def detector_update_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detector in update mode: a keyed result table that also shows open windows."""
    return _update_job(spark, tables_dir, "detector-upsert", D.detector_stream).select(*DETECT_OUTPUT)


def anomaly_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed windows where a flag fires, with their suggestion, sent once."""
    base = work_dir(spark, "alerts")
    _stage_feed(spark, tables_dir, f"{base}/feed")
    D.run_to_end(D.start_alerts(spark, f"{base}/feed", f"{base}/out", f"{base}/checkpoint",
                                available_now=True))
    like = D.alerts_stream(D.delivered_bars(spark, f"{base}/feed"))
    return D.read_output(spark, f"{base}/out", like).select(
        "symbol", "window_start", "window_end", "latest_close", "z_score", "upper_band",
        "lower_band", "trend", "band_signal", "z_alert", "suggestion")


def per_symbol_watermark_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detector with lateness judged per symbol."""
    base = work_dir(spark, "per-symbol")
    _stage_feed(spark, tables_dir, f"{base}/feed")
    stream = D.delivered_bars(spark, f"{base}/feed")
    D.run_to_end(S.start_per_key_detector(stream, f"{base}/changes", f"{base}/checkpoint", available_now=True))
    schema = D.detector_stream(stream).select(*DETECT_OUTPUT).schema
    return D.last_versions(spark, f"{base}/changes", schema, ["symbol", "window_start"])


def bar_stream_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered bar files dropped from the stream, remembering deliveries
    only within the watermark."""
    base = work_dir(spark, "bar-dedupe")
    _stage_feed(spark, tables_dir, f"{base}/feed")
    stream = D.delivered_bars(spark, f"{base}/feed")
    unique = T.drop_repeated(stream, "delivery_id", "arrived_at")
    D.run_to_end(D.start_append(unique, f"{base}/out", f"{base}/checkpoint", partition_by=(),
                                available_now=True))
    return D.read_output(spark, f"{base}/out", unique).select(
        "delivery_id", "symbol", "datetime", "open", "high", "low", "close", "adj_close",
        "volume", "arrived_at")


def cutover_minute(spark: SparkSession, tables_dir: str):
    """A cutover for the handover: the whole minute halfway through the
    arrival times (one value)."""
    feed = read_bar_feed(spark, tables_dir, ["arrived_at"])
    lo, hi = feed.agg(F.unix_micros(F.min("arrived_at")), F.unix_micros(F.max("arrived_at"))).first()
    if lo is None:
        return 0
    mid = (lo + hi) // 2
    return mid - mid % 60_000_000


def backfill_stream_handover(spark: SparkSession, tables_dir: str, cutover_us: int | None = None,
                             lateness: str = "2 minutes") -> DataFrame:
    """Backfill windows closed by the cutover from history in batch, then let
    the stream write every later window: each window once in the result table."""
    use_utc(spark)
    base = work_dir(spark, "handover")
    cut = cutover_us if cutover_us is not None else cutover_minute(spark, tables_dir)
    bound = F.timestamp_micros(F.lit(cut - W.interval_us(lateness)))
    feed = read_bar_feed(spark, tables_dir)
    history = feed.where(F.col("arrived_at") < F.timestamp_micros(F.lit(cut)))
    backfill = D.detector_stream(history).where(F.col("window_end") <= bound)
    backfill.repartition("symbol").write.partitionBy("symbol").parquet(f"{base}/out/source=backfill")
    _stage_feed(spark, tables_dir, f"{base}/feed")
    live = D.detector_stream(D.delivered_bars(spark, f"{base}/feed")).where(
        F.col("window_end") > bound)
    D.run_to_end(D.start_append(live, f"{base}/out/source=stream", f"{base}/checkpoint",
                                available_now=True))
    written = spark.read.schema(backfill.schema).parquet(f"{base}/out/source=backfill")
    streamed = D.read_output(spark, f"{base}/out/source=stream", live)
    return written.select(*DETECT_OUTPUT).unionByName(streamed.select(*DETECT_OUTPUT))


_EVENT_BAR_SCHEMA = StructType([StructField("event_type", StringType()),
                                StructField("bar_start", TimestampType()),
                                StructField("close", DoubleType())])


def event_stream_detect(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Hourly event bars written as bar files in time order and replayed through
    the watermarked detector in several runs on one checkpoint."""
    base = work_dir(spark, "event-stream")
    bars = hourly_event_bars(spark, tables_dir).select("event_type", "bar_start", "close")
    staged = time_slices(bars, runs, col="bar_start").persist()
    try:
        for run in range(runs):
            (staged.where(F.col("run") == run).drop("run").write
             .options(**CSV_OPTIONS).csv(f"{base}/feed/run={run}"))
            stream = (spark.readStream.schema(_EVENT_BAR_SCHEMA).options(**CSV_OPTIONS)
                      .option("recursiveFileLookup", "true").csv(f"{base}/feed"))
            det = D.detector_stream(stream, ["event_type"], ts="bar_start", order=["bar_start"],
                                    size="20 hours", slide="1 hour")
            D.run_to_end(D.start_append(det, f"{base}/out", f"{base}/checkpoint",
                                        partition_by=(), available_now=True))
    finally:
        staged.unpersist()
    out = D.read_output(spark, f"{base}/out", det)
    return out.select("event_type", *[F.col(c).cast("timestamp_ntz").alias(c)
                                      if c in ("window_start", "window_end") else c
                                      for c in W.DETECT_COLUMNS])


def live_signal_stream(spark: SparkSession, tables_dir: str, runs: str | None = None) -> DataFrame:
    """Smoothed price and current suggestion per symbol, kept up to date from
    result parts read as a stream: in one batch, or with ``runs='day'`` one
    restart per UTC day of part time (a window repeated in a later batch is
    then ignored)."""
    base = work_dir(spark, "live-signals")
    files, lines = result_tables(spark, tables_dir)
    parts = lines.join(files, "path")
    day = F.to_date("modified_at")
    days = [r[0] for r in files.select(day).distinct().sort(day).collect()] if runs == "day" else [None]
    for i, of in enumerate(days):
        (parts if of is None else parts.where(day == F.lit(of))).write.parquet(f"{base}/feed/run={i}")
        stream = spark.readStream.schema(parts.schema).option("recursiveFileLookup", "true").parquet(f"{base}/feed")
        D.run_to_end(S.start_live_signals(stream, f"{base}/changes", f"{base}/checkpoint", available_now=True))
    return S.live_view(spark, f"{base}/changes")


def feed_silence_alerts(spark: SparkSession, tables_dir: str, runs: int = 2) -> DataFrame:
    """Symbols whose feed fell silent for over five minutes of a session. The
    deliveries land in ``runs`` slices of arrival time, with a restart between."""
    base = work_dir(spark, "silence")
    read_table(spark, tables_dir, "trading_sessions", ["session_id", "exchange", "open_at", "close_at"]).write.parquet(
        f"{base}/sessions")
    sessions = spark.readStream.schema(silence.SESSION_SCHEMA).parquet(f"{base}/sessions")
    instruments = read_table(spark, tables_dir, "instruments", ["symbol", "exchange"])
    feed = time_slices(_raw_feed(spark, tables_dir), runs)
    for run in range(runs):
        write_deliveries(feed.where(F.col("run") == run), f"{base}/feed/run={run}")
        D.run_to_end(silence.start_silence_alerts(D.delivered_bars(spark, f"{base}/feed"), sessions, instruments,
                                                  f"{base}/out", f"{base}/checkpoint", available_now=True))
    return silence.silences(spark, f"{base}/out")


def _run_ticks(stream: DataFrame, base: str, **options) -> None:
    """Run a tick stream to its end. The ticks of all open minutes are kept on
    disk (RocksDB), as they can exceed an executor's memory."""
    with S.keyed_state(stream.sparkSession):
        query = D.start_append(stream, f"{base}/out", f"{base}/checkpoint", available_now=True, **options)
    D.run_to_end(query)


def tick_bar_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute bars built from the tick feed as a stream, each emitted once
    its minute is closed by the watermark."""
    base = work_dir(spark, "tick-bars")
    T.stage_ticks(spark, tables_dir, f"{base}/feed")
    bars = T.tick_bars_stream(T.tick_stream(spark, f"{base}/feed"))
    _run_ticks(bars, base, partition_by=())
    return D.read_output(spark, f"{base}/out", bars).select(
        "symbol", "bar_start", "open", "high", "low", "close", "volume", "trades")


def tick_bar_detect_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks to closed one-minute bars to detector windows in one stream."""
    base = work_dir(spark, "tick-detect")
    T.stage_ticks(spark, tables_dir, f"{base}/feed")
    det = T.tick_detector_stream(T.tick_stream(spark, f"{base}/feed"))
    _run_ticks(det, base)
    return D.read_output(spark, f"{base}/out", det).select(*DETECT_OUTPUT)


WINDOW_KEY = ["symbol", "window_start"]
CORRECTED = ["n_obs", "latest_close", "ewma", "z_score", "is_z_anomaly", "is_band_anomaly"]


def correct_windows(spark: SparkSession, table_root: str, correct: DataFrame) -> DataFrame:
    """Bring a keyed result table in line with ``correct`` detector windows.

    Every window that differs in any column is merged into the table. Returns
    the windows that were missing (``added``) or had another number of prices
    or latest price (``changed``), with their old values; a second run over
    the same windows finds none.
    """
    stored = keyed_tables.read_newest(spark, table_root, WINDOW_KEY, ["version"])
    old = stored.select("symbol", "window_start", F.struct(*stored.columns).alias("_old"))
    pairs = correct.join(old, ["symbol", "window_start"], "left")

    def differs(columns: list[str]):
        same = F.lit(True)
        for c in columns:
            same = same & F.col(c).eqNullSafe(F.col("_old")[c])
        return ~same
    # Stored before the table changes, as both the merge and the result need them.
    path = work_dir(spark, "wrong-windows")
    pairs.where(F.col("_old").isNull() | differs(DETECT_OUTPUT)).write.parquet(path)
    wrong = spark.read.parquet(path)
    version = F.coalesce(F.col("_old")["version"], F.lit(0).cast("long")) + 1
    keyed_tables.upsert(spark, table_root, wrong.select(*DETECT_OUTPUT, version.alias("version")), WINDOW_KEY, ["version"])
    change = F.when(F.col("_old").isNull(), "added").when(differs(["n_obs", "latest_close"]), "changed")
    both = [c for name in CORRECTED for c in (F.col("_old")[name].alias(f"old_{name}"), F.col(name))]
    return (wrong.withColumn("change", change).where("change is not null")
            .select("symbol", "window_start", "window_end", "change", *both))


def result_correction_job(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """After the day, correct the stream's windows for repeated, revised and
    late bars; returns what was wrong or missing. A table that exists already
    is corrected as it is, a new one first takes the stream's windows."""
    root = table_root or work_dir(spark, "corrected")
    if keyed_tables.all_versions(spark, root) is None:
        first = combined_detector_stream(spark, tables_dir).withColumn("version", F.lit(1).cast("long"))
        keyed_tables.upsert(spark, root, first, WINDOW_KEY, ["version"])
    return correct_windows(spark, root, detect_windows_batch(spark, tables_dir))
