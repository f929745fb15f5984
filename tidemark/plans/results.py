"""Jobs over a detector result folder: reading, deduplication, signals, reports.

The folder arrives as two tables, ``result_files`` (listing) and
``result_lines`` (content); :func:`tidemark.sources.results.read_result_folder`
gives the same two tables for a folder on disk, and every ``*_of`` function
below takes them directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cleaning import clean_symbol
from tidemark.functions.signals import with_signals
from tidemark.operators import results as R
from tidemark.operators.trading import replay_trades
from tidemark.plans.ticks import bad_print_repair
from tidemark.session import stored, use_utc
from tidemark.sources.tables import read_table

SIGNAL_COLUMNS = ["trend", "band_signal", "z_alert", "suggestion"]


def result_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    files = read_table(spark, tables_dir, "result_files", ["path", "size_bytes", "modified_at"])
    lines = read_table(spark, tables_dir, "result_lines", ["path", "line_no", "line"])
    return files, lines


def deduped_of(files: DataFrame, lines: DataFrame) -> DataFrame:
    return R.dedupe_results(R.valid_file_rows(files, lines))


def deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per symbol and window_end from the clean parts, newest version."""
    return deduped_of(*result_tables(spark, tables_dir))


def result_folder_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the non-empty parts, typed; unparseable fields are NULL."""
    return R.folder_rows(*result_tables(spark, tables_dir))


def result_files_drop_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the parts whose every line is a valid nine-field result."""
    return R.valid_file_rows(*result_tables(spark, tables_dir))


def result_rows_drop_malformed(spark: SparkSession, tables_dir: str,
                               quarantine_path: str | None = None) -> DataFrame:
    """Every valid line; invalid lines go to ``quarantine_path`` when given."""
    files, lines = result_tables(spark, tables_dir)
    if quarantine_path:
        R.invalid_lines(files, lines).write.parquet(quarantine_path)
    return R.valid_line_rows(files, lines)


def result_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result lines that are not valid nine-field results, with path,
    line number and text, for audit."""
    return R.invalid_lines(*result_tables(spark, tables_dir))


def result_recent_files(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Valid lines of the five most recently modified non-empty parts."""
    return R.recent_file_rows(*result_tables(spark, tables_dir), n=n)


def typed_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-part rows with NULL flags read as false and an ``is_anomaly``."""
    return R.typed_results(R.valid_file_rows(*result_tables(spark, tables_dir)))


def result_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deduped(spark, tables_dir).select(*R.DEDUPED_COLUMNS, "version_path", "version_line")


def anomaly_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated windows where a flag is set (NULL counts as not set)."""
    return R.anomalies(deduped(spark, tables_dir)).select(*R.WINDOW_ROW_COLUMNS)


def latest_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, the deduplicated window with the greatest window_end."""
    rows = deduped(spark, tables_dir).select(*R.WINDOW_ROW_COLUMNS)
    return R.latest_per_symbol(rows).select(*R.WINDOW_ROW_COLUMNS)


def results_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total row count and the first five rows in file and line order."""
    rows = R.valid_file_rows(*result_tables(spark, tables_dir))
    return R.preview(rows).select("position", "path", "line_no", "window_start", "window_end",
                                  "latest_close", "ewma", "z_score", "total_rows")


def row_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend, band signal, z alert and suggestion for every stored window."""
    return with_signals(deduped(spark, tables_dir)).select("symbol", "window_end", *SIGNAL_COLUMNS)


def current_suggestion_of(rows: DataFrame) -> DataFrame:
    latest = R.latest_per_symbol(rows.select(*R.WINDOW_ROW_COLUMNS))
    return with_signals(latest).select("symbol", "window_end", *SIGNAL_COLUMNS)


def current_suggestion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, the newest window turned into signals and one suggestion."""
    return current_suggestion_of(deduped(spark, tables_dir))


def series_ewma(spark: SparkSession, tables_dir: str, alpha: float = 0.3) -> DataFrame:
    """Running EWMA of latest_close along each symbol's deduplicated windows."""
    rows = deduped(spark, tables_dir).select("symbol", "window_end", "latest_close")
    return R.with_series_ewma(rows, alpha).select("symbol", "window_end", "latest_close",
                                                  "ewma_slow")


def trend_view_of(files: DataFrame, lines: DataFrame, alpha: float = 0.3) -> DataFrame:
    rows = deduped_of(files, lines).select(*R.WINDOW_ROW_COLUMNS)
    view = R.with_series_ewma(rows, alpha).withColumn("is_anomaly", R.is_flagged())
    return view.select(*R.WINDOW_ROW_COLUMNS, "ewma_slow", "is_anomaly").orderBy(
        "symbol", "window_end")


def trend_view_job(spark: SparkSession, tables_dir: str, alpha: float = 0.3,
                   output_path: str | None = None) -> DataFrame:
    """The dashboard's data: deduplicated windows with the smoothed price and
    an anomaly marker, in symbol and time order; written as Parquet when
    ``output_path`` is given."""
    view = trend_view_of(*result_tables(spark, tables_dir), alpha=alpha)
    if output_path:
        view.write.parquet(output_path)
    return view


def anomaly_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_summary(deduped(spark, tables_dir)).select(
        "symbol", "trade_date", "windows", "z_anomalies", "band_anomalies", "any_anomalies",
        "max_abs_z")


def volatility_spike_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows in which the price swings far more than in the hour before."""
    return R.volatility_spikes(result_dedupe(spark, tables_dir))


def anomaly_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.episodes(deduped(spark, tables_dir)).select(
        "symbol", "first_end", "last_end", "windows", "peak_z")


def trend_flips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.trend_flips(with_signals(deduped(spark, tables_dir)))


def market_wide_anomalies(spark: SparkSession, tables_dir: str, min_flagged: int = 2) -> DataFrame:
    return R.market_wide(deduped(spark, tables_dir), min_flagged).select(
        "window_end", "symbols", "flagged", "share")


def top_anomalies_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return R.top_by_day(deduped(spark, tables_dir), k)


def watchlist_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current suggestion for every watched symbol, matched after trimming and
    upper-casing; symbols without results keep NULL signals."""
    use_utc(spark)
    watched = (read_table(spark, tables_dir, "watchlist", ["symbol"])
               .select(clean_symbol(F.col("symbol")).alias("symbol"))
               .groupBy("symbol").agg(F.count(F.lit(1)).alias("watchers")))
    listed = (read_table(spark, tables_dir, "instruments", ["symbol"]).distinct()
              .withColumn("listed", F.lit(True)))
    current = current_suggestion_job(spark, tables_dir)
    out = (watched.join(listed, "symbol", "left").join(current, "symbol", "left")
           .withColumn("listed", F.coalesce("listed", F.lit(False))))
    return out.select("symbol", "listed", "watchers", "window_end", *SIGNAL_COLUMNS)


def suggestion_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per signal and horizon, the mean price change that followed and how
    often the signal was right."""
    return R.signal_outcomes(with_signals(deduped(spark, tables_dir)))


def suggestion_trade_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What trading on the suggestions would have gained, at the prices of real
    trades, against holding each symbol all the time."""
    signals = with_signals(R.valid_file_rows(*result_tables(spark, tables_dir)))
    bars = bad_print_repair(spark, tables_dir).select("symbol", "bar_start", "open", "close")
    return replay_trades(stored(bars, "traded-bars"), signals)
