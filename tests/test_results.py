import pytest
from tidemark.plans import results as R

JOBS = {
    "result_folder_read": ["path", "line_no"],
    "result_files_drop_malformed": ["path", "line_no"],
    "result_rows_drop_malformed": ["path", "line_no"],
    "result_recent_files": ["path", "line_no"],
    "typed_results": ["path", "line_no"],
    "result_dedupe": ["symbol", "window_end"],
    "anomaly_filter": ["symbol", "window_end"],
    "latest_result": ["symbol"],
    "results_preview": ["position"],
    "row_signals": ["symbol", "window_end"],
    "current_suggestion_job": ["symbol"],
    "series_ewma": ["symbol", "window_end"],
    "trend_view_job": [],
    "anomaly_daily_summary": ["symbol", "trade_date"],
    "anomaly_episodes": ["symbol", "first_end"],
    "trend_flips": ["symbol", "window_end"],
    "market_wide_anomalies": ["window_end"],
    "top_anomalies_daily": ["trade_date", "rank"],
    "watchlist_signals": ["symbol"],
    "suggestion_backtest": ["signal", "horizon_minutes"],
    "suggestion_trade_replay": ["symbol"],
}


def test_row_and_quarantine_counts_add_up(spark, sf001, tmp_path):
    q = str(tmp_path / "quarantine")
    kept = R.result_rows_drop_malformed(spark, sf001, quarantine_path=q).count()
    dropped = spark.read.parquet(q).count()
    lines = spark.read.parquet(f"{sf001}/result_lines.parquet").count()
    assert kept + dropped == lines
