import pytest
from pyspark.sql import functions as F

from tests.helpers import duck
from tidemark.plans import feed, ticks

JOBS = {
    "bar_latest_revision": (feed, ["symbol", "datetime"]),
    "window_stats": (feed, ["symbol", "window_start"]),
    "detect_windows_batch": (feed, ["symbol", "window_start"]),
    "bar_feed_validate": (feed, ["delivery_id", "arrived_at"]),
    "bar_feed_latency_report": (feed, ["symbol", "trade_date"]),
    "ohlcv_rollup": (feed, ["symbol", "bar_start"]),
    "daily_bar_stats": (feed, ["symbol", "trade_date"]),
    "parameter_sweep": (feed, ["size_minutes", "threshold"]),
    "tick_clean": (ticks, ["tick_id"]),
    "ohlcv_bars": (ticks, ["symbol", "bar_start"]),
    "tick_window_detect": (ticks, ["symbol", "window_start"]),
    "tick_bar_detect": (ticks, ["symbol", "window_start"]),
}


def test_sweep_has_sixteen_points_and_no_flag_at_five(spark, sf001):
    rows = feed.parameter_sweep(spark, sf001).collect()
    assert len(rows) == 16
    for r in rows:
        if r.size_minutes == 5 and r.threshold >= 1.789:
            assert r.z_flags == 0 and r.band_flags == 0


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.trade_date: r for r in ticks.active_symbols_approx(spark, sf001).collect()}
    exact = duck(sf001, "SELECT CAST(ts AS DATE) AS d, count(*) AS n, count(DISTINCT symbol) AS s, "
                        "count(DISTINCT venue) AS v FROM ticks GROUP BY 1")
    assert len(got) == len(exact)
    for row in exact.itertuples():
        g = got[row.d.date() if hasattr(row.d, "date") else row.d]
        assert g.ticks == row.n
        assert abs(g.symbols_est - row.s) <= 0.05 * row.s
        assert abs(g.venues_est - row.v) <= 0.05 * row.v


def test_percentiles_are_data_values_of_right_rank(spark, sf001):
    got = ticks.zscore_percentiles_approx(spark, sf001).toPandas()
    det = ticks.tick_window_detect(spark, sf001).where(F.col("z_score").isNotNull())
    values = det.select("symbol", F.abs("z_score").alias("v")).toPandas()
    for row in got.itertuples():
        vs = sorted(values[values.symbol == row.symbol].v.tolist())
        n = len(vs)
        assert row.n == n
        for q, p in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == p]
            assert ranks, "percentile must be one of the values"
            import math
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_validated_bars_split_into_valid_and_quarantine(spark, sf001, tmp_path):
    ok, bad = str(tmp_path / "ok"), str(tmp_path / "bad")
    feed.write_validated(spark, sf001, ok, bad)
    total = spark.read.parquet(f"{sf001}/bar_feed.parquet").count()
    good, quarantined = spark.read.parquet(ok), spark.read.parquet(bad)
    assert good.count() + quarantined.count() == total
    assert quarantined.where("reason IS NULL").count() == 0
    assert "reason" not in good.columns
