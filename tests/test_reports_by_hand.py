"""Reports over a few made-up rows, with results worked out by hand."""

import datetime as dt

from tidemark.operators import results as R
from tidemark.operators.trading import replay_trades
from tidemark.plans import market

DAY = dt.datetime(2025, 3, 3, 14, 30)


def test_history_of_watched_symbols(spark, tmp_path):
    bar = lambda i, symbol, day, close, arrived: (
        i, symbol, DAY + dt.timedelta(days=day), close, close, close, close, close, 10.0,
        DAY + dt.timedelta(days=day, minutes=arrived))
    feed = [bar(1, "AAA", 0, 1.0, 1), bar(2, "AAA", 1, 2.0, 1), bar(3, "AAA", 5, 3.0, 1),
            bar(4, "aaa ", 5, 3.5, 9),  # a later revision, its symbol written carelessly
            bar(5, "BBB", 5, 7.0, 1), bar(6, "CCC", 5, 9.0, 1)]
    spark.createDataFrame(feed, "delivery_id long, symbol string, datetime timestamp, open double, high double, "
                                "low double, close double, adj_close double, volume double, arrived_at timestamp"
                          ).write.parquet(str(tmp_path / "bar_feed.parquet"))
    spark.createDataFrame([(" aaa", 1), ("AAA", 2), ("BBB", None), ("ZZZ", 3)], "symbol string, lookback_days int"
                          ).write.parquet(str(tmp_path / "watchlist.parquet"))
    got = market.select_history(spark, str(tmp_path)).collect()
    assert sorted((r.symbol, r.trade_date.day, r.lookback_days, r.close) for r in got) == [
        ("AAA", 4, 2, 2.0), ("AAA", 8, 2, 3.5), ("BBB", 8, 5, 7.0)]


def test_trend_flips_skip_rows_without_a_trend(spark):
    trends = {"AAA": ["up", "up", None, "down", "down", "up"], "BBB": [None, "down", "down"]}
    rows = [(s, DAY + dt.timedelta(minutes=i), t, 1.0, 1.0) for s, seen in trends.items() for i, t in enumerate(seen)]
    signals = spark.createDataFrame(rows, "symbol string, window_end timestamp, trend string, "
                                          "latest_close double, ewma double")
    got = R.trend_flips(signals).collect()
    assert sorted((r.symbol, r.window_end.minute - 30, r.from_trend, r.to_trend) for r in got) == [
        ("AAA", 3, "up", "down"), ("AAA", 5, "down", "up")]


def test_trades_follow_the_suggestions_visible_at_the_time(spark):
    at = lambda minute, second=0: DAY + dt.timedelta(minutes=minute, seconds=second)
    bars = [("AAA", at(m), o, c) for m, o, c in [(0, 9.0, 9.0), (1, 10.0, 10.0), (2, 20.0, 1.0), (3, 40.0, 1.0),
                                                 (24 * 60, 10.0, 1.0), (24 * 60 + 1, 30.0, 60.0)]] + [("BBB", at(1), 5.0, 5.0)]
    # Written at, end of the window, trend. The first is seen from the second bar on.
    told = [(at(0, 1), at(0), "bullish"), (at(2), at(1), "bearish"), (at(2, 30), at(0), "bullish"),  # an older window
            (at(4), at(3), "bullish"), (at(5), at(4), None)]  # replaced before the next bar, without a trend
    signals = spark.createDataFrame([("AAA", *t, "p", i) for i, t in enumerate(told)] + [(None, at(0), at(0), "bullish", "p", 9)],
                                    "symbol string, modified_at timestamp, window_end timestamp, trend string, path string, line_no int")
    bars = spark.createDataFrame(bars, "symbol string, bar_start timestamp, open double, close double")
    got = replay_trades(bars, signals).collect()
    assert [(r.symbol, r.first_bar, r.bars, r.bars_in, r.buys, round(r.trade_return_pct, 6), round(r.hold_return_pct, 6))
            for r in got] == [("AAA", at(1), 5, 1, 1, 100.0, 500.0)]
    # A trend seen at the next day's bar buys again: 10 -> 20, then 10 -> 60.
    again = signals.unionByName(signals.where("line_no = 0").selectExpr(
        "symbol", "modified_at + interval 20 hours as modified_at", "window_end + interval 20 hours as window_end", "trend", "path", "line_no"))
    row = replay_trades(bars, again).first()
    assert (row.bars_in, row.buys, round(row.trade_return_pct, 6)) == (3, 2, 1100.0)
    assert replay_trades(bars.limit(0), signals).count() == replay_trades(bars, signals.limit(0)).count() == 0
