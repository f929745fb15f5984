"""Repaired and consolidated bars, shared moves and volatility."""

import datetime as dt

import pytest
from tidemark.operators.moves import own_moves
from tidemark.operators.prints import judge_prints
from tidemark.plans import feed, history, results, ticks

JOBS = {
    "bad_print_repair": (ticks, ["symbol", "bar_start"]),
    "market_adjusted_detect": (feed, ["symbol", "datetime"]),
    "volatility_spike_detect": (results, ["symbol", "window_end"]),
}
START = dt.datetime(2025, 3, 3, 14)


def test_a_jump_is_no_bad_print(spark):
    # Made-up trades: one mistyped price, then a real jump.
    prices = [10, 10, 100, 10, 10, 10, 10, 10, 10, 10, 30, 30, 30, 30, 30, 30]
    rows = [(i, "A", START + dt.timedelta(minutes=20 * i), float(p)) for i, p in enumerate(prices)] + [
        (90, "B", START, 1.0), (91, "B", START, 50.0), (92, "B", START, 1.0)]
    out = judge_prints(spark.createDataFrame(rows, "tick_id long, symbol string, ts timestamp, price double"))
    assert {r.tick_id for r in out.where("is_bad").collect()} == {2}


def test_a_shared_move_is_the_markets(spark):
    groups = [[5.0], [5.0, 1.0], [1.0, 1.0, 9.0], [1.0, 2.0, 3.0, 4.0], [2.0, 2.0, 2.0, 7.0, -1.0]]
    rows = [(f"S{i}", START + dt.timedelta(minutes=g), m) for g, moves in enumerate(groups) for i, m in enumerate(moves)]
    for r in own_moves(spark.createDataFrame(rows, "symbol string, datetime timestamp, move double")).collect():
        others = sorted(m for s, t, m in rows if t == r.datetime and s != r.symbol)
        n = len(others)
        assert r.market_move == ((others[(n - 1) // 2] + others[n // 2]) / 2 if n else 0)


def test_the_first_usable_source_gives_the_whole_bar(spark):
    schema = "symbol string, ts timestamp, open double, high double, low double, close double, adj_close double, volume double"
    bar = lambda m, close, adj=None: ("A", START + dt.timedelta(minutes=m), None, 2.0, 1.0, close, adj, 3.0)
    feed_bars = spark.createDataFrame([bar(0, 1.0), bar(1, None), bar(2, float("nan")), bar(3, 0.0)], schema)
    provider = spark.createDataFrame([bar(0, 5.0, 4.0), bar(1, 5.0, 4.0), bar(3, float("inf"))], schema)
    trades = spark.createDataFrame([bar(1, 7.0), bar(2, 7.0)], schema).drop("adj_close")
    out = history.consolidate({"feed": feed_bars, "provider": provider, "ticks": trades}).orderBy("ts").collect()
    assert [(r.ts.minute, r.open, r.close, r.adj_close, r.source, r.sources) for r in out] == [
        (0, None, 1.0, 1.0, "feed", 2), (1, None, 5.0, 4.0, "provider", 2), (2, None, 7.0, 7.0, "ticks", 1)]


def test_consolidated_history_covers_every_source(spark, sf0001):
    out = history.bar_history_consolidate(spark, sf0001)
    assert out.columns == history.CONSOLIDATED
    usable = lambda bars: {(r[0], r[1]) for r in bars.where("close > 0 and not isnan(close)").collect()}
    want = (usable(feed.latest_bars(spark, sf0001)) | usable(history.raw_history_merge(spark, sf0001))
            | usable(ticks.bad_print_repair(spark, sf0001)))
    assert sorted((r.symbol, r.ts) for r in out.collect()) == sorted(want)
