"""Unusual bars and neighbouring values, on made-up prices."""

import datetime as dt
import random

import pytest

from tidemark.operators import moves
from tidemark.operators.scan import with_neighbours

START = dt.datetime(2025, 3, 3, 14)


def walk(symbol, n, seed, step=0.001, every=7):
    rng, close, rows = random.Random(seed), 100.0, []
    for i in range(n):
        close *= 1 + rng.gauss(0, step)
        rows.append((symbol, START + dt.timedelta(minutes=every * i), close))
    return rows


SCHEMA = "symbol string, datetime timestamp, close double"


@pytest.mark.parametrize("before,after,block", [(3, 0, "1 hour"), (2, 4, "10 minutes"), (0, 1, "1 day"), (5, 5, "1 minute")])
def test_neighbours_across_blocks(spark, before, after, block):
    rows = walk("A", 60, 1) + walk("B", 3, 2) + walk(None, 9, 3, every=300)
    random.Random(0).shuffle(rows)
    out = with_neighbours(spark.createDataFrame(rows, SCHEMA), ["symbol"], ["datetime"], "close",
                          before=before, after=after, block=block)
    assert out.columns == ["symbol", "datetime", "close", *["before"] * (before > 0), *["after"] * (after > 0)]
    for r in out.collect():
        series = sorted((t, c) for s, t, c in rows if s == r.symbol)
        i = series.index((r.datetime, r.close))
        if before:
            assert r.before == [c for _, c in series[max(0, i - before):i]]
        if after:
            assert r.after == [c for _, c in series[i + 1:i + 1 + after]]


def scores(spark, past, bars):
    model = moves.learn_moves(spark.createDataFrame(past, SCHEMA))
    return {(r.symbol, r.datetime): r for r in moves.score_moves(spark.createDataFrame(bars, SCHEMA), model).collect()}


def test_each_symbol_has_its_own_scale(spark):
    rows = walk("CALM", 500, 1, 0.0005) + walk("WILD", 500, 2, 0.01)
    cut = START + dt.timedelta(minutes=7 * 400)
    jump = START + dt.timedelta(minutes=7 * 450)
    bars = [(s, t, c * 1.02 if t == jump else c) for s, t, c in rows]
    out = scores(spark, [r for r in rows if r[1] < cut], bars)
    assert out["CALM", jump].is_anomaly and not out["WILD", jump].is_anomaly
    # One wrong price does not make the next bars unusual.
    assert not any(out["CALM", jump + dt.timedelta(minutes=7 * k)].is_anomaly for k in (1, 2, 3))


def test_later_bars_do_not_change_a_score(spark):
    rows = walk("A", 300, 5) + walk("NEW", 20, 6)
    past, upto = rows[:200], START + dt.timedelta(minutes=7 * 250)
    early = scores(spark, past, [r for r in rows if r[1] <= upto])
    late = scores(spark, past, [(s, t, c if t <= upto else 5 * c) for s, t, c in rows])
    assert all(late[k] == r for k, r in early.items())
    assert early["NEW", START].score == 0 and early["NEW", START + dt.timedelta(minutes=7)].score > 0


def test_no_bars(spark):
    assert scores(spark, [], []) == {}
    alone = scores(spark, [], walk("A", 5, 1))
    assert {(r.score, r.is_anomaly) for r in alone.values()} == {(0.0, False)}
