"""Properties of the ordered scans and the detector on generated series."""

import datetime as dt
import math

import pytest

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import windows as W
from tidemark.operators.scan import ordered_rank, running_ewma

T0 = dt.datetime(2024, 3, 1, 0, 0)


def sequential(xs, alpha):
    out, e = [], None
    for x in xs:
        if x is not None:
            e = x if e is None else alpha * x + (1 - alpha) * e
        out.append(e)
    return out


def frame(spark, keyed):
    rows = [(k, T0 + dt.timedelta(minutes=m), x) for k, m, x in keyed]
    return spark.createDataFrame(rows, "symbol string, window_end timestamp, latest_close double")


prices = st.one_of(st.none(), st.floats(min_value=1, max_value=1000, allow_nan=False))


@settings(max_examples=8, deadline=None)
@given(xs=st.lists(prices, min_size=1, max_size=60),
       alpha=st.sampled_from([0.25, 0.3, 0.9, 1.0]),
       block=st.sampled_from(["7 minutes", "1 hour", "1 day"]))
def test_running_ewma_is_the_sequential_recursion(spark, xs, alpha, block):
    df = frame(spark, [("A", i * 3, x) for i, x in enumerate(xs)])
    got = running_ewma(df, ["symbol"], "window_end", "latest_close", alpha=alpha,
                       time_block=block).orderBy("window_end").collect()
    want = sequential(xs, alpha)
    for r, w in zip(got, want):
        assert (r.ewma_slow is None) == (w is None)
        if w is not None:
            assert math.isclose(r.ewma_slow, w, rel_tol=1e-9)


@pytest.mark.parametrize("alpha,n", [(0.9, 900), (0.3, 1500), (0.05, 2500)])
def test_running_ewma_crosses_blocks(spark, alpha, n):
    # Long enough to span several internal blocks of values at each alpha.
    xs = [100 + (i * 7919) % 97 / 10 if i % 11 else None for i in range(n)]
    df = frame(spark, [("A", i, x) for i, x in enumerate(xs)]
               + [("B", i, 50.0 + i % 5) for i in range(30)])
    got = running_ewma(df, ["symbol"], "window_end", "latest_close", alpha=alpha,
                       time_block="1 hour").where("symbol = 'A'").orderBy("window_end").collect()
    assert len(got) == n
    for r, w in zip(got, sequential(xs, alpha)):
        assert (r.ewma_slow is None) == (w is None)
        if w is not None:
            assert math.isclose(r.ewma_slow, w, rel_tol=1e-9)


@settings(max_examples=5, deadline=None)
@given(n=st.integers(min_value=1, max_value=300), block=st.sampled_from(["5 minutes", "2 hours"]))
def test_rank_is_row_number(spark, n, block):
    df = frame(spark, [("A", (i * 37) % 1000 + i * 1000, 1.0) for i in range(n)])
    ranks = [r._rank for r in ordered_rank(df, ["symbol"], "window_end", block=block)
             .orderBy("window_end").collect()]
    assert ranks == list(range(1, n + 1))


@settings(max_examples=4, deadline=None)
@given(seed=st.integers(min_value=0, max_value=10_000), parts=st.integers(min_value=1, max_value=7))
def test_detector_ignores_row_order_and_partitioning(spark, seed, parts):
    rows = [("S%d" % (i % 3), T0 + dt.timedelta(seconds=17 * i), i,
             None if i % 13 == 0 else 50.0 + (i * 31) % 17) for i in range(240)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, seq long, price double")
    base = W.detect(df, ["symbol"], order=["ts", "seq"], size="4 minutes", slide="2 minutes")
    moved = W.detect(df.orderBy(F.rand(seed)).repartition(parts), ["symbol"], order=["ts", "seq"],
                     size="4 minutes", slide="2 minutes")
    a = sorted(map(tuple, base.collect()), key=lambda r: (r[0], r[1]))
    b = sorted(map(tuple, moved.collect()), key=lambda r: (r[0], r[1]))
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
            else:
                assert x == y


@settings(max_examples=4, deadline=None)
@given(seed=st.integers(min_value=0, max_value=10_000))
def test_counted_copies_equal_carried_copies(spark, seed):
    import random
    rnd = random.Random(seed)
    rows = []
    for i in range(150):
        price = None if i % 17 == 0 else float(rnd.choice([10, 10.5, 11, 12.25, 9.75]))
        row = ("S%d" % (i % 2), T0 + dt.timedelta(seconds=23 * i), i, price)
        # Made-up redeliveries: some rows repeated up to 40 times.
        rows.extend([row] * (1 + (rnd.random() < 0.3) * rnd.randint(1, 40)))
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, seq long, price double")
    kw = dict(order=["ts", "seq"], size="5 minutes", slide="1 minute", with_closes=True)
    carried = W.window_stats(df, ["symbol"], **kw).collect()
    counted = W.window_stats(df, ["symbol"], collapse_copies=True, **kw).collect()
    key = lambda r: (r.symbol, r.window_start)
    assert len(carried) == len(counted)
    for a, b in zip(sorted(carried, key=key), sorted(counted, key=key)):
        assert a.n_obs == b.n_obs and list(a.closes) == list(b.closes)
        for f in ("mean_close", "std_close", "latest_close", "ewma"):
            x, y = getattr(a, f), getattr(b, f)
            assert (x is None) == (y is None)
            if x is not None:
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (f, x, y)


@pytest.mark.parametrize("collapse", [False, True])
def test_sub_panes_give_the_same_windows(spark, collapse):
    rows = [("S%d" % (i % 2), T0 + dt.timedelta(seconds=3 * i), i,
             None if i % 19 == 0 else 20.0 + (i * 13) % 11) for i in range(400)]
    rows += rows[::7]  # made-up redeliveries
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, seq long, price double")
    kw = dict(order=["ts", "seq"], size="5 minutes", slide="1 minute", collapse_copies=collapse)
    whole = sorted(map(tuple, W.detect(df, ["symbol"], **kw).collect()), key=lambda r: r[:2])
    split = sorted(map(tuple, W.detect(df, ["symbol"], sub_slide="10 seconds", **kw).collect()),
                   key=lambda r: r[:2])
    assert len(whole) == len(split)
    for a, b in zip(whole, split):
        for x, y in zip(a, b):
            if isinstance(x, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
            else:
                assert x == y
