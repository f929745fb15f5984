"""Small hand-built series with known answers, through the batch (pane) plan
and the streaming plan of the detector."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidemark.functions.signals import with_signals
from tidemark.operators import windows as W
from tidemark.operators.scan import running_ewma

T0 = dt.datetime(2024, 1, 2, 14, 30)
SCHEMA = "symbol string, ts timestamp, seq long, price double"


def series(spark, prices, step_s=60, symbol="AAA"):
    rows = [(symbol, T0 + dt.timedelta(seconds=i * step_s), i, None if p is None else float(p))
            for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, SCHEMA)


def by_end(df):
    return {r.window_end.strftime("%H:%M"): r for r in df.collect()}


G1 = {  # window_end: n_obs, latest, ewma, z, upper, lower, ewma_slow
    "14:31": (1, 100, 100, None, None, None, 100),
    "14:32": (2, 102, 100.6, 0.707107, 103.828427, 98.171573, 100.6),
    "14:33": (3, 101, 100.72, 0.0, 103.0, 99.0, 100.72),
    "14:34": (4, 105, 102.004, 1.388730, 106.320494, 97.679506, 102.004),
    "14:35": (5, 103, 102.3028, 0.415900, 106.047077, 98.352923, 102.3028),
    "14:36": (5, 110, 104.9481, 1.627519, 111.327412, 97.072588, 104.61196),
    "14:37": (4, 110, 104.708, 1.359325, 112.474420, 97.025580, 106.228372),
    "14:38": (3, 110, 106.08, 1.109400, 113.211103, 98.788897, 107.359860),
    "14:39": (2, 110, 105.1, 0.707107, 116.399495, 96.600505, 108.151902),
    "14:40": (1, 110, 110, None, None, None, 108.706332),
}


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


@pytest.mark.parametrize("shuffle", [False, True])
def test_ordinary_series_any_order(spark, shuffle):
    df = series(spark, [100, 102, 101, 105, 103, 110])
    if shuffle:
        df = df.orderBy(F.rand(3)).repartition(3)
    det = W.detect(df, ["symbol"], order=["ts", "seq"])
    smooth = running_ewma(det, ["symbol"], "window_end", "latest_close", alpha=0.3)
    got = by_end(smooth)
    assert sorted(got) == sorted(G1)
    for end, (n, latest, ewma, z, up, lo, slow) in G1.items():
        r = got[end]
        assert r.n_obs == n and close(r.latest_close, latest) and close(r.ewma, ewma)
        assert close(r.z_score, z) and close(r.upper_band, up) and close(r.lower_band, lo)
        assert close(r.ewma_slow, slow)
        assert (r.is_z_anomaly is None) == (z is None)
    sig = by_end(with_signals(det))
    assert sig["14:31"].trend == "bearish" and sig["14:40"].trend == "bearish"
    assert all(sig[e].trend == "bullish" for e in G1 if e not in ("14:31", "14:40"))


def test_series_ewma_alpha_quarter_ends_where_expected(spark):
    det = W.detect(series(spark, [100, 102, 101, 105, 103, 110]), ["symbol"], order=["ts", "seq"])
    smooth = running_ewma(det, ["symbol"], "window_end", "latest_close", alpha=0.25)
    assert close(by_end(smooth)["14:40"].ewma_slow, 108.110832)


EDGE = [  # prices 10 s apart; window [14:30, 14:35)
    ("single", [100], 100, None, None, None, None, None, None),
    ("flat", [100] * 5, 100, None, 100, 100, None, False, None),
    ("flat_inexact", [0.1] * 3, 0.1, None, 0.1, 0.1, None, False, None),
    ("spike5", [100] * 4 + [200], 130, 1.788854, 209.442719, 30.557281, False, False, None),
    ("spike6", [100] * 5 + [200], 130, 2.041241, 198.316325, 35.017009, True, True, "overbought"),
    ("dip6", [100] * 5 + [50], 85, -2.041241, 132.491496, 50.841838, True, True, "undervalued"),
    ("null_inside", [100, None, 110], 103, 0.707107, 119.142136, 90.857864, False, False, None),
    ("null_last", [100, 110, None], 103, None, 119.142136, 90.857864, None, None, None),
    ("all_null", [None, None], None, None, None, None, None, None, None),
]


@pytest.mark.parametrize("case", EDGE, ids=[c[0] for c in EDGE])
@pytest.mark.parametrize("plan", ["panes", "stream-path"])
def test_edge_cases(spark, case, plan):
    name, prices, ewma, z, up, lo, zf, bf, band = case
    df = series(spark, prices, step_s=10)
    if plan == "panes":
        det = W.detect(df, ["symbol"], order=["ts", "seq"])
    else:
        # The streaming plan (Spark's window() aggregate) run as a batch.
        stats = W._stream_window_stats(df, ["symbol"], ts="ts", price="price", order=["ts", "seq"],
                                       size_us=300_000_000, slide_us=60_000_000, alpha=0.3,
                                       with_ewma=True, with_closes=False)
        det = W.add_detector_columns(stats)
    r = by_end(with_signals(det))["14:35"]
    assert close(r.ewma, ewma) and close(r.z_score, z)
    assert close(r.upper_band, up) and close(r.lower_band, lo)
    assert r.is_z_anomaly == zf and r.is_band_anomaly == bf and r.band_signal == band


def test_window_ewma_stays_within_prices(spark):
    df = series(spark, [50 + (i * 37) % 23 for i in range(400)], step_s=7)
    det = W.window_stats(df, ["symbol"], order=["ts", "seq"], size="10 minutes", slide="2 minutes",
                         with_closes=True)
    for r in det.collect():
        assert min(r.closes) - 1e-9 <= r.ewma <= max(r.closes) + 1e-9
        e = r.closes[0]
        for x in r.closes[1:]:
            e = 0.3 * x + 0.7 * e
        assert close(r.ewma, e, 1e-12)
        if r.n_obs >= 2 and r.std_close > 0:
            z = (r.latest_close - r.mean_close) / r.std_close
            assert abs(z) <= (r.n_obs - 1) / math.sqrt(r.n_obs) + 1e-9


def test_keys_are_independent(spark):
    a = series(spark, [100, 102, 101, 105, 103, 110], symbol="AAA")
    b = series(spark, [5, 6, 5, 7], symbol="BBB")
    both = W.detect(a.unionByName(b), ["symbol"], order=["ts", "seq"]).where("symbol = 'AAA'")
    alone = W.detect(a, ["symbol"], order=["ts", "seq"])
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, alone.collect()))
