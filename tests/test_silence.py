"""Silence alerts over made-up deliveries, with results worked out by hand."""

import datetime as dt

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tidemark.streaming import detector as D
from tidemark.streaming import silence

OPEN = dt.datetime(2025, 3, 3, 14)


def at(minutes):
    return None if minutes is None else OPEN + dt.timedelta(minutes=minutes)


def run(spark, base, part, deliveries):
    """One run over a further part of the feed; returns the silences and all that was written."""
    if part == 0:
        spark.createDataFrame([(1, "X", at(0), at(30)), (2, "X", at(60), at(90)), (3, "Y", at(0), at(30))],
                              silence.SESSION_SCHEMA).write.parquet(f"{base}/sessions")
    spark.createDataFrame([(s, at(m)) for s, m in deliveries], "symbol string, arrived_at timestamp").coalesce(
        1).write.parquet(f"{base}/feed/{part}")
    feed = spark.readStream.schema("symbol string, arrived_at timestamp").option("recursiveFileLookup", "true").parquet(
        f"{base}/feed")
    sessions = spark.readStream.schema(silence.SESSION_SCHEMA).parquet(f"{base}/sessions")
    listed = spark.createDataFrame([("AB", "X"), ("CD", "X")], "symbol string, exchange string")
    D.run_to_end(silence.start_silence_alerts(feed, sessions, listed, f"{base}/out", f"{base}/ck", available_now=True))
    minute = lambda t: None if t is None else (t - OPEN).total_seconds() / 60
    rows = [(r.symbol, r.session_id, minute(r.silent_from), minute(r.resumed_at))
            for r in silence.silences(spark, f"{base}/out").collect()]
    return sorted(rows, key=str), spark.read.parquet(f"{base}/out").count()


def test_silence_is_noticed_without_the_symbol_and_once(spark, tmp_path):
    base = str(tmp_path)
    # A pause of exactly five minutes is none, and an alert due at the newest delivery is not yet raised.
    found, written = run(spark, base, 0, [("AB", 0), ("AB", 5), ("AB", 4), ("AB", 5), ("AB", None), (None, 3)])
    assert (found, written) == ([], 0)
    # CD never delivers; AB has fallen silent, which an unknown symbol's delivery shows.
    found, written = run(spark, base, 1, [("ZZ", 12)])
    assert (found, written) == ([("AB", 1, 5, None), ("CD", 1, 0, None)], 2)
    # The silence ends; the next one is too close to the end of the session.
    found, written = run(spark, base, 2, [("AB", 12), ("AB", 17), ("AB", 21), ("AB", 26), ("AB", 40)])
    assert (found, written) == ([("AB", 1, 5, 12), ("CD", 1, 0, None)], 3)
    # The second session opens; nothing of the first is raised again.
    found, written = run(spark, base, 3, [("AB", 67), ("CD", 61), ("ZZ", 200)])
    assert found == sorted([("AB", 1, 5, 12), ("CD", 1, 0, None), ("AB", 2, 60, 67), ("AB", 2, 67, None),
                            ("CD", 2, 61, None)], key=str)
    assert written == 6


@given(st.lists(st.integers(0, 300)), st.integers(1, 20))
def test_thinned_times_keep_every_long_pause(times, gap):
    def pauses(t):
        return [(a, b) for a, b in zip(t, t[1:]) if b - a > gap]
    kept = silence.spaced(np.array(times, np.int64), gap).tolist()
    assert pauses(kept) == pauses(sorted(set(times)))
    assert len(kept) <= 2 * (300 // gap + 1)
