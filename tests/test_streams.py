import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same
from tidemark.functions.cleaning import clean_symbol
from tidemark.operators import results as R
from tidemark.operators import windows as W
from tidemark.plans import streams
from tidemark.plans.maintenance import read_results, start_results_table_upsert
from tidemark.plans.results import current_suggestion_of
from tidemark.sources.bar_files import DELIVERY_SCHEMA, write_deliveries
from tidemark.sources.results import read_result_folder, result_folder_stream
from tidemark.streaming import detector as D
from tidemark.streaming import stateful as S

JOBS = {
    "combined_detector_stream": ["symbol", "window_start"],
    "detector_csv_roundtrip": ["symbol", "window_start"],
    "detector_restart": ["symbol", "window_start"],
    "ewma_window_job": ["symbol", "window_start"],
    "zscore_window_job": ["symbol", "window_start"],
    "bollinger_window_job": ["symbol", "window_start"],
    "detector_update_upsert": ["symbol", "window_start"],
    "anomaly_alert_stream": ["symbol", "window_start"],
    "per_symbol_watermark_detect": ["symbol", "window_start"],
    "bar_stream_dedupe": ["delivery_id"],
    "feed_silence_alerts": ["symbol", "session_id", "silent_from"],
    "backfill_stream_handover": ["symbol", "window_start"],
    "event_stream_detect": ["event_type", "window_start"],
    "live_signal_stream": ["symbol"],
    "tick_bar_stream": ["symbol", "bar_start"],
    "result_correction_job": ["symbol", "window_start"],
}


def test_no_window_written_twice_across_restarts(spark, sf001):
    out = streams.detector_restart(spark, sf001)
    assert out.count() == out.select("symbol", "window_start").distinct().count()


def test_tick_chain_matches_batch_detector_on_emitted_bars(spark, sf001):
    emitted = streams.tick_bar_detect_stream(spark, sf001)
    bars = streams.tick_bar_stream(spark, sf001)
    want = W.detect(bars, ["symbol"], ts="bar_start", price="close", order=["bar_start"])
    got = emitted.toPandas()
    ref = want.join(emitted.select("symbol", "window_start"), ["symbol", "window_start"]) \
        .select("symbol", *W.DETECT_COLUMNS).toPandas()
    assert_same(got, ref, ["symbol", "window_start"])
    max_ts = spark.read.parquet(f"{sf001}/ticks.parquet").agg(F.max("ts")).first()[0]
    must = want.where(F.col("window_end") <= F.lit(max_ts - dt.timedelta(minutes=4)))
    missing = must.select("symbol", "window_start").subtract(emitted.select("symbol", "window_start"))
    assert missing.count() == 0


def test_live_signals_in_daily_batches_ignore_repeated_windows(spark, sf001):
    one = streams.live_signal_stream(spark, sf001).toPandas()
    daily = streams.live_signal_stream(spark, sf001, runs="day").toPandas()
    assert sorted(one.symbol) == sorted(daily.symbol)


def per_symbol_detector(spark, base, checkpoint="ck"):
    stream = D.delivered_bars(spark, f"{base}/feed")
    D.run_to_end(S.start_per_key_detector(stream, f"{base}/out", f"{base}/{checkpoint}", available_now=True))
    return D.last_versions(spark, f"{base}/out", D.detector_stream(stream).schema, ["symbol", "window_start"])


def test_per_symbol_output_ignores_other_symbols(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/bar_feed.parquet")
    one = raw.select(clean_symbol(F.col("symbol")).alias("s")).first()[0]
    outs = {}
    for name, feed in (("all", raw), ("one", raw.where(clean_symbol(F.col("symbol")) == one))):
        write_deliveries(feed, str(tmp_path / name / "feed"))
        outs[name] = per_symbol_detector(spark, str(tmp_path / name)).where(F.col("symbol") == one).toPandas()
    assert len(outs["one"]) > 0
    assert_same(outs["all"], outs["one"], ["symbol", "window_start"], tol=0)


def deliveries(spark, rows):
    """Made-up bars: delivery, symbol, minute after 14:00, close."""
    at = lambda m: dt.datetime(2025, 3, 3, 14) + dt.timedelta(minutes=m)
    return spark.createDataFrame([(n, s, at(m), None, None, None, c, None, None, at(n)) for n, s, m, c in rows],
                                 DELIVERY_SCHEMA)


def test_each_symbol_has_its_own_watermark_across_restarts(spark, tmp_path):
    busy = [(m, "BUSY", m, float(m)) for m in range(30)]
    quiet = [(100, "CALM", 0, 1.0), (101, "CALM", 1, None), (102, "CALM", 2, 3.0)]
    late = [(103, "CALM", 1, 9.0), (104, "BUSY", 3, 99.0), (105, "CALM", 9, 5.0)]
    base = str(tmp_path)
    for i, rows in enumerate((busy + quiet, late)):
        write_deliveries(deliveries(spark, rows), f"{base}/feed/{i}")
        out = {(r.symbol, (r.window_start - dt.datetime(2025, 3, 3, 14)).total_seconds() // 60): r
               for r in per_symbol_detector(spark, base).collect()}
    assert {start for symbol, start in out if symbol == "CALM"} == {-4, -3, -2, -1, 0, 1, 2}
    # The late bar counts where its own symbol's window was still open; the busy one's were closed.
    assert [out["CALM", m].n_obs for m in (-4, -3, -2, -1, 0, 1, 2)] == [1, 2, 3, 3, 3, 2, 1]
    assert out["CALM", -3].latest_close == 9.0 and out["CALM", -2].latest_close == 3.0
    assert out["BUSY", 0].n_obs == 5 and out["BUSY", 0].latest_close == 4.0
    # A new checkpoint on the same results counts nothing twice and adds what is new.
    write_deliveries(deliveries(spark, [(106, "CALM", 20, 7.0)]), f"{base}/feed/2")
    again = per_symbol_detector(spark, base, "ck2").where("symbol = 'CALM'")
    assert again.count() == again.select("window_start").distinct().count() == 7 + 5


def result_part(folder, symbol, name, windows, bad=""):
    """A made-up result part: minute of the window's end and its latest close."""
    part = folder / f"symbol={symbol}"
    part.mkdir(parents=True, exist_ok=True)
    line = "2025-03-03T14:{:02d}:00.000Z,2025-03-03T14:{:02d}:00.000Z,{},1.0,0.5,false,2.0,0.5,false\n"
    (part / name).write_text("".join(line.format(end - 5, end, close) for end, close in windows) + bad)


def test_live_signals_move_on_with_each_run_and_checkpoint(spark, tmp_path):
    def run(checkpoint):
        lines = result_folder_stream(spark, str(tmp_path / "results"))
        D.run_to_end(S.start_live_signals(lines, str(tmp_path / "live"), str(tmp_path / checkpoint), available_now=True))
        return {r.symbol: (r.window_end.minute, r.latest_close, r.ewma_slow) for r in
                S.live_view(spark, str(tmp_path / "live")).collect()}
    results = tmp_path / "results"
    result_part(results, "AB", "p1.csv", [(11, 10.0), (10, 20.0)])
    result_part(results, "CD", "p1.csv", [(10, 5.0)])
    result_part(results, "EF", "p1.csv", [(10, 5.0)], bad="cut short,")
    assert run("ck") == {"AB": (11, 10.0, 17.0), "CD": (10, 5.0, 5.0)}
    result_part(results, "AB", "p2.csv", [(11, 99.0), (12, "")])  # a repeated window, and one without a price
    assert run("ck") == {"AB": (12, None, 17.0), "CD": (10, 5.0, 5.0)}
    result_part(results, "CD", "p2.csv", [(20, 6.0)])
    assert run("other")["CD"] == (20, 6.0, pytest.approx(5.3))


def test_live_signals_from_the_detectors_own_folder(spark, sf001, tmp_path):
    base = str(tmp_path)
    write_deliveries(spark.read.parquet(f"{sf001}/bar_feed.parquet"), f"{base}/feed")
    D.run_to_end(D.start_detector(spark, f"{base}/feed", f"{base}/results", f"{base}/ck1",
                                  csv_layout=True, available_now=True))
    stream = result_folder_stream(spark, f"{base}/results")
    D.run_to_end(S.start_live_signals(stream, f"{base}/live", f"{base}/ck2", available_now=True))
    live = S.live_view(spark, f"{base}/live").toPandas()
    files, lines = read_result_folder(spark, f"{base}/results")
    want = current_suggestion_of(R.dedupe_results(R.valid_file_rows(files, lines))).toPandas()
    assert len(live) == len(want) > 0
    cols = ["symbol", "window_end", "trend", "band_signal", "z_alert", "suggestion"]
    assert_same(live[cols], want[cols], ["symbol"], tol=0)


def test_result_table_kept_current_from_the_folder(spark, sf001, tmp_path):
    base = str(tmp_path)
    write_deliveries(spark.read.parquet(f"{sf001}/bar_feed.parquet"), f"{base}/feed")
    D.run_to_end(D.start_detector(spark, f"{base}/feed", f"{base}/results", f"{base}/ck1",
                                  csv_layout=True, available_now=True))
    for _ in range(2):  # a second run finds no new parts and changes nothing
        D.run_to_end(start_results_table_upsert(result_folder_stream(spark, f"{base}/results"),
                                                f"{base}/table", f"{base}/ck2",
                                                available_now=True))
    table = read_results(spark, f"{base}/table")
    files, lines = read_result_folder(spark, f"{base}/results")
    want = R.dedupe_results(R.valid_file_rows(files, lines))
    cols = ["symbol", "window_end", "latest_close", "ewma", "z_score"]
    assert_same(table.select(*cols).toPandas(), want.select(*cols).toPandas(),
                ["symbol", "window_end"], tol=0)
