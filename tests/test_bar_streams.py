"""Streams over small bar and tick files that the tests write (prices are made up)."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.helpers import assert_same
from tidemark.__main__ import main
from tidemark.operators import windows as W
from tidemark.plans import feed, history, streams
from tidemark.plans.feed import late_deliveries
from tidemark.sources import keyed_tables
from tidemark.sources.bar_files import BAR_SCHEMA, DELIVERY_SCHEMA, write_bar_slices, write_deliveries
from tidemark.sources.bar_files import write_plain_bars as write_plain_bar_folders
from tidemark.streaming import detector as D
from tidemark.streaming import ticks as T

START = dt.datetime(2025, 3, 3, 14, 0)


def minute(m, s=0):
    return START + dt.timedelta(minutes=m, seconds=s)


def write_plain_bars(folder, closes, header="Datetime,Open,High,Low,Close,Adj Close,Volume"):
    folder.mkdir(exist_ok=True)
    rows = [f"2025-03-03 09:{m:02d}:00-05:00,9,9,9,{c},{c},100" for m, c in enumerate(closes)]
    (folder / f"bars{len(closes)}.csv").write_text("\n".join([header, *rows]) + "\n")


def test_plain_bar_files_of_one_series(spark, tmp_path):
    write_plain_bars(tmp_path / "in", [1, 2, 3, 4, 5, 6, 7, 8, 9, 10])
    D.run_to_end(D.start_detector(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck"),
                                  symbol="ab1c", max_files_per_trigger=1, available_now=True))
    rows = {r.window_start: r for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    whole = rows[START.replace(hour=14)]
    assert (whole.symbol, whole.n_obs, whole.latest_close) == ("AB1C", 5, 5.0)


@pytest.mark.parametrize("csv_layout", [False, True])
def test_a_batch_adds_one_file_to_a_symbols_folder(spark, tmp_path, csv_layout):
    rows = [f"2025-03-03T14:{m:02d}:00Z,{s},{m + 1}" for m in range(40) for s in ("AB", "CD", "EF")]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "bars.csv").write_text("\n".join(["datetime,symbol,close", *rows]) + "\n")
    D.run_to_end(D.start_detector(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck"),
                                  csv_layout=csv_layout, available_now=True))
    parts = sorted(p.parent.name for p in (tmp_path / "out").glob("symbol=*/part-*"))
    assert parts == ["symbol=AB", "symbol=CD", "symbol=EF"]


@pytest.mark.parametrize("header", ["Datetime,Open,High,Low,Price,Adj Close,Volume", "Open,Datetime", "Open,Close",
                                    "Datetime,Close,Close"])
def test_unknown_header_stops_the_stream(spark, tmp_path, header):
    write_plain_bars(tmp_path / "in", [1, 2], header=header)
    with pytest.raises(StreamingQueryException, match="not a bar file header"):
        D.run_to_end(D.start_append(D.delivered_bars(spark, str(tmp_path / "in"), symbol="AB1C"), str(tmp_path / "out"),
                                    str(tmp_path / "ck"), available_now=True))


def test_columns_are_bound_by_each_files_own_header(spark, tmp_path):
    files = tmp_path / "in"
    files.mkdir()

    def land():
        D.run_to_end(D.start_append(D.delivered_bars(spark, str(files), symbol="ab1c"), str(tmp_path / "out"),
                                    str(tmp_path / "ck"), available_now=True))
    land()  # the detector may start before the feed does
    write_plain_bars(files, [1, 2])
    (files / "a.csv").write_text("close,SYMBOL,volume,datetime\r\n7,xy2z,,2025-03-03T14:02:00Z\r\nNaN,xy2z,5,\r\n")
    (files / "b.csv").write_text("Adj Close,Datetime,Close\n8,2025-03-03 14:03:00+00:00,9\n")
    (files / "c.csv").write_text("Datetime,Close\n")
    (files / "d.csv").write_text("")
    land()
    (files / "e.csv").write_text('arrived_at,Close,Datetime\n2025-03-03T14:05:00Z,"10",2025-03-03T14:04:00Z')
    land()
    rows = spark.read.parquet(str(tmp_path / "out")).select("symbol", "datetime", "close", "adj_close", "volume", "arrived_at")
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([
        ("AB1C", minute(0), 1.0, 1.0, 100.0, None), ("AB1C", minute(1), 2.0, 2.0, 100.0, None),
        ("XY2Z", minute(2), 7.0, None, None, None), ("XY2Z", None, None, None, 5.0, None),
        ("AB1C", minute(3), 9.0, 8.0, None, None), ("AB1C", minute(4), 10.0, None, None, minute(5))], key=str)


def test_many_files_in_small_batches_keep_their_headers(spark, tmp_path):
    layouts = [["datetime", "close", "open"], ["open", "close", "datetime"], ["close", "datetime"]]
    for i in range(40):
        lines = [",".join(layouts[i % 3])]
        for m in range(i % 5 + 1):
            lines.append(",".join({"datetime": f"2025-03-03T14:{m:02d}:00Z", "close": str(i), "open": str(-i)}[c]
                                  for c in layouts[i % 3]))
        (tmp_path / "in" / f"symbol=S{i}").mkdir(parents=True)
        (tmp_path / "in" / f"symbol=S{i}" / "x.csv").write_text("\n".join(lines))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        D.run_to_end(D.start_append(D.delivered_bars(spark, str(tmp_path / "in")), str(tmp_path / "out"),
                                    str(tmp_path / "ck"), partition_by=(), available_now=True))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert len(rows) == sum(i % 5 + 1 for i in range(40))
    for r in rows:
        i = int(r.symbol[1:])
        assert (r.close, r.open) == (i, None if i % 3 == 2 else -i)


def test_exported_slices_give_the_batch_windows(spark, sf0001, tmp_path):
    write_bar_slices(feed.latest_bars(spark, sf0001), str(tmp_path / "in"))
    D.run_to_end(D.start_detector(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck"),
                                  available_now=True))
    got = spark.read.parquet(str(tmp_path / "out")).select("symbol", "window_start", "n_obs", "latest_close", "ewma")
    want = feed.detect_windows_batch(spark, sf0001).select(*got.columns)
    want = want.join(got.select("symbol", "window_start"), ["symbol", "window_start"], "left_semi")
    assert got.count() > 100
    assert_same(got.toPandas(), want.toPandas(), ["symbol", "window_start"])


@pytest.mark.parametrize("command", ["ewma", "zscore", "bollinger"])
def test_indicator_commands_emit_changed_windows(spark, tmp_path, command, monkeypatch):
    # The console belongs to the JVM, so the windows go to a table here.
    start = D.start_update_sink
    monkeypatch.setattr(D, "start_update_sink",
                        lambda df, **kw: start(df, "memory", f"{command}_printed", **kw))
    write_plain_bars(tmp_path / "in", [1, 2, 3, 4])
    main([command, str(tmp_path / "in"), "--symbol", "AB1C", "--available-now"])
    assert {r.symbol for r in spark.table(f"{command}_printed").collect()} == {"AB1C"}


def test_late_first_delivery_passes_and_copies_do_not(spark, tmp_path):
    def land(name, rows):
        spark.createDataFrame(rows, "delivery_id long, datetime timestamp, arrived_at timestamp").write.parquet(
            str(tmp_path / "in" / name))
    batches = [[(1, minute(0), minute(1)), (2, minute(60), minute(61))],
               [(3, minute(1), minute(62)), (2, minute(60), minute(61))], [(4, minute(2), minute(90))]]
    for i, rows in enumerate(batches):
        land(f"b{i}", rows)
        stream = (spark.readStream.schema("delivery_id long, datetime timestamp, arrived_at timestamp")
                  .option("recursiveFileLookup", "true").parquet(str(tmp_path / "in")))
        D.run_to_end(D.start_append(T.drop_repeated(stream, "delivery_id", "arrived_at"), str(tmp_path / "out"),
                                    str(tmp_path / "ck"), partition_by=(), available_now=True))
    ids = [r.delivery_id for r in spark.read.parquet(str(tmp_path / "out")).collect()]
    assert sorted(ids) == [1, 2, 3, 4]


def test_late_tick_counts_while_its_minute_is_open(spark, tmp_path):
    batches = [[(1, minute(0, 50)), (2, minute(2, 40))], [(3, minute(0, 30)), (1, minute(0, 50))],
               [(4, minute(9))]]
    for i, rows in enumerate(batches):
        spark.createDataFrame([(n, "AB1C", t, float(n), 10, "X", t) for n, t in rows], T.TICK_SCHEMA).write.parquet(
            str(tmp_path / "in" / f"b{i}"))
        stream = (spark.readStream.schema(T.TICK_SCHEMA).option("recursiveFileLookup", "true")
                  .parquet(str(tmp_path / "in")))
        D.run_to_end(D.start_append(T.tick_bars_stream(stream), str(tmp_path / "out"), str(tmp_path / "ck"),
                                    partition_by=(), available_now=True))
    bars = {r.bar_start: r for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    first = bars[minute(0)]
    assert (first.trades, first.volume, first.open, first.close) == (2, 20, 3.0, 1.0)


def test_late_deliveries_within_one_busy_hour(spark):
    # Deliveries 0 to 9 arrive in order; 10 comes after the watermark closed its windows.
    rows = [(i, "AB1C", minute(i), minute(i, 59)) for i in range(10)] + [(10, "AB1C", minute(1), minute(10))]
    late = late_deliveries(spark.createDataFrame(
        rows, "delivery_id long, symbol string, datetime timestamp, arrived_at timestamp")).collect()
    assert [(r.delivery_id, r.watermark, r.closed_windows) for r in late] == [(10, minute(7), 5)]


def test_second_correction_finds_nothing(spark, sf0001, tmp_path):
    root = str(tmp_path / "table")
    assert streams.result_correction_job(spark, sf0001, root).count() > 0
    assert streams.result_correction_job(spark, sf0001, root).count() == 0
    table = keyed_tables.read_newest(spark, root, streams.WINDOW_KEY, ["version"]).drop("version").toPandas()
    table = table[["symbol", *W.DETECT_COLUMNS]]
    assert_same(table, feed.detect_windows_batch(spark, sf0001).toPandas(), ["symbol", "window_start"], tol=0)


def test_a_correction_stores_only_the_wrong_windows(spark, tmp_path, monkeypatch):
    rows = [(m, "f", "AB1C", minute(m), 1.0, 1.0, 1.0, float(m), 1.0, 5.0, minute(m + 1)) for m in range(10)]
    spark.createDataFrame(rows, "delivery_id long, file_name string, symbol string, datetime timestamp, open double, "
                          "high double, low double, close double, adj_close double, volume double, arrived_at timestamp"
                          ).write.parquet(str(tmp_path / "bar_feed.parquet"))
    right = feed.detect_windows_batch(spark, str(tmp_path)).withColumn("version", F.lit(1).cast("long"))
    # One window is missing from the table and all others are right.
    keyed_tables.upsert(spark, str(tmp_path / "table"), right.where(F.col("window_start") != F.lit(minute(3))),
                        streams.WINDOW_KEY, ["version"])
    folders, work_dir = [], streams.work_dir
    monkeypatch.setattr(streams, "work_dir", lambda *a: folders.append(work_dir(*a)) or folders[-1])
    wrong = streams.result_correction_job(spark, str(tmp_path), str(tmp_path / "table")).collect()
    assert [(r.window_start, r.change) for r in wrong] == [(minute(3), "added")]
    assert sum(spark.read.parquet(f).count() for f in folders) == 1


def test_history_replay_equals_the_batch_detector(spark, sf0001):
    got = streams.history_replay_job(spark, sf0001).toPandas()
    bars = history.raw_history_merge(spark, sf0001)
    end = bars.agg({"ts": "max"}).first()[0] - dt.timedelta(minutes=2)
    want = W.detect(bars, ["symbol"], ts="ts", price="close", order=["ts"]).where(F.col("window_end") <= F.lit(end))
    want = want.select("symbol", *W.DETECT_COLUMNS).toPandas()
    assert len(want) > 100
    # pandas' recursive average takes a gap as no step, as the smoothed line does.
    want = want.sort_values(["symbol", "window_end"])
    smooth = want.groupby("symbol")["latest_close"].transform(
        lambda s: s.astype(float).ewm(alpha=0.3, adjust=False, ignore_na=True).mean())
    assert_same(got, want.assign(ewma_slow=smooth), ["symbol", "window_start"])


def test_folders_name_the_series_of_plain_files(spark, tmp_path):
    bars = spark.createDataFrame([("^GSPC", minute(m), 1.0, 1.0, 1.0, float(m), 1.0, 5.0) for m in range(10)],
                                 BAR_SCHEMA)
    write_plain_bar_folders(bars, str(tmp_path / "in"))
    windows = D.detector_stream(D.delivered_bars(spark, str(tmp_path / "in")))
    D.run_to_end(D.start_append(windows, str(tmp_path / "out"), str(tmp_path / "ck"), partition_by=(),
                                available_now=True))
    assert {r.symbol for r in spark.read.parquet(str(tmp_path / "out")).collect()} == {"^GSPC"}


def test_a_minute_of_ticks_is_one_entry_of_the_state(spark, tmp_path):
    ticks = [(n, "AB", minute(n // 20, n % 20), float(n % 7 + 1), 2, "V", minute(60)) for n in range(200)]
    spark.createDataFrame(ticks + ticks[:50], T.TICK_SCHEMA).write.parquet(str(tmp_path / "in"))
    query = D.start_append(T.tick_bars_stream(T.tick_stream(spark, str(tmp_path / "in"))), str(tmp_path / "out"),
                           str(tmp_path / "ck"), partition_by=(), available_now=True)
    D.run_to_end(query)
    assert max(sum(o["numRowsTotal"] for o in p["stateOperators"]) for p in query.recentProgress) == 10
    bars = spark.read.parquet(str(tmp_path / "out")).sort("bar_start").collect()
    assert [(b.open, b.close, b.high, b.low, b.volume, b.trades) for b in bars[:2]] == [
        (1.0, 6.0, 7.0, 1.0, 40, 20), (7.0, 5.0, 7.0, 1.0, 40, 20)]


def test_the_backfill_writes_one_file_to_a_symbols_folder(spark, tmp_path):
    rows = [(n, f"f{n}", s, minute(n), 1.0, 1.0, 1.0, float(n), 1.0, 1.0, minute(n + 1))
            for n in range(40) for s in ("AB", "CD")]
    spark.createDataFrame(rows, "delivery_id long, file_name string, symbol string, datetime timestamp, open double, "
                          "high double, low double, close double, adj_close double, volume double, arrived_at timestamp"
                          ).write.parquet(str(tmp_path / "bar_feed.parquet"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # as with tables too large for one task
    try:
        files = streams.backfill_stream_handover(spark, str(tmp_path)).inputFiles()
    finally:
        spark.conf.set(setting, before)
    assert sorted(f.split("/")[-2] for f in files if "source=backfill" in f) == ["symbol=AB", "symbol=CD"]


def test_many_deliveries_become_several_files(spark, tmp_path):
    null = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in DELIVERY_SCHEMA}
    bars = spark.range(0, 250_000, 1, 1).select(
        F.col("id").alias("delivery_id"), *[null[c] for c in DELIVERY_SCHEMA.names if c != "delivery_id"])
    write_deliveries(bars, str(tmp_path / "feed"))
    lines = [len(p.read_text().splitlines()) - 1 for p in (tmp_path / "feed").glob("part-*")]
    assert sorted(lines) == [50_000, 100_000, 100_000]


def test_days_of_a_series_share_a_plain_file(spark, tmp_path):
    days = [(s, START + dt.timedelta(days=d), *[float(d + 1)] * 6) for s in ("AB", "CD") for d in range(12)]
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        write_plain_bar_folders(spark.createDataFrame(days, BAR_SCHEMA), str(tmp_path / "bars"))
    finally:
        spark.conf.set(name, before)
    assert sorted(p.parent.name for p in (tmp_path / "bars").glob("symbol=*/part-*")) == ["symbol=AB", "symbol=CD"]
