"""Inputs that grow, change shape or hold unusual values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import windows as W
from tidemark.operators.bars import to_bars
from tidemark.operators.scan import running_ewma
from tidemark.plans.history import bar_history_upsert
from tidemark.sources.raw_history import classify_lines
from tidemark.sources.results import parse_lines, read_result_folder

T0 = dt.datetime(2025, 3, 3, 14, 30)


@pytest.mark.parametrize("alpha", [0.0, 0.3])
def test_series_ewma_keeps_very_large_old_prices(spark, alpha):
    prices = [1e12] + [1.0] * 300
    rows = [("A", T0 + dt.timedelta(minutes=i), p) for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, price double")
    got = [r.e for r in running_ewma(df, ["symbol"], "ts", "price", alpha=alpha, name="e").orderBy("ts").collect()]
    want = [prices[0]]
    for p in prices[1:]:
        want.append(alpha * p + (1 - alpha) * want[-1])
    assert got == pytest.approx(want, rel=1e-12)


def test_copies_count_once_for_any_slide(spark):
    rows = [(i // 2, "A", T0 + dt.timedelta(seconds=30 * (i // 2)), float(i // 2)) for i in range(60)]
    df = spark.createDataFrame(rows, "tick_id long, symbol string, ts timestamp, price double")
    kw = dict(ts="ts", price="price", size="5 minutes", slide="2 minutes")
    once = W.window_stats(df.dropDuplicates(["tick_id"]), ["symbol"], **kw).agg(F.sum("n_obs")).first()
    assert W.window_stats(df, ["symbol"], distinct_by="tick_id", **kw).agg(F.sum("n_obs")).first() == once


@pytest.mark.parametrize("text", ["1.5 hours", "5", "five minutes", "5 minutes ago!"])
def test_malformed_intervals_are_rejected(text):
    with pytest.raises(ValueError):
        W.interval_us(text)


def test_rows_without_a_time_give_no_bar(spark):
    ticks = spark.createDataFrame([(1, "A", None, 1.0, 1), (2, "A", T0, 2.0, 1)],
                                  "tick_id long, symbol string, ts timestamp, price double, size long")
    assert [r.trades for r in to_bars(ticks).collect()] == [1]


def test_impossible_times_are_bad_lines(spark):
    lines = ["Datetime,Open,High,Low,Close,Adj Close,Volume", "2024-02-30 09:30:00-05:00,1,1,1,1,1,1",
             "2024-02-29 09:30:00-05:00,1,1,1,1,1,1"]
    df = spark.createDataFrame([("X_1m_5d_20240301.csv", i + 1, x) for i, x in enumerate(lines)],
                               "file_name string, line_no int, line string")
    assert [r.kind for r in classify_lines(df).orderBy("line_no").collect()] == ["header", "bad", "data"]


def test_second_upsert_adds_what_the_feed_gained(spark, sf0001, tmp_path):
    feed = spark.read.parquet(f"{sf0001}/bar_feed.parquet")
    feed.where("delivery_id % 2 = 0").write.parquet(str(tmp_path / "half/bar_feed.parquet"))
    root = str(tmp_path / "table")
    assert bar_history_upsert(spark, str(tmp_path / "half"), root).count() > 0
    grown = bar_history_upsert(spark, sf0001, root)
    assert sorted(grown.collect()) == sorted(bar_history_upsert(spark, sf0001).collect())


@pytest.mark.parametrize("layout", ["flat", "symbols"])
def test_result_folders_of_any_layout(spark, tmp_path, layout):
    line = "2025-03-03T14:31:00.000Z,2025-03-03T14:36:00.000Z,1.0,1.0,0.5,false,2.0,0.5,false"
    for i, symbol in enumerate(["%5EGSPC", "GC%3DF", "A+B", "C"]):
        folder = tmp_path / (f"symbol={symbol}" if layout == "symbols" else ".")
        folder.mkdir(exist_ok=True)
        (folder / f"part-{i}.csv").write_text(line + "\n")
    for folders, times in ((str(tmp_path), 1), ([str(tmp_path)] * 2, 2)):
        files, lines = read_result_folder(spark, folders)
        rows = parse_lines(lines.join(files, "path").select(lines.columns)).collect()
        assert len(rows) == 4 * times
        assert {r.symbol for r in rows} == ({"^GSPC", "GC=F", "A+B", "C"} if layout == "symbols" else {None})
