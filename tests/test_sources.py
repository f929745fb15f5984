"""Readers and writers on small files and frames the tests build."""

import datetime as dt

from tidemark.operators.bars import normalize_bars
from tidemark.sources import raw_history


def test_normalize_bars_binds_names_and_fills_adj_close(spark):
    # Made-up provider bars with the provider's own column names.
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, 14, 30), 99.5, 100.5, 99.0, 100.0, None, 1200.0, "AAA")],
        "Datetime timestamp, Open double, High double, Low double, Close double, "
        "`Adj Close` double, Volume double, Ticker string")
    out = normalize_bars(df, {"Datetime": "datetime", "Open": "open", "High": "high",
                              "Low": "low", "Close": "close", "Adj Close": "adj_close",
                              "Volume": "volume", "Ticker": "symbol"}).collect()[0]
    assert (out.symbol, out.open, out.close, out.adj_close, out.volume) == \
        ("AAA", 99.5, 100.0, 100.0, 1200.0)


def test_history_folder_reads_whole_files_with_line_numbers(spark, tmp_path):
    folder = tmp_path / "history"
    folder.mkdir()
    # Made-up download in the older one-header layout, with a cut-short line.
    (folder / "BBB_1m_5d_20240105.csv").write_text(
        "Datetime,Open,High,Low,Close,Adj Close,Volume\n"
        "2024-01-02 09:30:00-05:00,10.0,10.5,9.5,10.25,10.2,300\n"
        "2024-01-02 09:31:00-05:00,10.25,10.5\n"
        "2024-01-02 09:32:00-05:00,10.3,10.6,10.1,10.4,,500\n")
    lines = raw_history.read_history_folder(spark, str(folder))
    bars = raw_history.history_bars(lines).orderBy("ts").collect()
    assert [b.close for b in bars] == [10.25, 10.4]
    assert bars[0].adj_close == 10.2 and bars[1].adj_close == 10.4
    assert bars[0].symbol == "BBB"
    bad = raw_history.quarantined_lines(lines).collect()
    assert [(r.file_name, r.line_no) for r in bad] == [("BBB_1m_5d_20240105.csv", 3)]
