import os

from tidemark.__main__ import find_job, main
from tidemark.sources.bar_files import write_deliveries


def test_detect_command_runs_the_stream(spark, sf0001, tmp_path):
    feed = str(tmp_path / "feed")
    write_deliveries(spark.read.parquet(f"{sf0001}/bar_feed.parquet"), feed)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    main(["detect", feed, out, ck, "--csv", "--available-now"])
    parts = [f for _, _, fs in os.walk(out) for f in fs if f.endswith(".csv")]
    assert parts


def test_unknown_job_is_an_error():
    try:
        find_job("no_such_job")
    except SystemExit:
        return
    raise AssertionError("expected an error")
