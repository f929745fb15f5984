import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same
from tidemark.plans import feed, history, maintenance
from tidemark.sources import keyed_tables, raw_history

JOBS = {
    "raw_history_ingest": (history, ["file_name", "ts"]),
    "raw_history_merge": (history, ["symbol", "ts"]),
    "bar_slice_export": (history, ["symbol", "datetime"]),
    "bar_history_upsert": (history, ["symbol", "datetime"]),
    "results_compaction": (maintenance, ["symbol", "window_end"]),
    "results_table_upsert": (maintenance, ["symbol", "window_end"]),
    "late_bar_report": (feed, ["delivery_id", "arrived_at"]),
    "watermark_lag_report": (feed, ["symbol"]),
}


def test_first_bar_after_preamble_is_kept_and_bound_by_name(spark):
    # Made-up history file in the newer three-line-preamble layout.
    lines = [
        "Price,Close,High,Low,Open,Volume\r",
        "Ticker,AAA,AAA,AAA,AAA,AAA\r",
        "Datetime,,,,,\r",
        "2024-01-02 09:30:00-05:00,100.0,100.5,99.0,99.5,1200\r",
        "2024-01-02 09:31:00-05:00,102.0,102.5,100.0,100.0,900",
        "2024-01-02 09:32:00-05:00,nan,,",
        "",
    ]
    df = spark.createDataFrame([("AAA_1m_5d_20240103.csv", i + 1, s) for i, s in enumerate(lines)],
                               "file_name string, line_no int, line string")
    bars = raw_history.history_bars(df).orderBy("ts").collect()
    assert len(bars) == 2
    assert bars[0].open == 99.5 and bars[0].close == 100.0 and bars[0].adj_close == 100.0
    assert str(bars[0].ts) == "2024-01-02 14:30:00"
    bad = raw_history.quarantined_lines(df).collect()
    assert [r.line_no for r in bad] == [6]


def test_lines_in_one_block_are_parsed_by_several_tasks(spark):
    # Made-up history file.
    lines = ["Datetime,Open,High,Low,Close,Adj Close,Volume",
             *[f"2024-01-02 09:{m:02d}:00-05:00,1,1,1,{m + 1},1,5" for m in range(60)]]
    df = spark.createDataFrame([("AAA_1m_5d_20240103.csv", i + 1, s) for i, s in enumerate(lines)],
                               "file_name string, line_no int, line string").coalesce(1)
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        tasks = raw_history.classify_lines(df).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(name, before)
    assert len(tasks) > 1 and sum(t["count"] for t in tasks) == len(lines)


KEY, NEWEST = ["symbol", "datetime"], ["arrived_at", "delivery_id"]


def test_upsert_replay_and_order_do_not_matter(spark, sf001, tmp_path):
    cols = history.HISTORY_TABLE_COLUMNS
    rows = feed.latest_bars(spark, sf001).select(*cols)
    a, b = rows.where("delivery_id % 2 = 0"), rows.where("delivery_id % 2 = 1")
    r1, r2 = str(tmp_path / "t1"), str(tmp_path / "t2")
    for root, parts in ((r1, [a, b, a]), (r2, [b, a])):
        for part in parts:
            keyed_tables.upsert(spark, root, part, KEY, NEWEST, near="datetime")
    assert keyed_tables.all_versions(spark, r1).count() == rows.count()
    one = keyed_tables.read_newest(spark, r1, KEY, NEWEST).toPandas()
    two = keyed_tables.read_newest(spark, r2, KEY, NEWEST).toPandas()
    assert_same(one[cols], two[cols], KEY, tol=0)


@pytest.mark.parametrize("near", [None, "k"])
def test_batches_add_only_newer_rows(spark, tmp_path, near):
    root, want, size = str(tmp_path / "t"), {}, 0
    for version in range(1, 7):
        rows = [(k, version, f"{k}@{version}") for k in ([*range(50), None] if version == 1 else [version, 100 + version])]
        want |= {k: text for k, _, text in rows}
        size += len(rows)
        for again in (rows, rows, [(6, 0, "old"), (None, 1, "None@1")][:version]):
            batch = spark.createDataFrame(again + again, "k long, v long, said string")
            keyed_tables.upsert(spark, root, batch, ["k"], ["v"], near=near)
        table = keyed_tables.read_newest(spark, root, ["k"], ["v"])
        assert {r.k: r.said for r in table.collect()} == want
        assert keyed_tables.all_versions(spark, root).count() == size
    keyed_tables.compact(spark, root, str(tmp_path / "compact"), ["k"], ["v"])
    assert spark.read.parquet(str(tmp_path / "compact")).count() == len(want)


def test_a_grown_feed_adds_only_its_new_bars(spark, sf0001, tmp_path):
    feed_rows = spark.read.parquet(f"{sf0001}/bar_feed.parquet")
    feed_rows.where("delivery_id % 2 = 0").write.parquet(str(tmp_path / "half/bar_feed.parquet"))
    root, sizes = str(tmp_path / "t"), []
    for tables in (str(tmp_path / "half"), str(tmp_path / "half"), sf0001, sf0001):
        table = history.bar_history_upsert(spark, tables, root, batches=1)
        sizes.append((keyed_tables.all_versions(spark, root).count(), table.count()))
    assert sizes[0] == sizes[1] and sizes[2] == sizes[3] and sizes[0] < sizes[2]
