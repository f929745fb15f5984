import pytest
from tidemark.plans import history, results, ticks

JOBS = {
    "tick_quarantine": (ticks, ["tick_id"]),
    "result_line_quarantine": (results, ["path", "line_no"]),
    "raw_history_quarantine": (history, ["file_name", "line_no"]),
}


def test_kept_and_dropped_ticks_cover_every_tick(spark, sf001):
    kept = ticks.tick_clean(spark, sf001).count()
    dropped = ticks.tick_quarantine(spark, sf001).count()
    distinct = spark.read.parquet(f"{sf001}/ticks.parquet").select("tick_id").distinct().count()
    assert kept + dropped == distinct
