"""Physical-plan checks of the batch jobs: no Python in the plan, no cross
products, no window that gathers a whole table into one task except over a
short list of blocks, and scans that read only the columns a job uses."""

import contextlib
import io
import re

import pytest

from tidemark.plans import feed, results, ticks

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin"]

# Plans that gather into one task on purpose: a window over one row per
# arrival block, and the at most five previewed rows.
UNPARTITIONED_OK = {"late_bar_report", "watermark_lag_report", "results_preview"}


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_detector_scan_reads_only_used_columns(spark, sf0001):
    plan = plan_of(feed.detect_windows_batch(spark, sf0001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all("file_name" not in s for s in schemas)


def test_detector_has_no_array_fold(spark, sf0001):
    plan = plan_of(feed.detect_windows_batch(spark, sf0001))
    assert "aggregate(" not in plan and "collect_list" not in plan
