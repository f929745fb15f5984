"""A result folder on disk, built by the test, through the folder reader and
the dashboard's reading policies."""

import os

import pytest

from tidemark.operators import results as R
from tidemark.plans.maintenance import import_result_folders, read_results
from tidemark.plans.results import current_suggestion_of
from tidemark.sources.results import read_result_folder

# Made-up detector output: the ordinary series (closes 100, 102, 101, 105, 103,
# 110 at 14:30-14:35) as headerless nine-column lines.
GOOD = [
    "2024-01-02T14:26:00.000Z,2024-01-02T14:31:00.000Z,100.0,100.0,,,,,",
    "2024-01-02T14:27:00.000Z,2024-01-02T14:32:00.000Z,102.0,100.6,0.7071067811865475,false,103.82842712474618,98.17157287525382,false",
    "2024-01-02T14:28:00.000Z,2024-01-02T14:33:00.000Z,101.0,100.72,0.0,false,103.0,99.0,false",
    "2024-01-02T14:29:00.000Z,2024-01-02T14:34:00.000Z,105.0,102.004,1.3887301496588271,false,106.32049379893857,97.67950620106143,false",
    "2024-01-02T14:30:00.000Z,2024-01-02T14:35:00.000Z,103.0,102.3028,0.41590018,false,106.047,98.353,false",
]
NEWER_1435 = "2024-01-02T14:30:00.000Z,2024-01-02T14:35:00.000Z,99.0,101.1,-1.7,false,106.047,98.353,false"


def write_part(folder, symbol, name, lines, mtime):
    d = os.path.join(folder, f"symbol={symbol}")
    os.makedirs(d, exist_ok=True)
    path = os.path.join(d, name)
    with open(path, "w") as f:
        f.write("".join(line + "\n" for line in lines))
    os.utime(path, (mtime, mtime))


def test_dirty_folder(spark, tmp_path):
    folder = str(tmp_path / "results")
    t = 1_700_000_000
    write_part(folder, "AAA", "part-00000-a.c000.csv", GOOD, t)
    write_part(folder, "AAA", "part-00001-b.c000.csv", [], t + 10)
    write_part(folder, "AAA", "part-00002-c.c000.csv", [GOOD[2].rsplit(",", 1)[0]], t + 20)
    write_part(folder, "AAA", "part-00003-d.c000.csv", [GOOD[3] + ",0"], t + 30)
    write_part(folder, "AAA", "part-00004-e.c000.csv", [NEWER_1435], t + 40)
    files, lines = read_result_folder(spark, folder)
    numbered = sorted((r.path.split("/")[1][:10], r.line_no, r.line) for r in lines.collect())
    assert [(n, ln) for n, ln, _ in numbered if n == "part-00000"] == [
        ("part-00000", i) for i in range(1, 6)]
    assert [line for n, _, line in numbered if n == "part-00000"] == GOOD
    clean = R.valid_file_rows(files, lines)
    assert sorted({r.path.split("/")[1][:10] for r in clean.collect()}) == ["part-00000", "part-00004"]
    dedup = {r.window_end.strftime("%H:%M"): r for r in R.dedupe_results(clean).collect()}
    assert len(dedup) == 5 and dedup["14:35"].latest_close == 99.0
    assert R.anomalies(R.dedupe_results(clean)).count() == 0
    assert dedup["14:31"].is_z_anomaly is None
    current = current_suggestion_of(R.dedupe_results(clean)).collect()
    assert len(current) == 1 and current[0].trend == "bearish"
    per_line = R.valid_line_rows(files, lines)
    assert per_line.count() == 6
    # The two newest non-empty parts are 00004 and 00003; 00003's only line
    # has ten fields, so only 00004 contributes.
    recent = R.recent_file_rows(files, lines, n=2)
    assert {r.path.split("/")[1][:10] for r in recent.collect()} == {"part-00004"}


def test_clean_parts_are_read_once(spark, tmp_path):
    write_part(str(tmp_path), "AAA", "part-00000-a.c000.csv", GOOD, 1_700_000_000)
    rows = R.valid_file_rows(*read_result_folder(spark, str(tmp_path)))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert rows.count() == len(GOOD) and plan.count("Generate posexplode") == 1


def test_empty_folder_gives_empty_table(spark, tmp_path):
    folder = tmp_path / "empty"
    folder.mkdir()
    files, lines = read_result_folder(spark, str(folder))
    rows = R.valid_file_rows(files, lines)
    assert rows.count() == 0
    assert "window_end" in rows.columns
    assert current_suggestion_of(R.dedupe_results(rows)).count() == 0


def test_import_of_folders_that_name_no_series(spark, tmp_path):
    # Made-up parts: the window ends at the given minute; names as providers write them.
    line = "2025-03-03T14:00:00.000Z,2025-03-03T14:{:02d}:00.000Z,{},1.0,,false,2.0,0.5,"
    parts = {"a b/part-0.csv": [(5, 1.0), (6, 2.0)], "a b/part-1.csv": [(6, 3.0)], "a b/deeper/part-0.csv": [(9, 9.0)],
             "gold=1/part-0.csv": [(5, 7.0)], "none/part-0.csv": []}
    for i, (name, rows) in enumerate(parts.items()):
        file = tmp_path / "in" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("\n".join(line.format(*r) for r in rows))
        os.utime(file, (1e9 + i, 1e9 + i))
    (tmp_path / "in/gold=1/part-1.csv").write_text(line.format(8, 1.0) + "\ncut short,")
    root, folder = str(tmp_path / "table"), f"{tmp_path}/in"
    listed = [(f"{folder}/a b", "^AB1C=F"), (f"{folder}/a b/", "^AB1C=F"), (f"{folder}/gold=1", "GC 100%+é"), (f"{folder}/none", "X")]
    for _ in range(2):
        import_result_folders(spark, root, listed)
        rows = {(r.symbol, r.window_end.minute, r.latest_close, r.is_band_anomaly) for r in read_results(spark, root).collect()}
        assert rows == {("^AB1C=F", 5, 1.0, None), ("^AB1C=F", 6, 3.0, None), ("GC 100%+é", 5, 7.0, None)}
        assert spark.read.parquet(root).count() == 3
    with pytest.raises(ValueError):
        import_result_folders(spark, root, [(folder, "A"), (folder, "B")])
