"""Jobs that turn a result folder of many small parts into a table.

* Compaction writes the clean parts as one table partitioned by UTC day of
  ``window_end``. A later run adds only windows that are new or newer, so it
  touches just their days, and readers never miss a window that was there.
* The keyed upsert merges parts as they are written, in batches or as a stream
  whose checkpoint records the parts already merged.

Both keep a row's version ``(modified_at, path, line_no)``, so parts may come in
any order and a part merged twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators import results as R
from tidemark.plans.results import result_tables
from tidemark.operators.scan import time_slices
from tidemark.session import use_utc, work_dir
from tidemark.sources import keyed_tables as K
from tidemark.sources.results import RESULT_FIELDS, read_named_folders
from tidemark.streaming.detector import run_to_end

WINDOW_KEY = ["symbol", "window_end"]
VERSION = ["modified_at", "path", "line_no"]
COMPACT_COLUMNS = ["trade_date", "symbol", "window_end", "window_start", "latest_close", "ewma",
                   "z_score", "is_z_anomaly", "upper_band", "lower_band", "is_band_anomaly"]
UPSERT_COLUMNS = [*R.DEDUPED_COLUMNS, "version_modified_at"]


def _versioned_rows(rows: DataFrame) -> DataFrame:
    return rows.select("symbol", *RESULT_FIELDS, *VERSION)


def results_compaction(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Compact the result folder into a day-partitioned table; returns it."""
    root = table_root or work_dir(spark, "results-compacted")
    rows = _versioned_rows(R.valid_file_rows(*result_tables(spark, tables_dir)))
    rows = rows.withColumn("trade_date", F.to_date("window_end"))
    K.upsert(spark, root, rows, WINDOW_KEY, VERSION, near="window_end", partition_by=["trade_date"])
    return read_results(spark, root, rows.schema).select(*COMPACT_COLUMNS)


def read_results(spark: SparkSession, table_root: str, schema: StructType | None = None) -> DataFrame:
    """The newest version of every window in a result table."""
    return K.keep_latest(K.all_versions(spark, table_root, schema), WINDOW_KEY, VERSION)


def upsert_result_batch(spark: SparkSession, table_root: str, files: DataFrame, lines: DataFrame) -> None:
    """Merge the clean parts listed in ``files`` into the keyed result table."""
    K.upsert(spark, table_root, _versioned_rows(R.valid_file_rows(files, lines)), WINDOW_KEY, VERSION, near="window_end")


def results_table_upsert(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge the folder's parts into a keyed table as a stream of parts; returns
    the table afterwards. The checkpoint lies beside the table."""
    root = table_root or work_dir(spark, "results-table")
    files, lines = result_tables(spark, tables_dir)
    source = work_dir(spark, "result-parts")
    parts = time_slices(files, 3, col="modified_at")
    for run in range(3):  # parts land in the order in which they were written
        landed = lines.join(parts.where(F.col("run") == run).drop("run"), "path")
        landed.write.parquet(f"{source}/run={run}")
        stream = spark.readStream.schema(landed.schema).option("recursiveFileLookup", "true").parquet(source)
        run_to_end(start_results_table_upsert(stream, root, f"{source}-checkpoint", available_now=True))
    table = read_results(spark, root, _versioned_rows(R.valid_file_rows(files, lines)).schema)
    return table.select(*R.DEDUPED_COLUMNS, F.col("modified_at").alias("version_modified_at"))


def start_results_table_upsert(stream: DataFrame, table_root: str, checkpoint_path: str, *,
                               available_now: bool = False, trigger_interval: str | None = None):
    """Keep the keyed result table current from a result folder read as a
    stream (:func:`tidemark.sources.results.result_folder_stream`): the file
    source's checkpoint records the parts already processed, and merging a batch
    again adds nothing."""
    spark = stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("path", "size_bytes", "modified_at").distinct()
        lines = batch.select("path", "line_no", "line")
        upsert_result_batch(spark, table_root, files, lines)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    return writer.start()


def import_results(spark: SparkSession, table_root: str, files: DataFrame, lines: DataFrame, names: DataFrame) -> None:
    """Merge result folders that name no series into the keyed result table.

    ``names`` gives the ``symbol`` of each ``folder``, exactly as it is to appear;
    a file belongs to the folder its ``path`` lies in. Of a window in several
    clean files of a series, the greatest (modification time, file name, line)
    counts. Merging the same folders again adds nothing.
    """
    rows = R.valid_file_rows(files, lines).drop("symbol")
    rows = rows.withColumns({"folder": F.regexp_extract("path", "^(.*)/[^/]*$", 1),
                             "path": F.substring_index("path", "/", -1)})
    K.upsert(spark, table_root, _versioned_rows(rows.join(names, "folder")), WINDOW_KEY, VERSION, near="window_end")


def import_result_folders(spark: SparkSession, table_root: str, folders: Iterable[tuple[str, str]]) -> None:
    """Take over the folders of one-series detectors, listed with their series' names."""
    use_utc(spark)
    import_results(spark, table_root, *read_named_folders(spark, folders))
