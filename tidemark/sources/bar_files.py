"""Bar files: the CSV layout the detector stream reads, and writing it.

A bar file is CSV with a header and the columns of :data:`BAR_SCHEMA`. Files
are read with that declared schema, never inferred, in batch or as a stream
watching a folder (new files are new bars). Times are written with
microseconds and an offset so they round-trip exactly; NULL is an empty field.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from tidemark.sources.tables import url_decoded

BAR_SCHEMA = StructType([
    StructField("symbol", StringType()),
    StructField("datetime", TimestampType()),
    StructField("open", DoubleType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("close", DoubleType()),
    StructField("adj_close", DoubleType()),
    StructField("volume", DoubleType()),
])

# Delivered bars also carry the feed's bookkeeping, for streams that must
# order, deduplicate or audit deliveries.
DELIVERY_SCHEMA = StructType([
    StructField("delivery_id", LongType()),
    *BAR_SCHEMA.fields,
    StructField("arrived_at", TimestampType()),
])

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {"header": "true", "timestampFormat": TIMESTAMP_FORMAT, "nullValue": "",
               "emptyValue": ""}
#: Bars in one delivery file. A stream reads a file in one task, so many bars need many files.
FILE_ROWS = 100_000


def read_bars(spark: SparkSession, path: str, *, streaming: bool = False,
              schema: StructType = BAR_SCHEMA, max_files_per_trigger: int | None = None
              ) -> DataFrame:
    """Bar files under ``path`` (recursively), with the declared schema."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(schema).options(**CSV_OPTIONS).option("recursiveFileLookup", "true")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path)


def _plain(name: str | None) -> str:
    return (name or "").strip().lower().replace(" ", "").replace("_", "")


_KNOWN = {_plain(name): name for name in DELIVERY_SCHEMA.names}
#: Columns as they stand in a file; one more than known, so that an unknown one shows.
_CELLS = [f"_{i}" for i in range(len(_KNOWN) + 1)]


def header_layout(header: Sequence[str | None], path: str) -> dict[str, str]:
    """The cells that hold each known column, by the names in a file's header.

    Names are matched regardless of case, spaces and underscores, so ``Adj
    Close`` is ``adj_close``. Only headers of known names with ``datetime`` and
    ``close`` are accepted.
    """
    names = [_plain(name) for name in header]
    while names and not names[-1]:
        names.pop()
    if not {"datetime", "close"} <= {*names} <= {*_KNOWN} or len({*names}) < len(names):
        raise ValueError(f"not a bar file header in {path}: {', '.join(name or '' for name in header[:len(names)])}")
    return {_KNOWN[name]: cell for name, cell in zip(names, _CELLS)}


def bind_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns the cells of each file, header first, into the delivery columns.

    A task reads its files one after the other, so the first row of a file is its header.
    """
    path, layout = None, {}
    for batch in batches:
        paths = batch["path"]
        if not len(paths):
            continue
        starts = [i + 1 for i in pc.indices_nonzero(pc.not_equal(paths[1:], paths[:-1])).to_pylist()]
        if paths[0].as_py() != path:
            starts.insert(0, 0)
        headers = batch.select(_CELLS).take(pa.array(starts, pa.int64())).to_pylist()
        groups: dict[tuple, list[np.ndarray]] = {}
        first = starts[0] if starts else len(paths)
        groups[tuple(layout.items())] = [np.arange(first)]
        for at, end, header in zip(starts, [*starts[1:], len(paths)], headers):
            path = paths[at].as_py()
            layout = header_layout([*header.values()], path)
            groups.setdefault(tuple(layout.items()), []).append(np.arange(at + 1, end))
        for columns, rows in groups.items():
            rows, columns = np.concatenate(rows), dict(columns)
            if len(rows):
                part = batch.take(pa.array(rows))
                yield pa.record_batch({
                    "path": part["path"], "has_symbol": pa.repeat("symbol" in columns, len(rows)),
                    **{name: part[columns[name]] if name in columns else pa.nulls(len(rows), pa.string())
                       for name in DELIVERY_SCHEMA.names}})


def stream_bars(spark: SparkSession, path: str, *, symbol: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Bar files of any known layout as a stream with the delivery columns.

    Each file's columns are bound by its own header, so files with different
    columns, or the same ones in another order, can lie in one folder, and the
    folder may be empty at the start. A file whose header lacks ``datetime`` or
    ``close``, or has an unknown name, fails the stream. Columns that a file
    lacks are NULL. Where a file names no series, ``symbol`` does, or else its
    ``symbol=...`` folder; a file with neither fails the stream.
    """
    # A file read as one piece keeps its rows in order; it is still parsed row by row.
    reader = (spark.readStream.schema(", ".join(f"{c} string" for c in _CELLS))
              .options(header="false", nullValue="", emptyValue="", multiLine="true", recursiveFileLookup="true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    names = DELIVERY_SCHEMA.names
    rows = reader.csv(path).select(*_CELLS, F.col("_metadata.file_path").alias("path")).mapInArrow(
        bind_columns, ", ".join(["path string", "has_symbol boolean", *[f"{c} string" for c in names]]))
    folder = url_decoded(url_decoded(F.regexp_extract("path", "/symbol=([^/]+)/", 1)))
    named = F.lit(symbol) if symbol is not None else F.when(folder != "", folder).otherwise(
        F.raise_error(F.concat(F.lit("no symbol given for bar file "), F.col("path"))))

    def column(field: StructField):
        c = F.when(F.col("has_symbol"), F.col("symbol")).otherwise(named) if field.name == "symbol" else F.col(field.name)
        c = F.try_to_timestamp(c) if field.dataType == TimestampType() else c.try_cast(field.dataType)
        return c.alias(field.name)
    return rows.select(*map(column, DELIVERY_SCHEMA))


def write_bar_slices(bars: DataFrame, path: str, unit: str = "day") -> None:
    """Write bars as one folder per UTC ``slice_date`` of headered CSV files.

    ``adj_close`` defaults to ``close``. Rows are spread over tasks by day and
    symbol and sorted by time inside each file.
    """
    if unit != "day":
        raise ValueError("only daily slices are supported")
    out = bars.select(*[F.coalesce("adj_close", "close").alias("adj_close")
                        if c == "adj_close" else F.col(c) for c in BAR_SCHEMA.names])
    (out.withColumn("slice_date", F.to_date("datetime"))
        .repartition("slice_date", "symbol")
        .sortWithinPartitions("slice_date", "symbol", "datetime")
        .write.partitionBy("slice_date").options(**CSV_OPTIONS).csv(path))


def write_plain_bars(bars: DataFrame, path: str) -> None:
    """Write bars in the layout of a provider's download, headed ``Datetime,
    Open, High, Low, Close, Adj Close, Volume``: one ``symbol=...`` folder per
    series, with a file per calendar month, sorted by time."""
    names = {"datetime": "Datetime", "open": "Open", "high": "High", "low": "Low", "close": "Close",
             "adj_close": "Adj Close", "volume": "Volume"}
    (bars.repartition("symbol", F.date_trunc("month", "datetime")).sortWithinPartitions("symbol", "datetime")
         .select("symbol", *[F.col(c).alias(name) for c, name in names.items()])
         .write.partitionBy("symbol").options(**CSV_OPTIONS).csv(path))


def read_bar_slices(spark: SparkSession, path: str) -> DataFrame:
    """Read back :func:`write_bar_slices` output with its ``slice_date``."""
    df = spark.read.schema(BAR_SCHEMA).options(**CSV_OPTIONS).csv(path)
    return df.select(F.col("slice_date").cast("date").alias("slice_date"), *BAR_SCHEMA.names)


def write_deliveries(feed: DataFrame, path: str, batch_col: str | None = None) -> None:
    """Write delivered bars as CSV bar files (with delivery columns), one
    folder per value of ``batch_col`` when given, so a stream can be fed in
    arrival batches. A file holds at most :data:`FILE_ROWS` bars."""
    out = feed.select(*DELIVERY_SCHEMA.names, *([batch_col] if batch_col else []))
    writer = out.write.options(**CSV_OPTIONS).option("maxRecordsPerFile", FILE_ROWS)
    if batch_col:
        writer = writer.partitionBy(batch_col)
    writer.csv(path)
