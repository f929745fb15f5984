"""Provider history files: one symbol's one-minute bars per download.

Two layouts occur. The newer one starts with three preamble lines::

    Price,Close,High,Low,Open,Volume
    Ticker,AB1C,AB1C,AB1C,AB1C,AB1C
    Datetime,,,,,

and then ``time,close,high,low,open,volume`` lines; the first header field
names the time column. The older one has a single header
``Datetime,Open,High,Low,Close,Adj Close,Volume``. Columns are bound by header
name, never by position, so the first bar after the preamble is kept and open
and close are never swapped. Times carry an offset (``-05:00``) and are
returned as UTC instants.

Files arrive as rows ``file_name, line_no, line`` (one per text line), which
:func:`read_history_folder` also builds from a folder of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Header fields by lower-cased name; the first header field is always the time.
FIELD_NAMES = {"open": "open", "high": "high", "low": "low", "close": "close",
               "adj close": "adj_close", "volume": "volume"}
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"
PREAMBLE_PATTERN = r"^(Ticker,.*|Datetime,*)$"

BAR_COLUMNS = ["file_name", "symbol", "ts", "open", "high", "low", "close", "adj_close", "volume"]


def _value(v: Column) -> Column:
    return F.when(~F.lower(v).isin("nan", ""), v.try_cast("double"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty line with its file's header and ``kind``: ``header``,
    ``preamble``, ``data`` or ``bad``; data lines carry their typed fields."""
    text = F.regexp_replace(F.col("line"), r"^[\s\r]+|[\s\r]+$", "")
    # Dealt out first: parsing takes far longer than reading, and a table of lines can lie in a few large blocks.
    spread = lines.select("file_name", "line_no", "line").repartition("file_name", "line_no")
    body = spread.select("file_name", "line_no", text.alias("text")).where(F.col("text") != "")
    header = body.groupBy("file_name").agg(F.min_by("text", "line_no").alias("_header"),
                                           F.min("line_no").alias("_header_no"))
    rows = body.join(header, "file_name")
    names = F.transform(F.split(F.lower("_header"), ","), lambda s: F.trim(s))
    fields = F.split("text", ",", -1)
    same_width = F.size(fields) == F.size(names)
    first = F.try_element_at(fields, F.lit(1))
    is_new = F.lower("_header").startswith("price,")
    time = F.try_to_timestamp(first, F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    kind = (F.when(F.col("line_no") == F.col("_header_no"), F.lit("header"))
            .when(is_new & F.col("text").rlike(PREAMBLE_PATTERN), F.lit("preamble"))
            .when(same_width & first.rlike(TIME_PATTERN) & time.isNotNull(), F.lit("data"))
            .otherwise(F.lit("bad")))
    cols = [time.alias("ts")]
    for header_name, col_name in FIELD_NAMES.items():
        pos = F.array_position(names, F.lit(header_name))
        value = F.when(same_width & (pos > 1), F.try_element_at(fields, pos.cast("int")))
        cols.append(_value(value).alias(col_name))
    return rows.select("file_name", "line_no", "text", kind.alias("kind"), *cols)


def history_bars(lines: DataFrame) -> DataFrame:
    """Typed bars, one per (file_name, ts): the greatest line_no wins."""
    data = classify_lines(lines).where(F.col("kind") == "data")
    symbol = F.upper(F.substring_index("file_name", "_", 1))
    values = ["open", "high", "low", "close", "adj_close", "volume"]
    best = F.max_by(F.struct(*values), "line_no")
    out = data.groupBy("file_name", "ts").agg(best.alias("_b"))
    return out.select(
        "file_name", symbol.alias("symbol"), "ts",
        *[F.coalesce(F.col("_b.adj_close"), F.col("_b.close")).alias(c) if c == "adj_close"
          else F.col(f"_b.{c}").alias(c) for c in values])


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither header, preamble nor data."""
    return classify_lines(lines).where(F.col("kind") == "bad").select(
        "file_name", "line_no", F.col("text").alias("line"))


def read_history_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_no, line`` rows of every ``*.csv`` file of a folder.

    Files are read whole (one download each) so that line numbers are exact.
    """
    text = (spark.read.format("text").option("wholetext", "true")
            .option("pathGlobFilter", "*.csv").load(folder).select(F.regexp_extract("_metadata.file_path", r"([^/]+)$", 1)
                                 .alias("file_name"), "value"))
    return (text.select("file_name", F.posexplode(F.split("value", "\n", -1)).alias("p", "line"))
            .select("file_name", (F.col("p") + 1).cast("int").alias("line_no"), "line"))


def download_date(file_name: Column) -> Column:
    """The ``YYYYMMDD`` at the end of a history file's name."""
    return F.regexp_extract(file_name, r"(\d{8})(\.csv)?$", 1)
