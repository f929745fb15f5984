"""Reading a detector result folder.

The detector writes headerless nine-column CSV parts under ``symbol=SYMBOL/``
folders. A folder is seen as two tables: a listing of its files
(``path, size_bytes, modified_at``) and their lines (``path, line_no, line``).
:func:`read_result_folder` builds both from a real folder; the same shapes can
come from catalogued tables. Everything downstream parses lines with declared
types; nothing is inferred.

Line format: ``window_start, window_end, latest_close, ewma, z_score,
is_z_anomaly, upper_band, lower_band, is_band_anomaly``; times are UTC like
``2025-03-03T14:31:00.000Z``, numbers decimal (exponent allowed), flags
``true``/``false``, an empty field is NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import url_decoded

# Field names of a result line, by position.
RESULT_FIELDS = ["window_start", "window_end", "latest_close", "ewma", "z_score",
                 "is_z_anomaly", "upper_band", "lower_band", "is_band_anomaly"]
TIME_FIELDS = ["window_start", "window_end"]
FLAG_FIELDS = ["is_z_anomaly", "is_band_anomaly"]
NUMBER_FIELDS = ["latest_close", "ewma", "z_score", "upper_band", "lower_band"]

# Shapes of a valid field.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

ROW_COLUMNS = ["path", "line_no", "modified_at", "symbol", *RESULT_FIELDS]


def _field(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i + 1))


def parse_time(f: Column) -> Column:
    return F.when(f.rlike(TIME_PATTERN), F.try_to_timestamp(f))


def parse_number(f: Column) -> Column:
    return F.when(f.rlike(NUMBER_PATTERN), f.cast("double"))


def parse_flag(f: Column) -> Column:
    return F.when(f == "true", F.lit(True)).when(f == "false", F.lit(False))


def symbol_of_path(path: Column) -> Column:
    """The text between ``symbol=`` and the next ``/`` of a part's path."""
    return F.when(path.rlike("symbol=[^/]*/"), F.regexp_extract(path, "symbol=([^/]*)/", 1))


def parse_lines(lines: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Typed fields of every line plus ``_valid``, and the columns ``also``.

    A field that is missing or does not parse as its type is NULL; fields past
    the ninth are ignored. A line is valid when it has exactly nine fields,
    both times parse, and every other field is empty or parses.
    """
    # Steps of their own, so that a line is split once and each field parsed once.
    split = lines.withColumn("_parts", F.split(F.col("line"), ",", -1))
    parts = F.col("_parts")
    cols, checks = [], [F.size(parts) == 9]
    for i, name in enumerate(RESULT_FIELDS):
        raw = _field(parts, i)
        if name in TIME_FIELDS:
            val = parse_time(raw)
            checks.append(F.col(name).isNotNull())
        elif name in FLAG_FIELDS:
            val = parse_flag(raw)
            checks.append((raw == "") | F.col(name).isNotNull())
        else:
            val = parse_number(raw)
            checks.append((raw == "") | F.col(name).isNotNull())
        cols.append(val.alias(name))
    typed = split.select("path", "line_no", "line", symbol_of_path(F.col("path")).alias("symbol"),
                         *cols, "_parts", *also)
    valid = F.coalesce(_all(checks), F.lit(False))
    return typed.select("path", "line_no", "line", "symbol", *RESULT_FIELDS, valid.alias("_valid"), *also)


def _all(checks: list[Column]) -> Column:
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def _part_path(root: str, prefix: str = "") -> Column:
    """Path, below ``root``, of the file a row is from, with its escapes undone.

    A file's path is an encoded URI, and a partition folder escapes the signs
    in its value once more (``symbol=%5EGSPC`` for ``^GSPC``).
    """
    below = F.substring_index(url_decoded(F.col("_metadata.file_path")), urlparse(root).path + "/", -1)
    return F.concat(F.lit(prefix), url_decoded(below))


def _numbered_lines(text: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """The lines of whole files (``path``, ``value``), numbered from 1."""
    body = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    return (text.where(F.length("value") > 0)
            .select("path", *also, F.posexplode(F.split(body, r"\r?\n", -1)).alias("pos", "line"))
            .select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line", *also))


def read_result_folder(spark: SparkSession, folder: str | list[str], prefix: str = ""
                       ) -> tuple[DataFrame, DataFrame]:
    """``(files, lines)`` of a result folder written by the detector, or the
    union (duplicates kept) of several folders.

    Parts may lie flat or in ``symbol=...`` folders; ``path`` is relative to
    the folder, led by the folder's number where several are read, so that
    parts of the same name stay apart. Each part is read whole (parts are bounded by the
    sink's trigger) so that line numbers are exact.
    """
    if not isinstance(folder, str):
        pairs = [read_result_folder(spark, f, f"{i}:") for i, f in enumerate(folder)]
        files, lines = pairs[0]
        for f, ln in pairs[1:]:
            files, lines = files.unionByName(f), lines.unionByName(ln)
        return files, lines
    root = folder.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.csv").load(root)
             .select(_part_path(root, prefix).alias("path"), F.col("length").alias("size_bytes"),
                     F.col("modificationTime").alias("modified_at")))
    text = (spark.read.format("text").option("wholetext", "true")
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(root)
            .select(_part_path(root, prefix).alias("path"), "value"))
    return files, _numbered_lines(text)


def read_named_folders(spark: SparkSession, folders: Iterable[tuple[str, str]]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(files, lines, names)`` of flat result folders that hold one series each
    and do not name it.

    ``folders`` lists each folder with the name of its series; listing one twice
    changes nothing. ``path`` is a file's whole path, and ``names`` has the
    ``symbol`` of each ``folder``. Files below a folder's own level are not read.
    """
    named: dict[str, str] = {}
    for folder, symbol in folders:
        if named.setdefault(folder.rstrip("/"), symbol) != symbol:
            raise ValueError(f"two names for {folder}: {named[folder.rstrip('/')]}, {symbol}")
    path = F.regexp_replace(url_decoded(F.col("_metadata.file_path")), "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    read = lambda kind: spark.read.format(kind).option("pathGlobFilter", "*.csv")
    files = read("binaryFile").load([*named]).select(path.alias("path"), F.col("length").alias("size_bytes"),
                                                     F.col("modificationTime").alias("modified_at"))
    lines = _numbered_lines(read("text").option("wholetext", "true").load([*named]).select(path.alias("path"), "value"))
    names = spark.createDataFrame([(urlparse(folder).path, symbol) for folder, symbol in named.items()],
                                  "folder string, symbol string")
    return files, lines, names


def result_folder_stream(spark: SparkSession, folder: str) -> DataFrame:
    """A result folder read as a stream of part lines ``path, line_no, line,
    size_bytes, modified_at``: each new part arrives whole in one micro-batch
    (a file source never splits a file across batches)."""
    text = (spark.readStream.format("text").option("wholetext", "true")
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
            .load(folder.rstrip("/"))
            .select(_part_path(folder.rstrip("/")).alias("path"),
                    F.col("_metadata.file_size").alias("size_bytes"),
                    F.col("_metadata.file_modification_time").alias("modified_at"),
                    "value"))
    return _numbered_lines(text, ["size_bytes", "modified_at"])
