"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import work_dir

#: Byte map that lower-cases A-Z and leaves every other byte alone.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    This cuts the lineage the way a checkpoint does: a lost executor costs a
    reread, not a recomputation. Parquet keeps such tables small.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame, name: str = "_row") -> DataFrame:
    """Adds a number that no two rows share and that stays the same when computed again.

    Rows read from Parquet have one already: their file and their place in it.
    Other tables are stored first.
    """
    file = F.col("_metadata.file_path")
    try:
        files = sorted(r[0] for r in docs.select(file).distinct().collect())
    except AnalysisException:
        return with_row_key(stored(docs, "rows"), name)
    # The driver lists the files of a table in any case, so this one is as small.
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "_number long, _file string")
    return (docs.withColumns({"_file": file, name: F.col("_metadata.row_index")}).join(F.broadcast(numbers), "_file")
            .withColumn(name, F.shiftleft("_number", 36) + F.col(name)).select(*docs.columns, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count(text: str):
    """Words of a text column; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
