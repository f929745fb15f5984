"""Keyed tables: one Parquet dataset that takes batches of rows.

A batch adds only rows that the table does not hold yet in that version or a
newer one, and readers keep the newest version of each key. So batches may
come in any order, a batch merged twice adds nothing, and a feed that has grown
adds just its new rows. Nothing is rewritten; :func:`compact` writes the newest
rows to a folder of their own once many versions have piled up. Where a table
format with ``MERGE`` (Delta Lake, Iceberg) is available it takes this role.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def keep_latest(df: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``version`` columns."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct(*[F.col(c) for c in version]))
    return df.groupBy(*keys).agg(best.alias("_b")).select(
        *keys, *[F.col("_b")[c].alias(c) for c in others])


def all_versions(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """Every row a table was given, or None (or an empty frame of ``schema``) before the first."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(root)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema) if schema is not None else None


def read_newest(spark: SparkSession, root: str, keys: Sequence[str], version: Sequence[str]) -> DataFrame | None:
    """The table: the newest version of every key, or None before the first batch."""
    rows = all_versions(spark, root)
    return rows if rows is None else keep_latest(rows, keys, version)


def upsert(spark: SparkSession, root: str, batch: DataFrame, keys: Sequence[str], version: Sequence[str], *,
           near: str | None = None, partition_by: Sequence[str] = ()) -> None:
    """Add the rows of ``batch`` that are newer than what the table holds.

    ``near`` names a key column, such as a time, of which a batch covers a
    short range: only that range of the table is compared, and Parquet's
    statistics skip the other files.
    """
    rows = keep_latest(batch, keys, version).select(*batch.columns)
    held = all_versions(spark, root)
    if held is None:
        rows.write.mode("append").partitionBy(*partition_by).parquet(root)
        return
    kept = []
    try:
        if near:
            kept.append(rows.persist())
            first, last = rows.agg(F.min(near), F.max(near)).first()
            held = held.where(F.col(near).between(F.lit(first), F.lit(last)) | F.col(near).isNull())
        known = held.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
            F.max(F.struct(*version)).alias("_held"))
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        fresh = rows.join(known, same, "left").where(
            F.col("_held").isNull() | (F.struct(*version) > F.col("_held"))).select(*batch.columns)
        # Kept, so that the comparison with the table runs once for the check and the write.
        kept.append(fresh.persist())
        if not fresh.isEmpty():
            fresh.write.mode("append").partitionBy(*partition_by).parquet(root)
    finally:
        for df in kept:
            df.unpersist()


def compact(spark: SparkSession, root: str, target: str, keys: Sequence[str], version: Sequence[str],
            partition_by: Sequence[str] = ()) -> None:
    """Write the newest rows of a table to ``target``, which must not exist yet."""
    table = read_newest(spark, root, keys, version)
    if table is not None:
        table.write.partitionBy(*partition_by).parquet(target)
