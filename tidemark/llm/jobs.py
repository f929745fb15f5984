"""The corpus operators applied to the tables of a folder.

Each job takes ``(spark, tables_dir)``, works on its whole table with
production parameters, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import quality_rules
from tidemark.llm.best_fit_packing import pack
from tidemark.llm.common import read_table, stored
from tidemark.llm.license_scan import license_mentions
from tidemark.llm.repeated_spans import remove_repeats
from tidemark.llm.simhash_dedup import near_duplicates
from tidemark.llm.source_divergence import source_divergence
from tidemark.llm.source_mixing import mix
from tidemark.llm.token_matrices import token_matrices
from tidemark.llm.token_pieces import token_pieces
from tidemark.llm.vector_search import nearest
from tidemark.llm.window_filling import fill_sequences

#: Tokens in a training sequence, and in a short one.
SEQUENCE, SHORT_SEQUENCE = 2048, 1024
#: Labelled documents that a filter learns from at most.
EXAMPLES = 20_000
#: Score from which a text counts as good.
GOOD = 0.7


def tokenizer_file(folder: str | None = None) -> str:
    """The vocabulary, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it is in."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file(), SEQUENCE), SEQUENCE)


def held_out(doc_id: Column) -> Column:
    """Every fourth document, by a checksum of its id, is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, quality_rules.RuleModel]:
    """Statistics of all documents, and the model learned from labelled ones."""
    stats = stored(docs.select("doc_id", quality_rules.statistics(F.col("text")).alias("stats")), "statistics")
    examples = stats.where(~held_out(F.col("doc_id"))).join(
        labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    return stats, quality_rules.learn(stored(examples.select("stats", "label"), "examples"))


def sampled_quality_model(docs: DataFrame, labels: DataFrame, most: int = EXAMPLES) -> quality_rules.RuleModel:
    """The model learned from at most ``most`` labels, chosen by a hash of their ids."""
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    chosen = known.select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most that many rows
    return quality_rules.learn(stored(examples.select(quality_rules.statistics(F.col("text")).alias("stats"), "label"), "examples"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    stats, model = quality_model(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return (stats.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("stats")).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    return mix(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings that occur elsewhere."""
    span = lambda s: s["end"] - s["start"]
    return remove_repeats(read_table(spark, tables_dir, "documents"), keep="sha256").select(
        "doc_id", "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + span(s)).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.col("kept").alias("kept_sha256"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names."""
    return license_mentions(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as rows of a matrix of token ids."""
    return token_matrices(read_table(spark, tables_dir, "documents"), tokenizer_file(), SEQUENCE)


def filled_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in short sequences without padding."""
    return fill_sequences(read_table(spark, tables_dir, "documents"), tokenizer_file(), SHORT_SEQUENCE)


def diverging_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms each one prefers."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
