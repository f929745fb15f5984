"""From raw documents to packed training sequences, stage by stage.

``run`` applies the stages in order. Each stage takes ``(spark, docs,
tables_dir)`` and works on all that the one before it kept; its result is
written and read again, so a lost executor never sends the work back to the
start. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.best_fit_packing import pack
from tidemark.llm.common import read_table, stored, with_row_key
from tidemark.llm.jobs import GOOD, SEQUENCE, sampled_quality_model, tokenizer_file
from tidemark.llm.quality_rules import statistics
from tidemark.llm.repeated_spans import remove_repeats
from tidemark.llm.simhash_dedup import near_duplicates
from tidemark.llm.source_mixing import document_hash, mix
from tidemark.llm.token_pieces import token_pieces

#: Bytes of a repeated passage that is cut; some 40 to 50 words.
PASSAGE = 250


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    model = sampled_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return (docs.withColumn("_stats", statistics(F.col("text")))
            .where(model.score(F.col("_stats")) >= GOOD).select(docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates, the one with the smallest id.

    Of rows with the same id one stays; a row without an id only if no other has one.
    """
    # Rows equal in this key are copies of each other. It depends on nothing but
    # the row, so the texts need not be stored to find the same rows again.
    key = ["_nameless", "_id", "_hash"]
    rows = docs.withColumns({"_nameless": F.col("doc_id").isNull(), "_id": F.coalesce("doc_id", F.lit(0)),
                             "_hash": F.xxhash64("text")})
    groups = near_duplicates(rows.withColumn("_key", F.struct(*key)), "_key")
    first = groups.where("doc_id = component_id").select("doc_id.*").distinct()
    return rows.dropDuplicates(key).join(first, key, "left_semi").select(docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts strings of ``PASSAGE`` bytes that occur more than once; drops what is left empty."""
    rows = with_row_key(docs)
    left = remove_repeats(rows, "_row", length=PASSAGE, keep="text").select(F.col("doc_id").alias("_row"), F.col("kept").alias("text"))
    rest = rows.drop("text", "n_chars").join(left, "_row").withColumn("n_chars", F.length("text").cast("long"))
    return rest.where("n_chars > 0").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their target sizes."""
    # Rows equal in id, text and source are taken alike, so these tell how often.
    copies = mix(docs).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("h").alias("_h"),
        F.col("copies").cast("int").alias("_copies")).distinct()
    same = (F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
            & (document_hash("doc_id", "text") == F.col("_h")))
    return (docs.join(copies, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
            .select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places every document, as pieces of token ids, in training sequences."""
    return pack(token_pieces(docs, tokenizer_file(), SEQUENCE), SEQUENCE)


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_each),
    ("suffix-array dedup", cut_repeated_text),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; where each kept piece lies."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.split(" ")[0].lower())
    return docs
