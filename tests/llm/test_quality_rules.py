from pyspark.sql import functions as F

from tidemark.llm import quality_rules as q
from tidemark.llm.jobs import document_quality


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    out = document_quality(spark, folder)
    seen = out.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    good, bad = [seen.where(f"quality = {x}").agg(F.avg((F.col("predicted") == x).cast("double"))).first()[0]
                 for x in (1, 0)]
    assert good > 0.98 and bad > 0.9


def test_statistics_of_odd_texts():
    for text in [None, "", " \n ", "a", "é" * 10, "x " * 300_000]:
        values = q.text_statistics(text)
        assert len(values) == len(q.STATISTICS) and all(v == v for v in values)


def test_model_without_examples_or_with_one_label(spark):
    stats = spark.createDataFrame([("a b",), (None,)], "text string").select(q.statistics(F.col("text")).alias("stats"))
    none = q.learn(stats.withColumn("label", F.lit(None).cast("int")))
    assert {r[0] for r in stats.select(none.score(F.col("stats"))).collect()} == {0.5}
    assert stats.select(q.learn(stats.withColumn("label", F.lit(1))).score(F.col("stats"))).first()[0] > 0.5
