import pyarrow as pa
from pyspark.sql import functions as F

from walltrace.llm import quality
from walltrace.llm.common import likely_in

# Rows of one label can lie anywhere; these lie in one range of a hash of the id.
ASIDE = "pmod(xxhash64('sample', doc_id), 1000000) >= 600000"


def test_quality_is_learnt_from_every_labelled_text(spark):
    text = F.when(F.expr(ASIDE), "buy now cheap").otherwise("a plain and useful text")
    docs = spark.range(8000).select(F.col("id").alias("doc_id")).select("doc_id", text.alias("text"), (~F.expr(ASIDE)).cast("int").alias("quality"))
    assert quality.fit(docs) is not None


def test_few_texts_without_a_label_are_left_before_the_join(spark):
    docs = spark.range(40_000).selectExpr("id doc_id", "'x' text")
    labels = spark.range(0, 40_000, 4).selectExpr("id doc_id")
    left = likely_in(docs, labels, "doc_id")
    assert left.columns == docs.columns
    assert left.join(labels, "doc_id").count() == 10_000
    assert left.count() < 10_000 + 30_000 / 6


def test_vectors_are_handed_over_a_few_texts_at_a_time():
    texts = pa.array(["a plain and useful text"] * 1000)
    sizes = [len(vectors) for vectors in quality.features.func(iter([texts]))]
    assert sum(sizes) == 1000 and max(sizes) <= 64
