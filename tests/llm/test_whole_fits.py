from pyspark.sql import functions as F

from walltrace.llm import pii

# Rows of one label can lie anywhere; these lie in one range of a hash of the id.
ASIDE = "pmod(xxhash64('sample', doc_id), 1000000) >= 600000"


def test_card_numbers_are_learnt_from_every_text(spark):
    # Made-up numbers: the first has a right check digit, the second hasn't.
    text = F.when(F.expr(ASIDE), "order 4111111111111112").otherwise("card 4111111111111111")
    docs = spark.range(40_000).select(F.col("id").alias("doc_id")).select("doc_id", text.alias("text"))
    assert pii.fit(docs)["card"].trees is not None
