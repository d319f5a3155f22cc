"""Jobs over stored prediction runs (predictions table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walltrace.operators import evaluate
from walltrace.sources import tables


def classification_scores(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of each prediction run."""
    return evaluate.classification_scores(tables.predictions(spark, base))


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class scores of each run with macro and weighted averages."""
    return evaluate.classification_report(tables.predictions(spark, base))


def score_stability(spark: SparkSession, base: str, batch: int = 32) -> DataFrame:
    """Spread of accuracy and weighted F1 over consecutive batches of each run."""
    return evaluate.score_stability(tables.predictions(spark, base), batch)


def score_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Test-by-train weighted-F1 matrix of the stored runs."""
    return evaluate.score_matrix(tables.predictions(spark, base))
