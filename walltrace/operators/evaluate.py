"""Scores of prediction runs: accuracy, weighted and per-class precision/recall/F1.

Everything starts from confusion counts per (group, label, prediction), a
partial aggregate with at most classes^2 rows per group, so the scoring work
after the first shuffle is tiny whatever the number of scored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walltrace.operators.indexing import dense_index


def _div(a, b):
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def per_class_scores(scored: DataFrame, keys: list[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per (keys, class) of labelled predictions."""
    conf = (scored.groupBy(*keys, F.col(label).alias("_y"), F.col(prediction).alias("_p"))
            .agg(F.count(F.lit(1)).alias("_n")))
    by_label = conf.groupBy(*keys, F.col("_y").alias("cls")).agg(
        F.sum("_n").alias("support"), F.sum(F.when(F.col("_y") == F.col("_p"), F.col("_n"))).alias("tp"))
    by_pred = conf.groupBy(*keys, F.col("_p").alias("cls")).agg(F.sum("_n").alias("predicted"))
    joined = by_label.join(by_pred, [*keys, "cls"], "full_outer")
    support = F.coalesce(F.col("support"), F.lit(0))
    tp = F.coalesce(F.col("tp"), F.lit(0))
    predicted = F.coalesce(F.col("predicted"), F.lit(0))
    out = joined.select(*keys, "cls", support.cast("bigint").alias("support"), tp.alias("tp"),
                        _div(tp, predicted).alias("precision"), _div(tp, support).alias("recall"))
    return out.withColumn("f1", _div(2 * F.col("precision") * F.col("recall"),
                                     F.col("precision") + F.col("recall")))


def summary_scores(classes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, accuracy and support-weighted precision, recall, F1 per group."""
    agg = classes.groupBy(*keys).agg(
        F.sum("support").alias("rows"), F.sum("tp").alias("_tp"),
        F.sum(F.col("support") * F.col("precision")).alias("_wp"),
        F.sum(F.col("support") * F.col("recall")).alias("_wr"),
        F.sum(F.col("support") * F.col("f1")).alias("_wf"))
    return agg.select(*keys, F.col("rows").cast("bigint").alias("rows"),
                      _div(F.col("_tp"), F.col("rows")).alias("accuracy"),
                      _div(F.col("_wp"), F.col("rows")).alias("weighted_precision"),
                      _div(F.col("_wr"), F.col("rows")).alias("weighted_recall"),
                      _div(F.col("_wf"), F.col("rows")).alias("weighted_f1"))


def scored_rows(preds: DataFrame) -> DataFrame:
    """Prediction rows that were actually scored (non-null prediction)."""
    return preds.filter(F.col("prediction").isNotNull())


def classification_scores(preds: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["run_id"]
    return summary_scores(per_class_scores(scored_rows(preds), keys), keys)


def classification_report(preds: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per-class rows plus 'macro avg' and 'weighted avg' rows per group."""
    keys = keys or ["run_id"]
    classes = per_class_scores(scored_rows(preds), keys)
    per = classes.select(*keys, F.col("cls").cast("string").alias("class"), "precision", "recall", "f1",
                         "support")
    agg = classes.groupBy(*keys).agg(
        F.sum("support").alias("_rows"),
        F.avg("precision").alias("_mp"), F.avg("recall").alias("_mr"), F.avg("f1").alias("_mf"),
        F.sum(F.col("support") * F.col("precision")).alias("_wp"),
        F.sum(F.col("support") * F.col("recall")).alias("_wr"),
        F.sum(F.col("support") * F.col("f1")).alias("_wf"))
    macro = agg.select(*keys, F.lit("macro avg").alias("class"), F.col("_mp").alias("precision"),
                       F.col("_mr").alias("recall"), F.col("_mf").alias("f1"),
                       F.col("_rows").cast("bigint").alias("support"))
    weighted = agg.select(*keys, F.lit("weighted avg").alias("class"),
                          _div(F.col("_wp"), F.col("_rows")).alias("precision"),
                          _div(F.col("_wr"), F.col("_rows")).alias("recall"),
                          _div(F.col("_wf"), F.col("_rows")).alias("f1"),
                          F.col("_rows").cast("bigint").alias("support"))
    return per.unionByName(macro).unionByName(weighted)


def score_stability(preds: DataFrame, batch: int = 32) -> DataFrame:
    """Mean and population std of accuracy and weighted F1 over consecutive batches."""
    rows = scored_rows(preds).select("run_id", "row_pos", "job_id", "label", "prediction")
    indexed = dense_index(rows, order=["row_pos", "job_id"], keys=["run_id"], name="_pos")
    batched = indexed.withColumn("batch", F.floor(F.col("_pos") / batch))
    per_batch = summary_scores(per_class_scores(batched, ["run_id", "batch"]), ["run_id", "batch"])
    return per_batch.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.avg("accuracy").alias("mean_accuracy"), F.stddev_pop("accuracy").alias("std_accuracy"),
        F.avg("weighted_f1").alias("mean_f1"), F.stddev_pop("weighted_f1").alias("std_f1"))


def score_matrix(preds: DataFrame) -> DataFrame:
    """Weighted F1 per (model, test_set), one f1_<train_set> column per training set."""
    keys = ["model", "train_set", "test_set"]
    scores = classification_scores(preds, keys)
    wide = scores.groupBy("model", "test_set").pivot("train_set").agg(F.first("weighted_f1"))
    return wide.select("model", "test_set",
                       *[F.col(c).alias(f"f1_{c}") for c in wide.columns if c not in ("model", "test_set")])
