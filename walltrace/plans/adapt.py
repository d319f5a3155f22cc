"""Adaptation jobs over feature vectors: align, weight, classify and score pairs of sets."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walltrace.operators import adapt, evaluate, shift
from walltrace.operators.prep import uniform
from walltrace.session import new_run_dir
from walltrace.sources import tables

log = logging.getLogger(__name__)

SOURCE_SET = "vs_alba"
TARGET_SET = "vs_brio"

# Share of a source set's labelled rows that the transfer experiments fit on.
EXPERIMENT_SHARE = 0.8


def _sides(spark, base, s, t):
    vectors = tables.feature_vectors(spark, base)
    return (shift.vector_side(vectors, s, "S"), shift.vector_side(vectors, t, "T"))


def _fit_rows(source: DataFrame, seed: int, share: float) -> DataFrame:
    """A seeded share of the labelled source rows; all of them for 1."""
    labelled = source.filter(F.col("label").isNotNull())
    return labelled if share >= 1 else labelled.filter(uniform(seed, F.col("vec_id")) < share)


def coral_predictions(source: DataFrame, target: DataFrame, seed: int = 0, share: float = 1.0) -> DataFrame:
    both = source.unionByName(target)
    m = shift.side_moments(both)
    a = adapt.coral_transform(m["S"], m["T"])
    aligned = adapt.project(source, a)
    model = adapt.fit_forest(_fit_rows(aligned, seed, share), seed=seed)
    return adapt.predict_rows(model, target)


def adapt_coral(spark: SparkSession, base: str, s: str = SOURCE_SET, t: str = TARGET_SET) -> DataFrame:
    """Source aligned to the target's covariance, a forest fitted on it, target rows predicted."""
    source, target = _sides(spark, base, s, t)
    return coral_predictions(source.filter(F.col("label").isNotNull()), target)


def mmd_predictions(source: DataFrame, target: DataFrame, seed: int = 0, share: float = 1.0) -> DataFrame:
    both = source.unionByName(target)
    m = shift.side_moments(both)
    _, beta = shift.pooled_bandwidth([m["S"], m["T"]])
    d = len(m["S"]["s1"])
    w, b = adapt.rff_map(d, beta, seed=seed)
    mapped = adapt.rff_features(both, w, b)
    mz = shift.side_moments(mapped)
    comps = adapt.mmd_components(mz["S"], mz["T"])
    projected = adapt.project(mapped, comps)
    src = projected.filter(F.col("side") == "S")
    tgt = projected.filter(F.col("side") == "T")
    model = adapt.fit_forest(_fit_rows(src, seed, share), seed=seed)
    return adapt.predict_rows(model, tgt)


def adapt_mmd(spark: SparkSession, base: str, s: str = SOURCE_SET, t: str = TARGET_SET) -> DataFrame:
    """Both sets mapped to discrepancy-reducing components; target rows classified."""
    source, target = _sides(spark, base, s, t)
    return mmd_predictions(source.filter(F.col("label").isNotNull()), target)


def domain_weights(source: DataFrame, target: DataFrame) -> tuple[DataFrame, float]:
    model = adapt.fit_discriminator(source, target)
    loss = adapt.log_loss(model, source, target)
    weighted = adapt.target_probability(model, source).withColumn("weight", adapt.importance_weight())
    return weighted, loss


def adapt_domain_classifier(spark: SparkSession, base: str, s: str = SOURCE_SET, t: str = TARGET_SET,
                            out_dir: str | None = None) -> DataFrame:
    """Source-versus-target discriminator; odds weights of the source rows; its log loss reported."""
    source, target = _sides(spark, base, s, t)
    weighted, loss = domain_weights(source, target)
    path = out_dir or new_run_dir(spark, "adapt_domain_classifier")
    spark.createDataFrame([(s, t, loss)], "source string, target string, log_loss double") \
        .write.mode("overwrite").parquet(f"{path}/discriminator")
    log.info("domain discriminator log loss %s -> %s: %.6f", s, t, loss)
    weighted.select("vec_id", "p_target", "weight").write.mode("overwrite").parquet(f"{path}/weights")
    return spark.read.parquet(f"{path}/weights")


def domain_predictions(source: DataFrame, target: DataFrame, seed: int = 0, share: float = 1.0) -> DataFrame:
    weighted, _ = domain_weights(source, target)
    model = adapt.fit_forest(_fit_rows(weighted, seed, share), weight_col="weight", seed=seed)
    return adapt.predict_rows(model, target)


def _experiment(spark, base, methods: dict, out_name: str, out_dir: str | None) -> DataFrame:
    vectors = tables.feature_vectors(spark, base)
    sets = sorted(r["vector_set"] for r in vectors.select("vector_set").distinct().collect())
    scored = []
    for method, fn in methods.items():
        for a in sets:
            for b in sets:
                if a == b:
                    continue
                source = shift.vector_side(vectors, a, "S").filter(F.col("label").isNotNull())
                target = shift.vector_side(vectors, b, "T")
                preds = fn(source, target, share=EXPERIMENT_SHARE).filter(F.col("label").isNotNull())
                scored.append(preds.select(F.lit(method).alias("method"), F.lit(a).alias("train_set"),
                                           F.lit(b).alias("test_set"), "label", "prediction"))
    allp = scored[0]
    for p in scored[1:]:
        allp = allp.unionByName(p)
    scores = evaluate.classification_scores(allp, ["method", "train_set", "test_set"])
    path = out_dir or new_run_dir(spark, out_name)
    settings = json.dumps({"fit_fraction": EXPERIMENT_SHARE, "classifier": adapt.ADAPTED_FOREST})
    scores.withColumn("settings", F.lit(settings)).write.mode("overwrite").parquet(f"{path}/scores")
    return spark.read.parquet(f"{path}/scores").drop("settings")


def coral_transfer_experiment(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """CORAL-adapted forest for every ordered pair of vector sets, scored on the target."""
    out = _experiment(spark, base, {"coral": coral_predictions}, "coral_transfer_experiment", out_dir)
    return out.select("train_set", "test_set", "rows", "accuracy", "weighted_f1")


def mmd_transfer_experiment(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """MMD-component and discriminator-weighted forests for every ordered pair of sets."""
    out = _experiment(spark, base, {"mmd": mmd_predictions, "domain": domain_predictions},
                      "mmd_transfer_experiment", out_dir)
    return out.select("method", "train_set", "test_set", "rows", "accuracy", "weighted_f1")
