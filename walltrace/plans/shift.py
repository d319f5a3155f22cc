"""Jobs over feature vectors and job tables: preparation and workload-shift statistics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walltrace.operators import prep, shift
from walltrace.operators.common import ROW_KEYS
from walltrace.sources import tables

SOURCE_SET = "vs_alba"
TARGET_SET = "vs_brio"


def _pair(spark, base, s, t, need_label=False):
    vectors = tables.feature_vectors(spark, base)
    return (shift.vector_side(vectors, s, "S", need_label)
            .unionByName(shift.vector_side(vectors, t, "T", need_label)))


def _one_row(spark, schema: str, values: tuple) -> DataFrame:
    return spark.createDataFrame([values], schema)


# --- preparation ------------------------------------------------------------------

def encode_categoricals(spark: SparkSession, base: str) -> DataFrame:
    """Shared integer codes of the text feature columns."""
    return prep.encode_categoricals(tables.job_history(spark, base))


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    """Per-dataset z-scores of the request features."""
    jobs = tables.job_history(spark, base).select(*ROW_KEYS, *prep.SCALED_COLUMNS)
    z = prep.standardize(jobs)
    return z.select(*ROW_KEYS, *[f"z_{c}" for c in prep.SCALED_COLUMNS])


def total_requested_resources(spark: SparkSession, base: str) -> DataFrame:
    """Row sum of the requested-resource columns."""
    jobs = tables.job_history(spark, base)
    return jobs.select(*ROW_KEYS, prep.total_requested().alias("req_total"))


def split_train_eval(spark: SparkSession, base: str, fraction: float = 0.5, seed: int = 0) -> DataFrame:
    """Seeded train/eval side of every job row."""
    jobs = tables.job_history(spark, base)
    return jobs.select(*ROW_KEYS, prep.split_side(ROW_KEYS, fraction, seed).alias("side"))


def sample_batches(spark: SparkSession, base: str, vector_set: str = SOURCE_SET, batch: int = 64,
                   draws: int = 100, seed: int = 0) -> DataFrame:
    """Seeded fixed-size draws of vectors of one set."""
    vectors = tables.feature_vectors(spark, base)
    rows = vectors.filter((F.col("vector_set") == vector_set) & F.col("features").isNotNull()).select("vec_id")
    return prep.sample_batches(rows, "vec_id", batch, draws, seed)


def balance_classes(spark: SparkSession, base: str, vector_set: str = SOURCE_SET, seed: int = 0) -> DataFrame:
    """Every label class resampled to the size of the largest."""
    vectors = tables.feature_vectors(spark, base)
    rows = vectors.filter((F.col("vector_set") == vector_set) & F.col("features").isNotNull()
                          & F.col("label").isNotNull()).select("vec_id", "label")
    return prep.balance_classes(rows, "label", "vec_id", seed)


# --- shift statistics -------------------------------------------------------------

def mmd_linear(spark: SparkSession, base: str, s: str = SOURCE_SET, t: str = TARGET_SET) -> DataFrame:
    """Squared distance between the mean vectors of two sets."""
    m = shift.side_moments(_pair(spark, base, s, t))
    val = shift.mmd_linear_value(m["S"], m["T"])
    return _one_row(spark, "source string, target string, source_rows bigint, target_rows bigint, "
                    "mmd_linear double", (s, t, m["S"]["n"], m["T"]["n"], val))


def kernel_bandwidth(spark: SparkSession, base: str, s: str = SOURCE_SET, t: str = TARGET_SET) -> DataFrame:
    """Mean squared distance between distinct rows of the pooled sets."""
    m = shift.side_moments(_pair(spark, base, s, t))
    n, beta = shift.pooled_bandwidth([m["S"], m["T"]])
    return _one_row(spark, "source string, target string, n bigint, beta double", (s, t, n, beta))


def mmd_rbf(spark: SparkSession, base: str, s: str = SOURCE_SET, t: str = TARGET_SET) -> DataFrame:
    """Biased multi-kernel Gaussian MMD over all pairs."""
    rows = _pair(spark, base, s, t)
    m = shift.side_moments(rows)
    _, beta = shift.pooled_bandwidth([m["S"], m["T"]])
    val = shift.mmd_rbf_value(rows, beta, m["S"]["n"], m["T"]["n"])
    return _one_row(spark, "source string, target string, beta double, mmd_rbf double", (s, t, beta, val))


def mmd_rbf_sampled(spark: SparkSession, base: str, s: str = SOURCE_SET, t: str = TARGET_SET,
                    batch: int = 512, draws: int = 32, seed: int = 0) -> DataFrame:
    """Multi-kernel MMD estimated from seeded batch draws; exact bandwidth."""
    rows = _pair(spark, base, s, t)
    m = shift.side_moments(rows)
    _, beta = shift.pooled_bandwidth([m["S"], m["T"]])
    val = shift.mmd_rbf_sampled_value(rows, beta, m["S"]["n"], m["T"]["n"], batch, draws, seed)
    return _one_row(spark, "source string, target string, beta double, mmd_rbf_estimate double",
                    (s, t, beta, val))


def mmd_rbf_linear_time(spark: SparkSession, base: str, s: str = SOURCE_SET, t: str = TARGET_SET) -> DataFrame:
    """Linear-time MMD comparing each row with its successor in vec_id order."""
    rows = _pair(spark, base, s, t)
    counts = {r["side"]: r["count"] for r in rows.groupBy("side").count().collect()}
    n = min(counts.get("S", 0), counts.get("T", 0))
    kept = shift.first_rows(rows, n)
    m = shift.side_moments(kept)
    _, beta = shift.pooled_bandwidth([m["S"], m["T"]])
    pairs = shift.successor_pairs(rows, n)
    k = shift.multi_kernel
    h = (k(F.col("si"), F.col("sj"), beta) + k(F.col("ti"), F.col("tj"), beta)
         - k(F.col("si"), F.col("tj"), beta) - k(F.col("sj"), F.col("ti"), beta))
    val = pairs.agg(F.avg(h)).collect()[0][0]
    return _one_row(spark, "source string, target string, n bigint, beta double, mmd_lin_time double",
                    (s, t, n, beta, float(val) if val is not None else None))


# Fixed bandwidth of the label kernel of the joint discrepancy.
JOINT_FIXED_SIGMA = 1.68


def joint_mmd(spark: SparkSession, base: str, s: str = SOURCE_SET, t: str = TARGET_SET) -> DataFrame:
    """Linear-time joint MMD over (features, label distribution) per row.

    The first representation is the feature vector with the five data-driven
    Gaussian kernels; the second is the one-hot label (uniform when unknown)
    with one kernel of fixed bandwidth 1.68.  The joint kernel is their product.
    """
    rows = _pair(spark, base, s, t)
    onehot = F.transform(F.sequence(F.lit(0), F.lit(5)),
                         lambda c: F.when(F.col("label").isNull(), F.lit(1.0 / 6))
                         .when(F.col("label") == c, F.lit(1.0)).otherwise(F.lit(0.0)))
    rows2 = rows.withColumn("features", F.concat(F.col("features"), onehot))
    counts = {r["side"]: r["count"] for r in rows.groupBy("side").count().collect()}
    n = min(counts.get("S", 0), counts.get("T", 0))
    m = shift.side_moments(shift.first_rows(rows, n))
    _, beta = shift.pooled_bandwidth([m["S"], m["T"]])
    pairs = shift.successor_pairs(rows2, n)
    d = len(m["S"]["s1"])

    def part(col, lo, hi):
        return F.slice(F.col(col), lo + 1, hi - lo)

    def kj(a, b):
        k1 = shift.multi_kernel(part(a, 0, d), part(b, 0, d), beta)
        k2 = F.exp(-shift.sq_dist(part(a, d, d + 6), part(b, d, d + 6)) / F.lit(JOINT_FIXED_SIGMA))
        return k1 * k2

    h = kj("si", "sj") + kj("ti", "tj") - kj("si", "tj") - kj("sj", "ti")
    val = pairs.agg(F.avg(h)).collect()[0][0]
    return _one_row(spark, "source string, target string, n bigint, beta double, joint_mmd double",
                    (s, t, n, beta, float(val) if val is not None else None))


def coral_distance(spark: SparkSession, base: str, s: str = SOURCE_SET, t: str = TARGET_SET) -> DataFrame:
    """Mean squared difference of the two centred second-moment matrices."""
    m = shift.side_moments(_pair(spark, base, s, t))
    return _one_row(spark, "source string, target string, coral double",
                    (s, t, shift.coral_value(m["S"], m["T"])))


def class_pair_separation(spark: SparkSession, base: str, s: str = SOURCE_SET) -> DataFrame:
    """Within-class spread and between-class margin hinge over all labelled pairs."""
    vectors = tables.feature_vectors(spark, base)
    rows = shift.vector_side(vectors, s, "S", need_label=True)
    per_class = rows.withColumn("side", F.concat(F.lit("c"), F.col("label").cast("string")))
    m = shift.side_moments(per_class)
    n = sum(v["n"] for v in m.values())
    within = sum(2.0 * v["n"] * v["sq"] - 2.0 * float(v["s1"] @ v["s1"]) for v in m.values()) / (n * n)
    between = shift.pair_total(rows, "S", "S", "hinge") / (n * n)
    return _one_row(spark, "source string, n bigint, within double, between double", (s, n, within, between))


def class_center_separation(spark: SparkSession, base: str, s: str = SOURCE_SET) -> DataFrame:
    """Spread around own class centre and margin hinge between class centres."""
    vectors = tables.feature_vectors(spark, base)
    rows = shift.vector_side(vectors, s, "S", need_label=True)
    centres = {r["label"]: np.asarray(r["centre"]) for r in shift.class_centres(rows).collect()}
    within = shift.class_within_spread(rows)
    labels = sorted(centres)
    between = 0.0
    for i, a in enumerate(labels):
        for b in labels[i + 1:]:
            diff = centres[a] - centres[b]
            between += max(0.0, shift.SEPARATION_MARGIN - float(diff @ diff))
    return _one_row(spark, "source string, classes bigint, within double, between double",
                    (s, len(labels), within, between))


# Request features compared across datasets; qtime enters as its time of day.
SHIFT_FEATURES = ["req_walltime", "req_ncpus", "req_nodect", "qtime_of_day"]


def dataset_shift_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Squared distance of standardised feature means between every pair of datasets."""
    jobs = tables.job_history(spark, base).select(
        "dataset", "req_walltime", "req_ncpus", "req_nodect",
        F.pmod(F.col("qtime"), F.lit(86400)).alias("qtime_of_day"))
    # Global means and deviations: eight scalars.
    g = jobs.agg(*[F.avg(c).alias(f"m_{c}") for c in SHIFT_FEATURES],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in SHIFT_FEATURES]).collect()[0]

    def z(c):
        mean, std = g[f"m_{c}"], g[f"s_{c}"]
        if not std:
            return F.when(F.col(c).isNotNull(), F.lit(0.0))
        return (F.col(c) - F.lit(mean)) / F.lit(std)

    per = jobs.groupBy("dataset").agg(F.count(F.lit(1)).alias("rows"),
                                      *[F.avg(z(c)).alias(f"z_{c}") for c in SHIFT_FEATURES])
    a = per.select(F.col("dataset").alias("dataset_a"), F.col("rows").alias("rows_a"),
                   *[F.col(f"z_{c}").alias(f"a_{c}") for c in SHIFT_FEATURES])
    b = per.select(F.col("dataset").alias("dataset_b"), F.col("rows").alias("rows_b"),
                   *[F.col(f"z_{c}").alias(f"b_{c}") for c in SHIFT_FEATURES])
    pairs = a.join(b, F.col("dataset_a") != F.col("dataset_b"))
    shift_val = sum((F.col(f"a_{c}") - F.col(f"b_{c}")) ** 2 for c in SHIFT_FEATURES)
    return pairs.select("dataset_a", "dataset_b", "rows_a", "rows_b", shift_val.alias("shift"))
