"""Workload adaptation: align a labelled source to an unlabelled target, then classify.

* CORAL (Sun, Feng, Saenko 2016): whiten the source with its covariance and
  re-colour it with the target's; both covariances (plus the identity) come
  from distributed partial sums, the 24 x 24 roots are taken on the driver,
  and the projection runs per Arrow batch.
* MMD-reducing components (Pan et al. 2011) over random Fourier features
  (Rahimi, Recht 2007): features map to a Gaussian-kernel feature space; the
  projection keeps pooled variance while penalising the source-target mean
  gap; the small eigenproblem is solved on the driver.
* Domain discriminator (Bickel et al. 2007): logistic regression separating
  source from target; source rows are weighted by the odds of looking like
  target rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walltrace.operators import shift
from walltrace.operators.models import spread_rows

# Classifier fitted on adapted source rows.
ADAPTED_FOREST = {"numTrees": 100, "maxDepth": 10, "minInstancesPerNode": 4, "impurity": "entropy"}

# Clip range of the importance weights p / (1 - p).
WEIGHT_CLIP = (0.1, 10.0)


def _sqrtm(c: np.ndarray, inverse: bool = False) -> np.ndarray:
    vals, vecs = np.linalg.eigh((c + c.T) / 2.0)
    vals = np.clip(vals, 1e-12, None)
    power = -0.5 if inverse else 0.5
    return (vecs * vals ** power) @ vecs.T


def coral_transform(ms: dict, mt: dict) -> np.ndarray:
    """d x d matrix A with aligned source = S A; covariances regularised by the identity."""
    d = len(ms["s1"])
    cs = shift.centred_second_moment(ms) + np.eye(d)
    ct = shift.centred_second_moment(mt) + np.eye(d)
    return _sqrtm(cs, inverse=True) @ _sqrtm(ct)


def project(rows: DataFrame, matrix: np.ndarray, col: str = "features", offset: np.ndarray | None = None,
            out: str = "features") -> DataFrame:
    """Multiply each row's vector by a small matrix (broadcast inside the closure)."""
    mat = matrix.astype(np.float64)
    off = None if offset is None else offset.astype(np.float64)
    schema = rows.schema
    fields = [f for f in schema.fields if f.name != out] + [T.StructField(out, T.ArrayType(T.DoubleType()))]
    out_schema = T.StructType(fields)

    def apply(batches):
        for pdf in batches:
            if len(pdf) == 0:
                yield pdf.reindex(columns=[f.name for f in fields])
                continue
            x = np.vstack(pdf[col].to_numpy()).astype(np.float64)
            y = x @ mat
            if off is not None:
                y = y + off
            res = pdf.drop(columns=[out]) if out in pdf.columns else pdf
            res = res.copy()
            res[out] = list(y)
            yield res[[f.name for f in fields]]

    return rows.mapInPandas(apply, out_schema)


def fit_forest(train: DataFrame, weight_col: str | None = None, seed: int = 0):
    """Forest of the labelled rows, which are adapted once and shared by all tasks: a compact file is read by few."""
    rf = RandomForestClassifier(labelCol="label_d", featuresCol="fvec", seed=seed, **ADAPTED_FOREST)
    if weight_col:
        rf = rf.setWeightCol(weight_col)
    data = (train.filter(F.col("label").isNotNull())
            .withColumn("label_d", F.col("label").cast("double"))
            .select("label_d", array_to_vector("features").alias("fvec"), *([weight_col] if weight_col else [])))
    spread = spread_rows(data).persist()
    model = rf.fit(spread)
    spread.unpersist()
    return model


def predict_rows(model, rows: DataFrame) -> DataFrame:
    out = model.transform(rows.withColumn("fvec", array_to_vector("features")))
    return out.select("vec_id", "label", F.col("prediction").cast("int").alias("prediction"))


def rff_map(d: int, beta: float, dims: int = 64, seed: int = 0):
    """Random Fourier features of exp(-|a - b|^2 / beta): z(x) = sqrt(2/D) cos(W x + b)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 / beta), size=(d, dims))
    b = rng.uniform(0.0, 2.0 * np.pi, size=dims)
    return w, b


def rff_features(rows: DataFrame, w: np.ndarray, b: np.ndarray) -> DataFrame:
    """Replace features by their random Fourier features (per Arrow batch)."""
    dims = w.shape[1]
    scale = np.sqrt(2.0 / dims)
    projected = project(rows, w, offset=b)
    return projected.withColumn("features", F.transform("features", lambda v: F.lit(scale) * F.cos(v)))


def mmd_components(ms: dict, mt: dict, k: int = 16, mu: float = 1.0) -> np.ndarray:
    """Top-k directions of (delta delta^T + mu I)^-1 C, C the pooled covariance.

    Directions along the source-target mean gap delta are penalised, those of
    large pooled variance favoured.
    """
    n = ms["n"] + mt["n"]
    s1 = ms["s1"] + mt["s1"]
    s2 = ms["s2"] + mt["s2"]
    mean = s1 / n
    cov = s2 / n - np.outer(mean, mean)
    delta = shift.mean_vector(ms) - shift.mean_vector(mt)
    penalty = np.outer(delta, delta) + mu * np.eye(len(delta))
    inv_root = _sqrtm(penalty, inverse=True)
    vals, vecs = np.linalg.eigh(inv_root @ cov @ inv_root)
    order = np.argsort(vals)[::-1][:k]
    return inv_root @ vecs[:, order]


def domain_frame(source: DataFrame, target: DataFrame) -> DataFrame:
    return (source.withColumn("domain", F.lit(0.0)).unionByName(target.withColumn("domain", F.lit(1.0)))
            .withColumn("fvec", array_to_vector("features")))


def fit_discriminator(source: DataFrame, target: DataFrame):
    lr = LogisticRegression(labelCol="domain", featuresCol="fvec", maxIter=100, regParam=1e-4)
    return lr.fit(domain_frame(source, target))


def target_probability(model, rows: DataFrame) -> DataFrame:
    out = model.transform(rows.withColumn("fvec", array_to_vector("features")))
    return out.withColumn("p_target", vector_to_array("probability")[1]).drop("fvec", "rawPrediction",
                                                                                "probability", "prediction")


def importance_weight(p: str = "p_target") -> F.Column:
    lo, hi = WEIGHT_CLIP
    odds = F.coalesce(F.try_divide(F.col(p), F.lit(1.0) - F.col(p)), F.lit(hi))  # certain: the greatest weight
    return F.when(F.col(p).isNotNull(), F.least(F.greatest(odds, F.lit(lo)), F.lit(hi)))


def log_loss(model, source: DataFrame, target: DataFrame) -> float:
    scored = target_probability(model, domain_frame(source, target).drop("fvec"))
    eps = 1e-15
    p = F.least(F.greatest(F.col("p_target"), F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col("domain") * F.log(p) + (1 - F.col("domain")) * F.log(1 - p))
    return float(scored.agg(F.avg(loss)).collect()[0][0])
