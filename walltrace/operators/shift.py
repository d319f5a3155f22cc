"""Discrepancy statistics between two sets of feature vectors.

* Means, second moments and bandwidths are one pass of partial sums:
  each task folds its Arrow batches into (n, sum x, sum x x^T) with NumPy,
  and Spark adds the per-task partials.  Only d x d matrices reach the driver.
* Statistics over all pairs (Gaussian-kernel MMD, pair hinge losses) cut each
  side into blocks of about ``block_rows`` vectors and evaluate the block pairs
  one at a time with NumPy, spread over the tasks.  There are up to
  (rows / block_rows)^2 of them - the quadratic work the definition asks for,
  with no row pairs materialised.  For large sets the sampled estimate
  (mmd_rbf_sampled) is the scalable choice.
* The linear-time MMD pairs each row with its successor through equi-joins on
  a dense position, evaluated with native array functions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walltrace.operators.indexing import dense_index
from walltrace.operators.prep import sample_batches, uniform

# Bandwidth multipliers of the multi-kernel Gaussian: beta/4 ... 4*beta, each twice the one before.
KERNEL_MULTIPLIERS = [0.25, 0.5, 1.0, 2.0, 4.0]

# Margin of the separation hinges.
SEPARATION_MARGIN = 100.0

DEFAULT_BLOCK_ROWS = 16_384

# Sets of fewer blocks are cut finer, so that all tasks have some pairs.
LEAST_BLOCKS = 8

# Pairs of blocks are evaluated in squares of this many rows, which fit a processor's cache.
TILE_ROWS = 512


def vector_side(vectors: DataFrame, vector_set: str, side: str, need_label: bool = False) -> DataFrame:
    """Rows of one vector set with non-null features, tagged with a side name."""
    rows = vectors.filter((F.col("vector_set") == vector_set) & F.col("features").isNotNull())
    if need_label:
        rows = rows.filter(F.col("label").isNotNull())
    return rows.select(F.lit(side).alias("side"), "vec_id", "features", "label")


# --- moments ---------------------------------------------------------------

def _moment_schema() -> T.StructType:
    return T.StructType([T.StructField("side", T.StringType()), T.StructField("n", T.LongType()),
                         T.StructField("s1", T.ArrayType(T.DoubleType())),
                         T.StructField("s2", T.ArrayType(T.DoubleType())),
                         T.StructField("sq", T.DoubleType())])


def _partial_moments(batches):
    acc: dict[str, list] = {}
    for pdf in batches:
        for side, part in pdf.groupby("side"):
            x = np.vstack(part["features"].to_numpy()).astype(np.float64)
            cur = acc.get(side)
            stats = [len(x), x.sum(axis=0), x.T @ x, float((x * x).sum())]
            if cur is None:
                acc[side] = stats
            else:
                acc[side] = [cur[0] + stats[0], cur[1] + stats[1], cur[2] + stats[2], cur[3] + stats[3]]
    rows = [(side, int(v[0]), v[1].tolist(), v[2].ravel().tolist(), v[3]) for side, v in acc.items()]
    yield pd.DataFrame(rows, columns=["side", "n", "s1", "s2", "sq"])


def side_moments(rows: DataFrame) -> dict[str, dict]:
    """Per side: n, sum of x, sum of x x^T and sum of |x|^2 (driver gets d x d only)."""
    partial = rows.select("side", "features").mapInPandas(_partial_moments, _moment_schema())
    s1 = (partial.select("side", F.posexplode("s1").alias("i", "v"))
          .groupBy("side", "i").agg(F.sum("v").alias("v")))
    s2 = (partial.select("side", F.posexplode("s2").alias("i", "v"))
          .groupBy("side", "i").agg(F.sum("v").alias("v")))
    counts = {r["side"]: r for r in partial.groupBy("side").agg(
        F.sum("n").alias("n"), F.sum("sq").alias("sq")).collect()}
    out: dict[str, dict] = {}
    v1 = s1.collect()
    v2 = s2.collect()
    for side, r in counts.items():
        d = max(x["i"] for x in v1 if x["side"] == side) + 1
        m1 = np.zeros(d)
        m2 = np.zeros(d * d)
        for x in v1:
            if x["side"] == side:
                m1[x["i"]] = x["v"]
        for x in v2:
            if x["side"] == side:
                m2[x["i"]] = x["v"]
        out[side] = {"n": int(r["n"]), "s1": m1, "s2": m2.reshape(d, d), "sq": float(r["sq"])}
    return out


def mean_vector(m: dict) -> np.ndarray:
    return m["s1"] / m["n"]


def centred_second_moment(m: dict) -> np.ndarray:
    """H^T H / n of the rows centred on their mean."""
    mu = mean_vector(m)
    return m["s2"] / m["n"] - np.outer(mu, mu)


def pooled_bandwidth(moments: list[dict]) -> tuple[int, float]:
    """(n, beta): mean squared distance over ordered pairs of distinct pooled rows."""
    n = sum(m["n"] for m in moments)
    sq = sum(m["sq"] for m in moments)
    s1 = sum(m["s1"] for m in moments)
    total = 2.0 * n * sq - 2.0 * float(s1 @ s1)
    return n, (total / (n * n - n) if n > 1 else float("nan"))


def mmd_linear_value(ms: dict, mt: dict) -> float:
    diff = mean_vector(ms) - mean_vector(mt)
    return float(diff @ diff)


def coral_value(ms: dict, mt: dict) -> float:
    diff = centred_second_moment(ms) - centred_second_moment(mt)
    return float(np.mean(diff * diff))


# --- blocked all-pairs ---------------------------------------------------------

def _blocks(rows: DataFrame, side: str, block_rows: int) -> tuple[DataFrame, int]:
    """One side's vectors, end to end, in blocks of about ``block_rows`` rows, and the number of blocks."""
    mine = rows.filter(F.col("side") == side)
    rows_here = mine.count()
    n = max(1, math.ceil(rows_here / block_rows), min(LEAST_BLOCKS, math.ceil(rows_here / TILE_ROWS)))
    block = F.pmod(F.xxhash64(F.lit(0), F.col("vec_id")), F.lit(n)).cast("int").alias("block")
    return mine.groupBy(block).agg(F.flatten(F.collect_list("features")).alias("xs"),
                                   F.collect_list(F.coalesce(F.col("label"), F.lit(-1))).alias("ys")), n


def _kernel_sum(d2: np.ndarray, beta: float) -> float:
    """Sum of all kernels: each is the square of the next wider one, so that only the widest needs exponentials."""
    k = np.exp(d2 / (-KERNEL_MULTIPLIERS[-1] * beta))
    total = k.sum()
    for _ in KERNEL_MULTIPLIERS[1:]:
        k *= k
        total += k.sum()
    return float(total)


def _hinge_sum(d2: np.ndarray, ya: np.ndarray, yb: np.ndarray) -> float:
    hinge = np.maximum(0.0, SEPARATION_MARGIN - np.sqrt(d2)) ** 2
    return float(hinge[ya[:, None] != yb[None, :]].sum())


def _pair_sum(kind: str, beta: float):
    def pair_sum(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        total = 0.0
        if len(left) and len(right):  # a block may have no rows
            (xa, ya), (xb, yb) = [(np.asarray(side["xs"].iloc[0], np.float64).reshape(len(side["ys"].iloc[0]), -1),
                                   np.asarray(side["ys"].iloc[0])) for side in (left, right)]
            na, nb = (xa * xa).sum(1), (xb * xb).sum(1)
            for i in range(0, len(xa), TILE_ROWS):
                a = slice(i, i + TILE_ROWS)
                for j in range(0, len(xb), TILE_ROWS):
                    b = slice(j, j + TILE_ROWS)
                    d2 = np.maximum(na[a, None] + nb[None, b] - 2.0 * xa[a] @ xb[b].T, 0.0)
                    total += _kernel_sum(d2, beta) if kind == "kernel" else _hinge_sum(d2, ya[a], yb[b])
            if left["twice"].iloc[0]:
                total *= 2
        return pd.DataFrame({"s": [total]})
    return pair_sum


def pair_total(rows: DataFrame, left: str, right: str, kind: str, beta: float = 1.0,
               block_rows: int = DEFAULT_BLOCK_ROWS) -> float:
    """Sum over all ordered (left row, right row) pairs of a kernel or hinge term.

    Both terms are symmetric, so within one side each two blocks meet once.
    """
    same = left == right
    lefts, n_left = _blocks(rows, left, block_rows)
    rights, n_right = (lefts, n_left) if same else _blocks(rows, right, block_rows)
    block, first = F.col("block"), F.lit(0)
    later = F.explode(F.sequence(block if same else first, F.lit(n_right - 1)))
    earlier = F.explode(F.sequence(first, block if same else F.lit(n_left - 1)))
    a = lefts.select(block.alias("l"), later.alias("r"), "xs", "ys").withColumn("twice", F.lit(same) & (F.col("l") != F.col("r")))
    b = rights.select(earlier.alias("l"), block.alias("r"), "xs", "ys")
    sums = a.groupBy("l", "r").cogroup(b.groupBy("l", "r")).applyInPandas(_pair_sum(kind, beta), "s double")
    return float(sums.agg(F.sum("s")).collect()[0][0] or 0.0)


def mmd_rbf_value(rows: DataFrame, beta: float, ns: int, nt: int,
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> float:
    ss = pair_total(rows, "S", "S", "kernel", beta, block_rows)
    tt = pair_total(rows, "T", "T", "kernel", beta, block_rows)
    st = pair_total(rows, "S", "T", "kernel", beta, block_rows)
    return ss / (ns * ns) + tt / (nt * nt) - 2.0 * st / (ns * nt)


# --- sampled MMD ------------------------------------------------------------------

def _draw_stats_udf(beta: float):
    schema = "draw_id int, ss double, tt double, st double, ns long, nt long"

    def stats(pdf: pd.DataFrame) -> pd.DataFrame:
        s = pdf[pdf["side"] == "S"]
        t = pdf[pdf["side"] == "T"]
        xs = np.vstack(s["features"].to_numpy()).astype(np.float64)
        xt = np.vstack(t["features"].to_numpy()).astype(np.float64)

        def ksum(a, b):
            d2 = np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2.0 * a @ b.T, 0.0)
            return sum(np.exp(-d2 / (m * beta)) for m in KERNEL_MULTIPLIERS)

        kss, ktt, kst = ksum(xs, xs), ksum(xt, xt), ksum(xs, xt)
        n_s, n_t = len(xs), len(xt)
        off_ss = (kss.sum() - np.trace(kss)) / max(n_s * (n_s - 1), 1)
        off_tt = (ktt.sum() - np.trace(ktt)) / max(n_t * (n_t - 1), 1)
        return pd.DataFrame([(int(pdf["draw_id"].iloc[0]), off_ss, off_tt, kst.mean(), n_s, n_t)],
                            columns=["draw_id", "ss", "tt", "st", "ns", "nt"])
    return stats, schema


def mmd_rbf_sampled_value(rows: DataFrame, beta: float, ns: int, nt: int, batch: int = 512,
                          draws: int = 32, seed: int = 0) -> float:
    """Unbiased per-draw estimates of the off-diagonal kernel means, averaged over draws.

    The biased all-pairs MMD includes the diagonal, whose kernel value is the
    number of kernels; it is added back exactly: mean over S x S =
    K(0)/n + (n-1)/n * off-diagonal mean.
    """
    picks = []
    for side, n in (("S", ns), ("T", nt)):
        side_rows = rows.filter(F.col("side") == side)
        drawn = sample_batches(side_rows, "vec_id", batch, draws, seed + (0 if side == "S" else 7919))
        picks.append(drawn.join(side_rows, "vec_id").select("draw_id", "side", "features"))
    fn, schema = _draw_stats_udf(beta)
    per = picks[0].unionByName(picks[1]).groupBy("draw_id").applyInPandas(fn, schema)
    agg = per.agg(F.avg("ss"), F.avg("tt"), F.avg("st")).collect()[0]
    k0 = float(len(KERNEL_MULTIPLIERS))
    mean_ss = k0 / ns + (ns - 1) / ns * agg[0]
    mean_tt = k0 / nt + (nt - 1) / nt * agg[1]
    return mean_ss + mean_tt - 2.0 * agg[2]


# --- linear-time MMD --------------------------------------------------------------

def sq_dist(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def multi_kernel(a: Column, b: Column, beta: Column | float, multipliers=None) -> Column:
    multipliers = multipliers or KERNEL_MULTIPLIERS
    d2 = sq_dist(a, b)
    beta_c = beta if isinstance(beta, Column) else F.lit(beta)
    total = F.lit(0.0)
    for m in multipliers:
        total = total + F.exp(-d2 / (F.lit(m) * beta_c))
    return total


def successor_pairs(rows: DataFrame, n: int) -> DataFrame:
    """For i < n: s_i, s_j, t_i, t_j with j = (i + 1) mod n, rows ordered by vec_id."""
    idx = dense_index(rows, order=["vec_id"], keys=["side"], name="i").filter(F.col("i") < n)
    s = idx.filter(F.col("side") == "S").select("i", F.col("features").alias("si"))
    t = idx.filter(F.col("side") == "T").select("i", F.col("features").alias("ti"))
    s_next = s.select(F.pmod(F.col("i") - 1, F.lit(n)).alias("i"), F.col("si").alias("sj"))
    t_next = t.select(F.pmod(F.col("i") - 1, F.lit(n)).alias("i"), F.col("ti").alias("tj"))
    return s.join(s_next, "i").join(t, "i").join(t_next, "i")


def first_rows(rows: DataFrame, n: int) -> DataFrame:
    idx = dense_index(rows, order=["vec_id"], keys=["side"], name="i")
    return idx.filter(F.col("i") < n).drop("i")


def class_centres(rows: DataFrame) -> DataFrame:
    """Mean vector per label (one row per class)."""
    dims = rows.select("label", F.posexplode("features").alias("i", "v"))
    per = dims.groupBy("label", "i").agg(F.avg("v").alias("v"))
    return per.groupBy("label").agg(F.array_sort(F.collect_list(F.struct("i", "v"))).alias("_iv")).select(
        "label", F.transform("_iv", lambda s: s["v"]).alias("centre"))


def class_within_spread(rows: DataFrame) -> float:
    """Mean over rows of |x - centre of its class|^2."""
    centres = class_centres(rows)
    # One row per class (labels 0-5), so the broadcast side is bounded.
    joined = rows.join(F.broadcast(centres), "label")
    return float(joined.agg(F.avg(sq_dist(F.col("features"), F.col("centre")))).collect()[0][0])


def with_uniform(df: DataFrame, seed: int, key: str = "vec_id") -> DataFrame:
    return df.withColumn("_u", uniform(seed, F.col(key)))
