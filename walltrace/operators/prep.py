"""Training-set preparation: codes, scaling, splits, batch draws and class balance.

Randomness is a pure function of a seed and row keys (xxhash64), so every
result is the same under any partitioning, row order or task retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walltrace.operators.indexing import dense_index

# Text columns coded as model features.
CODED_COLUMNS = ["user_name", "account", "queue", "req_place"]

# Numeric request columns z-scored within each dataset.
SCALED_COLUMNS = ["req_walltime", "req_ncpus", "req_nodect", "qtime"]

# Requested-resource columns summed into req_total.
REQUEST_COLUMNS = ["req_walltime", "req_cput", "req_pcput", "req_nodect", "req_ncpus",
                   "req_mpiprocs", "req_mem"]

_UNIT = float(1 << 52)


def uniform(seed: int, *cols: Column) -> Column:
    """A value in [0, 1) fixed by the seed and the given columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 52)).cast("double") / _UNIT


def encode_categoricals(jobs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One dictionary (column_name, value, code) over all rows; codes in binary value order."""
    columns = columns or CODED_COLUMNS
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    values = (jobs.select(F.expr(f"stack({len(columns)}, {pairs}) as (column_name, value)"))
              .filter(F.col("value").isNotNull()).distinct())
    coded = dense_index(values, order=["value"], keys=["column_name"], name="code")
    return coded.select("column_name", "value", F.col("code").cast("int").alias("code"))


def apply_codes(df: DataFrame, dictionary: DataFrame, columns: list[str] | None = None,
                suffix: str = "_code") -> DataFrame:
    """Replace text columns by their dictionary codes (-1 for null or unseen)."""
    columns = columns or CODED_COLUMNS
    out = df
    for c in columns:
        d = dictionary.filter(F.col("column_name") == c).select(
            F.col("value").alias(c), F.col("code").alias(c + suffix))
        out = out.join(d, c, "left").withColumn(c + suffix, F.coalesce(F.col(c + suffix), F.lit(-1)))
    return out


def dataset_moments(df: DataFrame, columns: list[str], by: str = "dataset") -> DataFrame:
    """Mean and population std of each column per group."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"_mean_{c}"), F.stddev_pop(c).alias(f"_std_{c}")]
    return df.groupBy(by).agg(*aggs)


def standardize(df: DataFrame, columns: list[str] | None = None, by: str = "dataset",
                prefix: str = "z_") -> DataFrame:
    """z-score columns within each group with the population std; std 0 gives 0."""
    columns = columns or SCALED_COLUMNS
    moments = dataset_moments(df, columns, by)
    # One row per group: bounded by the number of datasets, not by rows.
    out = df.join(F.broadcast(moments), by, "left")
    for c in columns:
        mean, std = F.col(f"_mean_{c}"), F.col(f"_std_{c}")
        out = out.withColumn(prefix + c, F.when(F.col(c).isNull(), F.lit(None))
                             .when(std == 0, F.lit(0.0)).otherwise((F.col(c) - mean) / std))
    return out.drop(*[f"_mean_{c}" for c in columns], *[f"_std_{c}" for c in columns])


def total_requested(columns: list[str] | None = None) -> Column:
    columns = columns or REQUEST_COLUMNS
    total = F.lit(0.0)
    for c in columns:
        total = total + F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return total


def split_side(keys: list[str], fraction: float = 0.5, seed: int = 0) -> Column:
    """'train' or 'eval', fixed by the seed and the row's key columns."""
    u = uniform(seed, *[F.col(k) for k in keys])
    return F.when(u < fraction, F.lit("train")).otherwise(F.lit("eval"))


def sample_batches(rows: DataFrame, key: str = "vec_id", batch: int = 64, draws: int = 100,
                   seed: int = 0) -> DataFrame:
    """Seeded draws of ``batch`` distinct rows each (fewer only if fewer rows exist).

    Every row gets an independent uniform value per draw; a draw takes the
    ``batch`` smallest.  To avoid materialising rows x draws, only values under
    a threshold are emitted (about four times the batch per draw); if any draw
    comes up short, the threshold is raised and the draws recomputed.
    """
    n = rows.count()
    want = min(batch, n)
    if want == 0:
        return rows.sparkSession.createDataFrame([], "draw_id int, " + f"{key} bigint")
    fraction = min(1.0, 4.0 * want / n + 64.0 / n)
    while True:
        hits = F.filter(F.sequence(F.lit(0), F.lit(draws - 1)),
                        lambda d: uniform(seed, d, F.col(key)) < fraction)
        cand = (rows.select(key, F.explode(hits).alias("draw_id"))
                .withColumn("_u", uniform(seed, F.col("draw_id"), F.col(key))))
        top = (cand.withColumn("_r", F.row_number().over(
            Window.partitionBy("draw_id").orderBy("_u", key)))
            .filter(F.col("_r") <= want).select(F.col("draw_id").cast("int").alias("draw_id"), key))
        if fraction >= 1.0:
            return top
        full_draws = top.groupBy("draw_id").count().filter(F.col("count") >= want).count()
        if full_draws == draws:
            return top
        fraction = min(1.0, fraction * 2)


def balance_classes(rows: DataFrame, label: str = "label", key: str = "vec_id", seed: int = 0) -> DataFrame:
    """Resample every class with replacement to the size of the largest class.

    Classes of the largest size are kept as they are.  The i-th draw of class c
    takes position hash(seed, c, i) mod size_c of the class (rows numbered by
    key), so draws are uniform, independent and reproducible.
    """
    sizes = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    biggest = sizes.agg(F.max("_n")).collect()[0][0]
    if biggest is None:
        return rows.select(key, label)
    indexed = dense_index(rows.select(key, label), order=[key], keys=[label], name="_pos")
    full = sizes.filter(F.col("_n") == biggest).select(label)
    keep = indexed.join(F.broadcast(full), label, "left_semi").select(key, label)
    draws = (sizes.filter(F.col("_n") < biggest)
             .select(label, "_n", F.explode(F.sequence(F.lit(0), F.lit(biggest - 1))).alias("_i"))
             .withColumn("_pos", F.pmod(F.xxhash64(F.lit(seed), F.col(label), F.col("_i")), F.col("_n"))))
    drawn = draws.join(indexed, [label, "_pos"]).select(key, label)
    return keep.unionByName(drawn)
