"""Hand-worked cases and brute-force checks of the operators."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from walltrace.functions.errors import error_bin, error_class, two_hour_class
from walltrace.operators import prep, shift


def test_bin_edges(spark):
    errs = [-0.01, 0.0, 0.25, 1.0, 2.0, 3.0, 7.0, 11.0]
    df = spark.createDataFrame([(e,) for e in errs], "e double")
    rows = df.select("e", error_class(F.col("e")).alias("c"), error_bin(F.col("e"), "left").alias("l"),
                     error_bin(F.col("e"), "right").alias("r"), two_hour_class(F.col("e")).alias("t")).collect()
    got = {r["e"]: (r["c"], r["l"], r["r"], r["t"]) for r in rows}
    assert got[-0.01] == (0, "underpred", "underpred", 0)
    assert got[0.0] == (1, "0-15min", "0-15min", 1)
    assert got[0.25] == (2, "15min-1h", "0-15min", 1)
    assert got[1.0] == (3, "1h-3h", "15min-1h", 1)
    assert got[2.0] == (3, "1h-3h", "1h-3h", 1)
    assert got[3.0] == (4, "3h-7h", "1h-3h", 2)
    assert got[7.0] == (5, ">=7h", "3h-7h", 4)
    assert got[11.0] == (5, ">=7h", ">=7h", 5)


# Made-up accounting lines for the test: one good job, one quoted account, one
# array job, one unbalanced quote and one without used walltime.
LINES = [
    "04/01/2019 00:00:00;Q;101.srv;queue=regular",
    "04/01/2019 01:10:00;E;101.srv;user=u1 account=\"PROJ 1\" queue=regular ctime=1554076800 "
    "qtime=1554076800 etime=1554076860 start=1554077400 end=1554081000 exec_host=n1/0*36+n2/0*36 "
    "exec_vnode=(n1:ncpus=36)+(n2:ncpus=36) Resource_List.ncpus=72 Resource_List.nodect=2 "
    "Resource_List.place=scatter:exclhost Resource_List.select=2:ncpus=36:mem=4GB "
    "Resource_List.walltime=02:00:00 session=7 Exit_status=0 resources_used.cput=70:00:00 "
    "resources_used.mem=2048kb resources_used.ncpus=72 resources_used.walltime=01:00:00 run_count=1 "
    "queue=ignored\r",
    "04/01/2019 01:20:00;E;102[3].srv;user=u1 queue=regular Resource_List.walltime=01:00:00 "
    "resources_used.walltime=00:10:00 resources_used.cput=00:10:00 run_count=1",
    "04/01/2019 01:30:00;E;103.srv;user=u1 jobname=\"open queue=regular Resource_List.walltime=01:00:00 "
    "resources_used.walltime=00:10:00 resources_used.cput=00:10:00 run_count=1",
    "04/01/2019 01:40:00;E;104.srv;user=u1 queue=regular Resource_List.walltime=01:00:00 "
    "resources_used.cput=00:10:00 run_count=1",
    "",
]


@pytest.fixture(scope="module")
def made_up_lines(spark):
    rows = [("site/s00/20190401", i + 1, v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, "log_file string, line_no bigint, value string")


def _vectors(spark, rng, n=40, m=30, d=5):
    s = rng.normal(size=(n, d))
    t = rng.normal(loc=0.5, scale=1.5, size=(m, d))
    rows = [("S", i, list(map(float, v)), int(i % 3)) for i, v in enumerate(s)]
    rows += [("T", 1000 + i, list(map(float, v)), int(i % 3)) for i, v in enumerate(t)]
    df = spark.createDataFrame(rows, "side string, vec_id bigint, features array<double>, label int")
    return df, s, t


def _kernel(a, b, beta):
    d2 = ((a[:, None, :] - b[None, :, :]) ** 2).sum(-1)
    return sum(np.exp(-d2 / (m * beta)) for m in shift.KERNEL_MULTIPLIERS)


def test_shift_statistics_match_brute_force(spark):
    rng = np.random.default_rng(1)
    df, s, t = _vectors(spark, rng)
    m = shift.side_moments(df)
    assert np.isclose(shift.mmd_linear_value(m["S"], m["T"]), ((s.mean(0) - t.mean(0)) ** 2).sum())
    p = np.vstack([s, t])
    n = len(p)
    d2 = ((p[:, None, :] - p[None, :, :]) ** 2).sum(-1)
    _, beta = shift.pooled_bandwidth([m["S"], m["T"]])
    assert np.isclose(beta, d2.sum() / (n * n - n))
    cs = (s - s.mean(0)).T @ (s - s.mean(0)) / len(s)
    ct = (t - t.mean(0)).T @ (t - t.mean(0)) / len(t)
    assert np.isclose(shift.coral_value(m["S"], m["T"]), ((cs - ct) ** 2).mean())
    exact = _kernel(s, s, beta).mean() + _kernel(t, t, beta).mean() - 2 * _kernel(s, t, beta).mean()
    got = shift.mmd_rbf_value(df, beta, len(s), len(t), block_rows=16)
    assert np.isclose(got, exact)


def test_mmd_of_a_set_with_itself_is_zero(spark):
    rng = np.random.default_rng(2)
    df, _, _ = _vectors(spark, rng)
    same = df.filter("side = 'S'").unionByName(df.filter("side = 'S'").withColumn("side", F.lit("T")))
    m = shift.side_moments(same)
    _, beta = shift.pooled_bandwidth([m["S"], m["T"]])
    assert abs(shift.mmd_rbf_value(same, beta, m["S"]["n"], m["T"]["n"])) < 1e-9
    assert abs(shift.coral_value(m["S"], m["T"])) < 1e-12


def test_split_is_repeatable_and_complete(spark, sf001):
    from walltrace.plans import shift as shift_plans
    a = shift_plans.split_train_eval(spark, sf001)
    b = shift_plans.split_train_eval(spark, sf001).repartition(7)
    key = ["dataset", "job_id", "run_count", "side"]
    assert a.select(*key).exceptAll(b.select(*key)).count() == 0
    assert a.count() == spark.read.parquet(f"{sf001}/job_history.parquet").count()


def test_sample_batches_distinct_and_sized(spark):
    rows = spark.range(500).withColumnRenamed("id", "vec_id")
    draws = prep.sample_batches(rows, "vec_id", batch=64, draws=20, seed=3)
    counts = draws.groupBy("draw_id").agg(F.count("*").alias("n"), F.count_distinct("vec_id").alias("d")).collect()
    assert len(counts) == 20
    assert all(r["n"] == 64 and r["d"] == 64 for r in counts)
    again = prep.sample_batches(rows, "vec_id", batch=64, draws=20, seed=3)
    assert draws.exceptAll(again).count() == 0


def test_balance_classes_sizes(spark):
    rows = spark.createDataFrame([(i, 0 if i < 10 else (1 if i < 14 else 2)) for i in range(16)],
                                 "vec_id bigint, label int")
    out = prep.balance_classes(rows, "label", "vec_id", seed=1)
    sizes = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    assert sizes == {0: 10, 1: 10, 2: 10}
