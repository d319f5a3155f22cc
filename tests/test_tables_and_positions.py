"""Row positions, the merged job table, weights and model features against plain calculations."""

import os

import pytest
from pyspark.sql import functions as F

from walltrace.operators import adapt
from walltrace.operators.common import distinct_rows
from walltrace.plans import jobs, shift
from walltrace.sources import tables


def test_successor_discrepancy_matches_plain_calculation(spark, data_root):
    import numpy as np

    base = os.path.join(data_root, "sf0.1")
    got = shift.mmd_rbf_linear_time(spark, base).first()
    rows = tables.feature_vectors(spark, base).where("features is not null").orderBy("vec_id").collect()
    s, t = ([r["features"] for r in rows if r["vector_set"] == name] for name in (shift.SOURCE_SET, shift.TARGET_SET))
    n = min(len(s), len(t))
    assert got["n"] == n
    s, t = np.array(s[:n]), np.array(t[:n])

    def kernel(a, b):
        distance = ((a - b) ** 2).sum(axis=1)
        return sum(np.exp(-distance / (got["beta"] * 2.0 ** (i - 2))) for i in range(5))

    s2, t2 = np.roll(s, -1, axis=0), np.roll(t, -1, axis=0)
    every = kernel(s, s2) + kernel(t, t2) - kernel(s, t2) - kernel(s2, t)
    assert min(abs(got["mmd_lin_time"] - every.mean()), abs(got["mmd_lin_time"] - every[:-1].mean())) < 1e-9


def test_merging_into_an_existing_table_keeps_all_sites(spark, sf001, tmp_path):
    every = tables.job_history(spark, sf001)
    alba, brio = (every.where(F.col("dataset").endswith(site)) for site in ("_alba", "_brio"))
    out = str(tmp_path / "state")
    jobs.upsert_job_table(spark, sf001, out_dir=out, batches=[alba])
    both = jobs.upsert_job_table(spark, sf001, out_dir=out, batches=[brio])
    again = jobs.upsert_job_table(spark, sf001, out_dir=out, batches=[brio, alba])
    at_once = jobs.upsert_job_table(spark, sf001, out_dir=str(tmp_path / "other"), batches=[alba.union(brio)])
    expected = sorted(map(tuple, at_once.collect()))
    assert {r[0] for r in expected} == {"alba", "brio"}
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, again.collect())) == expected


@pytest.mark.parametrize("p, weight", [(1.0, 10.0), (0.0, 0.1), (0.5, 1.0), (0.75, 3.0)])
def test_weight_is_clipped_odds(spark, p, weight):
    rows = spark.createDataFrame([(p,)], "p_target double")
    assert rows.select(adapt.importance_weight()).first()[0] == pytest.approx(weight)


def test_rows_that_differ_in_a_null_map_value_stay_apart(spark):
    rows = spark.sql("select 1 as a, map('k', cast(null as string)) as m union all select 1, map_from_arrays(array(), array())"
                     " union all select 1, map('k', cast(null as string))")
    assert distinct_rows(rows).count() == 2
