"""Every job with reference SQL returns the same rows as that SQL (sf0.01)."""

import pytest

from helpers import assert_same_rows, duck
from walltrace.plans import jobs
from walltrace.plans.oracles import reference_sql

SQL = reference_sql()


def test_history_concurrency_matches_theta_join(spark, sf001):
    df = jobs.build_user_history(spark, sf001).select("dataset", "job_id", "run_count", "cur_run_job",
                                                      "cur_run_time", "occupied_ncpus")
    cols, expected = duck(sf001, SQL["build_user_history_concurrency"])
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)
