"""Weekly error-class predictions: only what was known by Monday counts."""

from collections import Counter

from pyspark.sql import functions as F

from walltrace.operators import weekly
from walltrace.sources import tables


def shares(job, known):
    """Class shares of a job, straight from the jobs known by then."""
    p = [1 / 6] * 6
    for i in range(len(weekly.GROUPS)):
        seen = Counter(k["label"] for k in known if k[f"group_{i}"] == job[f"group_{i}"])
        p = [(seen[c] + weekly.PRIOR_JOBS * p[c]) / (sum(seen.values()) + weekly.PRIOR_JOBS) for c in range(6)]
    return p


def test_later_records_change_nothing(spark, sf001):
    history = tables.job_history(spark, sf001)
    week = 2776  # begins 2023-03-20
    monday = weekly.FIRST_MONDAY + week * weekly.WEEK_SECONDS
    changed = history.withColumn("used_walltime", F.when(F.col("record_time") >= monday, 1).otherwise(F.col("used_walltime")))

    def predicted(table):
        jobs = weekly.labelled_jobs(table)
        out = weekly.predict_weeks(jobs, weekly.weekly_models(jobs)).where(F.col("week") == weekly.week_date(F.lit(week)))
        return sorted(map(tuple, out.select("site", "job_id", "run_count", "prediction").distinct().collect()))

    before = predicted(history)
    assert before and before == predicted(changed)
