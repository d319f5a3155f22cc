"""What users can do about walltime errors: when queues are slow, and what to request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walltrace.operators.common import distinct_rows, site_of

# A recommended walltime covers this share of a family's past jobs.
COVERED = 0.95


def wait_time_by_hour(jobs: DataFrame) -> DataFrame:
    """Per site and UTC hour of creation, over all months: jobs, mean queue wait and mean walltime error in hours."""
    hour = F.floor(F.pmod("ctime", F.lit(86_400)) / 3600).cast("int")
    return jobs.groupBy(site_of(F.col("dataset")).alias("site"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("jobs"), F.avg(F.col("start_time") - F.col("qtime")).alias("avg_wait"),
        F.avg((F.col("req_walltime") - F.col("used_walltime")) / 3600).alias("avg_err_h"))


def recommend_walltimes(jobs: DataFrame, covered: float = COVERED) -> DataFrame:
    """Per site, user and family of similarly named jobs, the walltime to request and the core-hours it would free.

    Names that differ only in their numbers are a family.  ``limit_jobs`` ran into
    their limit, so their full runtime isn't known.  The percentile is exact;
    Spark counts equal runtimes before the shuffle.
    """
    rows = distinct_rows(jobs, ["dataset", "user_name", "extra", "req_walltime", "used_walltime", "used_ncpus"])
    family = F.regexp_replace(F.coalesce(F.col("extra")["jobname"], F.lit("")), "[0-9]+", "#")
    used, cores = F.col("used_walltime"), F.coalesce("used_ncpus", F.lit(0))
    totals = rows.groupBy(site_of(F.col("dataset")).alias("site"), "user_name", family.alias("family")).agg(
        F.count(F.lit(1)).alias("jobs"), F.expr(f"percentile_disc({covered}) WITHIN GROUP (ORDER BY used_walltime)").cast("long").alias("advised_s"),
        F.count_if(used >= F.col("req_walltime")).alias("limit_jobs"), F.avg("req_walltime").alias("avg_request_s"),
        F.sum(F.col("req_walltime") * cores).alias("requested"), F.sum(cores).alias("cores"))
    freed = (F.col("requested") - F.col("advised_s") * F.col("cores")) / 3600
    return totals.select("site", "user_name", "family", "jobs", "advised_s", "limit_jobs", "avg_request_s", freed.alias("freed_core_hours"))
