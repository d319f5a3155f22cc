"""Workload metrics: wait, bounded slowdown, core-hours, utilisation, expansion.

Site constants (node count, cores per node, period length) come from a small
fixed-size site table, joined after the per-dataset aggregate so the join
touches one row per dataset, never the job rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walltrace.functions.calendar import utc_date
from walltrace.operators.common import distinct_rows, site_of

# Runtime floor of the bounded slowdown, in seconds.
BSLD_TAU = 10


def _wait():
    return F.col("start_time") - F.col("qtime")


def _bsld(tau: int = BSLD_TAU):
    run = F.col("used_walltime")
    wait = _wait()
    ok = run.isNotNull() & wait.isNotNull()
    return F.when(ok, F.greatest((wait + run) / F.greatest(run, F.lit(tau)).cast("double"), F.lit(1.0)))


def queue_wait_profile(jobs: DataFrame, tau: int = BSLD_TAU) -> DataFrame:
    """Jobs, mean wait, mean bounded slowdown and under-request share per (dataset, queue)."""
    over = F.col("used_walltime") > F.col("req_walltime")
    return (jobs.groupBy("dataset", "queue")
            .agg(F.count(F.lit(1)).alias("jobs"),
                 F.avg(_wait()).alias("avg_wait"),
                 F.avg(_bsld(tau)).alias("avg_bsld"),
                 (F.count_if(over) / F.count(F.lit(1))).alias("underpred_share")))


def workload_metrics_report(jobs: DataFrame, sites: DataFrame, tau: int = BSLD_TAU) -> DataFrame:
    """One metrics row per dataset, utilisation against the site's capacity."""
    run = F.col("used_walltime")
    used_cs = F.coalesce(F.col("used_ncpus") * run, F.lit(0))
    host_wide = (~F.coalesce(F.col("queue").contains("share"), F.lit(False))
                 & F.coalesce(F.col("req_place").contains("host"), F.lit(False)))
    denom = F.col("used_ncpus") * run
    expansion = F.when(denom > 0, F.col("req_ncpus") * (F.col("end_time") - F.col("ctime")) / denom)
    per = jobs.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.avg(_wait()).alias("avg_wait"),
        F.avg(_bsld(tau)).alias("avg_bsld"),
        F.sum(used_cs).alias("_used_cs"),
        F.sum(F.when(host_wide, F.coalesce(F.col("req_nodect") * F.col("req_walltime"), F.lit(0)))
              .otherwise(F.lit(0))).alias("_req_node_s"),
        F.sum(F.when(~host_wide, F.coalesce(F.col("sel_ncpus") * F.col("req_walltime"), F.lit(0.0)))
              .otherwise(F.lit(0.0))).alias("_req_sel_cs"),
        F.avg(expansion).alias("avg_expansion"),
        F.count_if(~F.coalesce(denom > 0, F.lit(False))).alias("expansion_skipped"))
    per = per.withColumn("site", site_of(F.col("dataset")))
    site = sites.select("site", F.col("node_count").alias("N"), F.col("cores_per_node").alias("C"),
                        F.col("period_hours").alias("H"))
    # The site table is fixed-size (one row per site), so broadcasting it is bounded.
    joined = per.join(F.broadcast(site), "site", "left")
    used_h = F.col("_used_cs") / F.lit(3600.0)
    req_h = (F.col("_req_node_s") * F.col("C") + F.col("_req_sel_cs")) / F.lit(3600.0)
    cap = F.col("N") * F.col("C") * F.col("H")
    return joined.select(
        "dataset", F.col("jobs").cast("bigint").alias("jobs"), "avg_wait", "avg_bsld",
        used_h.cast("double").alias("used_core_hours"),
        req_h.cast("double").alias("requested_core_hours"),
        F.try_divide(100.0 * used_h, cap).alias("used_pct"),
        F.try_divide(100.0 * req_h, cap).alias("requested_pct"),
        F.when(req_h != 0, 100.0 * used_h / req_h).alias("used_of_requested_pct"),
        "avg_expansion", F.col("expansion_skipped").cast("bigint").alias("expansion_skipped"))


def daily_utilization(jobs: DataFrame, sites: DataFrame) -> DataFrame:
    """Core-hours used per site and UTC day against the site's daily capacity.

    A job is cut at UTC midnights; each piece adds used_ncpus x seconds / 3600
    to its day.  The explode is bounded by the job's length in days.
    """
    rows = distinct_rows(jobs, ["dataset", "start_time", "end_time", "used_ncpus"])
    ok = (F.col("end_time") > F.col("start_time")) & F.col("used_ncpus").isNotNull()
    first_day = F.floor(F.col("start_time") / 86400)
    last_day = F.floor((F.col("end_time") - 1) / 86400)
    pieces = (rows.filter(ok)
              .select(site_of(F.col("dataset")).alias("site"), "start_time", "end_time", "used_ncpus",
                      F.explode(F.sequence(first_day, last_day)).alias("_day")))
    lo = F.greatest(F.col("start_time"), F.col("_day") * 86400)
    hi = F.least(F.col("end_time"), (F.col("_day") + 1) * 86400)
    per_day = (pieces.select("site", "_day", (F.col("used_ncpus") * (hi - lo)).alias("_cs"))
               .groupBy("site", "_day").agg(F.sum("_cs").alias("_cs"))
               .filter(F.col("_cs") > 0))
    site = sites.select("site", (F.col("node_count") * F.col("cores_per_node") * 24.0).alias("cap"))
    return (per_day.join(F.broadcast(site), "site", "left")
            .select("site", utc_date(F.col("_day") * 86400).alias("day"),
                    (F.col("_cs") / F.lit(3600.0)).alias("used_core_hours"),
                    F.col("cap").cast("double").alias("capacity_core_hours"),
                    F.try_divide(100.0 * F.col("_cs") / F.lit(3600.0), F.col("cap")).alias("pct")))
