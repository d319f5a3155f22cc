"""Jobs over the parsed job table (job_history) and the archive workloads.

Each function takes a SparkSession and the folder holding the input tables and
returns the result DataFrame.  Jobs that publish a table write it under a fresh
run folder of the shared output root and return the table read back, so the
caller's lineage starts at the written files.
"""

from __future__ import annotations

import json
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walltrace.functions.calendar import calendar_columns
from walltrace.operators import advice, archive, forecast, history, jobs as job_ops, metrics, nodes, reports, tables as table_ops
from walltrace.session import new_run_dir
from walltrace.sources import csv_files, tables

log = logging.getLogger(__name__)


def _jobs(spark: SparkSession, base: str) -> DataFrame:
    return tables.job_history(spark, base)


# --- per-job columns -------------------------------------------------------

def walltime_error(spark: SparkSession, base: str) -> DataFrame:
    """Gap between requested and used walltime per job, and queue wait."""
    return job_ops.walltime_error(_jobs(spark, base))


def error_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Walltime error relative to the request and to the real runtime."""
    return job_ops.error_ratios(_jobs(spark, base))


def calendar_features(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """Calendar parts of each job's creation time."""
    return job_ops.calendar_features(_jobs(spark, base), tz)


def label_error_class(spark: SparkSession, base: str) -> DataFrame:
    """Six-way and binary walltime-error class of each job."""
    return job_ops.label_error_class(_jobs(spark, base))


def label_archive_jobs(spark: SparkSession, base: str) -> DataFrame:
    """Error class of every archive-workload job."""
    return job_ops.label_archive_jobs(tables.archive_jobs(spark, base))


# --- breakdowns and profiles ------------------------------------------------

def error_breakdown(spark: SparkSession, base: str, feature: str = "queue") -> DataFrame:
    """Flagship: jobs and share per error bin for each value of a feature."""
    return reports.error_breakdown(_jobs(spark, base), feature)


def error_breakdown_by_period(spark: SparkSession, base: str) -> DataFrame:
    """Error bins per queue across consecutive periods of each site."""
    return reports.error_breakdown_by_period(_jobs(spark, base))


def error_breakdown_two_level(spark: SparkSession, base: str) -> DataFrame:
    """Error bins per user within each account."""
    return reports.error_breakdown_two_level(_jobs(spark, base))


def contribution_shares(spark: SparkSession, base: str) -> DataFrame:
    """Account shares of each dataset's jobs with a Rest row."""
    return reports.contribution_shares(_jobs(spark, base))


def overall_distribution(spark: SparkSession, base: str, measure: str = "err_h") -> DataFrame:
    """Jobs per right-closed bin of a measure."""
    return reports.overall_distribution(_jobs(spark, base), measure)


def group_profile(spark: SparkSession, base: str, group: str = "user_name") -> DataFrame:
    """Job count and mean error per user or account."""
    return reports.group_profile(_jobs(spark, base), group)


def jobs_per_user_stats(spark: SparkSession, base: str) -> DataFrame:
    """Distribution summary of jobs per user."""
    return reports.jobs_per_user_stats(_jobs(spark, base))


def jobs_per_user_histogram(spark: SparkSession, base: str, trim: int = 100) -> DataFrame:
    """Histogram of jobs per user after trimming both ends."""
    return reports.jobs_per_user_histogram(_jobs(spark, base), trim)


def archive_error_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Error bins per queue number of each archive workload."""
    return reports.archive_error_breakdown(tables.archive_jobs(spark, base))


def user_error_drift(spark: SparkSession, base: str) -> DataFrame:
    """Month-over-month change of each user's error-class mix."""
    return reports.user_error_drift(_jobs(spark, base))


# --- top users ----------------------------------------------------------------

def top_users(spark: SparkSession, base: str, k: int = 10, criterion: str | None = None) -> DataFrame:
    """Users with the most jobs per dataset, ties at the cut kept."""
    out = reports.top_users(_jobs(spark, base), k, criterion)
    measure = "jobs" if criterion in (None, "jobs") else criterion
    return out.select("dataset", "user_name", F.col(measure).alias(measure), "rank")


def top_user_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Right-closed error bins of each top user."""
    return reports.top_user_breakdown(_jobs(spark, base))


def top_user_contribution(spark: SparkSession, base: str) -> DataFrame:
    """Used hours of the top users plus a Rest row."""
    return reports.top_user_contribution(_jobs(spark, base))


def top_user_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of jobs and used hours held by the top users."""
    return reports.top_user_coverage(_jobs(spark, base))


def top_groups_two_measures(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Users ranked by scaled job count times scaled mean error."""
    return reports.top_groups_two_measures(_jobs(spark, base), n)


def wasted_core_hours_by_account(spark: SparkSession, base: str) -> DataFrame:
    """Accounts leaving most requested core-hours unused."""
    return reports.wasted_core_hours_by_account(_jobs(spark, base))


# --- metrics --------------------------------------------------------------------

def queue_wait_profile(spark: SparkSession, base: str) -> DataFrame:
    """Wait, slowdown and under-request share per queue."""
    return metrics.queue_wait_profile(_jobs(spark, base))


def workload_metrics_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per-dataset workload metrics, written as one row per dataset."""
    out = metrics.workload_metrics_report(_jobs(spark, base), tables.site_params(spark, base))
    path = out_dir or new_run_dir(spark, "workload_metrics_report")
    out.write.mode("overwrite").parquet(f"{path}/metrics")
    return spark.read.parquet(f"{path}/metrics")


def daily_utilization(spark: SparkSession, base: str) -> DataFrame:
    """Used core-hours per site and UTC day against capacity."""
    return metrics.daily_utilization(_jobs(spark, base), tables.site_params(spark, base))


# --- history ----------------------------------------------------------------------

def build_user_history(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per-user history features, written partitioned by dataset."""
    out = history.build_user_history(_jobs(spark, base))
    path = out_dir or new_run_dir(spark, "build_user_history")
    out.write.mode("overwrite").partitionBy("dataset").parquet(f"{path}/history")
    back = spark.read.parquet(f"{path}/history")
    return back.select(*out.columns)


def build_resource_history(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per-user history of every requested resource, written partitioned by dataset."""
    out = history.build_resource_history(_jobs(spark, base))
    path = out_dir or new_run_dir(spark, "build_resource_history")
    out.write.mode("overwrite").partitionBy("dataset").parquet(f"{path}/history")
    return spark.read.schema(out.schema).parquet(f"{path}/history").select(*out.columns)


def longest_concurrent_job(spark: SparkSession, base: str) -> DataFrame:
    """Longest runtime among each job's concurrent earlier jobs."""
    return history.longest_concurrent_job(_jobs(spark, base))


def backtest_runtime_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Would forecasts from recently finished jobs beat the requested walltimes?"""
    return forecast.backtest_runtime_forecast(_jobs(spark, base))


def wait_time_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Mean queue wait and walltime error per site and hour of day."""
    return advice.wait_time_by_hour(_jobs(spark, base))


def recommend_walltimes(spark: SparkSession, base: str) -> DataFrame:
    """The walltime each user should request for each family of jobs."""
    return advice.recommend_walltimes(_jobs(spark, base))


def node_usage_profile(spark: SparkSession, base: str) -> DataFrame:
    """Jobs, failures and hours in use of every compute node."""
    return nodes.node_usage_profile(_jobs(spark, base))


# --- whole tables -----------------------------------------------------------------

def clean_job_tables(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned job table, written partitioned by dataset, with a row-count report."""
    jobs = _jobs(spark, base)
    cleaned = table_ops.clean_job_tables(jobs)
    path = out_dir or new_run_dir(spark, "clean_job_tables")
    cleaned.write.mode("overwrite").partitionBy("dataset").parquet(f"{path}/jobs")
    back = spark.read.parquet(f"{path}/jobs").select(*cleaned.columns)
    before = jobs.groupBy("dataset").agg(F.count(F.lit(1)).alias("rows_before"))
    after = back.groupBy("dataset").agg(F.count(F.lit(1)).alias("rows_after"))
    report = before.join(after, "dataset", "left").fillna(0, subset=["rows_after"])
    report.write.mode("overwrite").parquet(f"{path}/row_counts")
    log.info("clean_job_tables row counts: %s",
             json.dumps([r.asDict() for r in spark.read.parquet(f"{path}/row_counts").collect()]))
    return back


def import_job_csvs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """A folder of job CSV files, one per dataset -> one job table, written partitioned by dataset."""
    columns = T.StructType([f for f in tables.JOB_HISTORY_SCHEMA.fields if f.name != "extra"])
    jobs = table_ops.align_schemas(csv_files.csv_tables(spark, folder), columns)
    path = out_dir or new_run_dir(spark, "import_job_csvs")
    jobs.write.mode("overwrite").partitionBy("dataset").parquet(f"{path}/jobs")
    return spark.read.schema(columns).parquet(f"{path}/jobs").select(*columns.names)


def split_jobs_by_week(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write each dataset's jobs under its week of month; summarise what was written."""
    jobs = _jobs(spark, base)
    week = calendar_columns(F.col("ctime"), "UTC")["week_month"]
    path = out_dir or new_run_dir(spark, "split_jobs_by_week")
    (jobs.withColumn("week_month", week)
     .write.mode("overwrite").partitionBy("dataset", "week_month").parquet(f"{path}/weeks"))
    back = spark.read.parquet(f"{path}/weeks")
    return (back.groupBy("dataset", F.col("week_month").cast("int").alias("week_month"))
            .agg(F.count(F.lit(1)).alias("jobs"), F.min("ctime").alias("first_ctime"),
                 F.max("ctime").alias("last_ctime")))


def write_labelled_training_sets(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the full labelled table and the training table without outcomes."""
    jobs = _jobs(spark, base)
    labelled = job_ops.two_hour_labels(jobs)
    full_cols = ["label"] + jobs.columns + ["err_s"]
    train_cols = ["label"] + [c for c in jobs.columns if not c.startswith("used_")]
    path = out_dir or new_run_dir(spark, "write_labelled_training_sets")
    labelled.select(*full_cols).write.mode("overwrite").parquet(f"{path}/full")
    full = spark.read.parquet(f"{path}/full")
    full.select(*train_cols).write.mode("overwrite").parquet(f"{path}/training")
    return full.select("dataset", "job_id", "run_count", "err_s", "label")


def keep_top_users(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """All jobs of the k busiest users of each dataset."""
    return table_ops.keep_top_users(_jobs(spark, base), k)


def keep_active_users(spark: SparkSession, base: str, min_jobs: int = 100) -> DataFrame:
    """All jobs of users with more than ``min_jobs`` jobs in a dataset."""
    return table_ops.keep_active_users(_jobs(spark, base), min_jobs)


def _newest_version(spark: SparkSession, path: str) -> int | None:
    """The greatest version in a folder of ``version=N`` tables; None if there is no such folder."""
    try:
        return spark.read.parquet(path).agg(F.max("version")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def export_workload_archive(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Each site's job history as a nameless workload in the archives' form, one table per workload."""
    out = archive.export_workload_archive(_jobs(spark, base))
    path = out_dir or new_run_dir(spark, "export_workload_archive")
    out.write.mode("overwrite").partitionBy("workload").parquet(f"{path}/workloads")
    return spark.read.schema(out.schema).parquet(f"{path}/workloads").select(*out.columns)


def upsert_job_table(spark: SparkSession, base: str, out_dir: str | None = None,
                     batches: list[DataFrame] | None = None) -> DataFrame:
    """Merge job records into a current-state table keyed by (site, job_id).

    Each merge reads the newest version of the state table in ``out_dir`` and
    writes the next; earlier versions stay.  The returned table is the last
    version.  ``batches`` defaults to the whole job table as one batch.
    """
    path = out_dir or new_run_dir(spark, "upsert_job_table")
    batches = batches if batches is not None else [_jobs(spark, base)]
    version = _newest_version(spark, f"{path}/state")
    current = None if version is None else spark.read.parquet(f"{path}/state/version={version}")
    for batch in batches:
        version = 0 if version is None else version + 1
        table_ops.merge_job_state(current, batch).write.parquet(f"{path}/state/version={version}")
        current = spark.read.parquet(f"{path}/state/version={version}")
    return table_ops.job_state_view(current)
