"""Job history as workloads without names, in the form of the public workload archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walltrace.operators.common import distinct_rows, site_of
from walltrace.operators.indexing import dense_index
from walltrace.sources.tables import ARCHIVE_SCHEMA

# What stands for a value that is missing or that the job history doesn't have.
MISSING = -1

JOB_ORDER = ["qtime", "job_id", "run_count", "record_time"]

# Archive column -> the name of a job that it replaces by a number.
NUMBERED = {"user_id": "user_name", "group_id": "extra['group']", "executable": "extra['jobname']", "queue_number": "queue"}


def number_names(jobs: DataFrame, names: list[str]) -> DataFrame:
    """Replace each of ``names`` by its number within the workload, from 1 in order of first use; null if missing.

    One aggregation finds the first job of every name of every kind.  The numbering
    is spread over tasks, as nearly every job may have a name of its own.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("kind"), F.col(n).alias("name")) for n in names]))
    firsts = (jobs.select("workload", "JobID", pairs.alias("_pair")).where(F.col("_pair.name").isNotNull())
              .groupBy("workload", "_pair.kind", "_pair.name").agg(F.min("JobID").alias("first")))
    numbers = dense_index(firsts, order=["first"], keys=["workload", "kind"], name="number")
    for n in names:
        mine = numbers.where(F.col("kind") == n).select("workload", F.col("name").alias(n), (F.col("number") + 1).alias(f"_number_{n}"))
        jobs = jobs.join(mine, ["workload", n], "left")
    return jobs.drop(*names).withColumnsRenamed({f"_number_{n}": n for n in names})


def export_workload_archive(jobs: DataFrame) -> DataFrame:
    """One row per distinct job record, in the columns of the archive workloads.

    A site is a workload.  Its jobs are numbered from 1 in the order in which they
    were queued, and times count from the first.  Users, groups, job names and
    queues become numbers.
    """
    ratio = F.when(F.col("used_ncpus") != 0, F.col("used_cput") / F.col("used_ncpus"))
    plain: dict[str, Column] = {
        "wait_time": F.when(F.col("start_time").isNotNull(), F.greatest(F.col("start_time") - F.col("qtime"), F.lit(0))),
        "run_time": F.col("used_walltime"),
        "allocated_procs": F.col("used_ncpus"),
        "avg_cpu_time": ratio,
        "used_memory": F.col("used_mem"),
        "requested_procs": F.col("req_ncpus"),
        "requested_time": F.col("req_walltime"),
        "requested_memory": F.col("req_mem"),
        "status": F.coalesce(F.col("exit_status") == 0, F.lit(False)).cast("long"),
    }
    needed = distinct_rows(jobs).select(site_of(F.col("dataset")).alias("workload"), *JOB_ORDER,
                                        *[c.alias(n) for n, c in plain.items()], *[F.expr(c).alias(n) for n, c in NUMBERED.items()])
    placed = dense_index(needed, order=JOB_ORDER, keys=["workload"], name="_place").withColumn("JobID", F.col("_place") + 1)
    # One row per workload.
    begins = placed.groupBy("workload").agg(F.min("qtime").alias("_begin"))
    numbered = number_names(placed, list(NUMBERED)).join(begins, "workload").withColumn("submit_time", F.col("qtime") - F.col("_begin"))
    given = set(numbered.columns)
    order = ["JobID", "workload", "submit_time", "wait_time", "run_time", "allocated_procs", "avg_cpu_time", "used_memory",
             "requested_procs", "requested_time", "requested_memory", "status", "user_id", "group_id", "executable",
             "queue_number", "partition_number", "preceding_job", "think_time"]

    def filled(name: str) -> Column:
        kind = ARCHIVE_SCHEMA[name].dataType
        value = F.coalesce(F.col(name).cast(kind), F.lit(MISSING).cast(kind)) if name in given else F.lit(MISSING).cast(kind)
        return value.alias(name)

    return numbered.select(*["workload" if n == "workload" else filled(n) for n in order])
