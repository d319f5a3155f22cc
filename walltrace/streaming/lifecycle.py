"""The present state of every job, followed live through its log records.

A job's records may arrive in any order, late or more than once.  Everything kept
of a job is a smallest or largest time or a set of times, so the order and
repeats don't matter.  Spark's state store holds these values across batches and
restarts.  Each batch writes the jobs it changed, whole, under its own
``batch=<id>`` folder; a batch repeated after a restart replaces its own.  The
table of all jobs takes each job from the latest batch that changed it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walltrace.sources import logs
from walltrace.streaming.ingest import line_stream

JOB_KEY = ["site", "server", "job_id"]

# Record types: queued, started, ended, deleted, rerun.
RECORD_TYPES = ["Q", "S", "E", "D", "R"]


def job_lifecycles(lines: DataFrame) -> DataFrame:
    """One row per (site, server, job_id) of a table or stream of lines: its times, queue, reruns and state."""
    records = logs.split_records(logs.clean_lines(lines), keep=["log_file"]).where(F.col("record_type").isin(RECORD_TYPES))
    time = F.col("record_time")

    def of(kind: str, value: Column = time) -> Column:
        return F.when(F.col("record_type") == kind, value)

    # The latest queue record comes first; of equal times, the smaller name.
    queue = F.struct((-time).alias("back"), F.col("queue").isNull().alias("unnamed"), F.col("queue").alias("name"))
    kept = (records.select(F.substring_index("log_file", "/", 1).alias("site"), "server", "job_id", "record_type", "record_time",
                           of("Q", logs.attribute(F.col("message"), "queue")).alias("queue"))
            .groupBy(*JOB_KEY).agg(
                F.min(of("Q", queue)).alias("latest_queue"), F.min(of("Q")).alias("queued_at"), F.min(of("S")).alias("started_at"),
                F.max(of("E")).alias("ended_at"), F.min(of("D")).alias("deleted_at"), F.collect_set(of("R")).alias("rerun_times"),
                F.max(of("S")).alias("latest_start")))
    stopped = F.exists("rerun_times", lambda t: t >= F.col("latest_start"))
    state = (F.when(F.col("ended_at").isNotNull(), "ended").when(F.col("deleted_at").isNotNull(), "deleted")
             .when(F.col("latest_start").isNotNull() & ~stopped, "running").otherwise("waiting"))
    return kept.select(*JOB_KEY, F.col("latest_queue.name").alias("queue"), "queued_at", "started_at", "ended_at", "deleted_at",
                       F.size("rerun_times").cast("long").alias("reruns"), state.alias("state"),
                       (F.coalesce("started_at", "deleted_at") - F.col("queued_at")).alias("wait_s"))


def run_lifecycles(spark: SparkSession, landing: str, out_dir: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Take in all landed lines that earlier runs on the same checkpoint haven't."""
    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out_dir}/jobs/batch={batch_id}")

    (job_lifecycles(line_stream(spark, landing, files_per_batch)).writeStream.outputMode("update").foreachBatch(write)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def lifecycle_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The present state of all jobs."""
    changes = spark.read.parquet(f"{out_dir}/jobs")
    values = [c for c in changes.columns if c not in (*JOB_KEY, "batch")]
    return changes.groupBy(*JOB_KEY).agg(F.max_by(F.struct(*values), "batch").alias("job")).select(*JOB_KEY, "job.*")
