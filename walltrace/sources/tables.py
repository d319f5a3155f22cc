"""Declared schemas of the input tables and readers that apply them.

Every reader takes the folder that holds the tables (one Parquet dataset per
table, ``<base>/<name>.parquet``) and returns a lazy DataFrame; column pruning
and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCT_LINES_SCHEMA = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

LOG_FILES_SCHEMA = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("server", T.StringType()),
    T.StructField("log_day", T.DateType()),
])

_JOB_LONGS = ["record_id", "record_time", "ctime", "qtime", "etime", "start_time", "end_time",
              "req_walltime", "req_cput", "req_pcput", "used_walltime", "used_cput",
              "req_nodect", "req_ncpus", "req_mpiprocs", "used_ncpus"]

# Column order of the parsed job table.
JOB_COLUMNS = [
    ("job_id", T.StringType()), ("dataset", T.StringType()),
    ("record_id", T.LongType()), ("record_time", T.LongType()),
    ("user_name", T.StringType()), ("account", T.StringType()), ("queue", T.StringType()),
    ("ctime", T.LongType()), ("qtime", T.LongType()), ("etime", T.LongType()),
    ("start_time", T.LongType()), ("end_time", T.LongType()),
    ("req_walltime", T.LongType()), ("req_cput", T.LongType()), ("req_pcput", T.LongType()),
    ("used_walltime", T.LongType()), ("used_cput", T.LongType()),
    ("req_nodect", T.LongType()), ("req_ncpus", T.LongType()), ("req_mpiprocs", T.LongType()),
    ("used_ncpus", T.LongType()),
    ("req_mem", T.DoubleType()), ("used_mem", T.DoubleType()), ("used_vmem", T.DoubleType()),
    ("req_place", T.StringType()),
    ("sel_ncpus", T.DoubleType()), ("sel_mem", T.DoubleType()),
    ("sel_mpiprocs", T.DoubleType()), ("sel_ompthreads", T.DoubleType()),
    ("exit_status", T.LongType()), ("run_count", T.LongType()), ("session", T.LongType()),
    ("exec_host", T.StringType()), ("exec_vnode", T.StringType()),
    ("extra", T.MapType(T.StringType(), T.StringType())),
]
JOB_HISTORY_SCHEMA = T.StructType([T.StructField(n, t) for n, t in JOB_COLUMNS])

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("JobID", T.LongType()), T.StructField("workload", T.StringType()),
    T.StructField("submit_time", T.LongType()),
    T.StructField("wait_time", T.DoubleType()), T.StructField("run_time", T.DoubleType()),
    T.StructField("avg_cpu_time", T.DoubleType()), T.StructField("used_memory", T.DoubleType()),
    T.StructField("requested_time", T.DoubleType()), T.StructField("requested_memory", T.DoubleType()),
    T.StructField("allocated_procs", T.LongType()), T.StructField("requested_procs", T.LongType()),
    T.StructField("status", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("group_id", T.LongType()), T.StructField("executable", T.LongType()),
    T.StructField("queue_number", T.LongType()), T.StructField("partition_number", T.LongType()),
    T.StructField("preceding_job", T.LongType()), T.StructField("think_time", T.LongType()),
])

VECTORS_SCHEMA = T.StructType([
    T.StructField("vec_id", T.LongType()), T.StructField("vector_set", T.StringType()),
    T.StructField("features", T.ArrayType(T.DoubleType())), T.StructField("label", T.IntegerType()),
])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("model", T.StringType()),
    T.StructField("train_set", T.StringType()), T.StructField("test_set", T.StringType()),
    T.StructField("job_id", T.StringType()), T.StructField("row_pos", T.LongType()),
    T.StructField("label", T.IntegerType()), T.StructField("prediction", T.IntegerType()),
])

SITE_PARAMS_SCHEMA = T.StructType([
    T.StructField("site", T.StringType()), T.StructField("node_count", T.LongType()),
    T.StructField("cores_per_node", T.LongType()), T.StructField("period_hours", T.DoubleType()),
    T.StructField("log_zone", T.StringType()), T.StructField("local_zone", T.StringType()),
])

SCHEMAS = {
    "acct_lines": ACCT_LINES_SCHEMA,
    "log_files": LOG_FILES_SCHEMA,
    "job_history": JOB_HISTORY_SCHEMA,
    "archive_jobs": ARCHIVE_SCHEMA,
    "feature_vectors": VECTORS_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "site_params": SITE_PARAMS_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def acct_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "acct_lines")


def log_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "log_files")


def job_history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "job_history")


def archive_jobs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "archive_jobs")


def feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feature_vectors")


def predictions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "predictions")


def site_params(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "site_params")
