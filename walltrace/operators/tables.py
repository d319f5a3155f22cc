"""Whole-table jobs: cleaning, unions, user filters, labelled sets and merges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walltrace.operators.common import site_of

# Largest node count a job can ask for: 4032 nodes x 72 cores.
MAX_NODECT = 4032 * 72

# The highest exit status a job itself can return; larger values are system codes.
MAX_EXIT_STATUS = 256


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.LongType, T.IntegerType, T.DoubleType, T.FloatType))]


def clean_job_tables(jobs: DataFrame) -> DataFrame:
    """Drop suspicious jobs and fill numeric gaps with zero.

    Kept: every numeric column null or >= 0, exit_status <= 256, and req_nodect
    null or below 4032 x 72.  The free-form ``extra`` map is dropped.
    """
    nums = _numeric_columns(jobs)
    ok = F.lit(True)
    for c in nums:
        ok = ok & (F.col(c).isNull() | (F.col(c) >= 0))
    ok = ok & F.coalesce(F.col("exit_status") <= MAX_EXIT_STATUS, F.lit(True))
    ok = ok & (F.col("req_nodect").isNull() | (F.col("req_nodect") < MAX_NODECT))
    cols = [c for c in jobs.columns if c != "extra"]
    kept = jobs.filter(ok).select(*cols)
    return kept.fillna(0, subset=[c for c in nums if c in cols])


def union_job_tables(tables: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Stack job tables by column name, tagging each row with its source.

    Columns absent from a table are null; nothing is removed.
    """
    out = None
    for source, df in tables.items():
        present = [F.col(c) if c in df.columns else F.lit(None).alias(c) for c in columns]
        part = df.select(F.lit(source).alias("source"), *present)
        out = part if out is None else out.unionByName(part)
    return out


def all_columns(tables: list[DataFrame]) -> T.StructType:
    """Every column of any of the tables, in order of first appearance, with its first type."""
    fields: dict[str, T.StructField] = {}
    for table in tables:
        for field in table.schema.fields:
            fields.setdefault(field.name, field)
    return T.StructType(list(fields.values()))


def _as_type(column: Column, given: T.DataType, wanted: T.DataType) -> Column:
    """Text to numbers where it holds one, null elsewhere; whole numbers may be written with a fraction of zero."""
    if given == wanted:
        return column
    if isinstance(given, T.StringType) and isinstance(wanted, T.LongType):
        return F.coalesce(column.try_cast("bigint"), column.try_cast("double").try_cast("bigint"))
    return column.try_cast(wanted)


def align_schemas(tables: list[DataFrame], columns: T.StructType | None = None) -> DataFrame:
    """Stack tables with different columns, matched by name, into one with ``columns`` (all that any of them has).

    A column that a table lacks is 0 in its rows, '0' where it is text, and null
    where it is neither text nor a number.
    """
    columns = columns or all_columns(tables)

    def aligned(table: DataFrame) -> DataFrame:
        given = {f.name: f.dataType for f in table.schema.fields}
        missing = {f.name: F.lit(0).cast(f.dataType) if isinstance(f.dataType, (T.NumericType, T.StringType))
                   else F.lit(None).cast(f.dataType) for f in columns if f.name not in given}
        return table.select(*[missing[f.name].alias(f.name) if f.name in missing
                              else _as_type(F.col(f"`{f.name}`"), given[f.name], f.dataType).alias(f.name) for f in columns])

    return reduce(DataFrame.unionByName, map(aligned, tables))


def keep_top_users(jobs: DataFrame, k: int = 10) -> DataFrame:
    """All jobs of the k users with most jobs per dataset (ties by name)."""
    counts = jobs.groupBy("dataset", "user_name").agg(F.count(F.lit(1)).alias("_n"))
    ranked = counts.withColumn("user_rank", F.row_number().over(
        Window.partitionBy("dataset").orderBy(F.desc("_n"), "user_name")).cast("int"))
    # At most k rows per dataset, so the broadcast side is bounded by k x datasets.
    top = ranked.filter(F.col("user_rank") <= k).select("dataset", "user_name", "user_rank")
    return (jobs.join(F.broadcast(top), ["dataset", "user_name"])
            .select("dataset", "job_id", "run_count", "user_name", "user_rank"))


def keep_active_users(jobs: DataFrame, min_jobs: int = 100) -> DataFrame:
    """All jobs of users with more than ``min_jobs`` jobs in the dataset."""
    counts = (jobs.groupBy("dataset", "user_name").agg(F.count(F.lit(1)).alias("user_jobs"))
              .filter(F.col("user_jobs") > min_jobs))
    return (jobs.join(counts, ["dataset", "user_name"])
            .select("dataset", "job_id", "run_count", "user_name", "user_jobs"))


# Columns of the current-state job table kept by the merge.
STATE_COLUMNS = ["dataset", "record_time", "run_count", "user_name", "queue", "start_time",
                 "end_time", "used_walltime"]


def job_state_rows(jobs: DataFrame) -> DataFrame:
    """Job records in the shape of the current-state table (one attempt each)."""
    return jobs.select(site_of(F.col("dataset")).alias("site"), "job_id", *STATE_COLUMNS,
                       F.array(F.col("record_time")).alias("record_times"))


def merge_job_state(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of job records into the current-state table.

    Per (site, job_id) the latest attempt wins: greatest record_time, then
    run_count, then end_time (the remaining columns break exact ties).  The set
    of record times is kept, so merging in any order, in any batches, or the
    same batch twice gives the same table.
    """
    incoming = job_state_rows(batch)
    both = incoming if current is None else current.select(incoming.columns).unionByName(incoming)
    order = F.struct(*[F.col(c) for c in ["record_time", "run_count", "end_time", "dataset",
                                           "start_time", "used_walltime", "user_name", "queue"]])
    winner = F.max_by(F.struct(*[F.col(c) for c in STATE_COLUMNS]), order)
    merged = (both.groupBy("site", "job_id")
              .agg(winner.alias("w"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_list("record_times")))).alias("record_times")))
    return merged.select("site", "job_id", *[F.col(f"w.{c}").alias(c) for c in STATE_COLUMNS],
                         "record_times")


def job_state_view(state: DataFrame) -> DataFrame:
    """The published shape of the current-state table: attempts instead of the time set."""
    return state.select("site", "job_id", *STATE_COLUMNS,
                        F.size(F.filter("record_times", lambda t: t.isNotNull())).cast("bigint").alias("attempts"))
