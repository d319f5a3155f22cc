"""Runtime forecasts from a user's recently finished jobs, set against the walltimes that users request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walltrace.operators.common import distinct_rows, site_of
from walltrace.operators.history import BLOCK_SECONDS

KEYS = ["site", "user_name"]
# The order of finished jobs.
FINISH = ["end_time", "job_id", "run_count", "used_walltime"]
# Jobs a forecast averages.
RECENT = 2


def _latest(lists: list[Column], n: int) -> Column:
    """The first ``n`` elements of lists laid end to end."""
    return F.slice(F.concat(*[F.coalesce(a, F.array()) for a in lists]), 1, n)


def last_finished(jobs: DataFrame, n: int, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Add ``finished``: the ``n`` jobs of the same site and user that ended last before each job was queued, latest first.

    An as-of lookup over ends and queue times in one order.  It is done in blocks
    of time: each block with ends carries its last ``n`` over, so that no task
    holds all jobs of a heavy user.
    """
    job = F.struct(*FINISH)
    block = [*KEYS, "_block"]
    own_order = Window.partitionBy(*block).orderBy("_job")
    ends = (jobs.select(*KEYS, F.col("end_time").alias("_t"), F.lit(False).alias("_asks"), job.alias("_job"))
            .withColumn("_block", F.floor(F.col("_t") / block_seconds))
            .withColumn("_recent", F.array_compact(F.array(*[F.lag("_job", k).over(own_order) if k else F.col("_job") for k in range(n)]))))
    asks = (jobs.select(*KEYS, F.col("qtime").alias("_t"), F.lit(True).alias("_asks"), F.struct(*jobs.columns).alias("_row"))
            .withColumn("_block", F.floor(F.col("_t") / block_seconds)))
    events = ends.unionByName(asks, allowMissingColumns=True)

    blocks = events.groupBy(*block).agg(F.max_by("_recent", "_job").alias("_tail"))
    with_ends = Window.partitionBy(*KEYS, F.col("_tail").isNull()).orderBy("_block")
    reached = F.when(F.col("_tail").isNotNull(), _latest([F.col("_tail"), *[F.lag("_tail", k).over(with_ends) for k in range(1, n)]], n))
    earlier = Window.partitionBy(*KEYS).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.withColumn("_reached", reached).select(
        *[F.col(k).alias(f"_of_{k}") for k in block], F.last("_reached", ignorenulls=True).over(earlier).alias("_carried"))

    within = Window.partitionBy(*block).orderBy("_t", "_asks", "_job").rowsBetween(Window.unboundedPreceding, -1)
    found = events.withColumn("_here", F.last("_recent", ignorenulls=True).over(within)).where("_asks")
    same = (F.col("site") == F.col("_of_site")) & F.col("user_name").eqNullSafe(F.col("_of_user_name")) & (F.col("_block") == F.col("_of__block"))
    return found.join(carried, same).select("_row.*", _latest([F.col("_here"), F.col("_carried")], n).alias("finished"))


def backtest_runtime_forecast(jobs: DataFrame) -> DataFrame:
    """Per dataset, errors of the requested walltime and of the mean runtime of the user's last two finished jobs."""
    rows = distinct_rows(jobs, ["dataset", "user_name", "qtime", "req_walltime", *FINISH]).withColumn("site", site_of(F.col("dataset")))
    asked = last_finished(rows, RECENT + 1)
    # A job whose end precedes its own queue time is not part of its own past.
    own = F.array_position("finished", F.struct(*FINISH))
    past = F.slice(F.filter("finished", lambda _, i: i + 1 != own), 1, RECENT)
    forecast = F.aggregate(past, F.lit(0.0), lambda total, j: total + j["used_walltime"]) / F.nullif(F.size(past), F.lit(0))
    judged = asked.withColumn("forecast", forecast)
    known, used = F.col("forecast").isNotNull(), F.col("used_walltime")

    def mean(value: Column) -> Column:
        return F.avg(F.when(known, value.cast("double")))

    return judged.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("jobs"), F.count("forecast").alias("forecast_jobs"),
        mean(F.abs(F.col("req_walltime") - used) / 3600).alias("request_mae_h"), mean(F.abs(F.col("forecast") - used) / 3600).alias("forecast_mae_h"),
        mean(used > F.col("req_walltime")).alias("request_under_share"), mean(used > F.col("forecast")).alias("forecast_under_share"))
