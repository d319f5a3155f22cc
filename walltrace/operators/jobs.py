"""Per-job derived columns: walltime error, ratios, calendar parts, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walltrace.functions.calendar import calendar_columns
from walltrace.functions.errors import binary_class, err_hours, error_class, two_hour_class
from walltrace.operators.common import ROW_KEYS


def walltime_error(jobs: DataFrame) -> DataFrame:
    """Error in hours and seconds, requested and used hours, queue wait."""
    req, used = F.col("req_walltime"), F.col("used_walltime")
    wait = F.when(F.col("etime").isNotNull() & F.col("qtime").isNotNull(),
                  F.greatest(F.col("etime") - F.col("qtime"), F.lit(0)))
    return jobs.select(
        *ROW_KEYS,
        err_hours().alias("err_h"),
        (req / F.lit(3600.0)).alias("req_hours"),
        (used / F.lit(3600.0)).alias("used_hours"),
        (req - used).alias("est_error_s"),
        wait.cast("bigint").alias("wait_s"))


def ratio_columns(req: str = "req_walltime", used: str = "used_walltime") -> dict:
    r, u = F.col(req).cast("double"), F.col(used).cast("double")
    ratio_req = (F.when(r.isNull() | u.isNull(), F.lit(None))
                 .when(r == 0, F.when(u > 0, F.lit(0.0)))
                 .otherwise((r - u) / r))
    ratio_used = (F.when(r.isNull() | u.isNull(), F.lit(None))
                  .when(u >= 60, (r - u) / u)
                  .otherwise(F.lit(0.0)))
    return {"ratio_req": ratio_req.cast("double"), "ratio_used": ratio_used.cast("double")}


def error_ratios(jobs: DataFrame) -> DataFrame:
    """Error relative to the request and relative to the real runtime."""
    cols = ratio_columns()
    return jobs.select(*ROW_KEYS, cols["ratio_req"].alias("ratio_req"),
                       cols["ratio_used"].alias("ratio_used"))


def calendar_features(jobs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Weekday, hour, week of month and day period of the creation time in zone ``tz``."""
    cal = calendar_columns(F.col("ctime"), tz)
    return jobs.select(*ROW_KEYS, *[c.alias(n) for n, c in cal.items()])


def label_error_class(jobs: DataFrame) -> DataFrame:
    """Six-way error class and over/under class of every job."""
    err = err_hours()
    return jobs.select(*ROW_KEYS, error_class(err).alias("error_class"),
                       binary_class(err).alias("binary_class"))


def label_archive_jobs(archive: DataFrame) -> DataFrame:
    """Error class of archive jobs; -1 (missing) times give null classes."""
    ok = (F.col("requested_time") >= 0) & (F.col("run_time") >= 0)
    err = F.when(ok, (F.col("requested_time") - F.col("run_time")) / F.lit(3600.0))
    return archive.select("workload", "JobID", err.alias("err_h"),
                          error_class(err).alias("error_class"),
                          binary_class(err).alias("binary_class"))


def two_hour_labels(jobs: DataFrame) -> DataFrame:
    """Adds err_s and the two-hour-band label."""
    err_s = F.col("req_walltime") - F.col("used_walltime")
    return jobs.withColumn("err_s", err_s).withColumn("label", two_hour_class(err_s / F.lit(3600.0)))
