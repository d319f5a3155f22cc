"""Grouped reports over job tables: error breakdowns, top users, group profiles.

Each report is one partial aggregate, one shuffle on its group key and, where
a rank or total per dataset is needed, a window over the already aggregated
(small) table.  Bin counts are computed as six conditional counts in the same
aggregate and unpivoted afterwards, so zero bins appear without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walltrace.functions.calendar import calendar_columns
from walltrace.functions.errors import err_hours, error_bin, error_class
from walltrace.operators.common import (account_key, bin_counts, period_of, site_of,
                                        unpivot_bins)
from walltrace.operators.jobs import ratio_columns

BREAKDOWN_FEATURES = ["queue", "user_name", "account", "weekday", "week_month", "day_period"]


def _feature_value(feature: str, tz: str = "UTC"):
    if feature in ("weekday", "week_month", "day_period"):
        return calendar_columns(F.col("ctime"), tz)[feature].cast("string")
    if feature in ("queue", "user_name", "account"):
        return F.col(feature)
    raise ValueError(f"unknown breakdown feature {feature!r}")


def error_breakdown(jobs: DataFrame, feature: str = "queue", by: str = "dataset",
                    closed: str = "left") -> DataFrame:
    """Jobs and share of each error bin per (dataset, feature value), zero bins included."""
    labelled = jobs.select(F.col(by).alias(by), _feature_value(feature).alias("value"),
                           error_bin(err_hours(), closed).alias("_bin"))
    counts = (labelled.filter(F.col("value").isNotNull())
              .groupBy(by, "value").agg(F.count(F.lit(1)).alias("_total"), *bin_counts(F.col("_bin"))))
    long = unpivot_bins(counts, [by, "value", "_total"])
    return long.select(by, "value", "bin", F.col("jobs").cast("bigint").alias("jobs"),
                       (F.col("jobs") / F.col("_total")).alias("share"))


def archive_error_breakdown(archive: DataFrame) -> DataFrame:
    """Error-bin counts and shares per (workload, queue_number)."""
    ok = archive.filter((F.col("requested_time") >= 0) & (F.col("run_time") >= 0))
    err = (F.col("requested_time") - F.col("run_time")) / F.lit(3600.0)
    counts = (ok.select("workload", "queue_number", error_bin(err, "left").alias("_bin"))
              .groupBy("workload", "queue_number")
              .agg(F.count(F.lit(1)).alias("_total"), *bin_counts(F.col("_bin"))))
    long = unpivot_bins(counts, ["workload", "queue_number", "_total"])
    return long.select("workload", "queue_number", "bin", F.col("jobs").cast("bigint").alias("jobs"),
                       (F.col("jobs") / F.col("_total")).alias("share"))


def error_breakdown_by_period(jobs: DataFrame) -> DataFrame:
    """Bin counts per (site, queue, period) with stacking offsets and period rank."""
    tagged = jobs.select(site_of(F.col("dataset")).alias("site"), "queue",
                         period_of(F.col("dataset")).alias("period"),
                         error_bin(err_hours(), "left").alias("_bin"))
    counts = tagged.groupBy("site", "queue", "period").agg(*bin_counts(F.col("_bin")))
    long = unpivot_bins(counts, ["site", "queue", "period"])
    stack = Window.partitionBy("site", "queue", "period").orderBy("bin_pos").rowsBetween(
        Window.unboundedPreceding, -1)
    periods = tagged.select("site", "period").distinct()
    ranked = periods.withColumn(
        "period_rank", F.dense_rank().over(Window.partitionBy("site").orderBy("period")).cast("int"))
    return (long.withColumn("offset", F.coalesce(F.sum("jobs").over(stack), F.lit(0)).cast("bigint"))
            .join(ranked, ["site", "period"])
            .select("site", "queue", "period", "bin", F.col("jobs").cast("bigint").alias("jobs"),
                    "offset", "period_rank"))


def error_breakdown_two_level(jobs: DataFrame) -> DataFrame:
    """Right-closed bin counts per (account, user) with account totals and user counts."""
    tagged = (jobs.filter(F.col("account").isNotNull())
              .select("dataset", account_key(F.col("account")).alias("outer"),
                      F.col("user_name").alias("inner"),
                      error_bin(err_hours(), "right").alias("_bin")))
    counts = tagged.groupBy("dataset", "outer", "inner").agg(
        F.count(F.lit(1)).alias("_total"), *bin_counts(F.col("_bin")))
    w = Window.partitionBy("dataset", "outer")
    counts = (counts.withColumn("outer_jobs", F.sum("_total").over(w))
              .withColumn("outer_users", F.count("inner").over(w)))
    long = unpivot_bins(counts, ["dataset", "outer", "inner", "outer_jobs", "outer_users"])
    return long.select("dataset", "outer", "inner", "bin", F.col("jobs").cast("bigint").alias("jobs"),
                       F.col("outer_jobs").cast("bigint").alias("outer_jobs"),
                       F.col("outer_users").cast("bigint").alias("outer_users"))


def contribution_shares(jobs: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Share of a dataset's jobs per account; accounts under ``threshold`` fold into Rest."""
    counted = (jobs.filter(F.col("account").isNotNull())
               .groupBy("dataset", account_key(F.col("account")).alias("value"))
               .agg(F.count(F.lit(1)).alias("jobs")))
    total = F.sum("jobs").over(Window.partitionBy("dataset"))
    shared = counted.withColumn("share", F.col("jobs") / total)
    small = F.col("share") < threshold
    big = shared.filter(~small)
    rest = (shared.groupBy("dataset")
            .agg(F.sum(F.when(small, F.col("jobs")).otherwise(F.lit(0))).alias("jobs"),
                 F.sum(F.when(small, F.col("share")).otherwise(F.lit(0.0))).alias("share"))
            .withColumn("value", F.lit("Rest")))
    both = big.withColumn("_rest", F.lit(1)).unionByName(rest.withColumn("_rest", F.lit(2)))
    order = Window.partitionBy("dataset").orderBy("_rest", F.desc("jobs"), "value")
    return both.select("dataset", "value", F.col("jobs").cast("bigint").alias("jobs"),
                       F.col("share").cast("double").alias("share"),
                       F.row_number().over(order).cast("int").alias("rank"))


def _measure(measure: str):
    if measure == "err_h":
        return err_hours()
    if measure == "req_hours":
        return F.col("req_walltime") / F.lit(3600.0)
    if measure == "used_hours":
        return F.col("used_walltime") / F.lit(3600.0)
    if measure == "cpu_hours":
        return F.col("used_cput") / F.lit(3600.0)
    if measure in ("ratio_req", "ratio_used"):
        return ratio_columns()[measure]
    raise ValueError(f"unknown measure {measure!r}")


def overall_distribution(jobs: DataFrame, measure: str = "err_h") -> DataFrame:
    """Jobs per right-closed bin of a measure, per dataset; null measures left out."""
    tagged = jobs.select("dataset", error_bin(_measure(measure), "right").alias("_bin"))
    counts = tagged.filter(F.col("_bin").isNotNull()).groupBy("dataset").agg(*bin_counts(F.col("_bin")))
    long = unpivot_bins(counts, ["dataset"])
    return long.select("dataset", "bin", F.col("jobs").cast("bigint").alias("jobs"))


def group_profile(jobs: DataFrame, group: str = "user_name") -> DataFrame:
    """Job count and mean error in hours per user (or account)."""
    return (jobs.filter(F.col(group).isNotNull())
            .groupBy("dataset", F.col(group).alias("group_value"))
            .agg(F.count(F.lit(1)).alias("jobs"), F.avg(err_hours()).alias("mean_err_h")))


def _jobs_per_user(jobs: DataFrame) -> DataFrame:
    return jobs.groupBy("dataset", "user_name").agg(F.count(F.lit(1)).alias("n"))


def jobs_per_user_stats(jobs: DataFrame) -> DataFrame:
    """Users and mean, max, min and population std of jobs per user, per dataset."""
    return (_jobs_per_user(jobs).groupBy("dataset")
            .agg(F.count(F.lit(1)).alias("users"), F.avg("n").alias("mean_jobs"),
                 F.max("n").alias("max_jobs"), F.min("n").alias("min_jobs"),
                 F.stddev_pop("n").alias("std_jobs")))


def jobs_per_user_histogram(jobs: DataFrame, trim: int = 100, bins: int = 100) -> DataFrame:
    """Equal-width histogram of jobs per user after trimming the least and most active."""
    per_user = _jobs_per_user(jobs)
    asc = Window.partitionBy("dataset").orderBy("n", "user_name")
    desc = Window.partitionBy("dataset").orderBy(F.desc("n"), F.desc("user_name"))
    kept = (per_user.withColumn("_lo_pos", F.row_number().over(asc))
            .withColumn("_hi_pos", F.row_number().over(desc))
            .filter((F.col("_lo_pos") > trim) & (F.col("_hi_pos") > trim)))
    whole = Window.partitionBy("dataset")
    ranged = (kept.withColumn("_min", F.min("n").over(whole)).withColumn("_max", F.max("n").over(whole))
              .withColumn("lo", F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5)
                          .otherwise(F.col("_min").cast("double")))
              .withColumn("hi", F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5)
                          .otherwise(F.col("_max").cast("double")))
              .withColumn("w", (F.col("hi") - F.col("lo")) / bins))
    binned = ranged.withColumn(
        "bin", F.least(F.floor((F.col("n") - F.col("lo")) / F.col("w")), F.lit(bins - 1)).cast("int"))
    counts = binned.groupBy("dataset", "bin").agg(F.count(F.lit(1)).alias("users"))
    frame = (ranged.groupBy("dataset").agg(F.first("lo").alias("lo"), F.first("w").alias("w"))
             .select("dataset", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")))
    return (frame.join(counts, ["dataset", "bin"], "left")
            .select("dataset", "bin",
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_low"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_high"),
                    F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users")))


def _rank_within(col: str, part: str = "dataset"):
    return F.rank().over(Window.partitionBy(part).orderBy(F.desc(col))).cast("int")


def user_totals(jobs: DataFrame, criterion: str | None = None) -> DataFrame:
    """Per (dataset, user): job count, or a column's sum rounded to 2 places."""
    if criterion is None or criterion == "jobs":
        return jobs.groupBy("dataset", "user_name").agg(F.count(F.lit(1)).alias("jobs"))
    return jobs.groupBy("dataset", "user_name").agg(F.bround(F.sum(criterion), 2).alias(criterion))


def top_users(jobs: DataFrame, k: int = 10, criterion: str | None = None) -> DataFrame:
    """Users with rank <= k per dataset; everyone tied at the cut stays."""
    measure = "jobs" if criterion in (None, "jobs") else criterion
    totals = user_totals(jobs, criterion)
    return (totals.withColumn("rank", _rank_within(measure)).filter(F.col("rank") <= k))


def top_user_breakdown(jobs: DataFrame, k: int = 10) -> DataFrame:
    """Right-closed error-bin counts of each top user by job count."""
    per_user = (jobs.select("dataset", "user_name", error_bin(err_hours(), "right").alias("_bin"))
                .groupBy("dataset", "user_name")
                .agg(F.count(F.lit(1)).alias("_jobs"), *bin_counts(F.col("_bin"))))
    top = per_user.withColumn("_rank", _rank_within("_jobs")).filter(F.col("_rank") <= k)
    long = unpivot_bins(top, ["dataset", "user_name"])
    return long.select("dataset", "user_name", "bin", F.col("jobs").cast("bigint").alias("jobs"))


def _used_hours_ranked(jobs: DataFrame) -> DataFrame:
    per_user = jobs.groupBy("dataset", "user_name").agg(
        F.count(F.lit(1)).alias("_jobs"),
        F.sum("used_walltime").alias("_used_s"))
    return (per_user.withColumn("_raw_h", F.col("_used_s") / F.lit(3600.0))
            .withColumn("used_hours", F.bround(F.col("_raw_h"), 2))
            .withColumn("rank", _rank_within("used_hours")))


def top_user_contribution(jobs: DataFrame, k: int = 10) -> DataFrame:
    """Used hours of each top user by used hours, plus a Rest row per dataset."""
    ranked = _used_hours_ranked(jobs)
    top = ranked.filter(F.col("rank") <= k).select("dataset", "user_name", "used_hours", "rank")
    rest = (ranked.groupBy("dataset")
            .agg(F.sum(F.when(F.col("rank") > k, F.col("_raw_h"))).alias("_rest"))
            .select("dataset", F.lit("Rest").alias("user_name"),
                    F.bround(F.coalesce(F.col("_rest"), F.lit(0.0)), 2).alias("used_hours"),
                    F.lit(None).cast("int").alias("rank")))
    return top.unionByName(rest)


def top_user_coverage(jobs: DataFrame, k: int = 10) -> DataFrame:
    """Share of jobs and of used hours held by the top users by used hours."""
    ranked = _used_hours_ranked(jobs)
    is_top = F.col("rank") <= k
    agg = ranked.groupBy("dataset").agg(
        F.count_if(is_top).alias("top_users"),
        F.sum(F.when(is_top, F.col("_jobs"))).alias("_top_jobs"),
        F.sum("_jobs").alias("_all_jobs"),
        F.sum(F.when(is_top, F.col("_used_s"))).alias("_top_s"),
        F.sum("_used_s").alias("_all_s"))
    return agg.select(
        "dataset", F.col("top_users").cast("bigint").alias("top_users"),
        (100.0 * F.coalesce(F.col("_top_jobs"), F.lit(0)) / F.col("_all_jobs")).alias("pct_jobs"),
        F.when(F.col("_all_s") != 0,
               100.0 * F.coalesce(F.col("_top_s"), F.lit(0)) / F.col("_all_s")).alias("pct_used_hours"))


def top_groups_two_measures(jobs: DataFrame, n: int = 10, group: str = "user_name") -> DataFrame:
    """Users ranked by the product of min-max scaled job count and mean error."""
    prof = group_profile(jobs, group).withColumnRenamed("group_value", group)
    w = Window.partitionBy("dataset")

    def scaled(c):
        lo, hi = F.min(c).over(w), F.max(c).over(w)
        return F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo))

    scored = prof.withColumn("score", scaled("jobs") * scaled("mean_err_h"))
    ranked = scored.withColumn("rank", F.row_number().over(
        Window.partitionBy("dataset").orderBy(F.desc_nulls_last("score"), group)).cast("int"))
    if n:
        ranked = ranked.filter(F.col("rank") <= n)
    return ranked.select("dataset", group, F.col("jobs").cast("bigint").alias("jobs"),
                         "mean_err_h", "score", "rank")


def wasted_core_hours_by_account(jobs: DataFrame, k: int = 10) -> DataFrame:
    """Accounts ranked by requested-but-unused core-hours, ties kept."""
    waste = (F.greatest(F.coalesce(F.col("req_walltime") - F.col("used_walltime"), F.lit(0)), F.lit(0))
             * F.coalesce(F.col("used_ncpus"), F.lit(0)))
    per = (jobs.filter(F.col("account").isNotNull())
           .select("dataset", account_key(F.col("account"), strip_quotes=True).alias("account"),
                   waste.alias("_waste_s"))
           .groupBy("dataset", "account")
           .agg(F.count(F.lit(1)).alias("jobs"), F.sum("_waste_s").alias("_waste_s")))
    per = per.withColumn("wasted_core_hours", F.col("_waste_s") / F.lit(3600.0))
    return (per.withColumn("rank", _rank_within("wasted_core_hours")).filter(F.col("rank") <= k)
            .select("dataset", "account", F.col("jobs").cast("bigint").alias("jobs"),
                    "wasted_core_hours", "rank"))


def user_error_drift(jobs: DataFrame) -> DataFrame:
    """Total-variation distance of a user's error-class mix between consecutive periods."""
    tagged = jobs.select(site_of(F.col("dataset")).alias("site"),
                         period_of(F.col("dataset")).alias("period"), "user_name",
                         error_class(err_hours()).alias("_cls"))
    per = tagged.groupBy("site", "user_name", "period").agg(
        F.count(F.lit(1)).alias("jobs"),
        *[F.count_if(F.col("_cls") == c).alias(f"c{c}") for c in range(6)])
    periods = tagged.select("site", "period").distinct()
    prev = periods.withColumn("prev_period", F.lag("period").over(
        Window.partitionBy("site").orderBy("period")))
    cur = per.join(prev, ["site", "period"])
    before = per.select("site", "user_name", F.col("period").alias("prev_period"),
                        F.col("jobs").alias("prev_jobs"),
                        *[F.col(f"c{c}").alias(f"p{c}") for c in range(6)])
    both = cur.join(before, ["site", "user_name", "prev_period"])
    tvd = sum(F.abs(F.col(f"c{c}") / F.col("jobs") - F.col(f"p{c}") / F.col("prev_jobs"))
              for c in range(6)) * 0.5
    return both.select("site", "user_name", "period", F.col("jobs").cast("bigint").alias("jobs"),
                       F.col("prev_jobs").cast("bigint").alias("prev_jobs"), tvd.alias("tvd"))
