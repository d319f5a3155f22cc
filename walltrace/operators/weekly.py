"""Predict each week's error classes with what was known when the week began.

A week's classifier is a table of class counts over all jobs of the site whose
record was written before its Monday: for the whole site, per request, per user,
and per user and request.  A job's class shares are those of its finest group,
drawn towards those of the coarser ones the fewer jobs the group has.

Counts add up, so one pass over the jobs gives the classifiers of all weeks: each
record enters with the first Monday after it, and running sums do the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walltrace.functions.errors import err_hours, error_class
from walltrace.operators.common import distinct_rows, site_of

# Groups of jobs from coarse to fine, by what is known of a job when it is queued.
GROUPS = ((), ("queue", "req_walltime"), ("user_name",), ("user_name", "queue", "req_walltime"))

CLASSES = 6

# As many jobs' worth of weight does a coarser group have in a finer one.
PRIOR_JOBS = 4.0

# A week with fewer known jobs is not predicted.
MIN_KNOWN_JOBS = 100

WEEK_SECONDS = 7 * 86400

# 1970-01-05, the first Monday of the epoch, in seconds.
FIRST_MONDAY = 4 * 86400


def week_number(time: Column) -> Column:
    """Weeks since the first Monday of the epoch (UTC)."""
    return F.floor((time - FIRST_MONDAY) / WEEK_SECONDS)


def week_date(week: Column) -> Column:
    """The Monday that a week begins with."""
    return F.date_add(F.lit("1970-01-05").cast("date"), (week * 7).cast("int"))


def labelled_jobs(jobs: DataFrame) -> DataFrame:
    """Distinct job records with their site, week of queueing, label, and the first week that knows them."""
    kept = distinct_rows(jobs, ["dataset", "job_id", "run_count", "user_name", "queue", "qtime", "record_time", "req_walltime", "used_walltime"])
    return kept.select(site_of(F.col("dataset")).alias("site"), week_number(F.col("qtime")).alias("week"), "job_id", "run_count",
                       error_class(err_hours()).alias("label"), (week_number(F.col("record_time")) + 1).alias("known_from"),
                       *[group_name(g).alias(f"group_{i}") for i, g in enumerate(GROUPS)])


def group_name(columns: tuple[str, ...]) -> Column:
    """The values of a job that name its group, as text."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}) if columns else F.lit("")


def weekly_models(jobs: DataFrame, min_known: int = MIN_KNOWN_JOBS) -> DataFrame:
    """Class counts of every group as known at the beginning of each week that has jobs to predict.

    ``jobs`` come from ``labelled_jobs``.
    """
    levels = F.explode(F.array(*[F.struct(F.lit(i).alias("level"), F.col(f"group_{i}").alias("name")) for i in range(len(GROUPS))]))
    group = ["site", "level", "name"]
    counts = [f"n{c}" for c in range(CLASSES)]
    fresh = (jobs.select("site", "known_from", "label", levels.alias("_g")).groupBy("site", "_g.level", "_g.name", "known_from")
             .agg(F.count(F.lit(1)).alias("known"), *[F.count_if(F.col("label") == c).alias(n) for c, n in enumerate(counts)]))
    # At most one row per group and week.
    by_week = Window.partitionBy(*group).orderBy("known_from")
    summed = fresh.select(*group, "known_from", F.lead("known_from").over(by_week).alias("until"),
                          *[F.sum(n).over(by_week).alias(n) for n in ["known", *counts]])
    weeks = jobs.groupBy("site").agg(F.array_sort(F.collect_set("week")).alias("weeks"))
    valid = F.filter("weeks", lambda w: (w >= F.col("known_from")) & (F.col("until").isNull() | (w < F.col("until"))))
    each = summed.join(weeks, "site").select(*group, "known", F.array(*counts).alias("counts"), F.explode(valid).alias("week"))
    ready = each.where((F.col("level") == 0) & (F.col("known") >= min_known)).select("site", "week")
    return each.join(ready, ["site", "week"], "left_semi").select("site", "week", "level", "name", "counts")


def predict_weeks(jobs: DataFrame, models: DataFrame) -> DataFrame:
    """The most probable class of every job of the weeks that have a model; of equal ones the smallest."""
    shares = None
    for i in range(len(GROUPS)):
        mine = models.where(F.col("level") == i).select("site", "week", F.col("name").alias(f"group_{i}"), F.col("counts").alias(f"counts_{i}"))
        jobs = jobs.join(mine, ["site", "week", f"group_{i}"], "left" if i else "inner")
        seen = F.coalesce(F.col(f"counts_{i}"), F.array_repeat(F.lit(0).cast("long"), CLASSES))
        prior = shares if shares is not None else F.array_repeat(F.lit(1.0 / CLASSES), CLASSES)
        total = F.aggregate(seen, F.lit(0).cast("long"), lambda a, n: a + n) + PRIOR_JOBS
        jobs = jobs.withColumn(f"shares_{i}", F.transform(F.arrays_zip(seen.alias("n"), prior.alias("p")),
                                                          lambda c: (c["n"] + PRIOR_JOBS * c["p"]) / total))
        shares = F.col(f"shares_{i}")
    return jobs.select("site", week_date(F.col("week")).alias("week"), "job_id", "run_count", "label",
                       (F.array_position(shares, F.array_max(shares)) - 1).cast("int").alias("prediction"))
