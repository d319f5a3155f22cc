"""Small building blocks shared by the job-table operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walltrace.functions.errors import BIN_LABELS

# Columns that identify a source row of job_history in per-job outputs.
ROW_KEYS = ["dataset", "job_id", "run_count"]


def row_fingerprint(df: DataFrame) -> Column:
    """SHA-256 of a row's full content; equal rows, and only those, share it.

    Exact-duplicate removal keys on this 32-byte value, so the shuffle carries
    the fingerprint and the needed columns instead of every column (and works
    for map columns, which Spark cannot group on).
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}), 256))


def distinct_rows(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Remove exact repeated rows, keeping only ``keep`` columns (all by default)."""
    keep = keep or [c for c in df.columns]
    return (df.select(row_fingerprint(df).alias("_row_fp"), *keep)
            .dropDuplicates(["_row_fp"]).drop("_row_fp"))


def site_of(dataset: Column) -> Column:
    """'2023_04_alba' -> 'alba' (text after the second '_')."""
    return F.regexp_extract(dataset, r"^[^_]*_[^_]*_(.*)$", 1)


def period_of(dataset: Column) -> Column:
    """'2023_04_alba' -> '2023_04' (the first two '_' parts)."""
    return F.regexp_extract(dataset, r"^([^_]*_[^_]*)_", 1)


def account_key(account: Column, strip_quotes: bool = False) -> Column:
    """Account upper-cased with surrounding white space (and optionally quotes) removed."""
    if strip_quotes:
        return F.upper(F.regexp_replace(account, r'^[\s"]+|[\s"]+$', ""))
    return F.upper(F.trim(account))


def bin_counts(label: Column) -> list[Column]:
    """One count column per bin label, named by its position (b0 ... b5)."""
    return [F.count_if(label == name).alias(f"b{i}") for i, name in enumerate(BIN_LABELS)]


def unpivot_bins(df: DataFrame, keys: list[str], value_name: str = "jobs") -> DataFrame:
    """Wide b0..b5 counts -> one row per bin with its label and position."""
    pairs = ", ".join(f"'{name}', {i}, b{i}" for i, name in enumerate(BIN_LABELS))
    stacked = F.expr(f"stack({len(BIN_LABELS)}, {pairs}) as (bin, bin_pos, {value_name})")
    return df.select(*keys, stacked)
