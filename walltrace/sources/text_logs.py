"""Directory trees of text log files, read as line tables.

Large files are read in splits.  A line's place is the byte at which its split
starts and its order within the split, so places follow the order of lines
without any task reading a whole file; positions without gaps follow from the
number of rows in each split.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _below(root: str, path: Column) -> Column:
    """The part of a file's path below ``root``."""
    folder = urlsplit(root).path.rstrip("/") + "/"
    return F.substring(path, F.instr(path, folder) + len(folder), F.length(path))


def log_tree_files(spark: SparkSession, root: str) -> DataFrame:
    """(log_file) for every file of the tree, empty ones included, from Spark's own listing of the tree."""
    found = spark.read.option("recursiveFileLookup", "true").text(root).inputFiles()
    return spark.createDataFrame([(f,) for f in found], "path string").select(_below(root, F.col("path")).alias("log_file"))


def log_tree_lines(spark: SparkSession, root: str) -> DataFrame:
    """(log_file, line_no, value) for every line; only line feeds end one.

    ``line_no`` is the line's place: a struct of its split's first byte and its
    order within the split.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(root, lineSep="\n")
    return lines.select(
        _below(root, F.col("_metadata.file_path")).alias("log_file"),
        F.struct(F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row")).alias("line_no"),
        "value")


def number_within_files(rows: DataFrame, name: str = "record_id") -> DataFrame:
    """Add each row's zero-based position in its log file, by ``line_no``.

    Rows are numbered within their split and moved up by the number of rows in
    the file's earlier splits.
    """
    place = rows.withColumn("_split", F.col("line_no.split"))
    of_split = Window.partitionBy("log_file", "_split").orderBy("line_no")
    counts = place.groupBy("log_file", "_split").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("log_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("log_file", "_split", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_begin"))
    numbered = place.withColumn("_at", F.row_number().over(of_split) - 1).join(begins, ["log_file", "_split"])
    return numbered.select(*rows.columns, (F.col("_begin") + F.col("_at")).alias(name))
