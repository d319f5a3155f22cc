"""Folders of CSV files with a header each, whose columns may differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# A line whose quotes all enclose whole values (doubled ones inside them) and are closed on it.
_CELL = r'(?:(?:"[^"]*+")++|[^",]*+)'
_WHOLE_RECORD = rf"^{_CELL}(?:,{_CELL})*+$"


def _reader(spark: SparkSession, whole: bool = True) -> DataFrameReader:
    """Values may hold quotes (doubled), commas and, if files are read as a whole, line breaks."""
    return spark.read.options(header=True, multiLine=whole, quote='"', escape='"',
                              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def _files_of_whole_lines(spark: SparkSession, folder: str) -> set[str]:
    """The CSV files in which every line is a record of its own, so that many tasks can share a file."""
    line = F.col("value")
    whole = (line == "") | (line.rlike(_WHOLE_RECORD) & line.rlike(r"[^\x00-\x20]"))
    lines = spark.read.option("pathGlobFilter", "*.csv").text(folder)
    files = lines.groupBy(F.input_file_name().alias("file")).agg(F.bool_and(whole).alias("whole"))
    return {r["file"] for r in files.where("whole").collect()}


def csv_tables(spark: SparkSession, folder: str, name: str = "dataset") -> list[DataFrame]:
    """The folder's CSV files as tables of text, one or two tables for each different header.

    Rows carry their file's name, without ``.csv``, as ``name``.  Empty cells are
    null.  Files are looked through here for values with line breaks: one that may
    hold them is read by a single task, any other by as many as its size asks for.
    """
    splittable = _files_of_whole_lines(spark, folder)
    by_header: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for file in spark.read.option("pathGlobFilter", "*.csv").text(folder).inputFiles():
        whole = file not in splittable
        header = tuple(_reader(spark, whole).csv(file).columns)
        if header:
            by_header.setdefault((header, whole), []).append(file)
    tables = []
    for (header, whole), files in by_header.items():
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        rows = _reader(spark, whole).schema(schema).csv(files)
        tables.append(rows.select(F.regexp_extract("_metadata.file_name", r"^(.*)\.csv$", 1).alias(name),
                                  *[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in header if c != name]))
    return tables
