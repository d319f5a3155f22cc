"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walltrace.session import shared_dir

BITMAP_BITS = 32768  # of one bitmap that Spark builds
MOST_BITMAPS = 4096


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a table folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_shared_dir(spark: SparkSession, name: str) -> str:
    """A path for one run's files under the shared checkpoint folder, not created yet."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    What follows no longer depends on the executors that computed it, and both
    sides of a later join are dealt anew, so that Spark may split hot keys.
    """
    path = new_shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def likely_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs in ``keys``, and at most about one in eight of the others.

    Put before a join, it keeps long rows that would find no partner out of the
    shuffle.  Keys are marked in bitmaps of eight bits a key, 16 MB at most; beyond
    that more of the others stay.
    """
    maps = max(1, min(MOST_BITMAPS, -(-keys.count() * 8 // BITMAP_BITS)))
    place = F.pmod(F.xxhash64(key), F.lit(maps * BITMAP_BITS))
    number, bit = F.floor(place / BITMAP_BITS).alias("_map"), (place % BITMAP_BITS).alias("_bit")
    marked = keys.select(number, bit).groupBy("_map").agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.expr("shiftright(_byte, cast(_bit % 8 as int)) & 1") == 1
    return (rows.select("*", number, bit).join(F.broadcast(marked), "_map").withColumn("_byte", byte)
            .where(found).select(*[F.col(f"`{c}`") for c in rows.columns]))


def text_or_empty(text: str | Column) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def in_slices(batches: Iterator[pa.Array], rows: int = 256) -> Iterator[pa.Array]:
    """The batches cut into slices, so that a function over long texts holds the results of few at a time."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)
