"""Remove text that repeats earlier text, wherever in the corpus that stands.

Every string of 100 bytes that also starts earlier is a repeat, and the bytes
under repeats go.  Earlier means in a document with a smaller id, or further up
in the same one.  Strings never reach across documents.

Sorting all suffixes would take several times the corpus in disk.  Instead a
sample of suffixes is compared and the outcome for the others is induced from
it.  Each string is represented by the place in it whose next 24 bytes hash
lowest, so equal strings have the same one.  Neighbouring strings mostly share
it and form a run.  A run that is equal to an earlier run, first string to last,
consists of repeats.  Where runs agree on the sampled place but not altogether,
at the edges of copied passages, they are cut into blocks of a few strings and
compared in the same way, by the bytes that a block's strings have in common.
Only where blocks differ too are strings compared one by one.  All comparisons
are of 64-bit hashes.

Texts are taken as UTF-8, null ones as empty; texts under 100 bytes stay whole.
A null id comes before all others.  Rows that share an id are told apart by
their texts; those that are equal in both count as one document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walltrace.llm.common import table, text_or_empty

STRING = 100
SAMPLED = 24
BLOCK = 8
# Stands for a null id where documents are matched; rows that share an id are told apart anyway.
LOWEST = -(1 << 63)
# Places that hold many different runs are spread over this many tasks.
PARTS = 256
MOST_CROWDED = 1024
SAMPLED_TEXTS = 32
RUN_COLUMNS = ["key", "run", "place", "whole"]
BASE = 0x9E3779B97F4A7C15 | 1


@lru_cache(maxsize=1)
def byte_codes() -> np.ndarray:
    return np.random.default_rng(5).integers(1, 1 << 64, 256, np.uint64)


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base squared, ... modulo 2 to the 64."""
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out[:count]


class Hashes:
    """Hashes of all substrings of one text, each from two prefix sums."""

    held = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def __init__(self, text: bytes):
        if len(Hashes.held[0]) <= len(text):
            size = 2 * len(text) + 1
            Hashes.held = powers(BASE, size), powers(pow(BASE, -1, 1 << 64), size)
        up, self.down = Hashes.held
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(byte_codes()[np.frombuffer(text, np.uint8)] * up[:len(text)], out=self.sums[1:])

    def of(self, begin: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        code = (self.sums[begin + length] - self.sums[begin]) * self.down[begin]
        code ^= code >> np.uint64(29)
        code *= np.uint64(0xBF58476D1CE4E5B9)
        return code ^ (code >> np.uint64(32))


def runs_of(text: bytes) -> tuple[np.ndarray, ...]:
    """Per run: its first string, its number of strings, the hash at its sampled place and the hash of the whole run."""
    hashes = Hashes(text)
    places = np.arange(len(text) - SAMPLED + 1)
    codes = hashes.of(places, SAMPLED)
    # The lowest hash within each string, with its place in the low bits; so the first of equal ones wins.
    lowest = (codes & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    width, size = STRING - SAMPLED + 1, 1
    while size < width:
        step = min(size, width - size)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        size += step
    sampled = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(sampled, prepend=-1))
    count = np.diff(np.append(first, len(sampled)))
    return first, count, codes[sampled[first]], hashes.of(first, count + STRING - 1) + count.astype(np.uint64)


def packed(first: np.ndarray, count: np.ndarray | int, text: bytes) -> np.ndarray:
    """A run in one number: its place, 16 bits that tell its text from others with the same id, and its length."""
    return first << 24 | (zlib.crc32(text) & 0xFFFF) << 8 | count


def unpacked(runs: list[int] | None, text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First strings and lengths of the runs that are this text's."""
    numbers = np.array(runs or [], np.int64)
    numbers = numbers[(numbers >> 8 & 0xFFFF) == (zlib.crc32(text) & 0xFFFF)]
    return numbers >> 24, numbers & 0xFF


def emit(documents: list[int], columns: list[tuple[np.ndarray, ...]], keys: pa.Array) -> pa.RecordBatch:
    """The columns' rows, each with its document's key; of equal runs only the first."""
    key = keys.to_numpy()[np.repeat(documents, [len(c[0]) for c in columns])]
    run, place, whole = (np.concatenate(c).view(np.int64) for c in zip(*columns))
    order = np.lexsort((run, key, whole, place))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(place[order]) != 0) | (np.diff(whole[order]) != 0)
    return pa.RecordBatch.from_arrays([pa.array(c[order[new]]) for c in (key, run, place, whole)], RUN_COLUMNS)


def parts_of_texts(batches: Iterator[pa.RecordBatch], of_text, held: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Apply ``of_text`` to each text, and its runs if given; emit the results a few megabytes of text at a time."""
    for batch in batches:
        documents, columns, size = [], [], 0
        inputs = [batch.column(name).to_pylist() for name in ("_text", "_runs") if name in batch.schema.names]
        for i, (text, *runs) in enumerate(zip(*inputs)):
            if len(text) >= STRING:
                documents.append(i)
                columns.append(of_text(text, *runs))
                size += len(text)
                if size >= held:
                    yield emit(documents, columns, batch.column("_key"))
                    documents, columns, size = [], [], 0
        if documents:
            yield emit(documents, columns, batch.column("_key"))


def sampled_runs(text: bytes) -> tuple[np.ndarray, ...]:
    """All runs of a text: packed, the hash at the sampled place and the hash of the whole run."""
    first, count, place, whole = runs_of(text)
    return packed(first, count, text), place, whole


def blocks_of(text: bytes, runs: list[int]) -> tuple[np.ndarray, ...]:
    """Blocks of the given runs: packed, the hash of what any string in the block has, and the hash of the whole block."""
    first, count = unpacked(runs, text)
    hashes = Hashes(text)
    codes = hashes.of(first[:, None] + np.arange(STRING - SAMPLED + 1), SAMPLED)
    # Blocks are laid out from the sampled place, so that equal strings fall into equal parts of a block.
    sampled = first + np.argmin(codes >> np.uint64(32), axis=1)
    last = sampled[:, None] - BLOCK * np.arange(-(-(STRING - SAMPLED + 1) // BLOCK))
    begin = np.maximum(last - BLOCK + 1, first[:, None])
    size = np.minimum(last + 1, (first + count)[:, None]) - begin
    held = size > 0
    last, begin, size = last[held], begin[held], size[held]
    return packed(begin, size, text), hashes.of(last, STRING - BLOCK + 1), hashes.of(begin, size + STRING - 1) + size.astype(np.uint64)


def sampled_blocks(text: bytes) -> tuple[np.ndarray, ...]:
    """The blocks of all runs of a text."""
    return blocks_of(text, sampled_runs(text)[0].tolist())


def strings_of(text: bytes, runs: list[int]) -> tuple[np.ndarray, ...]:
    """Each string of the given runs: packed, and its hash twice, as nothing is left to tell apart."""
    first, count = unpacked(runs, text)
    at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    codes = Hashes(text).of(at, STRING)
    return packed(at, 1, text), codes, codes


def without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each text, given where its runs of first occurrences are; all other strings are repeats."""
    for batch in batches:
        rows = []
        for text, runs in zip(batch.column("_text").to_pylist(), batch.column("_runs").to_pylist()):
            removed = np.zeros(len(text), bool)
            if len(text) >= STRING:
                strings = len(text) - STRING + 1
                first, count = unpacked(runs, text)
                edges = np.bincount(first, minlength=strings + 1) - np.bincount(first + count, minlength=strings + 1)
                repeats = np.cumsum(edges[:strings]) == 0
                cover = np.zeros(len(text) + 1, np.int64)
                cover[:strings] += repeats
                cover[STRING:] -= repeats
                removed = np.cumsum(cover[:-1]) > 0
            spans = int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1))
            kept = np.frombuffer(text, np.uint8)[~removed].tobytes()
            rows.append((len(text), len(text) - len(kept), spans, kept))
        columns = list(zip(*rows)) or [[], [], [], []]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["_id", "n_bytes", "n_removed", "n_spans", "kept"])


def parts(texts: DataFrame, of_text) -> DataFrame:
    """The rows that ``of_text`` makes of each text."""
    made = texts.mapInArrow(lambda batches: parts_of_texts(batches, of_text), ", ".join(f"{c} long" for c in RUN_COLUMNS))
    return made.where("place is not null")


def first_occurrences(runs: DataFrame, crowded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first of all equal runs: those without a different one at their place, and the others.

    Runs at a ``crowded`` place are spread over several tasks and all count as
    differing, which costs a closer look at them but changes no result.
    """
    spread = runs.join(F.broadcast(crowded.withColumn("crowd", F.lit(1))), "place", "left").select(
        "key", "run", "place", "whole", F.coalesce("crowd", F.lit(0)).alias("crowd"))
    spread = spread.withColumn("part", F.col("crowd") * F.pmod("whole", F.lit(PARTS))).repartition("place", "part")
    wholes = spread.groupBy("place", "part", "whole").agg(F.min(F.struct("key", "run")).alias("first"), F.max("crowd").alias("crowd"))
    # One shuffle serves the grouping, the count per place and both results.
    there = F.count("first").over(Window.partitionBy("place", "part")) + F.col("crowd")
    counted = wholes.select("first", there.alias("there"))
    return counted.where("there = 1").select("first.*"), counted.where("there > 1").select("first.*")


def crowded_places(texts: DataFrame, of_text) -> DataFrame:
    """The places with most runs, at most ``MOST_CROWDED``, in one of ``SAMPLED_TEXTS`` texts.

    They only decide how rows are dealt out to tasks.
    """
    some = parts(texts.where(F.pmod(F.xxhash64("_key"), F.lit(SAMPLED_TEXTS)) == 0), of_text)
    return some.groupBy("place").count().orderBy(F.desc("count"), "place").limit(MOST_CROWDED).select("place")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes."""
    given = F.col(key).cast("long")
    rows = docs.select(
        F.coalesce(given, F.lit(LOWEST)).alias("_key"), given.alias("_id"), text_or_empty(text).cast("binary").alias("_text"))

    def with_runs(runs: DataFrame, how: str) -> DataFrame:
        return rows.join(runs.groupBy(F.col("key").alias("_key")).agg(F.collect_list("run").alias("_runs")), "_key", how)

    # Whole copies of an earlier document need no comparison: every string in them is a repeat.
    originals = rows.groupBy(F.unhex(F.sha1("_text"))).agg(F.min("_key").alias("_key")).select("_key")
    new_runs, differing_runs = first_occurrences(parts(rows.join(originals, "_key", "left_semi"), sampled_runs), crowded_places(rows, sampled_runs))
    new_blocks, differing_blocks = first_occurrences(parts(with_runs(differing_runs, "inner"), blocks_of), crowded_places(rows, sampled_blocks))
    strings = parts(with_runs(differing_blocks, "inner"), strings_of)
    new_strings = strings.groupBy("place").agg(F.min(F.struct("key", "run")).alias("first")).select("first.*")
    news = new_runs.union(new_blocks).union(new_strings)
    return with_runs(news, "left").mapInArrow(
        without_repeats, "_id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("_id", key)


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    cut = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
