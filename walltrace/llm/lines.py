"""Lines that many documents share, such as menus and licence notices, kept in one document only.

A line's key is the line without ASCII white space at its ends, A-Z lower-cased.
Keys of enough code points that are found in enough documents are boilerplate:
all lines with such a key go, except in the document with the largest id among
its holders.

Only 128-bit hashes of the keys are shuffled.  They are range-partitioned by
hash and document and sorted by document and position, so that a key held by a
third of all documents spreads over many tasks.  Each task streams its rows: the
first document of a key keeps its lines, those of later ones go.  A task can't
judge the keys at its two ends alone, as neighbours may hold more of them; it
passes on the rows of a few documents for each, which are judged together.

The result is a compressed bitmap of kept lines for each document, not text.

Null texts count as empty; an empty text is one empty line.  Rows that share an
id are one document, and so are the rows without an id, which come before all
others.  An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walltrace.llm.common import staged, table, text_or_empty

MIN_CHARS = 40
MIN_DOCUMENTS = 5
WHITE = b" \t\n\v\f\r"
ADDED = ["n_lines", "n_dropped", "kept_lines"]


def line_hashes(min_chars: int) -> Callable[[Column], Column]:
    """A column function from texts to the position and key hash of each line whose key is long enough."""
    @F.arrow_udf("array<struct<line:int,high:long,low:long>>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            at, codes, ends = [], [], [0]
            for text in texts.cast(pa.binary()).to_pylist():
                for i, line in enumerate(text.split(b"\n")):
                    if len(line) >= min_chars:
                        key = line.strip(WHITE).lower()
                        if len(key) >= min_chars and len(key.decode("utf-8", "replace")) >= min_chars:
                            at.append(i)
                            codes.append(xxhash.xxh3_128_digest(key))
                ends.append(len(at))
            halves = np.frombuffer(b"".join(codes), np.int64).reshape(-1, 2)
            lines = pa.StructArray.from_arrays(
                [pa.array(at, pa.int32()), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())], ["line", "high", "low"])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines)
    return of


def changes(values: pa.ChunkedArray) -> np.ndarray:
    """Whether each value differs from the one before it; two nulls are equal.  The first counts as different."""
    before, after = values.slice(0, len(values) - 1), values.slice(1)
    equal = pc.or_(pc.fill_null(pc.equal(before, after), False), pc.and_(pc.is_null(before), pc.is_null(after)))
    return np.concatenate([[True], ~equal.to_numpy(zero_copy_only=False)]) if len(values) else np.zeros(0, bool)


def judge(min_documents: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stream one partition's lines, sorted by key and falling document, to those that go.

    Rows of the partition's first and last key come out as ``open``, unless more
    than ``min_documents`` documents before them hold the key; no more than the
    rows of that many documents are held in memory.
    """
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: pa.Table, new: np.ndarray, keep: np.ndarray, is_open: bool) -> Iterator[pa.RecordBatch]:
            if keep.any():
                chosen = rows.append_column("new", pa.array(new)).filter(pa.array(keep))
                yield from chosen.append_column("open", pa.array(np.full(len(chosen), is_open))).to_batches()

        held, first_key = None, True
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            new_key = changes(rows["high"]) | changes(rows["low"])
            new = new_key | changes(rows["id"])
            starts = np.flatnonzero(new_key)
            sizes = np.diff(np.append(starts, len(rows)))
            seen = np.cumsum(new)
            rank = seen - np.repeat(seen[starts], sizes) + 1
            total = np.repeat(rank[starts + sizes - 1], sizes)
            early, last = rank <= min_documents, np.arange(len(rows)) >= starts[-1]
            opening = np.zeros(len(rows), bool)
            if first_key and len(starts) > 1:
                opening[:starts[1]] = True
                first_key = False
            yield from out(rows, new, ~early | ~last & ~opening & (total >= min_documents) & (rank > 1), False)
            yield from out(rows, new, opening & early, True)
            held = rows.filter(pa.array(last & early)).combine_chunks()
        if held is not None:
            yield from out(held, changes(held["id"]), np.ones(len(held), bool), True)
    return stream


def dropped_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """The rows (id, copy, line) that go, of rows (high, low, id, copy, line)."""
    order = ["high", "low", F.desc("id")]
    schema = T.StructType([*lines.schema.fields, T.StructField("new", T.BooleanType()), T.StructField("open", T.BooleanType())])
    judged = staged(lines.repartitionByRange(*order).sortWithinPartitions(*order, "copy", "line")
                    .mapInArrow(judge(min_documents), schema), "judged-lines")
    # Two keys of each partition at most, with a few documents each.
    unsure = judged.where("open")
    holders = unsure.groupBy("high", "low").agg(F.sum(F.col("new").cast("int")).alias("holders"), F.max("id").alias("largest"))
    settled = unsure.join(holders, ["high", "low"]).where(
        (F.col("holders") >= min_documents) & ~F.col("id").eqNullSafe(F.col("largest")))
    return judged.where("NOT open").select("id", "copy", "line").unionByName(settled.select("id", "copy", "line"))


@F.arrow_udf(T.BinaryType())
def bitmap(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
    """One bit per line, set for kept lines, deflated."""
    def of(n: int, gone: list[int] | None) -> bytes:
        bits = np.ones(n, np.uint8)
        bits[gone or []] = 0
        return zlib.compress(np.packbits(bits).tobytes(), 1)
    return pa.array(map(of, n_lines.to_pylist(), dropped.to_pylist()), pa.binary())


@F.arrow_udf(T.StringType())
def cut(text: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def of(lines: str | None, packed: bytes | None) -> str | None:
        if lines is None or packed is None:
            return lines
        bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8)).tolist()
        return "\n".join(line for line, kept in zip(lines.split("\n"), bits) if kept)
    return pa.array(map(of, text.to_pylist(), bitmaps.to_pylist()), pa.string())


def keep_bitmaps(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_lines``, the bitmap of kept lines; columns of these names are replaced."""
    whole = text_or_empty(text)
    # The text's hash tells apart rows that share an id.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col(key).alias("id"),
                       F.xxhash64(whole).alias("copy"), F.size(F.split(whole, "\n", -1)).alias("n_lines"))
    found = docs.select(F.col(key).alias("id"), F.xxhash64(whole).alias("copy"), F.explode(line_hashes(min_chars)(whole)).alias("at"))
    gone = (dropped_lines(found.select("at.high", "at.low", "id", "copy", "at.line"), min_documents)
            .groupBy(F.col("id").alias("gone_id"), F.col("copy").alias("gone_copy")).agg(F.collect_set("line").alias("gone")))
    judged = rows.join(gone, F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("copy") == F.col("gone_copy")), "left")
    return judged.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in ADDED], F.col("n_lines").cast("long"),
                         F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
                         bitmap("n_lines", "gone").alias("kept_lines"))


def remaining_text(text: str = "text", bitmaps: str = "kept_lines", n_dropped: str = "n_dropped") -> Column:
    """The text's kept lines; only texts that lose lines are sent to Python."""
    loses = F.col(n_dropped) > 0
    return F.when(loses, cut(F.when(loses, text_or_empty(text)), F.when(loses, F.col(bitmaps)))).otherwise(text_or_empty(text))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and dropped lines of every document, with a digest of what is left."""
    judged = keep_bitmaps(table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_lines", "n_dropped", F.sha2(remaining_text(), 256).alias("kept_sha256"))
