"""Quality rules: text statistics, and a classifier over hashed word and character n-grams.

A document passes if its statistics are within bounds and a logistic regression
gives it a calibrated probability of good quality above a fixed threshold.  The
regression sees the shares of hashed words, word pairs and byte 3-grams in the
text.  It is fitted on labelled rows and scores texts in Arrow batches.

Words are runs of anything but ASCII white space.  Null and empty texts have
zero statistics and fail the bounds.  Repeated rows get equal results.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from walltrace.llm.common import in_slices, likely_in, staged, table, text_or_empty

WORD_BUCKETS, PAIR_BUCKETS, BYTE_BUCKETS = 1024, 1024, 2048
SCALE = 10.0  # n-gram shares are small; the regression converges faster on larger values
SLICE = 64  # texts whose vectors, 32 KB each, a task holds at a time
KEEP_FROM = 0.3
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)  # the golden ratio's bits, an odd multiplier that mixes well


class Model(NamedTuple):
    weights: np.ndarray
    intercept: float
    slope: float
    offset: float


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside runs of ``window`` words that occur twice or more in the list."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ranks = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    length = 1
    while length < window:  # rank runs of twice the length by the ranks of their halves
        step = min(length, window - length)
        _, ranks = np.unique(ranks[:-step] * (int(ranks.max()) + 1) + ranks[step:], return_inverse=True)
        length += step
        if int(ranks.max()) + 1 == len(ranks):
            return 0
    starts = np.bincount(ranks)[ranks] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:len(starts)] += starts
    edges[window:] -= starts
    return int(np.count_nonzero(np.cumsum(edges)))


def statistics(text: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    characters = len(text) - int(seen[0x80:0xC0].sum())  # bytes that continue a character don't count
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), characters - int(seen[list(SPACES)].sum()), int(seen[list(SYMBOLS)].sum()),
            len(lines) - len(set(lines)), repeated_words(words))


def hashed(text: bytes, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words, word pairs and byte 3-grams."""
    codes: dict[bytes, int] = {w: zlib.crc32(w) for w in set(words)}
    single = np.array([codes[w] for w in words], np.uint64)
    pairs = (single[:-1] * HASH_STEP + single[1:]) * HASH_STEP
    raw = np.frombuffer(text, np.uint8).astype(np.uint64)
    grams = ((raw[:-2] << np.uint64(16)) + (raw[1:-1] << np.uint64(8)) + raw[2:]) * HASH_STEP
    top = np.uint64(40)
    return ((single % np.uint64(WORD_BUCKETS)).astype(np.int64),
            ((pairs >> top) % np.uint64(PAIR_BUCKETS)).astype(np.int64),
            ((grams >> top) % np.uint64(BYTE_BUCKETS)).astype(np.int64))


def shares(text: bytes) -> np.ndarray:
    """The vector that the regression is fitted on."""
    sizes = (WORD_BUCKETS, PAIR_BUCKETS, BYTE_BUCKETS)
    return np.concatenate([np.sqrt(np.bincount(b, minlength=n) / max(1, len(b))) * SCALE
                           for b, n in zip(hashed(text, text.split()), sizes)])


@F.arrow_udf(ArrayType(DoubleType()))
def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in in_slices(batches, SLICE):
        yield pa.array([shares(t) for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.float64()))


def fit(labelled: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id") -> Model | None:
    """Fit on all labelled rows; None if only one class is labelled.

    Four fifths of them train the regression.  The rest calibrate it: a second
    regression maps its raw scores to probabilities.  The vectors, mostly zeros, are
    written to the shared folder in short form, as they may outgrow the memory.
    """
    dense = labelled.where(F.col(label).isNotNull()).select(
        array_to_vector(features(text_or_empty(text))).alias("_dense"),
        F.col(label).cast("double").alias("label"),
        (F.pmod(F.xxhash64(F.lit("calibrate"), F.col(key)), F.lit(5)) == 0).alias("calibrates"))
    short = VectorAssembler(inputCols=["_dense"], outputCol="features").transform(
        VectorSizeHint(inputCol="_dense", size=WORD_BUCKETS + PAIR_BUCKETS + BYTE_BUCKETS).transform(dense))
    rows = staged(short.drop("_dense"), "quality-examples")
    classes = {(r["calibrates"], r["label"]) for r in rows.select("calibrates", "label").distinct().collect()}
    if len({label for calibrates, label in classes if not calibrates}) < 2:
        return None
    model = LogisticRegression(maxIter=60, regParam=0.003, standardization=False).fit(rows.where(~F.col("calibrates")))
    slope, offset = 1.0, 0.0
    if len({label for calibrates, label in classes if calibrates}) == 2:
        raw = model.transform(rows.where("calibrates")).select(
            array_to_vector(F.slice(vector_to_array("rawPrediction"), 2, 1)).alias("features"), "label")
        scale = LogisticRegression(maxIter=50, regParam=0.01).fit(raw)
        slope, offset = float(scale.coefficients[0]), float(scale.intercept)
    return Model(model.coefficients.toArray(), float(model.intercept), slope, offset)


def judge(model: Model | None) -> Callable[[Column], Column]:
    """A column function from texts to their statistics and ``p_good``, the calibrated probability.

    Without a model every text is taken to be good.
    """
    @F.arrow_udf(f"struct<{STATISTICS.replace(' long', ': long')}, p_good: double>")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = [column.split()[0] for column in STATISTICS.split(", ")]
        for texts in in_slices(batches):
            rows, good = [], []
            for text in texts.cast(pa.binary()).to_pylist():
                rows.append(statistics(text, text.split()))
                raw = 0.0 if model is None else float(shares(text) @ model.weights) + model.intercept
                good.append(1.0 if model is None else 1 / (1 + np.exp(-np.clip(model.slope * raw + model.offset, -50, 50))))
            columns = np.array(rows, np.int64).reshape(-1, len(names))
            yield pa.StructArray.from_arrays(
                [*(pa.array(columns[:, i]) for i in range(len(names))), pa.array(good, pa.float64())], [*names, "p_good"])
    return judged


def out_of_bounds(judged: Column) -> Column:
    """Too short, or made up of repetition for more than 30 in 100 words."""
    return (judged["n_words"] < 20) | (100 * judged["n_repeat_words"] > 30 * judged["n_words"])


def keep_good(docs: DataFrame, model: Model | None, text: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows whose text is within bounds and probably of good quality, with all their columns."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(F.struct(*columns).alias("_row"), judge(model)(text_or_empty(text)).alias("_judged"))
    judged = F.col("_judged")
    return rows.where(~out_of_bounds(judged) & (judged["p_good"] >= keep_from)).select("_row.*")


def fit_on_tables(docs: DataFrame, spark: SparkSession, folder: str) -> Model | None:
    """Fit on the documents for which the folder's ``labels`` table gives a quality.

    Texts without a label are left out before the join, so that few of them are shuffled.
    """
    labels = table(spark, folder, "labels").select("doc_id", "quality").where(F.col("quality").isNotNull())
    texts = likely_in(docs.select("doc_id", "text"), labels, "doc_id")
    return fit(texts.join(labels.hint("merge"), "doc_id"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    judged = F.col("_judged")
    failed = out_of_bounds(judged)
    return docs.select("doc_id", judge(fit_on_tables(docs, spark, folder))(text_or_empty("text")).alias("_judged")).select(
        "doc_id", "_judged.n_words", "_judged.word_chars", "_judged.n_symbols", "_judged.n_dup_lines",
        "_judged.n_repeat_words", failed.alias("base_failed"),
        (~failed & (judged["p_good"] >= KEEP_FROM)).alias("kept"), "_judged.p_good")
