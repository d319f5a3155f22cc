"""Find benchmark passages, edited ones included, in training documents.

Benchmark items are cut into runs of three words.  How many documents hold each
run is counted over the whole corpus, and each item is searched for by its
rarer runs.  Where enough of them meet in a document, Smith-Waterman alignment
compares item and passage word by word: a match scores 1, a replaced, missing
or added word -1.  A passage is a copy if its score reaches 0.6 of the item's
length, which allows for replacing every fifth word.  Of longer items an excerpt
of 40 words that reaches that share is a copy as well.

A copy of that score keeps a known number of an item's runs, so leaving out
half of that number loses none.  Items are searched for in blocks of bounded
size, each sent to all tasks; documents are never shuffled.

Words are letters and digits in lower case.  Null and empty documents hold no
passages; null items and those under three words are not searched for.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walltrace.llm.common import table, text_or_empty

RUN = 3
MIN_SHARE = 0.6
EXCERPT = 40
ITEMS_A_BLOCK = 5_000
WORD = re.compile(r"\w+")


class Items:
    """A block of benchmark items and the runs of words to search for them by."""

    def __init__(self, rows: list[tuple[int, str]]):
        self.ids, self.words, self.numbers = [], [], {}
        for item, text in rows:
            words = [self.numbers.setdefault(w, len(self.numbers)) for w in WORD.findall(text.lower())]
            if len(words) >= RUN:
                self.ids.append(item)
                self.words.append(np.array(words, np.int64))
        runs = [self.codes(w) for w in self.words]
        self.run = np.concatenate([np.empty(0, np.int64), *runs])
        self.item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        self.offset = np.concatenate([np.empty(0, np.int64), *(np.arange(len(r)) for r in runs)])
        self.needed = np.ones(len(runs), np.int64)
        self._sort()

    def _sort(self) -> None:
        order = np.argsort(self.run, kind="stable")
        self.run, self.item, self.offset = self.run[order], self.item[order], self.offset[order]

    def codes(self, words: np.ndarray) -> np.ndarray:
        """A number for each run of words; -1 if it has a word that no item has."""
        size = len(self.numbers) + 1
        parts = [words[i:len(words) - RUN + 1 + i] for i in range(RUN)]
        return np.where(np.min(parts, axis=0) < 0, -1, reduce(lambda code, part: code * size + part, parts))

    def read(self, text: str) -> np.ndarray:
        """The document's words by their numbers, -1 for those that no item has."""
        found = self.numbers.get
        return np.array([found(w, -1) for w in WORD.findall(text.lower())], np.int64)

    def present(self, words: np.ndarray) -> np.ndarray:
        """The items' runs found among the words, each once."""
        if len(words) < RUN or not len(self.run):
            return np.empty(0, np.int64)
        codes = np.unique(self.codes(words))
        at = np.minimum(np.searchsorted(self.run, codes), len(self.run) - 1)
        return codes[self.run[at] == codes]

    def keep_rare(self, documents: dict[int, int]) -> None:
        """Leave out each item's most frequent runs, as far as no copy can be missed for it."""
        frequency = np.array([documents.get(r, 0) for r in self.run.tolist()], np.int64)
        order = np.lexsort((-frequency, self.item))
        rank = np.empty(len(order), np.int64)
        first = np.searchsorted(self.item[order], np.arange(len(self.ids)))
        rank[order] = np.arange(len(order)) - first[self.item[order]]
        lengths = np.minimum([len(w) for w in self.words], EXCERPT)
        surviving = np.maximum(1, np.floor((1 - (RUN - 1) * (1 - MIN_SHARE)) * lengths - (RUN - 1) + 1e-9).astype(np.int64))
        left_out = surviving // 2
        left_out[surviving == 1] = 0
        kept = rank >= left_out[self.item]
        self.run, self.item, self.offset = self.run[kept], self.item[kept], self.offset[kept]
        self.needed = surviving - left_out

    def copies(self, text: str) -> list[tuple[int, float]]:
        """(item, alignment score over the item's length) of each copy in a document."""
        words = self.read(text)
        if len(words) < RUN or not len(self.run):
            return []
        codes = self.codes(words)
        places = np.flatnonzero(codes >= 0)
        low, high = (np.searchsorted(self.run, codes[places], side) for side in ("left", "right"))
        starts: dict[int, list[int]] = defaultdict(list)
        for place, a, b in zip(places[low < high].tolist(), low[low < high].tolist(), high[low < high].tolist()):
            for k in range(a, b):
                starts[int(self.item[k])].append(place - int(self.offset[k]))
        found = []
        for item, at in starts.items():
            length = len(self.words[item])
            if len(at) < self.needed[item]:
                continue
            at = np.sort(at)
            groups = np.split(at, np.flatnonzero(np.diff(at) > length) + 1)
            passages = [words[max(0, g[0] - length):g[-1] + 2 * length] for g in groups if len(g) >= self.needed[item]]
            scores = [align(self.words[item], p) for p in passages]
            best = max(scores, default=0) / length
            if best >= MIN_SHARE or any(holds_excerpt(self.words[item], p, score) for p, score in zip(passages, scores)):
                found.append((self.ids[item], best))
        return found


def holds_excerpt(item: np.ndarray, passage: np.ndarray, score: int) -> bool:
    """Whether a passage copies some ``EXCERPT`` words in a row of an item; ``score`` is that of the whole item."""
    least = MIN_SHARE * EXCERPT
    return score >= least and any(align(item[i:i + EXCERPT], passage) >= least for i in range(len(item) - EXCERPT + 1))


def align(item: np.ndarray, passage: np.ndarray) -> int:
    """The best Smith-Waterman score of two word lists."""
    steps = np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        above = np.maximum(row - 1, 0)
        above[1:] = np.maximum(above[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(above + steps) - steps
        best = max(best, int(row.max()))
    return best


def blocks(docs: DataFrame, benchmark: DataFrame, text: str, item: str, item_text: str) -> Iterator[Items]:
    """The benchmark in blocks, each with its rare runs chosen by counts over all documents."""
    rows = benchmark.where(F.col(item_text).isNotNull() & F.col(item).isNotNull()).select(
        F.col(item).alias("item"), F.col(item_text).alias("text"))
    count = -(-rows.count() // ITEMS_A_BLOCK)
    for block in range(count):
        items = Items([tuple(r) for r in rows.where(F.pmod(F.xxhash64("item"), F.lit(count)) == block).collect()])

        def runs(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                held = [items.present(items.read(t)) for t in batch.column(0).to_pylist()]
                found, documents = np.unique(np.concatenate([np.empty(0, np.int64), *held]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(documents)], ["run", "documents"])

        counted = docs.select(text_or_empty(text)).mapInArrow(runs, "run long, documents long")
        items.keep_rare({r["run"]: r["total"] for r in counted.groupBy("run").agg(F.sum("documents").alias("total")).collect()})
        yield items


def copies_of(items: Items) -> Callable[[Column], Column]:
    """A column function from texts to the benchmark items that they copy."""
    @F.arrow_udf("array<struct<item: long, similarity: double>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item", pa.int64()), ("similarity", pa.float64())]))
        for texts in batches:
            yield pa.array([[{"item": i, "similarity": s} for i, s in items.copies(t)] for t in texts.to_pylist()], kind)
    return found


def benchmark_copies(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                     item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, item, similarity): one row for each benchmark item that a document copies."""
    parts = [docs.select(F.col(key), F.explode(copies_of(items)(text_or_empty(text))).alias("_copy")).select(
        key, F.col("_copy.item").alias(item), "_copy.similarity") for items in blocks(docs, benchmark, text, item, item_text)]
    none = docs.select(F.col(key), F.lit(0).cast("long").alias(item), F.lit(0.0).alias("similarity")).limit(0)
    return reduce(DataFrame.unionByName, parts) if parts else none


def without_copies(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                   item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that copy no benchmark item, with all their columns."""
    kept = docs
    for items in blocks(docs, benchmark, text, item, item_text):
        kept = kept.where(F.size(copies_of(items)(text_or_empty(text))) == 0)
    return kept


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every copy of a benchmark item in the documents."""
    return benchmark_copies(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
