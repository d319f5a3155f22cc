"""Spelling variants: words one letter apart, each traced to the more frequent word it probably stands for.

Words are arranged in a trie by how often they hold each letter: one level per
letter or group of accented letters.  One inserted, deleted or replaced letter
changes these counts by a surplus of one and a deficit of one at most, so a
depth-first search with that budget reaches all possible neighbours of a word;
the words at the leaves are then compared letter by letter.

The trie is spread over the cluster.  Its upper part, every branch with more
words than fit one task, is small and known to all tasks; each word is stored
in the branch it belongs to and sent as a query to the branches that its budget
reaches.  A branch that its counts can't divide further is dealt to several
tasks.

A word is a run of letters, A-Z lower-cased.  Null and empty texts have none, an
empty table gives an empty result, and repeated rows count again.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walltrace.llm.common import staged, text_or_empty

MIN_LETTERS = 5
MIN_COUNT = 3
# A variant's form is at least this many times as frequent.
TIMES = 2
BRANCH_WORDS = 30_000
# Frequent letters first, so that the upper levels divide the words well; accented letters share the last levels.
LETTERS = "enatiorhsulcdgbfzmwyvxqpkj"
ACCENTED_GROUPS = 6
LEVELS = len(LETTERS) + ACCENTED_GROUPS
UPPER_LEVELS = 16
# Words up to this length are compared in arrays.
WIDTH = 24
WORDS_AT_ONCE = 10_000
PAIRS_AT_ONCE = 1 << 18
REMEMBERED = 100_000


def word_counts(docs: DataFrame, text: str = "text", min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for every word of enough letters found often enough in all texts."""
    runs = re.compile(f"[a-zÀ-ÿ]{{{MIN_LETTERS},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for whole in batch.column(0).cast(pa.binary()):
                seen.update(runs(whole.as_py().lower().decode("utf-8", "replace")))
                if len(seen) > REMEMBERED:
                    yield counted()
                    seen.clear()
        yield counted()

    return (docs.select(text_or_empty(text).alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def letter_counts(words: list[bytes]) -> np.ndarray:
    """One row per word in Latin-1: the count of each level's letters, up to 255."""
    level = np.array([LETTERS.find(chr(b)) if b < 128 else len(LETTERS) + b % ACCENTED_GROUPS for b in range(256)], np.int32)
    counts = np.empty((len(words), LEVELS), np.uint8)
    for first in range(0, len(words), WORDS_AT_ONCE):
        some = words[first:first + WORDS_AT_ONCE]
        row = np.repeat(np.arange(len(some), dtype=np.int32) * LEVELS, [len(w) for w in some])
        found = np.bincount(row + level[np.frombuffer(b"".join(some), np.uint8)], minlength=len(some) * LEVELS)
        counts[first:first + len(some)] = np.minimum(found, 255).reshape(-1, LEVELS)
    return counts


class Budget:
    """Queries on their way down the trie, with the surplus and deficit spent so far."""

    def __init__(self, rows: np.ndarray, surplus: np.ndarray, deficit: np.ndarray):
        self.rows, self.surplus, self.deficit = rows, surplus, deficit

    @staticmethod
    def of(n: int) -> Budget:
        return Budget(np.arange(n), np.zeros(n, np.int16), np.zeros(n, np.int16))

    def spend(self, counts: np.ndarray, branch: int) -> Budget:
        """Those that can follow a branch with the given count; ``counts`` is all queries' counts at its level."""
        over = counts[self.rows].astype(np.int16) - branch
        surplus, deficit = self.surplus + np.maximum(over, 0), self.deficit + np.maximum(-over, 0)
        kept = (surplus <= 1) & (deficit <= 1)
        return Budget(self.rows[kept], surplus[kept], deficit[kept])


def upper_trie(words: DataFrame, branch_words: int) -> dict[bytes, tuple[list[int], int]]:
    """The branches that hold more than ``branch_words`` words: the counts that follow each, and its number of words.

    There are at most ``UPPER_LEVELS`` / ``branch_words`` of them per word.
    """
    def branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = letter_counts(latin(batch.column("word")))
            for level in range(UPPER_LEVELS + 1):
                found, n = np.unique(np.ascontiguousarray(counts[:, :level + 1]), axis=0, return_counts=True)
                above = [row[:level].tobytes() for row in found]
                yield pa.RecordBatch.from_arrays([pa.array(above, pa.binary()), pa.array(found[:, level].astype(np.int32)), pa.array(n)],
                                                 ["above", "count", "n"])

    found = words.select("word").mapInArrow(branches, "above binary, count int, n long")
    large = (found.groupBy("above", "count").agg(F.sum("n").alias("n")).groupBy("above")
             .agg(F.sum("n").alias("n"), F.collect_list("count").alias("counts")).where(F.col("n") > branch_words))
    return {bytes(r["above"]): (sorted(r["counts"]), r["n"]) for r in large.toLocalIterator()}


def latin(words: pa.Array) -> list[bytes]:
    return [w.encode("latin-1") for w in words.to_pylist()]


def deal(trie: dict[bytes, tuple[list[int], int]], branch_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send each word to its own branch to be ``stored``, and to all branches in reach as a query."""
    def reached(counts: np.ndarray, queries: Budget, branch: bytes) -> Iterator[tuple[bytes, Budget]]:
        if branch not in trie or len(branch) == UPPER_LEVELS:
            yield branch, queries
            return
        for count in trie[branch][0]:
            further = queries.spend(counts[:, len(branch)], count)
            if len(further.rows):
                yield from reached(counts, further, branch + bytes([count]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = letter_counts(latin(batch.column("word")))
            for branch, queries in reached(counts, Budget.of(len(batch)), b""):
                parts = -(-trie[branch][1] // branch_words) if branch in trie else 1
                own = (queries.surplus == 0) & (queries.deficit == 0)
                chosen = batch.take(pa.array(queries.rows))
                place = np.array([zlib.crc32(w) % parts for w in latin(chosen.column("word"))]) if parts > 1 else np.zeros(len(chosen))
                for part in range(parts):
                    stored = own & (place == part)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([branch] * len(chosen), pa.binary()), pa.array(np.full(len(chosen), part, np.int32)),
                         chosen.column("word"), chosen.column("n"), pa.array(stored)], ["branch", "part", "word", "n", "stored"])
    return rows


def alike(stored: np.ndarray, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (asked, stored) of rows of letter counts within the budget, by depth-first search.

    ``stored`` is sorted, so that each branch of the trie is a range of its rows.
    """
    def below(level: int, first: int, past: int, queries: Budget) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        n = past - first
        if level == LEVELS or n * len(queries.rows) <= 1024 or n == 1:
            for part in range(0, len(queries.rows), max(1, 65_536 // n)):
                some = slice(part, part + max(1, 65_536 // n))
                over = asked[queries.rows[some], None, level:].astype(np.int16) - stored[None, first:past, level:]
                total = over.sum(axis=2)
                surplus = np.maximum(over, 0).sum(axis=2)
                fits = (surplus + queries.surplus[some, None] <= 1) & (surplus - total + queries.deficit[some, None] <= 1)
                a, b = np.nonzero(fits)
                yield queries.rows[some][a], b + first
            return
        column = stored[first:past, level]
        edges = [0, *(np.flatnonzero(column[1:] != column[:-1]) + 1).tolist(), n]
        for a, b in zip(edges, edges[1:]):
            further = queries.spend(asked[:, level], int(column[a]))
            if len(further.rows):
                yield from below(level + 1, first + a, first + b, further)

    if len(stored):
        yield from below(0, 0, len(stored), Budget.of(len(asked)))


def one_edit_apart(a: bytes, b: bytes) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


class Spellings:
    """Words in arrays, from the left and from the right, to compare many pairs at once."""

    def __init__(self, words: list[bytes]):
        self.words = words
        self.length = np.array([len(w) for w in words], np.int32)
        self.left = np.array([w[:WIDTH] for w in words], f"S{WIDTH}").view(np.uint8).reshape(-1, WIDTH)
        self.right = np.array([w[::-1][:WIDTH] for w in words], f"S{WIDTH}").view(np.uint8).reshape(-1, WIDTH)
        self.head = self.left[:, :2].copy().view(np.uint16)[:, 0]
        self.tail = self.right[:, :2].copy().view(np.uint16)[:, 0]

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which of the pairs are one edit apart.

        An edit leaves the two first or the two last letters of a word of five alone.
        """
        at = np.flatnonzero((self.head[a] == self.head[b]) | (self.tail[a] == self.tail[b]))
        a, b = a[at], b[at]
        shorter, longer = np.minimum(self.length[a], self.length[b]), np.maximum(self.length[a], self.length[b])
        shared = sum(np.where((differ := side[a] != side[b]).any(axis=1), differ.argmax(axis=1), WIDTH) for side in (self.left, self.right))
        found = (shared >= longer - 1) & (longer - shorter <= 1) & (a != b)
        for i in np.flatnonzero(longer > WIDTH):
            found[i] = one_edit_apart(self.words[a[i]], self.words[b[i]])
        return at[found]


def nearest_of_branch(rows: pa.Table) -> pa.Table:
    """For each query of a branch: its number of near words there and the most frequent one."""
    words = latin(rows["word"])
    n = rows["n"].to_numpy()
    stored = np.flatnonzero(rows["stored"].to_numpy())
    spellings = Spellings(words)
    vectors, kind = np.unique(letter_counts(words), axis=0, return_inverse=True)
    kind = kind.reshape(-1)
    # Rows by kind: the words of one kind hold the same letters.
    asked, asked_at = by_kind(np.arange(len(words)), kind, len(vectors))
    kept, kept_at = by_kind(stored, kind, len(vectors))
    present = np.flatnonzero(np.diff(kept_at))
    rank = np.empty(len(words), np.int64)
    order = sorted(range(len(words)), key=lambda i: (-n[i], words[i]))
    rank[order] = np.arange(len(words))
    near = np.zeros(len(words), np.int64)
    best = np.full(len(words), len(words))

    def compare(a: np.ndarray, b: np.ndarray) -> None:
        """Compare the words of pairs of kinds."""
        across = kept_at[b + 1] - kept_at[b]
        pairs = (asked_at[a + 1] - asked_at[a]) * across
        ends = np.cumsum(pairs)
        for first in range(0, int(ends[-1]) if len(ends) else 0, PAIRS_AT_ONCE):
            number = np.arange(first, min(first + PAIRS_AT_ONCE, int(ends[-1])))
            of = np.searchsorted(ends, number, side="right")
            number -= ends[of] - pairs[of]
            left, right = asked[asked_at[a[of]] + number // across[of]], kept[kept_at[b[of]] + number % across[of]]
            found = spellings.near(left, right)
            near[:] += np.bincount(left[found], minlength=len(near))
            np.minimum.at(best, left[found], rank[right[found]])

    held, size = [], 0
    for a, b in alike(vectors[present], vectors):
        held.append((a, present[b]))
        size += len(a)
        if size > PAIRS_AT_ONCE // 4:
            compare(*map(np.concatenate, zip(*held)))
            held, size = [], 0
    if held:
        compare(*map(np.concatenate, zip(*held)))
    found = np.flatnonzero(near)
    forms = np.array(order)[best[found]]
    return pa.table({"word": rows["word"].take(pa.array(found)), "n_near": near[found], "form": rows["word"].take(pa.array(forms)), "form_n": n[forms]})


def by_kind(rows: np.ndarray, kind: np.ndarray, kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows ordered by kind, and where each kind begins."""
    ordered = rows[np.argsort(kind[rows], kind="stable")]
    return ordered, np.concatenate([[0], np.cumsum(np.bincount(kind[rows], minlength=kinds))])


def near_words(words: DataFrame, branch_words: int = BRANCH_WORDS) -> DataFrame:
    """(word, n_near, form, form_n) for each of the distinct ``words`` (word, n) that has words one edit away.

    Words have five letters at least, of a-z and the accented letters of Latin-1.
    ``form`` is the most frequent of them, the first in code-point order among equals.
    """
    dealt = words.mapInArrow(deal(upper_trie(words, branch_words), branch_words), "branch binary, part int, word string, n long, stored boolean")
    found = dealt.groupBy("branch", "part").applyInArrow(nearest_of_branch, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), F.col("form")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.order")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each row of ``forms`` (word, form): where following the forms ends.

    Each round doubles the steps taken.  Forms grow in frequency, so there are no circles.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        beyond = reached.select(F.col("word").alias("at"), F.col("root").alias("next"))
        reached = staged(reached.join(beyond, F.col("root") == F.col("at"), "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        moved = reached.where("moved").limit(1).count()
        reached = reached.select("word", "root")
        if not moved:
            return reached


def spelling_variants(docs: DataFrame, text: str = "text", branch_words: int = BRANCH_WORDS) -> DataFrame:
    """Every frequent word of the texts with the form it is probably a variant of, if any, and the root its forms lead to."""
    words = staged(word_counts(docs, text), "words")
    near = staged(near_words(words, branch_words), "near-words")
    forms = near.join(words, "word").where(F.col("form_n") >= TIMES * F.col("n")).select("word", "form", "form_n")
    traced = forms.join(roots(forms), "word")
    return (words.join(near.select("word", "n_near"), "word", "left").join(traced, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
