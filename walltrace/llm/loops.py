"""Looping text: stretches of words that repeat with a fixed period, as broken crawls and generators leave them.

A run is a stretch of consecutive words with smallest period q, of enough words
and at least three periods, that no neighbouring word extends.

Runs are found with a suffix automaton.  Its suffix links form a tree, kept as a
link-cut tree whose preferred paths hold the word at which their strings ended
last.  Adding a word accesses the path of the new prefix and recolours it; each
recoloured segment tells how long a suffix ended ``distance`` words ago.  If it
is at least twice as long as that distance, the last words repeat with that
period, and where the next word breaks the period the run is complete.

Most text has no runs, and the automaton is the slow part.  Within a run every
group of eight words recurs no farther than one period away, so only stretches
where that holds are given to it; no run lies outside them.

Words are runs of anything but ASCII white space.  Null, empty and blank texts
have no words and no runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walltrace.llm.common import text_or_empty

MIN_WORDS = 24
MIN_PERIODS = 3
GROUP = 8
# About how many words are searched for recurring groups at once.
CHUNK_WORDS = 200_000
FOUND = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton: each state's link and longest length, and the state of each prefix."""
    moves: list[dict[int, int]] = [{}]
    link, length, prefixes = [-1], [0], []
    last = 0
    for word in words:
        new = len(link)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and word not in moves[state]:
            moves[state][word] = new
            state = link[state]
        if state >= 0:
            target = moves[state][word]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(link)
                moves.append(moves[target].copy())
                link.append(link[target])
                length.append(length[state] + 1)
                link[target] = link[new] = copy
                while state >= 0 and moves[state].get(word) == target:
                    moves[state][word] = copy
                    state = link[state]
        prefixes.append(new)
        last = new
    return link, length, prefixes


class LastEnds:
    """A forest with the time of the last access below each node, as a link-cut tree without relinking.

    Node 0 stands for none.  Each preferred path is a splay tree ordered by
    depth; its root holds the path's time.
    """

    def __init__(self, parents: list[int]):
        self.parent = [max(p, 0) for p in parents]
        self.left = [0] * len(parents)
        self.right = [0] * len(parents)
        self.time = [-1] * len(parents)

    def raise_to_root(self, x: int) -> None:
        parent, left, right = self.parent, self.left, self.right
        root = x
        while True:
            p = parent[x]
            if not p or left[p] != x and right[p] != x:
                break
            g = parent[p]
            if g and (left[g] == p or right[g] == p):
                root = g
                self.rotate(p if (left[g] == p) == (left[p] == x) else x)
            else:
                root = p
            self.rotate(x)
        self.time[x] = self.time[root]

    def rotate(self, x: int) -> None:
        parent, left, right = self.parent, self.left, self.right
        p = parent[x]
        g = parent[p]
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner:
            parent[inner] = p
        parent[p] = x
        parent[x] = g
        if g:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x

    def access(self, node: int, now: int) -> list[tuple[int, int]]:
        """Set the time from ``node`` up to its root; returns each former segment's lowest node and time."""
        segments, below = [], 0
        while node:
            self.raise_to_root(node)
            before = self.time[node]
            if before >= 0:
                segments.append((node, before))
            self.time[self.right[node]] = before
            self.right[node] = below
            below = node
            node = self.parent[node]
        self.time[below] = now
        return segments


def runs_within(words: list[int], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a sequence."""
    link, length, prefixes = suffix_links(words)
    ends = LastEnds(link)
    found = []
    for i, state in enumerate(prefixes):
        for node, before in ends.access(state, i):
            period = i - before
            total = length[node] + period
            if total >= min_periods * period and total >= min_words and (
                    i + 1 == len(words) or words[i + 1] != words[i + 1 - period]):
                found.append((i + 1 - total, total, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping_stretches(codes: np.ndarray, begins: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (begin, end) outside which there are no runs, over texts joined end to end.

    ``begins`` holds each text's first word; no stretch reaches across one.
    """
    n = len(codes) - GROUP + 1
    if n < 1:
        return []
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    for step, factor in ((1, 0xBF58476D1CE4E5B9), (2, 0x94D049BB133111EB), (4, 0xD6E8FEB86659FD93)):
        mixed = mixed[:-step] * np.uint64(factor) + mixed[step:]
    text = np.zeros(len(codes), np.int64)
    np.add.at(text, begins[begins < len(codes)], 1)
    text = np.cumsum(text)
    whole = text[:n] == text[GROUP - 1:]
    order = np.argsort(mixed, kind="stable")
    gaps = np.diff(order)
    far = len(codes)
    gaps[(mixed[order[1:]] != mixed[order[:-1]]) | (text[order[1:]] != text[order[:-1]])] = far
    nearest = np.full(n, far)
    nearest[order[1:]] = gaps
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gaps)
    loops = whole & (nearest < far)
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], loops, [False]]).astype(np.int8)))
        first, past = edges[::2], edges[1::2]
        words = past - first + GROUP - 1
        longest_period = np.where(words >= MIN_WORDS, words // MIN_PERIODS, 0)
        kept = np.zeros(n, bool)
        kept[loops] = nearest[loops] <= np.repeat(longest_period, past - first)
        if kept.sum() == loops.sum():
            return list(zip(first.tolist(), (past + GROUP - 1).tolist()))
        loops = kept


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words."""
    lengths = np.array([len(words) for words in texts], np.int64)
    ends = np.cumsum(lengths)
    begins = ends - lengths
    ids: dict[bytes, int] = {}
    for words in texts:
        ids.update(dict.fromkeys(words, 0))
    ids = dict(zip(ids, range(len(ids))))
    codes = np.fromiter((ids[w] for words in texts for w in words), np.int64, int(lengths.sum()))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for a, b in looping_stretches(codes, begins):
        of = int(np.searchsorted(ends, a, side="right"))
        at = a - int(begins[of])
        found[of] += [(at + start, length, period) for start, length, period in runs_within(codes[a:b].tolist())]
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by a space, without what runs repeat after their first period."""
    if runs:
        steps = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            steps[start + period] += 1
            steps[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]
    return b" ".join(words)


def chunks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    held, size = [], 0
    for text in texts.cast(pa.binary()):
        held.append((text.as_py() or b"").split())
        size += len(held[-1])
        if size >= CHUNK_WORDS:
            yield held
            held, size = [], 0
    yield held


def repetition(text: Column) -> Column:
    """A struct of the text's word count, its runs and its text with each run cut to one period."""
    @F.arrow_udf(FOUND)
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, runs, left = [], [], []
            for chunk in chunks(texts):
                for words, found in zip(chunk, find_runs(chunk)):
                    counts.append(len(words))
                    runs.append(found)
                    left.append(collapse(words, found))
            flat = np.array([run for found in runs for run in found], np.int64).reshape(-1, 3)
            parts = pa.StructArray.from_arrays([pa.array(flat[:, i].copy()) for i in range(3)], ["start", "length", "period"])
            ends = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(ends, parts), pa.array(left, pa.binary()).cast(pa.string())],
                ["n_words", "runs", "collapsed"])
    return of(text)


def collapse_loops(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed``, the text with each run cut to one period; columns of these names are replaced."""
    found = docs.withColumn("_loops", repetition(text_or_empty(text)))
    return found.select(*[c for c in docs.columns if c not in ("n_words", "runs", "collapsed", "_loops")], "_loops.*")


def most_repeated(runs: Column) -> Column:
    """The run with most periods, compared exactly; the first of equals; null if there are none."""
    return F.reduce(F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))), F.get(runs, 0), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def loop_digests(docs: DataFrame) -> DataFrame:
    """Runs of every document: their number, the most repeated one, and digests of all runs and of the collapsed text."""
    best = most_repeated(F.col("runs"))
    return (collapse_loops(docs.select("doc_id", "text")).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), ""), 256)
        .alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))
