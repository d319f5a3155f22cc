"""Near-duplicate groups by SimHash fingerprints.

A text's fingerprint takes, for each of 64 bits, the majority over the hashes
of its word shingles.  Texts whose fingerprints differ in two bits at most are
linked; a group is everything reachable over links.

Two such fingerprints agree in at least six of their eight bytes.  An inverted
index therefore lists fingerprints under every choice of six byte positions
with their values: meeting in one list means that the tally of shared bytes
reaches that minimum.  Within a list only the two other bytes vary, so it holds
65,536 fingerprints at most, however many documents share them, and the
partners of each are looked up by flipping one or two bits rather than by
pairing up the list.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text
of fewer words than a shingle is hashed as one; null, empty and blank texts
have the fingerprint zero and group like any others.  Rows with a null id are
grouped too, but don't name a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walltrace.llm.common import staged, table, text_or_empty

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(shingle, len(words)) - 1:].tolist()
    codes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops)], np.uint64)
    set_bits = np.zeros(64, np.int64)
    for block in np.array_split(codes, len(codes) // 65_536 + 1):
        set_bits += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(codes), bitorder="little").view(np.uint64)[0])


def fingerprints(shingle: int = SHINGLE_WORDS) -> Callable[[Column], Column]:
    """A column function from texts to fingerprints, as signed 64-bit numbers."""
    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            codes = [fingerprint(t, shingle) for t in texts.cast(pa.binary()).to_pylist()]
            yield pa.array(np.array(codes, np.uint64).view(np.int64))
    return of


def byte_choices() -> list[tuple[int, np.ndarray]]:
    """For each pair of byte positions left out: the mask of the other six, and all flips of one or two bits in the pair."""
    choices = []
    for left_out in combinations(range(8), 2):
        bits = [1 << (8 * byte + bit) for byte in left_out for bit in range(8)]
        flips = bits + [a | b for a, b in combinations(bits, 2)]
        mask = ~sum(bits) & 0xFFFFFFFFFFFFFFFF
        choices.append((mask - (1 << 64) if mask >> 63 else mask, np.array(flips, np.uint64)))
    return choices


def links(distinct: DataFrame, code: str = "code") -> DataFrame:
    """Pairs (a, b), a before b, of fingerprints that differ in one or two bits."""
    choices = byte_choices()
    postings = distinct.select(F.col(code).alias("_code"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col(code).bitwiseAND(F.lit(mask)).alias("six"))
        for i, (mask, _) in enumerate(choices)])).alias("_at"))
    lists = postings.groupBy("_at").agg(F.collect_set("_code").alias("_codes")).where(F.size("_codes") > 1)

    def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            choice = batch.column("choice").to_numpy(zero_copy_only=False)
            codes = batch.column("_codes")
            per_code = np.repeat(choice, np.diff(codes.offsets.to_numpy()))
            flat = codes.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            for i in np.unique(choice):
                listed = np.sort(flat[per_code == i])
                for flip in choices[i][1]:
                    flipped = listed ^ flip
                    at = np.minimum(np.searchsorted(listed, flipped), len(listed) - 1)
                    found = (listed[at] == flipped) & (listed < flipped)
                    if found.any():
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(listed[found].view(np.int64)), pa.array(flipped[found].view(np.int64))], ["a", "b"])

    return lists.select("_at.choice", "_codes").mapInArrow(partners, "a long, b long").distinct()


def components(pairs: DataFrame) -> DataFrame:
    """(node, root) for every node of the graph; nodes have the same root if and only if they are connected.

    Each round gives a node the least root among itself and its neighbours, then
    the root of that root, until nothing changes.
    """
    both = staged(pairs.select("a", "b").union(pairs.select(F.col("b"), F.col("a"))), "links")
    roots = staged(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "roots")
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, F.col("node") == F.col("a")).select("node", "root", F.least("root", "near").alias("low"))
        jump = roots.select(F.col("node").alias("_at"), F.col("root").alias("_beyond"))
        found = staged(lower.join(jump, F.col("low") == F.col("_at")).select(
            "node", F.least("low", "_beyond").alias("root"), (F.least("low", "_beyond") < F.col("root")).alias("moved")), "roots")
        roots = found.select("node", "root")
        if not found.where("moved").limit(1).count():
            return roots


def groups_of_codes(coded: DataFrame, key: str) -> DataFrame:
    """(code, root, group_id) for the fingerprints of ``coded`` (key, code); linked ones have the same root."""
    first = staged(coded.groupBy("code").agg(F.min(key).alias("first")), "first")
    roots = components(links(first))
    rooted = first.join(roots, F.col("code") == F.col("node"), "left").select(
        "code", "first", F.coalesce("root", "code").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("group_id"))
    return staged(rooted.join(groups, "root").select("code", "root", "group_id"), "groups")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs``: its id, its fingerprint (``code``) and its group's smallest id (``group_id``)."""
    coded = staged(docs.select(F.col(key).alias("_key"), fingerprints(shingle)(text_or_empty(text)).alias("code")), "codes")
    return coded.join(groups_of_codes(coded, "_key"), "code").select(F.col("_key").alias(key), "code", "group_id")


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest id; rows without an id come last.

    Rows are told apart by id and text, so different texts that share an id are
    judged one by one.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit(""))
    place = [name.alias("name"), F.xxhash64(text_or_empty(text)).alias("copy")]
    coded = staged(docs.select(F.col(key).alias("id"), *place, fingerprints(shingle)(text_or_empty(text)).alias("code")), "codes")
    order = F.struct(F.col("id").isNull(), "id", "copy", "name")
    kept = (coded.join(groups_of_codes(coded, "id"), "code").groupBy("root").agg(F.min(order).alias("kept"))
            .select("kept.name", "kept.copy"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *place)
    return rows.join(kept, ["name", "copy"], "left_semi").dropDuplicates(["name", "copy"]).select("row.*")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), F.col("group_id").alias("component_id"))
