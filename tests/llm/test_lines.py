"""Shared lines against a brute-force version, on rows made up for the tests."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from walltrace.llm import lines


def expected(rows, min_chars=40, min_documents=5):
    """(id, text) -> the kept text, line by line."""
    def key(line):
        stripped = line.strip(" \t\n\v\f\r")
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in stripped)
    order = lambda i: (i is not None, i or 0)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(order(i))
    gone = {k: max(v) for k, v in holders.items() if len(k) >= min_chars and len(v) >= min_documents}
    return [[line for line in (text or "").split("\n") if gone.get(key(line), order(i)) == order(i)] for i, text in rows]


def made_up(seed, n):
    rng = random.Random(seed)
    common = ["é" * 39, "Ü" * 40, "A licence line that is found in every second document ever", *[f"notice number {i} " * 3 for i in range(12)]]
    rows = [(None, None), (7, ""), (8, "\n\n"), (9, "\r" + common[2].upper() + " \t")]
    for i in range(20, 20 + n):
        picked = [rng.choice([common[2], rng.choice(common), f"own line {rng.random()} of this document alone"]) for _ in range(rng.randrange(9))]
        rows.append((i, "\n".join(rng.choice([p, p.upper(), f" {p}\r", f" {p}"]) for p in picked)))
    # A repeated row, two texts of one id, and rows without an id.
    return [*rows, rows[-1], (20, common[2] + "\nmore"), *[(None, common[2] + f"\n{i}") for i in range(7)]]


@pytest.mark.parametrize("partitions", [1, 40])
def test_shared_lines(spark, partitions):
    rows = made_up(partitions, 300)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        docs = spark.createDataFrame([(*r, n, "x") for n, r in enumerate(rows)], "doc_id long, text string, copy int, n_lines string")
        got = {r["copy"]: r for r in lines.keep_bitmaps(docs).withColumn("left", lines.remaining_text()).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(got) == len(rows)
    for n, ((_, text), kept) in enumerate(zip(rows, expected(rows))):
        whole = (text or "").split("\n")
        assert got[n]["left"] == "\n".join(kept)
        assert (got[n]["n_lines"], got[n]["n_dropped"]) == (len(whole), len(whole) - len(kept))
        bits = np.unpackbits(np.frombuffer(zlib.decompress(got[n]["kept_lines"]), np.uint8))[:len(whole)]
        assert [line for line, bit in zip(whole, bits) if bit] == kept


def test_small_batches_and_empty_table(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        rows = made_up(5, 60)
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        got = sorted((r["n_lines"], r["left"]) for r in lines.keep_bitmaps(docs).withColumn("left", lines.remaining_text()).collect())
        assert got == sorted(((t or "").count("\n") + 1, "\n".join(k)) for (_, t), k in zip(rows, expected(rows)))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert lines.keep_bitmaps(docs.limit(0)).count() == 0


def test_digests_of_whole_documents(spark, sf001):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    want = {i: hashlib.sha256("\n".join(k).encode()).hexdigest() for (i, _), k in zip(docs, expected(docs))}
    assert {r["doc_id"]: r["kept_sha256"] for r in lines.shared_line_removal(spark, sf001).collect()} == want
