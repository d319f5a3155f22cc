"""Looping text against a brute-force search, on words made up for the tests."""

import hashlib
import random

from walltrace.llm import loops


def brute_force(words, min_words=24, min_periods=3):
    found = []
    for q in range(1, len(words) // min_periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            stretch = words[i:j + q]
            if j > i and len(stretch) >= max(min_words, min_periods * q) and not any(
                    all(a == b for a, b in zip(stretch, stretch[p:])) for p in range(1, q)):
                found.append((i, len(stretch), q))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up(rng):
    letters = rng.choice([1, 2, 3, 8])
    words = []
    for _ in range(rng.randrange(6)):
        part = [f"w{rng.randrange(letters)}" for _ in range(rng.randrange(1, 12))]
        words += part * rng.randrange(1, 9) + part[:rng.randrange(len(part))]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(1)
    texts = [made_up(rng) for _ in range(1500)]
    together = loops.find_runs([[w.encode() for w in words] for words in texts])
    for words, runs in zip(texts, together):
        assert runs == brute_force(words)
        # The automaton alone finds them too.
        assert loops.runs_within([int(w[1:]) for w in words]) == runs


def test_long_loop_of_one_word():
    words = [b"then"] * 100_000
    assert loops.find_runs([[b"a", *words, b"b"]]) == [[(1, 100_000, 1)]]


def test_documents(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "é" * 5000, "a b " * 12, "one word " * 30, *["\n ".join(made_up(rng)) for _ in range(200)]]
    rows = [(i % 150 if i else None, t, "kept", "clash") for i, t in enumerate(texts)] + [(4, texts[4], "kept", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, runs string").repartition(3)
    got = sorted((r["doc_id"] or 0, r["n_words"], tuple(map(tuple, r["runs"])), r["collapsed"])
                 for r in loops.collapse_loops(docs).collect())

    def expected(i, text):
        words = (text or "").encode().split()
        runs = brute_force(words)
        gone = {p for start, length, period in runs for p in range(start + period, start + length)}
        return i or 0, len(words), tuple(runs), b" ".join(w for p, w in enumerate(words) if p not in gone).decode()

    assert got == sorted(expected(r[0], r[1]) for r in rows)
    assert loops.collapse_loops(docs.limit(0)).count() == 0

    digests = {(r["doc_id"], r["runs_sha256"]): r for r in loops.loop_digests(docs).collect()}
    for i, text, *_ in rows:
        _, _, runs, left = expected(i, text)
        key = hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        row = digests[i, key]
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (row["start"], row["length"], row["period"]) == best and row["n_runs"] == len(runs)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
