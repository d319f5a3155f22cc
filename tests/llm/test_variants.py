"""Spelling variants against a brute-force version, on words made up for the tests."""

import random
import re
from collections import Counter

import pytest

from walltrace.llm import variants


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(texts):
    found = Counter()
    for text in texts:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found.update(w for w in re.findall("[a-zÀ-ÿ]+", lower) if len(w) >= 5)
    n = {w: k for w, k in found.items() if k >= 3}
    rows = {}
    for w in n:
        around = [v for v in n if near(v, w)]
        best = min(around, key=lambda v: (-n[v], v), default=None)
        rows[w] = (len(around), best if best and n[best] >= 2 * n[w] else None)
    result = set()
    for w, (count, form) in rows.items():
        root = w
        while rows[root][1]:
            root = rows[root][1]
        result.add((w, form, root, n[w], count, n.get(form)))
    return result


def made_up(seed):
    rng = random.Random(seed)
    base = ["".join(rng.choice("abcdeÉéüß") for _ in range(rng.choice([5, 6, 7, 25, 40]))) for _ in range(40)]
    base += ["aaaaa", "aaaaaa", "aaaaaaa", "aabaa", "ababa", "babab", "a" * 300, "a" * 299, "÷×÷×÷"]
    words = []
    for word in base:
        for _ in range(rng.randrange(12)):
            at = rng.randrange(len(word))
            variant = word[:at] + rng.choice(["", word[at], "x" + word[at], "z"]) + word[at + 1:]
            words += [variant] * rng.choice([1, 2, 3, 4, 9, 20])
        words += [word] * rng.randrange(30)
    rng.shuffle(words)
    texts = [rng.choice([" ", ", ", "\n", "1"]).join(rng.choice([w, w.upper() if w.isascii() else w]) for w in words[i:i + 20])
             for i in range(0, len(words), 20)]
    return [None, "", "1234 ! 漢字", *texts]


# Few words a branch: many branches, and branches that the letter counts don't divide.
@pytest.mark.parametrize("branch_words", [50_000, 20, 1])
def test_variants(spark, branch_words):
    texts = made_up(branch_words)
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    got = variants.spelling_variants(docs, branch_words=branch_words)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = got.collect()
    assert len(rows) == len({r["word"] for r in rows})
    assert set(map(tuple, rows)) == brute_force(texts)


def test_empty_table(spark):
    assert variants.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
