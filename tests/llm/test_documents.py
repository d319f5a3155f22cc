"""Document operators against brute-force versions, on rows made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from walltrace.llm import decontaminate, pii, quality, repeats, secrets, simhash
from walltrace.llm.spans import written

WORDS = "the of and a to in is that river stone cloud paper green walk slowly under bright engine".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", str(rng.randrange(50))]) for _ in range(n))


def frame(spark, texts, extra=""):
    rows = [(i, t, "o", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, code long").repartition(3)


def test_fingerprints_and_groups(spark):
    rng = random.Random(1)
    texts = [None, "", "  \n", "One two", "ONE TWO", *[prose(rng, 200) for _ in range(20)]]
    texts += [t.replace("river", "rivers", 1) for t in texts[5:15]] + [texts[6]] * 30
    got = {r["doc_id"]: r for r in simhash.near_duplicates(frame(spark, texts)).collect()}

    def code(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes = [code(t) for t in texts]
    assert [got[i]["code"] % (1 << 64) for i in range(len(texts))] == codes
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, d in enumerate(codes) if (c ^ d).bit_count() <= 2) for c in codes]
    assert [got[i]["group_id"] for i in range(len(texts))] == group
    assert simhash.keep_first(frame(spark, texts)).count() == len(set(group))


def test_one_row_of_each_group_is_kept(spark):
    rng = random.Random(5)
    a, b, c, d = (prose(rng, 80) for _ in range(4))
    rows = [(3, a), (3, b), (1, b), (None, c), (None, c), (None, a), (7, d), (7, d), (9, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "x", n, None) for n, (i, t) in enumerate(rows)],
                                 "doc_id long, text string, _dropped string, code int, name string").repartition(3)
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted([(3, a), (1, b), (None, c), (7, d), (8, "")], key=str)
    assert simhash.keep_first(docs.limit(0)).count() == 0


def test_links_find_every_pair_within_two_bits(spark):
    rng = random.Random(2)
    codes = {rng.getrandbits(64) for _ in range(40)}
    codes |= {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in list(codes) * 3}
    signed = {c - (1 << 64) if c >> 63 else c for c in codes}
    found = {frozenset((r["a"], r["b"])) for r in simhash.links(spark.createDataFrame([(c,) for c in signed], "code long")).collect()}
    assert found == {frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) % (1 << 64)).bit_count() <= 2}


def test_repeated_strings_are_cut(spark):
    rng = random.Random(3)
    base = "".join(rng.choice("abcdé ") for _ in range(1500))
    texts = [None, "", "z" * 700, "zy" * 200, "é" * 80]
    for _ in range(80):
        cuts = [(a := rng.randrange(1300), a + rng.choice([50, 99, 100, 130, 200])) for _ in range(rng.randrange(5))]
        texts.append("".join(base[a:b] + "x" * rng.randrange(3) for a, b in cuts))
    got = {r["doc_id"]: r for r in repeats.remove_repeats(frame(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            gone[p:p + 100] |= data[p:p + 100] in seen
            seen.add(data[p:p + 100])
        assert bytes(got[i]["kept"]) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert got[i]["n_spans"] == np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)
        assert (got[i]["n_bytes"], got[i]["n_removed"]) == (len(data), gone.sum())


def test_repeats_with_null_and_shared_ids(spark):
    rng = random.Random(4)
    a, b, c = prose(rng, 60), prose(rng, 60), prose(rng, 60)
    rows = [(None, a, 1), (3, a + "\n" + c, 1), (3, b, 2), (3, b, 2), (4, b, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int")
    got = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in repeats.remove_repeats(docs).collect())
    assert got[0] == (0, len(a), 0) and got[-1] == (4, len(b), len(b))
    assert got[1:4] == sorted([(3, len(a + c) + 1, len(a)), (3, len(b), 0), (3, len(b), 0)])
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_personal_data_matches_plain_patterns(spark):
    def digits(v):
        return [int(c) for c in v if c.isdigit()]

    def luhn(v):
        return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits(v)[::-1])) % 10 == 0

    patterns = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
                ("ip", r"[0-9]+(\.[0-9]+){3}", lambda v: all(int(x) <= 255 for x in v.split("."))),
                ("card", r"[0-9]([ -]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(v)),
                ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)]
    rng = random.Random(4)
    texts = ["".join(rng.choice("ab@.@.-+ 0123456789().%_é7 4") for _ in range(rng.randrange(60))) for _ in range(800)]
    texts += [None, "1" * 20_000, "a" * 20_000 + "@", "a@b.c_d@e.f", "card 4111 1111 1111 1111."]
    found = frame(spark, texts).select("text", written(pii.all_spans(pii.personal_data("text", None))).alias("w")).collect()
    for r in found:
        assert r["w"] == ",".join(f"{k}:{m.start()}:{m.end()}" for k, p, ok in patterns for m in re.finditer(p, r["text"] or "") if ok(m[0]))


def test_redaction_keeps_other_columns(spark):
    rows = pii.redact(frame(spark, ["mail a@b.example now", None, "none"]), None).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == ["mail [EMAIL] now", None, "none"] and rows[0]["code"] == 0


def test_added_spans_recover_glued_cards(spark):
    # Made-up card numbers; the two in a row form one run of digits that is no card.
    texts = [f"pay {c} now" for c in ("4111111111111111", "5500005555555559", "4012888888881881") for _ in range(40)]
    texts += [f"id {n:016d} ok" for n in range(7, 7 + 400 * 11, 11)] + ["both 4111111111111111 5500005555555559 here"]
    docs = frame(spark, texts)
    found = docs.select("doc_id", pii.personal_data("text", pii.fit(docs)).alias("f")).where(F.col("doc_id") == len(texts) - 1)
    assert found.select(written(F.col("f.added.card"))).first()[0] == "card:5:21,card:22:38"


def test_context_decides_between_numbers_of_one_shape(spark):
    # Made-up numbers of one range: those after "card" have a right check digit, of those after "order" one in ten has.
    def checked(n):
        doubled = sum(int(c) if i % 2 else int(c) * 2 - 9 * (int(c) > 4) for i, c in enumerate(str(n)[::-1]))
        return f"{n}{-doubled % 10}"

    texts = [f"card {checked(411111111111000 + 37 * n)} now" for n in range(200)] + [f"order {4111111111110000 + 371 * n} now" for n in range(400)]
    model = pii.fit(frame(spark, texts))
    # With two more digits behind it, the number is no card by the strict format.
    number = checked(411111111112222)
    held_out = frame(spark, [f"{word} {number} {tail} now" for word in ("card", "order") for tail in (77, 78)])
    added = [r[0] for r in held_out.orderBy("doc_id").select(written(pii.personal_data("text", model)["added"]["card"])).collect()]
    assert added[0] == "card:5:21" or added[1] == "card:5:21"
    assert added[2:] == ["", ""]


@pytest.mark.parametrize("other_numbers", [0, 200])
def test_added_spans_hold_loose_addresses_and_local_numbers(spark, other_numbers):
    # Made-up numbers and addresses, most without a country code or an at sign.
    number = lambda n: f"({200 + n % 700}) 555-{1000 + n * 7}"
    texts = [f"reach +1 {number(n)} today" for n in range(60)] + [f"reach {number(n)} today" for n in range(200)]
    texts += [f"write to u{n} (at) example (dot) com today" for n in range(100)]
    texts += [f"item {n:016d} today" for n in range(7, 7 + other_numbers * 11, 11)]
    model = pii.fit(frame(spark, texts))
    held_out = frame(spark, ["now (743) 555-3824 or", "now 743-555-3824 or", "now ann (at) example (dot) com or", "now bo[at]example.org or", "now 1234567890123456 or"])
    rows = held_out.orderBy("doc_id").select(written(pii.all_spans(pii.personal_data("text", model)))).collect()
    assert [r[0] for r in rows] == ["phone:4:18", "phone:4:16", "email:4:30", "email:4:21", ""]


def test_secrets_and_their_owners(spark):
    # Made-up credentials: one that three owners share, one with a single owner.
    shared, own = "a1b2c3d4" * 5, "9f8e7d6c" * 5
    rows = [(i, f"token = {shared}", f"o{i}") for i in range(3)] + [(3, f"x {own}", "o1"), (4, None, None), (5, "key Ab1Cd2Ef3Gh4Ij5Kl6Mn7 é", "o2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in secrets.find_secrets(docs).collect()}
    assert [s["kind"] for s in got[0]["base"]] == ["assign", "hex"] and not got[0]["live"]
    assert [(s["first"], s["past"]) for s in got[3]["live"]] == [(2, 42)]
    assert [s["kind"] for s in got[5]["added"]] == ["key"] and not got[4]["base"]


def test_any_long_token_of_letters_and_digits_may_be_a_secret(spark):
    # Made-up keys, most with few changes between letters and digits; three owners share the last one.
    rng = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    keys = ["".join(rng.choice(letters) for _ in range(19)) + "7", "7" + "".join(rng.choice(letters) for _ in range(19))]
    keys += ["".join(rng.choice(letters + "0123456789") for _ in range(22)) + "x1" for _ in range(30)]
    shared = "sampleKeyOfTheManual1"
    rows = [(i, f"use {k} here", f"o{i}") for i, k in enumerate(keys)] + [(100 + i, f"use {shared} here", f"o{i}") for i in range(3)]
    rows += [(200, "use anUnbrokenRunOfLettersAlone and 12345678901234567890 here", "o1")]
    got = {r["doc_id"]: r for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all([(s["first"], s["past"]) for s in got[i]["added"]] == [(4, 4 + len(k))] for i, k in enumerate(keys))
    assert not any(got[i]["added"] for i in (100, 101, 102, 200))


def test_edited_benchmark_passages_are_found(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, 30)) for i in range(12)] + [(50, None), (51, "too short")]
    edited = []
    for _, text in items[:12]:
        words = text.split()
        for k in rng.sample(range(30), 4):
            words[k] = "changed"
        edited.append(prose(rng, 50) + " " + " ".join(words) + " " + prose(rng, 50))
    docs = frame(spark, edited + [None, "", prose(rng, 3000)])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    copies = decontaminate.benchmark_copies(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in copies} == {(i, i) for i in range(12)}
    assert {r["doc_id"] for r in decontaminate.without_copies(docs, benchmark).collect()} == {12, 13, 14}
    assert decontaminate.benchmark_copies(docs, benchmark.limit(0)).count() == 0


def test_excerpts_of_long_benchmark_items_are_found(spark):
    rng = random.Random(9)
    words = lambda n: ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n)]
    short, long = words(59), words(300)
    edited = [w if i % 5 else "changed" for i, w in enumerate(long[200:245])]
    scattered = [w if i % 9 < 5 else "changed" for i, w in enumerate(long)]
    passages = [short[20:55], long[60:230], edited, short[:15], long[90:110], scattered]
    docs = frame(spark, [" ".join(words(80) + p + words(80)) for p in passages])
    benchmark = spark.createDataFrame([(0, " ".join(short)), (1, " ".join(long))], "item_id long, text string")
    copies = decontaminate.benchmark_copies(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in copies} == {(0, 0), (1, 1), (2, 1)}
    assert {r["doc_id"] for r in decontaminate.without_copies(docs, benchmark).collect()} == {3, 4, 5}


@pytest.mark.parametrize("n", [0, 7, 8, 9, 40, 200])
def test_repeated_words(n):
    words = [random.Random(n + i).choice([b"a", b"b"]) for i in range(n)]
    windows = [tuple(words[i:i + 8]) for i in range(n - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    assert quality.repeated_words(words) == len(inside)


def test_quality_rules_learn_from_labels(spark):
    rng = random.Random(6)
    good = [prose(rng, 60) for _ in range(150)]
    bad = ["$$$ ".join(prose(rng, 60).split()) + " %%%" for _ in range(150)]
    docs = frame(spark, good + bad).withColumn("quality", (F.col("doc_id") < 150).cast("int"))
    kept = {r["doc_id"] for r in quality.keep_good(docs, quality.fit(docs)).collect()}
    assert len(kept & set(range(150))) >= 148 and len(kept - set(range(150))) <= 2
    assert quality.keep_good(frame(spark, [None, "", "a b"]), None).count() == 0
