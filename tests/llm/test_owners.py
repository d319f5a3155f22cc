"""Secrets per owner against a plain reading.  All credentials here are made up for the test."""

import re

from walltrace.llm import owners

VALUE = re.compile(r"""(["'])([A-Za-z0-9+/_=-]{20,})\1""")
NAME = re.compile(r"""([A-Za-z0-9_-]+)["']?[ \t]*[=:][ \t]*$""")


def plainly(files):
    places = []
    for owner, repo, text in files:
        for at in range(len(text or "")):
            value = VALUE.match(text, at)
            name = value and NAME.search(text[max(0, at - 200):at])
            if name and re.search("token|secret|password|key", name[1], re.I) and re.search("[0-9]", value[2]):
                places.append((value[2], owner, repo))
    sharing = {v: len({o for w, o, _ in places if w == v}) for v, _, _ in places}
    rows = {}
    for value, owner, repo in places:
        rows.setdefault((owner, sharing[value]), []).append((value, repo))
    return sorted((o, n, len({v for v, _ in r}), len(r), len({p for _, p in r})) for (o, n), r in rows.items())


def test_odd_files(spark):
    a, b, c = "a1" * 10, "KEY-" + "b2" * 9, "c3/+_=" * 5
    files = [("x", "r", f'api_key = "{a}"\r\nTOKEN:\'{a}\' token == "{b}"'), ("x", "s", f'{{"mySecretValue": "{a}", "user": "{c}"}}'),
             ("y", "r", f'password\t=\t"{b}":"{c}" é_key="{c}"'), ("y", "r", f'key = "{a}'), ("y", "q", f"secret\n= '{a}'"), ("z", "r", None),
             ("z", "r", ""), ("z", "r", 'key="' + "x" * 30 + '"'), ("z", "r", "key" * 50_000 + f' = "{c}"'), ("z", "t", f'key="{a[:-1]}"')]
    got = owners.secrets_by_owner(spark.createDataFrame(files, "owner string, repo string, text string"))
    want = plainly([(o, r, t and t.replace("key" * 50_000, "key")) for o, r, t in files])
    assert len(want) > 3 and sorted(map(tuple, got.collect())) == want


def test_whole_table(spark, sf001):
    files = spark.read.parquet(f"{sf001}/repo_files.parquet").select("owner", "repo", "text").collect()
    rows = owners.secret_spans_by_owner(spark, sf001).collect()
    assert sorted(map(tuple, rows)) == plainly(files)
    shared = {}
    for r in rows:
        shared[r["owners_sharing"]] = shared.get(r["owners_sharing"], 0) + r["secrets"]
    assert all(total % n == 0 for n, total in shared.items())
