"""Secrets in texts, told apart by how many owners share them.

Strict formats give the base spans.  Beyond them, any long token that mixes
letters and digits may be a credential.  Documentation and sample code repeat
the same made-up credentials everywhere, while a live one stays with its owner.
So all candidates, base ones included, are hashed and counted over the whole
corpus: in how many repositories and with how many owners each occurs.  A token
is added as a secret if its owners are few.

Everything runs as SQL functions.  Null and empty texts have no spans; a null
owner counts as an owner of its own.  Rows with equal id and text get equal
results, one for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walltrace.llm.common import staged, table, text_or_empty
from walltrace.llm.spans import find, let, listed, overlaps, written

KINDS = ("assign", "access", "hex")
ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]+""")
ASSIGNED = r"""^[^:=]*[:=]\x20*["']?(.*)$"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
# A long token, and what it holds at least to be a candidate: a letter and a digit, in either order.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
MIXED = r"[0-9][+/_=-]*[A-Za-z]|[A-Za-z][+/_=-]*[0-9]"
WIDELY_COPIED = 3


def strict(text: Column) -> Column:
    """Base spans with their values, by position, then kind."""
    def of(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["first"].alias("first"), F.lit(KINDS.index(kind)).alias("order"), s["past"].alias("past"),
            F.lit(kind).alias("kind"), s["value"].alias("value")))
    assigned = F.filter(find(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["value"], ASSIGNED, 1)) >= 8)
    return F.array_sort(F.concat(of("assign", assigned), of("access", find(text, ACCESS, "AKIA")), of("hex", find(text, HEX))))


def candidates(text: Column) -> Column:
    """Base spans, then other long tokens of letters and digits that overlap none of them, each with its credential's hash.

    The credential of an assignment is the assigned value, so that it counts as
    the same one wherever it stands.
    """
    def entry(s: Column, kind: Column, value: Column, base: bool) -> Column:
        return F.struct(kind.alias("kind"), s["first"].alias("first"), s["past"].alias("past"),
                        F.sha2(value, 256).alias("hash"), F.lit(base).alias("base"))

    def all_of(base: Column) -> Column:
        others = F.filter(find(text, TOKEN), lambda s: s["value"].rlike(MIXED) & ~F.exists(base, lambda b: overlaps(s, b)))
        value = lambda s: F.when(s["kind"] == "assign", F.regexp_extract(s["value"], ASSIGNED, 1)).otherwise(s["value"])
        return F.concat(F.transform(base, lambda s: entry(s, s["kind"], value(s), True)),
                        F.transform(others, lambda s: entry(s, F.lit("key"), s["value"], False)))

    return let(strict(text), all_of)


def ownership(found: DataFrame, hash_: str, repository: str, owner: str) -> DataFrame:
    """(hash, repositories, owners): how many of each hold a credential.

    Counts are taken per credential and owner first, so that one that is copied
    everywhere is summed up before it is brought together.
    """
    by_owner = found.groupBy(hash_, owner, repository).agg(F.lit(1).alias("_one")).groupBy(hash_, owner).agg(F.count("*").alias("_repositories"))
    return by_owner.groupBy(hash_).agg(F.sum("_repositories").alias("repositories"), F.count("*").alias("owners"))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source",
                 widely_copied: int = WIDELY_COPIED) -> DataFrame:
    """One row per document: ``key``, and its ``base``, ``added`` and ``live`` spans.

    ``live`` are the spans, base or added, whose credential has fewer than
    ``widely_copied`` owners.
    """
    rows = staged(docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_text"), F.col(owner).alias("_owner"),
                              candidates(text_or_empty(text)).alias("_found")), "candidates")
    each = rows.where(F.size("_found") > 0).select("_key", "_text", "_owner", F.explode("_found").alias("_span"))
    counts = staged(ownership(each.select("_key", "_owner", F.col("_span.hash").alias("hash")), "hash", "_key", "_owner"), "ownership")
    live = each.select("_key", "_text", "_span").join(
        counts.where(F.col("owners") < widely_copied), F.col("_span.hash") == F.col("hash"), "left_semi").groupBy("_key", "_text").agg(
        F.collect_set(F.struct("_span.first", "_span.past", "_span.kind", "_span.base")).alias("_live"))
    joined = rows.alias("r").join(live.alias("l"), F.col("r._key").eqNullSafe(F.col("l._key")) & (F.col("r._text") == F.col("l._text")), "left")
    base = F.filter("r._found", lambda s: s["base"])
    mine = F.array_sort(F.coalesce("_live", F.array().cast("array<struct<first:int,past:int,kind:string,base:boolean>>")))
    spans = lambda found: F.transform(found, lambda s: F.struct(s["kind"].alias("kind"), s["first"].alias("first"), s["past"].alias("past")))
    return joined.select(F.col("r._key").alias(key), spans(base).alias("base"),
                         spans(F.filter(mine, lambda s: ~s["base"])).alias("added"), spans(mine).alias("live"))


def by_place(spans: Column) -> Column:
    """Spans by position, then kind in the order of KINDS, added ones last."""
    order = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(s["first"].alias("at"), F.when(
        F.array_contains(order, s["kind"]), F.array_position(order, s["kind"])).otherwise(len(KINDS) + 1).alias("order"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda s: s["span"])


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of secrets in every document, and which of them look live."""
    found = find_secrets(table(spark, folder, "documents").select("doc_id", "text", "source"))
    of = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(of, KINDS), F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                        written(by_place(F.concat("base", "added"))).alias("spans"), written(F.col("live")).alias("live_spans"))
