"""Secrets in the repositories of each owner, told apart by how many owners share them.

A secret that only one owner has is a leak; one that many owners have is a sample
value that was copied along.  Each secret is counted per repository before the
counts are brought together, so a value that is copied everywhere, or an owner
with very many files, is summed up where it is read.

Null and empty texts hold no secrets; a null owner counts as an owner of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walltrace.llm.common import staged, table

# A quoted value behind a name that speaks of a secret.  The match is empty, as one value may be the name of the next.
ASSIGNED = (r"""(?<![A-Za-z0-9_-])(?=(?>[A-Za-z0-9_-]*?(?i:token|secret|password|key))[A-Za-z0-9_-]*+["']?[ \t]*+[=:][ \t]*+"""
            r"""(["'])([A-Za-z0-9+/_=-]{20,}+)\1)""")


def assigned_secrets(text: Column) -> Column:
    """Values of 20 or more characters, a digit among them, that are assigned to a secret's name; repeats included."""
    return F.filter(F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(2)), lambda value: value.rlike("[0-9]"))


def secrets_by_owner(files: DataFrame, owner: str = "owner", repo: str = "repo", text: str = "text") -> DataFrame:
    """Per owner and number of owners that share a secret: distinct secrets, their places, and repositories that hold them."""
    found = files.select(F.col(owner).alias("owner"), F.col(repo).alias("repo"), F.explode(assigned_secrets(F.col(text))).alias("value"))
    held = staged(found.groupBy(F.sha2("value", 256).alias("secret"), "owner", "repo").agg(F.count(F.lit(1)).alias("spans")), "secrets")
    sharing = held.groupBy("secret", "owner").agg(F.count(F.lit(1))).groupBy("secret").agg(F.count(F.lit(1)).alias("owners_sharing"))
    return held.join(sharing, "secret").groupBy("owner", "owners_sharing").agg(
        F.count_distinct("secret").alias("secrets"), F.sum("spans").alias("spans"), F.count_distinct("repo").alias("repos"))


def secret_spans_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each owner's repositories by how many owners share them."""
    return secrets_by_owner(table(spark, folder, "repo_files").select("owner", "repo", "text"))
