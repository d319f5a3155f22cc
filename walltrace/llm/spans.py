"""Positions of pattern matches in texts, by SQL functions alone."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64
CONTEXT = 32


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), then), 0)


def running_totals(steps: Column) -> Column:
    """0 and the sums of the first 1, 2, ... numbers of an int array.

    Appending copies an array, so the totals are built in blocks; the work stays
    near the array's length even for texts with very many matches.
    """
    def totals(numbers: Column, begin: Column) -> Column:
        return F.aggregate(numbers, F.array(begin), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))

    def of_blocks(blocks: Column) -> Column:
        sums = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, x: a + x))
        return let(totals(sums, F.lit(0)), lambda begins: F.flatten(F.transform(
            blocks, lambda block, i: F.slice(totals(block, F.get(begins, i)), 1, F.size(block)))))

    def in_blocks(padded: Column) -> Column:
        begins = F.sequence(F.lit(0), F.floor((F.size(padded) - 1) / BLOCK).cast("int"))
        return F.transform(begins, lambda b: F.slice(padded, b * BLOCK + 1, BLOCK))

    return let(F.concat(steps, F.array(F.lit(0))), lambda padded: let(in_blocks(padded), of_blocks))


def find(text: Column, pattern: str, *needs: str) -> Column:
    """All leftmost, non-overlapping matches, from left to right.

    ``needs`` names strings one of which every match holds; texts without any
    of them are passed over quickly.

    Each has ``first`` and ``past`` (code points; the end is exclusive), its
    ``value``, and the text ``before`` and ``after`` it, up to the next match
    and 32 code points at most.
    """
    def spans(found: Column, between: Column, firsts: Column) -> Column:
        return F.transform(found, lambda value, i: let(F.get(firsts, i) + F.length(F.get(between, i)), lambda first: F.struct(
            first.alias("first"), (first + F.length(value)).alias("past"), value.alias("value"),
            F.right(F.get(between, i), F.lit(CONTEXT)).alias("before"),
            F.left(F.get(between, i + 1), F.lit(CONTEXT)).alias("after"))))

    def placed(found: Column) -> Column:
        return let(F.split(text, pattern, -1), lambda between: let(
            running_totals(F.transform(found, lambda value, i: F.length(value) + F.length(F.get(between, i)))),
            lambda firsts: spans(found, between, firsts)))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if needs:
        matches = F.when(reduce(Column.__or__, [text.contains(n) for n in needs]), matches).otherwise(F.array().cast("array<string>"))
    return let(matches, lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(
        F.array().cast("array<struct<first:int,past:int,value:string,before:string,after:string>>")))


def listed(spans: Column, kind: str) -> Column:
    """Spans as structs of their kind, first and past position."""
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["first"].alias("first"), s["past"].alias("past")))


def written(spans: Column) -> Column:
    """Spans as kind:first:past, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["past"])), ",")


def overlaps(a: Column, b: Column) -> Column:
    return (a["first"] < b["past"]) & (b["first"] < a["past"])
