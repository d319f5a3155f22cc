"""Walltime-error expressions: the error in hours, its bins and its classes.

err_h = (req_walltime - used_walltime) / 3600 is positive when the user asked
for more time than the job needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bin labels of the error breakdowns, in display order.
BIN_LABELS = ["0-15min", "15min-1h", "1h-3h", "3h-7h", ">=7h", "underpred"]

# Upper edges (hours) of the non-negative bins, in order; the last bin is open.
BIN_EDGES = [0.25, 1.0, 3.0, 7.0]


def err_hours(req: str | Column = "req_walltime", used: str | Column = "used_walltime") -> Column:
    """(requested - used) seconds as hours; null if either side is null."""
    req_c = F.col(req) if isinstance(req, str) else req
    used_c = F.col(used) if isinstance(used, str) else used
    return (req_c - used_c).cast("double") / F.lit(3600.0)


def error_bin(err: Column, closed: str = "left") -> Column:
    """Six-way bin label of an error in hours.

    ``closed='left'`` puts each edge in the higher bin ([0, 0.25), [0.25, 1)...);
    ``closed='right'`` puts it in the lower bin ([0, 0.25], (0.25, 1] ...).
    Negative errors are 'underpred' either way; null stays null.
    """
    labels = BIN_LABELS[:5]
    if closed == "left":
        expr = F.when(err < 0, "underpred")
        for label, edge in zip(labels, BIN_EDGES):
            expr = expr.when(err < edge, label)
        return expr.when(err >= BIN_EDGES[-1], labels[-1])
    if closed == "right":
        expr = F.when(err < 0, "underpred")
        for label, edge in zip(labels, BIN_EDGES):
            expr = expr.when(err <= edge, label)
        return expr.when(err > BIN_EDGES[-1], labels[-1])
    raise ValueError(f"closed must be 'left' or 'right', not {closed!r}")


def error_class(err: Column) -> Column:
    """Class 0-5: 0 negative, then [0, .25), [.25, 1), [1, 3), [3, 7), >= 7."""
    expr = F.when(err < 0, F.lit(0))
    for cls, edge in enumerate(BIN_EDGES, start=1):
        expr = expr.when(err < edge, F.lit(cls))
    return expr.when(err >= BIN_EDGES[-1], F.lit(5)).cast("int")


def binary_class(err: Column) -> Column:
    """0 when the job ran past its request, else 1; null stays null."""
    return F.when(err < 0, F.lit(0)).when(err >= 0, F.lit(1)).cast("int")


def two_hour_class(err: Column) -> Column:
    """Right-closed two-hour bands: [0,2] 1, (2,4] 2, (4,6] 3, (6,8] 4, >8 5, negative 0."""
    return (F.when(err < 0, F.lit(0))
            .when(err <= 2, F.lit(1))
            .when(err <= 4, F.lit(2))
            .when(err <= 6, F.lit(3))
            .when(err <= 8, F.lit(4))
            .when(err > 8, F.lit(5))
            .cast("int"))


def bin_order(label: Column) -> Column:
    """Position 0-5 of a bin label in BIN_LABELS."""
    expr = None
    for pos, name in enumerate(BIN_LABELS):
        expr = F.when(label == name, F.lit(pos)) if expr is None else expr.when(label == name, F.lit(pos))
    return expr


def bins_frame(spark):
    """Small fixed table of the six bin labels and their order."""
    return spark.createDataFrame([(b, i) for i, b in enumerate(BIN_LABELS)], "bin string, bin_pos int")
