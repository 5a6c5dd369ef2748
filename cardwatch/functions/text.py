"""String helpers shared by graph, retrieval and investigation jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prefixed_id(prefix: str, col: str | Column) -> Column:
    """``prefix || value``; null when the value is null (numbers print as integers)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit(prefix), c.cast("string"))


def two_decimals(col: str | Column) -> Column:
    """A number printed with exactly two decimals and no grouping; null prints 'None'."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.round(c.cast("decimal(38,10)"), 2).cast("decimal(38,2)").cast("string")
    return F.coalesce(text, F.lit("None"))


def plain_integer(col: str | Column) -> Column:
    """An integer printed plainly; null prints 'None'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("bigint").cast("string"), F.lit("None"))
