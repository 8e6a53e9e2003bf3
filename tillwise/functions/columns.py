"""Small column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_to(df, columns: list[tuple[str, str]]):
    """Project ``df`` onto ``columns`` (name, type) in that order."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in columns])


def ceil_div(a, b) -> Column:
    """ceil(a / b) for non-negative longs, in integer arithmetic."""
    a, b = as_col(a).cast("long"), as_col(b).cast("long")
    return F.when(a <= 0, F.lit(0)).otherwise(((a - 1) / b).cast("long") + 1)


def with_scalars(df, one_row):
    """Attach the columns of ``one_row``, a frame with exactly one row by
    construction (a global aggregate or a literal row), to every row of ``df``.
    The one row is broadcast, so this adds no shuffle and no row pairs."""
    return df.crossJoin(F.broadcast(one_row))
