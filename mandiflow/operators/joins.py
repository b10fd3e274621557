"""Join helpers.

A side is broadcast only after a bounded check has proven it small: the
check reads at most ``max_rows + 1`` rows, so it stays cheap however large
the table turns out to be. Beyond the bound the plain join is kept, and AQE
chooses between sort-merge and a runtime broadcast from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSION_ROWS = 100_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_ROWS, bound_by: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` when it is proven to hold at most ``max_rows`` rows, else ``df`` unchanged.

    ``bound_by`` is an input with at least as many rows as ``df`` (the table
    ``df`` aggregates or filters); checking it instead stops the count early
    rather than computing ``df`` first.
    """
    return F.broadcast(df) if has_at_most(bound_by if bound_by is not None else df, max_rows) else df
