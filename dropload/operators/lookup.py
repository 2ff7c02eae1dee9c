"""Joins against small rule tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rule tables (feeds, routes) are configuration; beyond this many rows they
# are treated as data and joined with a shuffle instead of broadcast.
MAX_BROADCAST_ROWS = 100_000
# Beyond this many rules a CASE expression would be too large to compile.
MAX_INLINE_RULES = 500


def bounded_rows(df: DataFrame, max_rows: int) -> list | None:
    """The rows of ``df`` when there are at most ``max_rows``, else None."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, materialize: bool = False) -> DataFrame:
    """``broadcast(df)`` when its row count is proven small, else ``df`` as is.

    With ``materialize`` the side is first written once as a reliable
    checkpoint, so counting it and joining with it do not compute a derived
    table twice (and its lineage is cut).  Beyond the bound the caller's join
    falls back to a shuffle join.
    """
    if materialize:
        from dropload.session import checkpoint_root

        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    return F.broadcast(df) if is_small(df, max_rows) else df
