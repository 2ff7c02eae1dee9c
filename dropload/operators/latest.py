"""Pick one version per key: the current row of upserted deliveries.

``row_number() ... = 1`` is planned by Spark as a partial per-partition
top-1 (WindowGroupLimit) before the shuffle, so a key holding a third of all
rows sends one row per partition, not all of them, to its reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Rows of ``df`` that come first within their ``keys`` by ``order`` (one per key)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def top_n_by(df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows per key by ``order``, numbered from 1 in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
