"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.session import checkpoint_root


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Table ``name`` stored as Parquet under the folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` held-out folds, by the CRC-32 of its key as text.

    A null key belongs to no held-out fold.
    """
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's checkpoint folder, with its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def bounded_sample(df: DataFrame, rows: int, seed: int) -> DataFrame:
    """About ``rows`` random rows of ``df``; all of them when there are no more than that."""
    total = df.count()
    return df if total <= rows else df.sample(fraction=rows / total, seed=seed)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
