"""Archive expansion: every delivered ZIP as one row per member."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.sinks.writers import write_snapshot
from dropload.sources.archives import archive_failures, expand_zip, members_ok
from dropload.sources.drop import deliveries, delivery_days


def zip_archives(spark: SparkSession, tables: str) -> DataFrame:
    return deliveries(spark, f"{tables.rstrip('/')}/drop_files.parquet", where=F.lower(F.col("rel_path")).endswith(".zip"))


def zip_member_expand(spark: SparkSession, tables: str, max_member_bytes: int | None = None) -> DataFrame:
    """Members of every readable archive: name, uncompressed size and md5.

    Same-named members of different archives stay apart, keyed by the
    archive's path and load day.
    """
    expanded = expand_zip(zip_archives(spark, tables), max_member_bytes, with_content=False)
    return members_ok(expanded).select("rel_path", "load_date", "member", "size", "md5")


def run_zip_member_expand(spark: SparkSession, tables: str, target: str, failures: str,
                          max_member_bytes: int | None = None) -> None:
    """Write members (with their bytes) by load day, and the unreadable archives to ``failures``."""
    expanded = expand_zip(zip_archives(spark, tables), max_member_bytes).persist()
    try:
        days = delivery_days(spark, tables)
        write_snapshot(members_ok(expanded), target, days)
        write_snapshot(archive_failures(expanded), failures, days)
    finally:
        expanded.unpersist()
