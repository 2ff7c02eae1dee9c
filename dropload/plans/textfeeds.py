"""Comma-separated deliveries: sales potential to Parquet, encoding repair.

Bytes are decoded, split into lines and parsed with ``from_csv`` entirely in
built-in expressions; no line goes through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.sinks.writers import write_parquet
from dropload.sources.drop import deliveries
from dropload.sources.text import decode_detected, decode_utf8, parse_csv_line, split_lines

POTENTIAL_FIELDS = 6


def _drop(tables: str) -> str:
    return f"{tables.rstrip('/')}/drop_files.parquet"


def potential_files(spark: SparkSession, tables: str) -> DataFrame:
    where = F.col("rel_path").startswith("/auditoria/Potencial") & F.col("rel_path").endswith(".csv")
    return deliveries(spark, _drop(tables), where=where, decode=False)


def csv_lines(files: DataFrame, text: F.Column, n: int = POTENTIAL_FIELDS, keep: list[str] | None = None) -> DataFrame:
    """One row per line: ``keep`` columns, line_no (1-based) and fields _c0.._c{n-1}."""
    keep = keep or ["rel_path", "load_date"]
    lines = files.select(*keep, F.posexplode(split_lines(text)).alias("_i", "_line"))
    parsed = lines.select(*keep, (F.col("_i") + 1).cast("bigint").alias("line_no"),
                          parse_csv_line(F.col("_line"), n).alias("_f"))
    return parsed.select(*keep, "line_no", *[F.col("_f")[f"_c{i}"].alias(f"_c{i}") for i in range(n)])


def potential_lines(spark: SparkSession, tables: str) -> DataFrame:
    return csv_lines(potential_files(spark, tables), decode_utf8(F.col("content")))


def latest_potential_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of each potential file's latest delivery only.

    The latest day per path comes from a metadata-only aggregate, and older
    deliveries are dropped before their bytes are decoded.
    """
    from dropload.operators.lookup import maybe_broadcast
    from dropload.sources.drop import distinct_payloads, read_deliveries

    drop = read_deliveries(spark, _drop(tables)).filter(
        F.col("rel_path").startswith("/auditoria/Potencial") & F.col("rel_path").endswith(".csv")
    )
    last = drop.groupBy("rel_path").agg(F.max("load_date").alias("load_date"))
    files = distinct_payloads(drop.join(maybe_broadcast(last, materialize=True), ["rel_path", "load_date"], "left_semi"))
    return csv_lines(files, decode_utf8(F.col("content")))


def potential_csv_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    return potential_lines(spark, tables).drop("line_no")


def run_potential_csv(spark: SparkSession, tables: str, target: str, replace: bool = False) -> None:
    """Write the lines as Parquet; an existing target is an error unless ``replace``."""
    write_parquet(potential_csv_snapshot(spark, tables), target, replace=replace)


def csv_encoding_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Every CSV and text delivery with its detected encoding, re-decoded and parsed.

    A delivery whose bytes are valid UTF-8 is read as UTF-8, anything else as
    Latin-1 (ISO-8859-1), so accented Latin-1 text keeps its letters instead
    of becoming replacement characters.
    """
    name = F.lower(F.col("rel_path"))
    files = deliveries(spark, _drop(tables), where=name.endswith(".csv") | name.endswith(".txt"), decode=False)
    files = files.withColumn(
        "encoding", F.when(F.is_valid_utf8(F.col("content").cast("string")), "UTF-8").otherwise("ISO-8859-1")
    )
    return csv_lines(files, decode_detected(F.col("content")), keep=["rel_path", "load_date", "encoding"])
