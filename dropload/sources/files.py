"""Readers for delivered files that sit on storage (not in a delivery table).

These keep the semantics the conversion jobs rely on: a CSV header line is
data unless asked otherwise, JSON and XML types are inferred across all files
unless a schema is given, and XML text keeps its spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Comma-separated files as strings ``_c0, _c1, ...``; a header line stays a data row.

    Quotes use '"' doubled for escaping; other reader options pass through.
    """
    opts = {"header": "false", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"}
    opts.update({k: str(v) for k, v in options.items()})
    return spark.read.options(**opts).csv(path)


def read_json(spark: SparkSession, path: str, schema=None, multiline: bool = False) -> DataFrame:
    """JSON files; one-line JSON arrays give one row per element. Types are inferred
    across all files unless ``schema`` is given."""
    r = spark.read.option("multiLine", str(multiline).lower())
    if schema is not None:
        r = r.schema(schema)
    return r.json(path)


def read_xml(spark: SparkSession, path: str, row_tag: str, schema=None, infer: bool = True) -> DataFrame:
    """XML files, one row per ``row_tag`` element, with Spark's XML source.

    With ``infer`` off every field is a string, so zero-padded codes keep their
    zeros; surrounding spaces are kept and empty elements read as null.
    """
    r = (spark.read.format("xml").option("rowTag", row_tag).option("ignoreSurroundingSpaces", "false")
         .option("nullValue", ""))
    if schema is not None:
        r = r.schema(schema)
    elif not infer:
        r = r.option("inferSchema", "false")
    return r.load(path)


def with_file_path(df: DataFrame, name: str = "file_path") -> DataFrame:
    """Add the source file of each row (the path with spaces kept, not URL-encoded)."""
    return df.withColumn(name, F.col("_metadata.file_path"))
