"""Take over snapshots in the old layout: a folder per load day, ``carga_DD_MM_YYYY/<dataset>``.

Their columns and types differ from day to day, because each day's schema was
inferred from its own values.  The file footers tell every day's schema; from
them follows one type for each column that can hold all of its values.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import (
    ByteType, DataType, DecimalType, DoubleType, FloatType, IntegerType, LongType, NumericType, ShortType, StringType, StructField, StructType)

from dropload.functions.values import decimal_text
from dropload.operators.shape import stringify
from dropload.session import child_names
from dropload.sinks.writers import write_snapshot
from dropload.sources.listing import list_folder, storage

WHOLE = (ByteType, ShortType, IntegerType, LongType)
REPORT = "folder string, reason string"


def folder_day(name: str, base: str = "carga") -> date | None:
    """The load day that a folder name states; None for any other name."""
    try:
        day = datetime.strptime(name, f"{base}_%d_%m_%Y").date()
    except ValueError:
        return None
    return day if name == f"{base}_{day:%d_%m_}{day.year:04d}" else None


def file_schemas(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Folder and schema (as JSON) of every Parquet file of a dataset, read from the footers by the executors."""
    footers = list_folder(spark, root).filter(
        F.regexp_like("rel_path", F.lit(rf"^/[^/]+/\Q{dataset}\E/(?:.*/)?[^_.][^/]*\.parquet\z")) & (F.col("bytes") > 0)).select("rel_path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = storage(root)
        for batch in batches:
            paths, schemas = batch.column(0).to_pylist(), []
            for path in paths:
                found = pq.read_schema(base + path, filesystem=system)
                own = (found.metadata or {}).get(b"org.apache.spark.sql.parquet.row.metadata")
                schemas.append(own.decode() if own else from_arrow_schema(found).json())
            yield pa.record_batch([pa.array([p.split("/")[1] for p in paths], pa.string()), pa.array(schemas, pa.string())], ["folder", "schema"])

    return footers.mapInArrow(read, "folder string, schema string").distinct()


def common_type(types: list[DataType]) -> DataType:
    """The narrowest type that holds the values of all ``types``: numbers stay numbers, any other mixture becomes text."""
    distinct = list(dict.fromkeys(types))
    if len(distinct) == 1:
        return distinct[0]
    if all(isinstance(t, WHOLE) for t in distinct):
        return LongType()
    if all(isinstance(t, NumericType) for t in distinct):
        return DoubleType()
    return StringType()


def _converted(df: DataFrame, field: StructField) -> Column:
    """Column ``field`` of ``df`` in its common type, null where ``df`` lacks it."""
    if field.name not in df.columns:
        return F.lit(None).cast(field.dataType).alias(field.name)
    column, kind = F.col(f"`{field.name}`"), df.schema[field.name].dataType
    if kind == field.dataType:
        return column
    if isinstance(field.dataType, StringType):
        return F.col(f"`_text_{field.name}`").alias(field.name)
    return (decimal_text(column) if isinstance(kind, StringType) else column).cast(field.dataType).alias(field.name)


def migrate_snapshots(spark: SparkSession, root: str, dataset: str, target: str, numbers: tuple[str, ...] = ()) -> DataFrame:
    """Copy all days of ``root/carga_DD_MM_YYYY/<dataset>`` into one snapshot table by load_date, and report what was left alone.

    Columns need not be known.  One that is missing on a day is null there.  One
    whose type differs gets the narrowest type that holds all its values; those in
    ``numbers`` become double whatever they were, and null where a text is no
    decimal number.  Rows are kept as they are, repeated ones included.  The old
    folders are only read.  Running again replaces the days with the same rows.
    Returns folder and reason for every folder that names no load day or holds no
    rows of the dataset.
    """
    root = root.rstrip("/")
    days = {name: folder_day(name) for name in child_names(spark, root)}
    schemas: dict[str, list[str]] = defaultdict(list)
    for row in file_schemas(spark, root, dataset).collect():  # a few for each load day
        if days.get(row["folder"]):
            schemas[row["folder"]].append(row["schema"])
    mixed = sorted(folder for folder, found in schemas.items() if len(found) > 1)
    if mixed:
        raise ValueError(f"files of different schemas in one load day: {', '.join(mixed[:5])}")
    alike: dict[str, list[str]] = defaultdict(list)
    for folder, (schema,) in schemas.items():
        alike[schema].append(folder)
    types: dict[str, list[DataType]] = defaultdict(list)
    for schema in sorted(alike):
        for field in StructType.fromJson(json.loads(schema)):
            types[field.name].append(field.dataType)
    common = [StructField(name, DoubleType() if name in numbers else common_type(found)) for name, found in types.items() if name != "load_date"]
    parts = None
    for schema, folders in sorted(alike.items()):
        stored = spark.read.schema(StructType.fromJson(json.loads(schema))).option("recursiveFileLookup", "true").parquet(
            *(f"{root}/{folder}/{dataset}" for folder in sorted(folders)))
        stamp = F.regexp_extract("_metadata.file_path", rf"/carga_(\d\d_\d\d_\d{{4}})/\Q{dataset}\E/", 1)
        stored = stored.withColumn("_day", F.to_date(stamp, "dd_MM_yyyy"))
        texts = [f.name for f in common if isinstance(f.dataType, StringType) and f.name in stored.columns and stored.schema[f.name].dataType != f.dataType]
        if texts:
            plain = stringify(stored.select(*(F.col(f"`{name}`").alias(f"_text_{name}") for name in texts), *stored.columns), keep=stored.columns)
            stored = plain
        part = stored.select(F.col("_day").alias("load_date"), *(_converted(stored, field) for field in common))
        parts = part if parts is None else parts.unionByName(part)
    if parts is not None:
        write_snapshot(parts, target, [days[folder] for folder in schemas])
    left = [(name, "no load day" if day is None else f"no files of {dataset}") for name, day in sorted(days.items()) if name not in schemas]
    return spark.createDataFrame(left, REPORT)
