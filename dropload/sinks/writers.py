"""Writers for converted tables.

Snapshots are partitioned by ``load_date``.  Each run writes a new version of its
days, so a rerun of a day replaces that day only and keeps the others.
"""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from dropload.session import child_names

#: Partition column that numbers the runs of a snapshot table.
RUN = "snapshot_run"


def write_parquet(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write a Parquet table; an existing target is an error unless ``replace``."""
    df.write.mode("overwrite" if replace else "errorifexists").parquet(path)


def write_snapshot(df: DataFrame, path: str, days=(), by: tuple[str, ...] = (), rebalance: bool = True) -> None:
    """Write ``df`` as the valid version of its load days; all other days keep theirs.

    ``days`` are the load days that the run answers for.  One without rows in
    ``df`` is empty from then on, whatever earlier runs wrote for it.  Days with
    rows count as well.  Rows land in a new folder, by the columns ``by`` (the same
    in all runs) and then load_date; a small table that names the run of each day is written last, so
    readers see a run's days all at once, or not at all if it fails.  Older runs
    stay on storage.  Read the result with :func:`read_snapshot`.

    The write is rebalanced: a day lands in a few large files, written by as many
    tasks as its size asks for.  Tables of whole payloads are better written
    where they were read, with ``rebalance`` off.
    """
    spark, root, keys = df.sparkSession, path.rstrip("/"), [*by, "load_date"]
    runs = [int(name.removeprefix(f"{RUN}=")) for name in child_names(spark, f"{root}/rows") if name.startswith(f"{RUN}=")]
    run = f"{RUN}={max(runs, default=0) + 1}"
    (df.hint("rebalance", *keys) if rebalance else df).write.partitionBy(*keys).parquet(f"{root}/rows/{run}")
    filled = spark.read.schema(df.schema).parquet(f"{root}/rows/{run}").select("load_date").distinct().collect()
    valid = {r[0] for r in filled} | {date.fromisoformat(str(d)) for d in days}
    schema = df.schema.json()
    marks = spark.createDataFrame([(d, schema) for d in valid] or [(None, schema)], "load_date date, schema string")
    marks.coalesce(1).write.parquet(f"{root}/days/{run}")


def read_snapshot(spark: SparkSession, path: str, load_date=None) -> DataFrame:
    """The valid rows of a snapshot table, of one day when ``load_date`` is given.

    Columns that only some runs have are null elsewhere.
    """
    root = path.rstrip("/")
    marks = spark.read.parquet(f"{root}/days")
    columns: dict[str, StructField] = {}
    for row in marks.groupBy("schema").agg(F.max(RUN).alias("last")).orderBy(F.desc("last")).collect():
        for field in StructType.fromJson(json.loads(row["schema"])):
            known = columns.setdefault(field.name, field)
            if known.dataType != field.dataType:
                raise ValueError(f"column {field.name} of {path} is {known.dataType.simpleString()} on some days and "
                                 f"{field.dataType.simpleString()} on others")
    rows = spark.read.schema(StructType([*columns.values(), StructField(RUN, IntegerType())])).parquet(f"{root}/rows")
    if load_date:
        rows = rows.filter(F.col("load_date") == F.lit(load_date).cast("date"))
    valid = marks.groupBy("load_date").agg(F.max(RUN).alias(RUN))  # a row for each load day
    return rows.join(F.broadcast(valid), ["load_date", RUN], "left_semi").select(*columns)


def snapshot_days(spark: SparkSession, path: str) -> list[date]:
    """The load days that runs have written to a snapshot table, those without rows included."""
    marks = spark.read.parquet(f"{path.rstrip('/')}/days").select("load_date").distinct().dropna()
    return sorted(r[0] for r in marks.collect())


def with_global_index(df: DataFrame, order: list, name: str = "idx", start: int = 0) -> DataFrame:
    """Number rows of ``df`` by ``order`` across all partitions without one-task windows.

    The data is range-sorted and materialised once (reliable checkpoint), the
    rows per partition are counted (one small row per partition), and each row
    gets its partition's offset plus its position within the partition.
    """
    spark = df.sparkSession
    from dropload.session import checkpoint_root

    checkpoint_root(spark)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), 33)
    counts = ordered.groupBy(pid.alias("_pid")).count().orderBy("_pid").collect()
    offsets, acc = {0: start}, start
    for row in counts:
        offsets[row["_pid"]] = acc
        acc += row["count"]
    offset_map = F.create_map(*[x for k, v in offsets.items() for x in (F.lit(k), F.lit(v))])
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return ordered.withColumn(name, (offset_map[pid] + local).cast("bigint")).drop("_mid")


def write_lines(lines: DataFrame, path: str, line_sep: str = "\r\n", single_file: bool = True, replace: bool = False) -> None:
    """Write a one-column (``value``) DataFrame as text with the given line ending.

    ``single_file`` keeps partition order while merging to one output file,
    as an outbound delivery expects.  An existing target is an error unless
    ``replace`` is asked for.
    """
    out = lines.select("value")
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite" if replace else "errorifexists").option("lineSep", line_sep).text(path)


def write_line_files(lines: DataFrame, path: str, key: str, order: str, line_sep: str = "\r\n", replace: bool = False) -> None:
    """Write the column ``value`` as one text file per ``key``, in a folder of its own, by ``order``.

    An existing target is an error unless ``replace`` is asked for.
    """
    files = lines.repartition(key).sortWithinPartitions(key, order).select(key, "value")
    files.write.mode("overwrite" if replace else "errorifexists").partitionBy(key).option("lineSep", line_sep).text(path)


CSV_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """UTF-8 CSV with a header, RFC-4180 quoting and untouched spaces.

    An existing target is an error unless ``replace`` is asked for.
    """
    df.write.mode("overwrite" if replace else "errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def write_json_chunks(df: DataFrame, path: str, chunk_cols: list[str], max_records: int, order: str = "pos",
                      replace: bool = False) -> None:
    """Write JSON Lines (column ``value`` holds each record's JSON text).

    One folder per chunk key, records in ``order`` and at most ``max_records``
    per file.  Errors raise: nothing is swallowed.  An existing target is an
    error unless ``replace`` is asked for.
    """
    (
        df.repartition(*chunk_cols)
        .sortWithinPartitions(*chunk_cols, order)
        .select(*chunk_cols, "value")
        .write.mode("overwrite" if replace else "errorifexists")
        .option("maxRecordsPerFile", max_records)
        .partitionBy(*chunk_cols)
        .text(path)
    )
