"""dBase deliveries: field catalog, record audit, outlet conversion and routing.

Files are selected on metadata (name, folder) before any byte is decoded;
routing by name prefix is a broadcast equi-join on a size-checked routes
table, so payloads are never shuffled to find their dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.functions.paths import file_name, name_prefix
from dropload.operators.latest import latest_by
from dropload.operators.lookup import maybe_broadcast
from dropload.session import load_table
from dropload.sinks.writers import write_snapshot
from dropload.sources.dbf import dbf_info, dbf_records, dbf_truncated
from dropload.sources.drop import deliveries, delivery_days

# The 20 outlet fields in declared order.
OUTLET_COLUMNS = [
    "OUTLET_COD", "OUT_ID", "OUT_ASSOC", "OUT_NTIPO", "OUT_BAND", "OUT_GRUPO", "OUT_TPINF", "OUT_ATIVO", "OUT_FPOP",
    "OUT_CFRIA", "OUT_DTCAD", "OUT_DTALT", "OUT_CONT", "OUT_PBM", "OUT_STAT", "OUT_MESO", "OUT_MICRO", "OUT_MUNIC",
    "OUT_DELIV", "OUT_FICT",
]


def _drop(tables: str) -> str:
    return f"{tables.rstrip('/')}/drop_files.parquet"


def dbf_deliveries(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    name = F.lower(file_name(F.col("rel_path")))
    where = name.endswith(".dbf")
    if folder:
        where = where & F.col("rel_path").startswith(folder)
    return deliveries(spark, _drop(tables), where=where)


def dbf_field_catalog(spark: SparkSession, tables: str) -> DataFrame:
    info = dbf_info(dbf_deliveries(spark, tables)).filter("header_ok")
    return info.select("rel_path", "load_date", F.inline("fields")).select(
        "rel_path", "load_date", "position", "name", "type", "length", "decimals"
    )


def dbf_record_audit(spark: SparkSession, tables: str) -> DataFrame:
    info = dbf_info(dbf_deliveries(spark, tables)).filter("header_ok")
    return info.select(
        "rel_path", "load_date", "stated", "present", "deleted", "last_update",
        (F.col("present") == F.col("stated")).alias("complete"),
    )


def outlet_files(spark: SparkSession, tables: str) -> DataFrame:
    name = file_name(F.col("rel_path"))
    where = F.col("rel_path").startswith("/auditoria/") & name.startswith("OUTL") & F.lower(name).endswith(".dbf")
    return deliveries(spark, _drop(tables), where=where)


def build_outlets(files: DataFrame) -> DataFrame:
    recs = dbf_records(files).filter(F.size("values") == len(OUTLET_COLUMNS))
    return recs.select(
        "rel_path", "load_date", "record_no", *[F.col("values")[i].alias(c) for i, c in enumerate(OUTLET_COLUMNS)]
    )


def outlet_dbf_convert(spark: SparkSession, tables: str) -> DataFrame:
    return build_outlets(outlet_files(spark, tables))


def outlet_failures(files: DataFrame) -> DataFrame:
    """Truncated files, unreadable headers and files whose field count is not the declared 20."""
    info = dbf_info(files)
    wrong = info.filter(F.col("header_ok") & (F.size("fields") != len(OUTLET_COLUMNS))).select(
        "rel_path", "load_date", F.lit("columns").alias("status"),
        F.format_string("%d fields, %d declared", F.size("fields"), F.lit(len(OUTLET_COLUMNS))).alias("error"),
    )
    return dbf_truncated(files).unionByName(wrong)


def run_outlet_convert(spark: SparkSession, tables: str, target: str, failures: str) -> None:
    files = outlet_files(spark, tables)
    days = delivery_days(spark, tables)
    write_snapshot(build_outlets(files), target, days)
    write_snapshot(outlet_failures(files), failures, days)


def outlet_current(spark: SparkSession, tables: str) -> DataFrame:
    """One row per outlet: the greatest change date, then the latest delivery and record."""
    rows = outlet_dbf_convert(spark, tables).filter(F.col("OUTLET_COD").isNotNull())
    cur = latest_by(
        rows, ["OUTLET_COD"],
        [F.col("OUT_DTALT").desc_nulls_last(), F.col("load_date").desc(), F.col("rel_path").desc(),
         F.col("record_no").desc()],
    )
    return cur.select("OUTLET_COD", "OUT_ID", "OUT_BAND", "OUT_ATIVO", "OUT_DTALT", "load_date")


def routed_files(spark: SparkSession, tables: str) -> DataFrame:
    """Audit dBase files with their dataset (null when the prefix has no route)."""
    files = dbf_deliveries(spark, tables, folder="/auditoria/")
    return route(files, load_table(spark, tables, "dbf_routes"))


def route(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``prefix`` and ``dataset`` by the file name's first four characters (case-sensitive)."""
    named = df.withColumn("prefix", name_prefix(file_name(F.col("rel_path"))))
    return named.join(maybe_broadcast(routes.select("prefix", "dataset")), "prefix", "left")


def build_routed_rows(routed: DataFrame, routes: DataFrame) -> DataFrame:
    """Long rows (dataset, file, record, field, value) of the routed files' live records.

    The dataset is looked up again after decoding with the same broadcast
    lookup, instead of joining decoded rows back to the file list.
    """
    files = routed.filter(F.col("dataset").isNotNull()).select("rel_path", "load_date", "content")
    recs = dbf_records(files)
    zipped = F.arrays_zip(F.col("names").alias("field"), F.col("values").alias("value"))
    long = recs.select("rel_path", "load_date", "record_no", F.inline(zipped))
    return route(long, routes).select("dataset", "rel_path", "load_date", "record_no", "field", "value")


def audit_dbf_routed_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    return build_routed_rows(routed_files(spark, tables), load_table(spark, tables, "dbf_routes"))


def routing_report(routed: DataFrame) -> DataFrame:
    """Unrouted and truncated audit files."""
    unrouted = routed.filter(F.col("dataset").isNull()).select(
        "rel_path", "load_date", F.lit("unrouted").alias("status"),
        F.concat(F.lit("no route for prefix "), F.col("prefix")).alias("error"),
    )
    return unrouted.unionByName(dbf_truncated(routed.filter(F.col("dataset").isNotNull())))


def run_audit_dbf_routed(spark: SparkSession, tables: str, root: str, failures: str) -> None:
    """Write the rows of all datasets in one job, partitioned by dataset and load day."""
    routed = routed_files(spark, tables)
    days = delivery_days(spark, tables)
    write_snapshot(build_routed_rows(routed, load_table(spark, tables, "dbf_routes")), root, days, by=("dataset",))
    write_snapshot(routing_report(routed), failures, days)


OUTLET_SCHEMA = "rel_path string, load_date date, record_no bigint, " + ", ".join(f"{c} string" for c in OUTLET_COLUMNS)


def run_outlet_merge(spark: SparkSession, tables: str, target: str, day: str) -> DataFrame:
    """Merge day ``day``'s outlet files into the current outlet table, by the outlet's own change date."""
    from dropload.operators.merge import run_latest_merge
    from dropload.sources.drop import load_days

    with load_days(spark, [day]):
        rows = outlet_dbf_convert(spark, tables).filter(F.col("OUTLET_COD").isNotNull())
        order = [F.col("OUT_DTALT").desc_nulls_last(), F.col("load_date").desc(), F.col("rel_path").desc(),
                 F.col("record_no").desc()]
        return run_latest_merge(rows, target, day, ["OUTLET_COD"], order, OUTLET_SCHEMA)


OUTLET_TRACKED = ["OUT_ID", "OUT_BAND", "OUT_ATIVO", "OUT_STAT", "OUT_DTALT"]


def outlet_daily(spark: SparkSession, tables: str) -> DataFrame:
    """One row per outlet and load day: that day's last delivered record (greatest rel_path, then record)."""
    rows = outlet_dbf_convert(spark, tables).filter(F.col("OUTLET_COD").isNotNull())
    return latest_by(rows, ["OUTLET_COD", "load_date"], [F.col("rel_path").desc(), F.col("record_no").desc()])


def outlet_changes_scd(spark: SparkSession, tables: str) -> DataFrame:
    """Validity-dated history of outlet attributes: a version opens when a tracked value changes."""
    from dropload.operators.merge import validity_history

    return validity_history(outlet_daily(spark, tables), ["OUTLET_COD"], OUTLET_TRACKED)
