"""The daily load: every conversion for each load day, with row counts.

``run_daily_load`` takes the load days as an argument (never the clock),
writes each dataset's dated snapshot and its failure report, and carries on
when one dataset fails.  ``daily_load_run`` computes the rows each dataset
would write per day without writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.plans import history, workbooks, xmlfeeds
from dropload.plans.dbase import route, routed_files
from dropload.session import load_table
from dropload.sinks.writers import read_snapshot, write_snapshot
from dropload.sources.dbf import dbf_records
from dropload.sources.drop import delivery_days, load_days

# Dataset name -> builder of its snapshot rows (each row carries load_date).
SNAPSHOT_JOBS = {
    "custo": xmlfeeds.cost_xml_snapshot,
    "preco_minimo": xmlfeeds.min_price_xml_snapshot,
    "historico_estoque": history.stock_history_json_snapshot,
    "historico_venda": history.sales_history_json_snapshot,
    "duplicatas": xmlfeeds.receivables_xml_typed,
    "clientes": xmlfeeds.customers_xml_typed,
    "auditoria_mercado": workbooks.market_xlsx_snapshot,
}


def dbf_record_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Live records per routed audit dataset and day."""
    routed = routed_files(spark, tables).filter(F.col("dataset").isNotNull())
    recs = dbf_records(routed.select("rel_path", "load_date", "content")).select("rel_path", "load_date")
    recs = route(recs, load_table(spark, tables, "dbf_routes"))
    return recs.groupBy("load_date", "dataset").agg(F.count(F.lit(1)).alias("rows"))


def daily_load_run(spark: SparkSession, tables: str) -> DataFrame:
    parts = [
        build(spark, tables).groupBy("load_date").agg(F.count(F.lit(1)).alias("rows")).withColumn("dataset", F.lit(name))
        for name, build in SNAPSHOT_JOBS.items()
    ]
    parts.append(dbf_record_counts(spark, tables))
    out = parts[0].select("load_date", "dataset", "rows")
    for p in parts[1:]:
        out = out.unionByName(p.select("load_date", "dataset", "rows"))
    return out.withColumn("rows", F.col("rows").cast("bigint")).filter(F.col("rows") > 0)


def run_daily_load(spark: SparkSession, tables: str, target: str, days) -> tuple[DataFrame, list]:
    """Write every dataset's snapshot for ``days`` under ``target/<dataset>``.

    Returns (rows written per day and dataset, [(dataset, error)] for datasets
    whose write failed).  A failing dataset does not stop the others.
    """
    errors = []
    counts = []
    root = target.rstrip("/")
    with load_days(spark, days):
        for name in SNAPSHOT_JOBS:
            path = f"{root}/{name}"
            try:
                _write_dataset(spark, tables, name, path, f"{root}/_failures/{name}")
                counts.append(_counts(spark, path, days).withColumn("dataset", F.lit(name)))
            except Exception as exc:
                errors.append((name, str(exc)[:500]))
        try:
            from dropload.plans.dbase import build_routed_rows

            from dropload.plans.dbase import routing_report

            routes = load_table(spark, tables, "dbf_routes")
            routed = routed_files(spark, tables)
            write_snapshot(build_routed_rows(routed, routes), f"{root}/auditoria", days, by=("dataset",))
            write_snapshot(routing_report(routed), f"{root}/_failures/auditoria", days)
            counts.append(dbf_record_counts(spark, tables))
        except Exception as exc:
            errors.append(("auditoria", str(exc)[:500]))
    out = None
    for c in counts:
        c = c.select("load_date", "dataset", "rows")
        out = c if out is None else out.unionByName(c)
    return out, errors


def _write_dataset(spark: SparkSession, tables: str, name: str, path: str, failures: str) -> None:
    """Write one dataset's snapshot and its failure report."""
    if name in xmlfeeds.XML_JOBS:
        xmlfeeds.run_xml_snapshot(spark, tables, path, failures, name)
    elif name == "auditoria_mercado":
        workbooks.run_market_snapshot(spark, tables, path, failures)
    elif name in history.DATASETS:
        history.run_history_snapshot(spark, tables, path, failures, name)
    else:
        write_snapshot(SNAPSHOT_JOBS[name](spark, tables), path, delivery_days(spark, tables))


def _counts(spark: SparkSession, path: str, days) -> DataFrame:
    """Rows written for each of ``days``."""
    wanted = F.col("load_date").isin([F.lit(str(d)).cast("date") for d in days])
    return read_snapshot(spark, path).filter(wanted).groupBy("load_date").agg(F.count(F.lit(1)).alias("rows"))
