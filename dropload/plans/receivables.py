"""Receivables and representative assignments merged into current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.operators.latest import latest_by
from dropload.plans.customers import customer_master_current
from dropload.plans.xmlfeeds import REPRESENTATIVE_PATTERN, RECEIVABLES_PATTERN, build_receivables, ok_rows

def doc_order() -> list:
    return [F.col("load_date").desc(), F.col("rel_path").desc(), F.col("member").desc(), F.col("row_no").desc()]


def receivables_current(spark: SparkSession, tables: str) -> DataFrame:
    """Latest delivered version of each receivable code (the code compared as text)."""
    rows = build_receivables(ok_rows(spark, tables, RECEIVABLES_PATTERN, "duplicatas"), keep_member=True)
    rows = rows.filter(F.col("codigo_text").isNotNull() & (F.col("codigo_text") != ""))
    cur = latest_by(rows, ["codigo_text"], doc_order())
    return cur.select(
        F.col("codigo_text").alias("codigo"), "load_date", "duplicata", "cliente", "valororiginal", "dataemissao",
        "datavencimento", "distribuidoraid",
    )


def receivables_by_due_month(spark: SparkSession, tables: str) -> DataFrame:
    cur = receivables_current(spark, tables)
    due = F.floor(F.col("datavencimento") / 100).cast("int")
    return cur.groupBy("distribuidoraid", due.alias("due_month")).agg(
        F.count(F.lit(1)).alias("receivables"), F.sum("valororiginal").alias("total")
    )


def receivable_customer_orphans(spark: SparkSession, tables: str) -> DataFrame:
    cur = receivables_current(spark, tables)
    known = customer_master_current(spark, tables).select(F.col("codigo").alias("cliente"), F.lit(True).alias("_k"))
    j = cur.join(known, "cliente", "left")
    reason = F.when(F.col("cliente").isNull(), "no_cliente").when(F.col("_k").isNull(), "unknown_cliente")
    return j.select("codigo", "cliente", reason.alias("reason")).filter(F.col("reason").isNotNull())


def representative_assignment_current(spark: SparkSession, tables: str) -> DataFrame:
    rows = ok_rows(spark, tables, REPRESENTATIVE_PATTERN, "cliente_representante")
    f = F.col("fields")
    rows = rows.select(
        "load_date", "rel_path", "member", "row_no", f["cliente"].alias("cliente"),
        f["distribuidoraid"].alias("distribuidoraid"), f["vnd_cod"].alias("vnd_cod"), f["data_ini"].alias("data_ini"),
    ).filter(F.col("cliente").isNotNull() & F.col("distribuidoraid").isNotNull())
    cur = latest_by(rows, ["cliente", "distribuidoraid"], [F.col("data_ini").desc_nulls_last(), *doc_order()])
    return cur.select("cliente", "distribuidoraid", "vnd_cod", "data_ini", "load_date")


def receivables_aging(spark: SparkSession, tables: str) -> DataFrame:
    """Current receivables by distributor and days-overdue bucket as of the last load day.

    The due date is ``datavencimento`` read as yyyymmdd; buckets are
    'not_due', '1-30', '31-60', '61-90', 'over_90' and 'unknown' (no valid due date).
    """
    from dropload.session import load_table

    last = load_table(spark, tables, "drop_files").agg(F.max("load_date").alias("d")).first()["d"]
    cur = receivables_current(spark, tables)
    due = F.try_to_date(F.col("datavencimento").cast("string"), "yyyyMMdd")
    late = F.datediff(F.lit(last), due)
    bucket = (
        F.when(due.isNull(), "unknown").when(late <= 0, "not_due").when(late <= 30, "1-30")
        .when(late <= 60, "31-60").when(late <= 90, "61-90").otherwise("over_90")
    )
    return cur.groupBy("distribuidoraid", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("receivables"), F.sum("valororiginal").alias("total")
    )


RECEIVABLE_SCHEMA = (
    "codigo_text string, load_date date, rel_path string, member string, row_no bigint, duplicata string, "
    "cliente int, valororiginal double, dataemissao int, datavencimento int, distribuidoraid int"
)
REPRESENTATIVE_SCHEMA = (
    "cliente string, distribuidoraid string, vnd_cod string, data_ini string, load_date date, rel_path string, "
    "member string, row_no bigint"
)


def run_receivables_merge(spark: SparkSession, tables: str, target: str, day: str) -> DataFrame:
    """Merge day ``day``'s receivable deliveries into the current receivables table (version ``as_of=day``)."""
    from dropload.operators.merge import run_latest_merge
    from dropload.sources.drop import load_days

    with load_days(spark, [day]):
        rows = build_receivables(ok_rows(spark, tables, RECEIVABLES_PATTERN, "duplicatas"), keep_member=True)
        rows = rows.filter(F.col("codigo_text").isNotNull() & (F.col("codigo_text") != ""))
        return run_latest_merge(rows, target, day, ["codigo_text"], doc_order(), RECEIVABLE_SCHEMA)


def run_representative_merge(spark: SparkSession, tables: str, target: str, day: str) -> DataFrame:
    """Merge day ``day``'s representative deliveries into the current assignment table."""
    from dropload.operators.merge import run_latest_merge
    from dropload.sources.drop import load_days

    with load_days(spark, [day]):
        rows = ok_rows(spark, tables, REPRESENTATIVE_PATTERN, "cliente_representante")
        f = F.col("fields")
        rows = rows.select(
            f["cliente"].alias("cliente"), f["distribuidoraid"].alias("distribuidoraid"), f["vnd_cod"].alias("vnd_cod"),
            f["data_ini"].alias("data_ini"), "load_date", "rel_path", "member", "row_no",
        ).filter(F.col("cliente").isNotNull() & F.col("distribuidoraid").isNotNull())
        order = [F.col("data_ini").desc_nulls_last(), *doc_order()]
        return run_latest_merge(rows, target, day, ["cliente", "distribuidoraid"], order, REPRESENTATIVE_SCHEMA)
