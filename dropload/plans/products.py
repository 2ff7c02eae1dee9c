"""Product master checks: EAN-13 validation, structure explosion, catalog gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.functions.values import decimal_text, ean13_valid
from dropload.operators.graph import simple_path_totals
from dropload.operators.latest import latest_by
from dropload.plans.dbase import build_routed_rows, routed_files
from dropload.plans.history import SALES_FIELDS, SALES_PATTERN, STOCK_FIELDS, STOCK_PATTERN
from dropload.plans.sales import history_records
from dropload.plans.workbooks import product_xlsx_convert
from dropload.plans.xmlfeeds import PRODUCTS_PATTERN, STRUCTURE_PATTERN, ok_rows
from dropload.session import load_table


def product_feed_rows(spark: SparkSession, tables: str) -> DataFrame:
    rows = ok_rows(spark, tables, PRODUCTS_PATTERN, "produtos")
    f = F.col("fields")
    return rows.select("load_date", "rel_path", f["prod_cod"].alias("prod_cod"), f["ean"].alias("ean"))


def product_ean_check(spark: SparkSession, tables: str) -> DataFrame:
    pairs = product_feed_rows(spark, tables).filter(F.col("prod_cod").isNotNull()).select("prod_cod", "ean").distinct()
    return pairs.withColumn("valid", ean13_valid(F.col("ean")))


def structure_edges(spark: SparkSession, tables: str) -> DataFrame:
    """One edge per (prod_cod, componente), qtde from its latest delivery; non-numeric qtde dropped."""
    rows = ok_rows(spark, tables, STRUCTURE_PATTERN, "estrutura")
    f = F.col("fields")
    e = rows.select("load_date", "rel_path", "member", "row_no", f["prod_cod"].alias("parent"),
                    f["componente"].alias("child"), f["qtde"].alias("qtde"))
    e = e.filter(F.col("parent").isNotNull() & F.col("child").isNotNull())
    cur = latest_by(e, ["parent", "child"], [F.col("load_date").desc(), F.col("rel_path").desc(),
                                             F.col("member").desc(), F.col("row_no").desc()])
    return cur.select("parent", "child", decimal_text(F.col("qtde")).alias("qty")).filter(F.col("qty").isNotNull())


def product_structure_flatten(spark: SparkSession, tables: str) -> DataFrame:
    return simple_path_totals(structure_edges(spark, tables)).select("top", "component", "level", "qty")


def product_catalog_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """History product codes that no product master delivery defines."""
    feed = product_feed_rows(spark, tables).select(F.btrim(F.col("prod_cod"), F.lit(" ")).alias("code"))
    book = product_xlsx_convert(spark, tables).select(F.btrim(F.col("Prod_Cod"), F.lit(" ")).alias("code"))
    prod = build_routed_rows(routed_files(spark, tables), load_table(spark, tables, "dbf_routes"))
    dbf = prod.filter((F.col("dataset") == "auditoria_prod") & (F.col("field") == "PROD_COD")).select(
        F.btrim(F.col("value"), F.lit(" ")).alias("code")
    )
    master = feed.unionByName(book).unionByName(dbf).filter(F.col("code").isNotNull()).distinct()
    used = []
    for dataset, pattern, fields in (("historico_estoque", STOCK_PATTERN, STOCK_FIELDS),
                                     ("historico_venda", SALES_PATTERN, SALES_FIELDS)):
        recs = history_records(spark, tables, pattern, fields, latest_only=False)
        used.append(recs.select(F.lit(dataset).alias("dataset"), F.btrim(F.col("PROD_COD"), F.lit(" ")).alias("code")))
    u = used[0].unionByName(used[1]).filter(F.col("code").isNotNull())
    counts = u.groupBy("dataset", "code").agg(F.count(F.lit(1)).alias("records"))
    gaps = counts.join(master, "code", "left_anti")
    return gaps.select("dataset", F.col("code").alias("prod_cod"), "records")
