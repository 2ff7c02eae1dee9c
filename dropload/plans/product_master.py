"""One current row per product, merged from the product feed, product workbooks and audit files.

Each attribute keeps its newest value that is not blank, so a delivery that lacks
a value never erases it.  A product's state is the newest value of each attribute
with its origin.  States combine by taking the greater one, in any order, so days can
be merged one by one, and a product named in many rows sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.operators.merge import previous_version, read_version, write_version
from dropload.plans.dbase import routed_files
from dropload.plans.workbooks import product_xlsx_convert
from dropload.plans.xmlfeeds import PRODUCTS_PATTERN, ok_rows
from dropload.sources.dbf import dbf_records
from dropload.sources.drop import load_days

ATTRIBUTES = ["nome", "ean", "marca", "molecula", "status"]
#: The sources by rank: on one load day, a value of a later one wins.
SOURCES = ["dbase", "workbook", "feed"]
AUDIT_DATASET = "auditoria_prod"
ORIGINS = ["load_date", "rank", "rel_path", "member", "row_no"]
_VERSION = "struct<load_date:date,rank:int,rel_path:string,member:string,row_no:bigint,value:string>"
STATE_SCHEMA = f"prod_cod string, {', '.join(f'{a} {_VERSION}' for a in ATTRIBUTES)}, sources array<string>"


def _not_blank(text: Column) -> Column:
    return text.isNotNull() & (F.btrim(text, F.lit(" ")) != "")


def _states(rows: DataFrame, source: str, member: Column, code: Column, values: dict[str, Column]) -> DataFrame:
    """One state per row of a source; attributes that it lacks are null."""
    origin = [F.col("load_date"), F.lit(SOURCES.index(source)).alias("rank"), F.col("rel_path"), member.alias("member"),
              F.col("row_no").cast("bigint").alias("row_no")]
    versions = [
        F.when(_not_blank(values[a]), F.struct(*origin, values[a].alias("value"))).cast(_VERSION).alias(a)
        if a in values else F.lit(None).cast(_VERSION).alias(a) for a in ATTRIBUTES
    ]
    states = rows.select(F.btrim(code, F.lit(" ")).alias("prod_cod"), *versions, F.array(F.lit(source)).alias("sources"))
    return states.filter(_not_blank(F.col("prod_cod")))


def product_states(spark: SparkSession, tables: str) -> DataFrame:
    """States of all delivered product rows, not yet combined."""
    f = F.col("fields")
    feed = _states(ok_rows(spark, tables, PRODUCTS_PATTERN, "produtos"), "feed", F.col("member"), f["prod_cod"],
                   {"nome": f["prod_nome"], "ean": f["ean"], "marca": f["marca"], "molecula": f["molecula"], "status": f["status"]})
    book = _states(product_xlsx_convert(spark, tables), "workbook", F.lit(""), F.col("Prod_Cod"),
                   {"nome": F.col("Prod_Nome"), "ean": F.col("Prod_EAN"), "marca": F.col("Prod_Marca"),
                    "molecula": F.col("Prod_Molecula"), "status": F.col("Prod_Status")})
    audit = dbf_records(routed_files(spark, tables).filter(F.col("dataset") == AUDIT_DATASET))

    def field(name: str) -> Column:
        return F.get("values", (F.array_position("names", name) - 1).cast("int"))

    base = _states(audit.withColumnRenamed("record_no", "row_no"), "dbase", F.lit(""), field("PROD_COD"),
                   {"nome": field("PROD_NOME"), "ean": field("EAN")})
    return feed.unionByName(book).unionByName(base)


def combine_states(states: DataFrame) -> DataFrame:
    """One state per product: the newest version of each attribute, and all sources."""
    sources = F.array_sort(F.array_distinct(F.flatten(F.collect_set("sources"))))
    return states.groupBy("prod_cod").agg(*[F.max(a).alias(a) for a in ATTRIBUTES], sources.alias("sources"))


def current_values(states: DataFrame) -> DataFrame:
    return states.select("prod_cod", *[F.col(a)["value"].alias(a) for a in ATTRIBUTES], "sources")


def product_master_current(spark: SparkSession, tables: str) -> DataFrame:
    """Name, barcode, brand, molecule and status of each product code, and the sources that name it.

    Codes compare as text without surrounding spaces; rows without a code are left out.
    """
    return current_values(combine_states(product_states(spark, tables)))


def run_product_master_merge(spark: SparkSession, tables: str, target: str, day: str) -> DataFrame:
    """Merge day ``day``'s deliveries into the product table (version ``as_of=day``); a rerun changes nothing."""
    with load_days(spark, [day]):
        incoming = product_states(spark, tables)
        write_version(combine_states(previous_version(spark, target, day, STATE_SCHEMA).unionByName(incoming)), target, day)
    return current_values(read_version(spark, target, STATE_SCHEMA, day))
