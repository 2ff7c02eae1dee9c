"""Zipped stock and sales history: JSON documents with a ``T_DADOS`` record array.

Plan: select the archives -> unzip on the executors -> parse each '.json'
member once into a VARIANT -> classify its envelope -> explode the records
with their positions -> type the fields with ``try_variant_get``.  Documents
without the envelope go to the failure report.  Nothing is staged: archives
flow from the scan to the write within one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.sinks.writers import write_json_chunks, write_snapshot
from dropload.sources.drop import deliveries, delivery_days
from dropload.sources.jsondocs import document_status, explode_records, parse_archives, record_keys, typed_field

STOCK_PATTERN = "/historico/hist_estoque_*_*.zip"
SALES_PATTERN = "/historico/hist_venda_*_*.zip"
DATASETS = {"historico_estoque": STOCK_PATTERN, "historico_venda": SALES_PATTERN}

# Declared record fields and types of each history feed.
STOCK_FIELDS = [
    ("CNPJ_FILIAL", "string"), ("DATA", "string"), ("DISTRIBUIDORAID", "bigint"), ("LOTE", "string"),
    ("PROD_COD", "string"), ("QTDE", "string"), ("TRANSITO", "bigint"), ("VALIDADE", "string"),
]
SALES_FIELDS = [
    ("CLIENTE", "string"), ("CNPJ_FILIAL", "string"), ("DATA", "string"), ("DISTRIBUIDORAID", "bigint"),
    ("NF", "string"), ("PROD_COD", "string"), ("QTDE", "string"), ("VALOR", "double"),
]
CHUNK_RECORDS = 4550

DOC_KEYS = ["load_date", "rel_path", "member"]


def json_documents(spark: SparkSession, tables: str, pattern: str) -> DataFrame:
    """Parsed '.json' members of the archives matching ``pattern``, with envelope status."""
    files = deliveries(spark, f"{tables.rstrip('/')}/drop_files.parquet", pattern=pattern)
    return parse_archives(files)


def build_records(docs: DataFrame, fields: list[tuple[str, str]], with_pos: bool = False) -> DataFrame:
    recs = explode_records(docs, DOC_KEYS)
    extra = ["pos"] if with_pos else []
    return recs.select(*DOC_KEYS, *extra, *[typed_field(n, t) for n, t in fields])


def stock_history_json_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    return build_records(json_documents(spark, tables, STOCK_PATTERN), STOCK_FIELDS)


def sales_history_json_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    return build_records(json_documents(spark, tables, SALES_PATTERN), SALES_FIELDS)


def stock_records(spark: SparkSession, tables: str) -> DataFrame:
    """Stock records with their 0-based position in the document's array."""
    return build_records(json_documents(spark, tables, STOCK_PATTERN), STOCK_FIELDS, with_pos=True)


def sales_records(spark: SparkSession, tables: str) -> DataFrame:
    return build_records(json_documents(spark, tables, SALES_PATTERN), SALES_FIELDS, with_pos=True)


def document_report(docs: DataFrame) -> DataFrame:
    """Documents without a record to load: 'malformed', 'no_envelope' or 'empty'."""
    return document_status(docs).filter(F.col("status") != "ok").select(*DOC_KEYS, "status")


def run_history_snapshot(spark: SparkSession, tables: str, target: str, failures: str, dataset: str) -> None:
    """Write one history feed as a snapshot by load_date and report unloadable documents."""
    from pyspark import StorageLevel

    fields = STOCK_FIELDS if dataset == "historico_estoque" else SALES_FIELDS
    docs = json_documents(spark, tables, DATASETS[dataset]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = delivery_days(spark, tables)
        write_snapshot(build_records(docs, fields), target, days)
        write_snapshot(document_report(docs), failures, days)
    finally:
        docs.unpersist()


def build_chunks(docs: DataFrame, size: int = CHUNK_RECORDS) -> DataFrame:
    recs = explode_records(docs, DOC_KEYS)
    return recs.select(
        "rel_path", "load_date", "member", "pos", F.floor(F.col("pos") / size).cast("int").alias("chunk"), "rec"
    )


def stock_history_json_chunks(spark: SparkSession, tables: str) -> DataFrame:
    return build_chunks(json_documents(spark, tables, STOCK_PATTERN)).drop("rec")


def run_json_chunks(spark: SparkSession, tables: str, target: str, size: int = CHUNK_RECORDS,
                    replace: bool = False) -> None:
    """Rewrite each document's records as JSON Lines files of at most ``size`` records.

    Files are grouped in folders by document and chunk number; a failed
    write raises.
    """
    chunks = build_chunks(json_documents(spark, tables, STOCK_PATTERN), size)
    out = chunks.select(
        F.sha1(F.concat_ws("\u0000", "rel_path", F.col("load_date").cast("string"), "member")).alias("document"),
        "chunk", "pos", F.to_json(F.col("rec")).alias("value"),
    )
    write_json_chunks(out, target, ["document", "chunk"], size, replace=replace)


def json_envelope_audit(spark: SparkSession, tables: str) -> DataFrame:
    docs = json_documents(spark, tables, STOCK_PATTERN).unionByName(json_documents(spark, tables, SALES_PATTERN))
    return document_status(docs).select("rel_path", "load_date", "member", "status", "records")


def json_inferred_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed and key: the type inference over all records would give, presence and nulls."""
    parts = []
    for dataset, pattern in DATASETS.items():
        recs = explode_records(json_documents(spark, tables, pattern), []).withColumn("dataset", F.lit(dataset))
        parts.append(record_keys(recs, ["dataset"]))
    kv = parts[0].unionByName(parts[1])
    k = F.col("kind")
    agg = kv.groupBy("dataset", "field").agg(
        F.count(F.lit(1)).alias("present"),
        F.count(F.when(k == "null", 1)).alias("nulls"),
        F.max(k == "int").alias("has_int"),
        F.max(k == "decimal").alias("has_dec"),
        F.max(k.isin("string", "other")).alias("has_str"),
    )
    typ = (
        F.when(F.col("has_str"), "string").when(F.col("has_dec"), "double").when(F.col("has_int"), "bigint")
        .otherwise("string")
    )
    return agg.select("dataset", "field", typ.alias("type"), F.col("present").cast("bigint"), F.col("nulls").cast("bigint"))
