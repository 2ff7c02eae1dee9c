"""Zipped XML feeds: cost, minimum price, receivables, customers and more.

Plan per feed: select the day's archives by glob (pushed to the scan as a
prefix filter) -> drop listing copies without moving payloads -> unzip on the
executors -> parse '.xml' members into row maps -> type columns with built-in
expressions -> write a snapshot partitioned by load_date.  Unreadable
archives and malformed documents go to a failure report instead of stopping
the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.functions.values import decimal_text, int32_text, int64_text, text_kind
from dropload.sinks.writers import write_snapshot
from dropload.sources.drop import deliveries, delivery_days
from dropload.sources.xmldocs import archive_xml_audit, archive_xml_rows, document_failures, rows_ok, xml_audit, xml_rows

COST_PATTERN = "/comissao/tabela_zfat_*.zip"
MIN_PRICE_PATTERN = "/comissao/tabela_zptl_ZV12_*.zip"
RECEIVABLES_PATTERN = "/duplicatas/Duplicatas_*.zip"
CUSTOMERS_PATTERN = "/geral/Clientes_*"
REPRESENTATIVE_PATTERN = "/geral/Cliente_Representante_*.zip"
PRODUCTS_PATTERN = "/geral/Produtos_*"
STRUCTURE_PATTERN = "/geral/Estrut_Produtos_*"
COMMISSION_PATTERN = "/comissao/tabela_tx_comissao_frn_*.zip"
STOCK_XML_PATTERN = "/auditoria/Estoque_*.xml"

# Row element of each zipped XML feed, by feed name.
ROW_TAGS = {
    "custo": "zfat",
    "preco_minimo": "zptl",
    "faixa_comissao": "comissao",
    "duplicatas": "duplicatas",
    "clientes": "clientes",
    "cliente_representante": "cliente_representante",
    "produtos": "produtos",
    "estrutura_produtos": "estrutura",
}

# The 44 customer columns in the order the customer table declares them.
CUSTOMER_COLUMNS = [
    "aceita_falta", "alvaradata", "alvaradatasanit", "alvaradatasivisa", "alvaranumero", "alvaranumerosanit",
    "alvaranumerosivisa", "ativo", "bloqueio", "caixa_fechada", "cli_bai", "cli_cep", "cli_cgc", "cli_cid",
    "cli_cnt", "cli_compl", "cli_email", "cli_end", "cli_est", "cli_ine", "cli_limite", "cli_num", "cli_rzs",
    "cli_tel", "cli_tel2", "codigo", "condicaopg", "conta_matriz", "controlado", "crossdocking", "datacrf",
    "distribuidoraid", "filtro", "flagdistribuidor", "flagfarmacia", "flagoutrativ", "flagzonafranca",
    "grupo_contas", "nome_fantasia", "resptecnicocrf", "resptecniconome", "status", "tipocobranca", "vnd_cod",
]
CUSTOMER_INT_COLUMNS = {"codigo", "conta_matriz", "distribuidoraid"}
CUSTOMER_DECIMAL_COLUMNS = {"cli_limite"}

RECEIVABLE_INT_COLUMNS = ["cliente", "codigo", "conta_matriz", "dataemissao", "datavencimento", "distribuidoraid",
                          "notafiscal", "pedido"]


def xml_feed_rows(spark: SparkSession, tables: str, pattern: str, row_tag: str) -> DataFrame:
    """Row maps (status included) of the '.xml' members of a zipped feed."""
    files = deliveries(spark, f"{tables.rstrip('/')}/drop_files.parquet", pattern=pattern)
    return archive_xml_rows(files, row_tag)


def xml_feed_failures(spark: SparkSession, tables: str, pattern: str, row_tag: str) -> DataFrame:
    """Unreadable archives and malformed documents of a zipped feed."""
    return document_failures(xml_feed_rows(spark, tables, pattern, row_tag))


def ok_rows(spark: SparkSession, tables: str, pattern: str, row_tag: str) -> DataFrame:
    return rows_ok(xml_feed_rows(spark, tables, pattern, row_tag))


def build_cost(rows: DataFrame) -> DataFrame:
    f = F.col("fields")
    return rows.select(
        "load_date", "rel_path",
        int64_text(f["prod_cod"]).alias("prod_cod"), int64_text(f["centro"]).alias("centro"),
        int64_text(f["data_ini"]).alias("data_ini"), decimal_text(f["custo"]).alias("custo"),
        f["moeda"].alias("moeda"), int64_text(f["distribuidoraid"]).alias("distribuidoraid"),
    )


def cost_xml_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    return build_cost(ok_rows(spark, tables, COST_PATTERN, "zfat"))


def build_min_price(rows: DataFrame) -> DataFrame:
    f = F.col("fields")
    return rows.select(
        "load_date", "rel_path", f["tipo_doc"].alias("tipo_doc"), int64_text(f["prod_cod"]).alias("prod_cod"),
        f["uf"].alias("uf"), decimal_text(f["preco_minimo"]).alias("preco_minimo"),
        int64_text(f["data_ini"]).alias("data_ini"), int64_text(f["data_fim"]).alias("data_fim"),
    )


def min_price_xml_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    return build_min_price(ok_rows(spark, tables, MIN_PRICE_PATTERN, "zptl"))


def build_receivables(rows: DataFrame, keep_member: bool = False) -> DataFrame:
    f = F.col("fields")
    cols = [
        int32_text(f["cliente"]).alias("cliente"), int32_text(f["codigo"]).alias("codigo"),
        int32_text(f["conta_matriz"]).alias("conta_matriz"), int32_text(f["dataemissao"]).alias("dataemissao"),
        int32_text(f["datavencimento"]).alias("datavencimento"),
        int32_text(f["distribuidoraid"]).alias("distribuidoraid"), f["duplicata"].alias("duplicata"),
        f["linha_dig"].alias("linha_dig"), int32_text(f["notafiscal"]).alias("notafiscal"),
        int32_text(f["pedido"]).alias("pedido"), decimal_text(f["valororiginal"]).alias("valororiginal"),
    ]
    extra = ["member", "row_no", f["codigo"].alias("codigo_text")] if keep_member else []
    return rows.select("load_date", "rel_path", *cols, *extra)


def receivables_xml_typed(spark: SparkSession, tables: str) -> DataFrame:
    return build_receivables(ok_rows(spark, tables, RECEIVABLES_PATTERN, "duplicatas"))


def build_customers(rows: DataFrame, keep_member: bool = False) -> DataFrame:
    f = F.col("fields")
    cols = []
    for c in CUSTOMER_COLUMNS:
        if c in CUSTOMER_INT_COLUMNS:
            cols.append(int32_text(f[c]).alias(c))
        elif c in CUSTOMER_DECIMAL_COLUMNS:
            cols.append(decimal_text(f[c]).alias(c))
        else:
            cols.append(f[c].alias(c))
    extra = ["member", "row_no"] if keep_member else []
    return rows.select("load_date", "rel_path", *cols, *extra)


def customers_xml_typed(spark: SparkSession, tables: str) -> DataFrame:
    return build_customers(ok_rows(spark, tables, CUSTOMERS_PATTERN, "clientes"))


XML_JOBS = {
    "custo": (build_cost, COST_PATTERN, "zfat"),
    "preco_minimo": (build_min_price, MIN_PRICE_PATTERN, "zptl"),
    "duplicatas": (build_receivables, RECEIVABLES_PATTERN, "duplicatas"),
    "clientes": (build_customers, CUSTOMERS_PATTERN, "clientes"),
}


def run_xml_snapshot(spark: SparkSession, tables: str, target: str, failures: str, which: str) -> None:
    """Write one feed's dated snapshot and its failure report (both by load_date).

    Archives are decoded once: the decoded rows are persisted (spilling to
    disk as needed) and both outputs are written from them.
    """
    from pyspark import StorageLevel

    build, pattern, tag = XML_JOBS[which]
    decoded = xml_feed_rows(spark, tables, pattern, tag).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = delivery_days(spark, tables)
        write_snapshot(build(rows_ok(decoded)), target, days)
        write_snapshot(document_failures(decoded), failures, days)
    finally:
        decoded.unpersist()


def stock_xml_convert(spark: SparkSession, tables: str) -> DataFrame:
    """Every child of the root is a row; its child tags match the four names ignoring case."""
    docs = deliveries(spark, f"{tables.rstrip('/')}/drop_files.parquet", pattern=STOCK_XML_PATTERN)
    docs = docs.withColumn("member", F.lit(""))
    rows = rows_ok(xml_rows(docs, None, lower_keys=True))
    f = F.col("fields")
    return rows.select(
        "rel_path", "load_date", "row_no",
        *[f[n.lower()].alias(n) for n in ("Prod_cod", "Qtde", "Transito", "Distribuidoraid")],
    )


def xml_document_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Well-formedness, declared encoding, root and row count of every XML document."""
    path = f"{tables.rstrip('/')}/drop_files.parquet"
    name = F.lower(F.col("rel_path"))
    zips = archive_xml_audit(deliveries(spark, path, where=name.endswith(".zip")))
    plain = deliveries(spark, path, where=name.endswith(".xml")).withColumn("member", F.lit(""))
    return zips.unionByName(xml_audit(plain)).drop("error")


def run_document_quarantine(spark: SparkSession, tables: str, quarantine: str) -> None:
    """List the XML documents that are not well-formed by load day, so that a load can leave them out."""
    broken = xml_document_audit(spark, tables).filter(~F.col("well_formed"))
    write_snapshot(broken, quarantine, delivery_days(spark, tables))


def xml_inferred_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Column types each zipped XML feed would get from inference over all its rows."""
    from dropload.plans.manifest import classify
    from dropload.session import load_table

    path = f"{tables.rstrip('/')}/drop_files.parquet"
    rules = load_table(spark, tables, "feed_rules")
    tag = F.create_map(*[x for k, v in ROW_TAGS.items() for x in (F.lit(k), F.lit(v))])[F.col("feed")]
    files = classify(deliveries(spark, path), rules).filter(F.col("feed").isin(list(ROW_TAGS)))
    rows = rows_ok(archive_xml_rows(files.withColumn("row_tag", tag), None, tag_col="row_tag"))
    rows = classify(rows, rules)
    vals = rows.select("feed", F.explode("fields").alias("field", "text"))
    t = F.col("text")
    filled = t.isNotNull() & (t != "")
    of = text_kind(t)
    agg = vals.groupBy("feed", "field").agg(
        F.count(F.when(filled, 1)).alias("filled"),
        F.min(F.when(filled, of == "int")).alias("all_long"),
        F.min(F.when(filled, of.isin("int", "decimal"))).alias("all_num"),
        F.min(F.when(filled, of == "boolean")).alias("all_bool"),
    )
    kind = (
        F.when(F.col("all_long"), "bigint").when(F.col("all_num"), "double").when(F.col("all_bool"), "boolean")
        .otherwise("string")
    )
    return agg.select("feed", "field", kind.alias("type"), F.col("filled").cast("bigint"))


def run_stock_xml_convert(spark: SparkSession, tables: str, target: str, replace: bool = False) -> None:
    """Write the converted stock rows as a Parquet table (an existing target is an error unless replacing)."""
    from dropload.sinks.writers import write_parquet

    write_parquet(stock_xml_convert(spark, tables), target, replace=replace)
