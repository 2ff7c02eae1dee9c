"""The sales fact table, and the commissions due on it.

Every lookup has one row per key, whose array holds what was valid when.  So a
sale meets at most one row of each, and is neither lost nor doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.functions.values import date_text, decimal_text, exact, int64_text
from dropload.operators.latest import latest_by
from dropload.operators.lookup import maybe_broadcast
from dropload.plans.customers import (
    CURRENT_COLUMNS,
    build_history,
    build_master,
    build_territory_assign,
    customer_versions,
    territory_by_cep,
)
from dropload.plans.history import SALES_PATTERN, sales_records
from dropload.plans.margins import cost_periods, price_versions
from dropload.plans.receivables import doc_order
from dropload.plans.sales import sales_latest_deliveries
from dropload.plans.xmlfeeds import COMMISSION_PATTERN, REPRESENTATIVE_PATTERN, cost_xml_snapshot, min_price_xml_snapshot, ok_rows
from dropload.session import checkpoint_root, load_table
from dropload.sinks.writers import read_snapshot, snapshot_days, write_snapshot
from dropload.sources.drop import load_days, select_glob


def customer_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer: territory and state today, and the days on which its versions began."""
    checkpoint_root(spark)
    versions = customer_versions(spark, tables).select(
        "codigo", "load_date", "rel_path", "member", "row_no", *CURRENT_COLUMNS).checkpoint()
    master = build_master(versions)
    bricks = build_territory_assign(master, territory_by_cep(spark, tables)).select("codigo", "brick")
    began = build_history(versions).groupBy("codigo").agg(F.collect_list("valid_from").alias("began"))
    joined = master.select("codigo", F.col("cli_est").alias("uf")).join(bricks, "codigo").join(began, "codigo")
    return joined.withColumn("codigo", F.col("codigo").cast("bigint"))


def representative_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer and distributor: the representatives and the days from which they were assigned."""
    f = F.col("fields")
    rows = ok_rows(spark, tables, REPRESENTATIVE_PATTERN, "cliente_representante").select(
        "load_date", "rel_path", "member", "row_no", int64_text(f["cliente"]).alias("codigo"),
        int64_text(f["distribuidoraid"]).alias("distributor"), int64_text(f["data_ini"]).alias("since"), f["vnd_cod"].alias("vnd_cod"))
    rows = rows.dropna(subset=["codigo", "distributor", "since"])
    return latest_by(rows, ["codigo", "distributor", "since"], doc_order()).groupBy("codigo", "distributor").agg(
        F.collect_list(F.struct("since", "vnd_cod")).alias("assigned"))


def add_lookups(spark: SparkSession, tables: str, sales: DataFrame) -> DataFrame:
    """Add to each sale what was valid on its day; what is not found is null."""
    day = F.col("day")
    sales = sales.select(
        "load_date", "rel_path", "member", "DATA", "NF", "CLIENTE", "PROD_COD", "DISTRIBUIDORAID",
        decimal_text(F.col("QTDE")).alias("qtde"), "VALOR", int64_text(F.col("CLIENTE")).alias("codigo"),
        int64_text(F.col("PROD_COD")).alias("product"), F.col("DISTRIBUIDORAID").alias("distributor"),
        date_text(F.col("DATA")).alias("date")).withColumn("day", F.when(F.col("date").isNotNull(), F.col("DATA").cast("bigint")))
    costs = cost_periods(cost_xml_snapshot(spark, tables)).groupBy("product").agg(
        F.collect_list(F.struct("since", "custo")).alias("costs"))

    def latest(periods: str) -> Column:
        return F.array_max(F.filter(periods, lambda p: p["since"] <= day))

    price = F.array_max(F.filter("versions", lambda v: day.between(v["data_ini"], v["data_fim"])))
    began = F.array_max(F.filter("began", lambda d: d <= F.col("date")))
    # each lookup's array is left behind at once, so that later joins do not move it
    for lookup, keys, name, value, done in (
        (customer_lookup(spark, tables), ["codigo"], "customer_from", began, ["began", "date"]),
        (representative_lookup(spark, tables), ["codigo", "distributor"], "vnd_cod", latest("assigned")["vnd_cod"],
         ["assigned", "codigo", "distributor"]),
        (costs, ["product"], "custo", latest("costs")["custo"], ["costs"]),
        (price_versions(min_price_xml_snapshot(spark, tables)), ["product", "uf"], "preco_minimo", -price["negated"], ["versions"]),
    ):
        sales = sales.join(maybe_broadcast(lookup, materialize=True), keys, "left").withColumn(name, value).drop(*done)
    return sales.select(
        "load_date", "rel_path", "member", "DATA", "NF", "CLIENTE", "PROD_COD", "DISTRIBUIDORAID", "qtde", "VALOR", "brick",
        "customer_from", "vnd_cod", "custo", "preco_minimo")


def sales_fact_load(spark: SparkSession, tables: str) -> DataFrame:
    """Every sale of each archive's latest delivery, with its territory, and with the customer version,
    representative, unit cost and minimum price valid on its day."""
    return add_lookups(spark, tables, sales_latest_deliveries(spark, tables))


def run_sales_fact_load(spark: SparkSession, tables: str, target: str, days: list[str]) -> None:
    """Load ``days`` into the fact table ``<target>/facts``; read it with ``read_snapshot``.

    Only the archives of ``days`` are decoded: their sales are kept in
    ``<target>/sales``.  The facts of all loaded days are then looked up again,
    since costs, prices and assignments delivered later also reach earlier
    sales, and a re-delivered archive replaces its earlier sales.
    """
    with load_days(spark, days):
        write_snapshot(sales_records(spark, tables), f"{target}/sales", days)
    loaded = snapshot_days(spark, f"{target}/sales")
    with load_days(spark, loaded):
        archives = select_glob(load_table(spark, tables, "drop_files"), SALES_PATTERN)
        latest = archives.groupBy("rel_path").agg(F.max("load_date").alias("load_date"))
        sales = read_snapshot(spark, f"{target}/sales").join(maybe_broadcast(latest), ["rel_path", "load_date"], "left_semi")
        write_snapshot(add_lookups(spark, tables, sales), f"{target}/facts", loaded)


def commission_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Per representative, all commission bands ever delivered, each from its latest delivery."""
    f = F.col("fields")
    bands = ok_rows(spark, tables, COMMISSION_PATTERN, "comissao").select(
        "load_date", "rel_path", f["vnd_cod"].alias("vnd_cod"), *[
            exact(decimal_text(f[tag]), 11).alias(name) for tag, name in (("faixa_ini", "low"), ("faixa_fim", "high"), ("taxa", "percent"))
        ]).dropna()
    newest = latest_by(bands, ["vnd_cod", "low", "high"], [F.desc("load_date"), F.desc("rel_path"), F.desc("percent")])
    return newest.groupBy("vnd_cod").agg(F.collect_list(F.struct("load_date", "rel_path", "percent", "low", "high")).alias("bands"))


def representative_commission_month(spark: SparkSession, tables: str) -> DataFrame:
    """Sales, revenue and commission of each representative and month.

    A sale is rated by its margin in percent of its value.  The margin is compared
    with the bands' limits times the value, so nothing is divided or rounded.
    """
    facts = sales_fact_load(spark, tables).filter("vnd_cod is not null")
    value = exact(F.col("VALOR"), 18)
    rated = facts.join(maybe_broadcast(commission_bands(spark, tables), materialize=True), "vnd_cod", "left").withColumn(
        "value", F.when(F.col("VALOR") > 0, value)).withColumn(
        "margin", (F.col("value") - exact(F.col("qtde"), 15) * exact(F.col("custo"), 15)) * 100)
    fits = F.filter("bands", lambda b: (b["low"] * F.col("value") <= F.col("margin")) & (F.col("margin") < b["high"] * F.col("value")))
    rated = rated.withColumn("percent", F.array_max(fits)["percent"].cast("double"))
    return rated.groupBy("vnd_cod", F.substring("DATA", 1, 6).alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), F.count(F.when(F.col("percent").isNull(), 1)).alias("unrated"),
        F.sum("VALOR").alias("revenue"), F.sum(F.col("VALOR") * F.col("percent") / 100).alias("commission"))
