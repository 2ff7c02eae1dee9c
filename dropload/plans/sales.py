"""Stock and sales history reports.

Superseded deliveries are removed before decoding: a key-only listing gives
each archive's latest load day, and only those deliveries are unzipped.
Aggregations group on (distributor, month) or (day, distributor) and combine
partially on every partition first, so the hot product, customer and
distributor keys do not concentrate raw rows on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.functions.values import decimal_text, int64_text
from dropload.operators.latest import latest_by, top_n_by
from dropload.operators.lookup import maybe_broadcast
from dropload.plans.customers import customer_territory_assign
from dropload.plans.history import SALES_FIELDS, SALES_PATTERN, STOCK_FIELDS, STOCK_PATTERN, build_records
from dropload.sources.drop import distinct_payloads, read_deliveries, select_glob, spread
from dropload.sources.jsondocs import parse_archives


def history_records(spark: SparkSession, tables: str, pattern: str, fields, latest_only: bool) -> DataFrame:
    """Typed records (with ``pos``) of a history feed, optionally only each archive's latest delivery."""
    drop = select_glob(read_deliveries(spark, f"{tables.rstrip('/')}/drop_files.parquet"), pattern)
    if latest_only:
        latest = drop.groupBy("rel_path").agg(F.max("load_date").alias("load_date"))
        drop = drop.join(maybe_broadcast(latest, materialize=True), ["rel_path", "load_date"], "left_semi")
    files = distinct_payloads(spread(drop))
    return build_records(parse_archives(files), fields, with_pos=True)


def stock_latest_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    return history_records(spark, tables, STOCK_PATTERN, STOCK_FIELDS, latest_only=True)


def sales_latest_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    return history_records(spark, tables, SALES_PATTERN, SALES_FIELDS, latest_only=True)


def stock_position_latest(spark: SparkSession, tables: str) -> DataFrame:
    recs = history_records(spark, tables, STOCK_PATTERN, STOCK_FIELDS, latest_only=False)
    recs = recs.filter(F.col("PROD_COD").isNotNull() & F.col("DISTRIBUIDORAID").isNotNull())
    cur = latest_by(recs, ["DISTRIBUIDORAID", "PROD_COD"], position_order())
    return cur.select("DISTRIBUIDORAID", "PROD_COD", "DATA", "QTDE", "TRANSITO")


def position_order() -> list:
    return [F.col("DATA").desc_nulls_last(), F.col("load_date").desc(), F.col("rel_path").desc(),
                  F.col("member").desc(), F.col("pos").desc()]


def stock_daily_totals(spark: SparkSession, tables: str) -> DataFrame:
    recs = stock_latest_deliveries(spark, tables)
    return recs.groupBy("DATA", "DISTRIBUIDORAID").agg(
        F.count(F.lit(1)).alias("records"), F.sum(decimal_text(F.col("QTDE"))).alias("qtde")
    )


def sales_by_territory_month(spark: SparkSession, tables: str) -> DataFrame:
    sales = sales_latest_deliveries(spark, tables).withColumn("month", F.substring("DATA", 1, 6))
    sales = sales.withColumn("codigo", int64_text(F.col("CLIENTE")))
    assign = customer_territory_assign(spark, tables).select(F.col("codigo").cast("bigint").alias("codigo"), "brick")
    joined = sales.join(maybe_broadcast(assign, materialize=True), "codigo", "left")
    return joined.groupBy("brick", "month").agg(
        F.count(F.lit(1)).alias("records"), F.sum(decimal_text(F.col("QTDE"))).alias("qtde"),
        F.sum("VALOR").alias("valor"),
    )


def top_products_by_sales(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    sales = sales_latest_deliveries(spark, tables).filter(
        F.col("PROD_COD").isNotNull() & (F.length("DATA") >= 6)
    )
    units = sales.groupBy(F.substring("DATA", 1, 6).alias("month"), "PROD_COD").agg(
        F.sum(decimal_text(F.col("QTDE"))).alias("units")
    )
    top = top_n_by(units, ["month"], [F.col("units").desc_nulls_last(), F.col("PROD_COD").asc()], n)
    return top.select("month", F.col("rank").cast("int"), "PROD_COD", "units")


def distinct_customers_approx(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    sales = sales_latest_deliveries(spark, tables)
    return sales.groupBy("DISTRIBUIDORAID", F.substring("DATA", 1, 6).alias("month")).agg(
        F.approx_count_distinct("CLIENTE", rsd).cast("double").alias("customers")
    )


def stock_qty_quantiles_approx(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    q = stock_latest_deliveries(spark, tables).select("DISTRIBUIDORAID", decimal_text(F.col("QTDE")).alias("q"))
    q = q.filter(F.col("q").isNotNull())
    agg = q.groupBy("DISTRIBUIDORAID").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("q", [0.5, 0.95], accuracy).alias("p")
    )
    return agg.select("DISTRIBUIDORAID", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"))


def potential_vs_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Sales potential per territory and month against units actually sold there.

    Potential comes from the sales-potential CSV deliveries (header lines
    skipped, each file counted from its latest delivery); sales from
    ``sales_by_territory_month``.  Territory codes are compared without the
    snapshot's padding.  ``coverage`` is sold over potential units.
    """
    from dropload.plans.textfeeds import latest_potential_lines

    lines = latest_potential_lines(spark, tables).filter(F.col("_c0") != "BRICK")
    pot = lines.groupBy(F.col("_c0").alias("brick"), F.col("_c3").alias("month")).agg(
        F.sum(decimal_text(F.col("_c4"))).alias("potential_units"),
        F.sum(decimal_text(F.col("_c5"))).alias("potential_value"),
    )
    sold = sales_by_territory_month(spark, tables).filter(F.col("brick").isNotNull()).select(
        F.rtrim(F.col("brick")).alias("brick"), "month", F.col("qtde").alias("sold_units"), F.col("valor").alias("sold_value")
    )
    j = pot.join(sold, ["brick", "month"], "full_outer")
    return j.select(
        "brick", "month", "potential_units", "sold_units", "potential_value", "sold_value",
        (F.col("sold_units") / F.col("potential_units")).alias("coverage"),
    )


def stock_cover_days(spark: SparkSession, tables: str, window_days: int = 30) -> DataFrame:
    """Days of stock cover per distributor and product.

    Stock is the latest reported position (``stock_position_latest``); demand
    is the average daily units sold over the last ``window_days`` days of
    sales history (each archive from its latest delivery), ending on the last
    sale date seen.  cover_days is stock over daily demand, null when nothing
    was sold; stock or units that are not numbers count as missing.
    """
    stock = stock_position_latest(spark, tables).select(
        "DISTRIBUIDORAID", "PROD_COD", F.col("DATA").alias("stock_date"), decimal_text(F.col("QTDE")).alias("stock")
    )
    sold = sales_latest_deliveries(spark, tables).select(
        "DISTRIBUIDORAID", "PROD_COD", F.try_to_date(F.col("DATA"), "yyyyMMdd").alias("day"),
        decimal_text(F.col("QTDE")).alias("units"),
    ).filter(F.col("day").isNotNull() & F.col("PROD_COD").isNotNull())
    last = sold.agg(F.max("day")).first()[0]
    if last is None:
        recent = sold.limit(0)
    else:
        recent = sold.filter(F.col("day") > F.date_sub(F.lit(last), window_days))
    demand = recent.groupBy("DISTRIBUIDORAID", "PROD_COD").agg(
        (F.coalesce(F.sum("units"), F.lit(0.0)) / F.lit(window_days)).alias("daily_units")
    )
    j = stock.join(demand, ["DISTRIBUIDORAID", "PROD_COD"], "left")
    cover = F.when(F.col("daily_units") > 0, F.col("stock") / F.col("daily_units"))
    return j.select("DISTRIBUIDORAID", "PROD_COD", "stock_date", "stock",
                    F.coalesce(F.col("daily_units"), F.lit(0.0)).alias("daily_units"), cover.alias("cover_days"))
