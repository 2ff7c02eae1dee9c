"""Minimum prices and costs: prices in force, below-cost flags, change log,
and commission band validation."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropload.functions.values import decimal_text
from dropload.operators.latest import latest_by
from dropload.operators.lookup import maybe_broadcast
from dropload.plans.xmlfeeds import COMMISSION_PATTERN, cost_xml_snapshot, min_price_xml_snapshot, ok_rows
from dropload.session import load_table


def as_of(spark: SparkSession, tables: str) -> int:
    """The last load day of the delivery table as a yyyymmdd integer (one scalar)."""
    last = load_table(spark, tables, "drop_files").agg(F.max("load_date").alias("d")).first()["d"]
    return int(last.strftime("%Y%m%d"))


def build_min_price_current(prices: DataFrame, day: int) -> DataFrame:
    live = prices.filter(
        F.col("prod_cod").isNotNull() & F.col("uf").isNotNull() & (F.col("data_ini") <= day) & (F.col("data_fim") >= day)
    )
    cur = latest_by(live, ["prod_cod", "uf"], [F.col("load_date").desc(), F.col("rel_path").desc(),
                                              F.col("data_ini").desc(), F.col("preco_minimo").asc_nulls_last()])
    return cur.select("prod_cod", "uf", "preco_minimo", "data_ini", "data_fim", "load_date")


def min_price_current(spark: SparkSession, tables: str) -> DataFrame:
    return build_min_price_current(min_price_xml_snapshot(spark, tables), as_of(spark, tables))


def min_price_below_cost(spark: SparkSession, tables: str) -> DataFrame:
    day = as_of(spark, tables)
    prices = build_min_price_current(min_price_xml_snapshot(spark, tables), day)
    costs = cost_xml_snapshot(spark, tables).filter(
        F.col("prod_cod").isNotNull() & F.col("custo").isNotNull() & (F.col("data_ini") <= day)
    )
    cost = latest_by(costs, ["prod_cod"], [F.col("data_ini").desc(), F.col("load_date").desc(),
                                           F.col("rel_path").desc(), F.col("custo").desc()])
    j = prices.join(cost.select("prod_cod", "custo"), "prod_cod")
    return j.filter(F.col("preco_minimo") < F.col("custo")).select(
        "prod_cod", "uf", "preco_minimo", "custo", (F.col("custo") - F.col("preco_minimo")).alias("gap")
    )


def price_change_log(spark: SparkSession, tables: str) -> DataFrame:
    rows = min_price_xml_snapshot(spark, tables).filter(
        F.col("prod_cod").isNotNull() & F.col("uf").isNotNull() & F.col("preco_minimo").isNotNull()
    )
    daily = latest_by(rows, ["prod_cod", "uf", "load_date"], [F.col("data_ini").desc_nulls_last(),
                                                             F.col("preco_minimo").asc()])
    w = Window.partitionBy("prod_cod", "uf").orderBy("load_date")
    log = daily.select("prod_cod", "uf", "load_date", F.lag("preco_minimo").over(w).alias("old_price"),
                       F.col("preco_minimo").alias("new_price"))
    return log.filter(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price")))


BAND_SCHEMA = "vnd_cod string, ini_a double, fim_a double, taxa_a double, ini_b double, fim_b double, taxa_b double"


def _overlaps(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sweep the bands of one representative in (ini, fim, taxa) order.

    Only bands starting before a band's end are visited, so the work grows
    with the number of overlapping pairs, not with all pairs.
    """
    b = pdf.sort_values(["ini", "fim", "taxa"]).reset_index(drop=True)
    ini, fim, taxa = b["ini"].to_numpy(), b["fim"].to_numpy(), b["taxa"].to_numpy()
    out = []
    for i in range(len(b)):
        j = i + 1
        while j < len(b) and ini[j] < fim[i]:
            if ini[i] < fim[j]:
                out.append((b["vnd_cod"].iloc[0], ini[i], fim[i], taxa[i], ini[j], fim[j], taxa[j]))
            j += 1
        # Degenerate bands (ini >= fim) never overlap; later bands cannot start before ini[i].
    return pd.DataFrame(out, columns=["vnd_cod", "ini_a", "fim_a", "taxa_a", "ini_b", "fim_b", "taxa_b"])


def commission_band_overlap(spark: SparkSession, tables: str) -> DataFrame:
    rows = ok_rows(spark, tables, COMMISSION_PATTERN, "comissao")
    f = F.col("fields")
    bands = rows.select(
        "load_date", f["vnd_cod"].alias("vnd_cod"), decimal_text(f["faixa_ini"]).alias("ini"),
        decimal_text(f["faixa_fim"]).alias("fim"), decimal_text(f["taxa"]).alias("taxa"),
    ).filter(F.col("vnd_cod").isNotNull() & F.col("ini").isNotNull() & F.col("fim").isNotNull()
             & F.col("taxa").isNotNull())
    # Each representative's latest load day, by a partial aggregate (no window holds a whole group).
    last = bands.groupBy("vnd_cod").agg(F.max("load_date").alias("load_date"))
    latest = bands.join(maybe_broadcast(last, materialize=True), ["vnd_cod", "load_date"], "left_semi")
    distinct = latest.select("vnd_cod", "ini", "fim", "taxa").distinct()
    return distinct.groupBy("vnd_cod").applyInPandas(_overlaps, BAND_SCHEMA)
