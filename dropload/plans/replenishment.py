"""What to reorder, and what will expire unsold, if sales go on as in the last days."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropload.functions.values import date_text, decimal_text, exact
from dropload.operators.latest import latest_by
from dropload.plans.history import STOCK_FIELDS, STOCK_PATTERN
from dropload.plans.sales import history_records, position_order, sales_latest_deliveries, stock_position_latest
from dropload.session import load_table
from dropload.sinks.writers import write_line_files

PAIR = ["DISTRIBUIDORAID", "PROD_COD"]
#: Days of sales that stand for the demand to come.
DEMAND_DAYS = 30


def last_load_day(spark: SparkSession, tables: str) -> date | None:
    return load_table(spark, tables, "drop_files").agg(F.max("load_date")).first()[0]


def units_sold(sales: DataFrame, last: date | None, days: int) -> DataFrame:
    """Exact units that each distributor sold of each product in the ``days`` days ending on ``last``."""
    first = last - timedelta(days=days - 1) if last else None
    recent = sales.filter(date_text(F.col("DATA")).between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    known = recent.filter(F.col("DISTRIBUIDORAID").isNotNull() & F.col("PROD_COD").isNotNull())
    return known.groupBy(*PAIR).agg(F.sum(exact(decimal_text(F.col("QTDE")))).cast("decimal(24,6)").alias("units"))


def order_suggestion_export(spark: SparkSession, tables: str) -> DataFrame:
    """Whole units that each distributor should reorder: demand of the last 30 days less stock and transit.

    A pair that was sold but has no stock position counts as out of stock.
    """
    demand = units_sold(sales_latest_deliveries(spark, tables), last_load_day(spark, tables), DEMAND_DAYS)
    stock = stock_position_latest(spark, tables).select(*PAIR, exact(decimal_text(F.col("QTDE"))).alias("stock"), "TRANSITO")
    none = F.lit(0).cast("decimal(24,6)")
    pairs = demand.join(stock, PAIR, "full_outer").select(
        *PAIR, F.coalesce("units", none).alias("demand"), F.coalesce("stock", none).alias("stock"),
        F.coalesce("TRANSITO", F.lit(0).cast("bigint")).alias("transit"))
    suggested = F.ceil(F.col("demand") - F.col("stock") - F.col("transit")).cast("bigint")
    return pairs.withColumn("suggested", suggested).filter("suggested > 0").select(
        *PAIR, F.col("demand").cast("double").alias("demand"), F.col("stock").cast("double").alias("stock"), "transit", "suggested")


def run_order_suggestion_export(spark: SparkSession, tables: str, target: str, replace: bool = False) -> None:
    """Write one text file per distributor with lines ``PROD_COD;suggested``, by product, ended by CRLF."""
    line = F.concat_ws(";", "PROD_COD", "suggested")
    rows = order_suggestion_export(spark, tables).select("DISTRIBUIDORAID", "PROD_COD", line.alias("value"))
    write_line_files(rows, target, "DISTRIBUIDORAID", "PROD_COD", replace=replace)


def stock_expiry_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Units of each stock lot that will expire unsold when the soonest to expire are sold first.

    After each lot the total sold is min(total before + its units, what demand
    takes until it expires).  Over all lots so far this is their units plus the
    least of (demand until a lot expires - units up to it), when that is below 0.
    These running sums and minima are taken within each month of expiry first
    and then over the months, so a product with very many lots is spread over tasks.
    """
    last = last_load_day(spark, tables)
    lots = history_records(spark, tables, STOCK_PATTERN, STOCK_FIELDS, latest_only=False).dropna(subset=[*PAIR, "LOTE"])
    lots = latest_by(lots, [*PAIR, "LOTE"], position_order()).select(
        *PAIR, "LOTE", "VALIDADE", exact(decimal_text(F.col("QTDE"))).alias("qtde"), date_text(F.col("VALIDADE")).alias("expiry"))
    lots = lots.filter("qtde > 0 and expiry is not null")
    sold = units_sold(sales_latest_deliveries(spark, tables), last, DEMAND_DAYS)
    zero = F.lit(0).cast("decimal(24,6)")
    lots = lots.join(sold, PAIR, "left").withColumn("units", F.greatest(F.coalesce("units", zero), zero))
    lots = lots.withColumn("days_left", F.greatest(F.datediff("expiry", F.lit(last).cast("date")), F.lit(0)))

    # amounts are kept times DEMAND_DAYS, so that daily demand needs no division
    lots = lots.withColumn("month", F.substring("VALIDADE", 1, 6)).withColumn("scaled", (F.col("qtde") * DEMAND_DAYS).cast("decimal(30,6)"))
    in_month = Window.partitionBy(*PAIR, "month").orderBy("VALIDADE", "LOTE")
    lots = lots.withColumn("upto", F.sum("scaled").over(in_month.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(34,6)"))
    room = (F.col("units") * F.col("days_left") - F.col("upto")).cast("decimal(36,6)")
    lots = lots.withColumn("room", room)
    least = F.min("room")
    lots = lots.withColumn("least", least.over(in_month.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "least_before", least.over(in_month.rowsBetween(Window.unboundedPreceding, -1)))

    months = lots.groupBy(*PAIR, "month").agg(F.sum("scaled").cast("decimal(34,6)").alias("total"), least.alias("month_least"))
    earlier = Window.partitionBy(*PAIR).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("start", F.coalesce(F.sum("total").over(earlier).cast("decimal(34,6)"), zero)).withColumn(
        "start_least", F.min(F.col("month_least") - F.col("start")).over(earlier)).select(*PAIR, "month", "start", "start_least")

    def total_sold(units, least_in_month):
        return F.col("start") + units + F.least(zero, F.col("start_least"), least_in_month - F.col("start"))

    lots = lots.join(months, [*PAIR, "month"])
    added = total_sold(F.col("upto"), F.col("least")) - total_sold(F.col("upto") - F.col("scaled"), F.col("least_before"))
    unsold = F.round((F.col("scaled") - added).cast("decimal(30,6)") / DEMAND_DAYS, 2)
    return lots.select(
        *PAIR, "LOTE", "VALIDADE", F.col("qtde").cast("double").alias("qtde"), "days_left",
        (F.col("units").cast("double") / DEMAND_DAYS).alias("daily_units"), unsold.cast("double").alias("unsold"))
