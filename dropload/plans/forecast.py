"""Forecast of the units to be sold, from past sales alone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.functions.values import date_text, decimal_text
from dropload.operators.lookup import maybe_broadcast
from dropload.plans.replenishment import PAIR, last_load_day
from dropload.plans.sales import sales_latest_deliveries
from dropload.session import checkpoint_root

#: Days that a forecast covers, and days in each of the periods that it learns from.
HORIZON = 30


def add_expected(pairs: DataFrame, periods: list[str]) -> DataFrame:
    """For each period, add what a pair would have sold if all distributors sold products in the same shares."""
    for key in PAIR:
        sums = pairs.groupBy(key).agg(*[F.sum(p).alias(f"{p}_{key}") for p in periods])
        pairs = pairs.join(maybe_broadcast(sums), key)
    totals = pairs.agg(*[F.sum(p) for p in periods]).first()
    return pairs.withColumns({
        f"{p}_expected": F.col(f"{p}_{PAIR[0]}") * F.col(f"{p}_{PAIR[1]}") / F.lit(float(total)) if total else F.lit(0.0)
        for p, total in zip(periods, totals)
    })


def own_weight(pairs: DataFrame) -> float:
    """How far a pair's own sales, rather than its expected ones, told those of the next period.

    The least-squares weight between 0 and 1, over all pairs, with both periods
    brought to the same total, so that general growth does not count.  It is one half when nothing
    was sold in the older period.
    """
    older, previous = pairs.agg(F.sum("older"), F.sum("previous")).first()
    if not older or not previous:
        return 0.5
    growth = F.lit(previous / older)
    expected = F.col("older_expected") * growth
    own = F.col("older") * growth - expected
    shared, spread = pairs.agg(F.sum(own * (F.col("previous") - expected)), F.sum(own * own)).first()
    return min(max(shared / spread, 0.0), 1.0) if spread else 0.5


def forecast_units(sales: DataFrame, start: date) -> DataFrame:
    """Units that each distributor will sell of each product in the 30 days from ``start`` on.

    Single pairs sell irregularly, so the last 30 days' units of a pair are mixed with what
    its distributor's and its product's totals let expect.  Every pair sold before
    ``start`` has a row.  Sales from ``start`` on only fill ``actual``.
    """
    checkpoint_root(sales.sparkSession)
    day, units = F.col("day"), F.coalesce(decimal_text(F.col("QTDE")), F.lit(0.0))
    sales = sales.withColumn("day", date_text(F.col("DATA"))).dropna(subset=[*PAIR, "day"])

    def sold(periods_on: int) -> Column:
        first = start + timedelta(days=HORIZON * periods_on)
        inside = (day >= F.lit(first)) & (day < F.lit(first + timedelta(days=HORIZON)))
        return F.sum(F.when(inside, units).otherwise(0.0))

    pairs = sales.groupBy(*PAIR).agg(F.min("day").alias("first"), sold(-2).alias("older"), sold(-1).alias("previous"),
                                     sold(0).alias("actual")).filter(F.col("first") < F.lit(start)).checkpoint()
    pairs = add_expected(pairs, ["older", "previous"])
    expected = F.col("previous_expected")
    forecast = F.greatest(F.lit(0.0), expected + F.lit(own_weight(pairs)) * (F.col("previous") - expected))
    return pairs.select(*PAIR, forecast.alias("forecast"), "previous", "actual")


def demand_forecast(spark: SparkSession, tables: str, days_back: int = 70) -> DataFrame:
    """Forecast from ``days_back`` days before the last load day, beside the units sold in those days and in the 30 before."""
    last = last_load_day(spark, tables) or date(2000, 1, 1)  # any day will do without deliveries
    return forecast_units(sales_latest_deliveries(spark, tables), last - timedelta(days=days_back))
