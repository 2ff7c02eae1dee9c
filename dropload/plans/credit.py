"""What customers owe against their credit limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.functions.values import exact
from dropload.operators.graph import resolve_roots
from dropload.operators.latest import latest_by
from dropload.plans.customers import customer_versions, version_order
from dropload.plans.prices import as_of
from dropload.plans.receivables import receivables_current
from dropload.session import checkpoint_root


def credit_limit_check(spark: SparkSession, tables: str) -> DataFrame:
    """Receivables of each head-office account, over all its customers, against the account's limit.

    A customer whose head-office chain ends in a loop is an account of its own.
    Receivables are summed by customer before they meet the accounts, so a
    customer with very many of them is one row there.
    """
    checkpoint_root(spark)
    master = latest_by(customer_versions(spark, tables), ["codigo"], version_order())
    master = master.select("codigo", "conta_matriz", "cli_limite").checkpoint()
    roots = resolve_roots(master.select(F.col("codigo").alias("id"), F.col("conta_matriz").alias("parent")))
    members = roots.select(F.col("id").cast("int").alias("cliente"), F.coalesce("root", "id").cast("int").alias("account"))

    amount, today = exact(F.col("valororiginal")), as_of(spark, tables)
    by_customer = receivables_current(spark, tables).groupBy("cliente").agg(
        F.count(F.lit(1)).alias("receivables"), F.sum(amount).alias("owed"),
        F.sum(F.when(F.col("datavencimento") < today, amount)).alias("overdue"))
    accounts = members.join(by_customer, "cliente", "left").groupBy("account").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("receivables").alias("receivables"),
        F.sum(F.col("owed").cast("decimal(30,6)")).alias("owed"), F.sum(F.col("overdue").cast("decimal(30,6)")).alias("overdue"))
    limits = master.select(F.col("codigo").alias("account"), F.col("cli_limite").alias("credit_limit"))
    return accounts.filter("receivables > 0").join(limits, "account", "left").select(
        "account", "customers", "receivables", F.col("owed").cast("double").alias("owed"),
        F.coalesce(F.col("overdue").cast("double"), F.lit(0.0)).alias("overdue"), "credit_limit",
        (F.col("owed") > exact(F.col("credit_limit"))).alias("exceeded"))
