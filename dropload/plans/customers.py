"""Customer master data: current table, validity history, head-office chains,
territory assignment, tax-number checks and a column profile.

Deliveries are merged by ``codigo`` with a latest-version pick (partial top-1
before the shuffle), so a customer delivered on every day costs one row per
partition, not one row per delivery, at its reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropload.functions.values import cnpj_valid
from dropload.operators.graph import resolve_roots
from dropload.operators.latest import latest_by
from dropload.operators.lookup import maybe_broadcast
from dropload.plans.territory import territory_snapshot
from dropload.plans.xmlfeeds import CUSTOMER_COLUMNS, CUSTOMERS_PATTERN, build_customers, customers_xml_typed, ok_rows

CURRENT_COLUMNS = ["cli_rzs", "cli_cgc", "cli_cep", "cli_est", "conta_matriz", "distribuidoraid", "status", "ativo",
                   "vnd_cod"]
TRACKED = ["cli_rzs", "cli_cgc", "cli_cep", "conta_matriz", "distribuidoraid", "status"]
def version_order() -> list:
    return [F.col("load_date").desc(), F.col("rel_path").desc(), F.col("member").desc(), F.col("row_no").desc()]


def customer_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Typed customer rows with their document position, codigo not null."""
    rows = build_customers(ok_rows(spark, tables, CUSTOMERS_PATTERN, "clientes"), keep_member=True)
    return rows.filter(F.col("codigo").isNotNull())


def build_master(versions: DataFrame) -> DataFrame:
    cur = latest_by(versions, ["codigo"], version_order())
    return cur.select("codigo", "load_date", *CURRENT_COLUMNS)


def customer_master_current(spark: SparkSession, tables: str) -> DataFrame:
    return build_master(customer_versions(spark, tables))


def customer_history_scd(spark: SparkSession, tables: str) -> DataFrame:
    """Validity-dated versions: a new version opens only when a tracked value changes."""
    return build_history(customer_versions(spark, tables))


def build_history(versions: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    daily = latest_by(versions, ["codigo", "load_date"], version_order()[1:])
    by_day = Window.partitionBy("codigo").orderBy("load_date")
    same = None
    for c in TRACKED:
        eq = F.col(c).eqNullSafe(F.lag(c).over(by_day))
        same = eq if same is None else same & eq
    first = F.lag("load_date").over(by_day).isNull()
    marked = daily.withColumn("_new", F.when(first, True).otherwise(~same))
    starts = marked.filter("_new").select("codigo", F.col("load_date").alias("valid_from"), *TRACKED)
    nxt = Window.partitionBy("codigo").orderBy("valid_from")
    out = starts.withColumn("valid_to", F.lead("valid_from").over(nxt))
    return out.select(
        "codigo", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *TRACKED
    )


def customer_root_account(spark: SparkSession, tables: str) -> DataFrame:
    nodes = customer_master_current(spark, tables).select(F.col("codigo").alias("id"), F.col("conta_matriz").alias("parent"))
    r = resolve_roots(nodes)
    return r.select(F.col("id").cast("int").alias("codigo"), F.col("root").cast("int").alias("root"), "depth", "in_loop")


def territory_by_cep(spark: SparkSession, tables: str) -> DataFrame:
    """The brick found on most territory rows of each 8-digit cep (ties: smallest brick)."""
    snap = territory_snapshot(spark, tables).filter(F.col("cep").rlike(r"^[0-9]{8}\z"))
    counts = snap.groupBy("cep", "brick").agg(F.count(F.lit(1)).alias("_n"))
    return latest_by(counts, ["cep"], [F.col("_n").desc(), F.col("brick").asc()]).select("cep", "brick")


def customer_cep(col: F.Column) -> F.Column:
    c = F.btrim(F.regexp_replace(col, "-", ""), F.lit(" "))
    return F.when(c.rlike(r"^[0-9]{8}\z"), c)


def build_territory_assign(master: DataFrame, by_cep: DataFrame) -> DataFrame:
    cust = master.select("codigo", customer_cep(F.col("cli_cep")).alias("cep"))
    return cust.join(maybe_broadcast(by_cep, materialize=True), "cep", "left").select("codigo", "cep", "brick")


def customer_territory_assign(spark: SparkSession, tables: str) -> DataFrame:
    return build_territory_assign(customer_master_current(spark, tables), territory_by_cep(spark, tables))


def build_tax_check(master: DataFrame) -> DataFrame:
    digits = F.regexp_replace(F.col("cli_cgc"), "[./\\- ]", "")
    return master.select("codigo", "cli_cgc", digits.alias("digits")).withColumn(
        "valid", F.coalesce(cnpj_valid(F.col("digits")), F.lit(False))
    )


def customer_tax_id_check(spark: SparkSession, tables: str) -> DataFrame:
    return build_tax_check(customer_master_current(spark, tables))


def customer_duplicate_tax_ids(spark: SparkSession, tables: str) -> DataFrame:
    checked = customer_tax_id_check(spark, tables).filter(F.length("digits") == 14)
    g = checked.groupBy("digits").agg(F.array_sort(F.collect_set("codigo")).alias("codigos"))
    return g.withColumn("customers", F.size("codigos").cast("bigint")).filter(F.col("customers") >= 2)


def customer_column_profile_approx(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Row count, nulls and approximate distinct values of every customer column.

    The rows are unpivoted to (column, value) pairs and grouped by column:
    each partition keeps one small HyperLogLog sketch and two counters per
    column before the shuffle.
    """
    rows = customers_xml_typed(spark, tables)
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                      for c in CUSTOMER_COLUMNS])
    long = rows.select(F.inline(pairs))
    return long.groupBy("column").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).cast("bigint").alias("nulls"),
        F.approx_count_distinct("value", rsd).cast("double").alias("distinct"),
    )


MASTER_SCHEMA = (
    "codigo int, load_date date, rel_path string, member string, row_no bigint, cli_rzs string, cli_cgc string, "
    "cli_cep string, cli_est string, conta_matriz int, distribuidoraid int, status string, ativo string, vnd_cod string"
)
HISTORY_SCHEMA = (
    "codigo int, valid_from date, valid_to date, is_current boolean, cli_rzs string, cli_cgc string, "
    "cli_cep string, conta_matriz int, distribuidoraid int, status string"
)


def _day_versions(spark: SparkSession, tables: str, day: str) -> DataFrame:
    from dropload.sources.drop import load_days

    with load_days(spark, [day]):
        return customer_versions(spark, tables)


def run_customer_master_merge(spark: SparkSession, tables: str, target: str, day: str) -> DataFrame:
    """Merge day ``day``'s customer deliveries into the current table stored under ``target``.

    Only that day's archives are read (the day filter reaches the scan).  The
    result is version ``as_of=day``; rerunning the day rewrites the same version.
    """
    from dropload.operators.merge import merge_latest, previous_version, write_version

    cols = [c.split(" ")[0] for c in MASTER_SCHEMA.split(", ")]
    incoming = _day_versions(spark, tables, day).select(*cols)
    current = previous_version(spark, target, day, MASTER_SCHEMA)
    merged = merge_latest(current, incoming, ["codigo"], version_order())
    write_version(merged, target, day)
    from dropload.operators.merge import read_version

    return read_version(spark, target, MASTER_SCHEMA, day).select("codigo", "load_date", *CURRENT_COLUMNS)


def run_customer_history_merge(spark: SparkSession, tables: str, target: str, day: str) -> DataFrame:
    """Merge day ``day`` into the validity-dated customer history under ``target``.

    The day's deliveries are reduced to one row per customer; a changed
    customer closes its open version at ``day`` and opens a new one.
    """
    from dropload.operators.merge import previous_version, read_version, scd_merge, write_version

    daily = latest_by(_day_versions(spark, tables, day), ["codigo"], version_order()[1:])
    history = previous_version(spark, target, day, HISTORY_SCHEMA)
    write_version(scd_merge(history, daily, ["codigo"], TRACKED, day), target, day)
    return read_version(spark, target, HISTORY_SCHEMA, day)
