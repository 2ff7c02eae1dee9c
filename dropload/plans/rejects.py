"""Everything a load rejects, with the reason and the day a later delivery repaired it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropload.plans.history import json_envelope_audit
from dropload.plans.manifest import KEYS, classify, dbf_prefix_route, delivery_integrity_check
from dropload.plans.xmlfeeds import xml_document_audit
from dropload.session import load_table
from dropload.sinks.writers import write_snapshot
from dropload.sources.drop import delivery_days


def load_reject_report(spark: SparkSession, tables: str) -> DataFrame:
    """One row per rejected file (``member`` is empty) or document inside a sound archive.

    ``repaired_on`` is the next load day on which the same path landed without
    any reject.
    """
    unrouted = dbf_prefix_route(spark, tables).filter(~F.col("routed")).select(*KEYS, F.lit("unrouted").alias("route"))
    files = delivery_integrity_check(spark, tables).join(unrouted, KEYS, "left").select(
        *KEYS, F.when(F.col("status") != "ok", F.col("status")).otherwise(F.col("route")).alias("file_reason"))
    broken = xml_document_audit(spark, tables).filter(~F.col("well_formed") & (F.col("member") != "")).select(
        *KEYS, "member", F.lit("malformed").alias("reason"))
    unloadable = json_envelope_audit(spark, tables).filter(F.col("status") != "ok").select(
        *KEYS, "member", F.col("status").alias("reason"))
    documents = broken.unionByName(unloadable).withColumnRenamed("reason", "document_reason").distinct()
    # A file rejected as a whole is one reject, whatever its members hold.
    whole = files.filter(F.col("file_reason").isNotNull()).select(
        *KEYS, F.lit("").alias("member"), F.col("file_reason").alias("reason"))
    rest = files.filter(F.col("file_reason").isNull()).join(documents, KEYS, "left").select(
        *KEYS, "member", F.col("document_reason").alias("reason"))
    later = Window.partitionBy("rel_path").orderBy(F.unix_date("load_date")).rangeBetween(1, Window.unboundedFollowing)
    landed = whole.unionByName(rest).withColumn(
        "repaired_on", F.min(F.when(F.col("reason").isNull(), F.col("load_date"))).over(later))
    rejects = classify(landed.filter(F.col("reason").isNotNull()), load_table(spark, tables, "feed_rules"))
    return rejects.select("load_date", "rel_path", "member", "feed", "reason", "repaired_on")


def run_load_reject_report(spark: SparkSession, tables: str, target: str) -> None:
    """Write the report by load day."""
    write_snapshot(load_reject_report(spark, tables), target, delivery_days(spark, tables))
