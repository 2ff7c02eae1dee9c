"""Sizes, odd endings and single bad files must not cost rows."""

import datetime
import glob
import struct

from pyspark.sql import functions as F
from dropload.operators.graph import simple_path_totals
from dropload.sinks.writers import write_snapshot
from dropload.sources.dbf import dbf_records, dbf_truncated

DAY = datetime.date(2026, 10, 1)


def test_structures_of_any_depth_are_complete(spark):
    edges = spark.createDataFrame([(f"n{i}", f"n{i + 1}", 1.0) for i in range(70)], "parent string, child string, qty double")
    found = simple_path_totals(edges.coalesce(1)).filter("top = 'n0'")
    assert found.agg(F.max("level")).first()[0] == 70


def dbf(ended: bool) -> bytes:
    """A table with one text field of three characters and two records."""
    field = b"CODE".ljust(11, b"\0") + b"C" + bytes(4) + bytes([3, 0]) + bytes(14)
    return b"\x03\x1a\x0a\x01" + struct.pack("<IHH", 2, 65, 4) + bytes(20) + field + (b"\x0d" if ended else b"\x20") + b" ab  cd "


def test_a_bad_header_costs_only_its_own_file(spark):
    files = spark.createDataFrame([("/good.dbf", DAY, dbf(True)), ("/bad.dbf", DAY, dbf(False))],
                                  "rel_path string, load_date date, content binary").coalesce(1)
    rows = dbf_records(files).orderBy("record_no").collect()
    assert [(r["rel_path"], r["values"]) for r in rows] == [("/good.dbf", ["ab"]), ("/good.dbf", ["cd"])]
    assert [(r["rel_path"], r["status"]) for r in dbf_truncated(files).collect()] == [("/bad.dbf", "header")]


def test_one_day_is_written_by_several_tasks(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(100_000).select(F.lit(DAY).alias("load_date"), F.sha2(F.col("id").cast("string"), 256).alias("value"))
        write_snapshot(rows, str(tmp_path / "t"))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(glob.glob(str(tmp_path / "t" / "rows" / "*" / "load_date=2026-10-01" / "*.parquet"))) > 1
