"""Plan properties: what reaches the scan, where shuffles and Python appear."""

from pyspark.sql import functions as F

from dropload.plans import manifest
from dropload.sources.drop import deliveries, load_days


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_manifest_reads_no_payload_bytes_beyond_length(spark, sf001):
    df = manifest.feed_classify(spark, sf001)
    plan = _plan(df)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "content:binary" not in plan


def test_load_day_filter_reaches_scan(spark, sf001):
    with load_days(spark, ["2026-10-05"]):
        df = deliveries(spark, f"{sf001}/drop_files.parquet", pattern="/geral/Clientes_*", decode=False)
    plan = _plan(df)
    assert "EqualTo(load_date,2026-10-05)" in plan
    with load_days(spark, ["2026-10-05", "2026-10-06"]):
        two = _plan(deliveries(spark, f"{sf001}/drop_files.parquet", decode=False))
    assert "In(load_date, [2026-10-05,2026-10-06])" in two
    assert "StringStartsWith(rel_path,/geral/Clientes_)" in plan


def test_latest_version_pick_limits_before_shuffle(spark):
    from dropload.operators.latest import latest_by

    df = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    plan = _plan(latest_by(df, ["k"], [F.col("v").desc()]))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_spread_only_small_inputs(spark, sf001):
    from dropload.sources.drop import estimated_bytes, read_deliveries, spread

    drop = read_deliveries(spark, f"{sf001}/drop_files.parquet")
    assert 0 < estimated_bytes(drop) < 64 * 1024 * 1024
    assert "Exchange" in _plan(spread(drop, min_partitions=64))
    assert "Exchange" not in _plan(spread(drop, min_partitions=64, max_bytes=1024))


def test_copy_removal_moves_no_payloads(spark, data_dir):
    from dropload.sources.drop import distinct_payloads, read_deliveries

    drop = read_deliveries(spark, f"{data_dir}/odd/drop_files.parquet")
    plan = _plan(distinct_payloads(drop))
    assert "LeftAnti" in plan and "BroadcastHashJoin" in plan
    exchanges = [b for b in plan.split("\n\n") if b.lstrip("()0123456789 ").startswith("Exchange")]
    assert exchanges
    for block in exchanges:
        assert "content" not in block


def test_archived_json_takes_one_python_pass(spark, sf001):
    from dropload.plans import history, sales

    for rows in (sales.sales_latest_deliveries(spark, sf001), history.stock_history_json_snapshot(spark, sf001)):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_lookups_of_sales_leave_their_arrays_behind(spark, sf001, monkeypatch):
    from dropload.plans import sales_facts

    monkeypatch.setattr(sales_facts, "maybe_broadcast", lambda df, materialize: df.localCheckpoint().hint("merge"))
    plan = _plan(sales_facts.sales_fact_load(spark, sf001))
    moved = [part.split("Input")[1].split("\n")[0] for part in plan.split("\n\n") if ") Exchange" in part]
    of_sales = [columns for columns in moved if "VALOR#" in columns]
    assert len(of_sales) >= 3
    assert not any(name in columns for columns in of_sales for name in ("began#", "assigned#", "costs#", "versions#"))
