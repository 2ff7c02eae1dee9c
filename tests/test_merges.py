"""Day-by-day merges end equal to the whole-history reports, and reruns change nothing."""

import pyarrow.parquet as pq

from dropload.plans import customers


def _customer_days(folder):
    rows = pq.read_table(f"{folder}/drop_files.parquet", columns=["rel_path", "load_date"]).to_pylist()
    return sorted({str(r["load_date"]) for r in rows if r["rel_path"].startswith("/geral/Clientes_")})


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_daily_customer_merges_match_batch(spark, odd, tmp_path):
    days = _customer_days(odd)
    master, history = str(tmp_path / "master"), str(tmp_path / "history")
    for day in days:
        cur = customers.run_customer_master_merge(spark, odd, master, day)
        hist = customers.run_customer_history_merge(spark, odd, history, day)
    cur_rows, hist_rows = _rows(cur), _rows(hist)
    assert cur_rows == _rows(customers.customer_master_current(spark, odd))
    assert hist_rows == _rows(customers.customer_history_scd(spark, odd))
    assert _rows(customers.run_customer_master_merge(spark, odd, master, days[-1])) == cur_rows
    assert _rows(customers.run_customer_history_merge(spark, odd, history, days[-1])) == hist_rows


def _days(folder, prefix):
    rows = pq.read_table(f"{folder}/drop_files.parquet", columns=["rel_path", "load_date"]).to_pylist()
    return sorted({str(r["load_date"]) for r in rows if r["rel_path"].startswith(prefix)})


def test_other_current_tables_merge_day_by_day(spark, odd, tmp_path):
    from pyspark.sql import functions as F

    from dropload.plans import dbase, receivables

    for prefix, run, batch, key_cols in [
        ("/duplicatas/", receivables.run_receivables_merge, receivables.receivables_current,
         [F.col("codigo_text").alias("codigo"), "load_date", "duplicata", "cliente", "valororiginal", "dataemissao",
          "datavencimento", "distribuidoraid"]),
        ("/geral/Cliente_Representante_", receivables.run_representative_merge,
         receivables.representative_assignment_current, ["cliente", "distribuidoraid", "vnd_cod", "data_ini", "load_date"]),
        ("/auditoria/OUTL", dbase.run_outlet_merge, dbase.outlet_current,
         ["OUTLET_COD", "OUT_ID", "OUT_BAND", "OUT_ATIVO", "OUT_DTALT", "load_date"]),
    ]:
        target = str(tmp_path / prefix.strip("/").replace("/", "_"))
        for day in _days(odd, prefix):
            cur = run(spark, odd, target, day)
        assert _rows(cur.select(*key_cols)) == _rows(batch(spark, odd)), prefix


def test_outlet_history_batch_equals_day_by_day(spark, odd):
    from pyspark.sql import functions as F

    from dropload.operators.merge import scd_merge
    from dropload.plans import dbase

    daily = dbase.outlet_daily(spark, odd)
    days = sorted(str(r[0]) for r in daily.select("load_date").distinct().collect())
    history = spark.createDataFrame([], "OUTLET_COD string, valid_from date, valid_to date, is_current boolean, "
                                        + ", ".join(f"{c} string" for c in dbase.OUTLET_TRACKED))
    for day in days:
        today = daily.filter(F.col("load_date") == F.lit(day).cast("date"))
        history = scd_merge(history, today, ["OUTLET_COD"], dbase.OUTLET_TRACKED, day).cache()
    assert _rows(history) == _rows(dbase.outlet_changes_scd(spark, odd))
