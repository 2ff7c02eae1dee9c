"""Jobs that write: snapshots, exports, chunks, landing and streaming restarts."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dropload.plans import history, ledger, textfeeds, xmlfeeds
from dropload.sinks.writers import read_snapshot, write_csv, write_snapshot
from tests.builders import write_drop, zip_bytes


def test_snapshot_rerun_replaces_one_day(spark, tmp_path):
    target = str(tmp_path / "snap")
    def day(d, v):
        return spark.createDataFrame([(v,)], "v int").withColumn("load_date", F.lit(d).cast("date"))

    write_snapshot(day("2026-10-01", 1).unionByName(day("2026-10-02", 2)), target)
    write_snapshot(day("2026-10-02", 3), target)

    def rows():
        return sorted((str(r.load_date), r.v) for r in read_snapshot(spark, target).collect())

    assert rows() == [("2026-10-01", 1), ("2026-10-02", 3)]
    write_snapshot(day("2026-10-01", 1).limit(0), target, ["2026-10-01"])  # the day's files are gone
    assert rows() == [("2026-10-02", 3)]
    write_snapshot(day("2026-10-03", 5).withColumn("w", F.lit("x")), target, ["2026-10-02", "2026-10-03"])
    assert rows() == [("2026-10-03", 5)]
    assert read_snapshot(spark, target, "2026-10-02").count() == 0
    routed = str(tmp_path / "routed")
    for v in (1, 2):
        write_snapshot(day("2026-10-01", v).withColumn("dataset", F.lit(f"d{v}")), routed, by=("dataset",))
    assert [(r.v, r.dataset) for r in read_snapshot(spark, routed).collect()] == [(2, "d2")]


def test_a_run_that_fails_changes_nothing(spark, tmp_path):
    target = str(tmp_path / "snap")
    good = spark.range(3).withColumn("load_date", F.lit("2026-10-01").cast("date"))
    write_snapshot(good, target)
    with pytest.raises(Exception):
        write_snapshot(good.withColumn("id", F.when(F.col("id") == 2, F.raise_error(F.lit("stop"))).otherwise(9).cast("long")), target)
    assert sorted(r.id for r in read_snapshot(spark, target).collect()) == [0, 1, 2]
    write_snapshot(good.filter("id = 1"), target)
    assert [r.id for r in read_snapshot(spark, target).collect()] == [1]


def test_rerun_without_files_empties_the_day(spark, tmp_tables):
    """The second delivery table lacks the day's archive."""
    folders = [f"{tmp_tables}/first", f"{tmp_tables}/second"]
    for folder in folders:
        os.mkdir(folder)
    xml = "<NewDataSet><zfat><prod_cod>1</prod_cod></zfat></NewDataSet>".encode()
    bad = ("/comissao/tabela_zfat_2.zip", "2026-10-01", b"no archive")
    write_drop(folders[0], [("/comissao/tabela_zfat_1.zip", "2026-10-01", zip_bytes({"a.xml": xml})), bad])
    write_drop(folders[1], [("/geral/leiame.txt", "2026-10-01", b"x")])
    target, failures = f"{tmp_tables}/cost", f"{tmp_tables}/failures"
    for tables, rows in zip(folders, (1, 0)):
        xmlfeeds.run_xml_snapshot(spark, tables, target, failures, "custo")
        assert [read_snapshot(spark, path).count() for path in (target, failures)] == [rows, rows]


def test_json_chunks_at_most_limit(spark, sf001, tmp_path):
    out = str(tmp_path / "chunks")
    history.run_json_chunks(spark, sf001, out, size=50)
    chunks = history.stock_history_json_chunks(spark, sf001)
    per_chunk = {}
    for path in glob.glob(f"{out}/document=*/chunk=*/part-*"):
        n = sum(1 for _ in open(path, encoding="utf-8"))
        assert n <= 50
        key = path.split("/chunk=")[1].split("/")[0]
        per_chunk.setdefault(path.split("/document=")[1].split("/")[0] + key, 0)
        per_chunk[path.split("/document=")[1].split("/")[0] + key] += n
    assert sum(per_chunk.values()) == chunks.count()
    assert chunks.filter(F.col("chunk") != F.floor(F.col("pos") / 4550)).count() == 0


def test_csv_export_header_and_index(spark, tmp_path):
    df = spark.createDataFrame([(0, "a,b", ' q"x'), (1, None, "")], "idx bigint, A string, B string")
    out = str(tmp_path / "csv")
    write_csv(df.orderBy("idx").select(F.col("idx").alias(""), "A", "B"), out)
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{out}/part-*")))
    assert text.splitlines()[0] == ",A,B"
    assert text.splitlines()[1] == '0,"a,b"," q""x"'


def test_potential_csv_lines(spark, tmp_tables):
    # Made-up sales-potential files: quotes, doubled quotes, ragged rows, empty fields, CRLF/LF, Latin-1 bytes.
    a = b'BRICK,CLASSE,MERCADO,PERIODO,UNIDADES,VALOR\r\nSP1,"A, B","say ""hi""",202612,10,1.5,extra\r\nSP2,,x\r\n'
    b = b"RJ1,Caf\xe9,m,202612,1,2\n\nlast,line"
    write_drop(tmp_tables, [("/auditoria/Potencial Vendas 1.csv", "2026-10-01", a),
                            ("/auditoria/Potencial Vendas 2.csv", "2026-10-01", b),
                            ("/auditoria/Potencial Vendas 2.csv", "2026-10-01", b),
                            ("/auditoria/Other.csv", "2026-10-01", b"z")])
    got = sorted(tuple(r) for r in textfeeds.potential_lines(spark, tmp_tables).drop("load_date").collect())
    assert got == [
        ("/auditoria/Potencial Vendas 1.csv", 1, "BRICK", "CLASSE", "MERCADO", "PERIODO", "UNIDADES", "VALOR"),
        ("/auditoria/Potencial Vendas 1.csv", 2, "SP1", "A, B", 'say "hi"', "202612", "10", "1.5"),
        ("/auditoria/Potencial Vendas 1.csv", 3, "SP2", None, "x", None, None, None),
        ("/auditoria/Potencial Vendas 2.csv", 1, "RJ1", "Caf�", "m", "202612", "1", "2"),
        ("/auditoria/Potencial Vendas 2.csv", 2, None, None, None, None, None, None),
        ("/auditoria/Potencial Vendas 2.csv", 3, "last", "line", None, None, None, None),
    ]
    repaired = {(r.rel_path, r.line_no): (r.encoding, r._c1) for r in textfeeds.csv_encoding_repair(spark, tmp_tables).collect()}
    assert repaired[("/auditoria/Potencial Vendas 2.csv", 1)] == ("ISO-8859-1", "Café")
    assert repaired[("/auditoria/Potencial Vendas 1.csv", 2)] == ("UTF-8", "A, B")


def test_feed_landing_resume_exactly_once(spark, tmp_tables, tmp_path):
    write_drop(tmp_tables, [
        ("/comissao/tabela_zfat_1.zip", "2026-10-01", zip_bytes({"a.xml": b"<a/>"})),
        ("/comissao/tabela_zfat_1.zip", "2026-10-02", zip_bytes({"a.xml": b"<b/>"})),
        ("/comissao/tabela_zfat_2.zip", "2026-10-02", b""),
        ("/Mercado_1.XLSX", "2026-10-02", b"wb"),
        ("/Mercado_2.xlsx", "2026-10-02", b"wb"),
        ("/comissao/tabela_zfat_1.zip.tmp", "2026-10-02", b"tmp"),
    ])
    target = str(tmp_path / "landed")
    first = ledger.run_feed_landing(spark, tmp_tables, target, load_dates=["2026-10-01"])
    assert first.count() == 1
    again = ledger.run_feed_landing(spark, tmp_tables, target, load_dates=["2026-10-01", "2026-10-02"])
    again2 = ledger.run_feed_landing(spark, tmp_tables, target, load_dates=["2026-10-01", "2026-10-02"])
    want = ledger.feed_landing(spark, tmp_tables)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0
    assert again2.count() == 4 and sorted(r.rel_path for r in again2.select("rel_path").distinct().collect()) == [
        "/Mercado_1.XLSX", "/comissao/tabela_zfat_1.zip", "/comissao/tabela_zfat_2.zip"]
    assert pq.read_table(target).num_rows == 4


def test_daily_load_writes_and_counts(spark, sf001, tmp_path):
    from dropload.plans import daily
    from dropload.session import load_table

    days = sorted(r[0] for r in load_table(spark, sf001, "drop_files").select("load_date").distinct().collect())[:3]
    target = str(tmp_path / "daily")
    counts, errors = daily.run_daily_load(spark, sf001, target, [str(d) for d in days])
    assert errors == []
    got = {(str(r.load_date), r.dataset): r.rows for r in counts.filter("rows > 0").collect()}
    want = {(str(r.load_date), r.dataset): r.rows for r in daily.daily_load_run(spark, sf001).collect()
            if r.load_date in days}
    assert got == want and got
    assert os.path.isdir(f"{target}/custo") and os.path.isdir(f"{target}/auditoria")


def test_plain_table_writes_refuse_existing_target(spark, sf001, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    from dropload.plans import workbooks, xmlfeeds

    target = str(tmp_path / "stock")
    xmlfeeds.run_stock_xml_convert(spark, sf001, target)
    assert spark.read.parquet(target).count() == xmlfeeds.stock_xml_convert(spark, sf001).count()
    with pytest.raises(AnalysisException):
        xmlfeeds.run_stock_xml_convert(spark, sf001, target)
    xmlfeeds.run_stock_xml_convert(spark, sf001, target, replace=True)
    products = str(tmp_path / "products")
    workbooks.run_product_xlsx_convert(spark, sf001, products)
    assert spark.read.parquet(products).count() == workbooks.product_xlsx_convert(spark, sf001).count()
