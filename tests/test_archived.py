"""Feeds, workbooks and rejects of small made-up deliveries, by their stated results."""

import datetime
import os

from pyspark.sql import functions as F
from dropload.plans.rejects import load_reject_report, run_load_reject_report
from dropload.plans.workbooks import build_indexed_sheets, run_workbook_csv_export, workbook_header_export
from dropload.plans.xmlfeeds import run_document_quarantine
from dropload.sinks.writers import read_snapshot
from tests.builders import write_drop, zip_bytes

COST = "/comissao/tabela_zfat_1.zip"
STOCK = "/historico/hist_estoque_1_1.zip"
RULES = [("custo", 1, "/comissao/tabela_zfat_*.zip", "custo"),
         ("historico_estoque", 2, "/historico/hist_estoque_*_*.zip", "historico_estoque")]
MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def day(n: int) -> datetime.date:
    return datetime.date(2026, 10, n)


def xml(*rows: str) -> bytes:
    return zip_bytes({"a.xml": ("<r>" + "".join(f"<zfat>{row}</zfat>" for row in rows) + "</r>").encode()})


def workbook(*sheets: dict[int, list[str]]) -> bytes:
    """A workbook whose sheets map row numbers to texts from column A on."""
    parts = {"xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{REL}"><sheets>' + "".join(
        f'<sheet name="s{i}" r:id="r{i}"/>' for i in range(len(sheets))) + "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PKG}">' + "".join(
            f'<Relationship Id="r{i}" Target="s{i}.xml"/>' for i in range(len(sheets))) + "</Relationships>"}
    for i, rows in enumerate(sheets):
        parts[f"xl/s{i}.xml"] = f"<worksheet {MAIN}><sheetData>" + "".join(
            f'<row r="{n}">' + "".join(f'<c t="str"><v>{text}</v></c>' for text in texts) + "</row>"
            for n, texts in rows.items()) + "</sheetData></worksheet>"
    return zip_bytes({name: text.encode() for name, text in parts.items()})


def test_rejects_name_the_day_of_repair(spark, tmp_tables):
    broken = zip_bytes({"a.xml": b"<r><zfat></r>"})
    write_drop(tmp_tables, [
        (COST, "2026-10-01", broken), (COST, "2026-10-02", b""), (COST, "2026-10-03", xml("<code>1</code>")),
        (STOCK, "2026-10-03", zip_bytes({"a.json": b'{"T_DADOS": []}', "b.json": b"{"})),
    ], feed_rules=RULES)
    found = {(r.load_date, r.rel_path, r.member, r.feed, r.reason, r.repaired_on)
             for r in load_reject_report(spark, tmp_tables).collect()}
    assert found == {
        (day(1), COST, "a.xml", "custo", "malformed", day(3)), (day(2), COST, "", "custo", "empty", day(3)),
        (day(3), STOCK, "a.json", "historico_estoque", "empty", None),
        (day(3), STOCK, "b.json", "historico_estoque", "malformed", None),
    }


def test_blank_workbook_rows_keep_their_place(spark, tmp_tables):
    book = workbook({1: ["id", "name"], 3: ["1", "x"], 9: []}, {}, {1: ["id"], 2: ["2", "y", "z"]})
    write_drop(tmp_tables, [("/b.xlsx", "2026-10-01", book)])
    cells = workbook_header_export(spark, tmp_tables).orderBy("idx", "col_no").collect()
    assert [(r.idx, r.col_no, r.name, r.value) for r in cells] == [
        (1, 1, "id", "1"), (1, 2, "name", "x"), (2, 1, "id", "id"),
        (3, 1, "id", "2"), (3, 2, "name", "y"), (3, 3, None, "z")]
    files = spark.createDataFrame([("/b.xlsx", day(1), workbook({1: ["id"], 2: [], 4: ["1"]}))],
                                  "rel_path string, load_date date, content binary")
    rows = build_indexed_sheets(files, ["id"], binary=False).orderBy("idx").select("idx", F.col("id"))
    assert [tuple(r) for r in rows.collect()] == [(0, None), (1, None), (2, "1")]


def test_each_workbook_becomes_a_csv_file(spark, tmp_tables):
    book = workbook({}, {1: ["id", "nome, ç"], 3: ["1", 'a "b"'], 9: []}, {1: ["id"], 2: ["2", "y", "z"]})
    write_drop(tmp_tables, [("/b 1.xlsx", "2026-10-01", book), ("/x/b.XLSX", "2026-10-02", book[:200]), ("/x/e.xlsx", "2026-10-02", workbook({}))])
    for _ in range(2):
        run_workbook_csv_export(spark, tmp_tables, f"{tmp_tables}/csv", f"{tmp_tables}/failures")
    with open(f"{tmp_tables}/csv/2026-10-01/b 1.xlsx.csv", encoding="utf-8", newline="") as file:
        assert file.read() == ',id,"nome, ç",\n0,,,\n1,1,"a ""b""",\n2,id,,\n3,2,y,z\n'
    assert sorted(os.listdir(f"{tmp_tables}/csv/2026-10-02/x")) == ["e.xlsx.csv"]
    assert [(r.load_date, r.rel_path) for r in read_snapshot(spark, f"{tmp_tables}/failures").collect()] == [(day(2), "/x/b.XLSX")]


def test_reports_are_written_by_load_day(spark, tmp_tables):
    write_drop(tmp_tables, [(COST, "2026-10-01", zip_bytes({"a.xml": b"<r>", "b.xml": b"<r/>"})), (COST, "2026-10-02", b"")], feed_rules=RULES)
    run_load_reject_report(spark, tmp_tables, f"{tmp_tables}/rejects")
    assert sorted((r.load_date, r.reason) for r in read_snapshot(spark, f"{tmp_tables}/rejects").collect()) == [(day(1), "malformed"), (day(2), "empty")]
    run_document_quarantine(spark, tmp_tables, f"{tmp_tables}/documents")
    assert [(r.load_date, r.member) for r in read_snapshot(spark, f"{tmp_tables}/documents").collect()] == [(day(1), "a.xml")]
