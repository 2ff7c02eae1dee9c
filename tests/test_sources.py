"""Decoders on hand-assembled inputs.

All payloads in this module, broken and truncated ones included, are made up for the tests.
"""

import io
import struct
import zipfile

from pyspark.sql import functions as F

from dropload.sources.archives import expand_zip
from dropload.sources.dbf import dbf_info, dbf_records
from dropload.sources.drop import deliveries, read_deliveries, distinct_payloads
from dropload.sources.jsondocs import explode_records, parse_documents, typed_field
from dropload.sources.workbooks import read_xlsb, read_xlsx, number_text
from dropload.sources.xmldocs import xml_audit, xml_rows
from tests.builders import corrupt_crc, dbf_bytes, write_drop, zip_bytes


def _files(spark, rows):
    return spark.createDataFrame(rows, "rel_path string, load_date date, content binary")


def test_distinct_payloads_drops_listing_copies(spark, tmp_tables):
    blob = zip_bytes({"a.xml": b"<r/>"})
    write_drop(tmp_tables, [("/x/a.zip", "2026-10-01", blob), ("/x/a.zip", "2026-10-01", blob),
                            ("/x/a.zip", "2026-10-02", blob), ("/x/b.zip", "2026-10-01", b"")])
    drop = read_deliveries(spark, f"{tmp_tables}/drop_files.parquet")
    got = sorted((r.rel_path, str(r.load_date)) for r in distinct_payloads(drop).collect())
    assert got == [("/x/a.zip", "2026-10-01"), ("/x/a.zip", "2026-10-02"), ("/x/b.zip", "2026-10-01")]
    plan = distinct_payloads(drop)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoop" not in plan


def test_zip_members_and_failures(spark):
    import datetime

    d = datetime.date(2026, 10, 1)
    good = zip_bytes({"dados/": b"", "dados/t.xml": b"<a/>", "leiame.txt": b"hi"})
    rows = [("/g.zip", d, good), ("/bad.zip", d, corrupt_crc(good)), ("/cut.zip", d, good[:40]), ("/empty.zip", d, b"")]
    out = expand_zip(_files(spark, rows)).collect()
    ok = sorted((r.rel_path, r.member, r.size) for r in out if r.status == "ok")
    assert ok == [("/g.zip", "dados/t.xml", 4), ("/g.zip", "leiame.txt", 2)]
    bad = sorted(r.rel_path for r in out if r.status != "ok")
    assert bad == ["/bad.zip", "/cut.zip", "/empty.zip"]
    md5 = [r.md5 for r in out if r.member == "leiame.txt"][0]
    assert md5 == "49f68a5c8493ec2c0bf489821c21fc3b"


def test_zip_member_cap(spark):
    import datetime

    blob = zip_bytes({"big.xml": b"x" * 2000})
    out = expand_zip(_files(spark, [("/a.zip", datetime.date(2026, 10, 1), blob)]), max_member_bytes=1000).collect()
    assert [r.status for r in out] == ["unreadable"]


def test_xml_rows_rules(spark):
    import datetime

    d = datetime.date(2026, 10, 1)
    doc = ("<?xml version='1.0' encoding='ISO-8859-1'?><NewDataSet>"
           "<zfat a='1'><prod_cod>007</prod_cod><moeda/><moeda>BRL</moeda><custo> 1.5 </custo></zfat>"
           "<other><x>1</x></other><zfat><prod_cod>&amp;\xe7</prod_cod><moeda></moeda></zfat></NewDataSet>")
    broken = b"<NewDataSet><zfat><prod_cod>1</prod_cod></zfat><zfat><prod_cod>2</zfat></NewDataSet>"
    docs = spark.createDataFrame(
        [("/a.zip", d, "a.xml", doc.encode("latin-1")), ("/b.zip", d, "b.xml", broken)],
        "rel_path string, load_date date, member string, content binary",
    )
    out = xml_rows(docs, "zfat").orderBy("rel_path", "row_no").collect()
    assert [r.status for r in out] == ["ok", "ok", "malformed"]
    f1, f2 = dict(out[0].fields), dict(out[1].fields)
    assert f1 == {"prod_cod": "007", "moeda": "BRL", "custo": " 1.5 "}
    assert f2 == {"prod_cod": "&ç", "moeda": None}
    audit = {r.rel_path: r for r in xml_audit(docs).collect()}
    assert audit["/a.zip"].well_formed and audit["/a.zip"].encoding == "ISO-8859-1" and audit["/a.zip"].rows == 3
    assert audit["/b.zip"].root is None and not audit["/b.zip"].well_formed and audit["/b.zip"].encoding == "UTF-8"


def test_root_children_any_tag(spark):
    import datetime

    doc = b"<Estoque><row><PROD_COD>1</PROD_COD><qtde>5</qtde><Qtde>6</Qtde></row><Table a='x'><prod_cod>2</prod_cod></Table></Estoque>"
    docs = spark.createDataFrame([("/e.xml", datetime.date(2026, 10, 1), "", doc)],
                                 "rel_path string, load_date date, member string, content binary")
    out = xml_rows(docs, None, lower_keys=True).orderBy("row_no").collect()
    assert [(r.row_no, dict(r.fields)) for r in out] == [(1, {"prod_cod": "1", "qtde": "6"}), (2, {"prod_cod": "2"})]


def test_json_envelopes(spark):
    import datetime

    d = datetime.date(2026, 10, 1)
    docs = [
        ("ok", b'{"x": 1, "T_DADOS": [{"QTDE": 12, "TRANSITO": null, "PROD_COD": "007"}, {"QTDE": 12.5}, {"QTDE": "3,5"}]}'),
        ("empty", b'{"T_DADOS": []}'),
        ("other", b'{"DADOS": [{"QTDE": 1}]}'),
        ("array", b'[{"QTDE": 1}]'),
        ("bad", b'{"T_DADOS": [1, 2'),
        ("pretty", b'{\n  "T_DADOS": [\n    {"QTDE": 1}\n  ]\n}\n'),
    ]
    df = spark.createDataFrame([("/h.zip", d, m, c) for m, c in docs], "rel_path string, load_date date, member string, content binary")
    parsed = parse_documents(df)
    status = {r.member: (r.status, r.records) for r in parsed.collect()}
    assert status == {"ok": ("ok", 3), "empty": ("empty", 0), "other": ("no_envelope", 0), "array": ("no_envelope", 0),
                      "bad": ("malformed", 0), "pretty": ("ok", 1)}
    recs = explode_records(parsed, ["member"]).select(
        "member", "pos", typed_field("QTDE", "string"), typed_field("TRANSITO", "bigint"), typed_field("PROD_COD", "string")
    ).orderBy("member", "pos").collect()
    assert [(r.member, r.pos, r.QTDE, r.TRANSITO, r.PROD_COD) for r in recs] == [
        ("ok", 0, "12", None, "007"), ("ok", 1, "12.5", None, None), ("ok", 2, "3,5", None, None), ("pretty", 0, "1", None, None),
    ]


OUTLET_FIELDS = [("COD", "C", 6, 0), ("QTD", "N", 5, 0), ("DT", "D", 8, 0), ("ATIVO", "L", 1, 0)]


def test_dbf_decode_rules(spark):
    import datetime

    d = datetime.date(2026, 10, 1)
    recs = [(False, ["  A1  ", "   12", "20261005", "T"]), (True, ["DEL", "1", "20260101", "F"]),
            (False, ["Café", "     ", "        ", "?"]), (False, ["", "3", "20260202", "n"])]
    good = dbf_bytes(OUTLET_FIELDS, recs)
    cut = dbf_bytes(OUTLET_FIELDS, recs, truncate=10)
    header_only = dbf_bytes(OUTLET_FIELDS, [])
    files = _files(spark, [("/OUTL1.DBF", d, good), ("/OUTL2.DBF", d, cut), ("/OUTL3.DBF", d, header_only),
                           ("/OUTL4.DBF", d, good[:20])])
    out = dbf_records(files, range_records=2).orderBy("rel_path", "record_no").collect()
    assert [(r.rel_path, r.record_no, r["values"]) for r in out] == [
        ("/OUTL1.DBF", 1, ["A1", "12", "2026-10-05", "true"]),
        ("/OUTL1.DBF", 3, ["Café", None, None, None]),
        ("/OUTL1.DBF", 4, [None, "3", "2026-02-02", "false"]),
    ]
    assert out[0].names == ["COD", "QTD", "DT", "ATIVO"]
    info = {r.rel_path: r for r in dbf_info(files).collect()}
    assert (info["/OUTL1.DBF"].stated, info["/OUTL1.DBF"].present, info["/OUTL1.DBF"].deleted) == (4, 4, 1)
    assert str(info["/OUTL1.DBF"].last_update) == "2026-12-31"
    assert (info["/OUTL2.DBF"].stated, info["/OUTL2.DBF"].present) == (4, 3)
    assert info["/OUTL3.DBF"].present == 0 and not info["/OUTL4.DBF"].header_ok
    assert [f.name for f in info["/OUTL1.DBF"].fields] == ["COD", "QTD", "DT", "ATIVO"]


def _xlsx(sheets: list[tuple[str, str]], shared: list[str], styles: str) -> bytes:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    book = f"<workbook {ns} {rns}><sheets>" + "".join(
        f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, (n, _) in enumerate(sheets, 1)) + "</sheets></workbook>"
    rels = '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
        f'<Relationship Id="rId{i}" Type="ws" Target="worksheets/s{i}.xml"/>' for i in range(1, len(sheets) + 1)) + "</Relationships>"
    sst = f"<sst {ns}>" + "".join(f"<si><t>{s}</t></si>" if i else f"<si><r><t>{s[:2]}</t></r><r><t>{s[2:]}</t></r></si>"
                                   for i, s in enumerate(shared)) + "</sst>"
    members = {"xl/workbook.xml": book, "xl/_rels/workbook.xml.rels": rels, "xl/sharedStrings.xml": sst,
               "xl/styles.xml": f"<styleSheet {ns}>{styles}</styleSheet>"}
    for i, (_, body) in enumerate(sheets, 1):
        members[f"xl/worksheets/s{i}.xml"] = f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>"
    return zip_bytes({k: v.encode() for k, v in members.items()})


def test_xlsx_cells():
    styles = ('<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>'
              '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="14"/></cellXfs>')
    s1 = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
          '<row r="3"><c r="A3"><v>7891234567890</v></c><c r="B3" s="1"><v>45000</v></c>'
          '<c r="C3" t="inlineStr"><is><t>in line</t></is></c><c r="D3"><v>0.1</v></c><c r="E3"><v>1.5E-7</v></c></row>')
    blob = _xlsx([("Base", s1), ("Notas", '<row r="1"><c r="A1" t="b"><v>1</v></c></row>')], ["Rich", "Name"], styles)
    sheets = read_xlsx(blob)
    assert [n for n, _ in sheets] == ["Base", "Notas"]
    rows = sheets[0][1]
    assert rows[0] == (1, {0: "Rich", 2: "Name"})
    assert rows[1] == (3, {0: "7891234567890", 1: "2023-03-15", 2: "in line", 3: "0.1", 4: "0.00000015"})
    assert read_xlsx(blob, first_sheet_only=True)[0][0] == "Base"
    assert number_text(12.0) == "12" and number_text(-0.5) == "-0.5"


def _rec(rtype: int, payload: bytes = b"") -> bytes:
    head = bytes([rtype]) if rtype < 128 else bytes([(rtype & 0x7F) | 0x80, rtype >> 7])
    size, sz = len(payload), b""
    while True:
        b = size & 0x7F
        size >>= 7
        sz += bytes([b | (0x80 if size else 0)])
        if not size:
            break
    return head + sz + payload


def _w(s: str) -> bytes:
    return struct.pack("<I", len(s)) + s.encode("utf-16-le")


def test_xlsb_records():
    book = _rec(131) + _rec(143) + _rec(156, struct.pack("<II", 0, 1) + _w("rId1") + _w("Folha")) + _rec(144) + _rec(132)
    def cell(col):
        return struct.pack("<II", col, 0)

    sheet = (_rec(129) + _rec(145) + _rec(0, struct.pack("<I", 0) + b"\x00" * 12)
             + _rec(7, cell(0) + struct.pack("<I", 0)) + _rec(6, cell(2) + _w("texto"))
             + _rec(0, struct.pack("<I", 4) + b"\x00" * 12)
             + _rec(2, cell(0) + struct.pack("<I", (123 << 2) | 0x02)) + _rec(2, cell(1) + struct.pack("<I", (12345 << 2) | 0x03))
             + _rec(5, cell(3) + struct.pack("<d", 2.5)) + _rec(4, cell(4) + b"\x01") + _rec(1, cell(5))
             + _rec(146) + _rec(130))
    sst = _rec(159, b"\x00" * 8) + _rec(19, b"\x00" + _w("partilhado")) + _rec(160)
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="ws" Target="worksheets/sheet1.bin"/></Relationships>')
    blob = zip_bytes({"xl/workbook.bin": book, "xl/_rels/workbook.bin.rels": rels.encode(),
                      "xl/worksheets/sheet1.bin": sheet, "xl/sharedStrings.bin": sst})
    (name, rows), = read_xlsb(blob)
    assert name == "Folha"
    assert rows == [(1, {0: "partilhado", 2: "texto"}), (5, {0: "123", 1: "123.45", 3: "2.5", 4: "TRUE", 5: None})]


def test_deliveries_pattern_pushdown(spark, tmp_tables):
    write_drop(tmp_tables, [("/comissao/tabela_zfat_1.zip", "2026-10-01", b"x")])
    df = deliveries(spark, f"{tmp_tables}/drop_files.parquet", pattern="/comissao/tabela_zfat_*.zip", decode=False)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(rel_path,/comissao/tabela_zfat_)" in plan
    assert df.count() == 1 and F is not None


def test_zip_reader_handles_many_members(spark):
    import datetime

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for i in range(300):
            zf.writestr(f"m{i}.txt", b"y" * i)
    out = expand_zip(_files(spark, [("/m.zip", datetime.date(2026, 10, 1), buf.getvalue())]), with_content=False)
    assert out.filter("status = 'ok'").count() == 300 and out.agg(F.sum("size")).first()[0] == sum(range(300))


def test_json_rows_do_not_depend_on_part_size(spark):
    import datetime
    import json

    from dropload.sources.jsondocs import document_status

    day = datetime.date(2026, 10, 1)
    recs = [{"QTDE": i, "PROD_COD": f"{i:010d}", "LOTE": "ç,]}"} for i in range(2500)]
    members = {
        "big": json.dumps({"T_DADOS": recs, "x": 1}).encode(), "bad": b"{" * 5000, "none": json.dumps({"D": [1] * 3000}).encode(),
        "twice": b'{"T_DADOS": [{"QTDE": 1, "QTDE": 2}, {"QTDE": 3}]}', "again": b'{"T_DADOS": [{"QTDE": 5}], "T_DADOS": [ {"QTDE": 6.50} ]}',
        "marked": b"\xef\xbb\xbf" + b'{"T_DADOS": [{"QTDE": 7}]}', "nan": b'{"T_DADOS": [{"QTDE": NaN}]}', "latin": '{"T_DADOS": ["ç"]}'.encode("latin-1"),
        "comma": b'{"T_DADOS": [{"QTDE": 1},]}', "after": b'{"T_DADOS": [{"QTDE": 1}]} x',
        "long": b'{"T_DADOS": [{"QTDE": ' + b"1" * 5000 + b"}]}",
    }
    docs = spark.createDataFrame([("/h.zip", day, m, c) for m, c in members.items()], "rel_path string, load_date date, member string, content binary")
    results = []
    for part_chars in (1, 3000, 10**9):
        parsed = parse_documents(docs, part_chars=part_chars)
        status = {r.member: (r.status, r.records) for r in document_status(parsed).collect()}
        fields = [typed_field("QTDE", "string"), typed_field("PROD_COD", "string"), typed_field("LOTE", "string")]
        rows = explode_records(parsed, ["member"]).select("member", "pos", *fields)
        results.append((status, sorted(tuple(r) for r in rows.collect())))
    assert results[0] == results[1] == results[2]
    status, rows = results[0]
    bad = dict.fromkeys(["bad", "nan", "latin", "comma", "after", "long"], ("malformed", 0))
    assert status == bad | {"big": ("ok", 2500), "none": ("no_envelope", 0), "twice": ("ok", 2), "again": ("ok", 1), "marked": ("ok", 1)}
    assert rows == sorted([("big", i, str(i), f"{i:010d}", "ç,]}") for i in range(2500)] + [
        ("twice", 0, "2", None, None), ("twice", 1, "3", None, None), ("again", 0, "6.5", None, None), ("marked", 0, "7", None, None)])


def test_large_xml_documents_stream(spark, monkeypatch):
    from dropload.sources import xmldocs

    good = b"<r>" + b"".join(b"<z><a>%d</a></z>" % i for i in range(500)) + b"</r>"
    bad = good[:-4]
    assert len(xmldocs.parse_rows(good, "z")) == 500
    monkeypatch.setattr(xmldocs, "STREAM_BYTES", 100)
    assert [r["a"] for r in xmldocs.document_rows(good, "z")] == [str(i) for i in range(500)]
    import xml.etree.ElementTree as ET

    try:
        xmldocs.document_rows(bad, "z")
        raised = False
    except ET.ParseError:
        raised = True
    assert raised


def test_decoders_hand_on_few_values_at_once():
    import datetime

    import pyarrow as pa

    from dropload.sources import jsondocs, xmldocs

    row = "<r>" + "".join(f"<c{i}>x</c{i}>" for i in range(44)) + "</r>"
    record = '{"A":"' + "x" * 990 + '"},'
    blob = zip_bytes({"a.xml": f"<t>{row * 5000}</t>".encode(), "a.json": f'{{"T_DADOS":[{record * 12000}1]}}'.encode()})
    files = pa.record_batch({"rel_path": ["/a.zip"] * 2, "load_date": [datetime.date(2026, 10, 1)] * 2, "content": [blob] * 2})
    rows = [b.num_rows for b in xmldocs._archive_rows_stream([files], "r", False, None, None)]
    assert sum(rows) == 10000 and max(rows) * 44 < 60_000
    parts = list(jsondocs._cut_documents(jsondocs._archived_documents([files]), "T_DADOS", jsondocs.PART_CHARS))
    assert max(b.nbytes for b in parts) < 6_000_000 and sum(b.nbytes for b in parts) > 20_000_000
