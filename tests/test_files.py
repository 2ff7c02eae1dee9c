"""Readers of files on storage and shape operators."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from dropload.operators.shape import bind_schema, stringify
from dropload.plans.manifest import list_feeds
from dropload.sources.drop import read_drop_folder
from dropload.sources.files import read_csv, read_json, read_xml
from dropload.sources.listing import list_folder


def test_read_csv_keeps_header_as_data(spark, tmp_path):
    p = tmp_path / "Potencial Vendas 1.csv"
    p.write_bytes(b'BRICK,CLASSE\r\nSP1,"a, ""b"""\r\nSP2, x \r\n')
    rows = [tuple(r) for r in read_csv(spark, str(p)).collect()]
    assert rows == [("BRICK", "CLASSE"), ("SP1", 'a, "b"'), ("SP2", " x ")]


def test_read_json_arrays_one_row_per_element(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"QTDE": 1, "D": "x"}, {"QTDE": 2.5}]\n[{"QTDE": 3}]\n')
    df = read_json(spark, str(tmp_path / "a.json"))
    assert sorted(r.QTDE for r in df.collect()) == [1.0, 2.5, 3.0]


def test_read_xml_strings_keep_zeros(spark, tmp_path):
    (tmp_path / "c.xml").write_text("<NewDataSet><zfat><prod_cod>0000000042</prod_cod><moeda/></zfat></NewDataSet>")
    inferred = read_xml(spark, str(tmp_path / "c.xml"), "zfat").first()
    text = read_xml(spark, str(tmp_path / "c.xml"), "zfat", infer=False).first()
    assert inferred.prod_cod == 42 and text.prod_cod == "0000000042" and text.moeda is None


NAMES = ["Mercado 1.XLSX", "empty.txt", "_parte.zip", ".oculto", "50% çã.csv", "a%20b.txt", "auditoria/OUTL1.DBF", "auditoria/_velho/.x/y z.DBF",
         "geral/=1/load_date=3/q.zip"]


@pytest.mark.parametrize("folders", [1, 3, 256])
def test_listing_leaves_out_no_file(spark, tmp_path, folders):
    root = tmp_path / "drop 100% área"
    for size, name in enumerate(NAMES):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(b"x" * (0 if name == "empty.txt" else size + 1))
    (root / "vazio").mkdir()
    want = sorted(("/" + name, (root / name).stat().st_size) for name in NAMES)
    for place in (str(root), f"file://{root}", f"{root}/"):
        listed = list_folder(spark, place, folders)
        assert sorted((r.rel_path, r.bytes) for r in listed.collect()) == want
        assert all(abs(r.modified.timestamp() - (root / r.rel_path[1:]).stat().st_mtime) < 1 for r in listed.collect())


def test_drop_folder_as_delivery_table(spark, tmp_path):
    for name in NAMES:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(name.encode() if name != "empty.txt" else b"")
    rows = read_drop_folder(spark, str(tmp_path), load_date="2026-10-05").collect()
    assert sorted(r.rel_path for r in rows) == sorted("/" + name for name in NAMES)
    for r in rows:
        assert str(r.load_date) == "2026-10-05" and r.length == len(r.content)
        assert bytes(r.content).decode() == (r.rel_path[1:] if r.length else "")


def test_missing_drop_folder_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="absent"):
        list_folder(spark, str(tmp_path / "absent")).count()


def test_files_are_listed_under_every_feed_that_matches(spark, tmp_path):
    for name in ["2026-10-05/a/x1.zip", "2026-10-05/a/b/x1.zip", "2026-10-06/r.XLSX", "2026-10-06/a/x.zip", "notas/a/x1.zip", "2026-10-06/[a]/+.zip"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"1")
    rules = [("f1", 1, "/a/x*.zip"), ("f2", 2, "/*/x*.zip"), ("f3", 3, "*.XLSX"), ("f4", 4, "/a/*/x1.zip"), ("f5", 5, "/[a]/+.zip"), ("f6", 6, "/a/*")]
    many = [(f"n{i}", 100 + i, f"/a/none{i}*.zip") for i in range(2000)]
    for some in (rules, rules + many):
        found = list_feeds(spark, str(tmp_path), spark.createDataFrame(some, "feed string, position int, pattern string"))
        assert sorted((str(r.load_date)[-1], r.feed, r.rel_path) for r in found.collect()) == [
            ("5", "f1", "/a/x1.zip"), ("5", "f2", "/a/x1.zip"), ("5", "f4", "/a/b/x1.zip"), ("5", "f6", "/a/x1.zip"),
            ("6", "f1", "/a/x.zip"), ("6", "f2", "/a/x.zip"), ("6", "f3", "/r.XLSX"), ("6", "f5", "/[a]/+.zip"), ("6", "f6", "/a/x.zip")]


def test_bind_schema_and_stringify(spark):
    df = spark.createDataFrame([("x", "1", "a"), ("y", "z", None)], "k string, c0 string, c1 string")
    schema = StructType([StructField("N", IntegerType()), StructField("S", StringType())])
    got = [tuple(r) for r in bind_schema(df, schema, keep=["k"]).collect()]
    assert got == [("x", 1, "a"), ("y", None, None)]
    typed = spark.createDataFrame([(1.0, 7891234567890.0, 0.25, True, None)], "a double, b double, c double, d boolean, e double")
    typed = typed.withColumn("day", F.lit("2026-10-05").cast("date"))
    assert tuple(stringify(typed).first()) == ("1", "7891234567890", "0.25", "true", None, "2026-10-05")
    small = spark.createDataFrame([(1e-20, -0.1, 1234.567891234567, 5e-324)], "a double, b double, c double, d double")
    assert [float(x) for x in stringify(small).first()] == list(small.first())
    assert stringify(small).first()["a"] == "0.00000000000000000001" and stringify(small).first()["b"] == "-0.1"
