from pyspark.sql import functions as F

from dropload.functions.paths import extension, file_name, folder, glob_to_regex, name_prefix
from dropload.functions.stamps import load_stamp, parse_stamp
from dropload.functions.values import cnpj_valid, decimal_text, ean13_valid, int32_text


def test_path_parts(spark):
    rows = [("/auditoria/OUTL1.DBF.bak",), ("/Mercado 1.XLSX",), ("/a/b/noext",), ("/x",), ("plain",)]
    df = spark.createDataFrame(rows, "p string").select(
        folder(F.col("p")).alias("folder"), file_name(F.col("p")).alias("name"),
        name_prefix(file_name(F.col("p"))).alias("prefix"), extension(file_name(F.col("p"))).alias("ext"),
    )
    got = [tuple(r) for r in df.collect()]
    assert got == [
        ("/auditoria", "OUTL1.DBF.bak", "OUTL", "bak"),
        ("", "Mercado 1.XLSX", "Merc", "xlsx"),
        ("/a/b", "noext", "noex", ""),
        ("", "x", "x", ""),
        ("", "plain", "plai", ""),
    ]


def test_glob_stays_within_segment_and_case():
    import re

    r = re.compile(glob_to_regex("/geral/Clientes_*"))
    assert r.match("/geral/Clientes_1.zip")
    assert not r.match("/geral/sub/Clientes_1.zip") and not r.match("/geral/x/Clientes_")
    root = re.compile(glob_to_regex("*.XLSX"))
    assert root.match("/Mercado_1.XLSX") and not root.match("/Mercado_1.xlsx") and not root.match("/a/M.XLSX")
    assert re.compile(glob_to_regex("/a+b/(x)*.zip")).match("/a+b/(x)1.zip")


def test_load_stamp_round_trip(spark):
    df = spark.createDataFrame([("2026-10-05",)], "d string").select(F.col("d").cast("date").alias("d"))
    row = df.select(load_stamp(F.col("d")).alias("s")).first()
    assert row.s == "carga_05_10_2026"
    back = spark.createDataFrame([("carga_05_10_2026",), ("carga_5_10_2026",), ("carga_31_02_2026",), ("x",)], "s string")
    got = [r[0] for r in back.select(parse_stamp(F.col("s"))).collect()]
    assert str(got[0]) == "2026-10-05" and got[1:] == [None, None, None]


def test_number_texts(spark):
    df = spark.createDataFrame([("0000000042",), ("99999999999",), ("1.234,56",), ("12.50",), (" 7",), (None,)], "t string")
    got = [tuple(r) for r in df.select(int32_text(F.col("t")), decimal_text(F.col("t"))).collect()]
    assert got == [(42, 42.0), (None, 99999999999.0), (None, None), (None, 12.5), (None, None), (None, None)]


def test_cnpj_check_digits(spark):
    # 11.222.333/0001-81 is the standard published example of a valid CNPJ.
    rows = [("11222333000181",), ("11222333000182",), ("11111111111111",), ("1122233300018",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "d string").select(cnpj_valid(F.col("d"))).collect()]
    assert got == [True, False, False, False, False]


def test_ean13(spark):
    rows = [("4006381333931",), ("4006381333932",), ("400638133393",), ("40063813339A1",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "e string").select(ean13_valid(F.col("e"))).collect()]
    assert got == [True, False, False, False, False]
