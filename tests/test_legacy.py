"""Migration of dated folders whose columns and types differ."""

import os
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from dropload.plans.legacy import folder_day, migrate_snapshots
from dropload.sinks.writers import read_snapshot


def snapshot_of(folder):
    return sorted((os.path.relpath(os.path.join(top, f), folder), os.stat(os.path.join(top, f)).st_mtime_ns) for top, _, names in os.walk(folder) for f in names)


def test_days_with_other_columns_and_types_become_one_table(spark, tmp_path):
    root, target = str(tmp_path / "old"), str(tmp_path / "new")

    def day(stamp, rows, columns, parts=1):
        spark.createDataFrame(rows, columns).repartition(parts).write.parquet(f"{root}/{stamp}/estoque")

    day("carga_01_10_2026", [("007", 5, 1), ("007", 5, 1), ("008", None, 2)], "code string, qty bigint, n int", parts=2)
    day("carga_02_10_2026", [("009", 2.5, 3, "x")], "code string, qty double, n bigint, `lot no` string")
    day("carga_03_11_2026", [("010", "1,5", 12.0), ("011", "7", 1e-20)], "code string, qty string, `lot no` double")
    day("carga_31_02_2026", [("bad",)], "code string")
    day("copia_de_carga_01_10_2026", [("bad",)], "code string")
    os.makedirs(f"{root}/carga_05_10_2026/outro")
    os.makedirs(f"{root}/carga_06_10_2026/estoque")
    pq.write_table(pa.table({"code": ["012"], "n": pa.array([4], pa.int32())}), f"{root}/carga_06_10_2026/estoque/a.parquet")
    before = snapshot_of(root)
    for _ in range(2):
        left = {tuple(r) for r in migrate_snapshots(spark, root, "estoque", target, numbers=("qty",)).collect()}
        assert left == {("carga_31_02_2026", "no load day"), ("copia_de_carga_01_10_2026", "no load day"), ("carga_05_10_2026", "no files of estoque")}
        rows = read_snapshot(spark, target).select("load_date", "code", "qty", "n", "`lot no`").collect()
        assert sorted((tuple(r) for r in rows), key=repr) == sorted([
            (date(2026, 10, 1), "007", 5.0, 1, None), (date(2026, 10, 1), "007", 5.0, 1, None), (date(2026, 10, 1), "008", None, 2, None),
            (date(2026, 10, 2), "009", 2.5, 3, "x"), (date(2026, 11, 3), "010", None, None, "12"),
            (date(2026, 11, 3), "011", 7.0, None, "0.00000000000000000001"), (date(2026, 10, 6), "012", None, 4, None)], key=repr)
    assert snapshot_of(root) == before


def test_folder_names():
    assert folder_day("carga_05_10_2026") == date(2026, 10, 5)
    assert [folder_day(n) for n in ("carga_5_10_2026", "carga_05_13_2026", "carga_05_10_26", "x", "carga_05_10_2026 ")] == [None] * 5


def test_no_old_folders(spark, tmp_path):
    os.mkdir(tmp_path / "old")
    assert migrate_snapshots(spark, str(tmp_path / "old"), "estoque", str(tmp_path / "new")).count() == 0
    assert not os.path.exists(tmp_path / "new")
