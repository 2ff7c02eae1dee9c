"""Results do not depend on partitioning or on how decoding is batched."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dropload.sources.archives import expand_zip
from dropload.sources.dbf import dbf_records
from tests.builders import dbf_bytes, zip_bytes

FIELDS = [("COD", "C", 5, 0), ("N", "N", 4, 0), ("OK", "L", 1, 0)]
texts = st.text(alphabet="AB C1é", max_size=5)
records = st.lists(st.tuples(st.booleans(), texts, st.integers(0, 9999), st.sampled_from(["T", "F", "?", " "])),
                   max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records, st.integers(1, 7))
def test_dbf_ranges_do_not_change_records(spark, recs, range_size):
    blob = dbf_bytes(FIELDS, [(d, [c, str(n), l]) for d, c, n, l in recs])
    df = spark.createDataFrame([("/OUTL1.DBF", datetime.date(2026, 10, 1), blob)],
                               "rel_path string, load_date date, content binary")
    small = sorted((r.record_no, tuple(r["values"])) for r in dbf_records(df, range_records=range_size).collect())
    whole = sorted((r.record_no, tuple(r["values"])) for r in dbf_records(df).collect())
    assert small == whole
    assert [n for n, _ in whole] == [i + 1 for i, (d, *_) in enumerate(recs) if not d]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.binary(max_size=50), min_size=1, max_size=12), st.integers(1, 6))
def test_zip_expansion_does_not_depend_on_partitions(spark, payloads, parts):
    rows = [(f"/a{i}.zip", datetime.date(2026, 10, 1), zip_bytes({"m.xml": p, "x/m.xml": p[::-1]}))
            for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "rel_path string, load_date date, content binary")
    one = sorted(tuple(r) for r in expand_zip(df.coalesce(1), with_content=False).collect())
    many = sorted(tuple(r) for r in expand_zip(df.repartition(parts), with_content=False).collect())
    assert one == many and len(one) == 2 * len(payloads)


def test_dbf_rebalanced_ranges_same_records(spark):
    recs = [(i % 7 == 0, [f"C{i}", str(i), "T"]) for i in range(300)]
    df = spark.createDataFrame([("/OUTL1.DBF", datetime.date(2026, 10, 1), dbf_bytes(FIELDS, recs))],
                               "rel_path string, load_date date, content binary")
    plain = sorted((r.record_no, tuple(r["values"])) for r in dbf_records(df, range_records=16).collect())
    spread = dbf_records(df, range_records=16, rebalance_ranges=4)
    assert sorted((r.record_no, tuple(r["values"])) for r in spread.collect()) == plain
    assert len(plain) == 300 - len([i for i in range(300) if i % 7 == 0])
