"""Schema inference and territory assignment against single-machine versions."""

import collections
import re

import pandas as pd
import pytest

from dropload.plans import customers, history, xmlfeeds
from tests import brute
from tests.compare import assert_same
from tests.test_brute_force_masters import _master


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_json_inferred_schema(spark, folder):
    acc = collections.defaultdict(lambda: {"present": 0, "nulls": 0, "kinds": set()})
    for dataset, pattern in history.DATASETS.items():
        for p, d, m, s, recs in brute.json_docs(folder, pattern):
            if s != "ok":
                continue
            for rec in recs:
                if not isinstance(rec, dict):
                    continue
                for k, v in rec.items():
                    a = acc[(dataset, k)]
                    a["present"] += 1
                    if v is None:
                        a["nulls"] += 1
                    elif isinstance(v, bool):
                        a["kinds"].add("str")
                    elif isinstance(v, int):
                        a["kinds"].add("int")
                    elif isinstance(v, float):
                        a["kinds"].add("dec")
                    else:
                        a["kinds"].add("str")
    want = []
    for (dataset, k), a in acc.items():
        kinds = a["kinds"]
        t = "string" if "str" in kinds or not kinds else "double" if "dec" in kinds else "bigint"
        want.append((dataset, k, t, a["present"], a["nulls"]))
    got = history.json_inferred_schema(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns))


def test_xml_inferred_schema(spark, folder):
    import pyarrow.parquet as pq

    rules = sorted(pq.read_table(f"{folder}/feed_rules.parquet").to_pylist(), key=lambda r: r["position"])
    acc = collections.defaultdict(lambda: {"filled": 0, "long": True, "num": True, "bool": True})
    for r in brute.drop_rows(folder):
        feed = next((x["feed"] for x in rules if brute.glob_match(x["pattern"], r["rel_path"])), None)
        if feed not in xmlfeeds.ROW_TAGS:
            continue
        import xml.etree.ElementTree as ET

        for name, data in brute.zip_members(r["content"] or b"") or []:
            if not name.lower().endswith(".xml"):
                continue
            try:
                root = ET.fromstring(data)
            except ET.ParseError:
                continue
            for el in root.iter(xmlfeeds.ROW_TAGS[feed]):
                last = {c.tag: c.text for c in el}
                for tag, text in last.items():
                    a = acc[(feed, tag)]
                    if not text:
                        continue
                    a["filled"] += 1
                    a["long"] &= bool(re.fullmatch(r"[+-]?[0-9]+", text)) and -2**63 <= int(text) < 2**63
                    a["num"] &= brute.as_double(text) is not None
                    a["bool"] &= text.lower() in ("true", "false")
    want = []
    for (feed, tag), a in acc.items():
        t = "string"
        if a["filled"]:
            t = "bigint" if a["long"] else "double" if a["num"] else "boolean" if a["bool"] else "string"
        want.append((feed, tag, t, a["filled"]))
    got = xmlfeeds.xml_inferred_schema(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns))


def test_customer_territory_assign(spark, folder):
    import pyarrow.parquet as pq

    counts = collections.Counter()
    for r in pq.read_table(f"{folder}/brick_lines.parquet").to_pylist():
        v = r["value"]
        cep = v[39:47].strip(" ")
        if re.fullmatch(r"[0-9]{8}", cep):
            counts[(cep, v[0:9])] += 1
    best = {}
    for (cep, brick), n in counts.items():
        if cep not in best or (n, [-ord(c) for c in brick]) > (best[cep][1], [-ord(c) for c in best[cep][0]]):
            best[cep] = (brick, n)
    want = []
    for code, (_, f) in _master(folder).items():
        raw = f.get("cli_cep")
        cep = raw.replace("-", "").strip(" ") if raw is not None else None
        cep = cep if cep is not None and re.fullmatch(r"[0-9]{8}", cep) else None
        want.append((code, cep, best[cep][0] if cep in best else None))
    got = customers.customer_territory_assign(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns))
