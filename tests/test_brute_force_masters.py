"""Master-data reports compared with independent single-machine versions."""

import collections
import struct

import pandas as pd
import pytest

from dropload.plans import customers, dbase, products, xmlfeeds
from tests import brute
from tests.compare import assert_same


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _customers(folder):
    rows = []
    for p, d, m, i, f in brute.xml_feed(folder, xmlfeeds.CUSTOMERS_PATTERN, "clientes"):
        code = brute.as_int32(f.get("codigo"))
        if code is not None:
            rows.append(((d, p, m, i), code, f))
    return rows


def _master(folder):
    best = {}
    for rank, code, f in _customers(folder):
        if code not in best or rank > best[code][0]:
            best[code] = (rank, f)
    return best


def test_customer_master_current(spark, folder):
    want = []
    for code, (rank, f) in _master(folder).items():
        want.append((code, rank[0], f.get("cli_rzs"), f.get("cli_cgc"), f.get("cli_cep"), f.get("cli_est"),
                     brute.as_int32(f.get("conta_matriz")), brute.as_int32(f.get("distribuidoraid")), f.get("status"),
                     f.get("ativo"), f.get("vnd_cod")))
    got = customers.customer_master_current(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns))


def test_customer_history_scd(spark, folder):
    tracked = ["cli_rzs", "cli_cgc", "cli_cep", "conta_matriz", "distribuidoraid", "status"]
    daily = {}
    for rank, code, f in _customers(folder):
        k = (code, rank[0])
        if k not in daily or rank > daily[k][0]:
            daily[k] = (rank, f)
    by_code = collections.defaultdict(list)
    for (code, day), (_, f) in daily.items():
        vals = (f.get("cli_rzs"), f.get("cli_cgc"), f.get("cli_cep"), brute.as_int32(f.get("conta_matriz")),
                brute.as_int32(f.get("distribuidoraid")), f.get("status"))
        by_code[code].append((day, vals))
    want = []
    for code, days in by_code.items():
        days.sort()
        versions = []
        for day, vals in days:
            if not versions or versions[-1][1] != vals:
                versions.append((day, vals))
        for i, (start, vals) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            want.append((code, start, end, end is None, *vals))
    got = customers.customer_history_scd(spark, folder).toPandas()
    assert len(tracked) == 6
    assert_same(got, pd.DataFrame(want, columns=got.columns))


def test_customer_root_account(spark, folder):
    parent = {code: brute.as_int32(f.get("conta_matriz")) for code, (_, f) in _master(folder).items()}
    want = []
    for code in parent:
        seen, node, depth = set(), code, 0
        while True:
            p = parent[node]
            if p is None or p == node or p not in parent:
                want.append((code, node, depth, False))
                break
            if node in seen:
                want.append((code, None, None, True))
                break
            seen.add(node)
            node, depth = p, depth + 1
    got = customers.customer_root_account(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns))


def test_customer_root_account_loops(spark, tmp_tables):
    from dropload.operators.graph import resolve_roots

    edges = [(1, 2), (2, 3), (3, None), (4, 5), (5, 4), (6, 4), (7, 7), (8, 99), (9, 1)]
    nodes = spark.createDataFrame(edges, "id int, parent int")
    got = sorted(tuple(r) for r in resolve_roots(nodes).collect())
    assert got == [(1, 3, 2, False), (2, 3, 1, False), (3, 3, 0, False), (4, None, None, True),
                   (5, None, None, True), (6, None, None, True), (7, 7, 0, False), (8, 8, 0, False), (9, 3, 3, False)]


def test_product_structure_flatten(spark, folder):
    edges = {}
    for p, d, m, i, f in brute.xml_feed(folder, xmlfeeds.STRUCTURE_PATTERN, "estrutura"):
        a, b = f.get("prod_cod"), f.get("componente")
        if a is None or b is None:
            continue
        rank = (d, p, m, i)
        if (a, b) not in edges or rank > edges[(a, b)][0]:
            edges[(a, b)] = (rank, f.get("qtde"))
    graph = collections.defaultdict(list)
    for (a, b), (_, q) in edges.items():
        q = brute.as_double(q)
        if q is not None:
            graph[a].append((b, q))
    acc = {}

    def walk(top, node, path, qty, level):
        for child, q in graph.get(node, []):
            if child in path:
                continue
            k = (top, child)
            lv, total = acc.get(k, (level + 1, 0.0))
            acc[k] = (min(lv, level + 1), total + qty * q)
            walk(top, child, path | {child}, qty * q, level + 1)

    for top in list(graph):
        walk(top, top, {top}, 1.0, 0)
    want = [(t, c, lv, q) for (t, c), (lv, q) in acc.items()]
    got = products.product_structure_flatten(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns))


def test_structure_with_cycle(spark):
    from dropload.operators.graph import simple_path_totals

    e = spark.createDataFrame([("A", "B", 2.0), ("B", "C", 3.0), ("C", "A", 5.0), ("A", "C", 1.0), ("D", "D", 1.0)],
                              "parent string, child string, qty double")
    got = sorted(tuple(r) for r in simple_path_totals(e).select("top", "component", "level", "qty").collect())
    assert got == [("A", "B", 1, 2.0), ("A", "C", 1, 7.0), ("B", "A", 2, 15.0), ("B", "C", 1, 3.0),
                   ("C", "A", 1, 5.0), ("C", "B", 2, 10.0)]


def test_product_ean_check(spark, folder):
    want = set()
    for p, d, m, i, f in brute.xml_feed(folder, xmlfeeds.PRODUCTS_PATTERN, "produtos"):
        code, ean = f.get("prod_cod"), f.get("ean")
        if code is None:
            continue
        ok = False
        if ean is not None and len(ean) == 13 and all("0" <= c <= "9" for c in ean):
            s = sum(int(c) * (1 if k % 2 == 0 else 3) for k, c in enumerate(ean[:12]))
            ok = (10 - s % 10) % 10 == int(ean[12])
        want.add((code, ean, ok))
    got = products.product_ean_check(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(sorted(want, key=repr), columns=got.columns))


def _dbf(blob):
    """(fields, records) of a complete dBase file, or None."""
    if len(blob) < 32:
        return None
    n, hl, rl = struct.unpack_from("<IHH", blob, 4)
    fields, pos = [], 32
    while pos < len(blob) and blob[pos] != 0x0D:
        if pos + 32 > len(blob):
            return None
        d = blob[pos:pos + 32]
        fields.append((d[:11].split(b"\x00")[0].decode("cp1252"), chr(d[11]), d[16]))
        pos += 32
    if pos >= len(blob) or hl + n * rl > len(blob):
        return None
    recs = []
    for k in range(n):
        raw = blob[hl + k * rl: hl + (k + 1) * rl]
        if raw[:1] == b"*":
            continue
        vals, off = [], 1
        for _, t, ln in fields:
            v = raw[off:off + ln].decode("cp1252", "replace").strip(" ")
            off += ln
            if v in ("", "?") or not v.strip("\x00"):
                v = None
            elif t == "L":
                v = "true" if v.upper() in ("T", "Y") else "false" if v.upper() in ("F", "N") else None
            elif t == "D" and len(v) == 8 and v.isdigit():
                v = f"{v[:4]}-{v[4:6]}-{v[6:]}"
            vals.append(v)
        recs.append((k + 1, vals))
    return fields, recs


def test_outlet_and_routed_dbf(spark, folder):
    outlets, routed = [], []
    routes = {"OUTF", "OUTL", "PACK", "PFLG", "PROD", "RATE"}
    for r in brute.drop_rows(folder):
        path = r["rel_path"]
        name = path.rsplit("/", 1)[-1]
        if not (path.startswith("/auditoria/") and name.lower().endswith(".dbf")):
            continue
        parsed = _dbf(r["content"] or b"")
        if parsed is None:
            continue
        fields, recs = parsed
        if name[:4] in routes:
            for no, vals in recs:
                for (fname, _, _), v in zip(fields, vals):
                    routed.append((f"auditoria_{name[:4].lower()}", path, r["load_date"], no, fname, v))
        if name.startswith("OUTL") and len(fields) == 20:
            outlets += [(path, r["load_date"], no, *vals) for no, vals in recs]
    got = dbase.outlet_dbf_convert(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(outlets, columns=got.columns))
    got = dbase.audit_dbf_routed_snapshot(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(routed, columns=got.columns))


def test_stock_xml_convert(spark, folder):
    import xml.etree.ElementTree as ET

    want = []
    for r in brute.drop_rows(folder):
        if not brute.glob_match(xmlfeeds.STOCK_XML_PATTERN, r["rel_path"]):
            continue
        try:
            root = ET.fromstring(r["content"])
        except ET.ParseError:
            continue
        for i, row in enumerate(root, start=1):
            f = {c.tag.lower(): (c.text if c.text else None) for c in row}
            want.append((r["rel_path"], r["load_date"], i, f.get("prod_cod"), f.get("qtde"), f.get("transito"),
                         f.get("distribuidoraid")))
    got = xmlfeeds.stock_xml_convert(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns))
