"""Audit and cross-feed reports against single-machine versions."""

import collections
import datetime
import re
import struct
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from dropload.plans import customers, dbase, manifest, prices, receivables, sales, xmlfeeds
from tests import brute
from tests.compare import assert_same
from tests.test_brute_force_masters import _master


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _well_formed(data):
    try:
        return ET.fromstring(data)
    except ET.ParseError:
        return None


def _declared(data):
    m = re.match(rb"""^\s*<\?xml[^>]*?encoding\s*=\s*["']([A-Za-z0-9._:-]+)["']""", data.lstrip(b"\xef\xbb\xbf")[:512])
    return m.group(1).decode().upper() if m else "UTF-8"


def test_xml_document_audit(spark, folder):
    want = []
    for r in brute.drop_rows(folder):
        p = r["rel_path"]
        docs = []
        if p.lower().endswith(".zip"):
            docs = [(n, d) for n, d in (brute.zip_members(r["content"] or b"") or []) if n.lower().endswith(".xml")]
        elif p.lower().endswith(".xml"):
            docs = [("", r["content"] or b"")]
        for name, data in docs:
            root = _well_formed(data)
            want.append((p, r["load_date"], name, root is not None, _declared(data),
                         root.tag if root is not None else None, len(list(root)) if root is not None else None))
    got = xmlfeeds.xml_document_audit(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns))


def _header(blob):
    if len(blob) < 32:
        return None
    fields, pos = [], 32
    while True:
        if pos >= len(blob):
            return None
        if blob[pos] == 0x0D:
            break
        if pos + 32 > len(blob):
            return None
        d = blob[pos:pos + 32]
        fields.append((d[:11].split(b"\x00")[0].decode("cp1252", "replace"), chr(d[11]), d[16], d[17]))
        pos += 32
    return fields


def test_dbf_catalog_and_audit(spark, folder):
    cat, audit = [], []
    for r in brute.drop_rows(folder):
        p, blob = r["rel_path"], r["content"] or b""
        if not p.rsplit("/", 1)[-1].lower().endswith(".dbf"):
            continue
        fields = _header(blob)
        if fields is None:
            continue
        cat += [(p, r["load_date"], i + 1, *f) for i, f in enumerate(fields)]
        n, hl, rl = struct.unpack_from("<IHH", blob, 4)
        present = min(n, max(0, len(blob) - hl) // rl) if rl else 0
        deleted = sum(1 for k in range(present) if blob[hl + k * rl] == 0x2A)
        try:
            upd = datetime.date(1900 + blob[1], blob[2], blob[3])
        except ValueError:
            upd = None
        audit.append((p, r["load_date"], n, present, deleted, upd, present == n))
    got = dbase.dbf_field_catalog(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(cat, columns=got.columns))
    got = dbase.dbf_record_audit(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(audit, columns=got.columns))


def test_delivery_integrity(spark, folder):
    want = []
    for r in brute.drop_rows(folder):
        p, blob = r["rel_path"], r["content"] or b""
        low = p.lower()
        if not blob:
            s = "empty"
        elif len(blob) < r["length"]:
            s = "short"
        elif low.endswith((".zip", ".xlsx", ".dbf")):
            ok_zip = brute.zip_members(blob) is not None
            h = _header(blob)
            ok_dbf = h is not None and struct.unpack_from("<H", blob, 8)[0] + struct.unpack_from("<I", blob, 4)[0] * struct.unpack_from("<H", blob, 10)[0] <= len(blob)
            s = "ok" if ok_zip or ok_dbf else "unreadable"
        elif low.endswith(".xml"):
            s = "ok" if _well_formed(blob) is not None else "unreadable"
        else:
            s = "ok"
        want.append((p, r["load_date"], len(blob), s))
    got = manifest.delivery_integrity_check(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns))


def _cnpj_ok(d):
    if d is None or not re.fullmatch(r"[0-9]{14}", d) or len(set(d)) == 1:
        return False
    def digit(ds, w):
        r = sum(int(a) * b for a, b in zip(ds, w)) % 11
        return 0 if r < 2 else 11 - r
    return digit(d[:12], [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]) == int(d[12]) and \
        digit(d[:13], [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]) == int(d[13])


def test_tax_ids(spark, folder):
    want, by_digits = [], collections.defaultdict(set)
    for code, (_, f) in _master(folder).items():
        cgc = f.get("cli_cgc")
        digits = re.sub(r"[./\- ]", "", cgc) if cgc is not None else None
        want.append((code, cgc, digits, _cnpj_ok(digits)))
        if digits is not None and len(digits) == 14:
            by_digits[digits].add(code)
    got = customers.customer_tax_id_check(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns))
    dup = [(d, sorted(c), len(c)) for d, c in by_digits.items() if len(c) >= 2]
    got = customers.customer_duplicate_tax_ids(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(dup, columns=got.columns))


def test_below_cost(spark, folder):
    last_day = max(r["load_date"] for r in brute.drop_rows(folder))
    as_of = int(last_day.strftime("%Y%m%d"))
    price = {(r.prod_cod, r.uf): r.preco_minimo for r in prices.min_price_current(spark, folder).collect()}
    best = {}
    for p, d, m, i, f in brute.xml_feed(folder, xmlfeeds.COST_PATTERN, "zfat"):
        code, c, ini = brute.as_long(f.get("prod_cod")), brute.as_double(f.get("custo")), brute.as_long(f.get("data_ini"))
        if code is None or c is None or ini is None or ini > as_of:
            continue
        rank = (ini, d, p, c)
        if code not in best or rank > best[code][0]:
            best[code] = (rank, c)
    want = [(code, uf, pm, best[code][1], best[code][1] - pm) for (code, uf), pm in price.items()
            if code in best and pm is not None and pm < best[code][1]]
    got = prices.min_price_below_cost(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns))


def test_receivable_reports(spark, folder):
    cur = receivables.receivables_current(spark, folder).toPandas()
    codes = set(_master(folder))
    want = []
    for r in cur.itertuples(index=False):
        cl = None if pd.isna(r.cliente) else int(r.cliente)
        if cl is None:
            want.append((r.codigo, None, "no_cliente"))
        elif cl not in codes:
            want.append((r.codigo, cl, "unknown_cliente"))
    got = receivables.receivable_customer_orphans(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns))
    acc = collections.defaultdict(lambda: [0, None])
    for r in cur.itertuples(index=False):
        due = None if pd.isna(r.datavencimento) else int(r.datavencimento) // 100
        dist = None if pd.isna(r.distribuidoraid) else int(r.distribuidoraid)
        a = acc[(dist, due)]
        a[0] += 1
        if not pd.isna(r.valororiginal):
            a[1] = (a[1] or 0.0) + float(r.valororiginal)
    want = [(k[0], k[1], v[0], v[1]) for k, v in acc.items()]
    got = receivables.receivables_by_due_month(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns))


def test_sales_by_territory_month(spark, folder):
    assign = {r.codigo: r.brick for r in customers.customer_territory_assign(spark, folder).collect()}
    docs = brute.json_docs(folder, "/historico/hist_venda_*_*.zip")
    last = {}
    for p, d, *_ in docs:
        last[p] = max(last.get(p, d), d)
    acc = collections.defaultdict(lambda: [0, None, None])
    for p, d, m, s, recs in docs:
        if d != last[p]:
            continue
        for rec in recs or []:
            data = brute.json_text(rec.get("DATA"))
            cl = brute.json_text(rec.get("CLIENTE"))
            code = int(cl) if cl is not None and re.fullmatch(r"[+-]?[0-9]+", cl) else None
            k = (assign.get(code), data[:6] if data is not None else None)
            a = acc[k]
            a[0] += 1
            q = brute.as_double(brute.json_text(rec.get("QTDE")))
            if q is not None:
                a[1] = (a[1] or 0.0) + q
            v = rec.get("VALOR")
            if v is not None and not isinstance(v, (str, bool)):
                a[2] = (a[2] or 0.0) + float(v)
    want = [(k[0], k[1], v[0], v[1], v[2]) for k, v in acc.items()]
    got = sales.sales_by_territory_month(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns))
