"""Decode-based reports compared with independent single-machine versions."""

import collections

import pandas as pd
import pytest

from dropload.plans import archives, history, prices, sales, xmlfeeds
from tests import brute
from tests.compare import assert_same


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_zip_member_expand(spark, folder):
    want = [(r["rel_path"], r["load_date"], n, len(d), brute.md5(d)) for r, n, d in brute.member_rows(folder)]
    got = archives.zip_member_expand(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns))


def test_cost_xml_snapshot(spark, folder):
    want = [(d, p, brute.as_long(f.get("prod_cod")), brute.as_long(f.get("centro")), brute.as_long(f.get("data_ini")),
             brute.as_double(f.get("custo")), f.get("moeda"), brute.as_long(f.get("distribuidoraid")))
            for p, d, m, i, f in brute.xml_feed(folder, xmlfeeds.COST_PATTERN, "zfat")]
    got = xmlfeeds.cost_xml_snapshot(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns))


def test_receivables_typed(spark, folder):
    ints = ["cliente", "codigo", "conta_matriz", "dataemissao", "datavencimento", "distribuidoraid"]
    want = []
    for p, d, m, i, f in brute.xml_feed(folder, xmlfeeds.RECEIVABLES_PATTERN, "duplicatas"):
        want.append((d, p, *[brute.as_int32(f.get(c)) for c in ints], f.get("duplicata"), f.get("linha_dig"),
                     brute.as_int32(f.get("notafiscal")), brute.as_int32(f.get("pedido")),
                     brute.as_double(f.get("valororiginal"))))
    got = xmlfeeds.receivables_xml_typed(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns))


def test_stock_history_snapshot_and_audit(spark, folder):
    docs = brute.json_docs(folder, history.STOCK_PATTERN)
    want = []
    for p, d, m, status, recs in docs:
        for rec in recs or []:
            want.append((d, p, m, brute.json_text(rec.get("CNPJ_FILIAL")), brute.json_text(rec.get("DATA")),
                         brute.json_int(rec.get("DISTRIBUIDORAID")), brute.json_text(rec.get("LOTE")),
                         brute.json_text(rec.get("PROD_COD")), brute.json_text(rec.get("QTDE")),
                         brute.json_int(rec.get("TRANSITO")), brute.json_text(rec.get("VALIDADE"))))
    got = history.stock_history_json_snapshot(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns))
    audit = history.json_envelope_audit(spark, folder).toPandas()
    docs += brute.json_docs(folder, history.SALES_PATTERN)
    want_audit = [(p, d, m, s, len(r) if s == "ok" else 0) for p, d, m, s, r in docs]
    assert_same(audit, pd.DataFrame(want_audit, columns=audit.columns))


def test_stock_position_latest(spark, folder):
    best = {}
    for p, d, m, status, recs in brute.json_docs(folder, history.STOCK_PATTERN):
        for pos, rec in enumerate(recs or []):
            key = (brute.json_int(rec.get("DISTRIBUIDORAID")), brute.json_text(rec.get("PROD_COD")))
            if None in key:
                continue
            rank = (brute.json_text(rec.get("DATA")) or "", d, p, m, pos)
            if key not in best or rank > best[key][0]:
                best[key] = (rank, rec)
    want = [(k[0], k[1], brute.json_text(r.get("DATA")), brute.json_text(r.get("QTDE")), brute.json_int(r.get("TRANSITO")))
            for k, (_, r) in best.items()]
    got = sales.stock_position_latest(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns))


def _latest_docs(folder, pattern):
    docs = brute.json_docs(folder, pattern)
    last = {}
    for p, d, *_ in docs:
        last[p] = max(last.get(p, d), d)
    return [x for x in docs if x[1] == last[x[0]]]


def test_stock_daily_totals(spark, folder):
    acc = collections.defaultdict(lambda: [0, None])
    for p, d, m, s, recs in _latest_docs(folder, history.STOCK_PATTERN):
        for rec in recs or []:
            k = (brute.json_text(rec.get("DATA")), brute.json_int(rec.get("DISTRIBUIDORAID")))
            acc[k][0] += 1
            q = brute.as_double(brute.json_text(rec.get("QTDE")))
            if q is not None:
                acc[k][1] = (acc[k][1] or 0.0) + q
    want = [(k[0], k[1], v[0], v[1]) for k, v in acc.items()]
    got = sales.stock_daily_totals(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns))


def test_top_products(spark, folder):
    units = collections.defaultdict(lambda: None)
    for p, d, m, s, recs in _latest_docs(folder, history.SALES_PATTERN):
        for rec in recs or []:
            code, data = brute.json_text(rec.get("PROD_COD")), brute.json_text(rec.get("DATA"))
            if code is None or data is None or len(data) < 6:
                continue
            q = brute.as_double(brute.json_text(rec.get("QTDE")))
            key = (data[:6], code)
            if key not in units:
                units[key] = None
            if q is not None:
                units[key] = (units[key] or 0.0) + q
    by_month = collections.defaultdict(list)
    for (month, code), u in units.items():
        by_month[month].append((code, u))
    want = []
    for month, items in by_month.items():
        items.sort(key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))
        want += [(month, i + 1, c, u) for i, (c, u) in enumerate(items[:10])]
    got = sales.top_products_by_sales(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns))


def test_min_price_current_and_changes(spark, folder):
    rows = []
    for p, d, m, i, f in brute.xml_feed(folder, xmlfeeds.MIN_PRICE_PATTERN, "zptl"):
        rows.append((d, p, f.get("tipo_doc"), brute.as_long(f.get("prod_cod")), f.get("uf"),
                     brute.as_double(f.get("preco_minimo")), brute.as_long(f.get("data_ini")), brute.as_long(f.get("data_fim"))))
    last_day = max(r["load_date"] for r in brute.drop_rows(folder))
    as_of = int(last_day.strftime("%Y%m%d"))
    best = {}
    for d, p, t, code, uf, price, ini, fim in rows:
        if code is None or uf is None or ini is None or fim is None or not ini <= as_of <= fim:
            continue
        rank = (d, p, ini, -(price if price is not None else float("inf")))
        if (code, uf) not in best or rank > best[(code, uf)][0]:
            best[(code, uf)] = (rank, (code, uf, price, ini, fim, d))
    got = prices.min_price_current(spark, folder).toPandas()
    assert_same(got, pd.DataFrame([v for _, v in best.values()], columns=got.columns))
    daily = {}
    for d, p, t, code, uf, price, ini, fim in rows:
        if code is None or uf is None or price is None:
            continue
        rank = (ini if ini is not None else -1, -price)
        k = (code, uf, d)
        if k not in daily or rank > daily[k][0]:
            daily[k] = (rank, price)
    series = collections.defaultdict(list)
    for (code, uf, d), (_, price) in daily.items():
        series[(code, uf)].append((d, price))
    want = []
    for (code, uf), days in series.items():
        days.sort()
        for (d0, p0), (d1, p1) in zip(days, days[1:]):
            if p0 != p1:
                want.append((code, uf, d1, p0, p1))
    got = prices.price_change_log(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns))


def test_commission_overlaps(spark, folder):
    rows = [(f.get("vnd_cod"), d, brute.as_double(f.get("faixa_ini")), brute.as_double(f.get("faixa_fim")),
             brute.as_double(f.get("taxa"))) for p, d, m, i, f in brute.xml_feed(folder, xmlfeeds.COMMISSION_PATTERN, "comissao")]
    rows = [r for r in rows if r[0] is not None and None not in r[2:]]
    last = {}
    for v, d, *_ in rows:
        last[v] = max(last.get(v, d), d)
    bands = collections.defaultdict(set)
    for v, d, a, b, t in rows:
        if d == last[v]:
            bands[v].add((a, b, t))
    want = []
    for v, bs in bands.items():
        bs = sorted(bs)
        for i in range(len(bs)):
            for j in range(i + 1, len(bs)):
                a, b = bs[i], bs[j]
                if a[0] < b[1] and b[0] < a[1]:
                    want.append((v, *a, *b))
    got = prices.commission_band_overlap(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns))


def test_approximate_counts_within_bounds(spark, folder):
    exact = collections.defaultdict(set)
    for p, d, m, s, recs in _latest_docs(folder, history.SALES_PATTERN):
        for rec in recs or []:
            data = brute.json_text(rec.get("DATA"))
            k = (brute.json_int(rec.get("DISTRIBUIDORAID")), data[:6] if data is not None else None)
            c = brute.json_text(rec.get("CLIENTE"))
            exact[k]
            if c is not None:
                exact[k].add(c)
    got = {(r[0], r[1]): r[2] for r in sales.distinct_customers_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, vals in exact.items():
        n = len(vals)
        assert abs(got[k] - n) <= max(0.05 * n, 1), (k, got[k], n)


def test_quantiles_within_rank_bounds(spark, folder):
    vals = collections.defaultdict(list)
    for p, d, m, s, recs in _latest_docs(folder, history.STOCK_PATTERN):
        for rec in recs or []:
            q = brute.as_double(brute.json_text(rec.get("QTDE")))
            if q is not None:
                vals[brute.json_int(rec.get("DISTRIBUIDORAID"))].append(q)
    for r in sales.stock_qty_quantiles_approx(spark, folder).collect():
        v = sorted(vals[r.DISTRIBUIDORAID])
        n = len(v)
        assert r.n == n
        for p, x in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n, (r, p)



def test_stock_cover_days(spark, folder):
    import datetime as dt

    best = {}
    for p, d, m, status, recs in brute.json_docs(folder, history.STOCK_PATTERN):
        for pos, rec in enumerate(recs or []):
            key = (brute.json_int(rec.get("DISTRIBUIDORAID")), brute.json_text(rec.get("PROD_COD")))
            if None in key:
                continue
            rank = (brute.json_text(rec.get("DATA")) or "", d, p, m, pos)
            if key not in best or rank > best[key][0]:
                best[key] = (rank, rec)
    sold = []
    for p, d, m, s, recs in _latest_docs(folder, history.SALES_PATTERN):
        for rec in recs or []:
            data, code = brute.json_text(rec.get("DATA")), brute.json_text(rec.get("PROD_COD"))
            try:
                day = dt.datetime.strptime(data, "%Y%m%d").date() if data and len(data) == 8 else None
            except ValueError:
                day = None
            if day is None or code is None:
                continue
            sold.append((brute.json_int(rec.get("DISTRIBUIDORAID")), code, day,
                         brute.as_double(brute.json_text(rec.get("QTDE")))))
    last = max(s[2] for s in sold)
    demand = collections.defaultdict(float)
    seen = set()
    for dist, code, day, q in sold:
        if day > last - dt.timedelta(days=30):
            seen.add((dist, code))
            demand[(dist, code)] += q or 0.0
    want = []
    for key, (_, rec) in best.items():
        stock = brute.as_double(brute.json_text(rec.get("QTDE")))
        daily = demand[key] / 30 if key in seen else 0.0
        cover = stock / daily if daily > 0 and stock is not None else None
        want.append((key[0], key[1], brute.json_text(rec.get("DATA")), stock, daily, cover))
    got = sales.stock_cover_days(spark, folder).toPandas()
    assert_same(got, pd.DataFrame(want, columns=got.columns))
