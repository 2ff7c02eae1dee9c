"""The sales fact table and its commissions against plain loops over the decoded rows."""

from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from dropload.plans.customers import customer_history_scd, customer_master_current, customer_territory_assign
from dropload.plans.sales import sales_latest_deliveries
from dropload.plans.sales_facts import representative_commission_month, run_sales_fact_load, sales_fact_load
from dropload.plans.xmlfeeds import cost_xml_snapshot, min_price_xml_snapshot
from dropload.sinks.writers import read_snapshot
from dropload.sources.drop import delivery_days
from tests.brute import as_double, as_long, xml_feed


def day_of(text):
    try:
        return datetime.strptime(text, "%Y%m%d").date() if text and len(text) == 8 else None
    except ValueError:
        return None


@pytest.fixture(scope="module")
def facts(spark, odd):
    return sales_fact_load(spark, odd).collect()


def test_facts(spark, odd, facts):
    bricks = {r.codigo: r.brick for r in customer_territory_assign(spark, odd).collect()}
    states = {r.codigo: r.cli_est for r in customer_master_current(spark, odd).collect()}
    history, costs, prices, assigned = (defaultdict(list) for _ in range(4))
    for r in customer_history_scd(spark, odd).collect():
        history[r.codigo].append((r.valid_from, r.valid_to))
    for c in cost_xml_snapshot(spark, odd).collect():
        if None not in (c.custo, c.data_ini):
            costs[c.prod_cod].append((c.data_ini, c.load_date, c.rel_path, c.custo))
    for p in min_price_xml_snapshot(spark, odd).collect():
        if None not in (p.preco_minimo, p.data_ini, p.data_fim):
            prices[p.prod_cod, p.uf].append((p.load_date, p.rel_path, p.data_ini, -p.preco_minimo, p.data_fim))
    for path, landed, member, row, f in xml_feed(odd, "/geral/Cliente_Representante_*.zip", "cliente_representante"):
        since = as_long(f.get("data_ini"))
        if since is not None:
            key = as_long(f.get("cliente")), as_long(f.get("distribuidoraid"))
            assigned[key].append((since, landed, path, member, row, f.get("vnd_cod")))
    costs.pop(None, None)  # an unknown product or state matches nothing
    prices = defaultdict(list, {key: p for key, p in prices.items() if None not in key})
    expected = Counter()
    for s in sales_latest_deliveries(spark, odd).collect():
        customer, product, date = as_long(s.CLIENTE), as_long(s.PROD_COD), day_of(s.DATA)
        found = [bricks.get(customer), None, None, None, None]
        if date:
            day = int(s.DATA)
            found[1] = next((a for a, b in history[customer] if a <= date and (b is None or date < b)), None)
            found[2] = max((a for a in assigned[customer, s.DISTRIBUIDORAID] if a[0] <= day), default=[None])[-1]
            found[3] = max((c for c in costs[product] if c[0] <= day), default=[None])[-1]
            price = max((p for p in prices[product, states.get(customer)] if p[2] <= day <= p[4]), default=None)
            found[4] = -price[3] if price else None
        expected[s.load_date, s.rel_path, s.member, s.DATA, s.NF, s.CLIENTE, s.PROD_COD, s.DISTRIBUIDORAID, as_double(s.QTDE), s.VALOR, *found] += 1
    assert Counter(tuple(r) for r in facts) == expected
    assert all(any(key[i] is not None for key in expected) for i in range(10, 15))


def test_commissions(spark, odd, facts):
    bands = defaultdict(list)
    for path, landed, _, _, f in xml_feed(odd, "/comissao/tabela_tx_comissao_frn_*.zip", "comissao"):
        limits = [f.get(tag) for tag in ("taxa", "faixa_ini", "faixa_fim")]
        if all(as_double(x) is not None for x in limits):
            bands[f.get("vnd_cod")].append((landed, path, *map(Decimal, limits)))
    expected = defaultdict(lambda: [0, 0, None, None])
    for s in facts:
        if s.vnd_cod is None:
            continue
        row = expected[s.vnd_cod, s.DATA[:6]]
        row[0] += 1
        row[2] = row[2] if s.VALOR is None else (row[2] or 0) + s.VALOR
        fits = []
        if None not in (s.qtde, s.custo, s.VALOR) and s.VALOR > 0:
            value = Decimal(str(s.VALOR))
            rate = 100 * (value - Decimal(str(s.qtde)) * Decimal(str(s.custo))) / value
            fits = [b for b in bands[s.vnd_cod] if b[3] <= rate < b[4]]
        if fits:
            row[3] = (row[3] or 0) + s.VALOR * float(max(fits)[2]) / 100
        else:
            row[1] += 1
    found = {(r.vnd_cod, r.month): [r.sales, r.unrated, r.revenue, r.commission] for r in representative_commission_month(spark, odd).collect()}
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key] == pytest.approx(row), key


def test_loading_in_steps_gives_the_same_facts(spark, odd, facts, tmp_path):
    days = sorted(str(d) for d in delivery_days(spark, odd))
    for part in (days[:len(days) // 2], days[len(days) // 2:]):
        run_sales_fact_load(spark, odd, str(tmp_path), part)
    assert Counter(tuple(r) for r in read_snapshot(spark, f"{tmp_path}/facts").select(*facts[0].__fields__).collect()) == Counter(map(tuple, facts))
