"""The product master and credit limits against plain loops over the decoded rows."""

from collections import defaultdict
from decimal import Decimal

from dropload.plans.credit import credit_limit_check
from dropload.plans.customers import customer_master_current, customer_root_account, customer_versions
from dropload.plans.dbase import audit_dbf_routed_snapshot
from dropload.plans.product_master import product_master_current, run_product_master_merge
from dropload.plans.receivables import receivables_current
from dropload.plans.replenishment import last_load_day
from dropload.plans.workbooks import product_xlsx_convert
from dropload.sources.drop import delivery_days, load_days
from tests.brute import xml_feed

ATTRIBUTES = ["nome", "ean", "marca", "molecula", "status"]


def test_product_master(spark, odd):
    rows = []
    for path, day, member, row, f in xml_feed(odd, "/geral/Produtos_*", "produtos"):
        rows.append(("feed", f.get("prod_cod"), (day, 2, path, member, row), {a: f.get("prod_nome" if a == "nome" else a) for a in ATTRIBUTES}))
    for r in product_xlsx_convert(spark, odd).collect():
        values = dict(zip(ATTRIBUTES, (r.Prod_Nome, r.Prod_EAN, r.Prod_Marca, r.Prod_Molecula, r.Prod_Status)))
        rows.append(("workbook", r.Prod_Cod, (r.load_date, 1, r.rel_path, "", r.row_no), values))
    records = defaultdict(dict)
    for r in audit_dbf_routed_snapshot(spark, odd).filter("dataset = 'auditoria_prod'").collect():
        records[r.load_date, 0, r.rel_path, "", r.record_no][r.field] = r.value
    rows += [("dbase", f.get("PROD_COD"), order, {"nome": f.get("PROD_NOME"), "ean": f.get("EAN")}) for order, f in records.items()]
    expected = defaultdict(lambda: (dict.fromkeys(ATTRIBUTES), set()))
    for source, code, _, values in sorted(rows, key=lambda r: r[2]):
        if code and code.strip(" "):
            kept, sources = expected[code.strip(" ")]
            sources.add(source)
            kept.update({a: v for a, v in values.items() if v and v.strip(" ")})
    found = {r.prod_cod: ({a: r[a] for a in ATTRIBUTES}, set(r.sources)) for r in product_master_current(spark, odd).collect()}
    assert found == dict(expected)


def test_merging_days(spark, odd, tmp_path):
    days = sorted(str(d) for d in delivery_days(spark, odd))[-3:]
    for day in [*days, days[-1]]:
        merged = run_product_master_merge(spark, odd, str(tmp_path), day)
    with load_days(spark, days):
        assert sorted(merged.collect()) == sorted(product_master_current(spark, odd).collect())


def test_credit_limits(spark, odd):
    accounts = {r.codigo: r.codigo if r.root is None else r.root for r in customer_root_account(spark, odd).collect()}
    current = {r.codigo: r.load_date for r in customer_master_current(spark, odd).collect()}
    limits = {}
    for r in sorted(customer_versions(spark, odd).collect(), key=lambda r: (r.load_date, r.rel_path, r.member, r.row_no)):
        assert r.load_date <= current[r.codigo]
        limits[r.codigo] = r.cli_limite
    today, debts = int(f"{last_load_day(spark, odd):%Y%m%d}"), defaultdict(list)
    for r in receivables_current(spark, odd).collect():
        if r.cliente in accounts:
            debts[accounts[r.cliente]].append((None if r.valororiginal is None else Decimal(str(r.valororiginal)), r.datavencimento))
    expected = {}
    for account, owed in debts.items():
        amounts = [v for v, _ in owed if v is not None]
        total, limit = sum(amounts) if amounts else None, limits[account]
        late = sum(v for v, due in owed if v is not None and due is not None and due < today)
        exceeded = None if total is None or limit is None else total > Decimal(str(limit))
        expected[account] = (list(accounts.values()).count(account), len(owed), None if total is None else float(total), float(late), limit, exceeded)
    assert {r[0]: tuple(r[1:]) for r in credit_limit_check(spark, odd).collect()} == expected
