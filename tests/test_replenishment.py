"""Reorder suggestions, expiry risk and forecasts against plain loops."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from math import ceil
from pathlib import Path

import pytest

from dropload.plans.forecast import forecast_units
from dropload.plans.history import stock_records
from dropload.plans.replenishment import last_load_day, order_suggestion_export, run_order_suggestion_export, stock_expiry_risk
from dropload.plans.sales import sales_latest_deliveries, stock_position_latest
from tests.brute import as_double
from tests.test_sales_facts import day_of


@pytest.fixture(scope="module")
def demand(spark, odd):
    last, units = last_load_day(spark, odd), defaultdict(Fraction)
    for s in sales_latest_deliveries(spark, odd).collect():
        day = day_of(s.DATA)
        if day and 0 <= (last - day).days < 30 and as_double(s.QTDE) is not None:
            units[s.DISTRIBUIDORAID, s.PROD_COD] += Fraction(Decimal(s.QTDE))
    return units


def test_suggestions(spark, odd, demand, tmp_path):
    stock = {(r.DISTRIBUIDORAID, r.PROD_COD): r for r in stock_position_latest(spark, odd).collect()}
    expected = {}
    for pair in stock.keys() | demand.keys():
        row = stock.get(pair)
        held = Fraction(Decimal(row.QTDE)) if row and as_double(row.QTDE) is not None else Fraction(0)
        coming = (row.TRANSITO or 0) if row else 0
        if None not in pair and (n := ceil(demand.get(pair, 0) - held - coming)) > 0:
            expected[pair] = (float(demand.get(pair, 0)), float(held), coming, n)
    found = {(r[0], r[1]): tuple(r[2:]) for r in order_suggestion_export(spark, odd).collect()}
    assert found == expected and expected
    run_order_suggestion_export(spark, odd, str(tmp_path / "out"))
    for distributor in {pair[0] for pair in expected}:
        file, = Path(tmp_path, "out", f"DISTRIBUIDORAID={distributor}").glob("*.txt")
        lines = "".join(f"{p};{row[3]}\r\n" for (d, p), row in sorted(expected.items()) if d == distributor)
        assert file.read_bytes().decode() == lines


def test_expiry(spark, odd, demand):
    last, latest = last_load_day(spark, odd), {}
    for r in stock_records(spark, odd).collect():
        key, order = (r.DISTRIBUIDORAID, r.PROD_COD, r.LOTE), (r.DATA or "", r.load_date, r.rel_path, r.member, r.pos)
        if None not in key and (key not in latest or latest[key][0] < order):
            latest[key] = order, r
    pairs = defaultdict(list)
    for key, (_, r) in latest.items():
        if (as_double(r.QTDE) or 0) > 0 and day_of(r.VALIDADE):
            pairs[key[:2]].append((r.VALIDADE, r.LOTE, Fraction(Decimal(r.QTDE))))
    expected = {}
    for pair, lots in pairs.items():
        sold, daily = Fraction(0), max(demand.get(pair, Fraction(0)), 0) / 30
        for expiry, lot, units in sorted(lots):
            days = max((day_of(expiry) - last).days, 0)
            total = min(sold + units, daily * days)
            expected[*pair, lot] = [expiry, float(units), days, float(daily), float(units - (total - sold))]
            sold = total
    found = {(r[0], r[1], r[2]): list(r[3:]) for r in stock_expiry_risk(spark, odd).collect()}
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key][0] == row[0] and found[key][1:] == pytest.approx(row[1:], abs=0.00501), key


def test_forecast(spark):
    # made-up sales: products sell in the same shares everywhere, but only now and then
    start, rows = date(2026, 6, 1), []
    for distributor in range(8):
        for product in range(12):
            for day in range(-60, 30):
                if (day * 7 + distributor * 5 + product * 11) % 13 == 0:
                    rows.append((distributor, f"{product:03}", f"{start + timedelta(days=day):%Y%m%d}", str(10 * (product + 1) * (1 + day % 5))))
    rows += [(1, "001", "2026-06", "5"), (1, None, "20260501", "5"), (1, "001", "20260502", "many"), (9, "new", "20260610", "7")]
    sales = spark.createDataFrame(rows, "DISTRIBUIDORAID long, PROD_COD string, DATA string, QTDE string")
    found = {(r[0], r[1]): r for r in forecast_units(sales, start).collect()}
    assert len(found) == 96 and all(r.forecast >= 0 for r in found.values())
    assert sum((r.forecast - r.actual) ** 2 for r in found.values()) < 0.9 * sum((r.previous - r.actual) ** 2 for r in found.values())
    past = forecast_units(sales.filter("DATA < '20260601'"), start).collect()
    assert {(r[0], r[1]): r.forecast for r in past} == pytest.approx({key: r.forecast for key, r in found.items()})
    assert forecast_units(sales.limit(0), start).count() == 0
