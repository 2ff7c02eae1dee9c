"""Costs, minimum prices and market units against plain loops over the decoded rows."""

from collections import defaultdict
from decimal import Decimal

import pytest

from dropload.plans.customers import customer_master_current
from dropload.plans.sales import sales_latest_deliveries
from dropload.plans.workbooks import market_share_by_brand, market_xlsx_snapshot
from dropload.plans.xmlfeeds import cost_xml_snapshot, min_price_xml_snapshot


def number(text):
    try:
        return Decimal(text)
    except Exception:
        return None


def sales(spark, tables):
    return [r for r in sales_latest_deliveries(spark, tables).collect() if r.DATA and len(r.DATA) == 8 and r.DATA.isdigit()]


def test_market_shares(spark, odd):
    readings = {r.reading_id: r for r in spark.read.parquet(f"{odd}/market_units.parquet").collect()}
    units = defaultdict(int)
    for r in readings.values():
        units[r.load_date, r.product_id] += r.units or 0
    listed = defaultdict(set)
    for r in market_xlsx_snapshot(spark, odd).collect():
        if None not in (r.MARKET_ID, r.BRAND_ID, r.PRODUCT_ID):
            listed[r.load_date, r.MARKET_ID, r.BRAND_ID].add(int(r.PRODUCT_ID) if r.PRODUCT_ID.isdigit() else None)
    sold = {key: sum(units[key[0], p] for p in products if p is not None) for key, products in listed.items()}
    totals = defaultdict(int)
    for key, n in sold.items():
        totals[key[:2]] += n
    found = {(r.load_date, r.MARKET_ID, r.BRAND_ID): (r.units, r.share) for r in market_share_by_brand(spark, odd).collect()}
    assert found == {key: (n, n / totals[key[:2]] if totals[key[:2]] else None) for key, n in sold.items()}
