"""Audits find the planted violations, and only those."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from hopledger.sources.schemas import SCHEMAS
from hopledger.sources.tables import load


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up rows for the test, each with one deliberate defect or none.
    brewery = spark.createDataFrame([
        (1, "Alpha", "DE", None, None, None, 1990),
        (2, "Beta", "CZ", None, None, None, 2031),          # founded in the future
    ], SCHEMAS["brewery"])
    beer = spark.createDataFrame([
        (10, 1, "lager", "A", D("5.0"), None, None, None, None, D("0.500"), None,
         D("1.00"), None, None, None, None),
        (11, 9, "ale", "B", D("150.0"), None, None, None, None, D("0.500"), None,
         None, None, None, None, None),                     # unknown brewery, alcohol out of range
    ], SCHEMAS["beer"])
    venue = spark.createDataFrame([
        (1, "V", "C", None, None, None, None, "bar", "active"),
        (2, "W", "C", None, None, None, None, "Bar", "active"),   # wrong case
        (3, "X", "C", None, None, None, None, None, "active"),    # NULL passes
    ], SCHEMAS["venue"])
    pc = spark.createDataFrame([
        (100, 1, 1, dt.date(2026, 1, 1), D("10.00"), D("90.0000"), False, False,
         [(10, D("1"), D("5.00")), (10, D("2"), None)],           # product twice, NULL price
         [(7, dt.date(2026, 2, 1), D("5.00"))]),
    ], SCHEMAS["purchase_contract"])
    op = spark.createDataFrame([
        (1, 7, 1, dt.date(2026, 2, 1), D("5.00"), D("90.0000"), "order", 1),
        (1, 7, 1, dt.date(2026, 2, 1), D("5.00"), D("90.0000"), "order", 1),   # exact repeat
        (2, 8, 1, dt.date(2026, 2, 1), D("5.00"), D("90.0000"), None, 2),      # unknown instalment, no type
    ], SCHEMAS["outgoing_payment"])
    return {"brewery": brewery, "beer": beer, "venue": venue, "purchase_contract": pc,
            "outgoing_payment": op}


def test_conform_fills_rounds_and_flags(spark):
    from decimal import Decimal
    from hopledger.operators.conform import conform
    # Made-up incoming rows: no is_paid/is_completed columns, an extra decimal
    # place, a quantity too large for decimal(12,3), and an over-long name.
    raw = spark.createDataFrame(
        [(1, 1, 1, dt.date(2026, 1, 1), Decimal("10.005"), Decimal("90.0000"), None, None)],
        "id long, brewery_id long, manager_id long, contract_date date, total_amount_usd decimal(20,3), "
        "exchange_rate decimal(10,4), items array<struct<beer_id:long,quantity:decimal(12,3),price_usd:decimal(12,2)>>, "
        "payment_plan array<struct<id:long,due_date:date,amount_usd:decimal(12,2)>>")
    row = conform(raw, "purchase_contract").collect()[0]
    assert row.is_paid is False and row.is_completed is False
    assert row.total_amount_usd == Decimal("10.01")
    assert set(row.issues) == {"is_paid:default", "is_completed:default", "total_amount_usd:rounded"}
    stock_rows = spark.createDataFrame([(1, 1, Decimal("12345678901.5"))],
                                       "warehouse_id long, beer_id long, quantity decimal(20,3)")
    srow = conform(stock_rows, "warehouse_stock").collect()[0]
    assert srow.quantity is None and srow.issues == ["quantity:overflow"]
    names = spark.createDataFrame([(1, "x" * 301, "DE")], "id long, name string, country string")
    brow = conform(names, "brewery").collect()[0]
    assert "name:too_long" in brow.issues and "city:missing" in brow.issues
    # A made-up 23-digit amount, and text where a date belongs.
    wide = spark.createDataFrame([(1, "12345678901234567890123", "soon")], "id long, total_amount_usd string, contract_date string")
    crow = conform(wide, "purchase_contract").collect()[0]
    assert {"total_amount_usd:overflow", "contract_date:wrong_type"} <= set(crow.issues)
