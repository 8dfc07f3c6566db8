"""The purchase and sales sides run end to end on the worked scenario."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hopledger.plans import cycles
from hopledger.sources.schemas import SCHEMAS
from tests import seed


def test_purchase_cycle(spark):
    t = seed.tables(spark)
    out = cycles.purchase_cycle(t["beer"], t["purchase_contract"], t["outgoing_payment"],
                                t["invoice_item"], t["warehouse_stock"])
    row = out["contracts"].collect()[0]
    assert (row.contract_id, row.paid_usd, row.is_paid, row.fully_received, row.is_completed) == \
        (1, D("750.00"), True, True, True)
    stock = {(r.warehouse_id, r.beer_id): r.quantity for r in out["warehouse_stock"].collect()}
    assert stock[(1, 1)] == D("160.000") and stock[(2, 3)] == D("80.000")
    prices = {r.id: (r.last_price_usd, r.last_price_rub, r.wholesale_price_rub)
              for r in out["beer"].collect()}
    assert prices[1] == (D("3.25"), D("260.00"), D("338.00"))


def test_sales_cycle_plans_and_prepays_new_contracts(spark):
    t = seed.tables(spark)
    # A made-up second contract with no plan and no payment: id 2 asks for 1 + (2 mod 4) = 3 deliveries.
    dc = t["delivery_contract"].unionByName(spark.createDataFrame(
        [(2, 2, 1, dt.date(2026, 3, 1), None, False, False, [(2, D("10"), D("100.00"))])],
        SCHEMAS["delivery_contract"]))
    out = cycles.sales_cycle(dc, t["delivery_plan_item"], t["incoming_payment"],
                             t["transfer_document_item"], t["warehouse_stock"])
    got = {r.contract_id: (r.plan_items, r.paid_items, r.plan_completed, r.is_paid, r.is_completed)
           for r in out["contracts"].collect()}
    assert got == {1: (2, 2, True, True, True), 2: (3, 3, False, True, False)}
    new = sorted((r.quantity, r.planned_date) for r in out["new_plan_items"].collect())
    assert [q for q, _ in new] == [D("3.000"), D("3.000"), D("4.000")]
    pay = out["new_payments"].collect()
    assert len(pay) == 1 and pay[0].amount == D("1000.00") and pay[0].id == 2
    assert all(r.id > 2 for r in out["new_plan_items"].collect())
