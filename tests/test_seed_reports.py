"""The five reports on the worked scenario, with values derived by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from hopledger.operators import reports
from tests import seed


@pytest.fixture(scope="module")
def t(spark):
    return seed.tables(spark)


def test_stock_cover(t):
    rows = reports.sales_stock_cover(t["beer"], t["transfer_document_item"], t["warehouse_stock"],
                                     seed.SINCE, seed.AS_OF).collect()
    got = [(r.beer_id, r.sales_rub, r.qty_sold, r.total_stock, r.cover, r.cover_days) for r in rows]
    # 71 days, the first and last included: 40 x 71 / 50 and 120 x 71 / 30
    assert got == [
        (1, D("20000.00"), D("50.000"), D("40.000"), "57 дн.", 57),
        (2, D("9300.00"), D("30.000"), D("120.000"), "284 дн.", 284),
        (3, D("0.00"), D("0.000"), D("0.000"), "не определено", None),
        (4, D("0.00"), D("0.000"), D("7.500"), "не определено", None),
    ]


def test_profitability_as_defined_and_corrected(t):
    args = (t["beer"], t["invoice_item"], t["transfer_document_item"])
    got = {r.beer_id: tuple(r)[2:] for r in reports.product_profitability(*args).collect()}
    # product 1 costs 260 a unit: 50 units cost 13,000 and bring 20,000; the first ratio is 7,000 over 260
    assert got[1] == (D("50.000"), D("260.00"), D("13000.00"), D("20000.00"), D("19740.00"),
                      D("400.00"), D("2692.31"), D("35.00"))
    assert got[2] == (D("30.000"), D("0.00"), D("0.00"), D("9300.00"), D("9300.00"),
                      D("310.00"), None, D("100.00"))
    assert got[3] == (D("0.000"), D("360.00"), D("0.00"), D("0.00"), D("-360.00"), D("0.00"), None, None)
    assert got[4] == (D("0.000"), D("0.00"), D("0.00"), D("0.00"), D("0.00"), D("0.00"), None, None)
    fixed = {r.beer_id: r for r in reports.product_profitability(*args, corrected=True).collect()}
    assert fixed[1].gross_profit == D("7000.00") and fixed[1].efficiency_pct == D("53.85")
    assert fixed[3].gross_profit == D("0.00")


def test_payables_all_paid(t):
    rows = reports.payables_calendar(t["brewery"], t["purchase_contract"], t["outgoing_payment"],
                                     seed.AS_OF).collect()
    assert [tuple(r) for r in rows] == [("Brewery 2", "Нет", D("0.00"), D("0.00"), D("0.00"), D("0.00"))]


def test_supply_profile(t):
    rows = reports.product_supply_profile(t["beer"], t["warehouse_stock"], t["delivery_contract"],
                                          t["invoice_item"]).collect()
    got = {r.beer_id: (r.total_stock, r.venues_count, r.last_date, r.first_date, r.last_price_usd)
           for r in rows}
    first, second = dt.date(2026, 2, 16), dt.date(2026, 2, 23)
    assert got == {
        1: (D("40.000"), 1, first, first, D("3.25")),
        2: (D("120.000"), 1, None, None, None),
        3: (D("0.000"), 0, second, second, D("4.50")),
        4: (D("7.500"), 0, None, None, None),
    }
    assert [r.beer_id for r in rows] == [1, 2, 3, 4]


def test_sales_gaps(t):
    rows = reports.customer_sales_gaps(t["venue"], t["delivery_contract"], t["transfer_document_item"],
                                       seed.SINCE, 90).collect()
    assert [tuple(r) for r in rows] == [(2, "Venue 2", D("29300.00"), D("80.000"), "Нет")]


def test_gap_of_90_and_91_days(spark, t):
    from hopledger.sources.schemas import SCHEMAS
    d = dt.date
    # Made-up shipments: the venue pauses exactly 90 days, then 91 days.
    lines = [(10 + i, 1, 1, 1, 1, day, 1, D("1"), D("1.00"))
             for i, day in enumerate([d(2026, 2, 1), d(2026, 5, 2), d(2026, 8, 1)])]
    tdi = spark.createDataFrame(lines, SCHEMAS["transfer_document_item"])
    short = tdi.where("transfer_date < '2026-06-01'")
    r90 = reports.customer_sales_gaps(t["venue"], t["delivery_contract"], short, seed.SINCE, 90).collect()
    r91 = reports.customer_sales_gaps(t["venue"], t["delivery_contract"], tdi, seed.SINCE, 90).collect()
    assert r90[0].had_gap == "Нет" and r91[0].had_gap == "Да"
