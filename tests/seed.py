"""A small worked scenario: one purchase cycle and one sales cycle.

Made-up rows for the tests: four products from two breweries, two warehouses,
one purchase contract received in two parts, and one sales contract shipped in
three documents.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hopledger.sources.schemas import SCHEMAS

SINCE = "2026-02-01"
AS_OF = "2026-04-12"


def tables(spark) -> dict:
    d = dt.date
    brewery = [(i, f"Brewery {i}", "BE", None, None, None, 1975) for i in (1, 2)]
    beer = [(i, 1 + i % 2, "stout", f"Beer {i}", D("6.5"), None, None, None, None, D("0.330"), None,
             None, None, None, None, None) for i in range(1, 5)]
    stock = [(1, 1, D("40")), (1, 2, D("96")), (2, 2, D("24")), (2, 4, D("7.5"))]
    warehouse = [(i, f"W{i}", "City", D("50.0"), D("30.0"), D("5000"), None, "M", None) for i in (1, 2)]
    venue = [(i, f"Venue {i}", "City", None, None, None, None, "pub", "active") for i in (1, 2)]
    # 120 x 3.25 + 80 x 4.50 = 390 + 360 = 750 dollars
    pc = [(1, 2, 1, d(2026, 1, 5), D("750.00"), D("80.0000"), False, False,
           [(1, D("120"), D("3.25")), (3, D("80"), D("4.50"))],
           [(1, d(2026, 2, 4), D("250.00")), (2, d(2026, 3, 6), D("500.00"))])]
    op = [(1, 1, 1, d(2026, 2, 3), D("250.00"), D("80.0000"), "order", 1),
          (2, 2, 1, d(2026, 3, 5), D("500.00"), D("80.0000"), "order", 2)]
    ii = [(1, 1, 1, d(2026, 2, 16), 1, D("120"), D("3.25"), D("260.00"), 1),
          (2, 1, 2, d(2026, 2, 23), 3, D("80"), D("4.50"), D("360.00"), 2)]
    dc = [(1, 2, 1, d(2026, 3, 1), None, True, False, [(1, D("50"), D("400.00")), (2, D("30"), D("310.00"))])]
    dpi = [(1, 1, 1, D("50"), d(2026, 3, 9), False), (2, 1, 2, D("30"), d(2026, 3, 20), False)]
    ip = [(1, 1, 1, None, D("29300.00"), d(2026, 2, 27), [1, 2])]
    tdi = [(1, 1, 1, 1, 1, d(2026, 3, 9), 1, D("35"), D("400.00")),
           (2, 1, 1, 1, 1, d(2026, 3, 12), 1, D("15"), D("400.00")),
           (3, 1, 2, 1, 1, d(2026, 3, 20), 2, D("30"), D("310.00"))]
    rows = {"brewery": brewery, "beer": beer, "warehouse_stock": stock, "warehouse": warehouse,
            "venue": venue, "purchase_contract": pc, "outgoing_payment": op, "invoice_item": ii,
            "delivery_contract": dc, "delivery_plan_item": dpi, "incoming_payment": ip,
            "transfer_document_item": tdi}
    return {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()}
