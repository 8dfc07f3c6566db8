"""Order-dependent rules against their row-by-row statements, on the sample
tables, on the odd-rows tables, and on the business's own worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hopledger.operators import admission
from hopledger.sources.schemas import SCHEMAS
from hopledger.sources.tables import load
from tests import bruteforce as bf

D = Decimal


@pytest.fixture(params=["sf_mid", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_admit_receipt_lines_matches_row_by_row(spark, data_dir):
    got = {
        r.seq: (r.accepted, r.reason, r.accepted_total)
        for r in admission.admit_receipt_lines(
            load(spark, data_dir, "invoice_item"), load(spark, data_dir, "purchase_contract")
        ).collect()
    }
    want = bf.admit_receipt_lines(bf.read(data_dir, "invoice_item"), bf.read(data_dir, "purchase_contract"))
    assert got == want


def test_settle_payments_matches_row_by_row(spark, data_dir):
    got = {
        r.seq: (r.accepted, r.reason, r.paid_after, r.contract_paid)
        for r in admission.settle_payments(
            load(spark, data_dir, "outgoing_payment"), load(spark, data_dir, "purchase_contract")
        ).collect()
    }
    want = bf.settle_payments(bf.read(data_dir, "outgoing_payment"), bf.read(data_dir, "purchase_contract"))
    assert got == want


def test_post_receipts_matches_row_by_row(spark, data_dir):
    decisions, _ = admission.post_receipts(
        load(spark, data_dir, "invoice_item"), load(spark, data_dir, "purchase_contract"),
        load(spark, data_dir, "warehouse"))
    got = {r.invoice_id: (r.contract_id, r.seq, r.accepted, r.reason, r.total_usd, r.total_rub)
           for r in decisions.collect()}
    want = bf.post_receipts(bf.read(data_dir, "invoice_item"), bf.read(data_dir, "purchase_contract"),
                            bf.read(data_dir, "warehouse"))
    assert got == want


# Worked cases -----------------------------------------------------------------

def _contract(cid, items, total="0", rate="95.0000", plan=()):
    return (cid, 1, 1, dt.date(2026, 1, 1), D(total), D(rate), False, False,
            [(b, D(q), None if p is None else D(p)) for b, q, p in items],
            [(i, dt.date(2026, 2, 1), D(a)) for i, a in plan])


def _lines(spark, rows):
    # (seq, invoice_id, contract_id, warehouse_id, beer_id, quantity, price_usd)
    data = [(inv, c, w, dt.date(2026, 1, 10), b, D(q), D(p), D(p) * 95, s)
            for s, inv, c, w, b, q, p in rows]
    return spark.createDataFrame(data, SCHEMAS["invoice_item"])


def test_receipt_cap_uses_only_accepted_lines(spark):
    pc = spark.createDataFrame([_contract(1, [(7, "100", "5.00")])], SCHEMAS["purchase_contract"])
    ii = _lines(spark, [(1, 10, 1, 1, 7, "60", "5.00"), (2, 11, 1, 1, 7, "60", "5.00"),
                        (3, 12, 1, 1, 7, "40", "5.00"), (4, 13, 1, 1, 7, "1", "5.00"),
                        (5, 14, 1, 1, 8, "1", "5.00")])
    got = {r.seq: (r.accepted, r.reason) for r in admission.admit_receipt_lines(ii, pc).collect()}
    assert got == {1: (True, None), 2: (False, "over_quantity"), 3: (True, None),
                   4: (False, "over_quantity"), 5: (False, "not_on_contract")}


def test_receipt_two_warehouses_then_one_more(spark):
    pc = spark.createDataFrame([_contract(1, [(7, "100", "5.00")])], SCHEMAS["purchase_contract"])
    ii = _lines(spark, [(1, 10, 1, 1, 7, "50", "5.00"), (2, 11, 1, 2, 7, "50", "5.00"),
                        (3, 11, 1, 2, 7, "1", "5.00")])
    got = {r.seq: (r.accepted, r.reason, r.accepted_total)
           for r in admission.admit_receipt_lines(ii, pc).collect()}
    assert got == {1: (True, None, D("50.000")), 2: (True, None, D("100.000")),
                   3: (False, "over_quantity", D("100.000"))}


def test_payment_settles_contract_then_rejects(spark):
    pc = spark.createDataFrame(
        [_contract(1, [(7, "1", "1.00")], total="4900.00", plan=[(100, "2450.00"), (101, "2450.00")])],
        SCHEMAS["purchase_contract"])
    pays = spark.createDataFrame(
        [(1, 100, 1, dt.date(2026, 2, 1), D("2450.00"), D("95.0000"), "order", 1),
         (2, 101, 1, dt.date(2026, 2, 2), D("2450.00"), D("95.0000"), "order", 2),
         (3, 101, 1, dt.date(2026, 2, 3), D("100.00"), D("95.0000"), "order", 3),
         (4, 999, 1, dt.date(2026, 2, 3), D("100.00"), D("95.0000"), "order", 4)],
        SCHEMAS["outgoing_payment"])
    got = {r.seq: (r.accepted, r.reason, r.contract_paid)
           for r in admission.settle_payments(pays, pc).collect()}
    assert got == {1: (True, None, False), 2: (True, None, True), 3: (False, "already_paid", True),
                   4: (False, "unknown_instalment", None)}


def test_overshooting_payment_is_accepted(spark):
    pc = spark.createDataFrame(
        [_contract(1, [(7, "1", "1.00")], total="100.00", plan=[(100, "100.00")])],
        SCHEMAS["purchase_contract"])
    pays = spark.createDataFrame(
        [(1, 100, 1, dt.date(2026, 2, 1), D("60.00"), D("95.0000"), "order", 1),
         (2, 100, 1, dt.date(2026, 2, 2), D("60.00"), D("95.0000"), "order", 2),
         (3, 100, 1, dt.date(2026, 2, 2), D("1.00"), D("95.0000"), "order", 3)],
        SCHEMAS["outgoing_payment"])
    got = {r.seq: (r.accepted, r.paid_after) for r in admission.settle_payments(pays, pc).collect()}
    assert got == {1: (True, D("60.00")), 2: (True, D("120.00")), 3: (False, D("120.00"))}


def test_post_receipt_cases(spark):
    pc = spark.createDataFrame([_contract(1, [(7, "100", "5.00")], rate="95.0000")],
                               SCHEMAS["purchase_contract"])
    wh = spark.createDataFrame(
        [(1, "W1", "X", D("0"), D("0"), D("100"), None, "M", None)], SCHEMAS["warehouse"])
    ii = _lines(spark, [(1, 10, 1, 1, 7, "50", "5.00"),     # accepted
                        (2, 11, 1, 1, 7, "10", "4.00"),     # wrong price
                        (3, 12, 1, 1, 7, "60", "5.00"),     # over the cap
                        (4, 13, 1, 9, 7, "1", "5.00"),      # unknown warehouse
                        (5, 14, 2, 1, 7, "1", "5.00"),      # unknown contract
                        (6, 15, 1, 1, 7, "20", "5.00"),     # good line, then a repeated product
                        (7, 15, 1, 1, 7, "1", "5.00")])
    decisions, lines = admission.post_receipts(ii, pc, wh)
    got = {r.invoice_id: (r.accepted, r.reason, r.total_usd, r.total_rub) for r in decisions.collect()}
    assert got == {
        10: (True, None, D("250.00"), D("23750.00")),
        11: (False, "price_mismatch", None, None),
        12: (False, "over_quantity", None, None),
        13: (False, "unknown_warehouse", None, None),
        14: (False, "unknown_contract", None, None),
        15: (False, "invalid_line", None, None),
    }
    assert [r.unit_rub for r in lines.collect()] == [D("475.00")]


def test_delivery_plan_split_and_rejections(spark):
    dc = spark.createDataFrame([
        (1, 1, 1, dt.date(2026, 1, 1), None, False, False, [(5, D("10"), D("1"))]),
        (2, 1, 1, dt.date(2026, 1, 1), None, False, False, [(5, D("2"), D("1"))]),
        (3, 1, 1, dt.date(2026, 1, 1), None, False, False, [(5, D("10.5"), D("1"))]),
        (4, 1, 1, dt.date(2026, 1, 1), None, False, False, [(5, D("10"), D("1"))]),
        (5, 1, 1, dt.date(2026, 1, 1), None, False, False, []),
        (6, 1, 1, dt.date(2026, 1, 1), None, False, False, [(5, D("0"), D("1"))]),
    ], SCHEMAS["delivery_contract"])
    dpi = spark.createDataFrame([(1, 4, 5, D("10"), None, False)], SCHEMAS["delivery_plan_item"])
    req = spark.createDataFrame([(1, 3, 7), (2, 3, 7), (3, 3, 7), (4, 3, 7), (5, 3, 7), (6, 3, 7), (7, 0, 7)],
                                "contract_id bigint, n int, interval_days int")
    decisions, items = admission.plan_deliveries(req, dc, dpi)
    got = {r.contract_id: r.reason for r in decisions.collect()}
    assert got == {1: None, 2: "line_too_small", 3: None, 4: "plan_exists", 5: None,
                   6: "invalid_line", 7: "bad_n"}
    rows = sorted((r.contract_id, r.item_no, r.quantity, r.planned_date) for r in items.collect())
    assert rows == [
        (1, 1, D("3.000"), dt.date(2026, 1, 8)), (1, 2, D("3.000"), dt.date(2026, 1, 15)),
        (1, 3, D("4.000"), dt.date(2026, 1, 22)),
        (3, 1, D("3.000"), dt.date(2026, 1, 8)), (3, 2, D("3.000"), dt.date(2026, 1, 15)),
        (3, 3, D("4.500"), dt.date(2026, 1, 22)),
    ]


def test_plan_quantities_sum_to_line(spark, sf_mid):
    dc = load(spark, sf_mid, "delivery_contract")
    _, items = admission.plan_deliveries(admission.plan_requests(dc), dc,
                                         load(spark, sf_mid, "delivery_plan_item"))
    sums = items.groupBy("contract_id", "line_no").agg(F.sum("quantity").alias("s"))
    lines = dc.select(F.col("id").alias("contract_id"), F.posexplode("items").alias("p", "i")) \
        .select("contract_id", (F.col("p") + 1).alias("line_no"), F.col("i.quantity").alias("q"))
    bad = sums.join(lines, ["contract_id", "line_no"]).where(F.col("s") != F.col("q")).count()
    assert bad == 0


def test_receipt_naming_two_contracts(spark):
    # A made-up receipt 10 whose lines name two contracts for the same product.
    pc = spark.createDataFrame([_contract(1, [(7, "100", "5.00")]), _contract(2, [(7, "100", "5.00")])],
                               SCHEMAS["purchase_contract"])
    ii = _lines(spark, [(1, 10, 1, 1, 7, "10", "5.00"), (2, 10, 2, 1, 7, "10", "5.00"),
                        (3, 11, 2, 1, 7, "95", "5.00"), (4, 12, 2, 1, 7, "80", "5.00")])
    got = {r.seq: (r.accepted, r.reason, r.accepted_total) for r in admission.admit_receipt_lines(ii, pc).collect()}
    rows = [{"invoice_id": inv, "contract_id": c, "warehouse_id": w, "beer_id": b, "quantity": D(q), "seq": s}
            for s, inv, c, w, b, q, p in [(1, 10, 1, 1, 7, "10", "5.00"), (2, 10, 2, 1, 7, "10", "5.00"),
                                          (3, 11, 2, 1, 7, "95", "5.00"), (4, 12, 2, 1, 7, "80", "5.00")]]
    contracts = [{"id": c, "items": [{"beer_id": 7, "quantity": D("100"), "price_usd": D("5.00")}],
                  "payment_plan": []} for c in (1, 2)]
    assert got == bf.admit_receipt_lines(rows, contracts)
    assert got[2] == (False, "duplicate_line", D("0.000"))


def test_contract_without_a_total_takes_no_payment(spark):
    day = dt.date(2026, 1, 1)
    pc = spark.createDataFrame([(1, 1, 1, day, Decimal("0.00"), Decimal("80.0000"), False, False, [], [(5, day, Decimal("10.00"))])],
                               SCHEMAS["purchase_contract"])
    op = spark.createDataFrame([(1, 5, 1, day, Decimal("10.00"), Decimal("80.0000"), None, 1)], SCHEMAS["outgoing_payment"])
    row = admission.settle_payments(op, pc).collect()[0]
    assert (row.accepted, row.reason, row.paid_after, row.contract_paid) == (False, "already_paid", Decimal("0.00"), True)
