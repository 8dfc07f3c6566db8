"""Dispatch, purchase drafts, monthly stock, exchange differences and JSON imports against plain statements of their rules."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from hopledger import jobs
from hopledger.operators import admission, conform, dispatch, imports
from hopledger.sources.schemas import SCHEMAS
from hopledger.sources.tables import load
from tests import bruteforce as brute
from tests.helpers import assert_same_rows, norm, spark_rows

CENT = D("0.01")


def kilometres(a, b) -> float:
    """Great-circle distance of two (latitude, longitude) pairs in degrees."""
    (p, x), (q, y) = ([math.radians(float(v)) for v in place] for place in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


def place(row):
    return None if row is None or row["latitude"] is None or row["longitude"] is None else (row["latitude"], row["longitude"])


def missing_units(data: str) -> list[dict]:
    shipped: dict = {}
    for ln in brute.distinct(brute.read(data, "transfer_document_item")):
        key = ln["plan_item_id"], ln["beer_id"]
        shipped[key] = shipped.get(key, 0) + ln["quantity"]
    items = [p | {"missing": p["quantity"] - shipped.get((p["id"], p["beer_id"]), 0)} for p in brute.read(data, "delivery_plan_item")]
    return [p for p in items if p["missing"] > 0]


def served_one_by_one(data: str) -> list[tuple]:
    by_id = lambda name: {row["id"]: row for row in brute.read(data, name)}
    warehouses, venues, contracts = by_id("warehouse"), by_id("venue"), by_id("delivery_contract")
    held = {(s["beer_id"], s["warehouse_id"]): s["quantity"] for s in brute.read(data, "warehouse_stock") if s["warehouse_id"] in warehouses}
    out = []
    for item in sorted(missing_units(data), key=lambda p: (p["planned_date"] is None, str(p["planned_date"]), p["id"])):
        venue = place(venues.get(contracts.get(item["contract_id"], {}).get("venue_id")))
        km = {w: kilometres(venue, place(row)) if venue else 0.0 for w, row in warehouses.items()}
        left = item["missing"]
        for w in sorted(warehouses, key=lambda w: (km[w], w)):
            got = min(left, held.get((item["beer_id"], w), 0))
            if got > 0:
                held[item["beer_id"], w] -= got
                left -= got
                out.append((item["id"], w, item["beer_id"], item["planned_date"], got, km[w] if venue else None))
        if left:
            out.append((item["id"], None, item["beer_id"], item["planned_date"], left, None))
    return [tuple(map(norm, row)) for row in out]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_dispatch_equals_serving_deliveries_one_by_one(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(jobs.plan_dispatch(spark, data)), served_one_by_one(data))


def test_dispatch_in_rounds_equals_serving_one_by_one(spark, sf_small):
    tables = [load(spark, sf_small, n) for n in ("delivery_plan_item", "transfer_document_item", "delivery_contract", "venue", "warehouse", "warehouse_stock")]
    busy = max(served_one_by_one(sf_small), key=lambda row: (row[1] is not None, row[0]))[2]
    tables[0] = tables[0].where(F.col("beer_id") == busy)
    want = [row for row in served_one_by_one(sf_small) if row[2] == busy]
    assert_same_rows(spark_rows(dispatch.plan_dispatch(*tables, read_at_once=1)), want)


def monthly_stock(data: str) -> list[tuple]:
    moves = [(r["invoice_date"], 0, r["seq"], 0, 0, r["warehouse_id"], r["beer_id"], r["quantity"]) for r in brute.distinct(brute.read(data, "invoice_item"))]
    moves += [(r["transfer_date"], 1, r["document_id"], r["beer_id"], r["quantity"], r["warehouse_id"], r["beer_id"], -r["quantity"])
              for r in brute.distinct(brute.read(data, "transfer_document_item"))]
    by_day: dict = {}
    for move in sorted(moves):
        by_day.setdefault(move[0], []).append(move[5:])
    day, last = min(by_day).replace(day=1), max(by_day)
    balance, stock, months = {}, {}, {}
    while day <= last or day.day != 1:
        for warehouse, beer, change in by_day.get(day, []):
            old = balance.get((warehouse, beer), D(0))
            balance[warehouse, beer] = max(D(0), old + change)
            stock[warehouse] = stock.get(warehouse, D(0)) + balance[warehouse, beer] - old
        for w in brute.read_once(data, "warehouse"):
            now = stock.get(w["id"], D(0))
            peak = max(months.get((w["id"], day.replace(day=1)), (now, now))[1], now)
            months[w["id"], day.replace(day=1)] = now, peak
        day += dt.timedelta(days=1)
    capacity = {w["id"]: w["capacity"] for w in brute.read_once(data, "warehouse")}
    return [tuple(map(norm, (w, month, capacity[w], closing, peak, capacity[w] - closing, float(closing) / float(capacity[w]) if capacity[w] else None, closing >= capacity[w])))
            for (w, month), (closing, peak) in months.items()]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_monthly_stock_equals_a_replay_day_by_day(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(jobs.warehouse_utilisation_by_month(spark, data)), monthly_stock(data))


def traced_one_by_one(data: str) -> list[tuple]:
    moves = [(r["invoice_date"], 0, r["seq"], r["warehouse_id"], r["beer_id"], r) for r in brute.distinct(brute.read(data, "invoice_item")) if r["quantity"] > 0]
    shipments: dict = {}
    for r in brute.distinct(brute.read(data, "transfer_document_item")):
        if r["quantity"] > 0:
            key = r["transfer_date"], 1, r["document_id"], r["warehouse_id"], r["beer_id"]
            shipments[key] = shipments.get(key, 0) + r["quantity"]
    held, out = {}, []
    for day, kind, number, warehouse, beer, what in sorted(moves + [(*key, q) for key, q in shipments.items()], key=lambda move: move[:5]):
        lines = held.setdefault((warehouse, beer), [])
        if not kind:
            lines.append([what, what["quantity"]])
            continue
        while what and lines:
            receipt, there = lines[0]
            got = min(what, there)
            what, lines[0][1] = what - got, there - got
            out.append((number, warehouse, beer, day, receipt["seq"], receipt["invoice_id"], got, (got * receipt["price_rub"]).quantize(CENT, ROUND_HALF_UP)))
            if not lines[0][1]:
                lines.pop(0)
        if what:
            out.append((number, warehouse, beer, day, None, None, what, None))
    return [tuple(map(norm, row)) for row in out]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_traced_goods_equal_a_replay(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(jobs.trace_shipped_goods(spark, data)), traced_one_by_one(data))


def position(data: str) -> list[tuple]:
    contracts = {c["id"]: c for c in brute.read(data, "purchase_contract")}
    due = {p["id"]: c for c in contracts.values() for p in c["payment_plan"] or []}
    out, income, received, shipped = (brute.distinct(brute.read(data, n)) for n in ("outgoing_payment", "incoming_payment", "invoice_item", "transfer_document_item"))
    taken = [(row[3], row[4], D(row[6])) for row in traced_one_by_one(data) if row[4] is not None]
    days = [r["payment_date"] for r in out + income] + [r["invoice_date"] for r in received] + [r["transfer_date"] for r in shipped]
    month, rows, cents = min(days).replace(day=1), [], lambda value: D(value).quantize(CENT, ROUND_HALF_UP)
    while month <= max(days):
        following = (month + dt.timedelta(days=32)).replace(day=1)
        until = lambda some, day: [r for r in some if r[day] < following]
        buy, sell = {}, {}
        for r in until(received, "invoice_date"):
            if r["contract_id"] in contracts:
                buy[r["contract_id"]] = buy.get(r["contract_id"], 0) + r["quantity"] * r["price_usd"]
        for p in until(out, "payment_date"):
            if (c := due.get(p["payment_plan_item_id"])) is not None:
                buy[c["id"]] = buy.get(c["id"], 0) - p["amount_usd"]
        for r in until(shipped, "transfer_date"):
            sell[r["contract_id"]] = sell.get(r["contract_id"], 0) + r["quantity"] * (r["actual_price"] or 0)
        for p in until(income, "payment_date"):
            sell[p["contract_id"]] = sell.get(p["contract_id"], 0) - p["amount"]
        suppliers = [value * contracts[c]["exchange_rate"] for c, value in buy.items()]
        cash = sum(p["amount"] for p in until(income, "payment_date")) - sum(p["amount_usd"] * p["exchange_rate"] for p in until(out, "payment_date"))
        prices = {r["seq"]: r["price_rub"] for r in received}
        stock = sum(r["quantity"] * r["price_rub"] for r in until(received, "invoice_date")) - sum(q * prices[seq] for day, seq, q in taken if day < following.isoformat())
        owed, advanced = (lambda some: sum(v for v in some if v > 0)), (lambda some: -sum(v for v in some if v < 0))
        parts = cash, stock, owed(sell.values()), advanced(suppliers), owed(suppliers), advanced(sell.values())
        rows.append(tuple(map(norm, (month, *map(cents, parts), cents(sum(parts[:4]) - parts[4] - parts[5])))))
        month = following
    return rows


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_financial_position_equals_sums_by_month(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(jobs.financial_position_by_month(spark, data)), position(data))


def test_exchange_differences_equal_a_sum_by_hand(spark, odd_dir):
    due = {p["id"]: c for c in brute.read(odd_dir, "purchase_contract") for p in c["payment_plan"] or []}
    sums: dict = {}
    for p in brute.distinct(brute.read(odd_dir, "outgoing_payment")):
        if (c := due.get(p["payment_plan_item_id"])) is not None:
            at = sums.setdefault((c["id"], p["payment_date"].replace(day=1)), [D(0), D(0), D(0)])
            for i, rate in enumerate((1, p["exchange_rate"], c["exchange_rate"])):
                at[i] += p["amount_usd"] * rate
    cents = lambda value: value.quantize(CENT, ROUND_HALF_UP)
    want = [tuple(map(norm, (*key, usd, cents(rub), cents(agreed), cents(rub - agreed)))) for key, (usd, rub, agreed) in sums.items()]
    assert_same_rows(spark_rows(jobs.exchange_differences(spark, odd_dir)), want)


def test_goods_to_buy_equal_a_sum_by_hand(spark, sf_small):
    need, held, coming = {}, {}, {}
    for p in missing_units(sf_small):
        need[p["beer_id"]] = need.get(p["beer_id"], 0) + p["missing"]
    for s in brute.read(sf_small, "warehouse_stock"):
        held[s["beer_id"]] = held.get(s["beer_id"], 0) + max(D(0), s["quantity"])
    for r in jobs.contract_receipt_balance(spark, sf_small).where("remaining > 0").collect():
        coming[r.beer_id] = coming.get(r.beer_id, 0) + r.remaining
    prices = {r.beer_id: r.last_price_usd or None for r in jobs.refresh_catalog_prices(spark, sf_small).collect()}
    want = []
    for b in brute.read(sf_small, "beer"):
        i = b["id"]
        amounts = need.get(i, D(0)), held.get(i, D(0)), coming.get(i, D(0))
        buy = amounts[0] - amounts[1] - amounts[2]
        if buy > 0:
            want.append((b["brewery_id"], i, *amounts, buy, prices[i], (buy * prices[i]).quantize(CENT, ROUND_HALF_EVEN) if prices[i] else None))
    assert want
    assert_same_rows(spark_rows(jobs.draft_purchase_contracts(spark, sf_small)), [tuple(map(norm, row)) for row in want])


def test_json_texts_are_accepted_whole_or_set_aside(spark):
    # made-up contracts
    good = {"id": 1, "brewery_id": 2, "manager_id": 3, "contract_date": "2026-01-05", "total_amount_usd": 10.50, "exchange_rate": 90.1234, "is_paid": True,
            "is_completed": False, "items": [{"beer_id": 5, "quantity": 1.5, "price_usd": None}, None], "payment_plan": [{"id": 7, "due_date": "2026-02-01", "amount_usd": 1}]}
    without = lambda name: {k: v for k, v in good.items() if k != name}
    cases = [(good, None), (without("contract_date"), None), (without("is_paid"), None), (without("items"), "missing_field"), (without("exchange_rate"), "missing_field"),
             (good | {"brewery_id": None}, "bad_value"), (good | {"total_amount_usd": "n/a"}, "bad_value"), (good | {"total_amount_usd": 1.234}, "bad_value"),
             (good | {"manager_id": 1.5}, "bad_value"), (good | {"contract_date": "soon"}, "bad_value"), (good | {"exchange_rate": 10 ** 9}, "bad_value"),
             (good | {"items": [{"beer_id": 5, "quantity": 10 ** 12, "price_usd": 1}]}, "bad_value"), (good | {"more": 1}, None)]
    texts = [(i, json.dumps(case)) for i, (case, _) in enumerate(cases)] + [(90, '{"id": 1'), (91, None), (92, "[1]"), (93, ""), (94, '"id"')]
    found = {row.id: row for row in imports.import_rows(spark.createDataFrame(texts, "id bigint, text string"), "purchase_contract").collect()}
    assert [found[i].reason for i in range(len(cases))] == [reason for _, reason in cases]
    assert {found[i].reason for i in range(90, 95)} == {"malformed"}
    assert found[0].total_amount_usd == D("10.50") and found[0]["items"][0].quantity == D("1.500") and found[0]["items"][1] is None
    assert found[1].contract_date == dt.date(2026, 6, 30) and found[2].is_paid is False
    assert all(value is None for name, value in found[3].asDict().items() if name not in ("id", "accepted", "reason", "text"))


def test_numbers_inside_lists_are_flagged(spark):
    raw = spark.sql("select 1L as id, array(named_struct('beer_id', 1L, 'quantity', 1.23456, 'price_usd', 99999999999999.0)) as items")
    issues = conform.conform(raw, "purchase_contract").first().issues
    assert {"items.price_usd:overflow", "items.quantity:rounded"} <= set(issues) and "items.quantity:overflow" not in issues


def test_a_receipt_without_an_ordered_quantity_is_rejected(spark):
    day = dt.date(2026, 1, 1)
    pc = spark.createDataFrame([(1, 1, 1, day, D("1"), D("90"), False, False, [(7, None, D("5.00"))], [])], SCHEMAS["purchase_contract"])
    ii = spark.createDataFrame([(10, 1, 1, day, 7, D("1"), D("5.00"), D("450"), 1)], SCHEMAS["invoice_item"])
    warehouse = spark.createDataFrame([(1,)], "id bigint")
    assert admission.post_receipts(ii, pc, warehouse)[0].first().reason == "not_on_contract"
