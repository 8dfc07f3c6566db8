"""Plain-Python, row-by-row statements of the order-dependent rules.

They follow the rules literally, one request at a time, and serve as the
independent answer the Spark jobs are compared with on small tables.
"""

from __future__ import annotations

import functools
import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq


def read(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


@functools.cache
def read_once(data_dir: str, name: str) -> list[dict]:
    return read(data_dir, name)


def distinct(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = repr(sorted(r.items()))
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def first_items(contracts: list[dict]) -> dict:
    out = {}
    for c in contracts:
        for pos, it in enumerate(c["items"] or []):
            if it is None:
                continue
            out.setdefault((c["id"], it["beer_id"]), (it["quantity"], it["price_usd"], pos))
    return out


def admit_receipt_lines(lines: list[dict], contracts: list[dict]) -> dict:
    first = first_items(contracts)
    accepted_qty: dict = {}
    accepted_keys: set = set()
    out = {}
    for ln in sorted(distinct(lines), key=lambda r: r["seq"]):
        key = (ln["contract_id"], ln["beer_id"])
        f = first.get(key)
        so_far = accepted_qty.get(key, Decimal(0))
        if f is None or f[0] is None:
            out[ln["seq"]] = (False, "not_on_contract", so_far)
            continue
        if so_far + ln["quantity"] > f[0]:
            out[ln["seq"]] = (False, "over_quantity", so_far)
        elif (ln["invoice_id"], ln["beer_id"]) in accepted_keys:
            out[ln["seq"]] = (False, "duplicate_line", so_far)
        else:
            accepted_qty[key] = so_far + ln["quantity"]
            accepted_keys.add((ln["invoice_id"], ln["beer_id"]))
            out[ln["seq"]] = (True, None, accepted_qty[key])
    return out


def settle_payments(payments: list[dict], contracts: list[dict]) -> dict:
    inst = {}
    for c in contracts:
        for p in c["payment_plan"] or []:
            inst[p["id"]] = c
    paid: dict = {}
    out = {}
    for p in sorted(distinct(payments), key=lambda r: r["seq"]):
        c = inst.get(p["payment_plan_item_id"])
        if c is None:
            out[p["seq"]] = (False, "unknown_instalment", None, None)
            continue
        so_far = paid.get(c["id"], Decimal(0))
        if so_far >= c["total_amount_usd"]:
            out[p["seq"]] = (False, "already_paid", so_far, so_far >= c["total_amount_usd"])
        else:
            paid[c["id"]] = so_far + p["amount_usd"]
            out[p["seq"]] = (True, None, paid[c["id"]], paid[c["id"]] >= c["total_amount_usd"])
    return out


def post_receipts(lines: list[dict], contracts: list[dict], warehouses: list[dict]) -> dict:
    first = first_items(contracts)
    by_id = {c["id"]: c for c in contracts}
    wh = {w["id"] for w in warehouses}
    reqs: dict = {}
    for ln in sorted(distinct(lines), key=lambda r: r["seq"]):
        reqs.setdefault(ln["invoice_id"], []).append(ln)
    accepted: dict = {}
    out = {}
    for inv, items in sorted(reqs.items(), key=lambda kv: kv[1][0]["seq"]):
        cid, wid = items[0]["contract_id"], items[0]["warehouse_id"]
        reason = None
        if cid not in by_id:
            reason = "unknown_contract"
        elif wid not in wh:
            reason = "unknown_warehouse"
        else:
            own: dict = {}
            seen: set = set()
            for it in items:
                f = first.get((cid, it["beer_id"]))
                if f is None:
                    reason = "not_on_contract"
                    break
                if f[1] is not None and it["price_usd"] is not None and it["price_usd"] != f[1]:
                    reason = "price_mismatch"
                    break
                if f[0] is not None:
                    total = accepted.get((cid, it["beer_id"]), 0) + own.get(it["beer_id"], 0) + it["quantity"]
                    if total > f[0]:
                        reason = "over_quantity"
                        break
                if f[0] is None:
                    reason = "not_on_contract"
                    break
                if it["price_usd"] is None or it["quantity"] <= 0 or it["beer_id"] in seen:
                    reason = "invalid_line"
                    break
                seen.add(it["beer_id"])
                own[it["beer_id"]] = own.get(it["beer_id"], 0) + it["quantity"]
        if reason is None:
            for b, q in own.items():
                accepted[(cid, b)] = accepted.get((cid, b), 0) + q
            rate = by_id[cid]["exchange_rate"]
            cent = Decimal("0.01")
            usd = sum((it["quantity"] * it["price_usd"] for it in items), Decimal(0))
            rub = sum((it["quantity"] * (it["price_usd"] * rate).quantize(cent, ROUND_HALF_UP)
                       for it in items), Decimal(0))
            out[inv] = (cid, items[0]["seq"], True, None, usd.quantize(cent, ROUND_HALF_UP),
                        rub.quantize(cent, ROUND_HALF_UP))
        else:
            out[inv] = (cid, items[0]["seq"], False, reason, None, None)
    return out


def null_first(*values) -> tuple:
    return tuple((value is not None, value if value is not None else 0) for value in values)


def post_shipments(lines: list[dict], plan: list[dict], payments: list[dict]) -> list[tuple]:
    items = {p["id"]: p for p in plan}
    shipped: dict = {}
    documents: set = set()
    out = []
    order = lambda r: null_first(r["transfer_date"], r["document_id"], *r.values())
    for ln in sorted(distinct(lines), key=order):
        item, pid = items.get(ln["plan_item_id"]), ln["plan_item_id"]
        so_far = shipped.get(pid, Decimal(0))
        if item is None:
            reason = "unknown_plan_item"
        elif (ln["contract_id"], ln["beer_id"]) != (item["contract_id"], item["beer_id"]):
            reason = "wrong_item"
        elif not any(p["contract_id"] == ln["contract_id"] and p["payment_date"] <= ln["transfer_date"] and pid in (p["plan_item_ids"] or [])
                     for p in payments.get(ln["contract_id"], [])):
            reason = "not_prepaid"
        elif ln["quantity"] <= 0 or ln["actual_price"] is None or ln["actual_price"] < 0:
            reason = "invalid_line"
        elif (pid, ln["document_id"]) in documents:
            reason = "duplicate_line"
        elif so_far + ln["quantity"] > item["quantity"]:
            reason = "over_plan"
        else:
            reason = None
            documents.add((pid, ln["document_id"]))
            so_far = shipped[pid] = so_far + ln["quantity"]
        out.append((*ln.values(), reason is None, reason, None if item is None else so_far))
    return out


def match_prepayments(payments: list[dict], plan: list[dict], contracts: list[dict]) -> list[tuple]:
    prices: dict = {}
    for c in contracts:
        for it in c["items"] or []:
            prices.setdefault((c["id"], it["beer_id"]), it["price_rub"])
    due: dict = {}
    for p in sorted(plan, key=lambda p: (p["planned_date"] is None, str(p["planned_date"]), p["id"])):
        price = prices.get((p["contract_id"], p["beer_id"]))
        value = (p["quantity"] * price).quantize(Decimal("0.01"), ROUND_HALF_UP) if price is not None else Decimal(0)
        if value > 0:
            due.setdefault(p["contract_id"], []).append([p["id"], value])
    out = []
    for pay in sorted(payments, key=lambda p: (p["payment_date"], p["id"])):
        money, open_items = pay["amount"], due.get(pay["contract_id"], [])
        while money > 0:
            part = min(money, open_items[0][1]) if open_items else money
            money -= part
            if open_items:
                open_items[0][1] -= part
                out.append((pay["id"], open_items[0][0], pay["contract_id"], part, open_items[0][1] == 0))
                if open_items[0][1] == 0:
                    open_items.pop(0)
            else:
                out.append((pay["id"], None, pay["contract_id"], part, None))
    return out
