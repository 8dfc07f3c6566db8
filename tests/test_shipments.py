"""Posting shipments, matching payments and capped acceptance against row-by-row statements of their rules."""

from __future__ import annotations

import random

import pytest

from hopledger import jobs
from hopledger.operators import shipments
from hopledger.operators.capacity import accept_within_cap
from tests import bruteforce as brute
from tests.helpers import assert_same_rows, norm, spark_rows


def folders(request, name):
    return request.getfixturevalue(name)


def by_contract(payments):
    out: dict = {}
    for p in payments:
        out.setdefault(p["contract_id"], []).append(p)
    return out


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_posted_shipments_equal_a_replay(spark, request, folder):
    data = folders(request, folder)
    want = brute.post_shipments(brute.read(data, "transfer_document_item"), brute.read(data, "delivery_plan_item"),
                                by_contract(brute.read(data, "incoming_payment")))
    assert_same_rows(spark_rows(jobs.post_shipments(spark, data)), [tuple(map(norm, row)) for row in want])


def test_busy_plan_items_are_decided_like_others(spark, sf_small):
    tables = [jobs.load(spark, sf_small, name) for name in ("transfer_document_item", "delivery_plan_item", "incoming_payment")]
    assert_same_rows(spark_rows(shipments.post_shipments(*tables, read_at_once=1)), spark_rows(shipments.post_shipments(*tables)))


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matched_payments_equal_a_replay(spark, request, folder):
    data = folders(request, folder)
    want = brute.match_prepayments(brute.read(data, "incoming_payment"), brute.read(data, "delivery_plan_item"), brute.read(data, "delivery_contract"))
    assert_same_rows(spark_rows(jobs.match_prepayments(spark, data)), [tuple(map(norm, row)) for row in want])


def test_large_groups_are_decided_in_rounds_like_small_ones(spark):
    rng = random.Random(7)
    rows = [(g, i // 10, i, rng.randrange(12), rng.choice([5, 20, 60, 150, -3 if g == 2 else 1]), 400) for g in range(4) for i in range(60)]
    rng.shuffle(rows)
    requests = spark.createDataFrame(rows, "g int, day int, n int, doc int, quantity int, cap int") \
        .selectExpr("g", "day", "n", "doc", "cast(quantity as decimal(12,3)) as quantity", "cast(cap as decimal(12,3)) as cap")
    want = {}
    for g in range(4):
        used, seen = 0, set()
        for _, _, n, doc, quantity, cap in sorted(row for row in rows if row[0] == g):
            want[g, n] = doc not in seen and used + quantity <= cap
            if want[g, n]:
                used += quantity
                seen.add(doc)
    for limit in (1000, 7):
        found = accept_within_cap(requests, ["g"], ["day"], ["n"], "doc", read_at_once=limit)
        assert {(row.g, row.n): row.accepted for row in found.collect()} == want
