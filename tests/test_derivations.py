"""Pricing, stock and numbering edge cases, and properties that must hold."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import Window
from pyspark.sql import functions as F

from hopledger.functions.ordering import dense_sequence, running_max_before
from hopledger.operators import pricing
from hopledger.sources.schemas import SCHEMAS
from hopledger.sources.tables import load


def test_two_instalments_may_miss_total_by_a_cent(spark):
    pc = spark.createDataFrame([(1, 1, 1, dt.date(2026, 1, 1), D("100.01"), D("90.0000"), False, False,
                                 [], [])], SCHEMAS["purchase_contract"])
    rows = pricing.payment_schedule(pc).collect()
    assert [(r.instalment_no, r.due_date, r.amount_usd) for r in rows] == [
        (1, dt.date(2026, 1, 31), D("50.00")), (2, dt.date(2026, 3, 2), D("50.00"))]


def test_wholesale_fallback(spark):
    beer = spark.createDataFrame([
        (1, 1, "s", "A", D("5.0"), None, None, None, None, D("0.5"), None, None, None, D("0.00"), None, None),
        (2, 1, "s", "B", D("5.0"), None, None, None, None, D("0.5"), None, None, None, D("120.00"), None, None),
    ], SCHEMAS["beer"])
    dc = spark.createDataFrame([(1, 1, 1, dt.date(2026, 1, 1), None, False, False,
                                 [(1, D("2"), None), (2, D("1.5"), D("99.00")), (7, D("1"), D("1.00"))])],
                               SCHEMAS["delivery_contract"])
    got = [(r.line_no, r.list_price, r.amount) for r in pricing.price_sales_lines(dc, beer).orderBy("line_no").collect()]
    assert got == [(1, D("300.00"), D("600.00")), (2, D("120.00"), D("180.00")), (3, D("300.00"), D("300.00"))]


def test_price_ladder_monotone_in_rate(spark, sf_mid):
    beer = load(spark, sf_mid, "beer")
    a = pricing.price_ladder(beer, "90.0000").alias("a")
    b = pricing.price_ladder(beer, "180.0000").alias("b")
    bad = a.join(b, "beer_id").where(
        (F.col("b.retail_rub") < F.col("a.retail_rub")) | (F.col("b.price_rub") < F.col("a.price_rub"))).count()
    assert bad == 0


def test_dense_sequence_matches_global_numbering(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7919 % 100003).alias("k"))
    got = dense_sequence(df, "k", F.lit(10), "n", bucket_width=97)
    want = df.withColumn("m", F.row_number().over(Window.orderBy("k")) + 10)
    assert got.join(want, "k").where(F.col("n") != F.col("m")).count() == 0
    assert got.count() == 3000


def test_running_max_before_matches_window(spark):
    df = spark.range(1, 2000).select(F.col("id").alias("seq"),
                                     (F.col("id") * 37 % 101).alias("v"))
    got = running_max_before(df, "seq", "v", "m", bucket_width=64)
    want = df.withColumn("w", F.max("v").over(Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)))
    assert got.join(want, "seq").where(~F.col("m").eqNullSafe(F.col("w"))).count() == 0


def test_running_sum_matches_window_with_a_hot_key(spark):
    from hopledger.functions.ordering import running_sum
    # Key 0 holds most rows, as a very busy contract would.
    df = spark.range(1, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit(0)).otherwise(F.col("id") % 13).alias("k"),
        F.col("id").alias("seq"), (F.col("id") * 31 % 17 - 8).alias("v"))
    got = running_sum(df, ["k"], "seq", "v", "r", bucket_width=50).select("k", "seq", "r")
    want = df.withColumn("w", F.sum("v").over(
        Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    assert got.join(want, ["k", "seq"]).where(F.col("r") != F.col("w")).count() == 0
    excl = running_sum(df, ["k"], "seq", "v", "r", bucket_width=50, inclusive=False).select("k", "seq", "r")
    assert excl.join(want, ["k", "seq"]).where(F.col("r") != F.col("w") - F.col("v")).count() == 0


def test_update_by_key_and_upsert(spark):
    from hopledger.operators.maintenance import update_by_key, upsert
    table = spark.createDataFrame([(1, "a", True), (2, "b", False), (3, "c", None)], "id long, v string, f boolean")
    changes = spark.createDataFrame([(2, True), (3, None), (9, True)], "id long, f boolean")
    got = sorted(tuple(r) for r in update_by_key(table, changes, ["id"], ["f"]).collect())
    assert got == [(1, "a", True, False), (2, "b", True, True), (3, "c", None, False)]
    stock_rows = spark.createDataFrame([(1, 1, D("5")), (1, 2, D("1"))], "w long, b long, q decimal(12,3)")
    moves = spark.createDataFrame([(1, 1, D("2")), (1, 1, D("3")), (2, 7, D("4"))], "w long, b long, q decimal(12,3)")
    got = sorted(tuple(r) for r in upsert(stock_rows, moves, ["w", "b"], "q").collect())
    assert got == [(1, 1, D("10.000")), (1, 2, D("1.000")), (2, 7, D("4.000"))]


def test_document_totals_convert_the_total(spark):
    lines = spark.createDataFrame([(1, D("3"), D("0.335"), D("90.0000")), (1, D("1"), D("0.335"), D("90.0000"))],
                                  "doc long, quantity decimal(12,3), price decimal(12,3), rate decimal(10,4)")
    r = pricing.document_totals(lines, "doc", "price", "rate").collect()[0]
    assert r.total == D("1.34") and r.total_converted == D("120.60")


def test_receipt_total_is_converted_before_any_rounding(spark):
    day = dt.date(2026, 1, 1)
    ii = spark.createDataFrame([(1, 1, 1, day, 1, D("196.041"), D("4.94"), D("1.00"), 1)], SCHEMAS["invoice_item"])
    pc = spark.createDataFrame([(1, 1, 1, day, D("1.00"), D("97.3277"), False, False, [], [])], SCHEMAS["purchase_contract"])
    assert pricing.receipt_totals(ii, pc).collect()[0].total_rub == D("94256.29")
