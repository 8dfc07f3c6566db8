"""Writes, purge, cascading delete, routing, sketches, forecast and the full load."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hopledger.operators import forecast, maintenance, routing, sketches
from hopledger.sources import snapshot
from hopledger.sources.schemas import SCHEMAS
from hopledger.sources.tables import SchemaMismatch, load
from tests import seed


def _new_dir(name):
    return os.path.join(tempfile.mkdtemp(prefix="hopledger-test-"), name)


def test_typed_read_fails_on_retyped_column(spark):
    path = _new_dir("tbl")
    os.makedirs(path)
    bad = spark.createDataFrame([(1, "x")], "document_id string, contract_id string")
    bad.write.parquet(os.path.join(path, "transfer_document_item.parquet"))
    with pytest.raises(SchemaMismatch):
        load(spark, path, "transfer_document_item")


@pytest.mark.parametrize("bad_file", ["a.parquet", "z.parquet"])
@pytest.mark.parametrize("fault", ["missing", "retyped"])
def test_typed_read_checks_every_file(spark, sf_small, bad_file, fault):
    whole = pq.read_table(os.path.join(sf_small, "transfer_document_item.parquet")).slice(0, 5)
    if fault == "missing":
        bad = whole.drop_columns(["actual_price"])
    else:
        at = whole.column_names.index("actual_price")
        bad = whole.set_column(at, "actual_price", whole["actual_price"].cast("string"))
    root = _new_dir("tables")
    table = os.path.join(root, "transfer_document_item.parquet")
    os.makedirs(table)
    pq.write_table(whole, os.path.join(table, "k.parquet"))
    assert load(spark, root, "transfer_document_item").count() == 5
    pq.write_table(whole, os.path.join(table, "m.parquet"))
    assert load(spark, root, "transfer_document_item").count() == 10
    pq.write_table(bad, os.path.join(table, bad_file))
    with pytest.raises(SchemaMismatch, match="actual_price"):
        load(spark, root, "transfer_document_item")


def test_append_is_idempotent(spark):
    path = _new_dir("posted")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "seq long, v string")
    assert snapshot.append_new(spark, rows, path, ["seq"]) == 2
    more = spark.createDataFrame([(2, "b"), (3, "c")], "seq long, v string")
    assert snapshot.append_new(spark, more, path, ["seq"]) == 1
    assert snapshot.append_new(spark, more, path, ["seq"]) == 0
    assert sorted(r.seq for r in spark.read.parquet(path).collect()) == [1, 2, 3]


def test_month_layout_round_trip(spark, sf_mid):
    tdi = load(spark, sf_mid, "transfer_document_item")
    path = _new_dir("by_month")
    snapshot.write_by_month(tdi, "transfer_date", path, ["document_id"], partitions=5)
    back = spark.read.parquet(path).drop("month")
    assert back.count() == tdi.count()
    assert back.exceptAll(tdi.select(*back.columns)).count() == 0
    assert len([p for p in os.listdir(path) if p.startswith("month=")]) == \
        tdi.select(F.trunc("transfer_date", "month")).distinct().count()


def test_snapshot_refuses_existing_folder_and_publishes_last(spark):
    root = _new_dir("snap")
    df = spark.createDataFrame([(1,)], "a int")
    snapshot.write_snapshot(spark, {"t": df}, root)
    assert snapshot.read_snapshot(spark, root, "t").count() == 1
    with pytest.raises(FileExistsError):
        snapshot.write_snapshot(spark, {"t": df}, root)


def test_purge_counts_and_orphans(spark):
    d = dt.date(2026, 1, 1)
    tables = {
        "delivery_contract": spark.createDataFrame(
            [(5, 1, 1, d, None, False, False, []), (2000, 1, 1, d, None, False, False, [])],
            SCHEMAS["delivery_contract"]),
        "delivery_plan_item": spark.createDataFrame(
            [(1, 5, 1, D("1"), None, False), (2, 2000, 1, D("1"), None, False),
             (2001, 5, 1, D("1"), None, False)], SCHEMAS["delivery_plan_item"]),
        "incoming_payment": spark.createDataFrame(
            [(1, 5, 1, None, D("1"), d, [1]), (2, 5, 1, None, D("1"), d, [1, 2001])], SCHEMAS["incoming_payment"]),
    }
    summary, kept = maintenance.purge_above_threshold(tables, 1000)
    got = {r.table_name: (r.deleted, r.kept, r.orphans) for r in summary.collect()}
    assert got == {"delivery_contract": (1, 1, 0), "delivery_plan_item": (1, 2, 1), "incoming_payment": (0, 2, 1)}


def test_cascade_delete(spark):
    t = seed.tables(spark)
    d = dt.date(2026, 3, 1)
    dc = t["delivery_contract"].unionByName(spark.createDataFrame(
        [(7, 2, 1, d, dt.date(2026, 2, 1), False, False, [])], SCHEMAS["delivery_contract"]))
    dpi = t["delivery_plan_item"].unionByName(spark.createDataFrame(
        [(9, 7, 1, D("1"), None, False), (10, 7, 1, D("1"), None, False)], SCHEMAS["delivery_plan_item"]))
    req = spark.createDataFrame([(1,), (7,)], "contract_id long")
    decisions, after = maintenance.cascade_delete_contracts(dc, dpi, t["incoming_payment"],
                                                            t["transfer_document_item"], req)
    got = {r.contract_id: (r.deleted, r.blocked_by, r.plan_items_deleted) for r in decisions.collect()}
    assert got == {1: (False, "incoming_payment", 0), 7: (True, None, 2)}
    assert after["delivery_plan_item"].count() == 2 and after["delivery_contract"].count() == 1


def test_nearest_warehouse_matches_brute_force(spark, sf_mid):
    v, b = load(spark, sf_mid, "venue"), load(spark, sf_mid, "brewery")
    w, s = load(spark, sf_mid, "warehouse"), load(spark, sf_mid, "warehouse_stock")
    got = {(r.party, r.party_id): (r.warehouse_id, r.nearest_any_id)
           for r in routing.nearest_warehouse(v, b, w, s).collect()}
    rooms = {r.id: r for r in routing.warehouse_room(w, s).collect()}

    def dist(a, c):
        p1, p2 = math.radians(float(a[0])), math.radians(float(c[0]))
        dl = math.radians(float(c[1]) - float(a[1]))
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))
    for party, df in (("venue", v), ("brewery", b)):
        for r in df.collect():
            if r.latitude is None or r.longitude is None:
                continue
            ds = sorted((dist((r.latitude, r.longitude), (x.latitude, x.longitude)), x.id, x.full)
                        for x in rooms.values())
            free = [i for _, i, full in ds if not full]
            assert got[(party, r.id)] == (free[0] if free else None, ds[0][1])


def test_widening_search_equals_one_wide_search(spark):
    # Made-up places, some at the poles and the date line, and a far one.
    places = [(i, float((i * 37) % 181 - 90), float((i * 101) % 361 - 180)) for i in range(60)]
    parties = spark.createDataFrame([(i, lat / 2 + 1, -lon) for i, lat, lon in places] + [(99, 90.0, 0.0), (98, 0.0, 180.0)],
                                    "party_id long, latitude double, longitude double")
    warehouses = spark.createDataFrame(places + [(100, 0.0, -180.0), (101, 0.0, 180.0)], "id long, latitude double, longitude double")
    near, wide = (sorted(map(tuple, routing.nearest(parties, ["party_id"], warehouses, side).collect())) for side in (0.05, 4.0))
    assert near == wide and len(near) == 62


def test_allocation_spills_to_next_warehouse(spark):
    d = dt.date(2026, 1, 1)
    brewery = spark.createDataFrame([(1, "B", "DE", None, D("0"), D("0"), None)], SCHEMAS["brewery"])
    wh = spark.createDataFrame([
        (1, "W1", "C", D("0"), D("1"), D("100"), None, "M", None),
        (2, "W2", "C", D("0"), D("2"), D("1000"), None, "M", None),
    ], SCHEMAS["warehouse"])
    st = spark.createDataFrame([(1, 1, D("40"))], SCHEMAS["warehouse_stock"])
    pc = spark.createDataFrame([
        (1, 1, 1, d, D("1"), D("1"), False, False, [(1, D("50"), D("1"))], []),
        (2, 1, 1, d, D("1"), D("1"), False, False, [(1, D("30"), D("1"))], []),
    ], SCHEMAS["purchase_contract"])
    rows = routing.allocate_receipts_to_warehouses(pc, brewery, wh, st).collect()
    got = sorted((r.contract_id, r.warehouse_id, r.quantity) for r in rows)
    assert got == [(1, 1, D("50.000")), (2, 1, D("10.000")), (2, 2, D("20.000"))]


def test_sketches_within_tolerance(spark, sf_mid):
    tdi, dc = load(spark, sf_mid, "transfer_document_item"), load(spark, sf_mid, "delivery_contract")
    lines = tdi.distinct().join(dc.select(F.col("id").alias("contract_id"), "venue_id"), "contract_id")
    exact = lines.groupBy(F.trunc("transfer_date", "month").alias("month")).agg(
        F.countDistinct("venue_id").alias("x"))
    est = sketches.approx_active_venues(tdi, dc).join(exact, "month")
    assert est.where(F.abs(F.col("active_venues") - F.col("x")) > 0.02 * F.col("x")).count() == 0
    q = sketches.shipment_price_quantiles(tdi).collect()
    assert all(r.p50 <= r.p90 for r in q)


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid"])
def test_forecast_beats_repeating_the_last_month(spark, request, folder):
    data = request.getfixturevalue(folder)
    tdi, beer, dpi, dc = (load(spark, data, n) for n in ("transfer_document_item", "beer", "delivery_plan_item", "delivery_contract"))
    fc = forecast.demand_forecast(tdi, beer, dpi, dc, "2026-06-01", 30).cache()
    assert fc.count() == 30 * beer.count() and fc.where(~(F.col("forecast_units") >= 0)).isEmpty()
    daily = forecast.daily_units(tdi)
    may = daily.where(F.col("day").between("2026-05-01", "2026-05-31")).groupBy("beer_id").agg((F.sum("units") / 31).alias("naive"))
    j = fc.join(may, "beer_id", "left").join(daily, ["beer_id", "day"], "left").fillna(0.0, ["naive", "units"])
    squares = j.agg(*(F.sum((F.col(c) - F.col("units")) ** 2) for c in ("forecast_units", "naive"))).first()
    totals = j.groupBy("beer_id").agg(*(F.sum(c).alias(c) for c in ("forecast_units", "naive", "units")))
    t = totals.agg(*(F.sum(F.abs(F.col(c) - F.col("units"))) for c in ("forecast_units", "naive")), F.sum("units")).first()
    assert squares[0] < squares[1]
    assert t[0] < t[2] and t[0] <= 0.6 * t[1]
    # later shipments and contracts change nothing
    known = forecast.demand_forecast(tdi.where("transfer_date < '2026-06-01'"), beer, dpi, dc.where("start_date < '2026-06-01'"), "2026-06-01", 30)
    assert fc.join(known.withColumnRenamed("forecast_units", "again"), ["beer_id", "day"]).where(F.abs(F.col("again") - F.col("forecast_units")) > 1e-6).isEmpty()
