"""Each stream, fed in several files and restarted midway, ends equal to its
batch job on the whole table."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from hopledger import jobs
from hopledger.operators import admission, reports
from hopledger.sources.tables import load
from hopledger.streaming import jobs as streams
from hopledger.streaming.common import current_rows, upsert
from tests.helpers import assert_same_rows, spark_rows


def _land(data_dir: str, table: str, order: str, parts: int, landing: str, only=None):
    """Copy a table into ``parts`` files in ``order`` order, oldest first."""
    t = pq.read_table(os.path.join(data_dir, f"{table}.parquet")).sort_by(order)
    n = t.num_rows
    step = (n + parts - 1) // parts
    idx = list(range(parts)) if only is None else only
    for i in idx:
        path = os.path.join(landing, f"{table}-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        os.utime(path, (time.time() + i, time.time() + i))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="hopledger-stream-")


def _two_phase(run, land, parts):
    land(list(range(parts // 2)))
    run()
    land(list(range(parts // 2, parts)))
    return run()


def test_admit_stream_equals_batch(spark, sf_mid, work):
    landing = os.path.join(work, "in")
    os.makedirs(landing)
    pc = load(spark, sf_mid, "purchase_contract")

    def run():
        return streams.run_admit_receipt_lines(spark, landing, pc, work, files_per_batch=1)
    got = _two_phase(run, lambda ix: _land(sf_mid, "invoice_item", "seq", 6, landing, ix), 6)
    want = admission.admit_receipt_lines(load(spark, sf_mid, "invoice_item"), pc)
    cols = ["seq", "accepted", "reason", "accepted_total"]
    assert_same_rows(spark_rows(got.select(*cols)), spark_rows(want.select(*cols)))


def test_settle_stream_equals_batch(spark, odd_dir, work):
    landing = os.path.join(work, "in")
    os.makedirs(landing)
    pc = load(spark, odd_dir, "purchase_contract")

    def run():
        return streams.run_settle_payments(spark, landing, pc, work, files_per_batch=2)
    got = _two_phase(run, lambda ix: _land(odd_dir, "outgoing_payment", "seq", 6, landing, ix), 6)
    want = admission.settle_payments(load(spark, odd_dir, "outgoing_payment"), pc)
    cols = ["seq", "accepted", "reason", "paid_after", "contract_paid"]
    assert_same_rows(spark_rows(got.select(*cols)), spark_rows(want.select(*cols)))


def test_merged_versions_read_as_the_latest_rows(spark, work):
    table = os.path.join(work, "table")
    for batch in range(5):
        rows = spark.createDataFrame([(batch % 3, batch), (9, batch)], "k long, v long")
        for _ in range(2):  # a batch run again after a failure
            upsert(rows, table, ["k"], batch, merge_every=2)
        latest = {b % 3: b for b in range(batch + 1)} | {9: batch}
        assert {r.k: r.v for r in current_rows(spark, table, ["k"]).collect()} == latest
    assert sorted(n for n in os.listdir(table) if n.startswith("merged-")) == ["merged-1", "merged-3"]


def test_stream_job_resumes_in_its_folder(spark, sf_small, work):
    first = spark_rows(jobs.admit_receipt_lines_stream(spark, sf_small, work))
    again = spark_rows(jobs.admit_receipt_lines_stream(spark, sf_small, work))
    assert first
    assert_same_rows(again, first)


def test_daily_and_gaps_streams_equal_batch(spark, odd_dir, work):
    landing = os.path.join(work, "in")
    os.makedirs(landing)
    venue, dc = load(spark, odd_dir, "venue"), load(spark, odd_dir, "delivery_contract")

    def land(ix):
        t = pq.read_table(os.path.join(odd_dir, "transfer_document_item.parquet")).sort_by(
            [("transfer_date", "descending")])
        step = (t.num_rows + 3) // 4
        for i in ix:
            pq.write_table(t.slice(i * step, step), os.path.join(landing, f"s-{i}.parquet"))
    land([0, 1])
    streams.run_daily_shipments(spark, landing, os.path.join(work, "d"), files_per_batch=1)
    streams.run_sales_gaps(spark, landing, venue, dc, os.path.join(work, "g"), files_per_batch=1)
    land([2, 3])
    daily = streams.run_daily_shipments(spark, landing, os.path.join(work, "d"), files_per_batch=1)
    gaps = streams.run_sales_gaps(spark, landing, venue, dc, os.path.join(work, "g"), files_per_batch=1)

    tdi = load(spark, odd_dir, "transfer_document_item")
    want_gaps = reports.customer_sales_gaps(venue, dc, tdi, "2026-01-01", 90)
    assert_same_rows(spark_rows(gaps), spark_rows(want_gaps))
    from pyspark.sql import functions as F
    from hopledger.functions.money import cents
    want_daily = tdi.distinct().groupBy("transfer_date", "beer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("decimal(38,3)").alias("qty"),
        cents(F.coalesce(F.sum(F.col("quantity") * F.col("actual_price")), F.lit(0))).alias("revenue_rub"))
    assert_same_rows(spark_rows(daily), spark_rows(want_daily))


def test_paid_flags_emitted_once_per_contract(spark, sf_mid, work):
    landing = os.path.join(work, "in")
    os.makedirs(landing)
    _land(sf_mid, "outgoing_payment", "seq", 3, landing)
    pc = load(spark, sf_mid, "purchase_contract")
    decisions = streams.run_settle_payments(spark, landing, pc, work, files_per_batch=1)
    flags = spark.read.option("basePath", f"{work}/settle_payments/paid_flags") \
        .parquet(f"{work}/settle_payments/paid_flags/_batch=*")
    paid = decisions.where("accepted AND contract_paid").select("contract_id").distinct().count()
    assert flags.count() == paid == flags.select("contract_id").distinct().count()
