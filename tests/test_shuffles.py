"""Jobs that use rows several times shuffle them once: what they hand on is read back, not computed again."""

from __future__ import annotations

from hopledger import jobs
from hopledger.operators import routing, shipments
from hopledger.plans import cycles, normalised
from hopledger.sources.schemas import TABLES


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_cycle_computes_contract_states_once(spark, sf_small):
    names = ("delivery_contract", "delivery_plan_item", "incoming_payment", "transfer_document_item", "warehouse_stock")
    out = cycles.sales_cycle(*(jobs.load(spark, sf_small, name) for name in names))
    assert "Exchange" not in plan_of(out["contracts"])
    assert all("transfer_document_item" not in plan_of(df) for df in out.values())


def test_shipment_lines_are_read_once_to_be_posted(spark, sf_small):
    names = ("transfer_document_item", "delivery_plan_item", "incoming_payment")
    posted = shipments.post_shipments(*(jobs.load(spark, sf_small, name) for name in names))
    assert plan_of(posted).count("transfer_document_item.parquet") == 1


def test_statement_adds_up_monthly_changes_once(spark, sf_small):
    assert "transfer_document_item" not in plan_of(jobs.financial_position_by_month(spark, sf_small))


def test_a_round_of_the_allocation_takes_few_jobs(spark):
    # Five warehouses in a row that each hold one of five contracts, so five rounds.
    warehouses = spark.range(5).selectExpr("id", "0.0d as latitude", "double(id) as longitude", "10 as capacity")
    contracts = spark.range(5).selectExpr("id", "1L as brewery_id", "date'2026-01-01' as contract_date", "array(struct(10 as quantity)) as items")
    brewery = spark.sql("select 1L as id, 0.0d as latitude, 0.0d as longitude")
    jobs_run = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    before = jobs_run()
    routed = routing.allocate_receipts_to_warehouses(contracts, brewery, warehouses, spark.sql("select 0L as warehouse_id, 0 as quantity"))
    taken = jobs_run() - before
    assert sorted((r.contract_id, r["rank"], r.warehouse_id) for r in routed.collect()) == [(n, n + 1, n) for n in range(5)]
    assert taken <= 5 * 16, taken


def test_lines_are_only_matched_with_lost_values(spark, sf_small):
    name = "transfer_document_item"
    tables = {table: jobs.load(spark, sf_small, table) for table in TABLES}
    kept = tables | {"delivery_plan_item": tables["delivery_plan_item"].where("id % 100 > 0")}
    lost = normalised.lost_values(spark, {name: tables[name]}, kept)
    plan = plan_of(normalised.lost_references(name, tables[name], lost))
    assert (name, "plan_item_id") in lost and (name, "warehouse_id") not in lost
    assert plan.count("HashJoin") == len(lost) and "Exchange hashpartitioning" not in plan
