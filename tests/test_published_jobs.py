"""Jobs that change tables write them: the written tables hold what the job returned."""

from __future__ import annotations

import glob
import os

from hopledger import jobs
from hopledger.session import checkpoint_root


def newest(spark, purpose: str, name: str, part: str = ""):
    """The last written table of that purpose, or one of its parts."""
    root = checkpoint_root(spark).removeprefix("file:")
    found = sorted(glob.glob(f"{root}/{purpose}-*/{name}.parquet"), key=os.path.getmtime)
    return spark.read.parquet(f"{found[-1]}/{part}")


def test_settled_payments_are_written(spark, sf_small):
    decided = jobs.settle_payments(spark, sf_small)
    assert newest(spark, "payments", "decisions", "accepted=true").count() == decided.where("accepted").count() > 0
    written = newest(spark, "payments", "decisions")  # an outcome that no row has leaves no folder
    assert written.where("not accepted").count() == decided.where("not accepted").count()
    assert written.where("not accepted and reason is null").isEmpty()
    paid = decided.where("contract_paid").select("contract_id").distinct()
    contracts = newest(spark, "purchase_contract", "purchase_contract")
    assert contracts.columns == jobs.load(spark, sf_small, "purchase_contract").columns
    assert contracts.join(paid, contracts["id"] == paid["contract_id"]).where("not is_paid").isEmpty()


def test_audit_writes_valid_and_quarantined_rows(spark, sf_small):
    summary = {row.table_name: row for row in jobs.integrity_audit(spark, sf_small).collect()}
    for name in ("beer", "transfer_document_item"):
        assert newest(spark, "integrity-audit", f"{name}_valid").count() == summary[name].valid
        bad = newest(spark, "integrity-audit", f"{name}_quarantined")
        assert bad.count() == summary[name].quarantined and bad.where("size(reasons) = 0").isEmpty()
    assert newest(spark, "integrity-audit", "violations").count() > 0


def test_delivery_plans_get_fresh_ids(spark, sf_small):
    planned = jobs.plan_deliveries(spark, sf_small).count()
    written = newest(spark, "delivery-plans", "planned")
    known = jobs.load(spark, sf_small, "delivery_plan_item").agg({"id": "max"}).first()[0]
    assert written.count() == planned == written.where(f"id > {known}").select("id").distinct().count()
