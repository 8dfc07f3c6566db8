"""Results do not depend on how many shuffle partitions a session uses."""

from __future__ import annotations

import pytest

from hopledger import jobs
from tests.helpers import spark_rows


@pytest.mark.parametrize("name", ["customer_sales_gaps", "admit_receipt_lines", "settle_payments",
                                  "stock_ledger_balance", "assign_payment_ids", "late_arrivals"])
def test_same_rows_for_any_shuffle_partitioning(spark, sf_mid, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(spark_rows(getattr(jobs, name)(spark, sf_mid)), key=str))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
