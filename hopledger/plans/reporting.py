"""The management report run: the five reports for one report date, each
saved as its own table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopledger.functions.dates import as_date
from hopledger.operators import reports

REPORT_NAMES = ("sales_stock_cover", "product_profitability", "payables_calendar",
                "product_supply_profile", "customer_sales_gaps")


def build_reports(t: dict[str, DataFrame], since, as_of) -> dict[str, DataFrame]:
    return {
        "sales_stock_cover": reports.sales_stock_cover(
            t["beer"], t["transfer_document_item"], t["warehouse_stock"], since, as_of),
        "product_profitability": reports.product_profitability(
            t["beer"], t["invoice_item"], t["transfer_document_item"]),
        "payables_calendar": reports.payables_calendar(
            t["brewery"], t["purchase_contract"], t["outgoing_payment"], as_of),
        "product_supply_profile": reports.product_supply_profile(
            t["beer"], t["warehouse_stock"], t["delivery_contract"], t["invoice_item"]),
        "customer_sales_gaps": reports.customer_sales_gaps(
            t["venue"], t["delivery_contract"], t["transfer_document_item"], since, 90),
    }


def report_run(spark: SparkSession, tables: dict[str, DataFrame], out_root: str,
               since="2026-01-01", as_of="2026-06-30") -> DataFrame:
    """Write each report under ``out_root/<name>/as_of=<date>`` and return the
    number of rows per report. ``position`` rises in the report's own order."""
    day = as_date(as_of).isoformat()
    counts = []
    for name, df in build_reports(tables, since, as_of).items():
        path = f"{out_root.rstrip('/')}/{name}/as_of={day}"
        df.withColumn("position", F.monotonically_increasing_id()).write.mode("errorifexists").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "report_name string, rows bigint")
