"""Runnable streams: start, run until the available input is processed, and
return the current output. Progress and state live under ``work_dir``, so a
second call with the same folder resumes where the first stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hopledger.streaming import rules, tables
from hopledger.streaming.common import current_rows, read_stream, read_versions, run_to_end, write_version

# Columns of the sales-gap report, for a stream that has seen no sales yet.
GAPS_SCHEMA = ("venue_id bigint, venue_name string, sales_rub decimal(38,2), qty_sold decimal(38,3), "
               "had_gap string")


def _start(df: DataFrame, work_dir: str, name: str, **kw):
    writer = df.writeStream.option("checkpointLocation", f"{work_dir}/{name}/_checkpoint") \
        .trigger(availableNow=True)
    for k, v in kw.items():
        writer = getattr(writer, k)(v)
    return writer


def run_admit_receipt_lines(spark: SparkSession, source: str, pc: DataFrame, work_dir: str,
                            files_per_batch: int | None = None) -> DataFrame:
    decisions = rules.admit_receipt_lines_stream(
        read_stream(spark, "invoice_item", source, files_per_batch), pc)
    out = f"{work_dir}/admit_receipt_lines/decisions"
    q = _start(decisions, work_dir, "admit_receipt_lines", outputMode="append", format="parquet") \
        .start(out)
    run_to_end(q)
    return spark.read.parquet(out)


def run_settle_payments(spark: SparkSession, source: str, pc: DataFrame, work_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Settlement decisions, plus ``paid_flags``: each contract once, with the
    payment that made it paid, written in the batch where that happened."""
    decisions = rules.settle_payments_stream(
        read_stream(spark, "outgoing_payment", source, files_per_batch), pc)
    out = f"{work_dir}/settle_payments/decisions"
    flags = f"{work_dir}/settle_payments/paid_flags"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_version(batch, out, batch_id)
        write_version(batch.where(F.col("accepted") & F.col("contract_paid")).select(
            "contract_id", "seq", F.lit(True).alias("is_paid")), flags, batch_id)
        batch.unpersist()
    q = _start(decisions, work_dir, "settle_payments", outputMode="append").foreachBatch(sink).start()
    run_to_end(q)
    try:
        return read_versions(spark, out).drop("_batch")
    except AnalysisException:
        return spark.createDataFrame([], rules.PAYMENT_DECISION)


def run_daily_shipments(spark: SparkSession, source: str, work_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    agg = tables.daily_shipments(read_stream(spark, "transfer_document_item", source, files_per_batch))
    out = f"{work_dir}/daily_shipments/table"
    q = _start(agg, work_dir, "daily_shipments", outputMode="update") \
        .foreachBatch(tables.upsert_sink(out)).start()
    run_to_end(q)
    return current_rows(spark, out, tables.DAILY_KEY)


def run_stock_ledger(spark: SparkSession, receipts_source: str, shipments_source: str, work_dir: str,
                     files_per_batch: int | None = None) -> DataFrame:
    moves = tables.movements_stream(
        read_stream(spark, "invoice_item", receipts_source, files_per_batch),
        read_stream(spark, "transfer_document_item", shipments_source, files_per_batch))
    out = f"{work_dir}/stock_ledger/table"
    sink = tables.ledger_sink(spark, f"{work_dir}/stock_ledger/accumulated", out)
    q = _start(moves, work_dir, "stock_ledger", outputMode="append").foreachBatch(sink).start()
    run_to_end(q)
    return current_rows(spark, out, ["warehouse_id", "beer_id"])


def run_sales_gaps(spark: SparkSession, source: str, venue: DataFrame, dc: DataFrame, work_dir: str,
                   since="2026-01-01", gap_days: int = 90, files_per_batch: int | None = None) -> DataFrame:
    lines = read_stream(spark, "transfer_document_item", source, files_per_batch)
    out = f"{work_dir}/sales_gaps/table"
    sink = tables.sales_gaps_sink(spark, venue, dc, f"{work_dir}/sales_gaps/accumulated", out,
                                  since, gap_days)
    q = _start(lines, work_dir, "sales_gaps", outputMode="append").foreachBatch(sink).start()
    run_to_end(q)
    try:
        return current_rows(spark, out, ["venue_id"])
    except AnalysisException:
        return spark.createDataFrame([], GAPS_SCHEMA)
