"""Streams that keep a keyed output table current: daily shipment totals,
the stock ledger and the sales-gap report.

Daily totals are a streaming aggregate whose updated keys are upserted each
micro-batch. The ledger and the gap report depend on the order of all rows
of a key, so a late, back-dated row can change earlier results: each
micro-batch appends its rows to an accumulated table and recomputes only the
keys it touched with the batch job, which keeps them exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopledger.functions.dates import date_lit
from hopledger.functions.money import cents, qty
from hopledger.operators import reports, stock
from hopledger.sources.schemas import SCHEMAS
from hopledger.streaming.common import append_days, current_rows, read_days, upsert

DAILY_KEY = ["transfer_date", "beer_id"]


def daily_shipments(lines: DataFrame) -> DataFrame:
    """Streaming aggregate of distinct shipment lines per day and product."""
    return lines.dropDuplicates().groupBy(*DAILY_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("qty"),
        F.sum(F.col("quantity") * F.col("actual_price")).alias("revenue"),
    ).select(
        *DAILY_KEY, F.col("lines").cast("bigint").alias("lines"), qty("qty").alias("qty"),
        cents(F.coalesce(F.col("revenue"), F.lit(0))).alias("revenue_rub"),
    )


def upsert_sink(out_path: str):
    """A ``foreachBatch`` function writing each batch's updated keys as a version."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, out_path, DAILY_KEY, batch_id)
    return sink


def ledger_sink(spark: SparkSession, acc_path: str, out_path: str):
    """``foreachBatch`` for the stock ledger.

    Raw rows are kept per feed, by month in day order. For the
    (pair, day) combinations a batch touches, only those days are
    read back to recompute their chunk summaries; balances of the touched
    pairs are then rebuilt from the chunk summaries, which hold one small row
    per chunk instead of every movement.
    """
    chunks_path = f"{acc_path}/chunks"

    def sink(batch: DataFrame, batch_id: int) -> None:
        parts = {
            "invoice_item": ("invoice_date", batch.where(F.col("_feed") == "invoice_item")),
            "transfer_document_item": ("transfer_date", batch.where(F.col("_feed") == "transfer_document_item")),
        }
        touched = batch.select("warehouse_id", "beer_id",
                               F.coalesce("invoice_date", "transfer_date").alias("day")).distinct()
        days = [r.day for r in touched.select("day").distinct().collect()]
        kept = {}
        for table, (day_col, rows) in parts.items():
            path = f"{acc_path}/{table}"
            append_days(rows.select(*SCHEMAS[table].fieldNames()), path, day_col, batch_id)
            kept[table] = read_days(spark, table, path, day_col, days)
        # tasks grow in number with what is read, not in size
        tasks = stock.reading_tasks(*kept.values())
        history = {}
        for table, (day_col, _) in parts.items():
            key = [*stock.PAIR, day_col]
            sides = kept[table], touched.withColumnRenamed("day", day_col)
            hist, wanted = (side.repartition(tasks, *key) for side in sides) if tasks else sides
            history[table] = hist.join(wanted, key, "left_semi").select(kept[table].columns)
        chunks = stock.chunk_summaries(stock.movements(history["invoice_item"], history["transfer_document_item"], tasks))
        upsert(chunks, chunks_path, stock.CHUNK, batch_id)
        pairs = touched.select("warehouse_id", "beer_id").distinct()
        current = current_rows(spark, chunks_path, stock.CHUNK, lambda rows: stock.by_pair(rows, stock.reading_tasks(rows))) \
            .join(pairs, ["warehouse_id", "beer_id"], "left_semi")
        upsert(stock.balances_from_chunks(current), out_path, stock.PAIR, batch_id)
    return sink


def movements_stream(receipts: DataFrame, shipments: DataFrame) -> DataFrame:
    """Both feeds as one stream: every column of both, tagged with its feed."""
    cols = sorted(set(SCHEMAS["invoice_item"].fieldNames()) | set(SCHEMAS["transfer_document_item"].fieldNames()))
    types = {f.name: f.dataType for s in ("invoice_item", "transfer_document_item") for f in SCHEMAS[s]}

    def widen(df: DataFrame, feed: str) -> DataFrame:
        return df.select(F.lit(feed).alias("_feed"), *[
            (F.col(c) if c in df.columns else F.lit(None).cast(types[c])).alias(c) for c in cols])
    return widen(receipts, "invoice_item").unionByName(widen(shipments, "transfer_document_item"))


def sales_gaps_sink(spark: SparkSession, venue: DataFrame, dc: DataFrame, acc_path: str, out_path: str,
                    since, gap_days: int):
    """``foreachBatch`` for the sales-gap report.

    Raw lines are kept by month in day order. For the venue-days a
    batch touches, only those days are read back to recompute the
    venue-day sums; the report rows of the touched venues are then rebuilt
    from the venue-day table, one small row per venue and sale day.
    """
    contracts = dc.select(F.col("id").alias("contract_id"), "venue_id")
    lines_path, days_path = f"{acc_path}/transfer_document_item", f"{acc_path}/venue_days"

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_days(batch.select(*SCHEMAS["transfer_document_item"].fieldNames()), lines_path, "transfer_date", batch_id)
        touched = batch.where(F.col("transfer_date") >= date_lit(since)).join(contracts, "contract_id") \
            .select("venue_id", F.col("transfer_date").alias("sale_day")).distinct()
        days = [r.sale_day for r in touched.select("sale_day").distinct().collect()]
        if days:
            hist = read_days(spark, "transfer_document_item", lines_path, "transfer_date", days)
            their = contracts.join(touched.select("venue_id").distinct(), "venue_id", "left_semi")
            hist = hist.join(their.select("contract_id"), "contract_id", "left_semi")
            fresh = reports.venue_sale_days(dc, hist, since).join(touched, ["venue_id", "sale_day"], "left_semi")
            upsert(fresh, days_path, ["venue_id", "sale_day"], batch_id)
        venues = touched.select("venue_id").distinct()
        if days:
            current = current_rows(spark, days_path, ["venue_id", "sale_day"]) \
                .join(venues, "venue_id", "left_semi")
            upsert(reports.gaps_from_days(venue, current, gap_days), out_path, ["venue_id"], batch_id)
    return sink
