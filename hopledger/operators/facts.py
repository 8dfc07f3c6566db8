"""Clean views of the fact tables shared by many jobs.

Feeds may deliver the same row twice. Where the tables promise that rows equal
in a key are copies, repeats are dropped by that key (a narrow shuffle);
otherwise by all columns. Contract line lists are flattened here once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shipment_lines(tdi: DataFrame, repeats: bool = True) -> DataFrame:
    """Distinct shipment lines; exact repeats count once. Without ``repeats``, ``tdi`` is known to hold none."""
    return tdi.distinct() if repeats else tdi


def receipt_lines(ii: DataFrame) -> DataFrame:
    """Distinct receipt lines. Lines equal in ``seq`` are copies of one arrival."""
    return ii.dropDuplicates(["seq"])


def supplier_payments(op: DataFrame) -> DataFrame:
    """Distinct supplier payments. Rows equal in ``id`` are copies."""
    return op.dropDuplicates(["id"])


def purchase_items(pc: DataFrame) -> DataFrame:
    """One row per purchase-contract list element, with its 1-based position."""
    return pc.select(
        F.col("id").alias("contract_id"),
        F.posexplode("items").alias("pos", "item"),
    ).select(
        "contract_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.col("item.beer_id").alias("beer_id"),
        F.col("item.quantity").alias("quantity"),
        F.col("item.price_usd").alias("price_usd"),
    )


def first_purchase_items(pc: DataFrame) -> DataFrame:
    """The first list element per contract and product: the line that sets the
    ordered quantity and the agreed price."""
    items = purchase_items(pc)
    return (
        items.groupBy("contract_id", "beer_id")
        .agg(F.min_by(F.struct("quantity", "price_usd", "line_no"), F.col("line_no")).alias("f"))
        .select(
            "contract_id", "beer_id",
            F.col("f.quantity").alias("ordered"),
            F.col("f.price_usd").alias("price_usd"),
            F.col("f.line_no").alias("line_no"),
        )
    )


def instalments(pc: DataFrame) -> DataFrame:
    """One row per payment-plan element, with the contract's rate and supplier."""
    return pc.select(
        F.col("id").alias("contract_id"), "brewery_id", "exchange_rate",
        F.explode("payment_plan").alias("p"),
    ).select(
        F.col("p.id").alias("instalment_id"),
        "contract_id", "brewery_id", "exchange_rate",
        F.col("p.due_date").alias("due_date"),
        F.col("p.amount_usd").alias("amount_usd"),
    )


def sales_items(dc: DataFrame) -> DataFrame:
    """One row per sales-contract list element, with its 1-based position."""
    return dc.select(
        F.col("id").alias("contract_id"), "venue_id", "start_date",
        F.posexplode("items").alias("pos", "item"),
    ).select(
        "contract_id", "venue_id", "start_date",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.col("item.beer_id").alias("beer_id"),
        F.col("item.quantity").alias("quantity"),
        F.col("item.price_rub").alias("price_rub"),
    )
