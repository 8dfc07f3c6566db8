"""The purchase side and the sales side run end to end."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.functions.money import or_zero
from hopledger.functions.ordering import dense_sequence
from hopledger.operators import admission, pricing, status, stock
from hopledger.operators.facts import receipt_lines, shipment_lines
from hopledger.sources.snapshot import publish


def purchase_cycle(beer: DataFrame, pc: DataFrame, op: DataFrame, ii: DataFrame,
                   stock_df: DataFrame) -> dict[str, DataFrame]:
    """Catalogue prices from contracts, payment settlement, receipt admission,
    stock receipt and contract status.

    Returns the outputs by name: ``contracts`` (the per-contract result),
    ``beer``, ``payments``, ``receipt_lines``, ``warehouse_stock`` and
    ``purchase_contract`` (with derived flags).
    """
    refreshed = pricing.refresh_catalog_prices(beer, pc).drop("source_contract_id")
    payments = admission.settle_payments(op, pc).persist(StorageLevel.MEMORY_AND_DISK)
    decisions = admission.admit_receipt_lines(ii, pc).persist(StorageLevel.MEMORY_AND_DISK)
    accepted = receipt_lines(ii).join(decisions.where(F.col("accepted")).select("seq"), "seq", "left_semi")
    new_stock = stock.receive_stock(stock_df, accepted)
    paid = payments.where(F.col("accepted")).groupBy("contract_id").agg(
        F.sum("amount_usd").alias("paid"))
    progress = status.receipt_progress(pc, accepted)
    full = status.fully_received(progress)
    per = pc.select(F.col("id").alias("contract_id"), "total_amount_usd") \
        .join(paid, "contract_id", "left").join(full, "contract_id", "left")
    paid_usd = or_zero("paid", 2)
    is_paid = paid_usd >= F.col("total_amount_usd")
    fully = F.coalesce(F.col("fully_received"), F.lit(False))
    contracts = per.select("contract_id", paid_usd.alias("paid_usd"), is_paid.alias("is_paid"),
                           fully.alias("fully_received"), (is_paid & fully).alias("is_completed"))
    flags = contracts.select(F.col("contract_id").alias("id"), F.col("is_paid").alias("_p"),
                             F.col("is_completed").alias("_c"))
    pc_out = pc.join(flags, "id", "left").select(*[
        F.coalesce("_p", c).alias(c) if c == "is_paid" else
        F.coalesce("_c", c).alias(c) if c == "is_completed" else F.col(c) for c in pc.columns])
    receipt_out = receipt_lines(ii).join(
        decisions.select("seq", "accepted", "reason"), "seq", "left")
    return {"contracts": contracts, "beer": refreshed, "payments": payments,
            "receipt_lines": receipt_out, "warehouse_stock": new_stock, "purchase_contract": pc_out}


def sales_cycle(dc: DataFrame, dpi: DataFrame, ip: DataFrame, tdi: DataFrame,
                stock_df: DataFrame, interval_days: int = 14) -> dict[str, DataFrame]:
    """Plans for unplanned contracts, prepayments for unpaid ones, stock issue
    for shipments, and plan and contract status.

    Returns ``contracts`` (per-contract status), ``new_plan_items``,
    ``new_payments``, ``new_payment_items``, ``warehouse_stock``,
    ``delivery_plan_item`` and ``delivery_contract`` (with flags).
    """
    _, planned = admission.plan_deliveries(admission.plan_requests(dc, interval_days), dc, dpi)
    top_item = dpi.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).withColumn("_one", F.lit(1))
    numbered = dense_sequence(planned, "contract_id", F.lit(0), "k", then_by=("line_no", "item_no"))
    new_items = numbered.withColumn("_one", F.lit(1)).join(F.broadcast(top_item), "_one").select(
        (F.col("m") + F.col("k")).cast("bigint").alias("id"), "contract_id", "beer_id", "quantity",
        "planned_date", F.lit(False).alias("is_completed")).persist(StorageLevel.MEMORY_AND_DISK)
    all_items = dpi.unionByName(new_items)

    unpaid = dc.join(ip.select(F.col("contract_id").alias("id")).distinct(), "id", "left_anti")
    prepaid = pricing.prepayments(unpaid, all_items)
    top_pay = ip.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).withColumn("_one", F.lit(1))
    pays = dense_sequence(prepaid, "contract_id", F.lit(0), "k").withColumn("_one", F.lit(1)) \
        .join(F.broadcast(top_pay), "_one").select(
            (F.col("m") + F.col("k")).cast("bigint").alias("id"), "contract_id",
            F.lit(None).cast("bigint").alias("accountant_id"), F.lit(None).cast("string").alias("account_num"),
            F.col("amount").cast("decimal(14,2)").alias("amount"), "payment_date", "plan_item_ids") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    new_payment_items = pays.select(F.col("id").alias("payment_id"),
                                    F.explode("plan_item_ids").alias("plan_item_id"))
    all_pays = ip.unionByName(pays)

    # New plan items have no shipments yet; existing ones are matched to
    # shipments by id, so a shipment naming an unknown id never counts for a
    # freshly numbered item.
    spark = dc.sparkSession
    lines = publish(spark, "shipped", {"lines": shipment_lines(tdi).select("plan_item_id", *stock.PAIR, "quantity")})["lines"]
    item_state = status.plan_item_status(dpi, lines, repeats=False).select("plan_item_id", "contract_id", "is_completed") \
        .unionByName(new_items.select(F.col("id").alias("plan_item_id"), "contract_id",
                                      (F.lit(0) >= F.col("quantity")).alias("is_completed")))
    item_state = publish(spark, "plan-item-states", {"states": item_state})["states"]
    contracts = status.contract_status_from(dc, item_state, status.paid_plan_items(all_pays))
    contracts = publish(spark, "sales-contract-status", {"contracts": contracts})["contracts"]
    new_stock = stock.issue_stock(stock_df, lines, repeats=False)
    item_flags = item_state.select(F.col("plan_item_id").alias("id"), F.col("is_completed").alias("_c"))
    dpi_out = all_items.join(item_flags, "id", "left").select(*[
        F.coalesce("_c", c).alias(c) if c == "is_completed" else F.col(c) for c in all_items.columns])
    flags = contracts.select(F.col("contract_id").alias("id"), F.col("is_paid").alias("_p"),
                             F.col("is_completed").alias("_c"))
    dc_out = dc.join(flags, "id", "left").select(*[
        F.coalesce("_p", c).alias(c) if c == "is_paid" else
        F.coalesce("_c", c).alias(c) if c == "is_completed" else F.col(c) for c in dc.columns])
    return {"contracts": contracts, "new_plan_items": new_items, "new_payments": pays,
            "new_payment_items": new_payment_items, "warehouse_stock": new_stock,
            "delivery_plan_item": dpi_out, "delivery_contract": dc_out}
