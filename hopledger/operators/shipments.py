"""Posting shipment lines against the delivery plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopledger.functions.money import qty
from hopledger.functions.ordering import running_total
from hopledger.operators.capacity import READ_AT_ONCE, accept_within_cap, decide_in_order
from hopledger.operators.facts import shipment_lines

# A plan item's lines are shipped by date and document; equal ones by their other columns.
STRETCH = ["transfer_date", "_stretch"]
ORDER = ["document_id", "contract_id", "warehouse_id", "sales_manager_id", "beer_id", "quantity", "actual_price"]


def prepaid_from(payments: DataFrame) -> DataFrame:
    """Per plan item, by contract: the day of the contract's first payment that lists it. From then on it is prepaid."""
    first = payments.select("contract_id", "payment_date", F.explode("plan_item_ids").alias("plan_item_id")).where("contract_id is not null").groupBy(
        "plan_item_id", "contract_id").agg(F.min("payment_date").alias("day"))
    return first.groupBy("plan_item_id").agg(F.map_from_entries(F.collect_list(F.struct("contract_id", "day"))).alias("prepaid_from"))


def _many_lines(lines: DataFrame) -> DataFrame:
    """Decisions on the lines of plan items that have too many for one task."""
    lines = lines.withColumn("_stretch", F.expr("document_id div 4096"))
    open_lines = accept_within_cap(lines.where(F.col("reason").isNull()), ["plan_item_id"], STRETCH, ORDER, "document_id")
    decided = open_lines.unionByName(lines.where(F.col("reason").isNotNull()).withColumn("accepted", F.lit(False)))
    decided = decided.withColumn("_taken", F.when(F.col("accepted"), F.col("quantity")).otherwise(0))
    decided = running_total(decided, ["plan_item_id"], STRETCH, ORDER, "_taken", "used")
    # a line and an earlier accepted one of the same item and document
    earlier = Window.partitionBy("plan_item_id", "document_id").orderBy("transfer_date", *ORDER).rowsBetween(Window.unboundedPreceding, -1)
    repeated = F.coalesce(F.max("accepted").over(earlier), F.lit(False))
    late = F.when(~F.col("accepted"), F.when(repeated, "duplicate").otherwise("over_cap"))
    return decided.withColumn("reason", F.coalesce("reason", late)).drop("_taken", "_stretch")


def post_shipments(tdi: DataFrame, dpi: DataFrame, payments: DataFrame, read_at_once: int = READ_AT_ONCE) -> DataFrame:
    """One decision per distinct shipment line, with all its columns.

    Only prepaid plan items ship, in parts if need be, once per document and never beyond the planned quantity. The
    reason of a rejected line is the first of ``unknown_plan_item``, ``wrong_item``, ``not_prepaid``,
    ``invalid_line``, ``duplicate_line`` and ``over_plan``. ``shipped_after`` is what the item has shipped by then.

    Lines are dealt out by plan item once, and all that follows happens there. Only items with more than
    ``read_at_once`` lines take more steps.
    """
    plan = dpi.select(F.col("id").alias("plan_item_id"), F.col("contract_id").alias("_contract"), F.col("beer_id").alias("_beer"), F.col("quantity").alias("cap"))
    plan = plan.join(prepaid_from(payments), "plan_item_id", "left")
    prepaid = F.col("prepaid_from")[F.col("contract_id")]
    reason = (F.when(F.col("cap").isNull(), "unknown_plan_item")
              .when((F.col("contract_id") != F.col("_contract")) | (F.col("beer_id") != F.col("_beer")), "wrong_item")
              .when(prepaid.isNull() | (prepaid > F.col("transfer_date")), "not_prepaid")
              .when((F.col("quantity") <= 0) | F.col("actual_price").isNull() | (F.col("actual_price") < 0), "invalid_line"))

    def judged(lines: DataFrame) -> DataFrame:
        return lines.join(plan, "plan_item_id", "left").withColumn("reason", reason).select(*tdi.columns, "cap", "reason")

    busy = tdi.groupBy("plan_item_id").count().where(F.col("count") > read_at_once).select("plan_item_id")
    any_busy = not busy.isEmpty()
    few = tdi.join(busy, "plan_item_id", "left_anti").select(tdi.columns) if any_busy else tdi
    decided = decide_in_order(judged(shipment_lines(few.repartition("plan_item_id"))), "plan_item_id", ["transfer_date", *ORDER], "document_id")
    if any_busy:
        decided = decided.unionByName(_many_lines(judged(shipment_lines(tdi.join(busy, "plan_item_id", "left_semi").select(tdi.columns)))))
    named = F.when(F.col("reason") == "duplicate", "duplicate_line").when(F.col("reason") == "over_cap", "over_plan").otherwise(F.col("reason"))
    return decided.select(*tdi.columns, "accepted", named.alias("reason"), F.when(F.col("cap").isNotNull(), qty("used")).alias("shipped_after"))


def completed_plan(dpi: DataFrame, decisions: DataFrame) -> DataFrame:
    """The delivery plan with ``is_completed`` true just where accepted lines ship an item in full."""
    shipped = decisions.where("accepted").groupBy(F.col("plan_item_id").alias("id")).agg(F.sum("quantity").alias("shipped"))
    done = F.coalesce(F.col("shipped"), F.lit(0)) >= F.col("quantity")
    return dpi.join(shipped, "id", "left").withColumn("is_completed", done).select(dpi.columns)
