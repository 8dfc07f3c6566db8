"""Drafting purchase contracts for goods that venues have ordered and nothing on hand or under way covers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.functions.dates import date_lit
from hopledger.functions.money import cents_even, or_zero, qty
from hopledger.functions.ordering import dense_sequence
from hopledger.operators.admission import contract_receipt_balance
from hopledger.operators.pricing import payment_schedule, rate_on, refresh_catalog_prices
from hopledger.operators.reports import shipped_per_plan_item


def goods_to_buy(beer: DataFrame, dpi: DataFrame, tdi: DataFrame, stock: DataFrame, pc: DataFrame, ii: DataFrame) -> DataFrame:
    """Per product that is short: units still to deliver, in stock, on order and to buy, at the last purchase price."""
    total = lambda rows, value, name: rows.where(value > 0).groupBy("beer_id").agg(F.sum(value).alias(name))
    to_deliver = total(shipped_per_plan_item(dpi, tdi), F.col("quantity") - F.col("shipped"), "open_qty")
    held = total(stock, F.col("quantity"), "stock")
    coming = total(contract_receipt_balance(pc, ii), F.col("remaining"), "on_order")
    products = refresh_catalog_prices(beer, pc).select("brewery_id", F.col("id").alias("beer_id"), F.when(F.col("last_price_usd") != 0, F.col("last_price_usd")).alias("price_usd"))
    found = products.join(to_deliver, "beer_id").join(held, "beer_id", "left").join(coming, "beer_id", "left")
    found = found.withColumns({name: or_zero(name, 3) for name in ("open_qty", "stock", "on_order")})
    found = found.withColumn("quantity", qty(F.col("open_qty") - F.col("stock") - F.col("on_order"))).where(F.col("quantity") > 0)
    return found.select("brewery_id", "beer_id", "open_qty", "stock", "on_order", "quantity", "price_usd",
                        cents_even(F.col("quantity").cast("decimal(25,3)") * F.col("price_usd")).alias("amount_usd"))


def draft_contracts(goods: DataFrame, pc: DataFrame, op: DataFrame, as_of) -> dict[str, DataFrame]:
    """One draft contract per brewery with its lines and two instalments, and the goods without a price.

    New contracts and instalments are numbered after the highest ids in use.
    """
    priced = goods.where(F.col("price_usd").isNotNull())
    top = pc.agg(F.coalesce(F.max("id"), F.lit(0)), F.coalesce(F.max(F.array_max("payment_plan.id")), F.lit(0))).first()
    totals = priced.groupBy("brewery_id").agg(F.sum("amount_usd").cast("decimal(14,2)").alias("total_amount_usd"))
    # one row with the day's rate
    drafts = dense_sequence(totals, "brewery_id", top[0], "id").crossJoin(F.broadcast(rate_on(op, as_of).withColumnRenamed("rate", "exchange_rate")))
    drafts = drafts.withColumn("contract_date", date_lit(as_of))
    return {
        "contracts": drafts.select("id", "brewery_id", "contract_date", "total_amount_usd", "exchange_rate"),
        "lines": priced.join(drafts.select("brewery_id", F.col("id").alias("contract_id")), "brewery_id").select("contract_id", "beer_id", "quantity", "price_usd", "amount_usd"),
        "instalments": dense_sequence(payment_schedule(drafts), "contract_id", top[1], "id", then_by=("instalment_no",)),
        "unpriced": goods.where(F.col("price_usd").isNull()),
    }
