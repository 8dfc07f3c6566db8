"""Management reports over the sales, stock and purchase tables.

Each report aggregates the large fact tables first (with map-side partial
aggregation, so a very popular product or venue does not skew a task) and
only then joins the small per-key results to the catalogues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopledger.functions.dates import date_lit, inclusive_days, month_start
from hopledger.functions.flags import DAYS_SUFFIX, UNDEFINED, yes_no
from hopledger.functions.money import cents, dec, or_zero, qty
from hopledger.operators.facts import (
    first_purchase_items,
    instalments,
    receipt_lines,
    sales_items,
    shipment_lines,
    supplier_payments,
)


def _stock_by_product(stock: DataFrame) -> DataFrame:
    return stock.groupBy("beer_id").agg(F.sum("quantity").alias("total_stock"))


def _sales_by_product(tdi: DataFrame, since=None) -> DataFrame:
    lines = shipment_lines(tdi)
    if since is not None:
        lines = lines.where(F.col("transfer_date") >= date_lit(since))
    return lines.groupBy("beer_id").agg(
        F.sum("quantity").alias("qty_sold"),
        F.sum(F.col("quantity") * F.col("actual_price")).alias("sales_raw"),
    )


def sales_and_stock(beer: DataFrame, tdi: DataFrame, stock: DataFrame, since) -> DataFrame:
    """Per catalogue product: units and unrounded revenue shipped since ``since``
    and total stock over all warehouses, zeros where absent."""
    sales = _sales_by_product(tdi, since)
    st = _stock_by_product(stock)
    return (
        beer.select(F.col("id").alias("beer_id"), "name")
        .join(sales, "beer_id", "left")
        .join(st, "beer_id", "left")
        .select(
            "beer_id", "name",
            or_zero("sales_raw", 5).alias("sales_raw"),
            or_zero("qty_sold", 3).alias("qty_sold"),
            or_zero("total_stock", 3).alias("total_stock"),
        )
    )


def sales_stock_cover(beer: DataFrame, tdi: DataFrame, stock: DataFrame,
                      since="2026-01-01", as_of="2026-06-30") -> DataFrame:
    """Per product: revenue and units shipped since ``since``, total stock, and
    the days the stock lasts at the average daily rate over ``since..as_of``."""
    days = inclusive_days(since, as_of)
    base = sales_and_stock(beer, tdi, stock, since)
    n_days = F.round(F.col("total_stock") * F.lit(days) / F.col("qty_sold"), 0).cast("bigint")
    cover_days = (
        F.when(F.col("qty_sold") == 0, F.lit(None).cast("bigint"))
        .when(F.col("total_stock") == 0, F.lit(0).cast("bigint"))
        .otherwise(n_days)
    )
    cover = (
        F.when(F.col("qty_sold") == 0, F.lit(UNDEFINED))
        .when(F.col("total_stock") == 0, F.lit("0"))
        .otherwise(F.concat(n_days.cast("string"), F.lit(DAYS_SUFFIX)))
    )
    return (
        base.select(
            "beer_id", "name", "sales_raw",
            cents("sales_raw").alias("sales_rub"),
            qty("qty_sold").alias("qty_sold"),
            qty("total_stock").alias("total_stock"),
            cover.alias("cover"),
            cover_days.alias("cover_days"),
        )
        .orderBy(F.desc("sales_raw"), "beer_id")
        .drop("sales_raw")
    )


def reorder_candidates(beer: DataFrame, tdi: DataFrame, stock: DataFrame,
                       since="2026-01-01", as_of="2026-06-30", horizon: int = 14) -> DataFrame:
    """Products whose stock runs out within ``horizon`` days at the average
    daily rate since ``since``, with the quantity needed to cover the horizon."""
    days = inclusive_days(since, as_of)
    base = sales_and_stock(beer, tdi, stock, since)
    return base.where(
        (F.col("qty_sold") > 0)
        & (F.col("total_stock") * F.lit(days) < F.lit(horizon) * F.col("qty_sold"))
    ).select(
        "beer_id", "name",
        qty("qty_sold").alias("qty_sold"),
        qty("total_stock").alias("total_stock"),
        qty(F.round(F.col("qty_sold") / F.lit(days), 3)).alias("daily_rate"),
        qty(F.round(F.lit(horizon) * F.col("qty_sold") / F.lit(days) - F.col("total_stock"), 3))
        .alias("shortfall"),
    )


def product_profitability(beer: DataFrame, ii: DataFrame, tdi: DataFrame,
                          corrected: bool = False) -> DataFrame:
    """Per product: weighted unit cost of receipts, cost of sales, revenue,
    profit, average price, efficiency and margin.

    With ``corrected=False`` the two formulas are kept as the business defined
    them: profit subtracts the unit cost (not the cost of sales) and efficiency
    divides by the unit cost. ``corrected=True`` uses the cost of sales in both.
    Ratios are formed as one division at the end so that no intermediate
    rounding leaks into the cents.
    """
    sales = shipment_lines(tdi).groupBy("beer_id").agg(
        F.sum("quantity").alias("q"),
        F.sum(F.col("quantity") * F.col("actual_price")).alias("s"),
        F.avg("actual_price").alias("a"),
    )
    cost = receipt_lines(ii).groupBy("beer_id").agg(
        F.sum(F.col("quantity") * F.col("price_rub")).alias("sqp"),
        F.sum("quantity").alias("sq"),
    )
    t = (
        beer.select(F.col("id").alias("beer_id"), "name")
        .join(sales, "beer_id", "left")
        .join(cost, "beer_id", "left")
    )
    has_cost = F.col("sq").isNotNull() & (F.col("sq") != 0) & F.col("sqp").isNotNull()
    t = t.select(
        "beer_id", "name",
        or_zero("q", 3, 28).alias("q"),
        or_zero("s", 5, 30).alias("s"),
        or_zero("a", 6, 30).alias("a"),
        F.when(has_cost, dec("sqp", 30, 5)).otherwise(dec(F.lit(0), 30, 5)).alias("un"),
        F.when(has_cost, dec("sq", 28, 3)).otherwise(dec(F.lit(1), 28, 3)).alias("ud"),
    )
    u = F.col("un") / F.col("ud")
    qu_num = F.col("q") * F.col("un")          # Q x U = qu_num / ud
    qu = qu_num / F.col("ud")
    excess_num = F.col("s") * F.col("ud") - qu_num  # (S - Q x U) x ud
    if corrected:
        gross = F.col("s") - qu
        efficiency = F.when(qu_num == 0, F.lit(None)).otherwise(excess_num * 100 / qu_num)
    else:
        gross = F.col("s") - u
        efficiency = F.when(qu_num == 0, F.lit(None)).otherwise(excess_num * 100 / F.col("un"))
    margin = F.when(F.col("s") == 0, F.lit(None)).otherwise(
        excess_num * 100 / (F.col("s") * F.col("ud"))
    )
    return t.select(
        "beer_id", "name", "s",
        qty("q").alias("qty_sold"),
        cents(u).alias("unit_cost"),
        cents(qu).alias("total_cost"),
        cents("s").alias("sales_rub"),
        cents(gross).alias("gross_profit"),
        cents("a").alias("avg_price"),
        cents(efficiency).alias("efficiency_pct"),
        cents(margin).alias("margin_pct"),
    ).orderBy(F.desc("s"), "beer_id").drop("s")


def payables_calendar(brewery: DataFrame, pc: DataFrame, op: DataFrame,
                      as_of="2026-06-30") -> DataFrame:
    """Per supplier name: overdue flag and roubles overdue, due on ``as_of``
    and on each of the next two days.

    An instalment counts as unpaid only when no payment names it at all.
    Suppliers are grouped by name as stored, so namesakes merge.
    """
    d0 = date_lit(as_of)
    paid = op.select(F.col("payment_plan_item_id").alias("instalment_id")).distinct() \
        .withColumn("has_payment", F.lit(True))
    inst = (
        instalments(pc)
        .join(brewery.select(F.col("id").alias("brewery_id"), F.col("name").alias("supplier_name")),
              "brewery_id", "inner")
        .join(paid, "instalment_id", "left")
    )
    rub = F.col("amount_usd") * F.col("exchange_rate")
    unpaid = F.col("has_payment").isNull()

    def bucket(cond):
        return F.sum(F.when(unpaid & cond, rub).otherwise(F.lit(0)))

    agg = inst.groupBy("supplier_name").agg(
        bucket(F.col("due_date") < d0).alias("overdue"),
        bucket(F.col("due_date") == d0).alias("d0"),
        bucket(F.col("due_date") == F.date_add(d0, 1)).alias("d1"),
        bucket(F.col("due_date") == F.date_add(d0, 2)).alias("d2"),
    )
    return agg.select(
        "supplier_name",
        yes_no(F.col("overdue") > 0).alias("has_overdue"),
        cents("overdue").alias("overdue_rub"),
        cents("d0").alias("due_d0"),
        cents("d1").alias("due_d1"),
        cents("d2").alias("due_d2"),
    ).orderBy("supplier_name")


def product_supply_profile(beer: DataFrame, stock: DataFrame, dc: DataFrame,
                           ii: DataFrame) -> DataFrame:
    """Per product: stock, distinct venues that contracted it, first and last
    receipt date and the USD price of the last receipt.

    Same-day receipts are resolved by the highest receipt id, then the highest
    price, in one max-of-struct aggregate instead of two ranked windows.
    """
    st = _stock_by_product(stock)
    venues = (
        sales_items(dc).where(F.col("beer_id").isNotNull() & F.col("venue_id").isNotNull())
        .select("beer_id", "venue_id").distinct()
        .groupBy("beer_id").agg(F.count("*").alias("venues_count"))
    )
    rec = receipt_lines(ii).groupBy("beer_id").agg(
        F.min("invoice_date").alias("first_date"),
        F.max(F.struct("invoice_date", "invoice_id", "price_usd")).alias("last"),
    )
    return (
        beer.select(F.col("id").alias("beer_id"), "name")
        .join(st, "beer_id", "left")
        .join(venues, "beer_id", "left")
        .join(rec, "beer_id", "left")
        .select(
            "beer_id", "name",
            or_zero("total_stock", 3).alias("total_stock"),
            F.coalesce(F.col("venues_count"), F.lit(0)).cast("bigint").alias("venues_count"),
            F.col("last.invoice_date").alias("last_date"),
            "first_date",
            F.col("last.price_usd").alias("last_price_usd"),
        )
        .orderBy("name", "beer_id")
    )


def venue_sale_days(dc: DataFrame, tdi: DataFrame, since="2026-01-01") -> DataFrame:
    """Per venue and sale day since ``since``: units and unrounded revenue.

    Lines are reduced to contract-days before the join to contracts, so the
    join and the venue aggregate see one row per contract and day, not per line.
    """
    # Repeats are removed by hashing all columns and the contract-day sums are
    # combined map-side, so even a contract-day holding a large share of the
    # lines is spread over many tasks.
    lines = shipment_lines(tdi).where(F.col("transfer_date") >= date_lit(since))
    per_contract_day = lines.groupBy("contract_id", "transfer_date").agg(
        F.sum("quantity").alias("q"),
        F.sum(F.col("quantity") * F.col("actual_price")).alias("m"),
    )
    contracts = dc.select(F.col("id").alias("contract_id"), "venue_id")
    return (
        per_contract_day.join(contracts, "contract_id", "inner")
        .groupBy("venue_id", F.col("transfer_date").alias("sale_day"))
        .agg(F.sum("q").alias("q"), F.sum("m").alias("m"))
    )


def _with_previous_day(days: DataFrame) -> DataFrame:
    w = Window.partitionBy("venue_id").orderBy("sale_day")
    return days.withColumn("prev_day", F.lag("sale_day").over(w))


def customer_sales_gaps(venue: DataFrame, dc: DataFrame, tdi: DataFrame,
                        since="2026-01-01", gap_days: int = 90) -> DataFrame:
    """Per venue with sales since ``since``: revenue, units, and whether two
    consecutive sale days were ever more than ``gap_days`` apart.

    The window runs over venue-days, at most one row per calendar day per
    venue, so even a chain with most of the contracts stays a bounded partition.
    """
    return gaps_from_days(venue, venue_sale_days(dc, tdi, since), gap_days)


def gaps_from_days(venue: DataFrame, days: DataFrame, gap_days: int = 90) -> DataFrame:
    """The sales-gap report from per venue-day units and revenue."""
    days = _with_previous_day(days)
    per_venue = days.groupBy("venue_id").agg(
        F.coalesce(F.sum("m"), F.lit(0)).alias("m"),
        F.sum("q").alias("q"),
        F.max(F.datediff("sale_day", "prev_day")).alias("max_gap"),
    )
    names = venue.select(F.col("id").alias("venue_id"), F.col("name").alias("venue_name"))
    return (
        per_venue.join(names, "venue_id", "left")
        .select(
            "venue_id", "venue_name", "m",
            cents("m").alias("sales_rub"),
            qty("q").alias("qty_sold"),
            yes_no(F.coalesce(F.col("max_gap") > gap_days, F.lit(False))).alias("had_gap"),
        )
        .orderBy(F.desc("m"), "venue_id")
        .drop("m")
    )


def venue_sale_day_gaps(dc: DataFrame, tdi: DataFrame, since="2026-01-01") -> DataFrame:
    """Every pause between consecutive sale days of each venue since ``since``."""
    days = _with_previous_day(venue_sale_days(dc, tdi, since))
    return days.where(F.col("prev_day").isNotNull()).select(
        "venue_id", "sale_day", "prev_day",
        F.datediff("sale_day", "prev_day").cast("int").alias("gap_days"),
    )


def last_receipt_price(ii: DataFrame) -> DataFrame:
    """Per product and warehouse: the latest receipt date and the prices paid on it."""
    agg = receipt_lines(ii).groupBy("beer_id", "warehouse_id").agg(
        F.max(F.struct("invoice_date", "invoice_id", "seq", "price_usd", "price_rub")).alias("l")
    )
    return agg.select(
        "beer_id", "warehouse_id",
        F.col("l.invoice_date").alias("last_date"),
        F.col("l.invoice_id").alias("invoice_id"),
        F.col("l.price_usd").alias("price_usd"),
        F.col("l.price_rub").alias("price_rub"),
    )


def shipped_per_plan_item(dpi: DataFrame, tdi: DataFrame, repeats: bool = True) -> DataFrame:
    """Per plan item: quantity shipped against it for its own product."""
    lines = shipment_lines(tdi, repeats).groupBy("plan_item_id", "beer_id").agg(
        F.sum("quantity").alias("shipped")
    )
    return dpi.join(
        lines.withColumnRenamed("plan_item_id", "id"), ["id", "beer_id"], "left"
    ).withColumn("shipped", or_zero("shipped", 3))


def overdue_deliveries(dpi: DataFrame, tdi: DataFrame, dc: DataFrame,
                       as_of="2026-06-30") -> DataFrame:
    """Plan items past their date without full shipment: shortfall and days late."""
    d = date_lit(as_of)
    items = shipped_per_plan_item(dpi, tdi).where(
        F.col("planned_date").isNotNull() & (F.col("planned_date") < d)
        & (F.col("shipped") < F.col("quantity"))
    )
    contracts = dc.select(F.col("id").alias("contract_id"), "venue_id")
    return items.join(contracts, "contract_id", "left").select(
        F.col("id").alias("plan_item_id"), "contract_id", "venue_id", "beer_id",
        "planned_date", "quantity",
        qty("shipped").alias("shipped"),
        qty(F.col("quantity") - F.col("shipped")).alias("missing"),
        F.datediff(d, F.col("planned_date")).cast("int").alias("days_late"),
    )


def instalment_balance(pc: DataFrame, op: DataFrame, as_of="2026-06-30") -> DataFrame:
    """Per supplier instalment: paid so far, still owed, status and overdue flag.
    Partial payments count as partial, not as settled."""
    paid = supplier_payments(op).groupBy(
        F.col("payment_plan_item_id").alias("instalment_id")
    ).agg(F.sum("amount_usd").alias("paid"), F.count("*").alias("n"))
    t = instalments(pc).join(paid, "instalment_id", "left")
    paid_usd = or_zero("paid", 2)
    owed = F.greatest(F.col("amount_usd") - paid_usd, F.lit(0))
    status = (
        F.when(F.col("n").isNull(), F.lit("unpaid"))
        .when((paid_usd > 0) & (paid_usd < F.col("amount_usd")), F.lit("partial"))
        .when(paid_usd == F.col("amount_usd"), F.lit("paid"))
        .when(paid_usd > F.col("amount_usd"), F.lit("overpaid"))
        .otherwise(F.lit("partial"))
    )
    return t.select(
        "instalment_id", "contract_id", "due_date", "amount_usd",
        dec(paid_usd, 38, 2).alias("paid_usd"),
        dec(owed, 38, 2).alias("owed_usd"),
        cents(owed * F.col("exchange_rate")).alias("owed_rub"),
        status.alias("status"),
        ((owed > 0) & (F.col("due_date") < date_lit(as_of))).alias("overdue"),
    )


def venue_receivables(dc: DataFrame, ip: DataFrame, tdi: DataFrame) -> DataFrame:
    """Per venue: value contracted, prepaid and shipped, and what remains unpaid.

    Every measure is first reduced per contract and only then summed per
    venue, so a chain venue with many contracts is handled by partial
    aggregation rather than one oversized group.
    """
    contracted = sales_items(dc).groupBy("contract_id").agg(
        F.sum(F.col("quantity") * F.col("price_rub")).alias("contracted")
    )
    prepaid = ip.groupBy("contract_id").agg(F.sum("amount").alias("prepaid"))
    shipped = shipment_lines(tdi).groupBy("contract_id").agg(
        F.sum(F.col("quantity") * F.col("actual_price")).alias("shipped")
    )
    per_contract = (
        dc.select(F.col("id").alias("contract_id"), "venue_id")
        .join(contracted, "contract_id", "left")
        .join(prepaid, "contract_id", "left")
        .join(shipped, "contract_id", "left")
    )
    agg = per_contract.groupBy("venue_id").agg(
        F.count("*").alias("contracts"),
        F.sum("contracted").alias("c"),
        F.sum("prepaid").alias("p"),
        F.sum("shipped").alias("s"),
    )
    c = or_zero("c", 5)
    p = or_zero("p", 2)
    return agg.select(
        "venue_id",
        F.col("contracts").cast("bigint").alias("contracts"),
        cents(c).alias("contracted_rub"),
        cents(p).alias("prepaid_rub"),
        cents(or_zero("s", 5)).alias("shipped_rub"),
        cents(c - p).alias("unpaid_rub"),
    )


def monthly_financial_report(op: DataFrame, ip: DataFrame) -> DataFrame:
    """Per calendar month: roubles paid to suppliers at each payment's own rate,
    roubles received from venues, and the net."""
    out = supplier_payments(op).groupBy(month_start("payment_date").alias("month")).agg(
        F.count("*").alias("payments_out"),
        F.sum(F.col("amount_usd") * F.col("exchange_rate")).alias("paid"),
    )
    inc = ip.groupBy(month_start("payment_date").alias("month")).agg(
        F.count("*").alias("payments_in"),
        F.sum("amount").alias("received"),
    )
    t = out.join(inc, "month", "full_outer")
    paid = or_zero("paid", 6)
    received = or_zero("received", 2)
    return t.select(
        "month",
        F.coalesce("payments_out", F.lit(0)).cast("bigint").alias("payments_out"),
        cents(paid).alias("paid_out_rub"),
        F.coalesce("payments_in", F.lit(0)).cast("bigint").alias("payments_in"),
        cents(received).alias("received_rub"),
        (cents(received) - cents(paid)).cast("decimal(38,2)").alias("net_rub"),
    )


def supplier_spend_by_month(ii: DataFrame, pc: DataFrame) -> DataFrame:
    """Per brewery and month: value of goods received in USD and in roubles."""
    lines = receipt_lines(ii).groupBy("contract_id", month_start("invoice_date").alias("month")).agg(
        F.count("*").alias("lines"),
        F.sum(F.col("quantity") * F.col("price_usd")).alias("usd"),
        F.sum(F.col("quantity") * F.col("price_rub")).alias("rub"),
    )
    contracts = pc.select(F.col("id").alias("contract_id"), "brewery_id")
    return (
        lines.join(contracts, "contract_id", "inner")
        .groupBy("brewery_id", "month")
        .agg(F.sum("lines").alias("lines"), F.sum("usd").alias("usd"), F.sum("rub").alias("rub"))
        .select(
            "brewery_id", "month",
            F.col("lines").cast("bigint").alias("lines"),
            cents("usd").alias("received_usd"),
            cents("rub").alias("received_rub"),
        )
    )


def supplier_lead_times(pc: DataFrame, ii: DataFrame) -> DataFrame:
    """Per brewery: purchase contracts, how many have been received at all,
    and the average and longest days from contract date to first receipt."""
    first = receipt_lines(ii).groupBy("contract_id").agg(F.min("invoice_date").alias("first_receipt"))
    t = pc.select(F.col("id").alias("contract_id"), "brewery_id", "contract_date") \
        .join(first, "contract_id", "left") \
        .withColumn("days", F.datediff("first_receipt", "contract_date"))
    return t.groupBy("brewery_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("contracts"),
        F.count("first_receipt").cast("bigint").alias("received_contracts"),
        F.round(F.avg("days"), 1).cast("decimal(10,1)").alias("avg_days_to_receipt"),
        F.max("days").cast("int").alias("max_days_to_receipt"),
    )


def warehouse_utilisation(warehouse: DataFrame, stock: DataFrame) -> DataFrame:
    """Per warehouse: capacity, stock held, free room, share of capacity used
    and whether it is full (stock at or above capacity)."""
    used = stock.groupBy(F.col("warehouse_id").alias("id")).agg(F.sum("quantity").alias("used"))
    t = warehouse.select("id", "code", "capacity").join(used, "id", "left")
    held = or_zero("used", 3)
    return t.select(
        F.col("id").alias("warehouse_id"), "code", "capacity",
        qty(held).alias("stock"),
        qty(F.col("capacity") - held).alias("free_room"),
        cents(F.when(F.col("capacity") > 0, held * 100 / F.col("capacity"))).alias("utilisation_pct"),
        (held >= F.col("capacity")).alias("is_full"),
    )


def venue_payment_discipline(dc: DataFrame, ip: DataFrame) -> DataFrame:
    """Per venue: contracts prepaid on or before their start date, paid only
    after it, or not paid at all, and the average delay of the late ones."""
    first = ip.groupBy("contract_id").agg(F.min("payment_date").alias("first_payment"))
    t = dc.select(F.col("id").alias("contract_id"), "venue_id", "start_date") \
        .join(first, "contract_id", "left") \
        .withColumn("delay", F.datediff("first_payment", "start_date"))
    late = F.col("delay") > 0
    return t.groupBy("venue_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("contracts"),
        F.count(F.when(F.col("delay") <= 0, True)).cast("bigint").alias("prepaid_contracts"),
        F.count(F.when(late, True)).cast("bigint").alias("late_contracts"),
        F.count(F.when(F.col("first_payment").isNull(), True)).cast("bigint").alias("unpaid_contracts"),
        F.round(F.avg(F.when(late, F.col("delay"))), 1).cast("decimal(10,1)").alias("avg_days_late"),
    )


def supplier_price_drift(ii: DataFrame, pc: DataFrame) -> DataFrame:
    """Per distinct receipt line: the USD price paid against the contract's
    agreed price and against the product's previous receipt, to spot
    suppliers raising prices.

    "Previous" follows (invoice date, receipt id, seq). The look-back is done
    within monthly buckets plus one row per (product, month) carrying the
    month's last price, so a product received very often is still spread
    over many window partitions.
    """
    lines = receipt_lines(ii).select("seq", "invoice_id", "contract_id", "beer_id", "invoice_date", "price_usd")
    agreed = first_purchase_items(pc).select("contract_id", "beer_id", F.col("price_usd").alias("contract_price_usd"))
    t = lines.withColumn("month", F.trunc("invoice_date", "month"))
    order = ["invoice_date", "invoice_id", "seq"]
    t = t.withColumn("_prev_in", F.lag("price_usd").over(
        Window.partitionBy("beer_id", "month").orderBy(*order)))
    t = t.withColumn("_first", F.row_number().over(Window.partitionBy("beer_id", "month").orderBy(*order)) == 1)
    last = t.groupBy("beer_id", "month").agg(
        F.max(F.struct(*order, "price_usd")).alias("_last"))
    last = last.withColumn("_prev_month", F.lag(F.col("_last.price_usd")).over(
        Window.partitionBy("beer_id").orderBy("month"))).select("beer_id", "month", "_prev_month")
    t = t.join(last, ["beer_id", "month"], "left").join(agreed, ["contract_id", "beer_id"], "left")
    prev = F.when(F.col("_first"), F.col("_prev_month")).otherwise(F.col("_prev_in"))
    return t.select(
        "seq", "invoice_id", "contract_id", "beer_id", "invoice_date", "price_usd", "contract_price_usd",
        prev.alias("previous_price_usd"),
        (F.col("price_usd") - F.col("contract_price_usd")).cast("decimal(13,2)").alias("diff_vs_contract"),
        (F.col("price_usd") - prev).cast("decimal(13,2)").alias("diff_vs_previous"),
    )


def exchange_differences(pc: DataFrame, op: DataFrame) -> DataFrame:
    """Per purchase contract and month: roubles paid, roubles at the contract's rate, and what the difference cost."""
    due = instalments(pc).select(F.col("instalment_id").alias("payment_plan_item_id"), "contract_id", F.col("exchange_rate").alias("agreed"))
    paid = supplier_payments(op).join(due, "payment_plan_item_id")
    totals = paid.groupBy("contract_id", F.trunc("payment_date", "month").cast("date").alias("month")).agg(
        F.sum("amount_usd").alias("usd"), F.sum(F.col("amount_usd") * F.col("exchange_rate")).alias("rub"),
        F.sum(F.col("amount_usd") * F.col("agreed")).alias("at_agreed"))
    return totals.select("contract_id", "month", F.col("usd").cast("decimal(38,2)").alias("paid_usd"), cents("rub").alias("paid_rub"),
                         cents("at_agreed").alias("contract_rub"), cents(F.col("rub") - F.col("at_agreed")).alias("loss_rub"))
