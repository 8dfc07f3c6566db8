"""Prices, document totals, payment plans and prepayments.

Derived prices and totals round to cents with ties to even at every step, as
the catalogue and document rules require; report-style rounding lives in the
reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hopledger.functions.dates import as_date, date_lit
from hopledger.functions.money import cents_even
from hopledger.operators.facts import receipt_lines, sales_items, supplier_payments

# Markups of the price ladder: wholesale over the rouble cost, retail over wholesale.
WHOLESALE_MARKUP = "1.3"
RETAIL_MARKUP = "1.15"
# Price used for a sales line when the catalogue has no usable wholesale price.
FALLBACK_PRICE_RUB = "300.00"


def ladder(price_usd, rate, wholesale=WHOLESALE_MARKUP, retail=RETAIL_MARKUP):
    """USD -> roubles -> wholesale -> retail, each step rounded half-even to cents."""
    rub = cents_even(price_usd * rate, 14)
    whole = cents_even(rub * F.lit(wholesale).cast(DecimalType(4, 2)), 14)
    ret = cents_even(whole * F.lit(retail).cast(DecimalType(4, 2)), 14)
    return rub, whole, ret


def price_ladder(beer: DataFrame, rate="90.0000", wholesale=WHOLESALE_MARKUP,
                 retail=RETAIL_MARKUP) -> DataFrame:
    """Rouble, wholesale and retail prices of each product at a fixed rate."""
    r = F.lit(str(rate)).cast(DecimalType(10, 4))
    rub, whole, ret = ladder(F.col("last_price_usd"), r, wholesale, retail)
    return beer.select(
        F.col("id").alias("beer_id"),
        F.col("last_price_usd").alias("price_usd"),
        rub.alias("price_rub"), whole.alias("wholesale_rub"), ret.alias("retail_rub"),
    )


def latest_contract_prices(pc: DataFrame) -> DataFrame:
    """Per product: the USD price and rate of the highest-id purchase contract
    listing it with a price (its first such element)."""
    items = pc.select(
        F.col("id").alias("contract_id"), "exchange_rate",
        F.posexplode("items").alias("pos", "item"),
    ).where(F.col("item.beer_id").isNotNull() & F.col("item.price_usd").isNotNull())
    return items.groupBy(F.col("item.beer_id").alias("beer_id")).agg(
        F.max(F.struct(
            F.col("contract_id"), (-F.col("pos")).alias("neg_pos"),
            F.col("item.price_usd").alias("price_usd"), F.col("exchange_rate"),
        )).alias("src")
    )


def refresh_catalog_prices(beer: DataFrame, pc: DataFrame) -> DataFrame:
    """The catalogue with last purchase prices taken from the latest contract
    listing each product; retail prices are left as they are.

    Returns every catalogue column plus ``source_contract_id``.
    """
    src = latest_contract_prices(pc)
    t = beer.join(src.withColumnRenamed("beer_id", "id"), "id", "left")
    usd = F.col("src.price_usd")
    rub = cents_even(usd * F.col("src.exchange_rate"), 14)
    whole = cents_even(rub * F.lit(WHOLESALE_MARKUP).cast(DecimalType(4, 2)), 14)
    has = F.col("src").isNotNull()
    out_cols = []
    for c in beer.columns:
        if c == "last_price_usd":
            out_cols.append(F.when(has, usd).otherwise(F.col(c)).cast("decimal(12,2)").alias(c))
        elif c == "last_price_rub":
            out_cols.append(F.when(has, rub).otherwise(F.col(c)).cast("decimal(14,2)").alias(c))
        elif c == "wholesale_price_rub":
            out_cols.append(F.when(has, whole).otherwise(F.col(c)).cast("decimal(14,2)").alias(c))
        else:
            out_cols.append(F.col(c))
    out_cols.append(F.col("src.contract_id").alias("source_contract_id"))
    return t.select(*out_cols)


def _converted(total: str, rate: str):
    """A total at a rate, exactly: a wider total would make Spark cut decimals off the product."""
    return F.col(total).cast("decimal(27,5)") * F.col(rate)


def receipt_totals(ii: DataFrame, pc: DataFrame) -> DataFrame:
    """Per goods receipt: USD total of its lines and the USD total converted at
    the contract's rate (the total is converted, not each line)."""
    lines = receipt_lines(ii)
    per = lines.groupBy("invoice_id").agg(
        F.min_by("contract_id", "seq").alias("contract_id"),
        F.count("*").alias("line_count"),
        F.sum(F.col("quantity") * F.col("price_usd")).alias("usd"),
    )
    rates = pc.select(F.col("id").alias("contract_id"), "exchange_rate")
    return per.join(rates, "contract_id", "left").select(
        "invoice_id", "contract_id",
        F.col("line_count").cast("bigint").alias("line_count"),
        cents_even("usd", 14).alias("total_usd"),
        cents_even(_converted("usd", "exchange_rate"), 16).alias("total_rub"),
    )


def _items_value(items_col: str, price_field: str):
    """Sum of quantity x price over a line list, NULL prices adding nothing.
    Evaluated inside the row, with no explode or shuffle."""
    zero = F.lit(0).cast(DecimalType(38, 5))
    return F.aggregate(
        F.coalesce(F.col(items_col), F.array()),
        zero,
        lambda acc, x: (acc + F.coalesce(x["quantity"] * x[price_field], zero)).cast(DecimalType(38, 5)),
    )


def contract_total_check(pc: DataFrame) -> DataFrame:
    """Stated USD total of each purchase contract against the sum of its lines."""
    lines = cents_even(_items_value("items", "price_usd"))
    diff = (F.col("total_amount_usd") - F.col("lines_usd")).cast("decimal(38,2)")
    return pc.select(
        F.col("id").alias("contract_id"), "total_amount_usd", lines.alias("lines_usd"),
    ).select("contract_id", "total_amount_usd", "lines_usd",
             diff.alias("difference"), (diff == 0).alias("matches"))


def payment_schedule(pc: DataFrame, offsets=(30, 60)) -> DataFrame:
    """Two equal instalments per purchase contract, due ``offsets`` days after
    the contract date; each is half the total rounded half-even to cents."""
    plan = F.array(*[
        F.struct(F.lit(i + 1).alias("no"), F.lit(int(d)).alias("days"))
        for i, d in enumerate(offsets)
    ])
    n = len(offsets)
    return pc.select(
        F.col("id").alias("contract_id"), "contract_date", "total_amount_usd",
        F.explode(plan).alias("p"),
    ).select(
        "contract_id",
        F.col("p.no").cast("int").alias("instalment_no"),
        F.date_add("contract_date", F.col("p.days")).alias("due_date"),
        cents_even(F.col("total_amount_usd") / F.lit(n), 12).alias("amount_usd"),
    )


def price_sales_lines(dc: DataFrame, beer: DataFrame, fallback=FALLBACK_PRICE_RUB) -> DataFrame:
    """Each sales-contract line priced at the catalogue wholesale price, or at
    ``fallback`` when that price is missing or zero."""
    lines = sales_items(dc)
    prices = beer.select(F.col("id").alias("beer_id"), "wholesale_price_rub")
    price = F.coalesce(
        F.when(F.col("wholesale_price_rub") != 0, F.col("wholesale_price_rub")),
        F.lit(str(fallback)).cast(DecimalType(14, 2)),
    ).cast(DecimalType(14, 2))
    return lines.join(prices, "beer_id", "left").select(
        "contract_id", "line_no", "beer_id", "quantity",
        F.col("price_rub").alias("stated_price"),
        price.alias("list_price"),
        cents_even(F.col("quantity") * price).alias("amount"),
    )


def prepayments(dc: DataFrame, dpi: DataFrame) -> DataFrame:
    """One full prepayment per sales contract with a positive value, covering
    all plan items of the contract and dated the day before it starts."""
    value = _items_value("items", "price_rub")
    contracts = dc.select(
        F.col("id").alias("contract_id"), "start_date", value.alias("value"),
    ).where(F.col("value") > 0)
    items = dpi.groupBy("contract_id").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    return contracts.join(items, "contract_id", "left").select(
        "contract_id",
        cents_even("value").alias("amount"),
        F.date_sub("start_date", 1).alias("payment_date"),
        F.coalesce(F.col("ids"), F.array().cast("array<bigint>")).alias("plan_item_ids"),
    )


def daily_rates(op: DataFrame) -> DataFrame:
    """Per payment date: the rate of that day's last payment (highest seq)."""
    return supplier_payments(op).groupBy("payment_date").agg(
        F.max(F.struct("seq", "exchange_rate")).alias("last")
    ).select(
        F.col("payment_date").alias("rate_date"),
        F.col("last.seq").alias("seq"),
        F.col("last.exchange_rate").alias("rate"),
    )


def rate_as_of(op: DataFrame, start="2024-01-01", end="2026-06-30") -> DataFrame:
    """The USD/RUB rate in force on each calendar day: the rate on the latest
    supplier payment dated on or before it.

    Payments are first reduced to one row per payment date, so the ordered
    window below runs over at most one row per calendar day, whatever the
    volume of payments.
    """
    spark = op.sparkSession
    d0, d1 = as_date(start), as_date(end)
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(d0), F.lit(d1))).alias("day")
    )
    daily = daily_rates(op).where(F.col("rate_date") <= F.lit(d1))
    events = calendar.select(
        F.col("day"), F.lit(1).alias("kind"),
        F.lit(None).cast("date").alias("rate_date"), F.lit(None).cast("decimal(10,4)").alias("rate"),
    ).unionByName(daily.select(
        F.col("rate_date").alias("day"), F.lit(0).alias("kind"), "rate_date", "rate",
    ))
    w = Window.orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.last(F.when(F.col("kind") == 0, F.struct("rate_date", "rate")), ignorenulls=True).over(w)
    return events.withColumn("l", last).where(F.col("kind") == 1).select(
        "day", F.col("l.rate").alias("rate"), F.col("l.rate_date").alias("rate_date"),
    )


def rate_on(op: DataFrame, day) -> DataFrame:
    """A one-row table with the rate in force on ``day``."""
    d = date_lit(day)
    return supplier_payments(op).where(F.col("payment_date") <= d).agg(
        F.max(F.struct("payment_date", "seq", "exchange_rate")).alias("l")
    ).select(F.col("l.exchange_rate").alias("rate"))


def current_wholesale_prices(beer: DataFrame, op: DataFrame, as_of="2026-06-30") -> DataFrame:
    """The catalogue repriced at the rate in force on ``as_of``."""
    rate = rate_on(op, as_of).withColumn("k", F.lit(1))
    t = beer.withColumn("k", F.lit(1)).join(F.broadcast(rate), "k", "left")
    rub, whole, ret = ladder(F.col("last_price_usd"), F.col("rate"))
    return t.select(
        F.col("id").alias("beer_id"), "rate",
        rub.alias("price_rub"), whole.alias("wholesale_rub"), ret.alias("retail_rub"),
        (~whole.eqNullSafe(F.col("wholesale_price_rub"))).alias("changed"),
    )


def document_totals(lines: DataFrame, key: str, price: str, rate: str | None = None,
                    quantity: str = "quantity") -> DataFrame:
    """Header totals of line documents: the sum of quantity x price per
    ``key``, and with a ``rate`` column the total converted at that rate (the
    total is converted, not each line). Both round half-even to cents."""
    aggs = [F.sum(F.col(quantity) * F.col(price)).alias("_t")]
    if rate:
        aggs.append(F.first(rate).alias("_rate"))
    t = lines.groupBy(key).agg(*aggs)
    cols = [key, cents_even("_t").alias("total")]
    if rate:
        cols.append(cents_even(_converted("_t", "_rate")).alias("total_converted"))
    return t.select(*cols)
