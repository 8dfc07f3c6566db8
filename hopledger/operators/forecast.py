"""Daily demand forecast per product, learned from shipments and the delivery plan.

Most of what ships in the coming weeks is already planned. Deliveries ship in parts around their planned day, so the
model learns which share of a planned quantity ships how many days before or after it, and spreads the planned
quantities of known contracts accordingly. The rest comes from contracts that have yet to start. Looking back from
earlier days shows how much of the usual demand that is, the first day after, the second, and so on; each product adds
that share of its own average day. Both parts are learned from the whole history before the forecast's first day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.functions.dates import date_lit
from hopledger.operators.facts import shipment_lines

# Days before and after the planned one that are learned; what ships later counts to the last.
EARLIEST, LATEST = -7, 45


def daily_units(tdi: DataFrame) -> DataFrame:
    """Shipped units per product and day over distinct shipment lines."""
    return shipment_lines(tdi).groupBy("beer_id", F.col("transfer_date").alias("day")).agg(
        F.sum("quantity").cast("double").alias("units"))


def shares_by_delay(lines: DataFrame, plan: DataFrame, start) -> DataFrame:
    """The share of planned quantities that ships each number of days after the planned day.

    Only deliveries planned so long before ``start`` that all of their parts can be known are counted.
    """
    ended = plan.where(F.col("planned_date") < F.date_sub(start, LATEST)).select(F.col("id").alias("plan_item_id"), "beer_id", "planned_date", "quantity")
    total = ended.agg(F.sum("quantity").cast("double").alias("planned"))
    delay = F.greatest(F.lit(EARLIEST), F.least(F.lit(LATEST), F.date_diff("transfer_date", "planned_date")))
    shipped = lines.select("plan_item_id", "beer_id", "transfer_date", F.col("quantity").alias("shipped")).join(ended, ["plan_item_id", "beer_id"])
    shipped = shipped.groupBy(delay.alias("delay")).agg(F.sum("shipped").cast("double").alias("shipped"))
    # one row of totals
    return shipped.crossJoin(F.broadcast(total)).select("delay", (F.col("shipped") / F.col("planned")).alias("share"))


def shares_of_new_contracts(lines: DataFrame, contracts: DataFrame, start, horizon: int) -> DataFrame:
    """For each day after a look back, the share of all shipped units that contracts starting since then account for.

    The whole history is cut into stretches of ``horizon`` days that end at ``start``.
    """
    ago = F.date_diff(start, "transfer_date") - 1
    ahead = F.lit(horizon - 1) - ago % horizon
    since = F.date_sub("transfer_date", ahead)
    new = F.when(F.col("start_date") >= since, F.col("quantity")).otherwise(0)
    return lines.join(contracts, "contract_id", "left").groupBy(ahead.cast("int").alias("ahead")).agg(
        (F.sum(new) / F.sum("quantity")).cast("double").alias("share"))


def demand_forecast(tdi: DataFrame, beer: DataFrame, dpi: DataFrame, dc: DataFrame, start="2026-06-01", horizon: int = 30) -> DataFrame:
    """Forecast units per product and day for ``horizon`` days from ``start``.

    Only shipments dated before ``start``, and contracts that start before it with their plans, are used.
    """
    start = date_lit(start)
    lines = shipment_lines(tdi).where(F.col("transfer_date") < start)
    contracts = dc.where(F.col("start_date") < start).select(F.col("id").alias("contract_id"), "start_date")
    plan = dpi.join(contracts.select("contract_id"), "contract_id", "left_semi")
    # at most one row per delay, and per day ahead
    delays, new = F.broadcast(shares_by_delay(lines, plan, start)), F.broadcast(shares_of_new_contracts(lines, contracts, start, horizon))
    near = plan.where(F.col("planned_date").between(F.date_sub(start, LATEST), F.date_add(start, horizon - EARLIEST)))
    planned = near.groupBy("beer_id", "planned_date").agg(F.sum("quantity").cast("double").alias("quantity")).crossJoin(delays).groupBy(
        "beer_id", F.expr("date_add(planned_date, delay)").alias("day")).agg(F.sum(F.col("quantity") * F.col("share")).alias("planned"))
    first = lines.agg(F.min("transfer_date").alias("first"))
    usual = lines.groupBy("beer_id").agg(F.sum("quantity").cast("double").alias("units")).crossJoin(F.broadcast(first)).select(
        "beer_id", (F.col("units") / F.date_diff(start, "first")).alias("usual"))
    days = beer.select(F.col("id").alias("beer_id"), F.posexplode(F.sequence(start, F.date_add(start, horizon - 1))).alias("ahead", "day"))
    found = days.join(new, "ahead", "left").join(usual, "beer_id", "left").join(planned, ["beer_id", "day"], "left")
    units = F.coalesce(F.col("planned"), F.lit(0.0)) + F.coalesce(F.col("usual") * F.col("share"), F.lit(0.0))
    return found.select("beer_id", "day", F.greatest(units, F.lit(0.0)).alias("forecast_units"))
