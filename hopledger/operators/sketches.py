"""Approximate reach and price distribution over all shipments.

Distinct venues are estimated with HyperLogLog++ sketches and prices with the
Greenwald-Khanna quantile summary, both merged map-side, so each job is one
pass over the shipment lines plus a small shuffle of sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.functions.dates import month_start
from hopledger.operators.facts import shipment_lines

# Relative standard deviation of the distinct-count sketches.
REACH_RSD = 0.02
ACTIVE_RSD = 0.005
# Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def _lines_with_venue(tdi: DataFrame, dc: DataFrame) -> DataFrame:
    contracts = dc.select(F.col("id").alias("contract_id"), "venue_id")
    return shipment_lines(tdi).join(contracts, "contract_id", "inner")


def approx_venue_reach(tdi: DataFrame, dc: DataFrame, rsd: float = REACH_RSD) -> DataFrame:
    """Per product and month: exact distinct lines, estimated distinct venues."""
    t = _lines_with_venue(tdi, dc).groupBy("beer_id", month_start("transfer_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("venue_id", rsd).alias("venues"),
    )
    return t.select("beer_id", "month", F.col("lines").cast("bigint").alias("lines"),
                    F.least(F.col("venues"), F.col("lines")).cast("bigint").alias("venues"))


def approx_active_venues(tdi: DataFrame, dc: DataFrame, rsd: float = ACTIVE_RSD) -> DataFrame:
    """Per month: exact distinct lines and estimated venues with a shipment."""
    t = _lines_with_venue(tdi, dc).groupBy(month_start("transfer_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("venue_id", rsd).alias("active_venues"),
    )
    return t.select("month", F.col("lines").cast("bigint").alias("lines"),
                    F.least(F.col("active_venues"), F.col("lines")).cast("bigint").alias("active_venues"))


def shipment_price_quantiles(tdi: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per product: number of priced lines, approximate median and 90th percentile price."""
    t = shipment_lines(tdi).where(F.col("actual_price").isNotNull()).groupBy("beer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("actual_price", [0.5, 0.9], accuracy).alias("q"),
    )
    return t.select("beer_id", F.col("n").cast("bigint").alias("n"),
                    F.col("q")[0].cast("decimal(14,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(14,2)").alias("p90"))
