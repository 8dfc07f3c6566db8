"""Choosing the warehouses that ship each open delivery.

Deliveries are served by planned date: each takes what it misses from the warehouse nearest to its venue that still has
the product, then from the next nearest. What a delivery gets in all depends on running sums alone, so deliveries for
which nothing is left are settled first. The others are read in order by tasks that remember each product's stock.
Products with too many of them go through rounds: until some warehouse runs dry everybody takes from the nearest one,
so a round serves all deliveries before that moment, and there are no more rounds than warehouses.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.functions.dates import date_lit
from hopledger.functions.geo import haversine_km
from hopledger.functions.ordering import running_total
from hopledger.operators.reports import shipped_per_plan_item
from hopledger.sources.snapshot import publish

#: Products with more deliveries to serve than this go through rounds first.
READ_AT_ONCE = 100_000

AMOUNT = "decimal(38,3)"
# Deliveries of a product are served by day, those without a date last, then by id.
STRETCH = ["day", "stretch"]
TAKEN = f"plan_item_id bigint, beer_id bigint, planned_date date, warehouse_id bigint, quantity {AMOUNT}, lat double, lon double, w_lat double, w_lon double"


def open_deliveries(dpi: DataFrame, tdi: DataFrame, dc: DataFrame, venue: DataFrame) -> DataFrame:
    """Plan items that are not shipped in full, with the missing quantity ``left`` and the venue's place."""
    place = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    venues = venue.where(place).select(F.col("id").alias("venue_id"), F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"))
    contracts = dc.select(F.col("id").alias("contract_id"), "venue_id").join(venues, "venue_id").drop("venue_id")
    items = shipped_per_plan_item(dpi, tdi).select(F.col("id").alias("plan_item_id"), "contract_id", "beer_id", "planned_date",
                                                   (F.col("quantity") - F.col("shipped")).cast(AMOUNT).alias("left"))
    return items.where(F.col("left") > 0).join(contracts, "contract_id", "left").drop("contract_id").withColumns(
        {"day": F.coalesce("planned_date", date_lit("9999-12-31")), "stretch": F.expr("plan_item_id div 4096")})


def stocked(stock: DataFrame, warehouse: DataFrame) -> DataFrame:
    """What each known warehouse holds of each product, with the warehouse's place."""
    places = warehouse.select(F.col("id").alias("warehouse_id"), F.col("latitude").cast("double").alias("w_lat"), F.col("longitude").cast("double").alias("w_lon"))
    held = stock.where(F.col("quantity") > 0).dropDuplicates(["warehouse_id", "beer_id"])
    return held.select("warehouse_id", "beer_id", F.col("quantity").cast(AMOUNT).alias("room")).join(places, "warehouse_id")


def _distances(lat: float, lon: float, places: np.ndarray) -> np.ndarray:
    """Half the angle's squared sine, which grows with the distance."""
    lat, lon, other = np.radians(lat), np.radians(lon), np.radians(places)
    return np.sin((other[:, 0] - lat) / 2) ** 2 + np.cos(lat) * np.cos(other[:, 0]) * np.sin((other[:, 1] - lon) / 2) ** 2


def _serve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads a product's warehouses, by id, then its deliveries in order; gives what each takes from where."""
    product, rooms, places = None, [], np.zeros((0, 2))
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["beer_id"] != product:
                product, rooms = row["beer_id"], []
            if row["plan_item_id"] is None:
                rooms.append([row["warehouse_id"], row["room"], row["w_lat"], row["w_lon"]])
                places = np.array([room[2:] for room in rooms])
                continue
            located = row["lat"] is not None
            order = np.argsort(_distances(row["lat"], row["lon"], places), kind="stable") if located and rooms else range(len(rooms))
            left = row["left"]
            for i in order:
                got = min(left, rooms[i][1])
                if got > 0:
                    left -= got
                    rooms[i][1] -= got
                    out.append((row["plan_item_id"], product, row["planned_date"], rooms[i][0], got, row["lat"], row["lon"], *rooms[i][2:]))
                if not left:
                    break
            if any(room[1] == 0 for room in rooms):
                rooms = [room for room in rooms if room[1]]
                places = np.array([room[2:] for room in rooms]).reshape(-1, 2)
        kinds = [pa.int64(), pa.int64(), pa.date32(), pa.int64(), pa.decimal128(38, 3), *[pa.float64()] * 4]
        columns = [*zip(*out)] or [()] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], [part.split()[0] for part in TAKEN.split(", ")])


def _nearest_stocked() -> Column:
    """The nearest of a product's warehouses, or that of the lowest id where the venue's place is unknown."""
    distance = lambda w: F.coalesce(haversine_km(F.col("lat"), F.col("lon"), w["w_lat"], w["w_lon"]), F.lit(0.0))
    return F.array_min(F.transform("warehouses", lambda w: F.struct(distance(w).alias("km"), w["warehouse_id"].alias("warehouse_id"))))["warehouse_id"]


def _one_round(waiting: DataFrame, rooms: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What deliveries take until a product's first warehouse runs dry, who still waits, and the stock that is left."""
    spark, place = waiting.sparkSession, F.struct(*STRETCH, "plan_item_id")
    # one entry per warehouse
    lists = rooms.groupBy("beer_id").agg(F.collect_list(F.struct("warehouse_id", "w_lat", "w_lon")).alias("warehouses"))
    asking = waiting.join(lists, "beer_id").withColumn("warehouse_id", _nearest_stocked()).drop("warehouses")
    asking = running_total(asking, ["beer_id", "warehouse_id"], STRETCH, ["plan_item_id"], "left", "asked").join(rooms, ["beer_id", "warehouse_id"])
    dry = asking.where(F.col("asked") >= F.col("room")).groupBy("beer_id").agg(F.min(place).alias("stop"))
    got = F.when(F.col("stop").isNull() | (place < F.col("stop")), F.col("left")).when(
        place == F.col("stop"), F.col("room") - F.col("asked") + F.col("left")).otherwise(0)
    served = publish(spark, "dispatch-round", {"served": asking.join(dry, "beer_id", "left").withColumn("quantity", got.cast(AMOUNT)).drop("stop")})["served"]
    used = served.groupBy("beer_id", "warehouse_id").agg(F.sum("quantity").alias("used"))
    rooms = rooms.join(used, ["beer_id", "warehouse_id"], "left").withColumn(
        "room", (F.col("room") - F.coalesce(F.col("used"), F.lit(0))).cast(AMOUNT)).drop("used").where(F.col("room") > 0)
    rest = served.withColumn("left", (F.col("left") - F.col("quantity")).cast(AMOUNT)).where(F.col("left") > 0).select(waiting.columns)
    written = publish(spark, "dispatch-left", {"rest": rest, "rooms": rooms})
    return served.where(F.col("quantity") > 0), written["rest"], written["rooms"]


def plan_dispatch(dpi: DataFrame, tdi: DataFrame, dc: DataFrame, venue: DataFrame, warehouse: DataFrame, stock: DataFrame,
                  read_at_once: int = READ_AT_ONCE) -> DataFrame:
    """One row per open delivery and warehouse that ships a part of it, with the part and the distance.

    What no warehouse can cover is a row without a warehouse. Venues without a known place take warehouses by id.
    """
    rooms = stocked(stock, warehouse)
    held = rooms.groupBy("beer_id").agg(F.sum("room").alias("held"))
    waiting = running_total(open_deliveries(dpi, tdi, dc, venue), ["beer_id"], STRETCH, ["plan_item_id"], "left", "asked").join(held, "beer_id", "left")
    remains = F.coalesce(F.col("held"), F.lit(0)) - F.col("asked") + F.col("left")
    covered = F.greatest(F.lit(0), F.least(F.col("left"), remains)).cast(AMOUNT)
    waiting = publish(dpi.sparkSession, "open-deliveries", {"waiting": waiting.withColumn("covered", covered).drop("asked", "held")})["waiting"]
    missing = (F.col("left") - F.col("covered")).cast(AMOUNT)
    nowhere = waiting.where(missing > 0).select("plan_item_id", F.lit(None).cast("bigint").alias("warehouse_id"), "beer_id", "planned_date",
                                                missing.alias("quantity"), F.lit(None).cast("double").alias("distance_km"))
    waiting = waiting.where(F.col("covered") > 0).withColumn("left", F.col("covered")).drop("covered")
    sizes = waiting.groupBy("beer_id").agg(F.count(F.lit(1)).alias("n"))
    busy = sizes.where(F.col("n") > read_at_once).select("beer_id")
    short, short_rooms = (side.join(busy, "beer_id", "left_anti") for side in (waiting, rooms))
    waiting, rooms = (side.join(busy, "beer_id", "left_semi") for side in (waiting, rooms))
    # a product's warehouses have no day and so come before its deliveries
    ordered = short_rooms.unionByName(short, allowMissingColumns=True)
    ordered = ordered.repartition("beer_id").sortWithinPartitions("beer_id", *STRETCH, "plan_item_id", "warehouse_id")
    taken = [ordered.mapInArrow(_serve, TAKEN)]
    while not waiting.isEmpty():
        served, waiting, rooms = _one_round(waiting, rooms)
        taken.append(served)
    columns = ["plan_item_id", "warehouse_id", "beer_id", "planned_date", "quantity",
               haversine_km(F.col("lat"), F.col("lon"), F.col("w_lat"), F.col("w_lon")).alias("distance_km")]
    return reduce(DataFrame.unionByName, (part.select(columns) for part in taken), nowhere)
