"""Warehouse routing: the nearest warehouse with room for each venue and
brewery, and the allocation of purchased goods to warehouses.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopledger.functions.geo import EARTH_RADIUS_KM, haversine_km
from hopledger.session import new_work_dir
from hopledger.sources.snapshot import publish, table_dir, write_snapshot

# A search starts with cells that hold about this many warehouses.
WAREHOUSES_PER_CELL = 256
# Warehouses of one cell travel in lists of about this length; a single list is broadcast.
WAREHOUSES_PER_LIST = 10_000
# Cells of this side (in earth radii) hold the whole globe.
WHOLE_GLOBE = 4.0


def warehouse_room(warehouse: DataFrame, stock: DataFrame) -> DataFrame:
    """Warehouses with their stock, free room and whether they are full."""
    used = stock.groupBy(F.col("warehouse_id").alias("id")).agg(F.sum("quantity").alias("used"))
    t = warehouse.join(used, "id", "left").withColumn("used", F.coalesce(F.col("used"), F.lit(0)))
    return t.select("id", "latitude", "longitude", "capacity", "used",
                    (F.col("capacity") - F.col("used")).alias("room"),
                    (F.col("used") >= F.col("capacity")).alias("full"))


def _cell(side: float, *steps: int) -> Column:
    """The number of the cube of ``side`` earth radii that holds a row's place, or of the one some steps away."""
    lat, lon = F.radians(F.col("latitude").cast("double")), F.radians(F.col("longitude").cast("double"))
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    number = F.lit(0).cast("bigint")
    for axis, step in zip(axes, steps or (0, 0, 0)):
        number = number * (1 << 20) + F.floor((axis + 1) / side) + step
    return number


def _nearest_of(whs: str, also: tuple[str, ...] = ()) -> Column:
    """The nearest entry of a list of warehouses, ties to the lower id, with the columns ``also``."""
    def near(w):
        d = haversine_km(F.col("latitude"), F.col("longitude"), w["latitude"], w["longitude"])
        return F.struct(d.alias("d"), *[w[c].alias(c) for c in ("id", *also)])

    return F.array_min(F.transform(whs, near))


def nearest(parties: DataFrame, key: list[str], warehouses: DataFrame, side: float | None = None, total: int | None = None,
            also: tuple[str, ...] = ()) -> DataFrame:
    """``key``, ``warehouse_id`` and ``distance_km`` of the warehouse nearest to each party, and its columns ``also``.

    Parties look in their own and the adjoining cells of a grid. A warehouse found within one cell's side is
    the nearest; the other parties look again in cells twice as wide, until one cell holds the globe. Without
    warehouses the result is empty. Callers that know how many warehouses there are at most can give that as ``total``.
    """
    columns = ("id", "latitude", "longitude", *also)
    places = warehouses.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(*columns)
    total = places.count() if total is None else total
    if side is None:
        side = WHOLE_GLOBE / 2 ** math.ceil(math.log2(max(1, total / WAREHOUSES_PER_CELL)) / 2)
    waiting, found = parties.select(*key, "latitude", "longitude"), []
    while True:
        whole = side >= WHOLE_GLOBE
        part = F.pmod(F.xxhash64("id"), F.lit(-(-total // WAREHOUSES_PER_LIST) or 1))
        lists = places.groupBy(_cell(side).alias("cell"), part.alias("part")).agg(
            F.collect_list(F.struct(*columns)).alias("whs")).drop("part")
        if total <= WAREHOUSES_PER_LIST:
            lists = F.broadcast(lists)
        around = (-1, 0, 1)
        cells = [_cell(side)] if whole else [_cell(side, x, y, z) for x in around for y in around for z in around]
        hits = (waiting.withColumn("cell", F.explode(F.array(*cells))).join(lists, "cell")
                .select(*key, _nearest_of("whs", also).alias("near")).groupBy(*key).agg(F.min("near").alias("near"))
                .select(*key, F.col("near.id").alias("warehouse_id"), F.col("near.d").alias("distance_km"), *[f"near.{c}" for c in also]))
        if whole:
            return reduce(DataFrame.unionByName, found, hits)
        found.append(hits.where(F.col("distance_km") <= side * EARTH_RADIUS_KM).checkpoint())
        waiting = waiting.join(found[-1], key, "left_anti")
        side *= 2


def nearest_warehouse(venue: DataFrame, brewery: DataFrame, warehouse: DataFrame,
                      stock: DataFrame) -> DataFrame:
    """For every located venue and brewery: the nearest warehouse that is not
    full (ties to the lower id) with its distance, and the nearest overall."""
    key = ["party", "party_id"]
    parties = venue.select(F.lit("venue").alias("party"), F.col("id").alias("party_id"),
                           "latitude", "longitude").unionByName(
        brewery.select(F.lit("brewery").alias("party"), F.col("id").alias("party_id"),
                       "latitude", "longitude")
    ).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    rooms = warehouse_room(warehouse, stock)
    free = nearest(parties, key, rooms.where(~F.col("full")))
    overall = nearest(parties, key, rooms).select(*key, F.col("warehouse_id").alias("nearest_any_id"))
    return parties.select(*key).distinct().join(free, key, "left").join(overall, key, "left").select(
        *key, "warehouse_id", "distance_km", "nearest_any_id")


def _demands(pc: DataFrame) -> DataFrame:
    """The units that each purchase contract with goods brings."""
    quantity = F.aggregate(
        F.coalesce(F.col("items"), F.array()), F.lit(0).cast("decimal(38,3)"),
        lambda acc, x: (acc + F.greatest(F.coalesce(x["quantity"], F.lit(0)), F.lit(0)))
        .cast("decimal(38,3)"))
    return pc.select(F.col("id").alias("contract_id"), "brewery_id", "contract_date", quantity.alias("demand")) \
        .where(F.col("demand") > 0)


def _located(brewery: DataFrame) -> DataFrame:
    return brewery.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) \
        .select(F.col("id").alias("brewery_id"), "latitude", "longitude")


def _running_before(df: DataFrame, part: str, day: str, tie: str, value: str, out: str) -> DataFrame:
    """Sum of ``value`` over earlier rows of the same ``part`` in (day, tie)
    order, in two bounded stages: within each day, then across days."""
    w_in = Window.partitionBy(part, day).orderBy(tie).rowsBetween(Window.unboundedPreceding, -1)
    t = df.withColumn("_in", F.coalesce(F.sum(value).over(w_in), F.lit(0)))
    days = df.groupBy(part, day).agg(F.sum(value).alias("_d"))
    w_days = Window.partitionBy(part).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.coalesce(F.sum("_d").over(w_days), F.lit(0))).drop("_d")
    return t.join(days, [part, day], "left").withColumn(out, F.col("_in") + F.col("_before")) \
        .drop("_in", "_before")


def allocate_receipts_to_warehouses(pc: DataFrame, brewery: DataFrame, warehouse: DataFrame,
                                    stock: DataFrame) -> DataFrame:
    """Route each purchase contract's goods to the nearest warehouse with
    room, spilling to the next nearest as warehouses fill.

    In each round every contract with goods left asks the warehouse nearest
    to its brewery that still has room (capacity minus stock and what earlier
    rounds placed), which serves them in (contract date, id) order. A round
    fills each warehouse asked or serves all who asked it, so the rounds end
    when nothing is left to place or no warehouse has room. What no warehouse
    can take is reported with a NULL warehouse, and so are the goods of
    breweries without a known location. Returns ``contract_id, rank,
    warehouse_id, quantity, reason``; ``rank`` is the round.

    Each round is written once. What is left to place, the room left and the
    result are read from there, so that a round takes few jobs.
    """
    spark, amount = pc.sparkSession, "decimal(38,3)"
    breweries = _located(brewery)
    room = warehouse_room(warehouse, stock).where("latitude is not null and longitude is not null and room > 0").select(
        "id", "latitude", "longitude", F.col("room").cast(amount).alias("room"))
    room = publish(spark, "warehouse-room", {"room": room})["room"]
    total = room.count()
    asks = _demands(pc).join(breweries, "brewery_id", "left_semi").select(
        "contract_id", "brewery_id", "contract_date", F.lit(0).alias("rank"), F.lit(None).cast("bigint").alias("warehouse_id"),
        F.col("demand").cast(amount).alias("left"), F.lit(0).cast(amount).alias("got"))
    columns, schema = asks.columns, asks.schema

    def write(asks: DataFrame) -> tuple[str, int]:
        root = new_work_dir(spark, "allocation-round")
        return table_dir(root, "asks"), write_snapshot(spark, {"asks": asks}, root)["asks"]

    def read(*rounds: str) -> DataFrame:
        return spark.read.schema(schema).parquet(*rounds)

    rounds = [write(asks)[0]]
    while True:
        pending = read(rounds[-1]).where("left > got").withColumn("left", (F.col("left") - F.col("got")).cast(amount))
        if pending.isEmpty():
            break
        taken = read(*rounds).where("got > 0").select(
            F.col("warehouse_id").alias("id"), *[F.lit(None).cast(room.schema[c].dataType).alias(c) for c in ("latitude", "longitude")],
            (-F.col("got")).cast(amount).alias("room"))
        free = room.unionByName(taken).groupBy("id").agg(
            *[F.max(c).alias(c) for c in ("latitude", "longitude")], F.sum("room").cast(amount).alias("room")).where("room > 0")
        near = nearest(breweries, ["brewery_id"], free, total=total, also=("room",)).drop("distance_km")
        asks = _running_before(pending.drop("warehouse_id").join(near, "brewery_id"), "warehouse_id", "contract_date", "contract_id", "left", "ahead")
        got = F.least(F.col("left"), F.greatest(F.col("room") - F.col("ahead"), F.lit(0)))
        path, asked = write(asks.withColumn("got", got.cast(amount)).withColumn("rank", F.lit(len(rounds))).select(columns))
        if not asked:
            break
        rounds.append(path)
    nowhere = _demands(pc).join(breweries, "brewery_id", "left_anti").select(
        "contract_id", F.col("demand").alias("quantity"), F.lit("unknown_location").alias("reason"))
    leftover = pending.select("contract_id", F.col("left").alias("quantity"), F.lit("no_room").alias("reason"))
    unplaced = leftover.unionByName(nowhere).select(
        "contract_id", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("bigint").alias("warehouse_id"), "quantity", "reason")
    routed = read(*rounds).where("got > 0").select(
        "contract_id", "rank", "warehouse_id", F.col("got").alias("quantity"), F.lit(None).cast("string").alias("reason"))
    return routed.unionByName(unplaced)
