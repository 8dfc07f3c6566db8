"""Accepting requests in order while they fit a cap.

A request is accepted when its quantity fits what earlier accepted ones left of the cap, and when none of them has the
same document. Rejected requests use nothing, so a later, smaller one can still fit. Most groups fit as a whole and need
no order. The others are read in order by tasks that remember a total and the documents seen; groups too large for
that are first shortened by rounds of running sums, each of which accepts everything up to the first overflow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopledger.functions.ordering import running_total
from hopledger.sources.snapshot import publish

#: Groups of more requests than this are shortened before one task reads them.
READ_AT_ONCE = 10_000


def _reader(key: list[str], once: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds ``accepted`` to requests that come sorted by key and order."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, used, seen = None, 0, set()
        for batch in batches:
            accepted = []
            for *own, document, quantity, room in zip(*(batch.column(name).to_pylist() for name in (*key, once, "quantity", "room"))):
                if own != group:
                    group, used, seen = own, 0, set()
                fits = document not in seen and used + quantity <= room
                if fits:
                    used += quantity
                    seen.add(document)
                accepted.append(fits)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(accepted, pa.bool_())], [*batch.schema.names, "accepted"])

    return read


def _in_order(key: str, once: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fills in ``accepted``, ``reason`` and ``used`` of contested requests that come sorted by key and order."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, used, seen = None, 0, set()
        for batch in batches:
            decided = []
            contested = batch.filter(batch.column("contested"))
            for own, document, quantity, cap, reason in zip(*(contested.column(name).to_pylist() for name in (key, once, "quantity", "cap", "reason"))):
                if own != group:
                    group, used, seen = own, 0, set()
                if reason is None:
                    reason = "duplicate" if document in seen else "over_cap" if used + quantity > cap else None
                    if reason is None:
                        used += quantity
                        seen.add(document)
                decided.append((reason is None, reason, used))
            for name, values in zip(("accepted", "reason", "used"), zip(*decided)):
                place = batch.schema.get_field_index(name)
                filled = pc.replace_with_mask(batch.column(name), batch.column("contested"), pa.array(values, batch.schema.field(name).type))
                batch = batch.set_column(place, batch.schema.field(name), filled)
            yield batch

    return read


def decide_in_order(requests: DataFrame, key: str, order: list[str], once: str) -> DataFrame:
    """``requests`` with ``accepted``, ``reason`` and ``used``, what their group has used of its cap by then.

    Requests that come with a ``reason`` are rejected for it, others as ``duplicate`` or ``over_cap``. A group is read
    by one task, so none should be large. Requests that come dealt out by ``key`` aren't shuffled again.
    """
    ordered = Window.partitionBy(key).orderBy(*order)
    upto, whole = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow), ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    asks = F.col("reason").isNull()
    asked = F.sum(F.when(asks, F.col("quantity")))
    fits = (asked.over(whole) <= F.col("cap")) & (F.size(F.collect_set(F.when(asks, F.col(once))).over(whole)) == F.count(F.when(asks, True)).over(whole))
    tagged = requests.withColumns({"accepted": asks, "used": F.coalesce(asked.over(upto), F.lit(0)).cast("decimal(38,3)"),
                                   "contested": F.coalesce(~fits, F.lit(False))})
    tagged = tagged.sortWithinPartitions(key, *order)
    return tagged.mapInArrow(_in_order(key, once), tagged.schema).drop("contested")


def _one_round(waiting: DataFrame, key: list[str], buckets: list[str], order: list[str], once: str) -> DataFrame:
    """``waiting`` with ``accepted`` (null while undecided) and ``room``, what the round left of the cap."""
    place = F.struct(*buckets, *order)
    waiting = waiting.withColumn("_place", place).withColumn("_first", F.min("_place").over(Window.partitionBy(*key, once)))
    leads = F.col("_place") == F.col("_first")
    summed = running_total(waiting.withColumn("_counted", F.when(leads, F.col("quantity")).otherwise(0)), key, buckets, order, "_counted", "_total")
    over = leads & (F.col("_total") > F.col("room"))
    stops = summed.where(over).groupBy(*key).agg(F.min("_place").alias("_stop"))
    summed = summed.join(stops, key, "left")
    taken = summed.where(leads & (F.col("_stop").isNull() | (F.col("_place") < F.col("_stop")))).groupBy(*key).agg(F.sum("quantity").alias("_taken"))
    left = (F.col("room") - F.coalesce(F.col("_taken"), F.lit(0))).cast("decimal(38,3)")
    hopeless = (F.col("_first") < F.col("_stop")) | (F.col("_steady") & (F.col("quantity") > left))
    decision = (F.when(F.col("_stop").isNull() | (F.col("_place") < F.col("_stop")), leads)
                .when((F.col("_place") == F.col("_stop")) | hopeless, F.lit(False)))
    return summed.join(taken, key, "left").withColumn("accepted", decision).withColumn("room", left).select(*waiting.columns[:-2], "accepted")


def accept_within_cap(requests: DataFrame, key: list[str], buckets: list[str], order: list[str], once: str,
                      read_at_once: int = READ_AT_ONCE) -> DataFrame:
    """``requests`` with ``accepted``, decided per ``key`` in (``buckets``, ``order``) order.

    Requests hold ``quantity`` and their group's ``cap``, neither null, and ``once``, the column of which each value is
    accepted once. ``buckets`` cut a group into consecutive stretches; no two requests of a group are equal in all of
    ``buckets`` and ``order``.
    """
    columns = [*requests.columns, "accepted"]
    groups = requests.groupBy(*key).agg(
        F.sum(F.greatest(F.col("quantity"), F.lit(0))).alias("_asked"), F.max("cap").cast("decimal(38,3)").alias("room"),
        F.count(F.lit(1)).alias("_n"), F.count_distinct(once).alias("_documents"), (F.min("quantity") >= 0).alias("_steady"))
    groups = groups.withColumn("_free", (F.col("_asked") <= F.col("room")) & (F.col("_n") == F.col("_documents"))).drop("_asked", "_documents")
    large = not groups.where(~F.col("_free") & (F.col("_n") > read_at_once)).isEmpty()
    tagged = requests.join(groups, key)
    done = [tagged.where("_free").withColumn("accepted", F.lit(True))]
    contested = tagged.where(~F.col("_free"))
    short = [contested.where(F.col("_n") <= read_at_once)]
    waiting = contested.where(F.col("_n") > read_at_once)
    while large:
        decided = publish(requests.sparkSession, "capacity-round", {"requests": _one_round(waiting, key, buckets, order, once)})["requests"]
        done.append(decided.where(F.col("accepted").isNotNull()))
        rest = decided.where(F.col("accepted").isNull()).drop("accepted", "_n")
        rest = rest.join(rest.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")), key).select(waiting.columns)
        short.append(rest.where(F.col("_n") <= read_at_once))
        waiting = rest.where(F.col("_n") > read_at_once)
        large = not waiting.isEmpty()
    ordered = reduce(DataFrame.unionByName, short).repartition(*key).sortWithinPartitions(*key, *buckets, *order)
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in ordered.schema) + ", accepted boolean"
    done.append(ordered.mapInArrow(_reader(key, once), schema))
    return reduce(DataFrame.unionByName, (part.select(columns) for part in done))
