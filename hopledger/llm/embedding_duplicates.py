"""Near-duplicate embeddings by Euclidean p-stable hashing with an exact cosine check.

Normalised vectors are projected on random directions, shifted and cut into steps; ``PROJECTIONS`` such steps
make a bucket and ``TABLES`` tables each have their own. At cosine 0.93 two vectors share a bucket of at least
one table with chance 0.998, and nearer ones all but surely. Vectors of one bucket are compared by cosine in
double precision. A pair counts in the first table that it shares, so sums over tables count it once, and only
sums and one link per vector leave a task. Buckets beyond ``BLOCK`` vectors are dealt into parts that meet two
by two. Equal vectors go as one, with their number.

Only vectors with equal labels are compared. Vectors without a label, null, empty or zero ones and those that
hold null or non-finite numbers are linked with nothing. Rows that share an id share a component.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.llm.components import connected_components
from hopledger.llm.near_duplicates import mixed
from hopledger.llm.storage import stored
from hopledger.llm.vectors import usable_vectors

TABLES, PROJECTIONS, WIDTH = 80, 16, 2.0
BLOCK = 1000


@functools.lru_cache(maxsize=4)
def projections(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Random directions and shifts for vectors of a length."""
    random = np.random.default_rng(11)
    return random.normal(size=(length, TABLES * PROJECTIONS)), random.uniform(0, WIDTH, TABLES * PROJECTIONS)


def bucket_keys(unit: np.ndarray) -> np.ndarray:
    """The bucket of each unit vector in each table, hashed to 64 bits."""
    directions, shifts = projections(unit.shape[1])
    steps = np.floor((unit @ directions + shifts) / WIDTH)
    steps = steps.astype(np.int64).view(np.uint64).reshape(len(unit), TABLES, PROJECTIONS)
    keys = np.broadcast_to(np.arange(TABLES, dtype=np.uint64), (len(unit), TABLES))
    for i in range(PROJECTIONS):
        keys = mixed(keys * np.uint64(31) + steps[:, :, i])
    return keys


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``unit``, the normalised vector's doubles, of each usable row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, vectors = usable_vectors(batch.column(2))
            units = []
            for vector in vectors:
                vector = vector / np.abs(vector).max()  # so that squares neither overflow nor vanish
                units.append((vector / np.sqrt(vector @ vector)).tobytes())
            kept = batch.select([0, 1]).take(pa.array(places))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(units, pa.binary())], ["vec_id", "label", "unit"])

    usable = embeddings.where("vec_id is not null and label is not null").select("vec_id", F.col("label").cast("bigint"), "embedding")
    return usable.mapInArrow(run, "vec_id bigint, label bigint, unit binary")


def bucketed(classes: DataFrame) -> DataFrame:
    """``vec`` and the ``buckets`` of each class of equal vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column(1).to_pylist()
            keys: list[np.ndarray] = [np.empty(0)] * len(units)
            for length in set(map(len, units)):
                same = [i for i, unit in enumerate(units) if len(unit) == length]
                for i, row in zip(same, bucket_keys(np.frombuffer(b"".join(units[i] for i in same)).reshape(len(same), -1))):
                    keys[i] = row.view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.int64()))], ["vec", "buckets"])

    return classes.select("vec", "unit").mapInArrow(run, "vec bigint, buckets array<bigint>")


def block_links(vecs: np.ndarray, copies: np.ndarray, unit: np.ndarray, part: np.ndarray, bucket: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a block: its links that first show in this bucket, and the smallest vector it reaches."""
    near = unit @ unit.T >= least
    np.fill_diagonal(near, False)
    if part.min() != part.max():
        near &= part[:, None] != part  # pairs within a part are another block's
    left, right = np.nonzero(near)
    if not len(left):
        return np.zeros(len(vecs), np.int64), vecs
    keys = bucket_keys(unit).view(np.int64)
    table = int((keys == bucket).all(0).argmax())
    new = np.ones(len(left), bool)
    for earlier in range(table):
        new &= keys[left, earlier] != keys[right, earlier]
    links = np.bincount(left[new], copies[right[new]], minlength=len(vecs)).astype(np.int64)
    reached = vecs.copy()
    while True:
        lower = reached.copy()
        np.minimum.at(lower, left, reached[right])
        if (lower == reached).all():
            return links, reached
        reached = lower


def bucket_links(classes: DataFrame, least: float) -> DataFrame:
    """``vec``, ``links`` first seen in one bucket, and a vector ``reached`` there."""
    keys = bucketed(classes).select("vec", F.explode("buckets").alias("bucket")).join(classes.select("vec", "label"), "vec")
    shared = (keys.groupBy("label", "bucket").agg(F.count("*").alias("n")).where("n > 1")
              .select("label", "bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts")))
    dealt = keys.join(shared, ["label", "bucket"]).withColumn("part", F.expr("cast(pmod(xxhash64(vec), parts) as int)"))
    dealt = dealt.select("vec", "label", "bucket", "part", F.explode(F.expr("sequence(0, parts - 1)")).alias("other"))
    blocks = (dealt.join(classes.select("vec", "copies", "unit"), "vec")
              .groupBy("label", "bucket", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"))
              .agg(F.collect_list(F.struct("vec", "copies", "part", "unit")).alias("members")).select("bucket", "members"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, members in zip(batch.column(0).to_pylist(), batch.column(1)):
                vecs, copies, part, units = members.values.flatten()
                unit = np.frombuffer(b"".join(units.to_pylist())).reshape(len(vecs), -1)
                vecs = vecs.to_numpy()
                links, reached = block_links(vecs, copies.to_numpy(), unit, part.to_numpy(), bucket, least)
                found = reached != vecs
                found |= links > 0
                yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (vecs, links, reached)], ["vec", "links", "reached"])

    return blocks.mapInArrow(run, "vec bigint, links bigint, reached bigint")


def near_duplicate_embeddings(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``n_links`` counts the other vectors at cosine ``least`` or more; the component is the smallest id linked.
    """
    units = stored(unit_vectors(embeddings), "units")
    classes = stored(units.groupBy("label", "unit").agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies")), "vector-classes")
    found = stored(bucket_links(classes, least), "vector-links")
    components = connected_components(found.select(F.col("vec").alias("a"), F.col("reached").alias("b")))
    links = found.groupBy("vec").agg(F.sum("links").alias("links"))
    described = (classes.join(links, "vec", "left").join(components.withColumnRenamed("node", "vec"), "vec", "left")
                 .select("label", "unit", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                         F.coalesce("component", "vec").alias("component_id")))
    by_row = units.join(described, ["label", "unit"]).groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return (embeddings.select("vec_id").join(by_row, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.expr("vec_id <=> component_id")))
