"""Approximate nearest neighbours through an inverted multi-index.

Vectors are cut in two halves, each quantised by its own centroids, so that every pair of centroids is a cell.
A query walks the cells by the summed distance of its halves to their centroids, with a heap, until the cells
hold ``share`` of all vectors; distances are computed to the vectors in them alone.

Centroids are fitted on a sample bounded by ``SAMPLE`` vectors, and their number grows with the table; all vectors are
indexed. Vectors are stored in blocks of neighbouring cells, a large cell in several. A query goes to the blocks of
the cells that it visits; a task holds one block of vectors and one of queries, and only each query's nearest
``count`` leave it.

Null, empty and zero vectors and those that hold null or non-finite numbers take no part, nor do rows without an
id or vectors shorter or longer than most of the sample. Equal distances are ordered by id.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.llm.storage import stored
from hopledger.llm.vectors import usable_vectors

#: Each half has so many centroids that a cell would hold about ``CELL`` vectors if all were alike, up to ``CENTROIDS``.
SAMPLE, CELL, CENTROIDS = 20_000, 100, 128
QUERY_BLOCK, VECTOR_BLOCK = 1000, 20_000


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ** 2).sum(1)[:, None] + (right ** 2).sum(1) - 2 * left @ right.T


def fit_centroids(points: np.ndarray, number: int, rounds: int = 12) -> np.ndarray:
    """Centroids by k-means from a spread of the points."""
    centroids = points[np.random.default_rng(3).permutation(len(points))[:number]]
    for _ in range(rounds):
        nearest = squared_distances(points, centroids).argmin(1)
        for k in np.unique(nearest):
            centroids[k] = points[nearest == k].mean(0)
    return centroids


def cell_walk(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> np.ndarray:
    """Which cells to visit, nearest pairs of centroids first, until they hold ``wanted`` vectors."""
    visited = np.zeros(sizes.shape, bool)
    by_first, by_second = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, held = [(first[by_first[0]] + second[by_second[0]], 0, 0)], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = by_first[i], by_second[j]
        visited[cell] = True
        held += sizes[cell]
        if j + 1 < len(second):
            heapq.heappush(heap, (first[by_first[i]] + second[by_second[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (first[by_first[i + 1]] + second[by_second[0]], i + 1, 0))
    return visited


def search_block(queries: pd.DataFrame, vectors: pd.DataFrame, count: int) -> pd.DataFrame:
    """Each query's nearest ``count`` of the block's vectors in the cells that it visits."""
    vectors = vectors.sort_values("cell", kind="stable")
    ids, cells = vectors["id"].to_numpy(), vectors["cell"].to_numpy()
    values = np.frombuffer(b"".join(vectors["vector"])).reshape(len(vectors), -1)
    asked = np.frombuffer(b"".join(queries["vector"])).reshape(len(queries), -1)
    visits = np.unpackbits(np.frombuffer(b"".join(queries["cells"]), np.uint8).reshape(len(queries), -1), axis=1).astype(bool)
    found, starts = [], np.flatnonzero(np.diff(cells, prepend=-1))
    for at in range(0, len(queries), 100):
        rough = np.full((len(asked[at:at + 100]), len(values)), np.inf)
        for start, end in zip(starts, [*starts[1:], len(cells)]):
            visiting = np.flatnonzero(visits[at:at + 100, cells[start]])
            rough[visiting, start:end] = squared_distances(asked[at + visiting], values[start:end])
        for query, vector, row in zip(queries["id"].iloc[at:at + 100], asked[at:at + 100], rough):
            row[ids == query] = np.inf
            open_to = int(np.isfinite(row).sum())
            if open_to > count:
                limit = np.partition(row, count - 1)[count - 1]
                near = np.flatnonzero(row <= limit + 1e-9 * (1 + abs(limit) + vector @ vector))
            else:
                near = np.flatnonzero(np.isfinite(row))
            exact = np.sqrt(((values[near] - vector) ** 2).sum(1))
            best = np.lexsort((ids[near], exact))[:count]
            found += [(query, ids[near[k]], exact[k]) for k in best]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest_neighbours(embeddings: DataFrame, is_query: Column, count: int = 10, share: float = 0.8) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and the distance ``score`` of the nearest ``count`` other vectors found."""
    spark = embeddings.sparkSession

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, vectors = usable_vectors(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(places)), pa.array([v.tobytes() for v in vectors], pa.binary())], ["id", "vector"])

    vectors = stored(embeddings.where("vec_id is not null").select("vec_id", "embedding").mapInArrow(usable, "id bigint, vector binary"), "vectors")
    total = vectors.count()
    part = int(min(1.0, SAMPLE / max(1, total)) * (1 << 20)) + 1
    sample = [row[0] for row in vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < part).select("vector").limit(SAMPLE).collect()]
    if not sample:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    length = Counter(map(len, sample)).most_common(1)[0][0]
    points = np.frombuffer(b"".join(v for v in sample if len(v) == length)).reshape(-1, length // 8)
    half = -(-points.shape[1] // 2)
    number = min(CENTROIDS, max(8, round((total / CELL) ** 0.5)))
    centroids = fit_centroids(points[:, :half].copy(), number), fit_centroids(points[:, half:].copy(), number)
    shape = len(centroids[0]), len(centroids[1])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.frombuffer(b"".join(batch.column(1).to_pylist())).reshape(batch.num_rows, -1)
                cells = [squared_distances(x, c).argmin(1) for x, c in zip((values[:, :half], values[:, half:]), centroids)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells[0] * shape[1] + cells[1], pa.int32())], ["id", "vector", "cell"])

    index = stored(vectors.where(F.length("vector") == length).mapInArrow(place, "id bigint, vector binary, cell int"), "cells")
    sizes = np.zeros(shape[0] * shape[1], np.int64)
    for cell, size in index.groupBy("cell").count().collect():  # one row per cell
        sizes[cell] = size
    wanted = max(share * sizes.sum(), count + 1)

    # cells in order fill blocks of about VECTOR_BLOCK vectors; a cell that is larger has blocks of its own
    parts = np.maximum(1, -(-sizes // VECTOR_BLOCK))
    first = np.zeros(len(sizes), np.int64)
    block, held = 0, 0
    for cell, size in enumerate(sizes):
        if held and held + size > VECTOR_BLOCK:
            block, held = block + 1, 0
        first[cell], held = block, held + size
        if parts[cell] > 1:
            block, held = block + int(parts[cell]), 0

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.frombuffer(b"".join(batch.column(1).to_pylist())).reshape(batch.num_rows, -1)
                near = [squared_distances(x, c) for x, c in zip((values[:, :half], values[:, half:]), centroids)]
                visited = [cell_walk(a, b, sizes.reshape(shape), wanted).ravel() for a, b in zip(*near)]
                blocks = [sorted({int(first[c]) + part for c in np.flatnonzero(cells & (sizes > 0)) for part in range(parts[c])}) for cells in visited]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([np.packbits(cells).tobytes() for cells in visited], pa.binary()),
                                                  pa.array(blocks, pa.list_(pa.int64()))], ["id", "vector", "cells", "blocks"])

    queries = index.where(is_query).select("id", "vector").mapInArrow(walk, "id bigint, vector binary, cells binary, blocks array<bigint>")
    query_blocks = max(1, -(-index.where(is_query).count() // QUERY_BLOCK))
    # one row per cell
    places = F.broadcast(spark.createDataFrame([(c, int(first[c]), int(parts[c])) for c in np.flatnonzero(sizes).tolist()], "cell int, first bigint, parts bigint"))
    held_in = F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts"))
    left = queries.select("id", "vector", "cells", F.explode("blocks").alias("v"), F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("q")).groupBy("q", "v")
    right = index.join(places, "cell").select("id", "vector", "cell", held_in.alias("v"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("q")).groupBy("q", "v")

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})
        return search_block(asked, held, count)

    found = left.cogroup(right).applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    return (found.selectExpr("*", "row_number() over (partition by query_id order by score, vec_id) as rank")
            .where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))
