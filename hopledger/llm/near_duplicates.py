"""Near-duplicate documents: banded MinHash, sequential Bayesian verification, exact confirmation.

1. Each document is sketched: the set of its word shingles, hashed to 64 bits, gives a digest of the whole
   set and a MinHash signature. Documents with equal sets form a class and go on as one.
2. Signature bands put similar classes into common buckets, where all members meet inside one task. Only a link
   from each to the first member that it reaches leaves the task, so links grow with documents and not with the
   square of a group. Buckets beyond ``CROWD`` classes are dealt into parts, and each two parts meet in a task.
3. Members are compared in batches of signature values, by one byte of each: chance agreement only lets more pairs
   pass. A pair is dropped as soon as the posterior chance that it is similar enough falls below ``MISS``. The
   surviving pairs only gather families.
4. Inside each family all links are decided on full shingle sets through an index of their shingles. Families
   beyond ``FAMILY`` documents or ``FAMILY_SHINGLES`` shingles are dealt into parts, and each two parts meet in a
   task of their own, so that its memory stays bounded however long the texts are.

White space and case are those of ASCII. A document with fewer words than a shingle has them as one; one that
is null or has no words has no shingles and is linked with nothing. Rows without an id are linked with nothing
either. Rows that share an id share a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.llm.components import connected_components
from hopledger.llm.memory import kept
from hopledger.llm.storage import stored

BANDS, ROWS = 28, 5
#: Signature values compared at a time, and the chance of dropping a pair that is similar enough.
BATCH, MISS = 35, 1e-6
FAMILY, FAMILY_SHINGLES, CROWD = 1500, 3_000_000, 4000
#: The parts that one part meets: each other one; a single part meets itself.
MEETS = "if(parts = 1, array(0), filter(sequence(0, parts - 1), x -> x <> part))"
REMEMBERED = 500_000

RANDOM = np.random.default_rng(7)
FACTORS = (RANDOM.integers(0, 2 ** 31, (BANDS * ROWS, 1), np.int64) * 2 + 1).astype(np.uint32)
SHIFTS = RANDOM.integers(0, 2 ** 32, (BANDS * ROWS, 1), np.int64).astype(np.uint32)


class WordHashes(dict):
    """64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``size`` words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(kept("word hashes", WordHashes).__getitem__, words), np.uint64, len(words))
    size = max(1, min(size, len(words)))
    whole = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        whole = mixed(whole + hashes[i:i + len(whole)])
    return np.unique(whole)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over the set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2 ** 32 - 1, np.uint32)
    for at in range(0, len(values), 512):
        np.minimum(least, (values[at:at + 512] * FACTORS + SHIFTS).min(1), out=least)
    return least


def bucket_keys(signatures: np.ndarray) -> np.ndarray:
    """The bucket of each signature in each band, hashed to 64 bits."""
    values = signatures.reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
    for i in range(ROWS):
        keys = mixed(keys * np.uint64(31) + values[:, :, i])
    return keys.view(np.int64)


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, the set's ``digest``, its ``buckets`` and a byte of each value of its ``signature``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), size) for text in batch.column(1)]
            signatures = np.array([signature(s) for s in sets], np.uint32).reshape(-1, BANDS * ROWS)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(map(len, sets), pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array(list(bucket_keys(signatures)), pa.list_(pa.int64())),
                pa.array([s.tobytes() for s in signatures.astype(np.uint8)], pa.binary())],
                ["doc_id", "n_shingles", "digest", "buckets", "signature"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>, signature binary")


def least_matches(similarity: float) -> list[tuple[int, int]]:
    """After each batch: values compared, and the fewest matches that leave a chance of at least ``MISS``.

    With a uniform prior, the posterior chance that the similarity reaches s after m matches in n values is
    that of at most m successes in n + 1 trials of chance s.
    """
    bounds = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        total, m = 0.0, -1
        while total < MISS:
            m += 1
            total += comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
        bounds.append((n, m))
    return bounds


def plausible(one: np.ndarray, others: np.ndarray, bounds: list[tuple[int, int]]) -> np.ndarray:
    """The columns of ``others`` that have a chance of being similar enough to ``one``."""
    alive, matches = np.arange(others.shape[1]), np.zeros(others.shape[1], np.uint8)
    for n, least in bounds:
        values = others[n - BATCH:n] if len(alive) == others.shape[1] else others[n - BATCH:n, alive]
        matches = matches + (values == one[n - BATCH:n, None]).view(np.uint8).sum(0, dtype=np.uint8)
        near = matches >= least
        alive, matches = alive[near], matches[near]
        if not len(alive):
            break
    return alive


def plausible_groups(signatures: np.ndarray, bounds: list[tuple[int, int]]) -> np.ndarray:
    """For each column the first one that it reaches over plausible pairs."""
    group = np.arange(signatures.shape[1])
    rest, left, todo, seed = group, signatures, [], 0
    while len(rest):
        if not todo:
            seed = rest[0]
            todo, rest, left = [seed], rest[1:], left[:, 1:]
        near = plausible(signatures[:, todo.pop()], left, bounds)
        if len(near):
            todo += rest[near].tolist()
            group[rest[near]] = seed
            rest, left = np.delete(rest, near), np.delete(left, near, axis=1)
    return group


def bucket_links(classes: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join the same classes as all plausible pairs within the buckets do."""
    bounds = least_matches(similarity)
    keys = classes.select("doc", F.explode("buckets").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket", F.ceil(F.col("n") / CROWD).cast("int").alias("parts"))
    dealt = keys.join(shared, "bucket").withColumn("part", F.expr("cast(pmod(xxhash64(doc), parts) as int)"))
    dealt = dealt.select("doc", "bucket", "part", F.explode(F.expr(MEETS)).alias("other"))
    grouped = (dealt.join(classes.select("doc", "signature"), "doc")
               .groupBy("bucket", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"))
               .agg(F.collect_list(F.struct("doc", "signature")).alias("members")).select("members"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column(0):
                docs, signatures = members.values.flatten()
                values = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(len(docs), -1)
                docs, group = docs.to_numpy(), plausible_groups(np.ascontiguousarray(values.T), bounds)
                found = group != np.arange(len(docs))
                if found.any():
                    yield pa.RecordBatch.from_arrays([pa.array(docs[found]), pa.array(docs[group[found]])], ["a", "b"])

    return grouped.mapInArrow(run, "a bigint, b bigint")


def linked_groups(ids: list[int], sets: list[np.ndarray], percent: int) -> list[int]:
    """For each document the smallest id it is linked with, directly or through others.

    An index from shingles to documents gives one document's overlap with all others at once.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    holders, sizes = owner[order], np.bincount(shingle)
    starts = np.cumsum(sizes) - sizes
    ends = np.cumsum([len(s) for s in sets])
    lengths = np.array([len(s) for s in sets])
    group = np.full(len(sets), -1)
    for seed in np.argsort(ids, kind="stable"):
        if group[seed] >= 0:
            continue
        group[seed], todo = seed, [seed]
        while todo and (group < 0).any():
            i = todo.pop()
            mine = shingle[ends[i] - lengths[i]:ends[i]]
            runs = sizes[mine]
            places = np.repeat(starts[mine] - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
            common = np.bincount(holders[places], minlength=len(sets))
            near = np.flatnonzero((100 * common >= percent * (lengths + lengths[i] - common)) & (group < 0))
            group[near] = seed
            todo += near.tolist()
    return [ids[g] for g in group]


def confirmed_links(docs: DataFrame, families: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that join the same documents as all pairs similar enough within the families do.

    ``families`` holds each document's ``node``, ``component`` and ``n_shingles``.
    """
    filled = F.greatest(F.count("*") / FAMILY, F.sum("n_shingles") / FAMILY_SHINGLES)
    parts = families.groupBy("component").agg(F.ceil(filled).cast("int").alias("parts"))
    dealt = families.join(parts, "component").withColumn("part", F.expr("cast(pmod(xxhash64(node), parts) as int)"))
    dealt = dealt.select(F.col("node").alias("doc_id"), "component", "part", F.explode(F.expr(MEETS)).alias("other"))
    texts = docs.select("doc_id", "text").join(dealt, "doc_id")
    grouped = (texts.groupBy("component", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"))
               .agg(F.collect_list("doc_id").alias("ids"), F.collect_list("text").alias("texts")).select("ids", "texts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int]] = []
            for ids, members in zip(batch.column(0), batch.column(1)):
                ids = ids.as_py()
                groups = linked_groups(ids, [shingle_set(text.as_py(), size) for text in members.values], percent)
                found += [pair for pair in zip(ids, groups) if pair[0] != pair[1]]
            yield pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return grouped.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest id linked) and ``kept`` for every document.

    Documents are linked when their sets of ``size``-word shingles overlap by ``percent`` of their union.
    """
    sketches = stored(sketch(docs, size), "sketches")
    known = sketches.where("doc_id is not null and n_shingles > 0")
    classes = stored(known.groupBy("digest").agg(F.min("doc_id").alias("doc"), F.max("buckets").alias("buckets"), F.max("signature").alias("signature"),
                                                 F.max("n_shingles").alias("n_shingles")), "classes")
    families = connected_components(bucket_links(classes, percent / 100))
    families = families.join(classes.select(F.col("doc").alias("node"), "n_shingles"), "node")
    components = connected_components(confirmed_links(docs, families, size, percent))
    members = classes.select("digest", "doc").join(components.withColumnRenamed("node", "doc"), "doc", "left")
    members = members.select("digest", F.coalesce("component", "doc").alias("component"))
    found = sketches.select("doc_id", "n_shingles", F.when(F.expr("doc_id is not null and n_shingles > 0"), F.col("digest")).alias("digest"))
    return (found.join(members, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id <=> component_id")))


def keep_distinct(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Whole rows of ``docs``, of each group of near-duplicates only the document with the smallest id."""
    dropped = near_duplicates(docs, size, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
