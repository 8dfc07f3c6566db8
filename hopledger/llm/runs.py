"""Periodic runs: stretches of a text that repeat the same words over and over, as loops and stuck templates do.

A run with period q is a stretch in which words q apart are equal, long enough to repeat ``TIMES`` times, and that no
neighbouring word extends. Two places i < j where the same words follow, but different words precede and end the
match, are a maximal pair; with j - i = q and a match of at least three periods, the stretch from i to the end of the
match at j is exactly a run, so nothing needs extending.

Maximal pairs come from the tree of LCP intervals over each document's sorted suffixes, read bottom-up. An interval
holds the places where its words occur, in ascending order, each in the class of the word to its left. When two
intervals join, the shorter list goes into the longer one and every place meets its neighbours: a pair of different
classes that is near enough is a run. Between the two places of a run's pair the words can't occur again, or the period
would be shorter; so neighbours are all that need to meet, and each run is found once, with its smallest period.

Only suffixes whose first words recur in their document are sorted. Whole texts are read; a long one is worked on alone.
Null and empty texts have no words and no runs. Equal rows give equal rows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.llm.memory import slices

#: Fewest words of a run, how often it repeats its period at least, and the shortest match of a pair that can be one.
SHORTEST, TIMES = 6, 4
SEED = min(max(SHORTEST, TIMES * period) - period for period in range(1, SHORTEST + 1))
FOUND = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"


def numbered(documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All words as numbers, equal only for equal words of one document, and where each document starts.

    A number of its own stands before each document and after the last.
    """
    numbers, starts = [0], []
    for words in documents:
        at = len(numbers)
        starts.append(at)
        numbers.extend(map({}.setdefault, words, range(at, at + len(words))))
        numbers.append(at + len(words))
    return np.array(numbers, np.int64), np.array(starts, np.int64)


def ranks_of(keys: np.ndarray) -> np.ndarray:
    """For each key the number of smaller ones."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return (np.cumsum(counts) - counts)[inverse]


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose first ``SEED`` words recur, in order of their suffixes, and the match of each with the one before."""
    size = len(words)
    ranks = words
    for width in range(1, SEED):
        following = np.concatenate([words[width:], np.zeros(min(width, size), np.int64)])
        ranks = ranks_of(ranks * size + following)
    # ranks by the first words, twice as many in each round; only places that still share theirs are sorted again
    width, levels = SEED, []
    open_places = np.flatnonzero(np.bincount(ranks, minlength=size)[ranks] > 1)
    places = open_places
    while len(open_places):
        levels.append((width, ranks))
        first, second = ranks[open_places], ranks[open_places + width]
        order = np.argsort(first * size + second, kind="stable")
        open_places, first, second = open_places[order], first[order], second[order]
        at = np.arange(len(order))
        group = np.diff(first, prepend=-1) != 0
        part = group | (np.diff(second, prepend=-1) != 0)
        start = np.maximum.accumulate(np.where(part, at, 0))
        ranks = ranks.copy()
        ranks[open_places] = first + start - np.maximum.accumulate(np.where(group, at, 0))
        open_places = open_places[np.bincount(start, minlength=len(at))[start] > 1]
        width *= 2
    places = places[np.argsort(ranks[places], kind="stable")]
    left, right = places[:-1].copy(), places[1:].copy()
    for width, known in [*reversed(levels), *[(1, words)] * (SEED - 1)]:
        same = width * (known[left] == known[right])
        left += same
        right += same
    return places, np.concatenate([[0], left - places[:-1]]) if len(places) else places


def maximal_pairs(places: np.ndarray, matches: np.ndarray, words: np.ndarray) -> set[tuple[int, int, int]]:
    """Start, length and period of every run, from the LCP intervals over the sorted suffixes."""
    word, found = words.tolist(), set()

    def joined(some: list[int], others: list[int], match: int) -> list[int]:
        """The places of two parts of an interval; neighbours that are maximal pairs near enough are runs."""
        if len(some) < len(others):
            some, others = others, some
        reach = match // (TIMES - 1)
        for place, following in zip(others, [*others[1:], len(word)]):
            at = bisect_left(some, place)
            before = some[at - 1] if at else -len(word)
            after = some[at] if at < len(some) else following
            for i, j in ((before, place), (place, after))[:1 + (after < following)]:
                if j - i <= reach and match + j - i >= SHORTEST and word[i - 1] != word[j - 1] and word[i + match] != word[j + match]:
                    found.add((i, match + j - i, j - i))
            some.insert(at, place)
        return some

    intervals: list[tuple[int, list[int]]] = []
    last: list[int] = []
    for place, match in zip([*places.tolist(), 0], [*matches.tolist(), 0]):
        while intervals and intervals[-1][0] > match:
            deeper, inside = intervals.pop()
            last = joined(inside, last, deeper)
        if intervals and intervals[-1][0] == match:
            last = joined(intervals.pop()[1], last, match)
        if match >= SEED:
            intervals.append((match, last))
        last = [place]
    return found


def document_runs(texts: list[bytes | None]) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """The runs of each text, by start and period, and its words without those after a run's first period."""
    documents = [(text or b"").split() for text in texts]
    words, starts = numbered(documents)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in sorted(maximal_pairs(*sorted_suffixes(words), words), key=lambda run: (run[0], run[2])):
        document = int(np.searchsorted(starts, start, "right")) - 1
        runs[document].append((start - int(starts[document]), length, period))
    for document, found in enumerate(runs):
        if found:
            kept = np.ones(len(documents[document]), bool)
            for start, length, period in found:
                kept[start + period:start + length] = False
            documents[document] = [documents[document][i] for i in np.flatnonzero(kept)]
    return runs, [b" ".join(kept) for kept in documents]


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed``, the document's words with one period left of each run."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                runs, collapsed = document_runs(part.column(1).cast(pa.binary()).to_pylist())
                rows = [[dict(zip(("start", "length", "period"), found)) for found in some] for some in runs]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, kind), pa.array(collapsed, pa.binary())],
                                                 ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(run, FOUND).withColumn("collapsed", F.col("collapsed").cast("string"))


def describe_runs(found: DataFrame) -> DataFrame:
    """The number of runs, the longest one (of equal ones the first), and digests of all runs and of the kept words."""
    longest = F.expr("array_max(transform(runs, run -> struct(run.length, -run.start as start, -run.period as period)))")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    lines: Column = F.expr("array_join(transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n'), '')")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        digest(lines).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
