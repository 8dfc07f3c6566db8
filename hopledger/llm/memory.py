"""What a Python worker keeps between tasks, and how much text it works on at once."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

T = TypeVar("T")
KEPT: dict[Hashable, object] = {}


def kept(key: Hashable, make: Callable[[], T]) -> T:
    """The result of ``make`` for this key, kept until another key is asked for.

    Workers outlive their tasks and serve one job after another; so they hold the vocabulary, model or word
    scores of one job at a time.
    """
    if key not in KEPT:
        KEPT.clear()
        KEPT[key] = make()
    return KEPT[key]


def slices(batch: pa.RecordBatch, column: int, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts have about ``most`` bytes together, or one longer text alone.

    Arrays for the words of one part then stay small, whatever the number and length of the documents.
    """
    if batch.num_rows:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        after = np.cumsum(sizes.astype(np.int64) + 64)
        start = 0
        while start < len(after):
            before = after[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(after, before + most, "right")))
            yield batch.slice(start, end - start)
            start = end
