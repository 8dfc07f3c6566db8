"""Embedding columns as rows of a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def usable_vectors(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places and double-precision values of the vectors that aren't null, empty or zero and hold finite numbers only."""
    places, found = [], []
    for i, vector in enumerate(column):
        if vector.is_valid and vector.values.null_count == 0:
            values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(values).all() and values.any():
                places.append(i)
                found.append(values)
    return np.array(places, np.int64), found
