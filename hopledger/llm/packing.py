"""Packing tokenised documents into training sequences of a fixed length.

Best-two-fit: fill a sequence greedily with the longest pieces that fit, then try to replace its
shortest piece by two unpacked pieces that together fill the widened gap better.

Documents are cut only when they are longer than a sequence. Pieces are dealt into groups of about
``GROUP`` documents, each packed by one task from lengths alone, so token ids never move between
machines; a group leaves a few part-filled sequences at most. Null texts count as empty: such a
document is its end mark alone. Equal rows are packed as often as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from hopledger.llm.bpe import encoder
from hopledger.llm.memory import slices

GROUP = 50_000
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's pieces of at most ``capacity`` tokens, its end mark included."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end, width = encoder(tokenizer_path), np.uint32(end_id).tobytes(), 4 * capacity
        for batch in (part for whole in batches for part in slices(whole, 1)):
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = bpe.encode(text.as_py() or "") + end
                rows += [(doc_id, at // width, at // 4, min(width, len(ids) - at) // 4, zlib.crc32(ids[at:at + width]))
                         for at in range(0, len(ids), width)]
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there."""
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1)
    top = np.cumsum(left)  # the next piece of a length is order[top - 1]
    # longest[gap]: the greatest length still unpacked that fits the gap, 0 if none does
    longest = np.maximum.accumulate(np.where(left > 0, np.arange(capacity + 1), 0))
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def take(length: int) -> int:
        top[length] -= 1
        left[length] -= 1
        if not left[length]:
            longest[length:np.searchsorted(longest, length, "right")] = longest[length - 1]
        return order[top[length]]

    def put_back(length: int) -> None:
        top[length] += 1
        left[length] += 1
        if left[length] == 1:
            np.maximum(longest[length:], length, out=longest[length:])

    number = 0
    while longest[capacity]:
        gap, chosen = capacity, []
        while longest[gap]:
            length = int(longest[gap])
            chosen.append((length, take(length)))
            gap -= length
        if gap and longest[capacity]:
            shortest = chosen[-1][0]
            room = gap + shortest
            first = np.flatnonzero(left[:room])
            second = longest[room - first]
            # a pair of equal lengths needs two such pieces
            second = np.where((second == first) & (left[first] < 2), longest[np.maximum(second - 1, 0)], second)
            total = np.where(second > 0, first + second, 0)
            if len(total) and total.max() > shortest:
                best = int(total.argmax())
                put_back(chosen.pop()[0])
                chosen += [(int(length), take(int(length))) for length in (first[best], second[best])]
        at = 0
        for length, item in chosen:
            sequence[item], offset[item] = number, at
            at += length
        number += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int, groups: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and the gapless ``offset`` of each in its sequence."""

    def pack_group(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = pd.concat([*frames, pd.DataFrame()], ignore_index=True)
        if len(frame):
            sequence, frame["offset"] = best_two_fit(frame["length"].to_numpy(), capacity)
            frame["sequence_id"] = sequence + (TaskContext.get().partitionId() << 32)
            yield frame[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    dealt = pieces.repartition(groups, "doc_id", "piece")
    return dealt.mapInPandas(pack_group, PIECES + ", sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise, cut and pack ``docs``: one row per piece."""
    groups = max(1, round(docs.count() / GROUP))
    return pack(cut_documents(docs, tokenizer_path, capacity, end_id), capacity, groups)
