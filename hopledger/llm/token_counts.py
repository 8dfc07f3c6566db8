"""Token counts that follow edits without counting whole documents again.

A document's pre-tokens are the leaves of a segment tree that sums their characters and tokens. An edit
splits again only the leaves that it touches, with the few characters before them that the split pattern may
look ahead from, and goes on until a new boundary meets an old one; then it updates the sums above. The
result equals a full count, because where a pre-token ends depends only on the text from its start on.
Every pre-token has a leaf of its own. New ones go into free leaves beside the edit; when those run out, all leaves
are laid out afresh with free ones there, which moves sums but counts nothing again.

Edits have ``doc_id``, ``seq``, ``at`` (characters before it), ``removed`` (characters) and ``inserted`` (text), and apply in
order of ``seq``. Places beyond the text mean its end, negative ones its start; nulls count as 0 or empty, and equal
``seq`` are ordered by the other columns. Null texts are empty. Documents without edits keep their count, edits
of unknown documents have no effect, and rows that share an id each get its edits.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.llm.memory import kept

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: How far beyond its start the pattern may look to choose a pre-token's kind.
LOOK_AHEAD = 3
#: Free leaves beside the last edit after leaves are laid out.
SPARE = 64
REMEMBERED = 500_000


class TokenCounts(dict):
    """Tokens of each pre-token."""

    def __init__(self, ranks_path: str):
        super().__init__()
        with open(ranks_path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(PATTERN)

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = self[piece] = len(self.encoding.encode_ordinary(piece))
        return count


def counter(ranks_path: str) -> TokenCounts:
    return kept(("counter", ranks_path), lambda: TokenCounts(ranks_path))


class CountTree:
    """A document with the segment tree of its pre-tokens."""

    def __init__(self, text: str, counts: TokenCounts):
        self.text, self.counts = text, counts
        pieces = counts.split.findall(text)
        self.lay_out(np.array([[*map(len, pieces)], [*map(counts.__getitem__, pieces)]], np.int64))

    def lay_out(self, leaves: np.ndarray) -> None:
        """Build the tree over leaves given as rows of characters and tokens."""
        self.width = 1 << max(0, leaves.shape[1] - 1).bit_length()
        self.sums = np.zeros((2, 2 * self.width), np.int64)
        self.sums[:, self.width:self.width + leaves.shape[1]] = leaves
        self.add_up(self.width, 2 * self.width - 1)

    def add_up(self, first: int, last: int) -> None:
        """Update the sums above a range of leaves."""
        while first > 1:
            first, last = first // 2, last // 2
            self.sums[:, first:last + 1] = self.sums[:, 2 * first:2 * last + 2:2] + self.sums[:, 2 * first + 1:2 * last + 2:2]

    @property
    def total(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start, characters = 1, 0, self.sums[0]
        while node < self.width:
            node *= 2
            if place >= start + characters[node] and characters[node + 1]:
                start += int(characters[node])
                node += 1
        return node, start

    def edit(self, at: int, removed: int, inserted: str) -> int:
        """Apply one edit; returns how many characters were counted again."""
        old_length = len(self.text)
        at = min(max(at, 0), old_length)
        end = min(at + max(removed, 0), old_length)
        self.text = self.text[:at] + inserted + self.text[end:]
        leaf, start = self.leaf_at(max(0, min(at - LOOK_AHEAD, old_length - 1)))
        characters = self.sums[0]
        last, old_end = leaf, start + int(characters[leaf])
        pieces, new_end, shift = [], start, len(self.text) - old_length
        for found in self.counts.split.finditer(self.text, start):
            pieces.append((len(found[0]), self.counts[found[0]]))
            new_end = found.end()
            while old_end + shift < new_end and last + 1 < 2 * self.width:
                last += 1
                old_end += int(characters[last])
            if old_end >= end and old_end + shift == new_end:
                break
        else:  # the new text ends first: nothing is left of the old leaves
            last = 2 * self.width - 1
        new = np.array(pieces, np.int64).reshape(-1, 2).T
        size = new.shape[1]
        if leaf + size > last + 1 and leaf + size <= 2 * self.width and not characters[last + 1:leaf + size].any():
            last = leaf + size - 1
        if leaf + size <= last + 1:
            self.sums[:, leaf:last + 1] = 0
            self.sums[:, leaf:leaf + size] = new
            self.add_up(leaf, last)
        else:
            used = lambda leaves: leaves[:, leaves[0] > 0]
            self.lay_out(np.hstack([used(self.sums[:, self.width:leaf]), new, np.zeros((2, SPARE), np.int64), used(self.sums[:, last + 1:])]))
        return new_end - start


def count_edited(docs: DataFrame, edits: DataFrame, ranks_path: str, with_text: bool = False) -> DataFrame:
    """Each document's tokens before and after its edits, the characters counted again, and the text if wanted."""
    edit = F.struct(F.col("seq"), F.coalesce("at", F.lit(0)).cast("bigint").alias("at"), F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
                    F.coalesce("inserted", F.lit("")).alias("inserted"))
    by_document = edits.groupBy("doc_id").agg(F.sort_array(F.collect_list(edit)).alias("edits"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counter(ranks_path)
        for batch in batches:
            rows = []
            for text, changes in zip(batch.column(1), batch.column(2)):
                tree = CountTree(text.as_py() or "", counts)
                before = tree.total
                again = sum(tree.edit(change["at"], change["removed"], change["inserted"]) for change in changes.as_py() or ())
                rows.append((before, tree.total, again, tree.text if with_text else None))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns[:3], [pa.int64()] * 3), pa.array(columns[3], pa.string())],
                                             ["doc_id", "n_tokens_before", "n_tokens", "n_chars_recounted", "text"])

    found = docs.select("doc_id", "text").join(by_document, "doc_id", "left").mapInArrow(
        run, "doc_id bigint, n_tokens_before bigint, n_tokens bigint, n_chars_recounted bigint, text string")
    return found if with_text else found.drop("text")
