"""Byte-pair encoding of whole documents with a word-level vocabulary file.

Reads the JSON files of the ``tokenizers`` library whose model is BPE with an end-of-word suffix,
whose normaliser lower-cases and folds white space, and whose pre-tokeniser keeps letter runs,
single digits and symbol runs. Ids equal that library's.

Each word is merged over a contiguous array of part boundaries and the ranks of adjacent parts:
find the lowest rank, delete that boundary, refresh the two neighbouring ranks. Scanning the array
is fastest for short words; runs of letters beyond ``LONG_WORD`` use a heap instead, so that their
time doesn't grow with the square of their length. Words repeat, so results are remembered.

Null texts count as empty and give no ids. Rows with equal or null ``doc_id`` are each encoded.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from itertools import repeat

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from hopledger.llm.memory import kept, slices

LONG_WORD = 64
REMEMBERED = 400_000
NOT_MERGED = 1 << 60

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Characters that str.split() takes for white space and Unicode doesn't.
SEPARATORS = "\x1c\x1d\x1e\x1f"
SPACES = regex.compile(r"[^\S\x1c-\x1f]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Remembered(dict):
    """Results of ``encode`` by text. A full table is set aside, and what is used again moves on."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode
        self.aside: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        ids = self.aside.get(text)
        if ids is None:
            ids = self.encode(text)
        if len(self) >= REMEMBERED:
            self.aside = dict(self)
            self.clear()
        self[text] = ids
        return ids


class WordBpe:
    """Encoder and decoder of one vocabulary file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.tokens = {i: token for token, i in [*self.vocab.items(), *self.special.items()]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.alphabet = byte_characters()
        self.chunks = Remembered(self._encode_chunk)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if any(token in text for token in self.special):
            return b"".join(array("I", [self.special[part]]).tobytes() if part in self.special else self._encode_plain(part)
                            for part in self.special_pattern.split(text))
        return self._encode_plain(text)

    def decode(self, ids: bytes) -> str:
        """Tokens joined by blanks, which is how a vocabulary file without a decoder is read."""
        return " ".join(map(self.tokens.__getitem__, array("I", ids)))

    def _encode_plain(self, text: str) -> bytes:
        odd = any(c in text for c in SEPARATORS)
        return b"".join(map(self.chunks.__getitem__, filter(None, SPACES.split(text)) if odd else text.split()))

    def _encode_chunk(self, chunk: str) -> bytes:
        # Case is folded one character at a time: str.lower() would treat a final sigma differently.
        folded = unicodedata.normalize("NFC", chunk)
        folded = folded.lower() if folded.isascii() else "".join(map(str.lower, folded))
        words = WORDS.findall(folded)
        if words == [chunk]:
            return self._encode_word(chunk)
        # A word that folding leaves alone is remembered as a chunk of its own.
        return b"".join(self.chunks[word] if word != chunk and self._is_folded(word) else self._encode_word(word) for word in words)

    @staticmethod
    def _is_folded(word: str) -> bool:
        return word.isascii() or unicodedata.is_normalized("NFC", word) and "".join(map(str.lower, word)) == word

    def _encode_word(self, word: str) -> bytes:
        # letters and signs stand for themselves
        symbols = list(word) if word.isascii() and word.isprintable() else [self.alphabet[b] for b in word.encode("utf-8", "surrogatepass")]
        symbols[-1] += self.suffix
        parts = self.merge_short(symbols) if len(symbols) <= LONG_WORD else self.merge_long(symbols)
        return array("I", [self.vocab[part] for part in parts]).tobytes()

    def merge_short(self, parts: list[str]) -> list[str]:
        """Merge by repeated scans of the ranks of adjacent parts."""
        rank = self.ranks.get
        ranks = [*map(rank, zip(parts, parts[1:]), repeat(NOT_MERGED)), NOT_MERGED]
        while (lowest := min(ranks)) != NOT_MERGED:
            i = ranks.index(lowest)
            del ranks[i]
            merged = parts[i] = parts[i] + parts.pop(i + 1)
            if i:
                ranks[i - 1] = rank((parts[i - 1], merged), NOT_MERGED)
            if i + 1 < len(parts):
                ranks[i] = rank((merged, parts[i + 1]), NOT_MERGED)
        return parts

    def merge_long(self, parts: list[str]) -> list[str]:
        """The same merges, lowest rank and leftmost first, from a heap over linked parts."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, str, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(parts):
                pair = (parts[left], parts[after[left]])
                if pair in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], left, *pair))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            if parts[i] != left or after[i] >= len(parts) or parts[after[i]] != right:
                continue
            gone = after[i]
            parts[i], parts[gone] = left + right, ""
            after[i] = after[gone]
            if after[gone] < len(parts):
                before[after[gone]] = i
            offer(before[i])
            offer(i)
        return [part for part in parts if part]


def read_vocabulary(path: str) -> WordBpe:
    with open(path, encoding="utf-8") as file:
        return WordBpe(file.read())


def encoder(path: str) -> WordBpe:
    """The encoder of a vocabulary file."""
    return kept(("encoder", path), lambda: read_vocabulary(path))


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``ids``, a document's token ids as little-endian unsigned 32-bit integers."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer_path)
        for batch in batches:
            for part in slices(batch, 1):
                ids = [bpe.encode(text.as_py() or "") for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded``'s ``doc_id`` and ``ids`` with ``decoded``, the text those ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer_path)
        for batch in batches:
            for part in slices(batch, 1):
                texts = [bpe.decode(ids.as_py()) for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids binary, decoded string")


def transcribe_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every document, encoded and decoded in one pass with one vocabulary."""

    def transcribe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer_path)
        for batch in batches:
            for part in slices(batch, 1):
                ids = [bpe.encode(text.as_py() or "") for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())],
                                                 ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(transcribe, "doc_id bigint, ids binary, decoded string")
