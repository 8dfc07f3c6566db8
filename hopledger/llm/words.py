"""Scoring each distinct word of a corpus once per process."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

REMEMBERED = 400_000


def letters(chunk: str) -> str:
    """The lower-case letters of a text between white space."""
    return chunk.lower() if chunk.isalpha() else "".join(filter(str.isalpha, chunk)).lower()


class WordTable(dict):
    """Numbers texts between white space by the word in them and keeps one row of scores for each word.

    ``numbers(chunks)`` looks texts up, adding new words; ``scored()`` holds the scores, computed for all new
    words together by ``score``. A full table starts afresh, between documents only.
    """

    def __init__(self, score: Callable[[list[str]], np.ndarray], width: int):
        super().__init__()
        self.score, self.width = score, width
        self.rows, self.known = np.empty((0, width), np.float32), 0
        self.fresh: list[str] = []

    def __missing__(self, chunk: str) -> int:
        word = letters(chunk)
        if word != chunk:
            number = self[word]
        else:
            number = self.known + len(self.fresh)
            self.fresh.append(word)
        self[chunk] = number
        return number

    def start(self) -> None:
        """Call before a batch of documents whose numbers are used together."""
        if len(self) >= REMEMBERED:
            self.clear()
            self.rows, self.known = np.empty((0, self.width), np.float32), 0

    def numbers(self, chunks: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, chunks), np.int64, len(chunks))

    def scored(self) -> np.ndarray:
        """The rows of all words numbered so far."""
        if self.fresh:
            needed = self.known + len(self.fresh)
            if needed > len(self.rows):
                grown = np.empty((needed + len(self.rows) // 2, self.width), np.float32)
                grown[:self.known] = self.rows[:self.known]
                self.rows = grown
            self.rows[self.known:needed] = self.score(self.fresh)
            self.known, self.fresh = needed, []
        return self.rows[:self.known]
