"""Language identification with a linear-chain conditional random field.

Every word is labelled, so that texts which switch language are read correctly: hashed affixes,
character n-grams and the word itself score each language, learned transitions say how likely a
switch is, and forward-backward gives each word's language probabilities. A document's language is the
one with the largest expected share of its words, and that share is its score.

Training sees whole labelled documents, a sample bounded by ``TRAINING_DOCUMENTS``; their sentences are
shuffled into one long chain, which imitates code-switched text. Prediction reads whole texts and nothing
but text; a very long one is worked on alone. A text that is null, or has no letters, is ``und`` with score 0.
Equal rows get equal results, and with no labelled documents every text is ``und``.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.llm.memory import kept, slices
from hopledger.llm.words import WordTable, letters

TRAINING_DOCUMENTS = 400
FEATURES = 1 << 16
STEPS = 25
UNKNOWN = "und"
SENTENCE = re.compile(r"(?<=[.!?\n])\s+")


def word_features(word: str) -> list[int]:
    """Hashed features: the word, its affixes and its character n-grams, or none without letters."""
    word = letters(word)
    if not word:
        return []
    marked = f"^{word}$"
    names = [f"w{word}", *(f"p{word[:n]}" for n in (1, 2, 3)), *(f"s{word[-n:]}" for n in (1, 2, 3)),
             *{marked[i:i + n] for n in (1, 2, 3) for i in range(len(marked) - n + 1)}]
    return [zlib.crc32(name.encode("utf-8", "surrogatepass")) % FEATURES for name in names]


def flat_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All features of the words after one another, and how many each word has."""
    found = [word_features(word) for word in words]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter((x for features in found for x in features), np.int64, int(sizes.sum())), sizes


def summed(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of rows; an empty run sums to 0."""
    out = np.zeros((len(sizes), values.shape[1]))
    full = sizes > 0
    if full.any():
        out[full] = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[full], axis=0)
    return out


@dataclass(frozen=True)
class LanguageModel:
    """Languages, feature weights (features x languages) and transition scores (from x to)."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    @functools.cached_property
    def key(self) -> int:
        return zlib.crc32(self.weights.tobytes() + self.transitions.tobytes())


def forward_backward(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each position's label probabilities, and the expected transitions.

    ``scores`` holds all chains after one another and ``first`` marks where one begins. The whole array is
    cut into stretches that are worked on side by side: first each stretch's transfer matrix, then the
    messages that enter the stretches, then the messages inside them.
    """
    n, labels = scores.shape
    if not n:
        return np.zeros((0, labels)), np.zeros((labels, labels))
    steps = max(1, int(np.sqrt(n / 4)))
    stretches = -(-n // steps)
    size = stretches * steps
    emit = np.ones((size, labels))
    emit[:n] = np.exp(scores - scores.max(1, keepdims=True))
    emit = emit.reshape(stretches, steps, labels)
    begins = np.zeros(size, bool)
    begins[:n] = first
    begins[n:] = True
    begins = begins.reshape(stretches, steps, 1)
    move = np.exp(transitions)

    def forward(state: np.ndarray, t: int) -> np.ndarray:
        """One step for rows of messages, shaped (stretches, any, labels)."""
        moved = np.where(begins[:, t, None], state.sum(-1, keepdims=True), state @ move) * emit[:, t, None]
        return moved / moved.sum((1, 2), keepdims=True)

    whole = np.broadcast_to(np.eye(labels), (stretches, labels, labels))
    for t in range(steps):
        whole = forward(whole, t)
    entering, leaving = np.ones((stretches, labels)), np.ones((stretches, labels))
    for s in range(1, stretches):
        message = entering[s - 1] @ whole[s - 1]
        entering[s] = message / message.sum()
    for s in range(stretches - 1, 0, -1):
        message = whole[s] @ leaving[s]
        leaving[s - 1] = message / message.sum()

    ahead = np.empty((steps, stretches, labels))
    state = entering[:, None]
    for t in range(steps):
        state = forward(state, t)
        ahead[t] = state[:, 0]
    chances, expected = np.empty((steps, stretches, labels)), np.zeros((labels, labels))
    back = leaving
    for t in range(steps - 1, -1, -1):
        both = ahead[t] * back
        chances[t] = both / both.sum(1, keepdims=True)
        came = emit[:, t] * back
        before = ahead[t - 1] if t else entering
        pairs = before[:, :, None] * move * came[:, None]
        pairs /= pairs.sum((1, 2), keepdims=True)
        expected += (pairs * ~begins[:, t, None]).sum(0)
        back = np.where(begins[:, t], came.sum(1, keepdims=True), came @ move.T)
        back /= back.sum(1, keepdims=True)
    return chances.transpose(1, 0, 2).reshape(size, labels)[:n], expected


def train(texts: list[tuple[str, str]]) -> LanguageModel:
    """Fit the field to (text, language) pairs by full-batch adaptive gradient steps."""
    languages = tuple(sorted({language for _, language in texts}))
    sentences = [(part.split(), languages.index(language)) for text, language in texts for part in SENTENCE.split(text)]
    np.random.default_rng(0).shuffle(sentences)
    numbers: dict[str, int] = {}
    words = [numbers.setdefault(word, len(numbers)) for part, _ in sentences for word in part if letters(word)]
    truth = np.fromiter((label for part, label in sentences for word in part if letters(word)), np.int64, len(words))
    words = np.array(words, np.int64)
    flat, sizes = flat_features(list(numbers))
    count, n = len(languages), len(words)
    weights, transitions = np.zeros((FEATURES, count)), np.zeros((count, count))
    if not n:
        return LanguageModel((), weights, transitions)
    first = np.arange(n) == 0
    seen = np.bincount(truth[:-1] * count + truth[1:], minlength=count * count).reshape(count, count)
    wanted = np.eye(count)[truth]
    squares, moved = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    for _ in range(STEPS):
        chances, expected = forward_backward(summed(weights[flat], sizes)[words], first, transitions)
        errors = wanted - chances
        by_word = np.stack([np.bincount(words, errors[:, k], len(sizes)) for k in range(count)], 1)
        spread = np.repeat(by_word, sizes, axis=0)
        step = np.stack([np.bincount(flat, spread[:, k], FEATURES) for k in range(count)], 1) / n - 1e-6 * weights
        squares += step ** 2
        weights += 0.2 * step / np.sqrt(squares)
        step = (seen - expected) / n - 1e-6 * transitions
        moved += step ** 2
        transitions += 0.2 * step / np.sqrt(moved)
    return LanguageModel(languages, weights.astype(np.float32), transitions)


def predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The language and score of each text."""
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))

    def score(words: list[str]) -> np.ndarray:
        """Language scores, and whether the word has letters."""
        flat, sizes = flat_features(words)
        return np.hstack([summed(model.weights[flat], sizes), (sizes > 0)[:, None]])

    table = kept(("languages", model.key), lambda: WordTable(score, len(model.languages) + 1))
    table.start()
    split = [table.numbers((text or "").split()) for text in texts]
    rows = table.scored()[np.concatenate([*split, np.empty(0, np.int64)])]
    document = np.repeat(np.arange(len(texts)), list(map(len, split)))
    worded = rows[:, -1] > 0
    rows, document = rows[worded, :-1].astype(float), document[worded]
    chances, _ = forward_backward(rows, np.diff(document, prepend=-1) != 0, model.transitions)
    sizes = np.bincount(document, minlength=len(texts))
    shares = summed(chances, sizes) / np.maximum(sizes, 1)[:, None]
    names = [model.languages[k] if size else UNKNOWN for k, size in zip(shares.argmax(1), sizes)]
    return names, np.clip(shares.max(1), 0, 1)


def sample_labelled(docs: DataFrame, usable: Column | bool = True, rows: int = TRAINING_DOCUMENTS) -> list[tuple[str, str]]:
    """About ``rows`` labelled documents, chosen by a hash of the id, as (text, language).

    Languages get their share of the rows, and rare ones up to half of an equal share, so that none is absent.
    """
    labelled = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & F.lit(usable))
    counts = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return []
    share, least = rows / sum(counts.values()), rows / (2 * len(counts))
    limits = [(lang, int(min(1.0, max(share, least / n)) * (1 << 40)) + 1) for lang, n in counts.items()]
    # one row per language
    limits = F.broadcast(docs.sparkSession.createDataFrame(limits, "lang string, below bigint"))
    chosen = labelled.select("doc_id", "text", "lang").join(limits, "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.col("below"))
    return [tuple(row) for row in chosen.select("text", "lang").limit(2 * rows).collect()]


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                names, scores = predict(model, part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                                 ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.4) -> DataFrame:
    """Whole rows of the documents of which one language makes up at least ``least``."""
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                names, scores = predict(model, part.column(text).to_pylist())
                yield part.filter(pa.array([name != UNKNOWN and score >= least for name, score in zip(names, scores)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
