"""Toxicity scores from a subsequence string kernel and a support vector machine.

The kernel compares two words by the letter subsequences they share, discounted by the span each takes,
so an insult with extra or missing characters still resembles the plain one. Landmark words, chosen
from the training texts by how much more often toxic ones contain them, give a Nyström map of words. The
support vector machine is trained on the words of labelled texts that resemble a landmark, each labelled as
its text. A text is as toxic as its most toxic word, and a logistic calibration turns that word's margin
into a probability.

Training sees whole labelled documents, a sample bounded by ``TRAINING_DOCUMENTS``. Scoring reads whole texts
and nothing but text. Null and empty texts resemble no landmark and get the score of such texts. Where no
word marks toxic texts, every text gets the share of toxic training texts, or 0 without any.
"""

from __future__ import annotations

import functools
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.llm.memory import kept, slices
from hopledger.llm.near_duplicates import least_matches, plausible_groups, shingle_set, signature
from hopledger.llm.words import WordTable, letters

TRAINING_DOCUMENTS = 4000
#: Length of the compared subsequences, the factor for each character that one spans, and the longest word compared.
LENGTH, DECAY, LONGEST = 3, 0.6, 32
#: Widths of a longer word's windows, each a quarter after the last. Short words stand out in the narrow ones, and
#: up to 25 letters in a row lie whole in one of the wide ones.
WINDOWS = (16, LONGEST)
#: Lengths of word beginnings that can be landmarks, and the chance that any landmark of a training set is a false one.
STEMS, CHANCE = (4, 5, 6), 0.05
#: Training texts this similar count once, so that copies of one text don't make its words landmarks.
ALIKE = 0.8
#: Below this a resemblance is chance.
FAINT = 0.45
#: Letters set apart, as in "a b c", are read as one word.
SPACED = re.compile(r"(?<!\S)(?:\w[^\w\s]*\s){2,}\w[^\w\s]*(?!\S)")


def whole_words(text: str) -> list[str]:
    """Words between white space, and spaced-out letters also joined."""
    return text.split() + ["".join(found.split()) for found in SPACED.findall(text)]


def windows(run: str) -> list[str]:
    """Overlapping parts of a run of more than ``LONGEST`` letters; none of a shorter one."""
    return [run[at:at + width] for width in WINDOWS for at in range(0, len(run) - width * 3 // 4, width // 4)] if len(run) > LONGEST else []


def text_words(text: str) -> list[str]:
    """The text's whole words, and the windows of those too long to compare."""
    words = whole_words(text)
    return words + [part for word in words if len(word) > LONGEST for part in windows(letters(word))]


def coded(words: list[str]) -> np.ndarray:
    """Character codes of the words, one row each, padded with 0."""
    width = max(map(len, words), default=1) or 1
    return np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)


def subsequence_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The kernel of each pair of rows of character codes."""
    pairs, columns = len(left), right.shape[1]
    same = [(left[:, i, None] == right) & (left[:, i, None] > 0) for i in range(left.shape[1])]
    shorter = np.ones((left.shape[1] + 1, pairs, columns + 1))
    for length in range(1, LENGTH + 1):
        total = np.zeros(pairs)
        longer = np.zeros_like(shorter)
        for i, equal in enumerate(same):
            ending = np.zeros((pairs, columns + 1))
            matched = DECAY ** 2 * shorter[i][:, :-1] * equal
            if length == LENGTH:
                total += matched.sum(1)
                continue
            for j in range(columns):
                ending[:, j + 1] = DECAY * ending[:, j] + matched[:, j]
            longer[i + 1] = DECAY * longer[i] + ending
        shorter = longer
    return total


def alphabet_masks(codes: np.ndarray) -> np.ndarray:
    """Which of 64 letter classes each row has, as bits."""
    bits = np.where(codes > 0, np.uint64(1) << (codes % 64).astype(np.uint64), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=1)


@dataclass(frozen=True)
class ToxicityModel:
    """Landmarks, a weight for a word's resemblance to each, and the intercept, as log-odds."""

    landmarks: tuple[str, ...]
    weights: np.ndarray
    intercept: float

    @functools.cached_property
    def key(self) -> int:
        return zlib.crc32(repr((self.landmarks, self.intercept)).encode() + self.weights.tobytes())


def resemblance(words: list[str], landmarks: tuple[str, ...]) -> np.ndarray:
    """Kernel of each word with each landmark over a mean of both words' own, 0 where it is faint.

    The mean is geometric and leans to the landmark, so that one inside a longer word counts for much.

    Only pairs that share most of the landmark's letters are computed; the others are faint.
    """
    out = np.zeros((len(words), len(landmarks)), np.float32)
    plain = [letters(word) for word in words]
    kept = [i for i, word in enumerate(plain) if LENGTH <= len(word) <= LONGEST]
    if not kept or not landmarks:
        return out
    codes, marks = coded([plain[i] for i in kept]), coded(list(landmarks))
    own = subsequence_kernel(marks, marks)
    masks, wanted = alphabet_masks(codes), alphabet_masks(marks)
    for k, mark in enumerate(wanted):
        near = np.flatnonzero(np.bitwise_count(masks & mark) >= max(2, 0.75 * int(mark).bit_count()))
        for part in np.array_split(near, len(near) // 5000 + 1):
            if len(part):
                row = codes[part]
                row = row[:, :max(1, int((row > 0).sum(1).max()))]
                value = subsequence_kernel(row, np.broadcast_to(marks[k], (len(part), marks.shape[1])))
                value /= (own[k] ** 3 * subsequence_kernel(row, row)) ** 0.25
                out[np.array(kept)[part], k] = np.where(value >= FAINT, value, 0)
    return out


def stems(word: str) -> set[str]:
    """The word and its beginnings, so that inflected forms share a landmark."""
    return {word, *(word[:n] for n in STEMS if n < len(word))}


def evidence(bad: int, clean: int, share: float) -> float:
    """How surely something marks toxic texts: its texts are this toxic by chance with at most exp(-evidence).

    ``share`` is that of toxic texts among all. This is Chernoff's bound of the binomial tail.
    """
    part = bad / (bad + clean)
    if part <= share:
        return 0.0
    return bad * math.log(part / share) + (clean * math.log((1 - part) / (1 - share)) if clean else 0.0)


def distinct_texts(texts: list[str], toxic: np.ndarray) -> list[int]:
    """Places of the texts, of near-identical ones with equal labels only the first."""
    signatures = np.array([signature(shingle_set(text, 3)) for text in texts]).astype(np.uint8)
    first = []
    for label in (0, 1):
        places = np.flatnonzero(toxic == label)
        first += places[np.unique(plausible_groups(np.ascontiguousarray(signatures[places].T), least_matches(ALIKE)))].tolist()
    return sorted(first)


def choose_landmarks(texts: list[str], toxic: np.ndarray) -> tuple[str, ...]:
    """All words and stems that surely mark toxic texts, without the beginnings and longer forms of better ones."""
    places = distinct_texts(texts, toxic)
    found = [set().union(*map(stems, {w for w in map(letters, whole_words(texts[i])) if LENGTH <= len(w) <= LONGEST})) for i in places]
    clean = Counter(stem for stem_set, i in zip(found, places) if not toxic[i] for stem in stem_set)
    bad = Counter(stem for stem_set, i in zip(found, places) if toxic[i] for stem in stem_set)
    share = float(toxic[places].mean())
    sure = math.log(len(bad | clean) / CHANCE) if bad else 0.0
    marking = [(evidence(n, clean[stem], share), stem) for stem, n in bad.items()]
    chosen: list[str] = []
    for _, stem in sorted((item for item in marking if item[0] >= sure), key=lambda item: (-item[0], -len(item[1]), item[1])):
        if not any(stem.startswith(better) or better.startswith(stem) for better in chosen):
            chosen.append(stem)
    return tuple(chosen)


def fit_machine(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[np.ndarray, float]:
    """A linear machine with squared hinge loss, by accelerated gradient steps.

    ``toxic`` and ``clean`` count how often each row of ``x`` has either label; both labels weigh the same in all.
    """
    toxic, clean = toxic / max(1, toxic.sum()), clean / max(1, clean.sum())
    weights, intercept = np.zeros(x.shape[1]), 0.0
    ahead, rate = (weights, intercept), 0.5 / (1 + (x ** 2).sum(1).max())
    for step in range(500):
        margin = x @ ahead[0] + ahead[1]
        short = toxic * np.maximum(0, 1 - margin) - clean * np.maximum(0, 1 + margin)
        new = ahead[0] + rate * (x.T @ short - 1e-4 * ahead[0]), ahead[1] + rate * short.sum()
        pull = step / (step + 3)
        ahead = new[0] + pull * (new[0] - weights), new[1] + pull * (new[1] - intercept)
        weights, intercept = new
    return weights, intercept


def calibrate(margin: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Slope and intercept of the log-odds over the margin, by Newton steps."""
    x, scale = np.stack([margin, np.ones(len(margin))], 1), np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ scale, -30, 30)))
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-2 * np.eye(2)
        scale += np.linalg.solve(curve, x.T @ (toxic - chance) - 1e-2 * scale)
    return scale


def train(labelled: list[tuple[str, int]]) -> ToxicityModel:
    """Fit the machine to (text, toxic) pairs."""
    texts, toxic = [text for text, _ in labelled], np.array([label for _, label in labelled], np.int64)
    prior = (toxic.sum() + 0.5) / (len(toxic) + 1) if len(toxic) else 1e-6
    landmarks = choose_landmarks(texts, toxic) if len(toxic) else ()
    if not landmarks:
        return ToxicityModel((), np.zeros(0), float(np.log(prior / (1 - prior))))
    marks = coded(list(landmarks))
    between = np.stack([subsequence_kernel(marks, np.broadcast_to(mark, marks.shape)) for mark in marks])
    own = np.sqrt(np.diag(between))
    values, vectors = np.linalg.eigh(between / own / own[:, None])
    nystrom = vectors[:, values > 1e-3] / np.sqrt(values[values > 1e-3])

    table = WordTable(lambda words: resemblance(words, landmarks), len(landmarks))
    split = [table.numbers(["", *text_words(text)]) for text in texts]  # the empty word resembles nothing
    seen = table.scored()
    split = [np.unique(numbers[seen[numbers].any(1) | (numbers == 0)]) for numbers in split]
    counts = [np.bincount(np.concatenate([n for n, t in zip(split, toxic) if t == label] or [[0]]).astype(int), minlength=len(seen))
              for label in (1, 0)]
    used = counts[0] + counts[1] > 0
    mapped = seen @ nystrom
    weights, intercept = fit_machine(mapped[used], counts[0][used], counts[1][used])
    word_scores = mapped @ weights + intercept
    margin = np.array([word_scores[numbers].max() for numbers in split])
    slope, shift = calibrate(margin, toxic)
    return ToxicityModel(landmarks, nystrom @ weights * max(slope, 0), float(intercept * max(slope, 0) + shift))


def scores(model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    """The probability that each text is toxic."""
    odds_of = lambda words: (resemblance(words, model.landmarks) @ model.weights + model.intercept)[:, None]
    table = kept(("toxicity", model.key), lambda: WordTable(odds_of, 1))
    table.start()
    split = [table.numbers(["", *text_words(text or "")]) for text in texts]
    odds = table.scored()[:, 0]
    worst = np.array([odds[numbers].max() for numbers in split], float)
    return 1 / (1 + np.exp(-np.clip(worst, -30, 30)))


def sample_labelled(docs: DataFrame, labels: DataFrame, usable: Column | bool = True,
                    rows: int = TRAINING_DOCUMENTS) -> list[tuple[str, int]]:
    """About ``rows`` labelled documents, chosen by a hash of the id, as (text, toxic)."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.lit(usable)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).limit(2 * rows)
    # at most 2 * rows pairs of numbers are broadcast
    found = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
    return [tuple(row) for row in found.select("text", "toxic").limit(2 * rows).collect()]


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                found = scores(model, part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def keep_civil(docs: DataFrame, model: ToxicityModel, limit: float = 0.7) -> DataFrame:
    """Whole rows of the documents that score below ``limit``."""
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield part.filter(pa.array(scores(model, part.column(text).to_pylist()) < limit))

    return docs.mapInArrow(run, docs.schema)
