"""Document quality from attention-based multiple-instance learning.

Labels say whether a whole document is good, not which of its passages are. Every passage (a line, or a stretch of a
long one) is encoded from the kinds of characters in it and those that follow each other. A gated attention network
learns from the documents' labels how much each passage counts; the weighted mean of the encoded passages is scored.

Training sees a sample of labelled documents bounded by ``TRAINING_DOCUMENTS`` and ``TRAINING_LENGTH``. Scoring reads
whole texts and nothing but text; a very long one is worked on alone. Null texts count as empty, and an empty text is
one empty passage. Equal rows get equal scores. Without labelled documents every score is 0.5.
"""

from __future__ import annotations

import functools
import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.llm.memory import slices

#: About so many labelled documents are learned from, none longer than so many characters.
TRAINING_DOCUMENTS, TRAINING_LENGTH = 3000, 1 << 16
#: Characters of a passage, sizes of its code and of the attention layer.
PASSAGE, CODE, GATE = 500, 16, 8
#: Documents of a training step, and how often each document is seen.
BATCH, ROUNDS = 64, 12

#: Kinds of characters: lower-case and capital letters, digits, blanks, line ends, other letters and marks, other signs,
#: and each ASCII sign by itself. For what follows what, signs fall in two groups, those of plain prose and the rest.
OTHER_KINDS, PROSE = 7, ".,;:!?'\"()-"
KINDS, GROUPS = OTHER_KINDS + len(string.punctuation), OTHER_KINDS + 1
WIDTH = KINDS + GROUPS * GROUPS + 1
#: Characters beyond this count as letters without case.
TABLED = 0x3000


@functools.cache
def kind_tables() -> tuple[np.ndarray, np.ndarray]:
    """The kind of each character code, and the group of each kind."""
    major = {"Ll": 0, "Lu": 1, "Lt": 1, "Nd": 2, "Zs": 3}

    def kind(code: int) -> int:
        character = chr(code)
        if character in string.punctuation:
            return OTHER_KINDS + string.punctuation.index(character)
        if character in "\t\r\n":
            return 4 if character == "\n" else 3
        category = unicodedata.category(character)
        return major.get(category, 5 if category[0] in "LMN" else 6)

    groups = [*range(OTHER_KINDS), *(6 if sign in PROSE else 7 for sign in string.punctuation)]
    return np.array([*map(kind, range(TABLED)), 5], np.int64), np.array(groups, np.int64)


def passages(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One row of features for each passage of the texts, and the row where each text starts."""
    if not texts:
        return np.zeros((0, WIDTH), np.float32), np.zeros(0, np.int64)
    kinds, groups = kind_tables()
    ended = [(text or "") + "\n" for text in texts]
    codes = np.frombuffer("".join(ended).encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = kinds[np.minimum(codes, TABLED)]
    at, line_end = np.arange(len(codes)), kind == 4
    text_starts = np.cumsum([0, *map(len, ended[:-1])])
    begins = np.concatenate([[True], line_end[:-1] & ~line_end[1:]])
    begins[text_starts] = True
    begins |= (at - np.maximum.accumulate(np.where(begins, at, 0))) % PASSAGE == 0
    passage = np.cumsum(begins) - 1
    count = int(passage[-1]) + 1
    sizes = np.bincount(passage, minlength=count)
    group = groups[kind]
    pairs = (passage[1:] * GROUPS + group[:-1]) * GROUPS + group[1:]
    features = np.empty((count, WIDTH), np.float32)
    features[:, :KINDS] = np.bincount(passage * KINDS + kind, minlength=count * KINDS).reshape(count, KINDS)
    features[:, KINDS:-1] = np.bincount(pairs[~begins[1:]], minlength=count * GROUPS * GROUPS).reshape(count, -1)
    features[:, :-1] = np.sqrt(features[:, :-1] / sizes[:, None])
    features[:, -1] = np.log(sizes) / np.log(PASSAGE)
    return features, passage[text_starts]


Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """The features' means and spreads, and the network's weights; no weights where nothing was learned."""

    mean: np.ndarray
    spread: np.ndarray
    weights: Weights


def first_weights() -> Weights:
    draw = np.random.default_rng(0)
    shapes = {"encode": (WIDTH, CODE), "shift": (CODE,), "attend": (CODE, GATE), "gate": (CODE, GATE), "weigh": (GATE,), "score": (CODE,), "bias": (1,)}
    return {name: draw.normal(size=shape) / np.sqrt(shape[0]) * (len(shape) > 1 or name in ("weigh", "score")) for name, shape in shapes.items()}


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(w: Weights, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each text's chance to be good, and what led there: passages' codes, gates and attention, texts' codes."""
    text = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(x)))
    code = np.tanh(x @ w["encode"] + w["shift"])
    tone, gate = np.tanh(code @ w["attend"]), squash(code @ w["gate"])
    pull = (tone * gate) @ w["weigh"]
    attention = np.exp(pull - np.maximum.reduceat(pull, starts)[text])
    attention /= np.add.reduceat(attention, starts)[text]
    whole = np.add.reduceat(attention[:, None] * code, starts, axis=0)
    return squash(whole @ w["score"] + w["bias"]), text, code, tone, gate, attention, whole


def gradients(w: Weights, x: np.ndarray, starts: np.ndarray, good: np.ndarray) -> Weights:
    """Derivatives of the mean logistic loss."""
    chance, text, code, tone, gate, attention, whole = forward(w, x, starts)
    error = (chance - good) / len(good)
    to_whole = error[:, None] * w["score"]
    to_attention = (to_whole[text] * code).sum(1)
    to_pull = attention * (to_attention - np.add.reduceat(attention * to_attention, starts)[text])
    to_gated = to_pull[:, None] * w["weigh"]
    to_tone, to_gate = to_gated * gate * (1 - tone ** 2), to_gated * tone * gate * (1 - gate)
    to_code = (attention[:, None] * to_whole[text] + to_tone @ w["attend"].T + to_gate @ w["gate"].T) * (1 - code ** 2)
    return {"encode": x.T @ to_code, "shift": to_code.sum(0), "attend": code.T @ to_tone, "gate": code.T @ to_gate,
            "weigh": (tone * gate).T @ to_pull, "score": whole.T @ error, "bias": error.sum(keepdims=True)}


def train(labelled: list[tuple[str, int]]) -> QualityModel:
    """Fit the network to (text, good) pairs by adaptive gradient steps over shuffled batches of documents."""
    x, starts = passages([text for text, _ in labelled])
    good = np.array([label for _, label in labelled], float)
    if not len(good):
        return QualityModel(np.zeros(WIDTH), np.ones(WIDTH), {})
    mean, spread = x.mean(0), x.std(0) + 0.02
    x, ends = (x - mean) / spread, np.append(starts[1:], len(x))
    w, draw, step = first_weights(), np.random.default_rng(1), 0
    slope, square = ({name: np.zeros_like(value) for name, value in w.items()} for _ in range(2))
    for turn in range(ROUNDS):
        order = draw.permutation(len(good))
        for chosen in np.array_split(order, -(-len(order) // BATCH)):
            rows = np.concatenate([np.arange(starts[i], ends[i]) for i in chosen])
            sizes = (ends - starts)[chosen]
            step += 1
            for name, value in gradients(w, x[rows], np.cumsum(sizes) - sizes, good[chosen]).items():
                value = value + 1e-4 * w[name]
                slope[name] = 0.9 * slope[name] + 0.1 * value
                square[name] = 0.99 * square[name] + 0.01 * value ** 2
                rate = 0.01 * (1 - turn / ROUNDS) * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
                w[name] = w[name] - rate * slope[name] / (np.sqrt(square[name]) + 1e-8)
    return QualityModel(mean, spread, w)


def scores(model: QualityModel, texts: list[str | None]) -> np.ndarray:
    """The chance of each text to be good."""
    if not model.weights or not texts:
        return np.full(len(texts), 0.5)
    x, starts = passages(texts)
    return forward(model.weights, (x - model.mean) / model.spread, starts)[0]


def sample_labelled(docs: DataFrame, labels: DataFrame, usable: Column | bool = True, rows: int = TRAINING_DOCUMENTS) -> list[tuple[str, int]]:
    """About ``rows`` labelled documents, chosen by a hash of the id, as (text, good)."""
    known = labels.where(F.col("quality").isin(0, 1) & F.lit(usable)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).limit(2 * rows)
    # at most 2 * rows pairs of numbers are broadcast
    found = docs.select("doc_id", "text").where(F.length("text") <= TRAINING_LENGTH).join(F.broadcast(chosen), "doc_id")
    return sorted(tuple(row) for row in found.select("text", "quality").limit(2 * rows).collect())


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                found = scores(model, part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")
