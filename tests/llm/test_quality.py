"""Document quality: derivatives against differences, accuracy on texts kept from training, odd rows."""

from __future__ import annotations

import random

import numpy as np

from hopledger.llm import quality


def made_up(rng: random.Random, good: bool) -> str:
    """Lines of made-up prose; in bad texts some lines are menus, shouting or cut-up signs."""
    words = lambda: rng.choices(["river", "stone", "and", "the", "letters", "of", "window", "long"], k=rng.randrange(4, 15))
    junk = (lambda w: " | ".join(w), lambda w: "!! ".join(w).upper() + "!!", lambda w: "$$ ".join(w) + "%%")
    lines = [" ".join(words()).capitalize() + "." for _ in range(rng.randrange(2, 9))]
    if not good:
        lines += [rng.choice(junk)(words() * 2) for _ in range(rng.randrange(1, 4))]
        rng.shuffle(lines)
    return "\n".join(lines)


def test_derivatives_equal_differences():
    draw = np.random.default_rng(3)
    x, starts, good = draw.normal(size=(9, quality.WIDTH)), np.array([0, 4, 5]), np.array([1.0, 0.0, 1.0])
    weights = quality.first_weights()

    def loss(w) -> float:
        chance = quality.forward(w, x, starts)[0]
        return float(-np.mean(good * np.log(chance) + (1 - good) * np.log(1 - chance)))

    for name, slope in quality.gradients(weights, x, starts, good).items():
        for place in list(np.ndindex(slope.shape))[:40]:
            moved = [{k: v.copy() for k, v in weights.items()} for _ in range(2)]
            moved[0][name][place] += 1e-5
            moved[1][name][place] -= 1e-5
            assert abs((loss(moved[0]) - loss(moved[1])) / 2e-5 - slope[place]) < 1e-6


def test_texts_with_some_bad_passages_are_told_from_good_ones(spark):
    rng = random.Random(8)
    model = quality.train([(made_up(rng, i % 3 > 0), int(i % 3 > 0)) for i in range(900)])
    rows = [(i, made_up(rng, i % 2 > 0), 9.0) for i in range(400)] + [(900, None, 0.0), (901, "", 0.0), (None, "Ünder the stone.\n" * 9000, 0.0), (900, None, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score double")
    found = quality.score_documents(docs, model).collect()
    assert len(found) == len(rows) and all(0 <= row.score <= 1 for row in found)
    by_id = {row.doc_id: row.score for row in found}
    assert sum((by_id[i] >= 0.5) == i % 2 for i in range(400)) >= 390
    assert by_id[900] == by_id[901] and by_id[None] > 0.5
    assert quality.score_documents(docs.limit(0), model).isEmpty()
    assert set(quality.scores(quality.train([]), ["a", None])) == {0.5}
