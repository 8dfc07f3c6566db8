"""Encoding, packing, languages, toxicity and token counts on small made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from hopledger.llm import bpe, language_id, packing, toxicity
from hopledger.llm.token_counts import CountTree, count_edited, counter

#: Odd texts: empty, white space only, special tokens, other scripts, separators, letters without end.
ODD = ["", "  \t", "Don't STOP <|endoftext|>now", "ΑΣ é 日本語 🤣 ²x", "a\x1cb c", "ab" * 400, "12 34!?"]


@pytest.fixture(scope="module")
def vocabularies() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def documents(spark, texts: list):
    """Documents with a null text, a null id, a repeated row and an extra column named like a result."""
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(900, None, "x"), (None, "no id", "x"), (0, texts[0], "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string")


def test_ids_and_decoded_text_equal_the_tokenizers_library(spark, vocabularies):
    from tokenizers import Tokenizer
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = bpe.decode_documents(bpe.encode_documents(documents(spark, ODD), path), path).collect()
    assert len(rows) == len(ODD) + 3
    texts = dict(enumerate(ODD)) | {900: "", None: "no id"}
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_packing_is_gapless_and_whole(spark, vocabularies):
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    docs = documents(spark, ["one two three " * n for n in range(1, 40)])
    rows = packing.pack_documents(docs, path, capacity=50, end_id=1).collect()
    by_sequence: dict = {}
    for row in rows:
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 50
    total = sum(row.length for row in rows)
    assert total == sum(3 * n + 1 for n in range(1, 40)) + 1 + 3 + 4
    assert len(by_sequence) <= -(-total // 50) + 2
    assert packing.pack_documents(docs.limit(0), path).isEmpty()


def test_two_pieces_replace_the_shortest_when_they_fit_better():
    # greedily 6 + 3 leaves 1 free; 2 + 2 in place of 3 fills the sequence
    sequence, _ = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert sequence[0] == sequence[2] == sequence[3] != sequence[1]


def test_forward_backward_equals_enumeration():
    from itertools import product
    random_numbers = np.random.default_rng(0)
    scores, moves = random_numbers.normal(size=(7, 3)), random_numbers.normal(size=(3, 3))
    first = np.array([1, 0, 0, 0, 1, 0, 0], bool)
    wanted, total = np.zeros((7, 3)), 0.0
    for labels in product(range(3), repeat=7):
        weight = np.exp(sum(scores[t, k] for t, k in enumerate(labels))
                        + sum(moves[labels[t - 1], labels[t]] for t in range(1, 7) if not first[t]))
        wanted[np.arange(7), labels] += weight
        total += weight
    chances, _ = language_id.forward_backward(scores, first, moves)
    assert np.allclose(chances, wanted / total)


def test_languages_of_mixed_and_odd_texts(spark):
    english = ["the cat and the dog are with us", "this is the way that they went home"] * 4
    german = ["der hund und die katze sind bei uns", "das ist der weg den sie nach hause gingen"] * 4
    model = language_id.train([(t, "en") for t in english] + [(t, "de") for t in german])
    docs = documents(spark, ["they are the dog", "sie sind der hund", "", "123 !?"])
    found = {row.doc_id: row for row in language_id.identify(docs, model).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 3, 900)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= row.score <= 1 for row in found.values())
    kept = language_id.keep_identified(docs, model)
    assert kept.columns == docs.columns and {row.doc_id for row in kept.collect()} >= {0, 1}
    assert {row.lang_pred for row in language_id.identify(docs, language_id.train([])).collect()} == {"und"}


def test_rare_languages_are_in_the_training_sample(spark):
    rows = [(i, "text", "fi" if i % 500 == 0 else "en") for i in range(20000)]
    sample = language_id.sample_labelled(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), rows=100)
    languages = [language for _, language in sample]
    assert languages.count("fi") >= 10 and 60 <= languages.count("en") <= 140


def test_insults_are_found_also_when_spelled_apart(spark):
    # made-up training texts: a mild insult marks the toxic ones
    rng = random.Random(2)
    words = ["table", "river", "window", "garden", "yellow", "music", "paper", "cloud"]
    clean = [" ".join(rng.choices(words, k=8)) for _ in range(60)]
    model = toxicity.train([(t, 0) for t in clean] + [(f"{t} numpty {t}", 1) for t in clean[:30]])
    docs = documents(spark, ["you numpty", "you n.u.m.p.t.y", "you n u m p t y ok", "a yellow river", ""])
    found = {row.doc_id: row.score for row in toxicity.score_documents(docs, model).collect()}
    assert min(found[0], found[1], found[2]) >= 0.7 and max(found[3], found[4], found[900]) < 0.7
    assert {row.doc_id for row in toxicity.keep_civil(docs, model).collect()} == {3, 4, 900, None}


def test_insults_are_found_in_long_runs_of_letters():
    # made-up texts: a mild insult marks the toxic ones
    rng = random.Random(2)
    words = ["table", "river", "window", "garden", "yellow", "music", "paper", "cloud"]
    clean = [" ".join(rng.choices(words, k=8)) for _ in range(60)]
    model = toxicity.train([(t, 0) for t in clean] + [(f"{t} numpty {t}", 1) for t in clean[:30]])
    runs = [before + insult + after for insult in ("numpty", "garden") for before, after in (
        ("youareallsucha", "whocannotevenreadthis"), ("", "isthenameforallofyouoverthere"), ("everyoneofyouoverthereisabig", ""))]
    spelled = [" ".join(run) for run in runs] + ["-".join(run) for run in runs]
    found = toxicity.scores(model, spelled).reshape(2, 2, 3)
    assert found[:, 0].min() >= 0.7 > found[:, 1].max()


def test_rare_insults_mark_toxic_texts_but_words_of_copies_do_not():
    # made-up texts: one mild insult is common, another rare, and one toxic text has many copies
    rng = random.Random(4)
    words = ["table", "river", "window", "garden", "yellow", "music", "paper", "cloud", "stone", "letter"]
    text = lambda extra="": " ".join(rng.choices(words, k=12) + [extra] + rng.choices(words, k=12))
    toxic = [text("numpty") for _ in range(300)] + [text("wazzock") for _ in range(10)] + [text("numpty zeppelin")] * 40
    labelled = [(text(), 0) for _ in range(2000)] + [(t, 1) for t in toxic]
    assert set(toxicity.train(labelled).landmarks) == {"numpty", "wazzock"}


def test_counts_after_edits_equal_full_counts(spark, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.tiktoken")
    counts, rng, letters = counter(path), random.Random(1), "ab 'lst  \n12!é"
    for _ in range(500):
        text = "".join(rng.choices(letters, k=rng.randrange(30)))
        tree = CountTree(text, counts)
        for _ in range(3):
            at, removed, inserted = rng.randrange(32), rng.randrange(5), "".join(rng.choices(letters, k=rng.randrange(4)))
            tree.edit(at, removed, inserted)
            text = text[:at] + inserted + text[at + removed:]
            assert tree.text == text and tree.total == len(counts.encoding.encode_ordinary(text))
    edits = spark.createDataFrame([(0, 1, 0, None, "new "), (900, 1, None, 3, None), (77, 1, 0, 0, "x")],
                                  "doc_id bigint, seq int, at int, removed int, inserted string")
    found = {row.doc_id: row for row in count_edited(documents(spark, ["old text"]), edits, path, with_text=True).collect()}
    assert found[0].text == "new old text" and found[0].n_tokens == found[0].n_tokens_before + 1
    assert found[900].n_tokens == 0 and found[None].n_tokens == found[None].n_tokens_before


def test_edits_count_only_what_they_touch(vocabularies):
    counts = counter(os.path.join(vocabularies, "byte_bpe_50k.tiktoken"))
    rng = random.Random(3)
    for at in (lambda text: len(text), lambda text: 0, lambda text: rng.randrange(len(text) + 1)):
        tree, again = CountTree("", counts), 0
        for i in range(4000):
            again += tree.edit(at(tree.text), 0, f" word{i % 7}")
        assert again < 100 * 4000
        assert tree.total == len(counts.encoding.encode_ordinary(tree.text))
