"""Periodic runs against a search through all starts and periods."""

from __future__ import annotations

import hashlib
import random

from hopledger.llm.runs import describe_runs, document_runs, find_runs


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs, by trying every period at every place."""
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(6, 4 * period):
                found.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def random_texts(count: int) -> list[list[str]]:
    rng, texts = random.Random(5), []
    for _ in range(count):
        words = rng.choices("ab" if rng.random() < 0.5 else "abcdef", k=rng.randrange(40))
        for _ in range(rng.randrange(3)):
            at, period = rng.randrange(len(words) + 1), rng.choices("abc", k=rng.randrange(1, 7))
            words[at:at] = (period * 9)[:rng.randrange(4 * len(period), 8 * len(period) + 1)]
        texts.append(words)
    return texts


def test_runs_equal_an_exhaustive_search():
    texts = random_texts(1500) + [["x"] * 700, ["x", "y"] * 300 + ["x"]]
    runs, collapsed = document_runs([" ".join(words).encode() for words in texts])
    assert sum(map(len, runs)) > 1000
    for words, found, kept in zip(texts, runs, collapsed):
        assert found == every_run(words)
        dropped = {i for start, length, period in found for i in range(start + period, start + length)}
        assert kept.decode() == " ".join(word for i, word in enumerate(words) if i not in dropped)


def test_documents_with_odd_texts_and_a_long_one(spark):
    long = " ".join(map(str, range(30_000))) + " again and" * 5000
    rows = [(1, "so so so so so so it is", 0), (1, "so so so so so so it is", 0), (2, None, 0), (3, " \t\n", 0), (None, "é b " * 6, 0), (4, long, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    found = find_runs(docs).collect()
    assert len(found) == 6
    by_id = {row.doc_id: row for row in found}
    assert by_id[1].collapsed == "so it is" and by_id[2].collapsed == by_id[3].collapsed == ""
    assert by_id[None].collapsed == "é b"
    assert [tuple(run) for run in by_id[4].runs] == [(30_000, 10_000, 2)]
    told = {row.doc_id: row for row in describe_runs(find_runs(docs)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(told[1]) == (1, 1, 0, 6, 1, 6000, sha("0,6,1\n"), sha("so it is"))
    assert tuple(told[2]) == (2, 0, None, None, None, None, sha(""), sha(""))
    assert find_runs(docs.limit(0)).isEmpty()
