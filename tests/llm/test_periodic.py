"""Runs of repeating words equal those found by trying every period."""

import random

import numpy as np

from shoplens.llm.periodic import collapse_runs, runs_of

SCHEMA = "doc_id long, text string, runs string"


def plain_runs(words):
    codes = np.unique(words, return_inverse=True)[1] if words else np.zeros(0)
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = np.concatenate([[False], codes[period:] == codes[:-period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1]).tolist()
        for start, end in zip(edges[::2], edges[1::2], strict=True):
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda x: (x[0], x[2]))


def plain_text(words):
    repeated = {i for start, length, period in plain_runs(words) for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in repeated)


def random_words(pick):
    words, letters = [], "abc"[:pick.randrange(1, 4)]
    for _ in range(pick.randrange(12)):
        words += pick.choices(letters, k=pick.randrange(1, 5)) * pick.choice([1, 1, 2, 5, 9])
    return words


def test_runs_of_random_words():
    pick = random.Random(1)
    for _ in range(300):
        texts = [random_words(pick) for _ in range(pick.randrange(1, 5))]
        assert runs_of([[word.encode() for word in words] for words in texts]) == [plain_runs(words) for words in texts]


def test_collapsed_documents(spark):
    pick = random.Random(2)
    texts = [random_words(pick) for _ in range(60)] + [["w"] * 5, ["w"] * 6, ["a", "b"] * 4, ["long"] * 1000, ["é", "日本"] * 9]
    rows = [(i, pick.choice(["  ", "\n", " "]).join(words), "other") for i, words in enumerate(texts)]
    found = {row.doc_id: row for row in collapse_runs(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, words in enumerate(texts):
        assert [tuple(run) for run in found[i].runs] == plain_runs(words)
        assert found[i].text == plain_text(words)


def test_odd_rows(spark):
    rows = [(1, None, None), (None, "x x x x x x x", None), (2, "", "x"), (2, "a \t b", "x"), (2, "a \t b", "x")]
    found = sorted(((row.doc_id, row.text, len(row.runs)) for row in collapse_runs(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert found == sorted([(1, "", 0), (None, "x", 1), (2, "", 0), (2, "a b", 0), (2, "a b", 0)], key=str)
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).collect() == []
