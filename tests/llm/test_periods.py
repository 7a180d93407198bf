"""Repeating stretches against a word-by-word search, on sequences made up for the tests."""

import random

import numpy as np

from shipwise.llm import periods


def runs_by_comparison(words):
    """Every run, found by comparing the words at every lag."""
    found = {}
    for lag in range(1, len(words) // 3 + 1):
        at = 0
        while at + lag < len(words):
            end = at
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end > at and end - at + lag >= max(24, 3 * lag):
                found.setdefault((at, end - at + lag), lag)
            at = end + 1
    return sorted(((start, length, lag) for (start, length), lag in found.items()), key=lambda run: (run[0], run[2]))


def made_up_words(seed):
    """Stretches with periods around the limits of every scale, within noise."""
    rng, words = random.Random(seed), []
    while len(words) < 400:
        kinds = rng.choice([1, 2, 3, 50])
        one = [rng.randrange(kinds) for _ in range(rng.choice([1, 2, 5, 8, 9, 10, 13, 14, 20, 21, 22, 31, 32, 60]))]
        words += [one[i % len(one)] for i in range(int(len(one) * rng.choice([0.5, 2, 2.9, 3, 3.1, 5])))]
    return np.array(words)


def test_runs_equal_a_comparison_at_every_lag():
    total = 0
    for seed in range(150):
        words = made_up_words(seed)
        assert periods.find_runs(words) == runs_by_comparison(words)
        total += len(periods.find_runs(words))
    assert total > 150


def test_window_minima_take_the_leftmost():
    hashes = np.array([5, 3, 3, 9, 1, 8, 8, 8], np.uint64) << np.uint64(40)
    assert periods.window_minima(hashes, 3).tolist() == [1, 4, 5]
    assert periods.window_minima(hashes, 1).tolist() == list(range(8))


def test_documents_keep_the_first_period(spark):
    row = "| a | b 1\n"
    texts = ["so\t" + row * 9 + "end", None, "", " \n ", "x" * 40_000, "no " * 23, "no " * 24, "w w " * 30, " ".join(map(str, range(30_000))) + " z" * 50]
    rows = [(i, text, "k") for i, text in enumerate(texts)] + [(0, texts[0], "k"), (None, "no " * 24, "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = [tuple(r) for r in periods.collapse_runs(docs).collect()]
    by_id = {r[0]: r[1:] for r in got}
    assert len(got) == len(rows) and got.count(got[0]) == 2
    assert by_id[0] == (47, [(1, 45, 5)], "so | a | b 1 end")
    assert by_id[1] == by_id[2] == by_id[3] == (0, [], "")
    assert by_id[4][:2] == (1, []) and by_id[5][:2] == (23, [])
    assert by_id[6] == by_id[None] == (24, [(0, 24, 1)], "no")
    assert by_id[7] == (30, [(0, 30, 1)], "w w")  # only ASCII white space separates words
    assert by_id[8][1] == [(30_000, 50, 1)]
    assert periods.collapse_runs(docs.limit(0)).count() == 0
