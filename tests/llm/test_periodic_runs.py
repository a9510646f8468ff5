"""Runs equal those found by comparing every word with the word one period before it."""

import random

import pytest

from cinerank.llm.periodic_runs import collapse_repetitions, find_runs


def _all_runs(words, least):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start : start + length]
            smaller = any(all(run[i] == run[i + p] for i in range(length - p)) for p in range(1, period))
            if end > start and length >= max(least, 2 * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_equal_brute_force(least):
    rng = random.Random(least)
    for _ in range(1500):
        words = [rng.choice("abcd"[: rng.choice([1, 2, 3, 4])]) for _ in range(rng.randrange(60))]
        if len(words) > 4 and rng.random() < 0.5:
            period, start = rng.randrange(1, len(words) // 2 + 1), rng.randrange(len(words) // 2)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        assert find_runs(words, least) == _all_runs(words, least), words


def test_long_texts_take_few_steps():
    assert find_runs(["x"] * 200_000) == [(0, 200_000, 1)]
    shorter, word = "a", "ab"
    while len(word) < 300:
        shorter, word = word, word + shorter
    assert find_runs(list(word)) == _all_runs(word, 12)


def test_texts_of_every_kind(spark):
    stuck = "we are closed " * 6
    # Texts made up for the test; the runs column of the input is replaced.
    rows = [(1, f"Hello\t{stuck}now", "x"), (1, f"Hello\t{stuck}now", "x"), (None, None, None), (2, "", "x"), (3, " \n", "x"), (4, "one two", "x"),
            (5, " " + " a b" * 7, None)]
    found = collapse_repetitions(spark.createDataFrame(rows, "id int, body string, runs string"), text_col="body")
    assert found.columns == ["id", "body", "runs", "collapsed"]
    got = sorted(((r.id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()))
    assert got == [(0, [], ""), (1, [(1, 18, 3)], "Hello we are closed now"), (1, [(1, 18, 3)], "Hello we are closed now"), (2, [], ""), (3, [], ""),
                   (4, [], "one two"), (5, [(1, 14, 2)], "  a b")]
    assert collapse_repetitions(spark.createDataFrame([], "text string")).count() == 0
