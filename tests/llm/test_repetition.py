"""Runs of repeated words against a search over all periods."""

import random

import numpy as np
import pytest

from tickframe.llm.repetition import find_repetition, runs_of_texts


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(12, 2 * q):
                found.setdefault((at, end + q), q)
            at = max(end, at) + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def made_up_words(rng):
    """Words with repeats inside of repeats, cut off anywhere."""
    words = []
    while len(words) < rng.randrange(1, 150):
        unit = [f"w{rng.randrange(rng.choice([2, 4, 50]))}" for _ in range(rng.randrange(1, 12))]
        if rng.random() < 0.3:
            unit = unit * 2 + unit[:1]
        words += (unit * rng.randrange(1, 8))[: rng.randrange(1, 60)]
    return words


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(11)
    texts = [made_up_words(rng) for _ in range(1500)] + [["a"] * n for n in (1, 11, 12, 13, 500)]
    fib = ["a", "ab"]
    while len(fib[-1]) < 400:
        fib.append(fib[-1] + fib[-2])
    texts += [list(fib[-1]), [], [str(i % 90) for i in range(500)], [str(bin(i).count("1") % 2) for i in range(600)]]
    numbers = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}))}
    words = np.array([numbers[w] + 1 for t in texts for w in t], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    starts = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    found = [[] for _ in texts]
    for text, *run in zip(*(c.tolist() for c in runs_of_texts(words, starts)), strict=True):
        found[text].append(tuple(run))
    for text, runs in zip(texts, found, strict=True):
        assert runs == plain_runs(text), text


def test_texts_lose_what_follows_the_first_period(documents):
    spoken = "No more\tno more no"
    texts = [None, "", " \n", "one", "a b  c\n" * 5 + "d", "A a " * 6, spoken, "x " * 50_000,
             " ".join(f"w{i}" for i in range(300)) + " é é", "a b  c\n" * 5 + "d"]
    rows = {r.doc_id: r for r in find_repetition(documents(texts).repartition(3)).collect()}
    assert [rows[i].collapsed for i in range(len(texts))] == [
        "", "", "", "one", "a b c d", "A a", "No more no more no", "x", texts[8], "a b c d"]
    assert [tuple(r) for r in rows[4].runs] == [(0, 15, 3)] and rows[4].n_words == 16
    assert [tuple(r) for r in rows[7].runs] == [(0, 50_000, 1)]
    assert [rows[i].runs for i in (0, 1, 2, 3, 6, 8)] == [[]] * 6


def test_empty_table(spark):
    assert find_repetition(spark.createDataFrame([], "doc_id long, text string, runs int")).count() == 0
