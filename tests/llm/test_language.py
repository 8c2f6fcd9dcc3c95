"""The language model against plain counting, and on texts that it didn't learn from."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.llm import language
from tickframe.llm.language import learn_weights, score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def learned():
    return F.expr("doc_id % 7 != 2")


def tokens(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or "")) + ["<end>"]


def made_up_texts(n):
    """Texts in which a word mostly fixes the next one."""
    rng = random.Random(3)
    follows = {f"w{i}": [f"w{rng.randrange(60)}" for _ in range(3)] for i in range(60)}
    texts = [None, "", " \t\n ", "É É", "One one ONE"]
    while len(texts) < n:
        words = [f"W{rng.randrange(60)}"]
        for _ in range(rng.randrange(40)):
            words.append(rng.choice(follows.get(words[-1].lower(), ["w1"])) if rng.random() < 0.9 else f"rare{rng.randrange(900)}")
        texts.append("  ".join(words))
    return texts + texts[20:30]


def test_base_score_and_counts_equal_plain_counting(documents):
    texts = made_up_texts(150)
    counts = Counter(t for i, text in enumerate(texts) if i % 7 != 2 for t in tokens(text))
    total = sum(counts.values())
    rows = {r.doc_id: r for r in score_texts(documents(texts).repartition(3), learned()).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        mine, row = tokens(text), rows[i]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (i % 7 == 2, len(mine), total)
        assert row.n_known == sum(t in counts for t in mine)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in mine))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_score_equals_a_plain_mixture(documents, monkeypatch, order):
    """The same weights over estimates from plain dictionaries."""
    used = []
    monkeypatch.setattr(language, "learn_weights", lambda *a: used.append(learn_weights(*a)) or used[-1])
    texts = made_up_texts(150)
    runs, contexts = Counter(), Counter()
    for i, text in enumerate(texts):
        padded = ["<start>"] * (order - 1) + tokens(text)
        for at in range(order - 1, len(padded)) if i % 7 != 2 else ():
            for k in range(order):
                runs[tuple(padded[at - k : at + 1])] += 1
                contexts[tuple(padded[at - k : at])] += 1
    known = len({r for r in runs if len(r) == 1})
    found = {r.doc_id: r.score for r in score_texts(documents(texts), learned(), order).collect()}
    for i, text in enumerate(texts):
        padded, score = ["<start>"] * (order - 1) + tokens(text), 0.0
        for at in range(order - 1, len(padded)):
            parts, kind = [1 / (known + 1)], 0
            for k in range(order):
                seen = contexts[tuple(padded[at - k : at])]
                parts.append(runs[tuple(padded[at - k : at + 1])] / max(seen, 1))
                kind = k * 64 + seen.bit_length() if k and seen else kind
            score += math.log10(np.dot(parts, used[0][kind]))
        assert found[i] == pytest.approx(score)


def test_texts_not_learned_from_are_predicted_better_than_by_frequency(documents):
    rows = score_texts(documents(made_up_texts(1500)), learned()).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert rows[0] > 0.75 * rows[1]


def test_weights_maximise_the_likelihood():
    """Two estimates, 1 and 4 times the common share: three of four tokens are explained by the second."""
    cells = np.array([128 + 4, 0])
    weights = learn_weights(cells, np.array([7500.0, 2500.0]), 1)[0]
    assert weights.sum() == pytest.approx(1)
    assert weights[1] == pytest.approx(2 / 3, abs=0.01)  # the best w of 0.75 * log(1 + 3w) + 0.25 * log(1 - w)


def test_long_text_and_small_batches(documents, monkeypatch):
    texts = made_up_texts(60) + ["long story " * 30_000]
    whole = sorted(map(tuple, score_texts(documents(texts), learned()).collect()))
    monkeypatch.setattr(language, "range_bits", lambda keys: 5)
    cut = sorted(map(tuple, score_texts(documents(texts).repartition(4), learned(), batch_words=50).collect()))
    assert [r[:5] for r in cut] == [r[:5] for r in whole]
    assert [r[5:] for r in cut] == [pytest.approx(r[5:]) for r in whole]


def test_empty_table_and_nothing_to_learn_from(documents, spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), learned()).count() == 0
    rows = score_texts(documents(["a b"]), F.lit(None).cast("boolean")).collect()
    assert [(r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows] == [(True, 3, 0, 0, 0.0)]
