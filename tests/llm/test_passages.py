"""Removed bytes against a search of every span."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tickframe.llm.passages import _suffixes, remove_repeated_spans


def expected(texts, span):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + span] for d in data for i in range(len(d) - span + 1))
    out = []
    for n, d in enumerate(data):
        gone = [False] * len(d)
        for i in range(len(d) - span + 1):
            if seen[d[i : i + span]] > 1:
                gone[i : i + span] = [True] * span
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((n, len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize(("span", "group"), [(25, 4096), (50, 4096), (50, 3)])
def test_bytes_equal_search_of_every_span(documents, span, group):
    rng = random.Random(span)
    make = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [make(n) for n in (20, 30, 45, 49, 51, 60, 200)]
    texts = [None, "", "a" * (span - 1), "a" * (span + 1), "xy" * 90, "xy" * 91]
    for _ in range(80):
        parts = [make(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            a = rng.randint(0, len(p) // 3)
            parts += [p[a : len(p) - rng.randint(0, 5)], make(rng.randint(0, 30))]
        texts.append("".join(parts))
    texts += [texts[20], texts[21] + "!"]
    rows = remove_repeated_spans(documents(texts).repartition(4), span, group).collect()
    found = sorted((r.doc_id, r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept)) for r in rows)
    assert found == expected(texts, span)


def test_runs_of_a_short_pattern(documents):
    rng = random.Random(1)
    make = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    texts = [make(rng.randint(0, 90)) + run * (n // len(run)) + make(rng.randint(0, 90))
             for run in ("=", "-=", "é", "no. ") for n in (49, 50, 51, 52, 60, 300, 301)]
    texts += ["=" * 200 + "!" + "=" * 200, "=" * 400, make(40) + texts[5]]
    found = sorted((r.doc_id, r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept))
                   for r in remove_repeated_spans(documents(texts), 50).collect())
    assert found == expected(texts, 50)


def test_index_does_not_grow_with_a_run_of_one_character():
    def rows(n):
        batch = pa.record_batch([pa.array([1, 2]), pa.array(["=" * n, "." + "-=" * n])], ["doc_id", "text"])
        return sum(b.num_rows for b in _suffixes(400, 256)(iter([batch])))
    assert rows(50_000) == rows(5_000)


def test_empty_table(documents):
    assert remove_repeated_spans(documents([])).collect() == []
