"""Near-copy groups against a comparison of all pairs."""

import random
import re

import pytest

from tickframe.llm.similar import similar_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(texts):
    sets = [runs(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


def texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    out = [None, "", " \n\t", "One", "one", "one two", "É a b c d", "é a b c d", "a b c d e"]
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.randint(10, 120))
        out.append(" ".join(words) + " " + passage)
        for _ in range(rng.randint(0, 25)):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            out.append("\n".join(copy).upper() + "  " + passage)
    return out + [out[20]] * 5


def test_groups_equal_comparison_of_all_pairs(documents):
    rows = texts()
    found = similar_groups(documents(rows).repartition(5))
    assert sorted(map(tuple, found.collect())) == expected(rows)


@pytest.mark.parametrize("percent", [30, 50])
def test_pairs_at_a_lower_limit(documents, percent):
    rows = []
    for pair in range(40):
        words = [f"w{pair}x{i}" for i in range(100)]
        own = (100 - percent) // 2
        rows += [" ".join(words[: percent + own]), " ".join(words[:percent] + words[percent + own :])]
    found = similar_groups(documents(rows), width=1, percent=percent).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i // 2 * 2 for i in range(80)}


def test_empty_table(documents):
    assert similar_groups(documents([])).collect() == []
