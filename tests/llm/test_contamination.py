"""Benchmark hits against a search for every window in every document."""

import random
import re

from tickframe.llm.contamination import benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(texts, items):
    out = []
    for i, text in enumerate(texts):
        own = words(text)
        hit, ids = set(), set()
        for item_id, item in items:
            w = words(item)
            n = min(13, len(w))
            for s in range(len(w) - n + 1) if n else ():
                for at in range(len(own) - n + 1):
                    if own[at : at + n] == w[s : s + n]:
                        hit.update(range(at, at + n))
                        ids.add(item_id)
        out.append((i, len(own), len(hit), sorted(ids - {None})))
    return out


def test_hits_equal_search_of_all_windows(documents, spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}é" for i in range(60)]
    items = [(str(i % 9), " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([1, 3, 3, 8, 12, 13, 14, 20, 40, 60])]
    items += [("x", None), ("y", "  "), (None, " ".join(rng.choices(vocabulary, k=15))), items[-1]]
    texts = [None, "", "...", items[0][1].upper()]
    for _ in range(60):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 30)))]
        for _ in range(rng.randint(0, 3)):
            item = (rng.choice(items)[1] or "").split()
            a = rng.randint(0, max(len(item) - 10, 0))
            parts.append("-".join(item[a : a + rng.randint(10, 30)]))
        texts.append(", ".join(parts))
    found = benchmark_hits(documents(texts).repartition(3), spark.createDataFrame(items, "item_id string, text string"))
    assert sorted(tuple(r) for r in found.collect()) == expected(texts, items)


def test_empty_tables(documents, spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_hits(documents([]), none).collect() == []
    assert [tuple(r) for r in benchmark_hits(documents(["a b"]), none).collect()] == [(0, 2, 0, [])]
