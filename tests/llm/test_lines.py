"""Line deletion against a search of all runs of lines."""

import random
from collections import Counter

import pytest

from tickframe.llm.lines import drop_repeated_lines


def expected(texts, least):
    documents = [t.split("\n") if t is not None else None for t in texts]
    seen, out = {}, []
    for d, lines in enumerate(documents):
        for a in range(len(lines or ())):
            for b in range(a, len(lines)):
                seen.setdefault(tuple(lines[a : b + 1]), (d, a))
    holders = Counter(x for lines in documents for x in set(lines or ()))
    for d, lines in enumerate(documents):
        if lines is None:
            out.append(None)
            continue
        gone = set()
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                run = lines[a : b + 1]
                if sum(len(x.strip()) for x in run) >= least and seen[tuple(run)] < (d, a):
                    gone.update(range(a, b + 1))
            if len(lines[a].split()) > 1 and holders[lines[a]] > 1 and seen[(lines[a],)] < (d, a):
                gone.add(a)
        out.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
    return list(enumerate(out))


@pytest.mark.parametrize("least", [1, 5, 20])
def test_lines_equal_search_of_all_runs(documents, least):
    rng = random.Random(least)
    pool = ["", " ", "a", "b", "c d", "e f g", "h i j k l", "m n o p q r s t u v w"]
    texts = [None, "", "\n", "\n\n\n\n\n\n\n"]
    for _ in range(40):
        texts.append("\n".join(rng.choices(pool, k=rng.randint(1, 14))))
    texts += [texts[10], texts[10] + "\nx", "a\nb\n" * 9]
    found = drop_repeated_lines(documents(texts).repartition(4), least)
    assert found.columns == ["doc_id", "text", "id"]
    assert sorted((r.doc_id, r.text) for r in found.collect()) == expected(texts, least)


def test_rows_without_id_and_repeated_rows_stay(spark):
    line = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(None, line), (None, line), (1, line), (1, line), (2, line)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(repr, (tuple(r) for r in found.collect()))) == sorted(map(repr, [*rows[:4], (2, "")]))


def test_short_lines_of_several_documents(documents):
    texts = ["All rights reserved.\nYes.\n}\n* * *\nla la\nla la\n禁止转载本文", "All rights reserved.\nOne\nAll rights reserved.\nYes.\n}\n* * *\n禁止转载本文"]
    found = drop_repeated_lines(documents(texts)).orderBy("doc_id").collect()
    assert [r.text for r in found] == [texts[0], "One\nYes.\n}\n* * *"]


def test_empty_table(documents):
    assert drop_repeated_lines(documents([])).collect() == []
