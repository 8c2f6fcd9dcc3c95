"""Counts of the quality rules against plain loops."""

import random
import re
from collections import defaultdict

import pytest

from tickframe.llm.quality import judge

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i : i + 3])].append(i)
    covered = {i + k for own in places.values() if len(own) > 1 for i in own for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered),
            len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_counts_equal_plain_loops(documents):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "a", "a b", "a b c", "a a a a a", "é 🙂 #|<\x0b> \x1c", "x\n\nx\n x\nx", "a b c " * 30]
    for _ in range(60):
        pool = [f"W{i}é%" for i in range(rng.choice([3, 12, 500]))]
        texts.append("".join(rng.choice(pool) + rng.choice([" ", "\n", "  ", "\t", " "]) for _ in range(rng.choice([5, 60, 300]))))
    lang = [rng.choice(["en", "de", "xx", None]) for _ in texts]
    rows = judge(documents(texts, lang=lang)).orderBy("doc_id").collect()
    found = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows]
    assert found == [expected(t) for t in texts]
    assert all(r.kept in (True, False) and not (r.kept and r.base_failed) for r in rows)


@pytest.mark.parametrize("langs", [["en"], ["it"], ["it", None], [None]])
def test_junk_goes_and_prose_stays(documents, langs):
    # made-up prose: common English words between invented ones
    rng = random.Random(4)
    common = "the of and to in is that for it was".split()
    prose = [" ".join(rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices("aeioustrnl", k=6)) for _ in range(300)) + "."
             for _ in range(30)]
    junk = [re.sub(" ", "%%% ", t) for t in prose[:3]] + [t.upper() for t in prose[3:6]]
    rows = judge(documents(prose + junk, lang=[langs[i % len(langs)] for i in range(36)])).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True] * 30 + [False] * 6


def test_empty_table(documents):
    assert judge(documents([], lang=[])).collect() == []
