"""Template markup, and names of licences against a search of every place."""

import random
import re

import pytest

from tickframe.llm.licenses import Automaton, find_licenses, license_digest

BASE = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize(("text", "end"), [
    ("a b c", 3), ("a x b c", 4), ("a x y b c", 5), ("a x y z b c", None), ("a b d e c", 5), ("a b d c", None), ("a b", None), ("b c", None)])
def test_markup(text, end):
    assert Automaton({"t": "a {2} b [[d e]] c"}).matches(text.encode().split(), 0).get("t") == end


def test_names_equal_search_of_every_place(documents):
    rng = random.Random(6)
    pool = "gnu general public license apache mit cc by GNU License Éa 2.0 license” “mit".split() + list(BASE.values())
    texts = [None, "", "Licensed under CC BY-NC 4.0.", "Released under the MIT License.", "a “great MIT License”", "Creative Commons Attribution",
             "long " * 50_000 + "mit license"]
    texts += [rng.choice([" ", "-", "\n"]).join(rng.choices(pool, k=rng.randint(1, 60))) for _ in range(80)]
    rows = license_digest(find_licenses(documents(texts))).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        places = [(i, label) for label, name in BASE.items() for i in range(len(words)) if words[i : i + len(name.split())] == name.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
    assert rows[2].labels == "cc-by,cc-by-notice" and rows[3].score == 1


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the “Software”), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""


@pytest.mark.parametrize(("text", "labels", "score"), [
    (MIT, "mit-text", 1), (MIT.replace("and/or sell", "but not sell"), "", 0), (MIT[:500], "", 0),
    (GPL, "gpl,gpl-notice", 1), (GPL.replace("modify it", "read it"), "gpl", 0.5),
    ("Under a Creative Commons Attribution 4.0 International License", "creative-commons", 0.5),
    ("Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "cc-by-notice,creative-commons", 1),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
     "conditions are met: ask first.", "", 0),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted on Sundays.", "", 0)])
def test_notices_are_whole(documents, text, labels, score):
    row = license_digest(find_licenses(documents([text]))).first()
    assert (row.labels, row.score) == (labels, score)


def test_empty_table(documents):
    assert find_licenses(documents([])).collect() == []
