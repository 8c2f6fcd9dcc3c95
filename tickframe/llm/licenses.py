"""Licence notices found by template markup.

A template is the notice's wording with two kinds of markup: ``[[...]]`` around text that
may be missing, and ``{n}`` for up to n words of free choice, such as a name. All other
words are mandatory and must match exactly. Each line of a template is a wording of its own.
Templates of licence texts hold the whole text, so that one with changed or missing
conditions doesn't match. Templates are compiled into one automaton over
words, whose sets of states are computed when first reached.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names of licences: the shortest wording that counts. Their words must stand exactly so
NAMES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}
#: Wordings that say less than a notice
MENTIONS = {"creative-commons": "creative commons attribution"}

_GNU = "gnu [[lesser]] [[library]] [[affero]] general public license"
_NO_WARRANTY = (
    "[[{3} is distributed in the hope that it will be useful but without any warranty without even the implied warranty of "
    f"merchantability or fitness for a particular purpose see the {_GNU} for more details]]")
_CC_TERMS = ("[[non commercial]] [[noncommercial]] [[share alike]] [[sharealike]] [[no derivatives]] [[noderivatives]] [[no derivs]] [[noderivs]]")
_PERMISSION = "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
_ISC_DISCLAIMER = (
    "the software is provided as is and {12} disclaims all warranties with regard to this software including all implied "
    "warranties of merchantability and fitness in no event shall {12} be liable for any special direct indirect or "
    "consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action of "
    "contract negligence or other tortious action arising out of or in connection with the use or performance of this software")

#: Complete notices
NOTICES = {
    "gpl-notice": "\n".join([
        "licensed under [[the terms of]] the gnu [[lesser]] [[affero]] general public license "
        "[[as published by the free software foundation]] [[either]] version {2}",
        f"redistribute it and or modify it under the terms of the {_GNU} [[version]] {{1}} as published by the free software foundation "
        f"[[either]] version {{2}} [[of the license]] [[or at your option any later version]] {_NO_WARRANTY}",
        f"redistribute it and or modify it under the terms of version {{2}} of the {_GNU} "
        f"[[as published by the free software foundation]] {_NO_WARRANTY}",
    ]),
    "apache-2.0-notice": "licensed under the apache license version 2 0",
    "cc-by-notice": "\n".join([
        "licensed under [[a]] [[the]] [[creative commons]] cc by [[nc]] [[sa]] [[nd]] {2} [[international]] [[license]]",
        f"licensed under [[the terms of]] [[a]] [[the]] creative commons attribution {_CC_TERMS} {{2}} [[international]] [[unported]] [[generic]] [[public]] license",
    ]),
    "mit-notice": "released under the [[terms of the]] mit license",
    "mit-text":
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files [[the software]] to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions the above copyright notice "
        "and this permission notice [[including the next paragraph]] shall be included in all copies or substantial portions "
        "of the software the software is provided as is without warranty of any kind express or implied including but not "
        "limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall "
        "{12} be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising "
        "from out of or in connection with the software or the use or other dealings in the software",
    "bsd-text":
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met {1} redistributions of source code must retain the above copyright notice this list of "
        "conditions and the following disclaimer {1} redistributions in binary form must reproduce the above copyright notice "
        "this list of conditions and the following disclaimer in the documentation and or other materials provided with the "
        "distribution [[{1} all advertising materials mentioning features or use of this software must display the following "
        "acknowledgement this product includes software developed by {15}]] [[{1} neither the name {20} may be used to endorse "
        "or promote products derived from this software without specific prior written permission]] [[{1} the name {12} may "
        "not be used to endorse or promote products derived from this software without specific prior written permission]] "
        "this software is provided by {15} as is and any express or implied warranties including but not limited to the "
        "implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {15} be "
        "liable for any direct indirect incidental special exemplary or consequential damages including but not limited to "
        "procurement of substitute goods or services loss of use data or profits or business interruption however caused and "
        "on any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in "
        "any way out of the use of this software even if advised of the possibility of such damage",
    "isc-text": f"{_PERMISSION} provided that the above copyright notice and this permission notice appear in all copies {_ISC_DISCLAIMER}",
    "0bsd-text": f"{_PERMISSION} {_ISC_DISCLAIMER}",
    "reserved-notice": "[[copyright {8}]] all rights reserved",
}

#: Words of a text in lower case; bytes, so that only A-Z were changed
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: The bytes of curly quotes, which count as part of a word; notices are found in spite of them
_QUOTES = "“”‘’".encode()
_MARKUP = re.compile(r"\[\[|\]\]|\{\d+\}|[^\s\[\]{}]+")


class Automaton:
    """All templates at once; ``longest`` runs it from one word on."""

    def __init__(self, templates: dict[str, str], ignored: bytes = b""):
        """``ignored`` bytes around words don't count."""
        self.ignored = ignored
        self.words: list[dict[bytes | None, int]] = []
        self.skips: list[set[int]] = []
        self.labels: dict[int, str] = {}
        starts = set()
        for label, template in templates.items():
            for wording in template.split("\n"):
                begin = self._state()
                starts.add(begin)
                self.labels[self._compile(wording, begin)] = label
        self.known = {w for edges in self.words for w in edges}
        self.start = self._closed(starts)
        self.first = {w for s in self.start for w in self.words[s]} - {None}
        self.next: dict[tuple[frozenset[int], bytes | None], frozenset[int]] = {}

    def _state(self) -> int:
        self.words.append({})
        self.skips.append(set())
        return len(self.words) - 1

    def _compile(self, template: str, state: int) -> int:
        opened = []
        for token in _MARKUP.findall(template):
            if token == "[[":
                opened.append(state)
                fresh = self._state()
                self.skips[state].add(fresh)
                state = fresh
            elif token == "]]":
                fresh = self._state()
                self.skips[state].add(fresh)
                self.skips[opened.pop()].add(fresh)
                state = fresh
            elif token[0] == "{":
                end = self._state()
                for _ in range(int(token[1:-1])):
                    self.skips[state].add(end)
                    fresh = self._state()
                    self.words[state][None] = fresh
                    state = fresh
                self.skips[state].add(end)
                state = end
            else:
                fresh = self._state()
                self.words[state][token.encode()] = fresh
                state = fresh
        if opened:
            raise ValueError(f"optional text without end: {template}")
        return state

    def _closed(self, states: set[int]) -> frozenset[int]:
        todo, found = list(states), set(states)
        while todo:
            for s in self.skips[todo.pop()] - found:
                found.add(s)
                todo.append(s)
        return frozenset(found)

    def matches(self, words: list[bytes], at: int) -> dict[str, int]:
        """Labels of the templates that match from word ``at`` on, each with its longest end."""
        states, found = self.start, {}
        for i in range(at, len(words)):
            word = words[i] if words[i] in self.known else words[i].strip(self.ignored)
            word = word if word in self.known else None
            key = (states, word)
            if key not in self.next:
                onward = {self.words[s][w] for s in states for w in {word, None} if w in self.words[s]}
                self.next[key] = self._closed(onward)
            states = self.next[key]
            if not states:
                break
            for s in states & self.labels.keys():
                found[self.labels[s]] = i + 1
        return found


def _scan(names: dict[str, str], notices: dict[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact, loose = Automaton(names), Automaton(notices, _QUOTES)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                for text in part.column(1).to_pylist():
                    words = _WORD.findall((text or "").encode().lower())
                    places, spans = (
                        [{"label": label, "start": i, "end": end} for i in [i for i, w in enumerate(words) if w in automaton.first]
                         for label, end in automaton.matches(words, i).items()] for automaton in (exact, loose))
                    rows.append((len(words), places, spans))
                kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
                n, places, spans = zip(*rows, strict=True)
                yield pa.record_batch([part.column(0), pa.array(n, pa.int64()), pa.array(places, kind), pa.array(spans, kind)],
                                      ["doc_id", "n_words", "names", "notices"])
    return run


def find_licenses(documents: DataFrame, names: dict[str, str] = NAMES,
                  notices: dict[str, str] = {**MENTIONS, **NOTICES}) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_words, names, notices.

    ``names`` and ``notices`` list every place of a match as (label, start, end) in words
    counted from 0; a notice's end is that of its longest match. Words are runs of letters,
    digits and characters beyond ASCII, with A-Z as a-z. A null text has no words.
    """
    rows = documents.select("doc_id", "text")
    spans = "array<struct<label:string,start:bigint,end:bigint>>"
    return rows.mapInArrow(_scan(names, notices), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                           f"n_words long, names {spans}, notices {spans}")


def license_digest(found: DataFrame) -> DataFrame:
    """Per document: n_base names in all, where the first and last begin, and the labels.

    score: 1 with a complete notice, 0.5 with a name or mention alone, else 0.
    """
    notices = F.filter("notices", lambda n: ~n["label"].isin(*MENTIONS))
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.col(c)["label"] for c in columns)))), ",")
    return found.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"), F.array_min(F.col("names")["start"]).alias("first_word"),
        F.array_max(F.col("names")["start"]).alias("last_word"), labels("names").alias("base_labels"),
        labels("names", "notices").alias("labels"),
        F.when(F.size(notices) > 0, 1.0).when(F.size("names") + F.size("notices") > 0, 0.5).otherwise(0.0).alias("score"))
