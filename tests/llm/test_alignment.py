"""Aligned tokens against whole texts encoded by both libraries and compared byte by byte."""

import os
import random
from collections import Counter
from itertools import product

import sentencepiece
from tokenizers import Tokenizer

from tickframe.llm.alignment import align_tokenizers


def token_bytes(folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    first = Tokenizer.from_file(path)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def encode_first(text):
        found = first.encode(" " + text, add_special_tokens=False)
        return [(i, bytes(letters[c] for c in t)) for i, t in zip(found.ids, found.tokens, strict=True)]

    def encode_second(text):
        return [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
                for i in second.encode(text) for p in [second.id_to_piece(i)]]

    return encode_first, encode_second


def groups_of(text, encode_first, encode_second):
    a, b = (encode_first(text), encode_second(text)) if text else ([], [])
    whole = (" " + (text or "")).encode()
    if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
        return []
    groups, x, y, at = [([], [])], 0, 0, [0, 0]
    while x < len(a) or y < len(b):
        if at[0] <= at[1] and x < len(a):
            groups[-1][0].append(a[x][0]); at[0] += len(a[x][1]); x += 1
        else:
            groups[-1][1].append(b[y][0]); at[1] += len(b[y][1]); y += 1
        if at[0] == at[1]:
            groups.append(([], []))
    return groups[:-1]


def test_results_equal_whole_texts_compared_byte_by_byte(documents, tokenizer_dir):
    rng = random.Random(2)
    words = "the of tokenizer Überraschung 東京 don't 3.14 \U0001f600 end. {x} é \x00 <|endoftext|> </s> foo;\r   a▁b 　x xyx yxx aaaaaaa".split(" ")
    texts = [None, "", " ", "\n", " a ", "a\t", "x;\r", "a \t b\r\n\r\n c", "▁", "<0x0A>"]
    while len(texts) < 400:
        texts.append("".join(rng.choice(words[:16] if rng.random() < 0.8 else words) + rng.choice([" ", " ", " ", "  ", "\n", "\n\n ", "\t", ""])
                             for _ in range(rng.randrange(1, 30))))
    texts += texts[20:40] + ["word, " * 40_000]
    encoders = token_bytes(tokenizer_dir)
    groups = [groups_of(t, *encoders) for t in texts]
    links = [[p for a, b in g for p in product(a, b)] for g in groups]
    counts = Counter(p for found in links for p in set(found))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    paths = [os.path.join(tokenizer_dir, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    for batch_words in (1 << 20, 300):
        rows = {r.doc_id: r for r in align_tokenizers(documents(texts).repartition(3), *paths, batch_words).collect()}
        assert len(rows) == len(texts)
        for i, text in enumerate(texts):
            shown = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups[i])
            assert rows[i].groups == shown, text
            assert tuple(rows[i])[1:4] == (sum(len(a) for a, _ in groups[i]), sum(len(b) for _, b in groups[i]), len(groups[i]))
            assert tuple(rows[i])[5:] == (len(links[i]), sum(counts[p] == best[p[0]] for p in links[i]), sum(counts[p] for p in links[i]))


def test_empty_table(spark, tokenizer_dir):
    paths = [os.path.join(tokenizer_dir, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0
