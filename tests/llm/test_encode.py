"""Encoding, packing and token files against the tokenizers library itself."""

import os
import random
import uuid
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickframe.llm.encode import encoder, read_definition
from tickframe.llm.packing import pack
from tickframe.llm.tokenfiles import pack_ids, read_ids, token_file_index, write_token_files

ODD = [None, "", " ", "a", "it's  fine\t\n\n x", "  lead", "trail  ", "É́   \x1c!\x1c ẞ ΑΣ ΑΣ　b", "<|endoftext|> <|startoftext|>",
       "a <|endoftext|> b", "x<|endoftext|>  y", "İ.", "DİYARBAKIRİ. İ, aİ!b İİ? İa.", "1234 abc123 ,,, \r\n \t", "x" * 3000, "don't we'll", "🙂🙂 中文 字"]


def texts():
    rng = random.Random(1)
    marks = ["\n", "  ", "\t", " ", " ", " ", "\x85", "'s ", "!", "\r\n", "\xa0", "9"]
    return ODD + ["".join(rng.choice(["the", "Thing", "über", "of"]) + rng.choice(marks) for _ in range(rng.choice([3, 90, 4000])))
                  for _ in range(60)]


def direct(file, rows, end):
    own = Tokenizer.from_file(file)
    return [own.encode(t or "", add_special_tokens=False).ids + [end] for t in rows]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_give_the_library_ids(tokenizer_dir, name):
    file = os.path.join(tokenizer_dir, name)
    found = [np.frombuffer(b, "<u2").tolist() + [0] for b in encoder(read_definition(file)).encode(texts())]
    assert found == direct(file, texts(), 0)


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 24, 32])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 10_001, dtype=np.uint64).astype(np.uint32)
    offsets, data = pack_ids(ids, bits)
    assert len(data) <= len(ids) * bits // 8 + 3
    for start, end in [(0, 10_001), (0, 0), (4095, 4097), (9000, 10_001), (17, 18)]:
        assert (read_ids(data, offsets, bits, start, end) == ids[start:end]).all()


def test_token_files_round_trip(documents, tokenizer_dir, spark):
    from tickframe.session import run_dir

    file, rows = os.path.join(tokenizer_dir, "byte_bpe_50k.json"), texts()
    path = f"{run_dir(spark, 'token-files-test')}-{uuid.uuid4().hex}"
    write_token_files(documents(rows).repartition(4), path, file, 0)
    found = sorted(map(tuple, token_file_index(spark, path).collect()))
    ids, start, expected = direct(file, rows, 0), 0, []
    for i, own in enumerate(ids):
        expected.append((i, start, len(own), crc(own)))
        start += len(own)
    assert found == expected


@pytest.mark.parametrize("mixture", [None, {"a": 0.9, "b": 0.1}])
def test_packing_keeps_every_id_once_in_gapless_sequences(documents, tokenizer_dir, mixture):
    file, rows = os.path.join(tokenizer_dir, "word_bpe_49k.json"), texts()
    source = [random.Random(i).choice(["a", "b", None]) for i in range(len(rows))]
    pieces = pack(documents(rows, source=source), file, 1, 256, mixture).collect()
    ids = direct(file, rows, 1)
    for i, own in enumerate(ids):
        mine = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [p.start for p in mine] == list(np.cumsum([0] + [p.length for p in mine])[:-1])
        assert np.frombuffer(b"".join(p.ids for p in mine), "<u2").tolist() == own
        assert {p.doc_tokens for p in mine} == {len(own)}
    last = max(p.sequence_id for p in pieces)
    for s in range(last + 1):
        mine = sorted((p for p in pieces if p.sequence_id == s), key=lambda p: p.offset)
        ends = np.cumsum([0] + [p.length for p in mine])
        assert [p.offset for p in mine] == list(ends[:-1]) and (ends[-1] == 256 or s == last)


def test_mixture_holds_while_sources_last(documents, tokenizer_dir):
    rows = ["word " * random.Random(i).randint(1, 300) for i in range(400)]
    source = ["a" if i % 2 else "b" for i in range(400)]
    pieces = pack(documents(rows, source=source), os.path.join(tokenizer_dir, "word_bpe_49k.json"), 1, 512, {"a": 3, "b": 1}).collect()
    half = [p for p in pieces if p.sequence_id < 0.6 * max(q.sequence_id for q in pieces)]
    share = sum(p.length for p in half if p.source == "a") / sum(p.length for p in half)
    assert abs(share - 0.75) < 0.03


def test_empty_table(documents, tokenizer_dir):
    assert pack(documents([], source=[]), os.path.join(tokenizer_dir, "word_bpe_49k.json"), 1).collect() == []
