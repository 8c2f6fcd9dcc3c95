"""Token ids of whole texts with the tokenizers library, each distinct word encoded once.

Byte-pair vocabularies never merge across the start of white space, nor from a letter to
an ASCII mark, so a text's ids are those of its chunks in order: white space and the word
after it, then the marks. Texts with a vocabulary's special tokens are encoded whole, as the
library reads these wherever they stand. A worker process keeps the ids of chunks it has seen, up to
``KEPT_CHUNKS``; beyond that it starts anew.
"""

from __future__ import annotations

import json
import re
from array import array
from pathlib import Path

KEPT_CHUNKS = 2_000_000
#: White space as the vocabularies' split patterns understand it
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Letters up to a mark, or all up to white space; the lower case of İ ends in a mark that joins the next
_WORD = rf"(?:[^\W_]+(?<!İ)(?=[!-/:-@\[-`{{-~{SPACE}]|\Z)|[^{SPACE}]+)"
_CHUNK = re.compile(rf"[{SPACE}]*{_WORD}|[{SPACE}]+")
#: Chunks that are one word of Latin letters; only normalisation to lower case changes them
_PLAIN = re.compile("[ \n]?[A-Za-zß-öø-ÿ]+")


def byte_spelling() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the rest
    as the characters from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


class Encoder:
    """Encodes texts to id bytes; ``width`` bytes an id, little-endian."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.width = id_width(self.vocabulary)
        self.kept: dict[str, bytes] = {}
        self.letter = "H" if self.width == 2 else "I"
        parts = json.loads(definition)
        self.special = [token["content"] for token in parts["added_tokens"]]
        kinds = lambda part: [p["type"] for p in part.get("normalizers", part.get("pretokenizers", [part]))] if part else []
        before, split = kinds(parts["normalizer"]), kinds(parts["pre_tokenizer"])
        #: Plain words may go straight to the merge table, without alignment to the text
        self.direct = parts["model"]["type"] == "BPE" and split[-1:] == ["ByteLevel"] and (
            (before == [] and split == ["ByteLevel"] and not parts["pre_tokenizer"]["add_prefix_space"])
            or (before == ["NFC", "Replace", "Lowercase"] and split == ["Split", "ByteLevel"]))
        self.lower = "Lowercase" in before
        #: Vocabularies in lower case drop white space, so their chunks need none
        self.chunk = re.compile(_WORD) if self.direct and self.lower else _CHUNK
        self.model, self.spelling = self.tokenizer.model, byte_spelling()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null texts have none."""
        whole = {t: array(self.letter, self.tokenizer.encode(t, add_special_tokens=False).ids).tobytes()
                 for t in texts if t and any(token in t for token in self.special)}
        chunks = [self.chunk.findall(t) if t and t not in whole else [] for t in texts]
        if len(self.kept) > KEPT_CHUNKS:
            self.kept.clear()
        kept = self.kept
        new = list(set().union(*chunks).difference(kept))
        if self.direct:
            for chunk in filter(_PLAIN.fullmatch, new):
                if self.lower:
                    piece = chunk.lower()
                elif chunk[0] == "\n":
                    continue
                else:
                    piece = chunk
                piece = piece.encode().decode("latin-1").translate(self.spelling)
                kept[chunk] = array(self.letter, [t.id for t in self.model.tokenize(piece)]).tobytes()
            new = [c for c in new if c not in kept]
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            for chunk, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                kept[chunk] = array(self.letter, found.ids).tobytes()
        return [whole[t] if t in whole else b"".join(map(kept.__getitem__, own)) for t, own in zip(texts, chunks, strict=True)]


def id_width(vocabulary: int) -> int:
    """Bytes that hold every id of a vocabulary: 2 or 4."""
    return 2 if vocabulary <= 1 << 16 else 4


def read_definition(path: str) -> str:
    """The tokenizer file's content, which jobs send to their tasks."""
    return Path(path).read_text(encoding="utf-8")


_encoders: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """This process's encoder for a tokenizer file's content."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(definition)
    return _encoders[key]
