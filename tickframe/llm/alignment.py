"""Aligns the tokens of two tokenizers over the same texts, and counts which go together.

Byte offsets at which tokens of both tokenizers end cut a text into groups; every token of
one side is linked with every token of the other side in its group. Where the second
tokenizer has a token with the same bytes, the pair is counted in a vector as long as the
first vocabulary. Only the other pairs are shuffled.

Tokens never reach across the start of white space, so each distinct word is encoded and
aligned once per worker process and ``KEPT_CHUNKS`` words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.blocks import batch_ids, pack, range_bits, ranges, spread, unpack
from tickframe.llm.encode import SPACE, byte_spelling, read_definition
from tickframe.llm.shared import stored
from tickframe.llm.words import buffers, mix, slices

KEPT_CHUNKS = 300_000
#: Each batch's groups are built as strings in memory
BATCH_WORDS = 1 << 18
_MARK = "▁"
_OTHER_SPACE = SPACE.replace("\t-\r ", "\t\x0b-\r")
#: White space and the word after it; cut only before a blank or line end that follows a word
_CHUNK = re.compile(rf"[{SPACE}]*[^{SPACE}]+(?:[{_OTHER_SPACE}][{SPACE}]*(?:[^{SPACE}]+|\Z))*|[{SPACE}]+")
_WHOLE = re.compile(r"(?s).+")

BATCH = ("batch long, doc_ids array<long>, ends array<int>, chunks binary, sizes binary, names binary, "
         "link_ends binary, links binary, pairs binary, pair_docs binary, same binary, others long")
REQUEST = "range long, batch long, keys binary, counts binary"
ANSWER = "batch long, range long, counts binary, best array<struct<a: int, n: long>>"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, n_links long, n_best long, count_sum long"


def align_tokenizers(docs: DataFrame, definition_path: str, model_path: str, batch_words: int = BATCH_WORDS) -> DataFrame:
    """Token groups and links of every text of ``docs`` (doc_id long, text).

    The first tokenizer (A, a byte-level definition file) encodes a blank and the text, the
    second (B, a sentencepiece model, which adds that blank itself) the text. Strings of
    special tokens inside texts are plain text. A pair's count is the number of rows that hold
    it linked. Returns doc_id, n_a, n_b, n_groups, groups (ids as ``a1,a2|b1;a3|b2,b3``),
    n_links, n_best (links with the highest count of their A id) and count_sum (counts over
    all links). Null and empty texts, and texts whose bytes B changes, have zeros and no
    groups. Repeated rows count each, other columns are ignored.
    """
    files = read_definition(definition_path), Path(model_path).read_bytes()
    batches = stored(docs.select("doc_id", "text").mapInArrow(lambda rows: _batches(rows, files, batch_words), BATCH))

    size = max(Aligner(*files).first_ids, 1)
    plain = _vector(batches.mapInArrow(lambda rows: _same_counts(rows, size), "a int, n long").groupBy("a").agg(F.sum("n").alias("n")), size)
    bits = min(range_bits(batches.agg(F.sum("others")).first()[0] or 0), 16)
    answers = stored(batches.mapInArrow(lambda rows: _requests(rows, bits), REQUEST).groupBy("range").applyInArrow(_answer, ANSWER))
    others = answers.where("batch is null").select(F.inline("best")).groupBy("a").agg(F.max("n").alias("n"))
    best = np.maximum(plain, _vector(others, size))

    return (batches.groupBy("batch").cogroup(answers.where("batch is not null").groupBy("batch"))
            .applyInArrow(lambda rows, found: _results(rows, found, plain, best), ALIGNED))


def _vector(counts: DataFrame, size: int) -> np.ndarray:
    """Rows (a, n), one at most for each id of the first vocabulary, as an array."""
    rows, vector = counts.toPandas(), np.zeros(size, np.int64)
    vector[rows["a"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return vector


class Aligner:
    """Both tokenizers, and the aligned words seen so far."""

    def __init__(self, definition: str, model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(definition)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        letters = {chr(b): b for b in range(256)} | {c: b for b, c in byte_spelling().items()}
        names = self.first.get_vocab()
        self.first_ids = max(names.values()) + 1
        self.first_bytes = [b""] * self.first_ids
        for name, i in names.items():
            self.first_bytes[i] = bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode()
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(_MARK, " ").encode()
                             for i, p in enumerate(pieces)]
        by_bytes = {b: i for i, b in reversed(list(enumerate(self.second_bytes))) if not self.second.is_byte(i)}
        #: For each id of the first tokenizer, the second's id with the same bytes, or -1
        self.same = np.array([by_bytes.get(b, -1) for b in self.first_bytes])
        crossing = re.compile(rf"[^{SPACE}][ \n]")
        tokens = (b.decode(errors="replace") for b in self.first_bytes + self.second_bytes)
        self.chunk = _WHOLE if any(map(crossing.search, tokens)) else _CHUNK
        self.lengths = [np.array([len(b) for b in side]) for side in (self.first_bytes, self.second_bytes)]
        self.digits = [str(i) for i in range(max(self.first_ids, len(pieces)))]
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.names: list[str] = []
        #: Per word: tokens of both sides and groups (-1: bytes differ); then its links' ends and pairs
        self.sizes, self.link_ends, self.links = np.zeros((0, 3), np.int32), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def numbers(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of each text's words."""
        words = [self.chunk.findall(" " + t) if t else [] for t in texts]
        new = list(set().union(*words).difference(self.known))
        added = [self._add(new[at : at + 20_000]) for at in range(0, len(new), 20_000)]
        if added:
            sizes, link_counts, links = zip(*added, strict=True)
            self.sizes = np.concatenate((self.sizes, *sizes))
            self.links = np.concatenate((self.links, *links))
            self.link_ends = np.concatenate((self.link_ends, self.link_ends[-1] + np.cumsum(np.concatenate(link_counts))))
        return [np.fromiter(map(self.known.__getitem__, w), np.int32, len(w)) for w in words]

    def _add(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        first = [e.ids for e in self.first.encode_batch_fast(words, add_special_tokens=False)]
        # Nothing joins with a line end, so what follows it is encoded as inside of a text.
        second = [ids[2:] for ids in self.second.encode(["\n" + w for w in words], num_threads=1)]
        fits = [b"".join(map(self.first_bytes.__getitem__, a)) == b"".join(map(self.second_bytes.__getitem__, b)) == w.encode()
                for w, a, b in zip(words, first, second, strict=True)]
        first, second = ([ids if ok else [] for ids, ok in zip(side, fits, strict=True)] for side in (first, second))
        counts = [np.array([len(ids) for ids in side]) for side in (first, second)]
        flat = [np.array([i for ids in side for i in ids], np.int64) for side in (first, second)]
        ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, flat, strict=True)]
        shared = np.intersect1d(*ends, assume_unique=True)
        cuts = [np.concatenate(([0], np.searchsorted(e, shared) + 1)) for e in ends]
        a_size, b_size = np.diff(cuts[0]), np.diff(cuts[1])
        group, place = spread(a_size * b_size)
        links = flat[0][cuts[0][group] + place // b_size[group]] << 24 | flat[1][cuts[1][group] + place % b_size[group]]
        # A word ends with a group, and its groups lie between its first and last byte.
        word_ends = np.cumsum(np.add.reduceat(np.append(self.lengths[0][flat[0]], 0), np.minimum(np.cumsum(counts[0]) - counts[0], len(flat[0])))
                              * (counts[0] > 0)) if len(words) else np.zeros(0, np.int64)
        group_ends = np.searchsorted(shared, word_ends, "right")
        groups = np.diff(group_ends, prepend=0)
        link_ends = np.concatenate(([0], np.cumsum(a_size * b_size)))[group_ends]
        a, b = ([self.digits[i] for i in ids.tolist()] for ids in flat)
        x, y = (c.tolist() for c in cuts)
        names = [f"{a[x[i]]}|{b[y[i]]}" if x[i + 1] - x[i] == 1 == y[i + 1] - y[i] else
                 f"{','.join(a[x[i] : x[i + 1]])}|{','.join(b[y[i] : y[i + 1]])}" for i in range(len(shared))]
        bounds = [0, *group_ends.tolist()]
        self.names += [";".join(names[i:j]) for i, j in zip(bounds, bounds[1:], strict=False)]
        sizes = np.stack([counts[0], counts[1], np.where(fits, groups, -1)], axis=1).astype(np.int32)
        return sizes, np.diff(link_ends, prepend=0), links


_aligners: dict[int, Aligner] = {}


def _aligner(files: tuple[str, bytes]) -> Aligner:
    """This process's aligner for the content of two tokenizer files."""
    key = hash(files)
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(*files)
    return _aligners[key]


def _pair_keys(links: np.ndarray) -> np.ndarray:
    """Pairs of ids behind 16 bits that spread them evenly over ranges."""
    return mix(links.astype(np.uint64)) >> np.uint64(48) << np.uint64(48) | links.astype(np.uint64)


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches that end before ``ends``; stretches may be empty."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[ends], prepend=0)


def _batches(rows: Iterator[pa.RecordBatch], files: tuple[str, bytes], batch_words: int) -> Iterator[pa.RecordBatch]:
    aligner, ids = _aligner(files), batch_ids()
    doc_ids, texts, held = [], [], 0

    def close() -> pa.RecordBatch:
        seen, chunks = np.unique(np.concatenate(texts), return_inverse=True)
        sizes = aligner.sizes[seen]
        lengths = np.array([len(t) for t in texts])
        doc = np.repeat(np.arange(len(texts)), lengths)
        whole = np.bincount(doc[sizes[chunks, 2] < 0], minlength=len(texts)) == 0
        chunks, doc, lengths = chunks[whole[doc]], doc[whole[doc]], lengths * whole
        counts = np.diff(aligner.link_ends)[seen]
        owner, place = spread(counts)
        pairs, links = np.unique(_pair_keys(aligner.links[aligner.link_ends[seen][owner] + place]), return_inverse=True)
        link_ends = np.cumsum(counts)
        # Texts that hold a pair: first each text's different words, then their different pairs.
        once = np.unique(doc * len(seen) + chunks)
        word = once % max(len(seen), 1)
        owner, place = spread(counts[word])
        held_pairs = np.unique(once[owner] // max(len(seen), 1) * len(pairs) + links[(link_ends - counts)[word][owner] + place])
        pair_docs = np.bincount(held_pairs % max(len(pairs), 1), minlength=len(pairs))
        a, b = (pairs >> np.uint64(24) & np.uint64(0xFFFFFF)).astype(np.int64), (pairs & np.uint64(0xFFFFFF)).astype(np.int64)
        same = aligner.same[a] == b
        return pa.RecordBatch.from_pydict({
            "batch": [next(ids)], "doc_ids": pa.ListArray.from_arrays([0, len(texts)], pa.concat_arrays(doc_ids)),
            "ends": pa.array([np.cumsum(lengths, dtype=np.int32)]), "chunks": [pack(chunks.astype(np.uint32))],
            "sizes": [pack(sizes.reshape(-1))], "names": [pack(np.frombuffer("\n".join(aligner.names[i] for i in seen.tolist()).encode(), np.uint8))],
            "link_ends": [pack(link_ends)], "links": [pack(links.astype(np.uint32))], "pairs": [pack(pairs)],
            "pair_docs": [pack(pair_docs)], "same": [pack(same.astype(np.uint8))], "others": [int(np.count_nonzero(~same))]})

    for batch in rows:
        column = batch.column("text")
        for at, end in slices(buffers(column)[1]):
            doc_ids.append(batch.column("doc_id").slice(at, end - at))
            found = aligner.numbers(column.slice(at, end - at).to_pylist())
            texts += found
            held += sum(map(len, found))
            if held >= batch_words:
                yield close()
                doc_ids, texts, held = [], [], 0
                if len(aligner.known) > KEPT_CHUNKS:
                    aligner.clear()
    if texts:
        yield close()


def _same_counts(rows: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """In how many texts of these batches each id is linked with the other side's id of the same bytes."""
    vector = np.zeros(size, np.int64)
    for batch in rows:
        for row in batch.select(["pairs", "pair_docs", "same"]).to_pylist():
            same = unpack(row["same"], np.uint8) > 0
            a = (unpack(row["pairs"], np.uint64)[same] >> np.uint64(24) & np.uint64(0xFFFFFF)).astype(np.int64)
            vector[a] += unpack(row["pair_docs"], np.int64)[same]
    a = np.flatnonzero(vector)
    yield pa.RecordBatch.from_pydict({"a": a.astype(np.int32), "n": vector[a]})


def _requests(rows: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for row in batch.select(["batch", "pairs", "pair_docs", "same"]).to_pylist():
            other = unpack(row["same"], np.uint8) == 0
            keys, counts = unpack(row["pairs"], np.uint64)[other], unpack(row["pair_docs"], np.int64)[other]
            for owner, part in ranges(keys, bits):
                yield pa.RecordBatch.from_pydict({"range": [owner], "batch": [row["batch"]],
                                                  "keys": [pack(keys[part])], "counts": [pack(counts[part])]})


def _answer(requests: pa.Table) -> pa.Table:
    """Per batch its pairs' counts over all texts, and one row with the highest count of each A id."""
    rows = requests.to_pylist()
    parts = [unpack(r["keys"], np.uint64) for r in rows]
    keys, number = np.unique(np.concatenate(parts), return_inverse=True)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, number, np.concatenate([unpack(r["counts"], np.int64) for r in rows]))
    a = (keys >> np.uint64(24) & np.uint64(0xFFFFFF)).astype(np.int64)
    order = np.lexsort((total, a))
    last = order[np.append(np.diff(a[order]) != 0, True)]
    owner = rows[0]["range"]
    answers = [{"batch": r["batch"], "range": owner, "counts": pack(total[mine]), "best": None}
               for r, mine in zip(rows, np.split(number, np.cumsum([len(p) for p in parts])[:-1]), strict=True)]
    best = [{"a": i, "n": n} for i, n in zip(a[last].tolist(), total[last].tolist(), strict=True)]
    return pa.Table.from_pylist([*answers, {"batch": None, "range": owner, "counts": None, "best": best}], pa.schema(
        {"batch": pa.int64(), "range": pa.int64(), "counts": pa.binary(),
         "best": pa.list_(pa.struct({"a": pa.int32(), "n": pa.int64()}))}))


def _results(rows: pa.Table, answers: pa.Table, plain: np.ndarray, best: np.ndarray) -> pa.Table:
    results = []
    for row in rows.to_pylist():
        a = (unpack(row["pairs"], np.uint64) >> np.uint64(24) & np.uint64(0xFFFFFF)).astype(np.int64)
        same = unpack(row["same"], np.uint8) > 0
        count = plain[a]
        found = answers.column("counts").to_pylist()
        by_range = np.argsort(answers.column("range").to_numpy())
        count[~same] = np.concatenate([np.zeros(0, np.int64), *(unpack(found[i], np.int64) for i in by_range)])
        links, link_ends = unpack(row["links"], np.uint32), unpack(row["link_ends"], np.int64)
        sizes = unpack(row["sizes"], np.int32).reshape(-1, 3)
        per_word = [*sizes.T, np.diff(link_ends, prepend=0), _sums((count == best[a])[links], link_ends), _sums(count[links], link_ends)]
        chunks, ends = unpack(row["chunks"], np.uint32), np.asarray(row["ends"], np.int64)
        n_a, n_b, n_groups, n_links, n_best, count_sum = (_sums(c[chunks], ends) for c in per_word)
        names = unpack(row["names"], np.uint8).tobytes().decode().split("\n")
        words = [names[i] for i in chunks.tolist()]
        bounds = [0, *ends.tolist()]
        results.append(pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_a": n_a, "n_b": n_b, "n_groups": n_groups,
            "groups": [";".join(words[i:j]) for i, j in zip(bounds, bounds[1:], strict=False)],
            "n_links": n_links, "n_best": n_best, "count_sum": count_sum}))
    return pa.concat_tables(results)
