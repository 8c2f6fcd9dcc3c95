"""Benchmark passages in training documents, found by winnowing.

Of every ``WINDOW`` words that follow each other, the smallest hash of ``GRAM``-word runs
is a fingerprint, in documents and benchmark alike, so any shared span of that length
shares a fingerprint. Documents send only fingerprints that pass a bit table of the
benchmark's (of fixed size; a collision costs a row, not a result). The two sides are
joined, and each hit is extended over the whole document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.shared import stored
from tickframe.llm.words import ALNUM, grams, hashed_words

WINDOW = 13
GRAM = 8
#: Entries of the bit table
TABLE = 1 << 22


def _fingerprints(words: np.ndarray, begins: np.ndarray, lengths: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, fingerprint) arrays over a slice of texts: winnowed runs, then every run of
    the given shorter lengths."""
    after = np.repeat(begins[1:], np.diff(begins))
    runs = grams(words, GRAM)
    if len(words) >= WINDOW:
        least = np.lib.stride_tricks.sliding_window_view(runs, WINDOW - GRAM + 1).min(axis=1)
        fits = np.arange(WINDOW, len(words) + 1) <= after[: len(least)]
        yield np.flatnonzero(fits), least[fits]
    for n in lengths:
        if len(words) >= n:
            runs = grams(words, n)
            fits = np.arange(n, len(words) + 1) <= after[: len(runs)]
            yield np.flatnonzero(fits), runs[fits]


def _benchmark_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, begins, words in hashed_words(batch.column(1), ALNUM):
            for row, (a, b) in enumerate(zip(begins, begins[1:], strict=False)):
                if b > a:
                    short = [int(b - a)] if b - a < WINDOW else []
                    own = np.unique(np.concatenate([p for _, p in _fingerprints(words[a:b], np.array([0, b - a]), short)]))
                    yield pa.record_batch(
                        [pa.repeat(batch.column(0)[at + row], len(own)), pa.array(np.full(len(own), min(b - a, WINDOW))),
                         pa.array(own.view(np.int64))], ["text_id", "words", "print"])


def _document_prints(table: np.ndarray, lengths: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, begins, words in hashed_words(batch.column(1), ALNUM):
                for place, found in _fingerprints(words, begins, lengths):
                    slot = (found % np.uint64(TABLE)).astype(np.int64)
                    passed = (table[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
                    rows = at + np.searchsorted(begins, place[passed], "right") - 1
                    yield pa.record_batch([batch.column(0).take(pa.array(rows)), pa.array(found[passed].view(np.int64))],
                                          ["doc_id", "print"])
    return run


@lru_cache(10_000)
def _windows(text: str) -> tuple[int, np.ndarray]:
    """Window length and window hashes of a benchmark text."""
    _, _, words = next(hashed_words(pa.array([text]), ALNUM))
    n = min(len(words), WINDOW)
    return n, np.unique(grams(words, n))


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates = batch.column(2)
        for at, begins, words in hashed_words(batch.column(1), ALNUM):
            hits, items = [], []
            for row, (a, b) in enumerate(zip(begins, begins[1:], strict=False)):
                inside, own = np.zeros(b - a + 1, np.int64), set()
                runs: dict[int, np.ndarray] = {}
                for item in candidates[at + row].as_py() or ():
                    n, wanted = _windows(item["text"])
                    if n not in runs:
                        runs[n] = grams(words[a:b], n)
                    starts = np.flatnonzero(np.isin(runs[n], wanted))
                    if len(starts):
                        inside[starts] += 1
                        np.subtract.at(inside, starts + n, 1)
                        own.add(item["item_id"])
                hits.append(int((np.cumsum(inside)[:-1] > 0).sum()))
                items.append(sorted(own - {None}))
            yield pa.record_batch(
                [batch.column(0).slice(at, len(hits)), pa.array(np.diff(begins)), pa.array(hits, pa.int64()),
                 pa.array(items, pa.list_(pa.string()))], ["doc_id", "n_words", "n_hit", "items"])


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_words, n_hit, items.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z as a-z. A
    benchmark text (item_id, text) has as windows all its runs of 13 words, or all of it
    if shorter. n_hit counts the document's words inside any window that occurs in it,
    items holds the ids of the texts concerned, as strings in order. Null and empty texts
    have no words; a text without item_id counts in n_hit alone. doc_id must be unique.
    """
    texts = stored(benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text").distinct()
                   .withColumn("text_id", F.monotonically_increasing_id()))
    prints = stored(texts.select("text_id", "text").mapInArrow(_benchmark_prints, "text_id long, words long, print long"))
    slots = prints.select(F.pmod("print", F.lit(TABLE)).cast("int").alias("slot")).distinct().toPandas()["slot"].to_numpy()
    bits = np.zeros(TABLE, np.uint8)
    bits[slots] = 1
    lengths = [r.words for r in prints.where(F.col("words") < WINDOW).select("words").distinct().collect()]

    rows = documents.select("doc_id", "text")
    kind = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}"
    found = (rows.mapInArrow(_document_prints(np.packbits(bits, bitorder="little"), sorted(lengths)), f"{kind}, print long")
             .join(prints, "print").select("doc_id", "text_id").distinct().join(texts, "text_id")
             .groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "text")).alias("candidates")))
    return rows.join(found, "doc_id", "left").select("doc_id", "text", "candidates").mapInArrow(
        _extended, f"{kind}, n_words long, n_hit long, items array<string>")


def contaminated() -> F.Column:
    """Whether benchmark windows cover a twentieth of the document's words or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
