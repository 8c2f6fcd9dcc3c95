"""Removing byte spans that occur anywhere else in the corpus.

The index holds sampled suffixes: in every ``span`` bytes the suffix whose first ``KEY``
bytes have the smallest hash, so equal spans hold an equal suffix at the same place. The
suffixes are brought together by key, as neighbours in a suffix array are. Those with equal
surroundings, as far as a span around them reaches, are covered whole. The others are
compared span by span, once for each different surrounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.shared import passing, slot, stored, table_of
from tickframe.llm.words import tables, buffers, mix, slices

#: Suffixes with one key that a single task compares; more are compared as table rows
GROUP = 4096


def _suffixes(span: int, key: int):
    """Sampled suffixes: doc_id, place, print of the key, print of the surroundings, and
    how far these reach to the left and right.

    In a run of one character or a short pattern, neighbouring suffixes have equal
    surroundings, which overlap. They share a row: ``more`` is how far the last of them
    lies behind ``place``.
    """
    reach = span - key

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column(1))
            for at, end in slices(offsets):
                low, high = int(offsets[at]), int(offsets[end])
                n, edges = high - low, offsets[at : end + 1] - low
                if n < span:
                    continue
                powers, inverses = tables(n)
                sums = np.zeros(n + 1, np.uint64)
                np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * powers, out=sums[1:])
                prints = mix((sums[key:] - sums[:-key]) * inverses[: n - key + 1])
                places = np.uint64((1 << max(24, n.bit_length())) - 1)
                least, width = (prints & ~places) | np.arange(len(prints), dtype=np.uint64), 1
                while width < reach + 1:
                    step = min(width, reach + 1 - width)
                    least = np.minimum(least[:-step], least[step:])
                    width += step
                # only spans that end within their text
                inside = np.searchsorted(edges, np.arange(len(least)), "right")
                fits = np.arange(len(least)) + span <= edges[np.minimum(inside, len(edges) - 1)]
                p = np.unique(least[fits] & places).astype(np.int64)
                row = np.searchsorted(edges, p, "right") - 1
                left, right = np.minimum(p - edges[row], reach), np.minimum(edges[row + 1] - p, span)
                around = mix((sums[p + right] - sums[p - left]) * inverses[p - left]
                             + left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + right.astype(np.uint64))
                new = np.ones(len(p), bool)
                new[1:] = (row[1:] != row[:-1]) | (around[1:] != around[:-1])
                first = np.flatnonzero(new)
                more = p[first + np.diff(first, append=len(p)) - 1] - p[first]
                p, row, around, left, right = p[first], row[first], around[first], left[first], right[first]
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(at + row)), pa.array(p - edges[row]), pa.array(more),
                     pa.array(prints[p].view(np.int64)), pa.array(around.view(np.int64)), pa.array(left), pa.array(right)],
                    ["doc", "place", "more", "key", "around", "left", "right"])
    return run


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, wanted in zip(batch.column(0), batch.column(1), strict=True):
            data, own = text.as_py().encode(), wanted.as_py()
            yield pa.record_batch(
                [pa.array([w[c] for w in own], pa.int64()) for c in ("key", "around", "left")]
                + [pa.array([data[w["place"] - w["left"] : w["place"] + w["right"]] for w in own], pa.binary())],
                ["key", "around", "left", "bytes"])


def _windows(lefts: list[int], texts: list[bytes], span: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Prints of the spans that begin 0 to ``reach`` bytes before the suffix, and which exist."""
    table = np.zeros((len(texts), reach + span), np.uint64)
    for row, left, text in zip(table, lefts, texts, strict=True):
        row[reach - left : reach - left + len(text)] = np.frombuffer(text, np.uint8)
        row[reach - left : reach - left + len(text)] += np.uint64(1)
    sums = np.zeros((len(texts), reach + span + 1), np.uint64)
    np.cumsum(table * tables(reach + span)[0], axis=1, out=sums[:, 1:])
    begins = reach - np.arange(reach + 1)
    first = reach - np.array(lefts)[:, None]
    last = first + np.array([len(t) for t in texts])[:, None]
    return sums[:, begins + span] - sums[:, begins], (begins >= first) & (begins + span <= last)


def _compared(span: int, key: int):
    """Per suffix, how far repeated spans around it reach; rows arrive grouped by key."""
    reach = span - key

    def result(group: list[tuple]) -> Iterator[tuple]:
        keys, arounds, lefts, texts = zip(*group, strict=True)
        found, exist = _windows(list(lefts), list(texts), span, reach)
        found = np.where(exist, found, np.arange(len(group), dtype=np.uint64)[:, None])
        order = np.argsort(found, axis=0)
        ordered = np.take_along_axis(found, order, axis=0)
        same = ordered[1:] == ordered[:-1]
        twice = np.zeros(found.shape, bool)
        twice[1:] |= same
        twice[:-1] |= same
        repeated = np.zeros(found.shape, bool)
        np.put_along_axis(repeated, order, twice, axis=0)
        for i in np.flatnonzero(repeated.any(axis=1)):
            begins = np.flatnonzero(repeated[i])
            yield keys[i], arounds[i], int(begins[-1]), int(span - begins[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []

        def batch_of(rows):
            return pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * 4)],
                                   ["key", "around", "before", "after"])

        for batch in batches:
            rows = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if group and group[0][0] != row[0]:
                    rows += result(group)
                    group = []
                group.append(row)
            yield batch_of(rows)
        if group:
            yield batch_of(list(result(group)))
    return run


def _spread(span: int, key: int):
    """Every span around each suffix as a row, for keys with very many surroundings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found, exist = _windows(part.column(2).to_pylist(), part.column(3).to_pylist(), span, span - key)
                row, begin = np.nonzero(exist)
                yield pa.record_batch([part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)), pa.array(begin),
                                       pa.array(found[exist].view(np.int64))], ["key", "around", "begin", "print"])
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            data, kept, at, removed = (text.as_py() or "").encode(), [], 0, 0
            merged: list[list[int]] = []
            for a, b in sorted((s["a"], s["b"]) for s in spans.as_py() or ()):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], b)
                else:
                    merged.append([a, b])
            for a, b in merged:
                kept.append(data[at:a])
                at, removed = b, removed + b - a
            rows.append((len(data), removed, merged, b"".join([*kept, data[at:]])))
        n, removed, merged, kept = zip(*rows, strict=True) if rows else ([], [], [], [])
        yield pa.record_batch([batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                               pa.array(merged, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())],
                              ["doc_id", "n_bytes", "n_removed", "removed", "kept"])


def remove_repeated_spans(documents: DataFrame, span: int = 400, group: int = GROUP) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_bytes, n_removed, removed, kept.

    Texts count as UTF-8 bytes; null texts are empty. Every byte is removed that lies in a
    string of ``span`` bytes which also begins anywhere else in the corpus, the same
    document included. ``removed`` lists the maximal removed runs as [start, end), ``kept``
    holds the other bytes and may begin or end within a character. doc_id must be unique
    and not null.
    """
    key = span * 16 // 25
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    suffixes = rows.mapInArrow(_suffixes(span, key), "doc long, place long, more long, key long, around long, left long, right long")
    again = ((F.count("*") > 1) | (F.max("more") > 0)).alias("again")
    # Stored, so that Spark can split the join where very many suffixes have one key
    shared = stored(suffixes.groupBy("key").agg(again).where("again").select("key"))
    suffixes = stored(suffixes.join(shared, "key"))

    kinds = suffixes.groupBy("key", "around", "left", "right").agg(again, F.min(F.struct("doc", "place")).alias("one"))
    kinds = stored(kinds)
    mixed = kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.every("again").alias("all")).where("kinds > 1 and not all")
    wanted = stored(kinds.join(mixed, "key").select("one.doc", "kinds", F.struct("key", "around", "left", "right", "one.place").alias("w")))

    def surroundings(of: DataFrame) -> DataFrame:
        own = stored(of.groupBy("doc").agg(F.collect_list("w").alias("wanted")))
        return _only(rows, table_of(own, "doc")).join(own, F.col("doc_id") == F.col("doc")).select("text", "wanted").mapInArrow(
            _surroundings, "key long, around long, left long, bytes binary")

    reached = surroundings(wanted.where(F.col("kinds") <= group)).repartition("key").sortWithinPartitions("key").mapInArrow(
        _compared(span, key), "key long, around long, before long, after long")
    hot = wanted.where(F.col("kinds") > group)
    if not hot.isEmpty():
        each = stored(surroundings(hot).mapInArrow(_spread(span, key), "key long, around long, begin long, print long"))
        twice = each.groupBy("key", "begin", "print").agg(F.count("*").alias("n")).where("n > 1").drop("n")
        reached = reached.union(each.join(twice, ["key", "begin", "print"]).groupBy("key", "around").agg(
            F.max("begin").alias("before"), (span - F.min("begin")).alias("after")))
    whole = kinds.where("again").select("key", "around", F.col("left").alias("before"), F.col("right").alias("after"))
    spans = suffixes.join(reached.union(whole), ["key", "around"]).groupBy("doc").agg(
        F.collect_set(F.struct((F.col("place") - F.col("before")).alias("a"), (F.col("place") + F.col("more") + F.col("after")).alias("b"))).alias("spans"))
    # Most texts share nothing: they are not shuffled.
    sharing = table_of(suffixes, "doc")
    result = "doc_id long, n_bytes long, n_removed long, removed array<array<long>>, kept binary"
    none = F.lit(None).cast("array<struct<a: long, b: long>>")
    return (_only(rows, sharing).join(spans, F.col("doc_id") == F.col("doc"), "left").select("doc_id", "text", "spans").mapInArrow(_cut, result)
            .union(rows.select("doc_id", "text", none, slot("doc_id")).mapInArrow(lambda r: _cut(passing(sharing, False)(r)), result)))


def _only(rows: DataFrame, table: np.ndarray) -> DataFrame:
    return rows.select("*", slot("doc_id")).mapInArrow(passing(table), rows.schema)
