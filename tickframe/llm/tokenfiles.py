"""Token-id files with fixed-width bit packing.

A table of segments, written as Parquet; a segment holds the ids of consecutive documents
in ascending order of their ids:

* ``part``, ``segment``: the order of segments
* ``doc_ids``, ``counts``: its documents and how many ids each has
* ``bits``: bits an id takes, the fewest that hold the vocabulary's largest id
* ``offsets``: where each block of ``BLOCK`` ids begins in ``data``, in bytes
* ``data``: the blocks; id i of a block takes bits i*bits up to (i+1)*bits, lowest first

Blocks begin at whole bytes, so ``read_ids`` unpacks any range without the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.encode import encoder, read_definition

BLOCK = 4096
SEGMENT_IDS = 1 << 20
SCHEMA = ("part int, segment int, doc_ids array<long>, counts array<long>, ids long, "
          "bits int, offsets array<long>, data binary")


def pack_ids(ids: np.ndarray, bits: int) -> tuple[np.ndarray, bytes]:
    """Block offsets and packed bytes of ids below 2**bits."""
    parts = []
    for at in range(0, len(ids), BLOCK):
        block = ids[at : at + BLOCK].astype("<u4")
        if bits % 8 == 0:
            parts.append(block.view(np.uint8).reshape(-1, 4)[:, : bits // 8].tobytes())
        else:
            each = np.unpackbits(block.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
            parts.append(np.packbits(each.ravel(), bitorder="little").tobytes())
    return np.cumsum([0, *map(len, parts)])[:-1] if parts else np.zeros(0, np.int64), b"".join(parts)


def read_ids(data: bytes, offsets: np.ndarray, bits: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` up to ``end`` of a segment; only their blocks are unpacked."""
    if start >= end:
        return np.zeros(0, np.uint32)
    first, last = start // BLOCK, (end - 1) // BLOCK
    out = []
    for block in range(first, last + 1):
        low = int(offsets[block])
        high = int(offsets[block + 1]) if block + 1 < len(offsets) else len(data)
        raw = np.frombuffer(data, np.uint8)[low:high]
        count = min(BLOCK, len(raw) * 8 // bits)
        if bits % 8 == 0:
            full = np.zeros((count, 4), np.uint8)
            full[:, : bits // 8] = raw.reshape(count, bits // 8)
        else:
            each = np.unpackbits(raw, bitorder="little")[: count * bits].reshape(count, bits)
            full = np.packbits(np.pad(each, ((0, 0), (0, 32 - bits))), axis=1, bitorder="little")
        out.append(np.ascontiguousarray(full).view("<u4").ravel())
    return np.concatenate(out)[start - first * BLOCK : end - first * BLOCK]


def _segments(definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(definition)
        bits = max(own.vocabulary - 1, end_id, 1).bit_length()
        end = end_id.to_bytes(own.width, "little")
        part, segment = TaskContext.get().partitionId(), 0
        doc_ids, found, size = [], [], 0

        def flush():
            counts = [len(f) // own.width for f in found]
            offsets, data = pack_ids(np.frombuffer(b"".join(found), f"<u{own.width}"), bits)
            rows = [[part], [segment], [doc_ids], [counts], [sum(counts)], [bits], [offsets], [data]]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int32(),
                     pa.list_(pa.int64()), pa.binary()]
            return pa.record_batch([pa.array(r, k) for r, k in zip(rows, kinds, strict=True)],
                                   ["part", "segment", "doc_ids", "counts", "ids", "bits", "offsets", "data"])

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                for doc_id, ids in zip(some.column(0).to_pylist(), own.encode(some.column(1).to_pylist()), strict=True):
                    doc_ids.append(doc_id)
                    found.append(ids + end)
                    size += len(ids) // own.width + 1
                    if size >= SEGMENT_IDS:
                        yield flush()
                        doc_ids, found, size, segment = [], [], 0, segment + 1
        if doc_ids:
            yield flush()
    return run


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode documents (doc_id, text) into a new folder ``path``, in ascending doc_id order.

    Each document's ids are followed by ``end_id``; a null or empty text has only that.
    Fails if the folder exists.
    """
    (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_segments(read_definition(tokenizer_file), end_id), SCHEMA).write.parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.array(row["counts"], np.int64)
            ends = np.cumsum(counts)
            ids = read_ids(row["data"], np.array(row["offsets"]), row["bits"], 0, int(ends[-1])).astype("<u4")
            sums = [zlib.crc32(ids[e - n : e].tobytes()) for n, e in zip(counts, ends, strict=True)]
            yield pa.record_batch(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - counts), pa.array(counts),
                 pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids of all documents before it), n_tokens
    and the checksum of its ids as little-endian 32-bit integers, all read from the data."""
    segments = spark.read.schema(SCHEMA).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("ids").alias("sum"))
    parts = parts.select("part", (F.sum("sum").over(Window.orderBy("part")) - F.col("sum")).alias("earlier"))
    places = (segments.select("part", "segment", "ids").join(parts, "part").select(
        "part", "segment", (F.col("earlier") + F.sum("ids").over(Window.partitionBy("part").orderBy("segment"))
                            - F.col("ids")).alias("start")))
    return segments.join(places, ["part", "segment"]).mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
