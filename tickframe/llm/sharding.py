"""Shards under a byte limit by extendible hashing.

A shard holds the documents whose hash begins with certain bits. Starting from one shard
for everything, only shards over the limit split, on the next bit. Byte sums per prefix
decide that, so no shard's documents are gathered to find out.

The directory of shards goes to every task: 9 bytes for each shard, which is less than a
millionth of the texts while shards hold 64 MB. Documents find their shard there without
a join, and only move to be written.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.shared import stored

#: Bits looked ahead at a time, beyond those an even spread would need
AHEAD = 4


def _prefix(value: str, drop: Column) -> Column:
    """The value without its last ``drop`` bits (0 to 64)."""
    shifted = F.call_function("shiftrightunsigned", F.col(value), F.least(drop, F.lit(63)).cast("int"))
    return F.when(drop >= 64, F.lit(0)).otherwise(shifted).cast("long")


def _depth_in(directory: DataFrame) -> Callable[[Column], Column]:
    """How many bits the shard of a hash has, by a directory (prefix, depth) of all shards."""
    table = directory.toArrow()
    depths = table["depth"].to_numpy().astype(np.uint8)
    free = (64 - depths).astype(np.uint64)
    # a shift by all 64 bits is undefined; the only shard with no bits begins at 0
    starts = np.where(depths == 0, np.uint64(0), table["prefix"].to_numpy().astype(np.uint64) << np.minimum(free, np.uint64(63)))
    order = np.argsort(starts)
    starts, depths = starts[order], depths[order]

    @F.pandas_udf("int")
    def depth(hashes: pd.Series) -> pd.Series:
        at = np.searchsorted(starts, hashes.to_numpy().astype(np.uint64), "right") - 1
        return pd.Series(depths[at].astype(np.int32))

    return depth


def assign_shards(documents: DataFrame, limit: int) -> DataFrame:
    """``documents`` (doc_id, text, ...) with text_bytes, shard_bits and shard.

    ``shard`` is the shard's prefix as shard_bits binary digits ('' while all fit in one).
    Every shard's texts have ``limit`` bytes at most, unless it holds one longer document
    or rows that can't be told apart (equal doc_id, or equal text where doc_id is null).
    A null text has no bytes. Own columns named like one of the three new ones give way to them.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    hashes = stored(documents.select(key.alias("hash"), size.alias("bytes")).groupBy("hash").agg(F.sum("bytes").alias("bytes")))
    total = hashes.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    done, low, bits = [], 0, min(64, max(1, (total // limit).bit_length() + AHEAD))
    open_hashes = hashes
    while True:
        cells = stored(open_hashes.groupBy(_prefix("hash", F.lit(64 - bits)).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("keys")))
        above = cells.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(bits)))).withColumn(
            "prefix", _prefix("cell", F.lit(bits) - F.col("depth")))
        fits = above.groupBy("depth", "prefix").agg(F.sum("bytes").alias("b"), F.sum("keys").alias("k")).where(
            (F.col("b") <= limit) | (F.col("k") == 1))
        closed = above.join(fits, ["depth", "prefix"]).groupBy("cell").agg(F.min("depth").alias("depth"))
        closed = stored(closed)
        done.append(closed.select(_prefix("cell", F.lit(bits) - F.col("depth")).alias("prefix"), "depth").distinct())
        open_hashes = stored(open_hashes.withColumn("cell", _prefix("hash", F.lit(64 - bits))).join(
            closed, "cell", "left_anti").select("hash", "bytes"))
        if bits == 64 or open_hashes.isEmpty():
            break
        low, bits = bits + 1, min(64, bits + AHEAD)
    depth = _depth_in(reduce(DataFrame.union, done))
    new = {"text_bytes": F.col("bytes"), "shard_bits": F.col("depth"),
           "shard": F.substring(F.lpad(F.bin("hash"), 64, "0"), F.lit(1), F.col("depth"))}
    rows = documents.select(key.alias("hash"), size.alias("bytes"), F.struct("*").alias("row")).withColumn("depth", depth("hash"))
    return rows.select(*(F.col("row")[c].alias(c) for c in documents.columns if c.lower() not in new),
                       *(value.alias(name) for name, value in new.items()))


def write_shards(documents: DataFrame, path: str, limit: int) -> None:
    """Write ``documents`` to a new folder, one folder and file for each shard:
    shard=p<prefix>. The columns are those of ``assign_shards``."""
    rows = assign_shards(documents, limit).withColumn("shard", F.concat(F.lit("p"), "shard"))
    (rows.repartition("shard").sortWithinPartitions("shard").write.partitionBy("shard").parquet(path))
