"""Small helpers of the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.session import work_root


def stored(frame: DataFrame) -> DataFrame:
    """The frame's rows kept in the shared checkpoint folder: computed once, and
    read again, not recomputed, when an executor is lost."""
    work_root(frame.sparkSession)
    return frame.checkpoint()


#: Bits of a table of ids: 2 MB, however many ids there are
TABLE = 1 << 24


def slot(column: str) -> Column:
    """An id's place in a table of ids."""
    return F.pmod(F.xxhash64(column), F.lit(TABLE)).cast("int")


def table_of(rows: DataFrame, column: str) -> np.ndarray:
    """Which ids occur in ``column``, as bits. Other ids may share a bit with one of them, so
    the table only spares work: what passes it is joined."""
    at, table = slot(column) + 1, np.zeros(TABLE >> 3, np.uint8)
    parts = rows.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    for part, bits in parts.collect():
        table[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bytes(bits), np.uint8)
    return table


def passing(table: np.ndarray, wanted: bool = True) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps the rows whose ``slot``, the last column, is (or isn't) in the table, and drops that column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(batch.num_columns - 1).to_numpy()
            hit = (table[at >> 3] >> (at & 7).astype(np.uint8) & 1) == wanted
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(hit))
    return run
