"""Series primitives: positions, position blocks and linear recurrences.

A series is the rows of one key (for example one symbol) ordered by time.
Every recursive indicator is ``y[i] = d * y[i-1] + b[i]`` with a constant
decay ``d``.  Spark has no recursive window function, so the series is cut
into blocks of ``block`` consecutive positions and the recurrence is solved
in two parts:

* inside a block, ``local[i] = d^j * running_sum(b[k] * d^-j(k))`` is an
  ordinary running-sum window over ``(key, block)``;
* across blocks, the value entering block ``q`` is
  ``carry[q] = sum_m D^(m-1) * local_end[q-m]`` with ``D = d^block``.  The
  block-end table is ``1/block`` of the data, each end is sent to the next
  ``K`` blocks (terms weighted below 1e-400 are zero in double precision
  anyway) and summed, then joined back on ``(key, block)``, so
  ``y[i] = local[i] + d^(j+1) * carry``.

Nothing is ordered within one task per key: positions are numbered per
(key, time chunk) and offset by the counts of earlier chunks, and the block
windows are partitioned by ``(key, block)``.  Bounded frames (lags and
rolling windows) see the tail of the previous block through ``halo`` copies
of its last rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 1024
HALO = 19

POS, BLK, OFF, HALO_FLAG = "_i", "_blk", "_j", "_halo"


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and cut its lineage.

    Used where several branches of a plan read the same intermediate (block
    ends, per-key guards and the rows themselves): without it each branch
    would recompute the shuffles below, and a lost executor costs a re-read
    instead of a recomputation.  The checkpointed rows do not advertise their
    partitioning, so a later window or join on the same keys shuffles again.
    """
    from tickframe.session import work_root

    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_bucketed(df: DataFrame, keys: list[str]) -> DataFrame:
    """Like ``cut``, for rows that later windows and joins need clustered on
    ``keys``: they are written as a table bucketed on ``keys`` in the work
    folder, so reading it back tells Spark how the rows are partitioned and
    the next window or join on ``keys`` runs without another shuffle.
    """
    return _bucketed(df, keys, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _bucketed(df: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    import uuid

    from tickframe.session import work_root

    spark = df.sparkSession
    name = f"tickframe_rows_{uuid.uuid4().hex}"
    path = f"{work_root(spark).rstrip('/')}/bucketed/{name}"
    # Small row groups keep each concurrent writer's buffer small.
    (df.write.mode("errorifexists").format("parquet").option("path", path)
     .option("parquet.block.size", str(8 * 1024 * 1024))
     .bucketBy(buckets, *keys).saveAsTable(name))
    rows = spark.table(name)
    # The frame reads the files; the catalogue entry has told it how they are bucketed.
    spark.sql(f"DROP TABLE {name}")
    return rows


#: Rows of a task that sorts or orders them; with more rows there are more tasks.
TASK_ROWS = 1_000_000


def task_count(spark: SparkSession, rows: int) -> int:
    """Tasks for so many rows: the session's number of shuffle partitions, or more where a
    task would get over ``TASK_ROWS``."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / TASK_ROWS))


def store_blocks(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """Write a blocked frame of about so many ``rows`` once, clustered by block, for passes over it."""
    tasks, by = task_count(df.sparkSession, rows), [*keys, BLK]
    return _bucketed(df.repartition(tasks, *by), by, tasks)


CHUNK_SECONDS = 86_400
#: Tables of up to so many short rows go to every task, so that the rows they join aren't shuffled.
BROADCAST_ROWS = 200_000


def with_positions(df: DataFrame, keys: list[str], order: str = "s", name: str = POS,
                   chunk_seconds: int = CHUNK_SECONDS) -> tuple[DataFrame, int]:
    """Add the 0-based position of each row within its key, ordered by ``order``; also
    returns the number of rows.

    ``keys + order`` must be unique and ``order`` a timestamp.  Rows are
    numbered within (key, time chunk) by a window, and a small table of
    per-chunk counts, summed over the key's earlier chunks, turns those
    numbers into series positions.  A key with many rows thus spreads over
    many chunks (for one-second bars a one-day chunk holds at most 86,400
    rows), and the chunk is a pure function of the row, so every consumer
    of the plan agrees on it.
    """
    micros = F.unix_micros(F.col(order))
    step = F.lit(int(chunk_seconds) * 1_000_000)
    chunked = df.withColumn("_chunk", F.floor(micros / step).cast("long"))
    ranked = cut(chunked.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*keys, "_chunk").orderBy(order))))
    counts = cut(ranked.groupBy(*keys, "_chunk").agg(F.max("_r").alias("_n")))
    total, chunks = counts.agg(F.coalesce(F.sum("_n"), F.lit(0)), F.count(F.lit(1))).first()
    before = (Window.partitionBy(*keys).orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*keys, "_chunk",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    if chunks <= BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    return (ranked.join(offsets, [*keys, "_chunk"])
            .withColumn(name, (F.col("_off") + F.col("_r") - 1).cast("long"))
            .drop("_chunk", "_r", "_off")), total


def running_max_before(df: DataFrame, keys: list[str], order: list[str], value: str,
                       name: str, chunk: Column) -> DataFrame:
    """Add ``name``: the largest ``value`` among the rows of the same key that
    come strictly before each row in ``order`` (NULL for the first).

    ``chunk`` must not decrease along ``order``; the maximum is taken within
    (key, chunk) by a window and combined with the maxima of the key's
    earlier chunks from a small per-chunk table, so a key with many rows
    spreads over many tasks.
    """
    v = df.withColumn("_chunk", chunk.cast("long"))
    inside = (Window.partitionBy(*keys, "_chunk").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    v = cut(v.withColumn("_inside", F.max(value).over(inside)))
    per_chunk = v.groupBy(*keys, "_chunk").agg(F.max(value).alias("_cmax"))
    earlier = (Window.partitionBy(*keys).orderBy("_chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    per_chunk = per_chunk.select(*keys, "_chunk", F.max("_cmax").over(earlier).alias("_before"))
    return (v.join(per_chunk, [*keys, "_chunk"])
            .withColumn(name, F.greatest(F.col("_inside"), F.col("_before")))
            .drop("_chunk", "_inside", "_before"))


def with_blocks(df: DataFrame, block: int = BLOCK, pos: str = POS) -> DataFrame:
    """Add the block number and the offset within the block of a position."""
    return (df.withColumn(BLK, F.floor(F.col(pos) / F.lit(block)).cast("long"))
            .withColumn(OFF, F.pmod(F.col(pos), F.lit(block)).cast("long")))


def with_halo(df: DataFrame, columns: list[str], block: int = BLOCK,
              halo: int = HALO) -> DataFrame:
    """Append copies of each block's last ``halo`` rows to the next block.

    The copies carry only ``columns`` and negative offsets, so a window
    ordered by offset sees them as the rows just before the block.  Drop rows
    with ``_halo`` true once the bounded frames are computed.
    """
    main = df.withColumn(HALO_FLAG, F.lit(False))
    tail = (df.where(F.col(OFF) >= F.lit(block - halo))
            .select(*columns,
                    (F.col(BLK) + F.lit(1)).alias(BLK),
                    (F.col(OFF) - F.lit(block)).alias(OFF),
                    F.lit(True).alias(HALO_FLAG)))
    return main.unionByName(tail, allowMissingColumns=True)


@dataclass(frozen=True)
class Recurrence:
    """``y[i] = decay * y[i-1] + term[i]``; ``term`` must be non-NULL."""

    name: str
    decay: float
    term: Column

    @property
    def local(self) -> str:
        return f"_loc_{self.name}"

    @property
    def carry(self) -> str:
        return f"_car_{self.name}"

    def reach(self, block: int) -> int:
        """Number of earlier blocks whose ends still weigh above 1e-400."""
        if self.decay <= 0.0:
            return 1
        per_block = -block * math.log10(self.decay)
        return max(1, math.ceil(400.0 / per_block) + 1)


def block_window(keys: list[str]) -> Window:
    return Window.partitionBy(*keys, BLK).orderBy(OFF)


def add_locals(df: DataFrame, keys: list[str], recs: list[Recurrence]) -> DataFrame:
    """In-block part of each recurrence (one running-sum window for all)."""
    running = block_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = F.col(OFF).cast("double")
    cols = {}
    for r in recs:
        if r.decay <= 0.0:
            cols[r.local] = r.term
        else:
            cols[r.local] = (F.pow(F.lit(r.decay), j)
                             * F.sum(r.term * F.pow(F.lit(1.0 / r.decay), j)).over(running))
    return df.withColumns(cols)


def block_ends(df: DataFrame, keys: list[str], recs: list[Recurrence], block: int,
               mark: Column | None = None) -> DataFrame:
    """One row per block: the in-block part of each recurrence at the end of a full block,
    NULL for a series' last, shorter one, and the least ``mark`` of its rows."""
    full = F.col(OFF) == F.lit(block - 1)
    return df.groupBy(*keys, BLK).agg(*[F.max(F.when(full, F.col(r.local))).alias(r.name) for r in recs],
                                      *([F.min(mark).alias("_mark")] if mark is not None else []))


def block_carries(blocks: DataFrame, keys: list[str], recs: list[Recurrence], block: int,
                  initial: DataFrame | None = None) -> DataFrame:
    """Value of each recurrence just before every block, keyed by (keys, block).

    ``blocks`` comes from ``block_ends``. ``initial`` optionally gives, per key, the values
    before its first row in columns named like the recurrences, as the end of the block ``_blk``.
    """
    names = [r.name for r in recs]
    ends = blocks.where(F.col(names[0]).isNotNull()).select(*keys, BLK, *names)
    if initial is not None:
        ends = ends.unionByName(
            initial.select(*keys, BLK, *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in names]))
    reach = max(r.reach(block) for r in recs)
    shifted = ends.select(*keys, BLK, *names, F.explode(F.sequence(F.lit(1), F.lit(reach))).alias("_m"))
    sums = (shifted.select(
                *keys, (F.col(BLK) + F.col("_m")).alias(BLK),
                *[(F.pow(F.lit(r.decay ** block), (F.col("_m") - 1).cast("double"))
                   * F.col(r.name)).alias(r.carry) if r.decay > 0.0
                  else F.when(F.col("_m") == 1, F.col(r.name)).otherwise(F.lit(0.0)).alias(r.carry)
                  for r in recs])
            .groupBy(*keys, BLK).agg(*[F.sum(r.carry).alias(r.carry) for r in recs]))
    return (blocks.select(*keys, BLK).join(sums, [*keys, BLK], "left")
            .select(*keys, BLK, *[F.coalesce(F.col(r.carry), F.lit(0.0)).alias(r.carry)
                                  for r in recs]))


def finish(df: DataFrame, recs: list[Recurrence]) -> DataFrame:
    """Combine the in-block part with the carry: one column per recurrence."""
    j1 = (F.col(OFF) + 1).cast("double")
    cols = {}
    for r in recs:
        if r.decay <= 0.0:
            cols[r.name] = F.col(r.local)
        else:
            cols[r.name] = F.col(r.local) + F.pow(F.lit(r.decay), j1) * F.col(r.carry)
    return df.withColumns(cols).drop(*[r.local for r in recs], *[r.carry for r in recs])


def run_recurrences(df: DataFrame, keys: list[str], recs: list[Recurrence], block: int,
                    initial: DataFrame | None = None, mark: Column | None = None,
                    marks: DataFrame | None = None) -> DataFrame:
    """Solve ``recs`` over a blocked frame (``_blk``, ``_j`` present).

    This passes over ``df`` once for the block ends and again when the result is read, so
    ``df`` should be cheap to read twice (see ``store_blocks``); no row is written for it.

    With ``mark`` the result has the column ``_mark``: its least value within the series,
    the rows of ``marks`` (keys and ``_mark``) included.
    """
    rows = add_locals(df, keys, recs)
    blocks = cut_bucketed(block_ends(rows, keys, recs, block, mark), [*keys, BLK])
    carries = block_carries(blocks, keys, recs, block, initial)
    if mark is not None:
        least = blocks.select(*keys, "_mark")
        least = least if marks is None else least.unionByName(marks)
        carries = carries.join(least.groupBy(*keys).agg(F.min("_mark").alias("_mark")), keys, "left")
    return finish(rows.join(carries, [*keys, BLK], "left"), recs)


def block_size_for(decays: list[float], cap: int = BLOCK) -> int:
    """Largest block (up to ``cap``) for which d^-block stays far from overflow."""
    smallest = min(d for d in decays if d > 0.0)
    limit = int(250.0 / -math.log10(smallest)) if smallest < 1.0 else cap
    return max(min(cap, 64), min(cap, limit))
