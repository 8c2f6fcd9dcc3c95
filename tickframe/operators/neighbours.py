"""Joining rows with the row before or after them in time.

A key's rows are looked at in chunks of time, so that a busy key spreads over many tasks.
What enters a chunk from outside comes from a small table with one row per key and chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.series import task_count

HOUR, DAY = 3_600, 86_400


def _chunk(at: str, seconds: int):
    return F.floor(F.unix_micros(F.col(at)) / F.lit(seconds * 1_000_000))


def as_of(rows: DataFrame, known: DataFrame, keys: list[str], at: str, since: str,
          copies: str | None = None, chunk_seconds: int = HOUR) -> DataFrame:
    """Add to each of ``rows`` the columns of the newest ``known`` row of its key.

    ``known`` counts from its time ``since`` on, the same instant included, however old it
    is; rows before all of it get NULLs. Of rows that are equal in the column ``copies``,
    which then agree in all columns, one is returned. The columns of ``known`` but for
    ``keys`` and ``since`` are added and must not occur in ``rows``.
    """
    values = [c for c in known.columns if c not in (*keys, since)]
    both = (rows.select(*keys, F.col(at).alias("_at"), F.lit(1).alias("_side"), F.struct(*rows.columns).alias("_row"))
            .unionByName(known.select(*keys, F.col(since).alias("_at"), F.lit(0).alias("_side"), F.struct(*values).alias("_known")),
                         allowMissingColumns=True)
            .withColumn("_chunk", _chunk("_at", chunk_seconds)))
    newest = both.groupBy(*keys, "_chunk").agg(
        F.max_by("_known", F.when(F.col("_side") == 0, F.col("_at"))).alias("_newest"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    entering = newest.select(*keys, "_chunk", F.last("_newest", ignorenulls=True).over(earlier).alias("_entering"))
    order = ["_at", "_side", *([F.col("_row")[copies]] if copies else [])]
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    # The number of tasks follows the number of rows, so that a task's memory doesn't.
    tasks = task_count(rows.sparkSession, rows.count() + known.count())
    found = both.repartition(tasks, *keys, "_chunk").join(entering, [*keys, "_chunk"], "left").withColumn(
        "_found", F.coalesce(F.last("_known", ignorenulls=True).over(inside), "_entering"))
    if copies:
        found = found.withColumn("_copy", F.lag(F.col("_row")[copies]).over(inside).eqNullSafe(F.col("_row")[copies]))
        found = found.where(~F.col("_copy"))
    return found.where(F.col("_side") == 1).select("_row.*", *[F.col("_found")[c].alias(c) for c in values])


def with_next(rows: DataFrame, keys: list[str], order: str, values: list[str], name: str,
              chunk_seconds: int = DAY) -> DataFrame:
    """Add the struct ``name`` with ``values`` of the key's next row by the timestamp ``order``,
    NULL on its last row. ``keys`` and ``order`` must be unique together and not NULL."""
    rows = rows.withColumn("_chunk", _chunk(order, chunk_seconds))
    value = F.struct(*values)
    firsts = rows.groupBy(*keys, "_chunk").agg(F.min_by(value, order).alias("_first"))
    following = firsts.select(*keys, "_chunk", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_chunk")).alias("_after"))
    inside = Window.partitionBy(*keys, "_chunk").orderBy(order)
    return (rows.join(following, [*keys, "_chunk"])
            .withColumn(name, F.coalesce(F.lead(value).over(inside), "_after")).drop("_chunk", "_after"))
