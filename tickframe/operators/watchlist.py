"""Watchlists: which symbols a list follows now, and their bar coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def active_entries(watchlist: DataFrame) -> DataFrame:
    """(list_id, sym) pairs with an open membership, ``sym`` as entered."""
    return (watchlist.where(F.col("removed_at").isNull())
            .groupBy("list_id", "sym").agg(F.max("added_at").alias("added_at")))


def list_symbols(watchlist: DataFrame, list_id: int) -> DataFrame:
    return (active_entries(watchlist.where(F.col("list_id") == F.lit(list_id)))
            .select("sym").distinct())


def select_symbols(rows: DataFrame, watchlist: DataFrame, list_id: int) -> DataFrame:
    """Rows whose ``sym`` equals an active entry of the list exactly."""
    return rows.join(list_symbols(watchlist, list_id), "sym", "left_semi").select(*rows.columns)


def warmup_status(bars: DataFrame, watchlist: DataFrame, list_id: int,
                  threshold: int = 29) -> DataFrame:
    """Bar count of each listed symbol and whether it, and the whole list,
    has ``threshold`` bars; ``ready_s`` is the time of the threshold-th bar."""
    syms = list_symbols(watchlist, list_id)
    mine = bars.join(syms, "sym", "left_semi")
    counts = mine.groupBy("sym").agg(F.count(F.lit(1)).alias("n_bars"))
    # The first ``threshold`` bars of each symbol; the filtered row_number
    # becomes a group limit applied before the shuffle.
    first = (mine.withColumn("_rn", F.row_number().over(
                Window.partitionBy("sym").orderBy("s")))
             .where(F.col("_rn") <= threshold)
             .groupBy("sym").agg(F.max(F.when(F.col("_rn") == threshold, F.col("s")))
                                 .alias("ready_s")))
    out = (syms.join(counts, "sym", "left").join(first, "sym", "left")
           .select("sym", F.coalesce(F.col("n_bars"), F.lit(0)).cast("long").alias("n_bars"),
                   "ready_s"))
    out = out.withColumn("ready", F.col("n_bars") >= threshold)
    everyone = Window.partitionBy()
    return out.select("sym", "n_bars", "ready", "ready_s",
                      F.min(F.col("ready").cast("int")).over(everyone).cast("boolean")
                      .alias("all_ready"))


def following(signals: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Each signal once for every list that has its symbol at the signal's time ``s``.

    A membership holds from ``added_at`` until before ``removed_at``, which is NULL while it
    lasts; overlapping and repeated memberships of one list count once.
    """
    spans = watchlist.select("list_id", "sym", "added_at", "removed_at").distinct()
    during = (F.col("added_at") <= F.col("s")) & (F.col("removed_at").isNull() | (F.col("removed_at") > F.col("s")))
    return (signals.join(spans, "sym").where(during)
            .select("list_id", "sym", "s", "c", "macd_cross", "zone_before", "zone").distinct())
