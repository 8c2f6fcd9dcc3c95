"""Bar building, cleaning and selection.

A bar is ``s, o, h, l, c, sym``: the start of its time bucket, open, high,
low, close and symbol.  ``sym`` is always compared exactly (case and blanks
matter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.scalar import is_finite, utc_date
from tickframe.operators import series as S
from tickframe.schemas import BAR_COLUMNS

PRICE_COLUMNS = ["o", "h", "l", "c"]


def valid_bar() -> Column:
    """A usable bar: all fields present, prices finite and ``l <= h``."""
    cond = F.col("s").isNotNull() & F.col("sym").isNotNull()
    for name in PRICE_COLUMNS:
        cond = cond & is_finite(F.col(name))
    return cond & (F.col("l") <= F.col("h"))


def clean_bars(raw: DataFrame) -> DataFrame:
    """One valid bar per (sym, s) from the append-only raw table.

    Among valid rows of the same (sym, s) the first arrival wins: smallest
    ``landed_at``, then ``batch_id``, then prices.  The choice is one
    aggregate with map-side combine, so repeats are merged before the shuffle.
    """
    best = F.min(F.struct("landed_at", "batch_id", "o", "h", "l", "c")).alias("_b")
    return (raw.where(valid_bar())
            .groupBy("sym", "s").agg(best)
            .select("s", "_b.o", "_b.h", "_b.l", "_b.c", "sym", "_b.batch_id", "_b.landed_at"))


def raw_with_disposition(raw: DataFrame) -> DataFrame:
    """Every raw row with ``reason``: NULL when it is the clean bar of its
    (sym, s), 'invalid' when it fails validation, 'repeat' when a valid row of
    the same (sym, s) arrived first."""
    valid = F.coalesce(valid_bar(), F.lit(False))
    arrival = F.row_number().over(
        Window.partitionBy("sym", "s").orderBy("landed_at", "batch_id", "o", "h", "l", "c"))
    # Only valid rows are ranked: the others may all lack a symbol and would share one task.
    return (raw.where(valid).withColumn("reason", F.when(arrival > 1, F.lit("repeat")))
            .union(raw.where(~valid).withColumn("reason", F.lit("invalid"))))


def bucket_start(ts: Column, width_seconds: int) -> Column:
    """``ts`` truncated to a multiple of the width counted from the epoch."""
    micros = F.unix_micros(ts)
    step = F.lit(int(width_seconds) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def valid_trades(trades: DataFrame) -> DataFrame:
    return trades.where(F.col("price").isNotNull() & (F.col("price") > 0.0))


def distinct_trades(trades: DataFrame, *group: str) -> DataFrame:
    """One row per trade (copies share ``trade_id`` and every field).

    Grouping by the trade id spreads even a very active symbol over all
    tasks; the later per-symbol aggregates are partial and shuffle little.
    """
    cols = list(dict.fromkeys([*group, "trade_id"]))
    rest = [c for c in trades.columns if c not in cols]
    return (trades.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("_copies"), *[F.first(c).alias(c) for c in rest]))


def trade_bars(trades: DataFrame, width_seconds: int = 60) -> DataFrame:
    """OHLC bars with volume and trade count from individual trades.

    Valid trades have a positive price; copies of a trade count once.  Open
    and close are the prices of the first and last trade by (ts, trade_id).
    Trades are brought together by bar once, both to merge copies and to build the bar.
    """
    t = (valid_trades(trades)
         .select("sym", "trade_id", "ts", "price", "size")
         .withColumn("s", bucket_start(F.col("ts"), width_seconds)).repartition("sym", "s"))
    once = distinct_trades(t, "sym", "s")
    order = F.struct("ts", "trade_id")
    return once.groupBy("sym", "s").agg(
        F.min_by("price", order).alias("o"), F.max("price").alias("h"),
        F.min("price").alias("l"), F.max_by("price", order).alias("c"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("volume"),
        F.count(F.lit(1)).alias("n_trades"),
    ).select("sym", "s", "o", "h", "l", "c", "volume", "n_trades")


def rollup(bars: DataFrame, width_seconds: int = 60) -> DataFrame:
    """Roll bars up into wider buckets; one row per non-empty bucket."""
    b = bars.withColumn("_bucket", bucket_start(F.col("s"), width_seconds))
    return b.groupBy("sym", "_bucket").agg(
        F.min_by("o", "s").alias("o"), F.max("h").alias("h"), F.min("l").alias("l"),
        F.max_by("c", "s").alias("c"), F.count(F.lit(1)).alias("n_bars"),
    ).select("sym", F.col("_bucket").alias("s"), "o", "h", "l", "c", "n_bars")


def daily_open_close(bars: DataFrame) -> DataFrame:
    """Open of each UTC day's earliest bar and close of its latest."""
    return (bars.withColumn("date", utc_date(F.col("s")))
            .groupBy("sym", "date")
            .agg(F.min_by("o", "s").alias("open"), F.max_by("c", "s").alias("close")))


def latest_per_key(bars: DataFrame, n: int = 29) -> DataFrame:
    """The newest ``n`` bars of every symbol, ``rank`` 1 for the newest.

    Spark turns the filtered ``row_number`` into a per-partition group limit
    ahead of the shuffle, so a long series is cut down map-side.
    """
    w = Window.partitionBy("sym").orderBy(F.col("s").desc())
    return (bars.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select(*BAR_COLUMNS, "rank"))


def latest_overall(raw: DataFrame, n: int = 100) -> DataFrame:
    """The newest ``n`` stored rows by a total order, returned oldest first."""
    order = [F.col("s").desc_nulls_last(), F.col("sym").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("batch_id", "landed_at", "o", "h", "l", "c")]
    return raw.orderBy(*order).limit(n).orderBy(F.col("s").asc_nulls_first())


def late_or_repeated(raw: DataFrame, chunk_batches: int = 1024) -> DataFrame:
    """Raw rows that repeat an earlier (sym, s) or arrive behind newer bars.

    Arrival order is ``(batch_id, landed_at)``.  A row is 'duplicate' when a
    row of its (sym, s) came before it (ties broken by prices, NULLs last);
    otherwise 'late' when its ``s`` is below the largest ``s`` of its symbol
    among rows that arrived strictly earlier.
    """
    rows = raw.where(F.col("sym").isNotNull() & F.col("s").isNotNull())
    first = Window.partitionBy("sym", "s").orderBy(
        "batch_id", "landed_at", *[F.col(c).asc_nulls_last() for c in PRICE_COLUMNS])
    rows = rows.withColumn("_rn", F.row_number().over(first))
    arrivals = rows.groupBy("sym", "batch_id", "landed_at").agg(F.max("s").alias("_gmax"))
    arrivals = S.running_max_before(
        arrivals, ["sym"], ["batch_id", "landed_at"], "_gmax", "_prev_max",
        F.floor(F.col("batch_id") / F.lit(chunk_batches))).drop("_gmax")
    flagged = rows.join(arrivals, ["sym", "batch_id", "landed_at"], "left").withColumn(
        "status",
        F.when(F.col("_rn") > 1, F.lit("duplicate"))
        .when(F.col("s") < F.col("_prev_max"), F.lit("late")))
    return (flagged.where(F.col("status").isNotNull())
            .select(*BAR_COLUMNS, "batch_id", "landed_at", "status"))


def append_by_name(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Union by column name, keeping every row; absent columns become NULL."""
    return stored.unionByName(new, allowMissingColumns=True)


def vwap_bars(trades: DataFrame, width_seconds: int = 60) -> DataFrame:
    """Bars from trades with the size-weighted mean price and each venue's volume.

    A size that is missing or not above 0 counts as 0; ``vwap`` is NULL and
    ``venues`` empty for a bar without volume.
    """
    size = F.when(F.col("size") > 0, F.col("size")).otherwise(F.lit(0))
    t = (valid_trades(trades)
         .select("sym", "trade_id", "ts", "price", size.alias("size"), "venue_id")
         .withColumn("s", bucket_start(F.col("ts"), width_seconds))
         .dropDuplicates(["sym", "s", "trade_id"]))
    by_venue = t.groupBy("sym", "s", "venue_id").agg(
        F.min(F.struct("ts", "trade_id", "price")).alias("first"), F.max(F.struct("ts", "trade_id", "price")).alias("last"),
        F.max("price").alias("h"), F.min("price").alias("l"), F.sum("size").alias("volume"),
        F.sum(F.col("price") * F.col("size")).alias("value"), F.count(F.lit(1)).alias("n"))
    venue = F.when(F.col("volume") > 0, F.struct("venue_id", "volume"))
    bars = by_venue.groupBy("sym", "s").agg(
        F.min("first")["price"].alias("o"), F.max("h").alias("h"), F.min("l").alias("l"), F.max("last")["price"].alias("c"),
        F.sum("volume").alias("volume"), F.sum("n").alias("n_trades"), F.sum("value").alias("value"),
        F.sort_array(F.collect_list(venue)).alias("_venues"))
    share = lambda v: F.struct(v["venue_id"].alias("venue_id"), v["volume"].alias("volume"),
                               (v["volume"] / F.col("volume")).alias("share"))
    return bars.select("sym", "s", "o", "h", "l", "c", "volume", "n_trades",
                       F.when(F.col("volume") > 0, F.col("value") / F.col("volume")).alias("vwap"),
                       F.transform("_venues", share).alias("venues"))


def intraday_returns(bars: DataFrame) -> DataFrame:
    """Open-to-close return and realised volatility per symbol and UTC day of clean bars."""
    day = bars.withColumn("date", F.to_date("s"))
    before = F.lag("c").over(Window.partitionBy("sym", "date").orderBy("s"))
    step = F.when((F.col("c") > 0) & (F.col("_before") > 0), F.log(F.col("c") / F.col("_before")))
    days = day.withColumn("_before", before).withColumn("_step", step).groupBy("sym", "date").agg(
        F.min_by("o", "s").alias("open"), F.max_by("c", "s").alias("close"),
        F.sqrt(F.sum(F.col("_step") * F.col("_step"))).alias("realised_vol"), F.count("_step").alias("n_returns"))
    change = F.when((F.col("open") > 0) & (F.col("close") > 0), F.col("close") / F.col("open") - 1)
    return days.select("sym", "date", "open", "close", change.alias("day_return"), "realised_vol", "n_returns")


def complete_bars(feed: DataFrame, traded: DataFrame) -> DataFrame:
    """Bars of both sources, one per (sym, s): the feed's where it has one, else the traded one.

    Symbols without any feed bar are left out. With its own result as ``feed`` nothing is added.
    """
    bar = lambda source, rank: F.struct(F.lit(rank).alias("rank"), *PRICE_COLUMNS, F.lit(source).alias("source"))
    missed = traded.join(feed.select("sym").distinct(), "sym", "left_semi")
    both = feed.select("sym", "s", bar("feed", 0).alias("_b")).union(missed.select("sym", "s", bar("trades", 1).alias("_b")))
    return both.groupBy("sym", "s").agg(F.min("_b").alias("_b")).select("sym", "s", *[F.col(f"_b.{c}") for c in (*PRICE_COLUMNS, "source")])


CARRIED_SIGNAL_DDL = "sym string, _date date, _side int, _zone int"


def signal_day_ends(indicators: DataFrame) -> DataFrame:
    """Per symbol and day the side of its signal line that MACD was last on, and the last RSI zone."""
    gap = F.round(F.col("MACD") - F.col("Sig9"), 3)
    side = F.when(gap > 0, 1).when(gap < 0, -1)
    return indicators.groupBy("sym", F.to_date("s").alias("_date")).agg(
        F.max_by(side, F.when(side.isNotNull(), F.col("s"))).alias("_side"),
        F.max_by(F.coalesce("RSIOVERLINE", F.lit(0)).cast("int"), "s").alias("_zone"))


def last_signal_state(day_ends: DataFrame) -> DataFrame:
    """One row per symbol from its rows of ``signal_day_ends``: its last side and zone.

    The date is the first one there is, so that the row comes before any later bar, even one
    of the same day."""
    return day_ends.groupBy("sym").agg(
        F.max_by("_side", F.when(F.col("_side").isNotNull(), F.col("_date"))).alias("_side"),
        F.max_by("_zone", "_date").alias("_zone")).withColumn("_date", F.lit("0001-01-01").cast("date"))


def signal_crossings(indicators: DataFrame, keep: tuple[str, ...] = (), carried: DataFrame | None = None) -> DataFrame:
    """Bars whose MACD crosses its signal line or whose RSI changes zone.

    Each (symbol, day) is looked at by itself, with the side and zone that the
    symbol's earlier days ended on. ``carried`` has these for rows before ``indicators``
    (as ``signal_day_ends``, with earlier dates); ``keep`` names further columns to return.
    """
    gap = F.round(F.col("MACD") - F.col("Sig9"), 3)
    rows = indicators.select("sym", "s", "c", "MACD", "Sig9", "RSI", *keep, F.coalesce("RSIOVERLINE", F.lit(0)).cast("int").alias("zone"),
                             F.when(gap > 0, 1).when(gap < 0, -1).alias("_side"), F.to_date("s").alias("_date"))
    ends = signal_day_ends(indicators)
    if carried is not None:
        ends = ends.unionByName(carried)
    earlier = Window.partitionBy("sym").orderBy("_date").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("sym", "_date", F.last("_side", ignorenulls=True).over(earlier).alias("_day_side"),
                       F.last("_zone").over(earlier).alias("_day_zone"))
    before = Window.partitionBy("sym", "_date").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.join(ends, ["sym", "_date"]).withColumns({
        "_was": F.coalesce(F.last("_side", ignorenulls=True).over(before), "_day_side"),
        "zone_before": F.coalesce(F.last("zone").over(before), "_day_zone")})
    cross = F.when((F.col("_was") < 0) & (F.col("_side") > 0), "up").when((F.col("_was") > 0) & (F.col("_side") < 0), "down")
    return rows.withColumn("macd_cross", cross).where(
        F.col("zone_before").isNotNull() & (F.col("macd_cross").isNotNull() | (F.col("zone") != F.col("zone_before")))
    ).select("sym", "s", "c", "MACD", "Sig9", "macd_cross", "RSI", "zone_before", "zone", *keep)
