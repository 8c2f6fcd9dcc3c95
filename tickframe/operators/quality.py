"""Data-quality and coverage reports over trades, bars and reference data.

Trades may be delivered more than once as exact copies with the same
``trade_id``; every count of trades is taken after one aggregation by trade
id, which spreads an active symbol across all tasks, and the per-symbol or
per-day totals are then partial aggregates that shuffle little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.scalar import utc_date
from tickframe.operators.bars import clean_bars, distinct_trades, valid_trades
from tickframe.operators.daily import daily_summary, normalise_symbol
from tickframe.operators.watchlist import active_entries

LATE_AFTER_SECONDS = 600


def _delay_seconds():
    return F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("ts"))


def trade_quality(trades: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per symbol and UTC day: rows, distinct trades, copies, unusable prices,
    missing sizes, late arrivals and the largest delay in whole seconds."""
    t = (trades.select("sym", "trade_id", "ts", "price", "size", "received_at")
         .withColumn("date", utc_date(F.col("ts"))))
    per_trade = t.groupBy("sym", "date", "trade_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max((F.col("price").isNull() | (F.col("price") <= 0.0)).cast("int")).alias("_bad"),
        F.max(F.col("size").isNull().cast("int")).alias("_nosize"),
        F.max(_delay_seconds()).alias("_delay_us"))
    return per_trade.groupBy("sym", "date").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_trades"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("long").alias("n_copies"),
        F.sum("_bad").cast("long").alias("n_bad_price"),
        F.sum("_nosize").cast("long").alias("n_null_size"),
        F.count_if(F.col("_delay_us") > F.lit(late_after * 1_000_000)).alias("n_late"),
        F.floor(F.max("_delay_us") / F.lit(1_000_000)).cast("long").alias("max_delay_s"))


def active_symbols_per_day(trades: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct symbols per UTC day (HyperLogLog++) and the exact
    number of distinct trades."""
    t = trades.select("sym", "trade_id", F.col("ts")).withColumn("date", utc_date(F.col("ts")))
    per_trade = t.groupBy("date", "trade_id").agg(F.first("sym").alias("sym"))
    return per_trade.groupBy("date").agg(
        F.approx_count_distinct("sym", relative_error).cast("long").alias("n_symbols"),
        F.count(F.lit(1)).alias("n_trades"))


def price_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of valid trade prices per symbol
    and UTC day, each trade counted once; ``n_trades`` is exact."""
    t = (valid_trades(trades).select("sym", "trade_id", "ts", "price")
         .withColumn("date", utc_date(F.col("ts"))))
    once = distinct_trades(t.drop("ts"), "sym", "date")
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return (once.groupBy("sym", "date")
            .agg(F.count(F.lit(1)).alias("n_trades"), q.alias("_q"))
            .select("sym", "date", "n_trades", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95")))


def symbol_coverage(instruments: DataFrame, trades: DataFrame, raw: DataFrame,
                    responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every symbol seen anywhere: listed or not, trades, clean bars, reported
    days and the number of lists that follow it."""
    clean = clean_bars(raw)
    listed = instruments.select("sym", F.lit(True).alias("listed"), "delisted_on")
    traded = (trades.select("sym", "trade_id").distinct()
              .groupBy("sym").agg(F.count(F.lit(1)).alias("n_trades")))
    barred = clean.groupBy("sym").agg(F.count(F.lit(1)).alias("n_bars"))
    reported = (daily_summary(responses).groupBy("sym")
                .agg(F.count(F.lit(1)).alias("n_days_reported")))
    lists = (active_entries(watchlist).groupBy("sym")
             .agg(F.count_distinct("list_id").alias("n_lists")))
    every = (instruments.select("sym")
             .unionByName(trades.select("sym"))
             .unionByName(raw.select("sym"))
             .unionByName(responses.select(normalise_symbol(F.col("sym")).alias("sym")))
             .unionByName(active_entries(watchlist).select("sym"))
             .where(F.col("sym").isNotNull()).distinct())
    out = (every.join(listed, "sym", "left").join(traded, "sym", "left")
           .join(barred, "sym", "left").join(reported, "sym", "left")
           .join(lists, "sym", "left"))
    return out.select(
        "sym", F.coalesce(F.col("listed"), F.lit(False)).alias("listed"), "delisted_on",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("n_trades", "n_bars", "n_days_reported", "n_lists")])
