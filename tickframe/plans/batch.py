"""Batch jobs over the stored tables of a data folder.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
defaults a scheduled run uses, and returns its result as a DataFrame.  Jobs
that write tables put them in a new folder per run under the session's work
folder (see ``tickframe.session.run_dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import bars as B
from tickframe.operators import daily as D
from tickframe.operators import indicators as I
from tickframe.operators import quality as Q
from tickframe.operators import watchlist as WL
from tickframe.operators.series import cut
from tickframe.schemas import (COMPACT_TABLE_COLUMNS, DAILY_SUMMARY_SCHEMA,
                               INDICATOR_SCHEMA, INDICATOR_TABLE_COLUMNS)
from tickframe.session import run_dir
from tickframe.sources import feed as FD
from tickframe.sources import storage as ST
from tickframe.sources.tables import read

DEFAULT_SYMBOL = "QZX"
DEFAULT_DATE = "2024-03-05"
DEFAULT_LIST = 1
DEFAULT_RANGE = ("2024-03-11 00:00:00", "2024-03-16 00:00:00")


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- bars

def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, deduplicated one-second bars: one per (sym, s), first arrival wins."""
    return B.clean_bars(read(spark, data_dir, "raw_bars"))


def ohlc_bars(spark: SparkSession, data_dir: str, width_seconds: int = 60) -> DataFrame:
    """OHLC bars of any width from trades, with volume and trade count."""
    return B.trade_bars(read(spark, data_dir, "trades"), width_seconds)


def bar_rollup(spark: SparkSession, data_dir: str, width_seconds: int = 60) -> DataFrame:
    """Clean one-second bars rolled up into wider bars."""
    return B.rollup(clean_bars(spark, data_dir), width_seconds)


def daily_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's open and close for every UTC day it has clean bars."""
    return B.daily_open_close(clean_bars(spark, data_dir))


def latest_per_symbol(spark: SparkSession, data_dir: str, n: int = 29) -> DataFrame:
    """The newest ``n`` clean bars of every symbol, ranked newest first."""
    return B.latest_per_key(clean_bars(spark, data_dir), n)


def latest_raw_overall(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The newest ``n`` stored raw rows across symbols, oldest first."""
    return B.latest_overall(read(spark, data_dir, "raw_bars"), n)


def late_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bars that repeat an earlier (sym, s) or arrive behind newer bars."""
    return B.late_or_repeated(read(spark, data_dir, "raw_bars"))


def raw_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the raw table as clean bars partitioned by UTC date, and put
    every other raw row in a quarantine table with its reason."""
    raw = read(spark, data_dir, "raw_bars")
    out = run_dir(spark, "raw_table_compaction", data_dir)
    marked = B.raw_with_disposition(raw)
    marked = cut(marked)
    kept = marked.where(F.col("reason").isNull()).drop("reason")
    # Few files per date: rows are brought together by date, large dates in several parts.
    ST.write_table(kept.withColumn("date", F.to_date("s")).hint("rebalance", "date"), f"{out}/bars",
                   partition_by=["date"])
    ST.write_table(marked.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return (spark.read.parquet(f"{out}/bars")
            .select("s", "o", "h", "l", "c", "sym", "batch_id", "landed_at"))


# ---------------------------------------------------------- indicators

def indicator_frame(spark: SparkSession, data_dir: str, extras: bool = False,
                    params: I.IndicatorParams = I.DEFAULT) -> DataFrame:
    """The 27-column indicator table over the clean bars of the raw table."""
    return I.compute(clean_bars(spark, data_dir), ["sym"], params, keep_state=extras)


def indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full-history indicator table and store it (declared with
    the 27 columns in table order if absent, then replaced)."""
    path = f"{run_dir(spark, 'indicator_table', data_dir)}/indicators"
    ST.declare_table(spark, path, INDICATOR_SCHEMA)
    ST.write_table(indicator_frame(spark, data_dir), path, mode="append")
    return ST.read_table(spark, path, INDICATOR_SCHEMA)


def indicator_table_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicator table without TR and the three Wilder sums (23 columns)."""
    return indicator_frame(spark, data_dir).select(*COMPACT_TABLE_COLUMNS)


def _project(spark, data_dir, *cols, params=I.DEFAULT):
    return I.compute(clean_bars(spark, data_dir), ["sym"], params, columns=("sym", "s", *cols))


def previous_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position in the series and the previous bar's close, high and low."""
    return _project(spark, data_dir, "i", "pc", "ph", "pl")


def gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close change split into gain and loss."""
    return _project(spark, data_dir, "change", "gain", "loss")


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded recursive EMAs of the close, spans 12 and 26."""
    return _project(spark, data_dir, "EMA12", "EMA26")


def ewm_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight-normalised exponential means of gain and loss (centre of mass 13)."""
    return _project(spark, data_dir, "avg_gain", "avg_loss")


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bar rolling mean and sample deviation of the close."""
    return _project(spark, data_dir, "sma20", "sd20")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD, its 9-span signal and their difference."""
    return _project(spark, data_dir, "MACD", "Sig9", "Diff")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative strength index over 14 bars."""
    return _project(spark, data_dir, "RSI")


def rsi_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversold (1), overbought (2) or neither (0) by RSI."""
    return _project(spark, data_dir, "RSIOVERLINE").withColumn("RSIOVERLINE", F.col("RSIOVERLINE").cast("int"))


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bar mean plus and minus two sample deviations of the close."""
    return _project(spark, data_dir, "BBandUp", "BBandDown", "BBandBasis")


def true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """True range against the previous close; NULL on the first bar."""
    return _project(spark, data_dir, "TR")


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive 14-span average of the true range."""
    return _project(spark, data_dir, "ATR")


def directional_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative directional movement against the previous bar."""
    return _project(spark, data_dir, "pdm", "ndm")


def wilder_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wilder 14-bar running sums of TR and the directional movements."""
    return _project(spark, data_dir, "TR14", "PDMI14", "NDMI14")


def directional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directional indicators as percentages of the smoothed true range."""
    return _project(spark, data_dir, "PDI14", "NDI14")


def dx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference, sum and ratio (DX) of the directional indicators."""
    return _project(spark, data_dir, "DI14Diff", "DI14Sum", "DX")


def adx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average directional index, seeded with DX over bars 14..28."""
    return _project(spark, data_dir, "ADX")


def adx_causal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average directional index seeded with DX over bars 14..27 (no look-ahead)."""
    params = I.IndicatorParams(adx_seed=I.CAUSAL)
    return _project(spark, data_dir, "ADX", params=params)


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's newest indicator row: trend, momentum and zone."""
    table = indicator_frame(spark, data_dir)
    newest = table.groupBy("sym").agg(F.max_by(F.struct(
        "s", "c", "MACD", "Sig9", "Diff", "RSI", "RSIOVERLINE", "PDI14", "NDI14", "ADX"),
        "s").alias("_r"))
    return newest.select("sym", "_r.*")


def indicator_window_query(spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL,
                           start: str = DEFAULT_RANGE[0], end: str = DEFAULT_RANGE[1]) -> DataFrame:
    """Indicator rows of one symbol within [start, end), computed over its
    whole history: the symbol filter reaches the scan, the time filter is
    applied after the indicators."""
    raw = read(spark, data_dir, "raw_bars").where(F.col("sym") == F.lit(symbol))
    table = I.compute(B.clean_bars(raw))
    return table.where((F.col("s") >= F.lit(_ts(start))) & (F.col("s") < F.lit(_ts(end))))


def daily_reset_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicator table with every series restarting at midnight UTC."""
    bars = clean_bars(spark, data_dir).withColumn("day", F.to_date("s"))
    return I.compute(bars, ["sym", "day"])


def indicator_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every indicator row to one CSV file, ascending by (s, sym)."""
    path = f"{run_dir(spark, 'indicator_csv_export', data_dir)}/indicators.csv"
    table = cut(I.compute(clean_bars(spark, data_dir)))
    ST.export_csv(table, path, ["s", "sym"])
    return table


def indicator_table_database(spark: SparkSession, data_dir: str, url: str | None = None,
                             table: str = "INDICATORS") -> DataFrame:
    """Append the indicator rows to a database table and read them back.

    Without ``url`` an embedded Derby database is created for the run; it is
    visible to this process only, so a cluster passes a server URL.
    """
    props = {}
    if url is None:
        folder = f"{run_dir(spark, 'indicator_table_database', data_dir)}/db"
        url = f"jdbc:derby:{folder};create=true"
        props = {"driver": ST.DERBY_DRIVER}
    ST.jdbc_append(indicator_frame(spark, data_dir), url, table, props,
                   column_types="sym VARCHAR(50)")
    first, last = (ST.jdbc_read(spark, url, table, props)
                   .agg(F.min("s").cast("string"), F.max("s").cast("string")).first())
    ranges = {}
    if first != last:
        ranges = {"partition_column": "s", "lower": first, "upper": last,
                  "partitions": int(spark.conf.get("spark.sql.shuffle.partitions"))}
    back = ST.jdbc_read(spark, url, table, props, **ranges)
    return back.select(*[F.col(c).cast(INDICATOR_SCHEMA[c].dataType).alias(c)
                         for c in INDICATOR_TABLE_COLUMNS])


# ------------------------------------------------------ bars from trades

def trade_bar_indicators(spark: SparkSession, data_dir: str, width_seconds: int = 60) -> DataFrame:
    """The indicator table over bars built from trades (one-minute bars by default)."""
    return I.compute(ohlc_bars(spark, data_dir, width_seconds))


# ------------------------------------------------------- shared events

EVENT_WIDTHS = ("minute", "hour", "day")


def event_bars(spark: SparkSession, data_dir: str, width: str = "hour") -> DataFrame:
    """Bars per event type: an event is a tick with price ``value`` at ``ts``."""
    if width not in EVENT_WIDTHS:
        raise ValueError(f"width must be one of {EVENT_WIDTHS}")
    ev = (read(spark, data_dir, "events")
          .where(F.col("ts").isNotNull() & F.col("event_type").isNotNull()
                 & F.col("value").isNotNull())
          .select("event_id", "ts", "event_type", "value"))
    bucket = F.date_trunc(width, F.col("ts").cast("timestamp")).cast("timestamp_ntz")
    order = F.struct("ts", "event_id", "value")
    return (ev.groupBy(F.col("event_type").alias("sym"), bucket.alias("s"))
            .agg(F.min_by("value", order).alias("o"), F.max("value").alias("h"),
                 F.min("value").alias("l"), F.max_by("value", order).alias("c"))
            .select("s", "o", "h", "l", "c", "sym"))


def event_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly OHLC bars per event type."""
    return event_bars(spark, data_dir, "hour")


def _ntz_indicators(bars: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    zoned = bars.withColumn("s", F.col("s").cast("timestamp"))
    return I.compute(zoned, columns=columns).withColumn("s", F.col("s").cast("timestamp_ntz"))


def event_bar_indicators(spark: SparkSession, data_dir: str, width: str = "hour") -> DataFrame:
    """The indicator table over event-type bars (hourly by default)."""
    return _ntz_indicators(event_bars(spark, data_dir, width))


def event_hourly_bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bollinger bands of each event type's hourly bars."""
    return _ntz_indicators(event_bars(spark, data_dir), ("s", "sym", "c", "BBandUp", "BBandDown", "BBandBasis"))


def event_user_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's events as a price series, one bar per event."""
    ev = (read(spark, data_dir, "events")
          .where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()
                 & F.col("value").isNotNull()))
    first = (ev.groupBy("user_id", "ts").agg(F.min(F.struct("event_id", "value")).alias("_e"))
             .select(F.col("user_id").cast("string").alias("sym"), F.col("ts").alias("s"),
                     F.col("_e.value").alias("o")))
    bars = first.select("s", "o", F.col("o").alias("h"), F.col("o").alias("l"),
                        F.col("o").alias("c"), "sym")
    return _ntz_indicators(bars)


# -------------------------------------------------------------- daily

def daily_summary_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the daily service replies into one row per symbol and day,
    writing the summary table and a quarantine of replies that do not count."""
    responses = read(spark, data_dir, "daily_responses")
    out = run_dir(spark, "daily_summary_ingest", data_dir)
    ST.write_table(D.daily_summary(responses), f"{out}/daily_summary")
    ST.write_table(D.quarantined_replies(responses), f"{out}/quarantine")
    return ST.read_table(spark, f"{out}/daily_summary", DAILY_SUMMARY_SCHEMA)


def daily_open_close_lookup(spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL,
                            date: str = DEFAULT_DATE) -> DataFrame:
    """One symbol's open and close for one date from the service replies."""
    return D.lookup(read(spark, data_dir, "daily_responses"), symbol, date)


def daily_close_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar-derived daily open/close against the service's figures."""
    return D.reconcile(daily_open_close(spark, data_dir),
                       D.daily_summary(read(spark, data_dir, "daily_responses")))


# ------------------------------------------------------ trade reports

def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct symbols traded per UTC day."""
    return Q.active_symbols_per_day(read(spark, data_dir, "trades"))


def approx_trade_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of trade prices per symbol and day."""
    return Q.price_quantiles(read(spark, data_dir, "trades"))


def trade_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and day: copies, bad prices, missing sizes, late arrivals."""
    return Q.trade_quality(read(spark, data_dir, "trades"))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol seen anywhere, with where it appears."""
    return Q.symbol_coverage(
        read(spark, data_dir, "instruments"), read(spark, data_dir, "trades"),
        read(spark, data_dir, "raw_bars"), read(spark, data_dir, "daily_responses"),
        read(spark, data_dir, "watchlist"))


# ----------------------------------------------------------- watchlists

def active_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols currently on each watchlist, once each, as entered."""
    return WL.active_entries(read(spark, data_dir, "watchlist"))


def select_symbols(spark: SparkSession, data_dir: str, list_id: int = DEFAULT_LIST) -> DataFrame:
    """Raw bars of the symbols on one watchlist (exact symbol match)."""
    return WL.select_symbols(read(spark, data_dir, "raw_bars"),
                             read(spark, data_dir, "watchlist"), list_id)


def warmup_status(spark: SparkSession, data_dir: str, list_id: int = DEFAULT_LIST,
                  threshold: int = 29) -> DataFrame:
    """Bar counts of one list's symbols and whether each, and the list, is ready."""
    return WL.warmup_status(clean_bars(spark, data_dir), read(spark, data_dir, "watchlist"),
                            list_id, threshold)


# ---------------------------------------------------------------- feed

def decode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event of every feed frame, with typed bar fields."""
    return FD.decode_frames(read(spark, data_dir, "feed_frames"))


def drop_control_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded events without the connection control notices."""
    return FD.drop_control(decode_frames(spark, data_dir))


def reject_bad_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar events tagged with the first validation failure (NULL if accepted)."""
    return FD.validate(drop_control_frames(spark, data_dir)).select(*FD.REJECT_COLUMNS)


def frames_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all landed frames in one run into the raw bar table and a rejects table."""
    out = run_dir(spark, "frames_backfill", data_dir)
    accepted, rejected = FD.split_accepted(read(spark, data_dir, "feed_frames"))
    ST.write_table(accepted, f"{out}/raw_bars")
    ST.write_table(rejected, f"{out}/rejects")
    return spark.read.parquet(f"{out}/raw_bars").select(*FD.ACCEPTED_COLUMNS)


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed connection: frames, malformed, control, bar, rejected and accepted events."""
    return FD.quality_report(read(spark, data_dir, "feed_frames"))


def vwap_bars(spark: SparkSession, data_dir: str, width_seconds: int = 60) -> DataFrame:
    """One-minute bars from trades with the volume-weighted price and venue shares."""
    return B.vwap_bars(read(spark, data_dir, "trades"), width_seconds)


def intraday_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-to-close return and realised volatility per symbol and day."""
    return B.intraday_returns(clean_bars(spark, data_dir))


def signal_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars where MACD crosses its signal or RSI enters or leaves a zone."""
    return B.signal_crossings(indicator_frame(spark, data_dir))
