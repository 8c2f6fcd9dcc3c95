"""Batch jobs that put indicators to use: executions, strategies, completed series.

Every job takes ``(spark, data_dir)`` like those of ``tickframe.plans.batch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import backtest, neighbours
from tickframe.operators import bars as B
from tickframe.operators import indicators as I
from tickframe.operators.series import cut
from tickframe.plans.batch import clean_bars, ohlc_bars
from tickframe.sources.tables import read

KNOWN_AT_TRADE = ("MACD", "Sig9", "RSI", "RSIOVERLINE", "ATR")


def trades_with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade once, with the symbol's newest bar that had ended by then and its indicators."""
    table = cut(I.compute(clean_bars(spark, data_dir), columns=("sym", "s", "c", *KNOWN_AT_TRADE)))
    known = table.select("sym", (F.col("s") + F.expr("INTERVAL 1 SECOND")).alias("_ended"),
                         F.col("s").alias("bar_s"), F.col("c").alias("bar_c"), *KNOWN_AT_TRADE)
    trades = read(spark, data_dir, "trades").select("trade_id", "sym", "ts", "price", "size")
    return neighbours.as_of(trades, known, ["sym"], at="ts", since="_ended", copies="trade_id")


def macd_backtest(spark: SparkSession, data_dir: str, params: I.IndicatorParams = I.DEFAULT) -> DataFrame:
    """Round trips of buying on upward and selling on downward MACD crossings, per symbol."""
    columns = ("sym", "s", "o", "c", "i", "MACD", "Sig9", "RSI", "RSIOVERLINE")
    return backtest.macd_round_trips(cut(I.compute(clean_bars(spark, data_dir), ["sym"], params, columns=columns)))


def restore_missed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's one-second bars, and bars from trades for the seconds that it missed."""
    return B.complete_bars(clean_bars(spark, data_dir), ohlc_bars(spark, data_dir, width_seconds=1))
