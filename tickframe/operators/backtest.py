"""Trading on indicator signals, after the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.bars import signal_crossings
from tickframe.operators.neighbours import with_next


def macd_round_trips(indicators: DataFrame) -> DataFrame:
    """One row per purchase: buy at the open of the bar after MACD crosses above its signal,
    sell at the open of the bar after it next crosses below.

    ``indicators`` has the position ``i`` of each bar beside ``o`` and what crossings need.
    Crossings of a symbol alternate, so the event after a purchase is its sale. A crossing on
    a symbol's last bar leads to no trade; a position that is never sold has no exit.
    """
    bars = with_next(indicators, ["sym"], "s", ["s", "o", "i"], "fill")
    crossings = signal_crossings(bars, keep=("fill",)).where(F.col("macd_cross").isNotNull())
    trips = with_next(crossings, ["sym"], "s", ["fill"], "sale").where((F.col("macd_cross") == "up") & F.col("fill").isNotNull())
    buy, sell = F.col("fill"), F.col("sale.fill")
    return trips.select(
        "sym", buy.s.alias("entry_s"), buy.o.alias("entry_price"), sell.s.alias("exit_s"), sell.o.alias("exit_price"),
        (sell.i - buy.i).alias("bars_held"),
        F.when((buy.o > 0) & (sell.o > 0), sell.o / buy.o - 1).alias("ret"))
