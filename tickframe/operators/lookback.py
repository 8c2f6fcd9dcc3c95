"""Averages that restart from a short window of bars before each batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators import series as S
from tickframe.operators.indicators import DEFAULT

RESTARTED = ["EMA12", "EMA26", "MACD", "Sig9", "Diff", "RSI", "RSIOVERLINE", "ATR"]
LARGEST_BATCH = 64
BAR_DDL = "sym string, s timestamp, o double, h double, l double, c double, batch_id long"


def restarted(bars: DataFrame, tasks: int, largest: int = LARGEST_BATCH) -> DataFrame:
    """Add each of ``RESTARTED`` under the prefix ``_r_``, computed over the last ``_len`` bars of
    the series as if these were all; NULL where ``_len`` is.

    ``bars`` has the position in the series. ``_len`` is at least 15 and at most twice ``largest``
    plus 29. Blocks of the series are looked at by themselves, after copies of the bars before them.
    """
    before = 2 * largest + 28
    columns = ["sym", "s", "o", "h", "l", "c", "batch_id"]
    blocks = S.with_halo(S.with_blocks(bars.select(*columns, "_len", S.POS)), ["sym", "h", "l", "c"], halo=before)
    ordered = (blocks.repartition(tasks, "sym", S.BLK).sortWithinPartitions("sym", S.BLK, S.OFF)
               .select(*columns, F.coalesce("_len", F.lit(0)).cast("int").alias("_len"), S.HALO_FLAG))
    added = ", ".join(f"_r_{c} double" for c in RESTARTED)
    return ordered.mapInArrow(_restart(before), f"{BAR_DDL}, {added}")


def _restart(before: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((3, before))
        for batch in batches:
            bars = np.hstack([seen, [batch.column(x).to_numpy() for x in ("h", "l", "c")]])
            seen = bars[:, -before:]
            lengths = batch.column("_len").to_numpy()
            at = np.flatnonzero(lengths)
            values = np.full((len(RESTARTED), batch.num_rows), np.nan)
            if len(at):
                values[:, at] = _averages(bars, at + before, lengths[at])
            out = pa.RecordBatch.from_arrays(
                [*batch.columns[:7], *[pa.array(v, from_pandas=True) for v in values]],
                [*batch.schema.names[:7], *[f"_r_{c}" for c in RESTARTED]])
            yield out.filter(pa.array(~batch.column(S.HALO_FLAG).to_numpy(zero_copy_only=False)))
    return run


def _thousandths(x: np.ndarray) -> np.ndarray:
    """Rounded to 3 decimals, exact halves to even; noise far behind them doesn't tip a half."""
    return np.rint(np.round(x * 1000.0, 8)) / 1000.0


def _averages(bars: np.ndarray, at: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``RESTARTED`` at the bars ``at``, each over its last so many bars: all windows advance together."""
    fast, slow, signal, true_range = (DEFAULT.ema_decay(n) for n in (DEFAULT.fast, DEFAULT.slow, DEFAULT.signal, DEFAULT.atr_span))
    ema12, ema26, sig9, gain, loss, atr = np.zeros((6, len(at)))
    for back in range(int(lengths.max()) - 1, -1, -1):
        inside, place = lengths > back, lengths - 1 - back
        high, low, close = bars[:, at - back]
        previous = bars[2, at - back - 1] if back < lengths.max() - 1 else close
        change = np.where(place > 0, close - previous, 0.0)
        reach = np.maximum(high - low, np.maximum(abs(high - previous), abs(low - previous)))

        def ema(y, x, decay, seed=0):
            return np.where(place == seed, x, decay * y + (1.0 - decay) * x)

        ema12, ema26 = ema(ema12, close, fast), ema(ema26, close, slow)
        macd = _thousandths(ema12) - _thousandths(ema26)
        sig9 = ema(sig9, macd, signal)
        atr = np.where(place > 0, ema(atr, reach, true_range, 1), 0.0)
        gain = np.where(inside, DEFAULT.rsi_decay * gain + np.maximum(change, 0.0), 0.0)
        loss = np.where(inside, DEFAULT.rsi_decay * loss + np.maximum(-change, 0.0), 0.0)
    with np.errstate(invalid="ignore"):
        rsi = 100.0 * (gain / (gain + loss))
    zone = np.where(rsi <= DEFAULT.rsi_low, 1.0, np.where(rsi >= DEFAULT.rsi_high, 2.0, 0.0))
    signal_line = _thousandths(sig9)
    return np.array([_thousandths(ema12), _thousandths(ema26), macd, signal_line, macd - signal_line, rsi, zone, atr])
