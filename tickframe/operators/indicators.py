"""The indicator table: 21 technical indicators per bar of every series.

The definitions (not the textbook variants in every case):

* ``EMA12``/``EMA26``: recursive EMA of the close, ``a = 2/(span+1)``,
  seeded with the first close, rounded to 3 decimals (half to even); the
  recursion carries the unrounded value.
* ``MACD = EMA12 - EMA26`` on the rounded values; ``Sig9`` the rounded
  9-span EMA of MACD; ``Diff = MACD - Sig9``.
* ``RSI = 100*G/(G+L)`` with G, L the weight-normalised exponential means
  (centre of mass 13) of gains and losses, NULL before 14 bars or when
  ``G + L = 0``; ``RSIOVERLINE`` 1 at or below 30, 2 at or above 70, else 0.
* Bollinger bands: 20-bar mean plus and minus two sample deviations.
* ``TR`` against the previous close, NULL on the first bar; ``ATR`` its
  recursive 14-span EMA (``a = 2/15``) seeded with ``TR[1]``.
* Wilder sums ``TR14``, ``PDMI14``, ``NDMI14`` (raw movements before bar
  14, sums at 14, then ``y - y/14 + x``); ``PDI14``, ``NDI14`` as
  percentages of ``TR14``; ``DI14Diff``, ``DI14Sum`` and ``DX``.
* ``ADX``: at bar 27 the mean of DX over bars 14..28 (one bar ahead; the
  causal seed uses 14..27), then ``(13*prev + DX)/14``; a NULL DX from bar
  28 on makes that and every later ADX NULL.

All periods count rows, not time.  Missing values are NULL, never NaN.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.scalar import r3, ratio
from tickframe.operators import series as S
from tickframe.schemas import INDICATOR_TABLE_COLUMNS

LOOKAHEAD, CAUSAL = "lookahead", "causal"

# Unrounded running values kept for the per-symbol state.
STATE_VALUE_COLUMNS = ["_y_ema12", "_y_ema26", "_y_sig9", "avg_gain", "avg_loss", "_y_gain", "_y_loss",
                       "_y_atr", "_y_tr14", "_y_pdmi14", "_y_ndmi14", "_y_adx"]

#: What each column is computed from; names that are missing here come straight from the windows or recurrences.
_READS = {
    "i": {S.POS}, "pc": {"_pc"}, "ph": {"_ph"}, "pl": {"_pl"}, "change": {"c", "_pc"},
    "gain": {"_gain"}, "loss": {"_loss"}, "pdm": {"_pdm"}, "ndm": {"_ndm"}, "sma20": {"_sma"}, "sd20": {"_sd"},
    "BBandBasis": {"_sma"}, "BBandUp": {"BBandBasis", "_sd"}, "BBandDown": {"BBandBasis", "_sd"},
    "EMA12": {"_y_ema12"}, "EMA26": {"_y_ema26"}, "MACD": {"EMA12", "EMA26"},
    "_y_sig9": {"MACD"}, "Sig9": {"_y_sig9"}, "Diff": {"MACD", "Sig9"},
    "avg_gain": {"_y_gain"}, "avg_loss": {"_y_loss"}, "RSI": {"avg_gain", "avg_loss"}, "RSIOVERLINE": {"RSI"},
    "ATR": {"_y_atr"}, "TR14": {"_y_tr14"}, "PDMI14": {"_pdm", "_y_pdmi14"}, "NDMI14": {"_ndm", "_y_ndmi14"},
    "PDI14": {"PDMI14", "TR14"}, "NDI14": {"NDMI14", "TR14"},
    "DI14Diff": {"PDI14", "NDI14"}, "DI14Sum": {"PDI14", "NDI14"}, "DX": {"DI14Diff", "DI14Sum"},
    "_y_adx": {"DX"}, "ADX": {"_y_adx"},
}


def _behind(columns: set[str]) -> set[str]:
    """``columns`` and all that they are computed from."""
    more = columns.union(*(_READS.get(c, set()) for c in columns))
    return columns if more == columns else _behind(more)


def _solve(df: DataFrame, keys: list[str], recurrences: list[S.Recurrence], block: int,
           initial: DataFrame | None, wanted: set[str], **marks) -> DataFrame:
    """Run those recurrences that are ``wanted``; the others become NULL, so that later
    expressions resolve; Spark prunes them."""
    spare = [r.name for r in recurrences if r.name not in wanted]
    recurrences = [r for r in recurrences if r.name in wanted]
    if recurrences:
        if initial is not None:
            initial = initial.select(*keys, S.BLK, *[r.name for r in recurrences])
        df = S.run_recurrences(df, keys, recurrences, block, initial, **marks)
    return df.withColumns({c: F.lit(None).cast("double") for c in spare})


@dataclass(frozen=True)
class IndicatorParams:
    """Periods of the indicator table; the defaults define the stored table."""

    fast: int = 12
    slow: int = 26
    signal: int = 9
    rsi_period: int = 14
    bands: int = 20
    band_width: float = 2.0
    atr_span: int = 14
    dm_period: int = 14
    rsi_low: float = 30.0
    rsi_high: float = 70.0
    adx_seed: str = LOOKAHEAD

    def ema_decay(self, span: int) -> float:
        return 1.0 - 2.0 / (span + 1.0)

    @property
    def rsi_decay(self) -> float:
        com = self.rsi_period - 1.0
        return com / (com + 1.0)

    @property
    def wilder_decay(self) -> float:
        return (self.dm_period - 1.0) / self.dm_period


DEFAULT = IndicatorParams()


def _ema_term(x: Column, decay: float, seed_at: int) -> Column:
    i = F.col(S.POS)
    return (F.when(i < seed_at, F.lit(0.0))
            .when(i == seed_at, x)
            .otherwise(F.lit(1.0 - decay) * x))


def block_size(params: IndicatorParams = DEFAULT, cap: int = S.BLOCK) -> int:
    """Bars of a block in which all recurrences of ``params`` can be summed."""
    p = params
    return S.block_size_for([p.ema_decay(p.fast), p.ema_decay(p.slow), p.ema_decay(p.signal),
                             p.ema_decay(p.atr_span), p.rsi_decay, p.wilder_decay], cap=cap)


def _settled(name: str) -> Column:
    """A running value without floating-point noise, which would tip exact halves when rounded."""
    return F.round(F.col(name), 11)


def compute(bars: DataFrame, keys: list[str] | tuple[str, ...] = ("sym",),
            params: IndicatorParams = DEFAULT, keep_state: bool = False,
            block_cap: int = S.BLOCK, carry: tuple[str, ...] = (),
            columns: tuple[str, ...] | None = None) -> DataFrame:
    """Indicator table over ``bars`` (``s, o, h, l, c`` and ``keys``).

    Each distinct ``keys`` value is one series, ordered by ``s``; ``(keys, s)``
    must be unique.  Returns the 27 table columns plus any key columns other
    than ``sym`` (and, with ``keep_state``, the position and the unrounded
    running values that the state table needs); columns named in ``carry``
    are passed through unchanged.  ``columns`` names the output columns instead;
    only what they need is then computed.
    """
    keys = list(keys)
    cols = list(dict.fromkeys([*keys, "s", "o", "h", "l", "c", *carry]))
    positioned, rows = S.with_positions(bars.select(*cols), keys, "s")
    positioned = positioned.withColumn("_k", F.col(S.POS))
    return core(positioned, rows, keys, params, keep_state=keep_state, block_cap=block_cap,
                carry=tuple(carry), columns=columns)


def core(df: DataFrame, rows: int, keys: list[str], params: IndicatorParams = DEFAULT,
         initial: DataFrame | None = None, halo_rows: DataFrame | None = None,
         keep_state: bool = False, block_cap: int = S.BLOCK,
         carry: tuple[str, ...] = (), columns: tuple[str, ...] | None = None) -> DataFrame:
    """Indicators over a positioned frame of so many ``rows``.

    ``df`` has the bar columns, ``_i`` (position in the series) and ``_k``
    (position used for blocking; equal to ``_i`` unless the series continues
    from saved state; blocks may start at any multiple of their size).  ``initial``
    holds per-key running values before the first row, with the number of the block
    that they end, and ``halo_rows`` the bars just before it, for continuing a series.  Columns named in ``carry`` are passed through to the output.
    """
    if columns is None:
        columns = [*INDICATOR_TABLE_COLUMNS, *[k for k in keys if k not in INDICATOR_TABLE_COLUMNS], *carry]
        if keep_state:
            # Building blocks of the table, for the per-symbol state.
            columns += ["i", "pc", "ph", "pl", "sma20", "sd20", "change", "gain", "loss", "pdm", "ndm",
                        *STATE_VALUE_COLUMNS]
    wanted = _behind(set(columns))
    p = params
    n = p.dm_period
    block = block_size(p, block_cap)
    if block <= 2 * n + 1:
        raise ValueError("periods too long for the block size")
    if p.bands > block:
        raise ValueError(f"bands of {p.bands} bars don't fit blocks of {block}")
    halo = max(p.bands - 1, 1)
    i = F.col(S.POS)
    named = {
        "i": F.col(S.POS), "pc": F.col("_pc"), "ph": F.col("_ph"), "pl": F.col("_pl"),
        "sma20": F.when(i >= p.bands - 1, F.col("_sma")), "sd20": F.when(i >= p.bands - 1, F.col("_sd")),
        "change": F.coalesce(F.col("c") - F.col("_pc"), F.lit(0.0)),
        "gain": F.col("_gain"), "loss": F.col("_loss"), "pdm": F.col("_pdm"), "ndm": F.col("_ndm"),
    }

    df = S.with_blocks(df, block, pos="_k")
    df = S.with_halo(df, [*keys, "c", "h", "l"], block, halo)
    if halo_rows is not None:
        df = df.unionByName(halo_rows.withColumn(S.HALO_FLAG, F.lit(True)),
                            allowMissingColumns=True)
    w = S.block_window(keys)
    band = w.rowsBetween(-(p.bands - 1), 0)
    df = df.withColumns({
        "_pc": F.lag("c").over(w), "_ph": F.lag("h").over(w), "_pl": F.lag("l").over(w),
        "_sma": F.avg("c").over(band), "_sd": F.stddev_samp("c").over(band),
    }).where(~F.col(S.HALO_FLAG)).drop(S.HALO_FLAG)

    change = F.coalesce(F.col("c") - F.col("_pc"), F.lit(0.0))
    up = F.col("h") - F.col("_ph")
    dn = F.col("_pl") - F.col("l")
    df = df.withColumns({
        "TR": F.when(F.col("_pc").isNotNull(),
                     F.greatest(F.col("h") - F.col("l"), F.abs(F.col("h") - F.col("_pc")),
                                F.abs(F.col("l") - F.col("_pc")))),
        "_gain": F.when(change > 0.0, change).otherwise(F.lit(0.0)),
        "_loss": F.when(change < 0.0, -change).otherwise(F.lit(0.0)),
        "_pdm": F.when((up > 0.0) & (up > dn), up).otherwise(F.lit(0.0)),
        "_ndm": F.when((dn > 0.0) & (dn > up), dn).otherwise(F.lit(0.0)),
    })
    # A series' seed bars lie in its first block, so running sums from its start take each bar once.
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumns({
        "_tr_seed": F.sum(F.when(i.between(1, n), F.col("TR"))).over(running),
        "_pdm_seed": F.sum(F.when(i <= n, F.col("_pdm"))).over(running),
        "_ndm_seed": F.sum(F.when(i <= n, F.col("_ndm"))).over(running),
    })

    def wilder_term(x: str, seed: str) -> Column:
        return (F.when(i < n, F.lit(0.0)).when(i == n, F.coalesce(F.col(seed), F.lit(0.0)))
                .otherwise(F.coalesce(F.col(x), F.lit(0.0))))

    level1 = [
        S.Recurrence("_y_ema12", p.ema_decay(p.fast), _ema_term(F.col("c"), p.ema_decay(p.fast), 0)),
        S.Recurrence("_y_ema26", p.ema_decay(p.slow), _ema_term(F.col("c"), p.ema_decay(p.slow), 0)),
        S.Recurrence("_y_gain", p.rsi_decay, F.col("_gain")),
        S.Recurrence("_y_loss", p.rsi_decay, F.col("_loss")),
        S.Recurrence("_y_atr", p.ema_decay(p.atr_span),
                     _ema_term(F.coalesce(F.col("TR"), F.lit(0.0)), p.ema_decay(p.atr_span), 1)),
        S.Recurrence("_y_tr14", p.wilder_decay, wilder_term("TR", "_tr_seed")),
        S.Recurrence("_y_pdmi14", p.wilder_decay, wilder_term("_pdm", "_pdm_seed")),
        S.Recurrence("_y_ndmi14", p.wilder_decay, wilder_term("_ndm", "_ndm_seed")),
    ]
    df = _solve(df, keys, level1, block, initial, wanted)

    # Weight-normalised means: divide by sum_{k<=i} d^k = (1 - d^(i+1)) / (1 - d).
    dr = p.rsi_decay
    weight = (F.lit(1.0) - F.pow(F.lit(dr), (i + 1).cast("double"))) / F.lit(1.0 - dr)
    ready = i >= (p.rsi_period - 1)
    avg_gain = F.when(ready, F.col("_y_gain") / weight)
    avg_loss = F.when(ready, F.col("_y_loss") / weight)
    df = df.withColumns({"avg_gain": avg_gain, "avg_loss": avg_loss})
    rsi = F.when(ready, F.lit(100.0) * ratio(F.col("avg_gain"), F.col("avg_gain") + F.col("avg_loss")))
    df = df.withColumns({
        "EMA12": r3(_settled("_y_ema12")),
        "EMA26": r3(_settled("_y_ema26")),
        "RSI": rsi,
        "BBandBasis": F.when(i >= p.bands - 1, F.col("_sma")),
        "ATR": F.when(i >= 1, F.col("_y_atr")),
        "TR14": F.when(i >= n, F.col("_y_tr14")),
        "PDMI14": F.when(i < n, F.col("_pdm")).otherwise(F.col("_y_pdmi14")),
        "NDMI14": F.when(i < n, F.col("_ndm")).otherwise(F.col("_y_ndmi14")),
    })
    sd = F.when(i >= p.bands - 1, F.col("_sd"))
    df = df.withColumns({
        "MACD": F.col("EMA12") - F.col("EMA26"),
        "BBandUp": F.col("BBandBasis") + F.lit(p.band_width) * sd,
        "BBandDown": F.col("BBandBasis") - F.lit(p.band_width) * sd,
        "RSIOVERLINE": (F.when(F.col("RSI") <= p.rsi_low, F.lit(1.0))
                        .when(F.col("RSI") >= p.rsi_high, F.lit(2.0))
                        .otherwise(F.lit(0.0))),
        "PDI14": ratio(F.col("PDMI14"), F.col("TR14")) * F.lit(100.0),
        "NDI14": ratio(F.col("NDMI14"), F.col("TR14")) * F.lit(100.0),
    })
    df = df.withColumns({
        "DI14Diff": F.abs(F.col("PDI14") - F.col("NDI14")),
        "DI14Sum": F.col("PDI14") + F.col("NDI14"),
    })
    df = df.withColumn("DX", ratio(F.col("DI14Diff"), F.col("DI14Sum")) * F.lit(100.0))

    # ADX: seed at 2n-1 from DX over n..2n (look-ahead) or n..2n-1 (causal).
    start = 2 * n - 1
    if p.adx_seed == LOOKAHEAD:
        ahead = w.rowsBetween(Window.unboundedPreceding, 1)
        seed = F.when(F.max(S.POS).over(ahead) > i, F.avg(F.when(i.between(n, 2 * n), F.col("DX"))).over(ahead))
    elif p.adx_seed == CAUSAL:
        seed = F.avg(F.when(i.between(n, start), F.col("DX"))).over(running)
    else:
        raise ValueError(f"unknown ADX seed {p.adx_seed!r}")
    df = df.withColumn("_adx_seed", F.when(i == start, seed))
    bad = (F.when((i == start) & F.col("_adx_seed").isNull(), i)
           .when((i > start) & F.col("DX").isNull(), i))
    marks = {}
    if "_y_adx" in wanted:
        marks["mark"] = bad
        if initial is not None:
            # A continued series whose ADX has already stopped stays NULL.
            marks["marks"] = initial.select(*keys, F.when(F.col("_y_adx").isNull() & (F.col("_n0") > start),
                                                          F.lit(-1).cast("long")).alias("_mark"))
    level2 = [
        S.Recurrence("_y_sig9", p.ema_decay(p.signal),
                     _ema_term(F.col("MACD"), p.ema_decay(p.signal), 0)),
        S.Recurrence("_y_adx", p.wilder_decay,
                     F.when(i < start, F.lit(0.0))
                     .when(i == start, F.coalesce(F.col("_adx_seed"), F.lit(0.0)))
                     .otherwise(F.coalesce(F.col("DX"), F.lit(0.0)) / F.lit(float(n)))),
    ]
    df = _solve(df, keys, level2, block, initial, wanted, **marks)
    stopped = F.col("_mark") if marks else F.lit(None).cast("long")
    adx_ok = (i >= start) & (stopped.isNull() | (i < stopped))
    df = df.withColumns({
        "Sig9": r3(_settled("_y_sig9")),
        "ADX": F.when(adx_ok, F.col("_y_adx")),
    })
    df = df.withColumns({
        "Diff": F.col("MACD") - F.col("Sig9"),
        "_y_adx": F.when(adx_ok, F.col("_y_adx")),
    })
    return df.select(*[named[c].alias(c) if c in named else F.col(c) for c in columns])
