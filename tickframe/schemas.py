"""Declared schemas of the bar, indicator, feed and state tables."""

from __future__ import annotations

from pyspark.sql import types as T

BAR_COLUMNS = ["s", "o", "h", "l", "c", "sym"]

# The 21 indicator columns, in the order of the stored indicator table.
INDICATOR_COLUMNS = [
    "EMA12", "EMA26", "MACD", "Sig9", "Diff", "RSI",
    "BBandUp", "BBandDown", "BBandBasis", "TR", "ATR", "RSIOVERLINE",
    "TR14", "PDMI14", "NDMI14", "PDI14", "NDI14", "DI14Diff", "DI14Sum", "DX", "ADX",
]
INDICATOR_TABLE_COLUMNS = BAR_COLUMNS + INDICATOR_COLUMNS

# The compact table leaves out the true range and the three Wilder sums.
COMPACT_DROPPED = ["TR", "TR14", "PDMI14", "NDMI14"]
COMPACT_TABLE_COLUMNS = [c for c in INDICATOR_TABLE_COLUMNS if c not in COMPACT_DROPPED]


def _fields(names_types):
    return T.StructType([T.StructField(n, t, True) for n, t in names_types])


BAR_SCHEMA = _fields([
    ("s", T.TimestampType()), ("o", T.DoubleType()), ("h", T.DoubleType()),
    ("l", T.DoubleType()), ("c", T.DoubleType()), ("sym", T.StringType()),
])

RAW_BAR_SCHEMA = _fields(list((f.name, f.dataType) for f in BAR_SCHEMA.fields) + [
    ("batch_id", T.LongType()), ("landed_at", T.TimestampType()),
])

INDICATOR_SCHEMA = _fields(
    [(f.name, f.dataType) for f in BAR_SCHEMA.fields]
    + [(name, T.DoubleType()) for name in INDICATOR_COLUMNS]
)

# Rows that the feed ingest appends: a bar plus where it came from.
FEED_BAR_SCHEMA = _fields([(f.name, f.dataType) for f in BAR_SCHEMA.fields] + [
    ("conn_id", T.LongType()), ("seq", T.LongType()), ("received_at", T.TimestampType()),
])

DAILY_SUMMARY_SCHEMA = _fields([
    ("sym", T.StringType()), ("date", T.DateType()), ("open", T.DoubleType()),
    ("high", T.DoubleType()), ("low", T.DoubleType()), ("close", T.DoubleType()),
    ("volume", T.LongType()), ("request_id", T.LongType()),
])

# Per-symbol running values that let any indicator continue from the last bar.
STATE_SCHEMA = _fields([
    ("sym", T.StringType()), ("n_bars", T.LongType()), ("last_s", T.TimestampType()),
    ("last_h", T.DoubleType()), ("last_l", T.DoubleType()), ("last_c", T.DoubleType()),
    ("ema12", T.DoubleType()), ("ema26", T.DoubleType()), ("sig9", T.DoubleType()),
    ("avg_gain", T.DoubleType()), ("avg_loss", T.DoubleType()), ("atr", T.DoubleType()),
    ("tr14", T.DoubleType()), ("pdmi14", T.DoubleType()), ("ndmi14", T.DoubleType()),
    ("adx", T.DoubleType()), ("last_closes", T.ArrayType(T.DoubleType())),
])


def ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, in schema order."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
