"""tickframe: price bars and technical indicators on Spark.

Decode and validate bar feeds, build bars from trades, and compute the
indicator table (EMA, MACD, RSI, Bollinger bands, true range, ATR and the
directional movement family through ADX) for any number of symbols, over
stored history with DataFrame windows or incrementally with Structured
Streaming.
"""

__version__ = "0.4.0"
