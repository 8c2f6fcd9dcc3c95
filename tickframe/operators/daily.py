"""Daily open/close figures of the remote daily service, and their check
against figures derived from stored bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPLY_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()), T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()), T.StructField("volume", T.LongType()),
])
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def normalise_symbol(sym: Column) -> Column:
    """Symbols as requested may be padded or lower case."""
    return F.upper(F.trim(sym))


def parsed_replies(responses: DataFrame) -> DataFrame:
    # as the only element of an array, a body with text after its object is invalid
    whole = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), T.ArrayType(REPLY_SCHEMA), JSON_OPTIONS)
    reply = F.when(F.size(whole) == 1, F.get(whole, F.lit(0)))
    return (responses.withColumn("_r", reply)
            .withColumn("_counts", (F.col("http_status") == 200)
                        & F.coalesce(F.col("_r.status") == F.lit("OK"), F.lit(False))))


def daily_summary(responses: DataFrame) -> DataFrame:
    """One row per (sym, date): the counting reply with the largest request id.

    A reply counts when its status is 200 and its body is a JSON object with
    status "OK"; fields that are absent, null or not numbers are NULL.
    """
    p = parsed_replies(responses).where(F.col("_counts"))
    best = F.max_by(F.struct(
        F.col("_r.open").alias("open"), F.col("_r.high").alias("high"),
        F.col("_r.low").alias("low"), F.col("_r.close").alias("close"),
        F.col("_r.volume").alias("volume"), F.col("request_id")), F.col("request_id"))
    return (p.groupBy(normalise_symbol(F.col("sym")).alias("sym"), F.col("day").alias("date"))
            .agg(best.alias("_b"))
            .select("sym", "date", "_b.open", "_b.high", "_b.low", "_b.close",
                    "_b.volume", "_b.request_id"))


def quarantined_replies(responses: DataFrame) -> DataFrame:
    """Replies that do not count, kept with their status and body."""
    return (parsed_replies(responses).where(~F.col("_counts"))
            .select("request_id", "requested_at", "sym", "day", "http_status", "body"))


def lookup(responses: DataFrame, symbol: str, date: str | dt.date) -> DataFrame:
    """Open and close of one symbol and date; the date filter reaches the scan."""
    day = dt.date.fromisoformat(date) if isinstance(date, str) else date
    want = symbol.strip().upper()
    rows = responses.where((F.col("day") == F.lit(day))
                           & (normalise_symbol(F.col("sym")) == F.lit(want)))
    return daily_summary(rows).select("sym", "date", "open", "close")


def reconcile(bar_daily: DataFrame, service: DataFrame) -> DataFrame:
    """Full outer comparison of bar-derived and service daily figures."""
    b = bar_daily.select("sym", "date", F.col("open").alias("bar_open"),
                         F.col("close").alias("bar_close"), F.lit(True).alias("_b"))
    s = service.select("sym", "date", F.col("open").alias("service_open"),
                       F.col("close").alias("service_close"), F.lit(True).alias("_s"))
    j = b.join(s, ["sym", "date"], "full_outer")
    side = (F.when(F.col("_b") & F.col("_s"), F.lit("both"))
            .when(F.col("_b"), F.lit("bars_only")).otherwise(F.lit("service_only")))
    return j.select(
        "sym", "date", "bar_open", "bar_close", "service_open", "service_close",
        (F.col("service_open") - F.col("bar_open")).alias("open_diff"),
        (F.col("service_close") - F.col("bar_close")).alias("close_diff"),
        side.alias("side"))
