"""Column helpers with the numeric semantics the indicators need.

Spark's ``round`` rounds half away from zero and ``bround`` works on the
decimal value, while the indicator table rounds the binary double half to
even after scaling by 1000; ``rint`` on the scaled value does exactly that.
ANSI division raises on zero and NaN compares above every number, so ratios
use ``try_divide`` guarded to give NULL, and NaN never enters a table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def r3(x: Column) -> Column:
    """Round to 3 decimals, half to even on the scaled double."""
    return F.rint(x * F.lit(1000.0)) / F.lit(1000.0)


def ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is NULL or 0 (never NaN or infinite)."""
    return F.when(den != F.lit(0.0), F.try_divide(num, den))


def is_finite(x: Column) -> Column:
    """True for a non-NULL number that is neither NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC (the session zone is UTC)."""
    return F.to_date(ts)
