"""Column-level helpers shared by the operators."""

from tickframe.functions.scalar import is_finite, r3, ratio, utc_date

__all__ = ["is_finite", "r3", "ratio", "utc_date"]
