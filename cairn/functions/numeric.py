"""Numeric Column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative longs."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def ratio_half_up(num: Column | str, den: Column | str, factor: int = 1, scale: int = 2) -> Column:
    """``num * factor / den`` rounded half up (away from zero) to ``scale`` places, exactly.

    Both inputs are integers. The rounding is done in integer arithmetic, so
    no binary floating point error can move a value across a half. Returns a
    decimal(38, scale); NULL when ``den`` is 0 or NULL.
    """
    n = _col(num).cast("bigint") * F.lit(factor * 10**scale)
    d = _col(den).cast("bigint")
    negative = (n < 0) != (d < 0)
    magnitude = _floor_div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    scaled = F.when(d != 0, F.when(negative, -magnitude).otherwise(magnitude))
    return (scaled.cast("decimal(38,0)") / F.lit(10**scale)).cast(f"decimal(38,{scale})")


def round_half_up(x: Column | str, scale: int = 2) -> Column:
    """Round half up (away from zero) on the value's shortest decimal text."""
    return F.round(_col(x), scale)


def round_half_even(x: Column | str, scale: int = 0) -> Column:
    """Banker's rounding, as pandas and NumPy round."""
    return F.bround(_col(x), scale)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_values(x: Column | str, mode: str = "half_up", scale: int = 0) -> Column:
    """floor, ceil, half_up (SQL) or half_even (NumPy and pandas) rounding."""
    c = _col(x)
    if mode == "floor":
        return F.floor(c * 10**scale) / 10**scale if scale else F.floor(c)
    if mode == "ceil":
        return F.ceil(c * 10**scale) / 10**scale if scale else F.ceil(c)
    if mode == "half_even":
        return F.bround(c, scale)
    return F.round(c, scale)


def affine(x: Column | str, divisor: float = 1.0, offset: float = 0.0) -> Column:
    """x / divisor + offset, e.g. rings + 1.5 or age / 100."""
    return _col(x) / divisor + offset


def coerce_numeric(x: Column | str, dtype: str = "double") -> Column:
    """Cast text to a number; unreadable text such as '?' gives NULL."""
    return _col(x).try_cast(dtype)
