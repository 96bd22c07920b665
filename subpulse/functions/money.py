"""Money arithmetic: rounding to cents and guarded division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_decimal(value: Column, precision: int = 12, scale: int = 2) -> Column:
    """Round a double half away from zero on its shortest decimal text.

    Spark casts a double to decimal through its decimal text and rounds
    half up, so ``1.005`` becomes ``1.01``. NaN, infinities and values too large
    for the type give NULL, so one bad row can't stop a run; such revenue shows
    up among the unconverted rows.
    """
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, value.try_cast(f"decimal({precision},{scale})"))


def to_cents(value: Column) -> Column:
    """A double amount as ``decimal(12,2)``."""
    return to_decimal(value, 12, 2)


def divide_or_null(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the divisor is NULL or zero."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def ratio_half_up(numerator: Column, denominator: Column, precision: int, scale: int) -> Column:
    """Exact ratio of two integers rounded half away from zero to ``scale`` places.

    Computed with integral division, ``(2 * 10^scale * |n| + |d|) div (2 * |d|)``,
    so no intermediate rounding can move a value across a half boundary.
    NULL when the divisor is NULL or zero.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    factor = F.lit(2 * 10**scale).cast("decimal(38,0)")
    units = F.call_function("div", F.abs(n) * factor + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    scaled = signed.cast(f"decimal(38,{scale})") / F.lit(10**scale).cast("decimal(38,0)")
    return F.when(d != 0, scaled.cast(f"decimal({precision},{scale})"))
