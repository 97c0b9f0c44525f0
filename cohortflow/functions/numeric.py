"""Exact arithmetic helpers.

Measurements are summed as whole micro-units (``long``), which makes hourly
totals and means independent of row order and partitioning.  Ratios are the
exact quotient of those integers, rounded half away from zero in decimal
arithmetic, so a true tie such as 201 / 200 gives 1.01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICRO = 1_000_000
#: Stands for an infinite total, and for one too large to be a measurement.
INFINITE = 1 << 62

# Integers up to 10**20 keep 18 decimal places in the quotient of two decimal(20, 0) values.
_EXACT_INT = "decimal(20,0)"


def positive(x: Column) -> Column:
    """``x > 0`` where NaN is not positive (Spark orders NaN above every number)."""
    return (x > 0) & ~F.isnan(x)


def to_micros(x: Column) -> Column:
    """A measurement as a whole number of micro-units; INFINITE where there are too many to count."""
    micros = F.round(x * F.lit(float(MICRO)))
    return F.when(micros >= float(INFINITE), F.lit(INFINITE)).otherwise(F.when(micros < float(INFINITE), micros).cast("long"))


def sum_micros(micros: Column) -> Column:
    """Total of whole micro-units, infinite if one of them is."""
    finite = F.sum(F.when(micros < INFINITE, micros))
    return F.when(F.max(micros) >= INFINITE, F.lit(INFINITE)).otherwise(finite)


def from_micros(total: Column, count: Column | None = None) -> Column:
    """Micro-unit total (optionally divided by a count) as a correctly rounded double."""
    if count is None:
        return F.when(total >= INFINITE, F.lit(float("inf"))).otherwise(total.cast("double") / F.lit(float(MICRO)))
    return total.cast("double") / (count.cast("double") * F.lit(float(MICRO)))


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Exact quotient of two integer columns rounded half away from zero, as double.

    NULL when the denominator is 0 or NULL; infinite totals divide like infinite numbers.
    """
    num = numerator.cast(_EXACT_INT)
    den = denominator.cast(_EXACT_INT)
    exact = F.when(den != 0, F.round(num / den, places)).cast("double")
    endless = F.when(denominator >= INFINITE, F.lit(float("nan"))).when(denominator != 0, F.lit(float("inf")))
    return F.when(numerator >= INFINITE, endless).when(denominator >= INFINITE, F.lit(0.0)).otherwise(exact)
