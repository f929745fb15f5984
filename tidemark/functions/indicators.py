"""Indicator expressions of the detector, as plain JVM-side Column functions.

Definitions for a window holding the non-NULL prices x1..xn in time order:

* EWMA: ``e_1 = x1``, ``e_i = alpha * x_i + (1 - alpha) * e_(i-1)``.
* z-score of the latest price: ``(latest - mean) / sd`` with the sample
  deviation; NULL when ``sd`` is NULL or 0, or the latest price is NULL.
* Bollinger bands: ``mean +/- k * sd`` (centred on the simple mean).
* z flag: ``abs(z) > threshold``; band flag: the latest price strictly outside
  bands that have width (``upper > lower``), NULL when an input is NULL.

A point inside its own sample of n values has ``abs(z) <= (n - 1) / sqrt(n)``,
so windows of five or fewer prices can never pass a threshold of 2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ewma_of_array(prices: Column, alpha: float = 0.3) -> Column:
    """EWMA of an ordered array of doubles; NULL for a NULL or empty array."""
    a = float(alpha)
    b = 1.0 - a
    return F.aggregate(
        prices, F.lit(None).cast("double"),
        lambda e, x: F.when(e.isNull(), x).otherwise(x * F.lit(a) + e * F.lit(b)))


def z_score(price: Column, mean: Column, sd: Column) -> Column:
    return F.when(sd != 0, F.try_divide(price - mean, sd))


def upper_band(mean: Column, sd: Column, k: float = 2.0) -> Column:
    return mean + F.lit(float(k)) * sd


def lower_band(mean: Column, sd: Column, k: float = 2.0) -> Column:
    return mean - F.lit(float(k)) * sd


def z_flag(z: Column, threshold: float = 2.0) -> Column:
    return F.abs(z) > F.lit(float(threshold))


def band_flag(price: Column, lower: Column, upper: Column) -> Column:
    known = price.isNotNull() & lower.isNotNull() & upper.isNotNull()
    return F.when(known, (upper > lower) & ((price > upper) | (price < lower)))


def median_of(values: Column) -> Column:
    """Median of an array without NULLs, the mean of the middle two if it has an
    even number of values; NULL for an empty one."""
    ordered, n = F.sort_array(values), F.size(values)
    middle = lambda i: F.get(ordered, F.floor(i).cast("int"))
    return (middle((n - 1) / 2) + middle(n / 2)) / 2
