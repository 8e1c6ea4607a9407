"""Statistics over array columns, evaluated in the JVM with higher-order functions.

Used where a statistic needs the ordered values of a bounded group (an anchor's
look-back history, a row's trailing frame): mean, median, population std and the
OLS slope against the sample index, with the same conventions as NumPy
(``np.std`` is the population deviation, ``np.median`` averages the middle pair).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def arr_sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)


def arr_mean(a: Column) -> Column:
    return F.when(F.size(a) > 0, arr_sum(a) / F.size(a))


def arr_median(sorted_a: Column) -> Column:
    """Median of an already sorted array (null when empty)."""
    n = F.size(sorted_a)
    mid = F.floor(n / 2).cast("int")
    upper = F.get(sorted_a, mid)
    lower = F.get(sorted_a, mid - 1)
    return F.when(n == 0, F.lit(None).cast("double")) \
        .when(n % 2 == 1, upper) \
        .otherwise((lower + upper) / 2)


def arr_std_pop(a: Column, mean: Column) -> Column:
    """Population standard deviation given the mean; 0 for one value, null when empty."""
    n = F.size(a)
    ss = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.when(n == 0, F.lit(None).cast("double")).when(n == 1, F.lit(0.0)).otherwise(F.sqrt(ss / n))


def arr_std_samp(a: Column, mean: Column) -> Column:
    """Sample standard deviation given the mean; null for fewer than two values."""
    n = F.size(a)
    ss = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.when(n >= 2, F.sqrt(ss / (n - 1)))


def arr_index_slope(a: Column) -> Column:
    """OLS slope of the values against their index 0..n-1; 0 for fewer than two values."""
    n = F.size(a).cast("double")
    sy = arr_sum(a)
    sxy = F.aggregate(F.transform(a, lambda x, i: x * i), F.lit(0.0), lambda acc, x: acc + x)
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    return F.when(F.size(a) >= 2, (n * sxy - sx * sy) / (n * sxx - sx * sx)).otherwise(F.lit(0.0))


def tail(a: Column, k: int) -> Column:
    """The last ``k`` elements (all when shorter)."""
    return F.slice(a, F.greatest(F.size(a) - k + 1, F.lit(1)), k)
