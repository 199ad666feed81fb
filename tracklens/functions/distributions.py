"""Closed-form distribution functions: the normal CDF as a column expression and Student t quantiles.

Spark has no ``erf``.  The normal CDF uses the Abramowitz and Stegun rational
approximation 26.2.17, whose absolute error is below 7.5e-8.  Student t
quantiles are only needed for a handful of aggregated rows (one per group),
so they are computed in Python from its finite series
by bisection.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of Abramowitz and Stegun 26.2.17.
_P = 0.2316419
_B = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def normal_cdf(z: Column) -> Column:
    """Standard normal CDF of a column, accurate to 7.5e-8."""
    x = F.abs(z)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(_P) * x)
    poly = t * (F.lit(_B[0]) + t * (F.lit(_B[1]) + t * (F.lit(_B[2]) + t * (F.lit(_B[3]) + t * F.lit(_B[4])))))
    upper = F.exp(-x * x / 2.0) / math.sqrt(2.0 * math.pi) * poly
    return F.when(z >= 0, F.lit(1.0) - upper).otherwise(upper)


def t_cdf(t: float, df: int) -> float:
    """Student t CDF for a whole number of degrees of freedom, from its finite series in the angle atan(t / sqrt(df))."""
    angle = math.atan2(t, math.sqrt(df))
    cos2 = math.cos(angle) ** 2
    odd = df % 2
    term = math.cos(angle) if odd else 1.0
    total = term if df > 1 else 0.0
    for k in range(2 + odd, df - 1, 2):
        term *= cos2 * (k - 1) / k
        total += term
    inside = math.sin(angle) * total
    if odd:
        inside = 2.0 / math.pi * (angle + inside)
    return 0.5 + 0.5 * inside


def t_quantile(p: float, df: float) -> float:
    """Student t quantile: bisection on the series, or an expansion around the normal quantile for many degrees."""
    if not 0.0 < p < 1.0 or df < 1:
        return float("nan")
    if p == 0.5:
        return 0.0
    df = round(df)
    if df > 1000:
        z = NormalDist().inv_cdf(p)
        first = (z**3 + z) / 4
        second = (5 * z**5 + 16 * z**3 + 3 * z) / 96
        third = (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384
        return z + first / df + second / df**2 + third / df**3
    reach = 1.0
    while t_cdf(reach, df) < max(p, 1.0 - p):
        reach *= 2.0
    low, high = -reach, reach
    while high - low > 1e-13 * max(1.0, abs(low + high)):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if t_cdf(middle, df) < p else (low, middle)
    return (low + high) / 2
