"""Distributions and statistics: the tables behind histograms, summaries and fitted curves.

Every operator takes a DataFrame of values (optionally faceted by ``by``
columns) and returns the numbers a chart or a report would show.  Per-facet
statistics are aggregated first; the small per-facet tables are then joined
back, so no facet's values are ever gathered in one place except where an
exact percentile needs them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tracklens.functions.distributions import normal_cdf, t_quantile
from tracklens.functions.joins import bounded_broadcast
from tracklens.functions.ranking import global_rank, running_total
from tracklens.session import materialize


def _beside(rows: DataFrame, facets: DataFrame, by: tuple[str, ...], how: str = "inner") -> DataFrame:
    """Rows with their facet's values; a null facet is a facet too, and no facet column means one row for all."""
    if not by:
        return rows.join(F.broadcast(facets), how=how)
    facets = facets.withColumnsRenamed({c: f"_facet{i}" for i, c in enumerate(by)})
    same = [F.col(c).eqNullSafe(F.col(f"_facet{i}")) for i, c in enumerate(by)]
    return rows.join(bounded_broadcast(facets), same, how).drop(*[f"_facet{i}" for i in range(len(by))])


def histogram_width(df: DataFrame, col: str, width: float, origin: float = 0.0, closed: str = "left",
                    by: tuple[str, ...] = (), min_rows: int = 0) -> DataFrame:
    """Fixed-width bins per facet, with the facet's size.

    ``closed='left'`` bins are ``[origin + w*b, origin + w*(b+1))``;
    ``closed='right'`` bins are ``(.., ..]``.  Facets with fewer than
    ``min_rows`` values are skipped.
    """
    x = (F.col(col) - F.lit(origin)) / F.lit(width)
    bin_ = F.floor(x) if closed == "left" else F.ceil(x) - 1
    binned = df.where(F.col(col).isNotNull()).select(*by, bin_.cast("bigint").alias("bin"))
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("rows"))
    sizes = binned.groupBy(*by).agg(F.count(F.lit(1)).alias("facet_rows")) if by else binned.agg(
        F.count(F.lit(1)).alias("facet_rows"))
    out = _beside(counts, sizes, by)
    if min_rows:
        out = out.where(F.col("facet_rows") >= min_rows)
    return out.select(*by, "bin", (F.lit(origin) + F.col("bin") * F.lit(width)).alias("bin_start"), "rows",
                      "facet_rows")


def _equal_bins(df: DataFrame, col: str, bins, by: tuple[str, ...]) -> DataFrame:
    """Assign values to equal-width bins 1..bins over each facet's [min, max]; the maximum lands in the last bin.

    ``bins`` is a count, or a function of the facet's ``_min`` and ``_max``
    columns giving one.
    """
    vals = df.where(F.col(col).isNotNull())
    aggs = [F.min(col).alias("_min"), F.max(col).alias("_max"), F.avg(col).alias("mean"),
            F.count(F.lit(1)).alias("n")]
    stats = vals.groupBy(*by).agg(*aggs) if by else vals.agg(*aggs)
    count = bins(F.col("_min"), F.col("_max")) if callable(bins) else F.lit(bins)
    stats = stats.withColumn("bins", count.cast("int"))
    stats = stats.withColumn("_w", (F.col("_max") - F.col("_min")) / F.col("bins"))
    joined = _beside(vals, stats, by)
    raw = F.floor((F.col(col) - F.col("_min")) / F.col("_w")) + 1
    bin_ = F.when(F.col("_w") == 0, F.lit(1)).otherwise(F.least(raw, F.col("bins")))
    return joined.withColumn("bin", bin_.cast("int"))


def _bin_bounds() -> list[Column]:
    lower = F.col("_min") + (F.col("bin") - 1) * F.col("_w")
    upper = F.when(F.col("_w") == 0, F.col("_max")).otherwise(F.col("_min") + F.col("bin") * F.col("_w"))
    return [lower.alias("lower"), upper.alias("upper")]


def histogram_bins(df: DataFrame, col: str, bins: int = 30, by: tuple[str, ...] = ()) -> DataFrame:
    """``bins`` equal bins from min to max per facet, with rows per bin and the facet's mean and size."""
    binned = _equal_bins(df, col, bins, by)
    keys = [*by, "bin", "_min", "_max", "_w", "mean", "n"]
    counted = binned.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(*by, "bin", *_bin_bounds(), "rows", "mean", "n")


def histogram_adaptive(df: DataFrame, col: str, divisor: float = 1.0, max_bins: int = 30,
                       by: tuple[str, ...] = ()) -> DataFrame:
    """Bins whose count follows the value range: ``int(max - min) + 1`` (divided by ``divisor``), 1..max_bins.

    Values above ``max_bins`` are capped at ``max_bins`` first.
    """
    capped = df.withColumn(col, F.least(F.col(col), F.lit(float(max_bins))))

    def count(lo: Column, hi: Column) -> Column:
        n = F.floor(((hi - lo).cast("bigint") + 1) / F.lit(divisor))
        return F.greatest(F.least(n, F.lit(max_bins)), F.lit(1))

    binned = _equal_bins(capped, col, count, by)
    counted = binned.groupBy(*by, "bin", "_min", "_max", "_w", "bins").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(*by, "bin", *_bin_bounds(), "rows", F.col("bins").cast("int").alias("bins"))


def exact_quantiles(df: DataFrame, col: str, probs: tuple[float, ...], by: tuple[str, ...] = ()) -> DataFrame:
    """Exact, linearly interpolated percentiles of ``col`` per facet, without gathering a facet's values.

    The value at probability ``p`` lies at 0-based position ``(n - 1) * p`` of
    the sorted values, between the ranks ``floor`` and ``ceil`` of it.  Values
    are counted first, so a value that fills half of a facet is one row; the
    running totals of those counts say which value stands at a rank.  Returns
    ``by`` and one column ``q0``, ``q1``, ... per probability; facets without
    values are absent.
    """
    g = list(by)
    counts = df.where(F.col(col).isNotNull()).groupBy(*g, F.col(col).cast("double").alias("_x")).agg(
        F.count(F.lit(1)).alias("_c"))
    upto = running_total(counts, F.col("_c"), ["_x"], g, alias="_upto")
    upto = materialize(upto)
    placed = _beside(upto, upto.groupBy(*g).agg(F.max("_upto").alias("_n")), by)

    def at(rank: Column) -> Column:
        """The value that covers a 1-based rank."""
        return F.max(F.when((F.col("_upto") >= rank) & (F.col("_upto") - F.col("_c") < rank), F.col("_x")))

    pos = [(F.col("_n") - 1) * F.lit(p) for p in probs]
    ends = [e for i, p in enumerate(pos) for e in (at(F.floor(p) + 1).alias(f"_lo{i}"), at(F.ceil(p) + 1).alias(f"_hi{i}"))]
    picked = placed.groupBy(*g, "_n").agg(*ends)
    return picked.select(*g, *[
        (F.col(f"_lo{i}") + (p - F.floor(p)) * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q{i}")
        for i, p in enumerate(pos)
    ])


def describe(df: DataFrame, col: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per facet (exact percentiles).

    Moments come from one partial aggregation; quartiles from ``exact_quantiles``,
    so a facet with most of the rows is still spread over many tasks.
    """
    x = F.col(col).cast("double")
    aggs = [F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
            F.max(x).alias("max")]
    moments = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    quarts = exact_quantiles(df, col, (0.25, 0.5, 0.75), by)
    return _beside(moments, quarts, by, "left").select(*by, "count", "mean", "std", "min", F.col("q0").alias("q25"), F.col("q1").alias("median"),
                         F.col("q2").alias("q75"), "max")


def approx_quantiles(df: DataFrame, col: str, probs: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9),
                     by: tuple[str, ...] = (), accuracy: int = 10_000) -> DataFrame:
    """Exact counts and approximate percentiles per facet, in bounded memory per group.

    Each percentile is an observed value whose rank is within ``n / accuracy``
    of the exact rank.
    """
    x = F.col(col).cast("double")
    aggs = [F.count(x).alias("n"), F.percentile_approx(x, list(probs), accuracy).alias("_q")]
    out = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    names = [f"p{round(p * 100):02d}" for p in probs]
    return out.select(*by, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


@pandas_udf(T.DoubleType())
def _t_quantiles(p: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([t_quantile(float(a), float(b)) if b and b > 0 else float("nan") for a, b in zip(p, dof)])


def mean_confidence_interval(df: DataFrame, col: str, confidence: float = 0.95, by: tuple[str, ...] = ()) -> DataFrame:
    """Mean with a two-sided Student t interval per facet; null interval for fewer than two values.

    The t quantile is evaluated once per aggregated facet row, never per value.
    """
    x = F.col(col).cast("double")
    aggs = [F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std")]
    out = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    t = _t_quantiles(F.lit((1.0 + confidence) / 2.0), (F.col("n") - 1).cast("double"))
    half = F.when(F.col("n") >= 2, t * F.col("std") / F.sqrt(F.col("n")))
    out = out.withColumn("std", F.when(F.col("n") >= 2, F.col("std"))).withColumn("half_width", half)
    return out.select(*by, "n", "mean", "std", "half_width", (F.col("mean") - F.col("half_width")).alias("lower"),
                      (F.col("mean") + F.col("half_width")).alias("upper"))


# The measure at least doubles with every row after the first gap.  The smallest gap that a double can hold is
# 2**-1074 and the largest double is below 2**1024, so it has left the range before this many rows.
DOUBLINGS = 1074 + 1024 + 2


def gap_curve(df: DataFrame, col: str, who: str) -> DataFrame:
    """Sorted values with the gap to the previous one, its running sum and the doubling running measure.

    The measure follows ``d_i = gap_i + S_(i-1)``, ``S_i = S_(i-1) + d_i``.  It
    is 0 up to the first gap and null once it leaves the double range, which
    takes at most ``DOUBLINGS`` rows; only those are folded in order.  Rows
    without a value are left out.
    """
    vals = df.where(F.col(col).isNotNull()).select(who, F.col(col).cast("double").alias("value"))
    ranked = materialize(global_rank(vals, "value", [who], alias="position"))
    before = ranked.select((F.col("position") + 1).alias("position"), F.col("value").alias("_before"))
    gaps = materialize(ranked.join(before, "position", "left").withColumn(
        "gap", F.coalesce(F.col("value") - F.col("_before"), F.lit(0.0))))
    ends = gaps.agg(F.min("value").alias("_least"), F.min(F.when(F.col("gap") > 0, F.col("position"))).alias("_first"))
    placed = gaps.join(F.broadcast(ends))
    growing = placed.where(F.col("position").between(F.col("_first"), F.col("_first") + DOUBLINGS)).agg(
        F.sort_array(F.collect_list(F.struct("position", "gap"))).alias("a"))
    sums = F.aggregate(
        "a",
        F.struct(F.lit(0.0).alias("s"), F.array().cast("array<struct<position:bigint,s:double>>").alias("out")),
        _doubled,
    )
    measures = growing.select(F.inline(sums["out"])).select("position", F.col("s").alias("_s"))
    measure = F.when(F.col("_first").isNull() | (F.col("position") < F.col("_first")), F.lit(0.0)).when(
        F.col("_s") < F.lit(float("inf")), F.col("_s"))
    return placed.join(F.broadcast(measures), "position", "left").select(
        who, "position", "value", "gap", (F.col("value") - F.col("_least")).alias("cum_gap"), measure.alias("measure"))


def _doubled(acc: Column, e: Column) -> Column:
    s = acc["s"] + (e["gap"] + acc["s"])
    return F.struct(s.alias("s"), F.array_append(acc["out"], F.struct(e["position"].alias("position"), s.alias("s"))).alias("out"))


def pareto_fit(df: DataFrame, col: str) -> DataFrame:
    """Pareto scale (the mode, smallest on ties) and shape ``1 / (mean(ln x) - ln scale)`` of positive values.

    Values are first counted per distinct value (a partial aggregation spread
    by value), then one aggregation over those counts gives the size, the mean
    log and the most frequent value, so no task holds every distinct value.
    """
    vals = df.where(F.col(col) > 0).select(F.col(col).cast("double").alias("x"))
    counts = vals.groupBy("x").agg(F.count(F.lit(1)).alias("_c"))
    fit = counts.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).alias("n"),
        F.min_by("x", F.struct((-F.col("_c")).alias("c"), F.col("x").alias("x"))).alias("scale"),
        (F.sum(F.col("_c") * F.log("x")) / F.sum("_c")).alias("_ml"),
    )
    shape = F.try_divide(F.lit(1.0), F.col("_ml") - F.log("scale"))
    return fit.select("n", "scale", F.when(F.col("_ml") != F.log("scale"), shape).alias("shape"))


def exponential_qq(df: DataFrame, col: str, key: str) -> DataFrame:
    """Sorted values against exponential quantiles (Filliben positions), with the line fit and correlation.

    Positions: ``m_n = 0.5^(1/n)``, ``m_1 = 1 - m_n``, otherwise
    ``(i - 0.3175) / (n + 0.365)``; quantile ``-ln(1 - m)``.  Ranks come from
    range-partitioned windows, so no single task holds all values.
    """
    vals = materialize(df.where(F.col(col).isNotNull()).select(key, F.col(col).cast("double").alias("value")))
    ranked = global_rank(vals, "value", [key])
    n = vals.agg(F.count(F.lit(1)).alias("_n"))
    ranked = ranked.join(F.broadcast(n))
    last = F.pow(F.lit(0.5), F.lit(1.0) / F.col("_n"))
    m = (F.when(F.col("rank") == F.col("_n"), last)
         .when(F.col("rank") == 1, F.lit(1.0) - last)
         .otherwise((F.col("rank") - 0.3175) / (F.col("_n") + 0.365)))
    pts = ranked.withColumn("quantile", -F.log(F.lit(1.0) - m))
    fit = pts.agg(
        F.regr_slope("value", "quantile").alias("slope"),
        F.regr_intercept("value", "quantile").alias("intercept"),
        F.corr("value", "quantile").alias("r"),
    )
    return pts.join(F.broadcast(fit)).select("rank", key, "value", "quantile", "slope", "intercept", "r")


Density = Callable[[Column], Column]


def pareto_density(shape: float, scale: float) -> Density:
    """``a * xm^a / x^(a+1)``, 0 below ``xm``."""
    return lambda x: F.when(x < scale, F.lit(0.0)).otherwise(F.lit(shape * scale**shape) / F.pow(x, F.lit(shape + 1)))


def exponential_density(mean: float) -> Density:
    """``exp(-x / mean) / mean``, 0 below zero."""
    return lambda x: F.when(x < 0, F.lit(0.0)).otherwise(F.exp(-x / F.lit(mean)) / F.lit(mean))


def lognormal_density(mu: float, sigma: float) -> Density:
    """The density of a value whose logarithm is normal, 0 up to zero."""
    return lambda x: F.when(x <= 0, F.lit(0.0)).otherwise(
        F.exp(-F.pow((F.log(x) - mu) / sigma, F.lit(2.0)) / 2) / (x * (sigma * math.sqrt(2 * math.pi))))


def density_overlay(df: DataFrame, col: str, density: Density | None, bins: int = 100) -> DataFrame:
    """A histogram of ``bins`` equal bins (empty bins as 0) beside a density scaled to the tallest bin.

    The density is taken at each bin's centre; without one the curve is null.
    """
    hist = histogram_bins(df, col, bins)
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    bounds = df.where(F.col(col).isNotNull()).agg(F.min(col).alias("_min"), F.max(col).alias("_max"))
    bounds = bounds.withColumn("_w", (F.col("_max") - F.col("_min")) / bins)
    full = grid.crossJoin(F.broadcast(bounds)).join(hist.select("bin", "rows"), "bin", "left")
    full = full.withColumn("rows", F.coalesce("rows", F.lit(0)).cast("bigint"))
    full = full.select("bin", *_bin_bounds(), "rows")
    if density is None:
        return full.withColumn("curve", F.lit(None).cast("double"))
    with_d = full.withColumn("_d", density((F.col("lower") + F.col("upper")) / 2))
    peak = with_d.agg(F.max("_d").alias("_pd"), F.max("rows").alias("_pr"))
    return with_d.join(F.broadcast(peak)).select(
        "bin", "lower", "upper", "rows",
        F.when(F.col("_pd") > 0, F.col("_d") * F.col("_pr") / F.col("_pd")).otherwise(F.lit(0.0)).alias("curve"),
    )


def lognormal_percentile(df: DataFrame, col: str, who: str, min_value: float = 0.5) -> DataFrame:
    """Maximum-likelihood lognormal fit to values above ``min_value``; each value's share below and above."""
    vals = df.where(F.col(col) > min_value).select(who, F.col(col).cast("double").alias("value"))
    fit = vals.agg(F.avg(F.log("value")).alias("mu"), F.stddev_pop(F.log("value")).alias("sigma"))
    z = (F.log("value") - F.col("mu")) / F.col("sigma")
    below = F.when(F.col("sigma") > 0, normal_cdf(z))
    out = vals.join(F.broadcast(fit)).withColumn("below", below)
    return out.select(who, "value", "mu", "sigma", "below", (F.lit(1.0) - F.col("below")).alias("above"))

