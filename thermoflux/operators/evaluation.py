"""Evaluation of core-temperature predictions.

Every function takes a score table with an actual column ``y``, a prediction column
``p`` and optional group columns, and returns a small table: one aggregation pass
per statistic family, with a map-side partial step. The error is ``e = p - y``.
Group rows and the overall row ('all') come from one grouping-sets aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflux.operators.quantiles import exact_quantiles

PERCENTILES = (0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)
PCT_NAMES = ("p10", "p25", "p50", "p75", "p90", "p95", "p99")
CLINICAL_TOLERANCES = (0.1, 0.2, 0.3, 0.5)
# Bands of measured core temperature (°C), right-closed: (lower, upper, name).
BANDS = (
    (35.0, 36.0, "<36"),
    (36.0, 36.5, "36-36.5"),
    (36.5, 37.0, "36.5-37"),
    (37.0, 37.5, "37-37.5"),
    (37.5, 38.0, "37.5-38"),
    (38.0, 42.0, ">38"),
)
HISTOGRAM_BINS = 50
DENSITY_POINTS = 200


def with_error(scores: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    return scores.withColumn("_e", F.col(p) - F.col(y)).withColumn("_ae", F.abs(F.col("_e")))


def _grouped(df: DataFrame, group: str | None):
    """Grouping sets (group) and () in one pass; the label column is ``group``."""
    if group is None:
        return df.withColumn("_g", F.lit("all")).groupBy("_g")
    return df.rollup(group)


def _label(group: str | None) -> Column:
    if group is None:
        return F.col("_g").alias("group")
    return F.when(F.grouping(group) == 1, F.lit("all")).otherwise(F.col(group).cast("string")).alias("group")


def _tagged(df: DataFrame, group: str | None) -> DataFrame:
    """Every row once for its own ``group`` and once for all rows."""
    if group is None:
        return df.withColumn("group", F.lit("all"))
    return df.withColumn("group", F.explode(F.array(F.lit("all"), F.col(group).cast("string"))))


def regression_metrics(scores: DataFrame, group: str | None = None, y: str = "y", p: str = "p") -> DataFrame:
    """n, mae, mse, rmse, r2, mape (%), explained variance per group and overall.

    r2 = 1 - sum(e^2) / sum((y - mean y)^2) and explained variance = 1 - var(e) / var(y)
    (population variances) are null when every y is equal.
    """
    df = with_error(scores, y, p)
    agg = _grouped(df, group).agg(
        _label(group),
        F.count(F.lit(1)).alias("n"),
        F.avg("_ae").alias("mae"),
        F.avg(F.col("_e") * F.col("_e")).alias("mse"),
        F.var_pop(F.col(y)).alias("_vy"),
        F.var_pop("_e").alias("_ve"),
        (100.0 * F.avg(F.col("_ae") / F.abs(F.col(y)))).alias("mape"))
    return agg.select(
        "group", F.col("n").cast("long"), "mae", "mse", F.sqrt("mse").alias("rmse"),
        F.when(F.col("_vy") > 0, 1 - F.col("mse") / F.col("_vy")).alias("r2"),
        "mape",
        F.when(F.col("_vy") > 0, 1 - F.col("_ve") / F.col("_vy")).alias("explained_variance"))


def error_distribution(scores: DataFrame, group: str | None = None, y: str = "y", p: str = "p") -> DataFrame:
    """Signed mean and population std of e; min, max and exact linear percentiles of |e|."""
    df = with_error(scores, y, p)
    agg = _grouped(df, group).agg(
        _label(group),
        F.avg("_e").alias("error_mean"), F.stddev_pop("_e").alias("error_std"),
        F.min("_ae").alias("abs_min"), F.max("_ae").alias("abs_max"))
    found = exact_quantiles(_tagged(df, group), "group", "_ae", PERCENTILES).withColumnRenamed("group", "_of")
    return agg.join(found, F.col("group").eqNullSafe(F.col("_of")), "left").select(
        "group", "error_mean", "error_std", "abs_min", "abs_max", *[F.col("quantiles")[i].alias(n) for i, n in enumerate(PCT_NAMES)])


def approx_error_percentiles(scores: DataFrame, group: str | None = None, y: str = "y", p: str = "p",
                             accuracy: int = 10_000) -> DataFrame:
    """Percentiles of |e| from a mergeable sketch: relative rank error at most 1/accuracy.

    Each returned value is an observed |e| whose rank fraction is within the sketch's
    error of the requested one; memory per group is bounded by ``accuracy``.
    """
    df = with_error(scores, y, p)
    agg = _grouped(df, group).agg(_label(group),
                                  F.percentile_approx("_ae", list(PERCENTILES), accuracy).alias("_pct"))
    return agg.select("group", *[F.col("_pct")[i].alias(n) for i, n in enumerate(PCT_NAMES)])


def clinical_accuracy(scores: DataFrame, group: str | None = None, y: str = "y", p: str = "p") -> DataFrame:
    """n and the share (%) of rows with |e| within 0.1, 0.2, 0.3 and 0.5 °C, inclusive."""
    df = with_error(scores, y, p)
    agg = _grouped(df, group).agg(
        _label(group), F.count(F.lit(1)).alias("n"),
        *[(100.0 * F.avg((F.col("_ae") <= tol).cast("double"))).alias(_tol_name(tol))
          for tol in CLINICAL_TOLERANCES])
    return agg.select("group", F.col("n").cast("long"), *[_tol_name(t) for t in CLINICAL_TOLERANCES])


def _tol_name(tol: float) -> str:
    return "pct_within_" + str(tol).replace(".", "_")


def band_of(y: Column) -> Column:
    expr = None
    for lo, hi, name in BANDS:
        cond = (y > lo) & (y <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def error_by_band(spark: SparkSession, scores: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """All six right-closed bands of the actual value with n, mae, sample std, max |e| and
    mean actual, rounded half-even to 4 places; empty bands keep null statistics."""
    df = with_error(scores, y, p).withColumn("band", band_of(F.col(y))).where(F.col("band").isNotNull())
    per = df.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_ae").alias("mae"), F.stddev_samp("_ae").alias("std"),
        F.max("_ae").alias("max"), F.avg(F.col(y)).alias("mean_actual"))
    bands = spark.createDataFrame([(i, name) for i, (_, _, name) in enumerate(BANDS)], "ord int, band string")
    out = bands.join(per, "band", "left").orderBy("ord")
    return out.select("band", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                      *[F.bround(F.col(c), 4).alias(c) for c in ("mae", "std", "max", "mean_actual")])


def model_comparison(scores: DataFrame, y: str, base: str, tuned: str) -> DataFrame:
    """mae, rmse, r2 and within-0.3 °C share of two predictions of the same rows, with the gain.

    improvement: 100 (base - tuned) / base for mae and rmse, 100 (tuned - base) / |base|
    for r2 (0 when base is 0), and tuned - base in points for within_0_3.
    """
    eb = F.col(base) - F.col(y)
    et = F.col(tuned) - F.col(y)
    agg = scores.agg(
        F.avg(F.abs(eb)).alias("mae_b"), F.avg(F.abs(et)).alias("mae_t"),
        F.avg(eb * eb).alias("mse_b"), F.avg(et * et).alias("mse_t"),
        F.var_pop(F.col(y)).alias("vy"),
        (100.0 * F.avg((F.abs(eb) <= 0.3).cast("double"))).alias("w_b"),
        (100.0 * F.avg((F.abs(et) <= 0.3).cast("double"))).alias("w_t"))
    r2 = lambda mse: F.when(F.col("vy") > 0, 1 - mse / F.col("vy"))
    rows = F.array(
        F.struct(F.lit("mae").alias("metric"), F.col("mae_b").alias("base"), F.col("mae_t").alias("tuned")),
        F.struct(F.lit("rmse").alias("metric"), F.sqrt("mse_b").alias("base"), F.sqrt("mse_t").alias("tuned")),
        F.struct(F.lit("r2").alias("metric"), r2(F.col("mse_b")).alias("base"), r2(F.col("mse_t")).alias("tuned")),
        F.struct(F.lit("within_0_3").alias("metric"), F.col("w_b").alias("base"), F.col("w_t").alias("tuned")))
    long = agg.select(F.inline(rows))
    b, t, m = F.col("base"), F.col("tuned"), F.col("metric")
    gain = (F.when(m == "within_0_3", t - b)
            .when(b == 0, F.lit(0.0))
            .when(m == "r2", 100.0 * (t - b) / F.abs(b))
            .otherwise(100.0 * (b - t) / b))
    return long.select("metric", "base", "tuned", gain.alias("improvement"))


def residual_histogram(spark: SparkSession, scores: DataFrame, y: str = "y", p: str = "p",
                       bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts of e in equal-width bins between its least and greatest value; all bins kept."""
    df = with_error(scores, y, p)
    # One-row range table, attached to every row by a constant-key broadcast join.
    rng = df.agg(F.min("_e").alias("lo"), F.max("_e").alias("hi")).withColumn("_k", F.lit(1))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = df.withColumn("_k", F.lit(1)).join(F.broadcast(rng), "_k").select(
        F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .otherwise(F.least(F.floor((F.col("_e") - F.col("lo")) / width) + 1, F.lit(bins))).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"), F.lit(1).alias("_k")) \
        .join(F.broadcast(rng), "_k")
    return (grid.join(counts, "bin", "left").orderBy("bin")
            .select("bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
                    (F.col("lo") + F.col("bin") * width).alias("bin_hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def abs_error_box_summary(scores: DataFrame, group: str | None = None, y: str = "y", p: str = "p") -> DataFrame:
    """Quartiles of |e|, IQR, whiskers at 1.5 IQR (the most extreme |e| inside) and outliers."""
    df = with_error(scores, y, p)
    tagged = _tagged(df, group)
    q = exact_quantiles(tagged, "group", "_ae", (0.25, 0.5, 0.75)).select("group", *(F.col("quantiles")[i].alias(n) for i, n in enumerate(("q1", "median", "q3"))))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = tagged.join(q, "group")
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    wh = j.groupBy("group", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col("_ae") >= lo_f, F.col("_ae"))).alias("whisker_lo"),
        F.max(F.when(F.col("_ae") <= hi_f, F.col("_ae"))).alias("whisker_hi"))
    out = j.join(wh.select("group", "whisker_lo", "whisker_hi"), "group").groupBy("group").agg(
        F.count_if((F.col("_ae") < F.col("whisker_lo")) | (F.col("_ae") > F.col("whisker_hi"))).alias("n_outliers"))
    return wh.join(out, "group").select("group", "q1", "median", "q3", "iqr", "whisker_lo", "whisker_hi",
                                        F.col("n_outliers").cast("long"))


def kernel_density(spark: SparkSession, series: DataFrame, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian KDE per series on an evenly spaced grid, Scott bandwidth h = sigma n^(-1/5).

    ``series`` has columns (series, v). Values are first collapsed to (value, count), then
    each distinct value adds its kernel to the grid points; a series with sigma 0 gives no rows.
    """
    stats = series.groupBy("series").agg(F.count("v").alias("n"), F.stddev_samp("v").alias("sd"),
                                         F.min("v").alias("mn"), F.max("v").alias("mx")) \
        .where(F.col("sd") > 0) \
        .withColumn("h", F.col("sd") * F.pow(F.col("n"), -0.2))
    distinct = series.where(F.col("v").isNotNull()).groupBy("series", "v").agg(F.count(F.lit(1)).alias("c"))
    step = (F.col("mx") - F.col("mn") + 6 * F.col("h")) / (points - 1)
    grid = stats.select("series", "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                        (F.col("mn") - 3 * F.col("h")).alias("x0"), step.alias("dx")) \
        .withColumn("x", F.col("x0") + F.col("point") * F.col("dx"))
    pairs = distinct.join(F.broadcast(grid), "series")
    z = (F.col("x") - F.col("v")) / F.col("h")
    kern = F.col("c") * F.exp(-0.5 * z * z) / (F.col("h") * F.sqrt(F.lit(2 * 3.141592653589793)))
    return (pairs.groupBy("series", "point", "x", "n").agg(F.sum(kern).alias("_s"))
            .select("series", F.col("point").cast("int"), "x", (F.col("_s") / F.col("n")).alias("density")))


def metrics_long(scores: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """Every overall metric as (metric, value) rows: accuracy, distribution and clinical shares."""
    reg = regression_metrics(scores, None, y, p)
    dist = error_distribution(scores, None, y, p)
    clin = clinical_accuracy(scores, None, y, p)
    wide = reg.join(dist, "group").join(clin.drop("n"), "group")
    names = ["n", "mae", "rmse", "r2", "mape", "mse", "explained_variance", "error_mean", "error_std",
             "abs_min", "abs_max", *PCT_NAMES, *[_tol_name(t) for t in CLINICAL_TOLERANCES]]
    return wide.select(F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value"))
                                          for n in names])))
