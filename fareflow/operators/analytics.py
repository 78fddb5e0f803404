"""Fare analytics over the warehouse and modelling tables.

Grouped statistics use Spark's two-phase hash aggregation, so a hot group (one
flight code carries a tenth of all rows) is reduced on the map side before the
shuffle and never lands whole in one task. Where a statistic needs a second
look at the rows (box-plot whiskers, rows at the minimum price) the rows are
first reduced to distinct ``(group, value)`` counts, which bounds the work by
the number of distinct values rather than by the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions import parsing as P
from fareflow.operators.quantiles import exact_quantiles


def _not_null(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def price_by_location(df: DataFrame, c: str, value: str = "price") -> DataFrame:
    """Mean (rounded half to even, as an int) and maximum price per value of ``c``."""
    return df.groupBy(c).agg(
        F.bround(F.avg(value), 0).cast("int").alias("mean_price"),
        F.max(value).alias("max_price"),
    )


def route_summary(df: DataFrame) -> DataFrame:
    """Rows, mean hours and mean price per non-NULL city pair."""
    return (df.where(_not_null("departure_location", "arrival_location"))
            .groupBy("departure_location", "arrival_location")
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("duration").alias("avg_duration"),
                 F.avg("price").alias("avg_price")))


def flight_code_summary(df: DataFrame) -> DataFrame:
    """Rows and mean, minimum and maximum price per non-NULL flight code."""
    return (df.where(F.col("flight_route").isNotNull()).groupBy("flight_route")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("price").alias("avg_price"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price")))


def price_by_lead_days(df: DataFrame) -> DataFrame:
    """Rows, mean and lowest price per number of days booked ahead."""
    return (df.where(F.col("daystilljourn").isNotNull()).groupBy("daystilljourn")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("price").alias("avg_price"),
                 F.min("price").alias("min_price")))


def price_by_day_part(df: DataFrame, ts: str = "jrndatetime",
                      labels: tuple[str, ...] = P.MODEL_DAY_PARTS) -> DataFrame:
    """Rows and mean price per part of the day of the departure."""
    return (df.where(F.col(ts).isNotNull())
            .groupBy(P.day_part(F.col(ts), labels).alias("day_part"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("price").alias("avg_price")))


def company_class_price(df: DataFrame) -> DataFrame:
    """Rows and mean, lowest and highest price per company and ticket class."""
    return (df.where(_not_null("company", "ticket_class")).groupBy("company", "ticket_class")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("price").alias("avg_price"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price")))


def cheapest_fare_per_route_day(df: DataFrame) -> DataFrame:
    """Lowest price, a flight at that price (smallest code, NULL codes last), the
    rows at that price and all rows, per city pair and journey date.

    Aggregations only, no join: rows are counted per group, price and flight
    code, then per price, and the group keeps the smallest price's entry.
    """
    keys = ["departure_location", "arrival_location", "journey_date"]
    rows = (df.where(_not_null("departure_location", "arrival_location", "jrndatetime"))
            .select("departure_location", "arrival_location",
                    F.col("jrndatetime").cast("date").alias("journey_date"), "price", "flight_route"))
    # Hash aggregation over the rows (count buffers only); the string minimum
    # below runs on one row per distinct (group, price, code), not per fare.
    per_code = rows.groupBy(*keys, "price", "flight_route").agg(F.count(F.lit(1)).alias("n"))
    per_price = per_code.groupBy(*keys, "price").agg(F.sum("n").alias("n"), F.min("flight_route").alias("code"))
    best = per_price.groupBy(*keys).agg(
        F.min(F.struct("price", "n", "code")).alias("best"),
        F.sum("n").alias("rows"),
    )
    return best.select(*keys, F.col("best.price").alias("min_price"), F.col("best.code").alias("flight_route"),
                       F.col("best.n").alias("cheapest_rows"), "rows")


def approx_quantiles(df: DataFrame, by: str, value: str = "price",
                     probs: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group from mergeable sketches; rank error at most
    ``1 / accuracy`` of the group's rows. Memory per group is bounded by the
    accuracy, not by the number of distinct values."""
    q = F.percentile_approx(value, list(probs), accuracy)
    names = [f"p{int(round(p * 100))}" for p in probs]
    return (df.where(F.col(by).isNotNull()).groupBy(by)
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select(by, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def approx_distinct(df: DataFrame, by: str, c: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``c`` values per group, with the
    exact row count."""
    return (df.where(F.col(by).isNotNull()).groupBy(by)
            .agg(F.approx_count_distinct(c, rsd).alias("flight_codes"), F.count(F.lit(1)).alias("rows")))


def box_stats(df: DataFrame, by: str, value: str = "price") -> DataFrame:
    """Quartiles (linear interpolation), whiskers at the last values within 1.5
    IQR of the box, outlier count and row count per group.

    Values are first reduced to ``(group, value, count)``; the whiskers are then
    found over those distinct values with the group's quartiles, a table of
    one row per group.
    """
    counts = df.groupBy(by, value).agg(F.count(F.lit(1)).alias("n"))
    quart = exact_quantiles(counts, by, value, (0.25, 0.5, 0.75), weight="n").select(
        by, *[F.col("quantiles")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))])
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    v = F.col(value)
    inside = (v >= lo) & (v <= hi)
    joined = counts.join(quart.withColumnRenamed(by, "_g"), counts[by].eqNullSafe(F.col("_g")), "left").drop("_g")
    whiskers = joined.groupBy(by).agg(
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.sum("n").alias("rows"),
        F.sum(F.when(~inside, F.col("n")).otherwise(0)).alias("outliers"),
    )
    return whiskers.select(by, "q1", "median", "q3", "whisker_low", "whisker_high",
                           F.col("outliers").cast("bigint").alias("outliers"), "rows")


def histogram(df: DataFrame, c: str = "price", max_bins: int = 50) -> DataFrame:
    """Equal-width density histogram with the Freedman-Diaconis bin count.

    One aggregation gives n, min and max, another the quartiles; the bin of each value
    is then an arithmetic expression, counted with one more aggregation. Empty
    bins are filled from a range of bin numbers (at most ``max_bins`` rows).
    """
    spark = df.sparkSession
    vals = df.select(F.col(c).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = vals.agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    if not n:
        return spark.createDataFrame([], "bin int, bin_low double, bin_high double, rows bigint, density double")
    if lo == hi:
        k, lo, width = 1, lo - 0.5, 1.0
        hi = lo + 1.0
    else:
        q1, q3 = exact_quantiles(vals.withColumn("all", F.lit(0)), "all", "v", (0.25, 0.75)).first()["quantiles"]
        iqr = q3 - q1
        h = 2.0 * iqr / (n ** (1.0 / 3.0))
        k = min(max_bins, math.ceil((hi - lo) / h)) if h > 0 else min(max_bins, int(math.floor(math.sqrt(n))))
        k = max(k, 1)
        width = (hi - lo) / k
    b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(k))
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    bins = spark.range(1, k + 1).select(F.col("id").cast("int").alias("bin"))
    return (bins.join(F.broadcast(counts) if k <= max_bins else counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_low"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_high"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                    (F.coalesce(F.col("rows"), F.lit(0)) / F.lit(n * width)).alias("density")))


def weighted_kernel_density(counts: DataFrame, v: str = "v", w: str = "w", points: int = 200) -> DataFrame:
    """Gaussian kernel density of values ``v`` seen ``w`` times each, on an equally
    spaced grid of ``points`` from min - 3b to max + 3b, with Scott's bandwidth
    b = s n^(-1/5) (s the sample standard deviation over all n values).

    One aggregation gives the moments; one more sums the kernels by grid point,
    over one row per distinct value and grid point.
    """
    spark = counts.sparkSession
    x, wt = F.col(v).cast("double"), F.col(w).cast("double")
    stats = counts.agg(F.sum(wt).alias("n"), F.sum(wt * x).alias("sx"), F.sum(wt * x * x).alias("sxx"),
                       F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    n = stats["n"]
    if not n or n < 2:
        return spark.createDataFrame([], "point int, x double, density double")
    mean = stats["sx"] / n
    var = max((stats["sxx"] - n * mean * mean) / (n - 1), 0.0)
    s = math.sqrt(var)
    if s == 0:
        return spark.createDataFrame([], "point int, x double, density double")
    b = s * n ** (-0.2)
    lo, hi = stats["lo"] - 3 * b, stats["hi"] + 3 * b
    step = (hi - lo) / (points - 1)
    norm = 1.0 / (n * b * math.sqrt(2 * math.pi))
    at = F.lit(lo) + F.col("point") * F.lit(step)
    spread = counts.select(x.alias("v"), wt.alias("w"), F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    kernel = F.col("w") * F.exp((at - F.col("v")) * (F.col("v") - at) / F.lit(2 * b * b))
    return (spread.groupBy("point").agg(F.sum(kernel).alias("kernels"))
            .select("point", at.alias("x"), (F.col("kernels") * F.lit(norm)).alias("density")))


def kernel_density(df: DataFrame, c: str = "price", points: int = 200) -> DataFrame:
    """Gaussian kernel density of column ``c`` (see :func:`weighted_kernel_density`);
    values are first reduced to distinct ``(value, count)`` pairs."""
    counts = (df.where(F.col(c).isNotNull()).groupBy(F.col(c).cast("double").alias("v"))
              .agg(F.count(F.lit(1)).alias("w")))
    return weighted_kernel_density(counts, "v", "w", points)


def category_code_density(df: DataFrame, cols: Sequence[str], points: int = 200) -> DataFrame:
    """Kernel density of each category column drawn over numeric codes.

    Each column's non-NULL labels get codes 0, 1, 2, ... in sorted order; the
    density of the codes, weighted by their row counts, is then evaluated as in
    :func:`weighted_kernel_density`. Codes are ranked on the per-label count
    table (one row per label), never on the rows, and all columns share one
    pass: one aggregation counts labels, one gives each column's moments, and
    only the per-label rows are spread over the grid. One row per column and
    grid point: column_name, point, x, density.
    """
    from fareflow.operators.profiling import unpivot_columns

    spark = df.sparkSession
    counts = (unpivot_columns(df, cols).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("w")))
    rank = F.dense_rank().over(Window.partitionBy("column_name").orderBy("value")) - 1
    coded = counts.select("column_name", rank.cast("double").alias("v"), F.col("w").cast("double").alias("w")).persist()
    try:
        moments = coded.groupBy("column_name").agg(
            F.sum("w").alias("n"), F.sum(F.col("w") * F.col("v")).alias("sx"),
            F.sum(F.col("w") * F.col("v") * F.col("v")).alias("sxx"), F.min("v").alias("lo"),
            F.max("v").alias("hi")).collect()
        grids = []
        for m in moments:
            n = m["n"]
            if n < 2:
                continue
            var = max((m["sxx"] - m["sx"] * m["sx"] / n) / (n - 1), 0.0)
            if var == 0:
                continue
            b = math.sqrt(var) * n ** (-0.2)
            lo, hi = m["lo"] - 3 * b, m["hi"] + 3 * b
            grids.append((m["column_name"], lo, (hi - lo) / (points - 1), b, 1.0 / (n * b * math.sqrt(2 * math.pi))))
        if not grids:
            return spark.createDataFrame([], "column_name string, point int, x double, density double")
        grid = spark.createDataFrame(grids, "column_name string, g_lo double, g_step double, b double, norm double")
        spread = coded.join(F.broadcast(grid), "column_name").select(
            "column_name", "v", "w", "g_lo", "g_step", "b", "norm",
            F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
        x = F.col("g_lo") + F.col("point") * F.col("g_step")
        kernel = F.col("w") * F.exp(-F.pow(x - F.col("v"), 2) / (2 * F.col("b") * F.col("b")))
        out = spread.groupBy("column_name", "point").agg(
            F.first(x).alias("x"), (F.sum(kernel) * F.first("norm")).alias("density"))
        return out.select("column_name", F.col("point").cast("int").alias("point"), "x", "density").checkpoint(eager=True)
    finally:
        coded.unpersist()


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction",
                       n_features: int = 1, n: int | None = None, rounded: bool = True) -> DataFrame:
    """MAE, MSE, RMSE, R² and adjusted R² of predictions, in one aggregation.

    With ``rounded`` (the report format): MAE, MSE, RMSE to 3 places, R² to 6,
    and adjusted R² from the rounded R², to 6. ``n`` defaults to the rows
    evaluated. R² is NULL if all labels are equal, adjusted R² also if ``n`` is
    ``n_features`` + 1.
    """
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(y - p)).alias("mae"),
                 F.avg(F.pow(y - p, 2)).alias("mse"), F.sum(F.pow(y - p, 2)).alias("sse"),
                 F.sum(y).alias("sy"), F.sum(y * y).alias("syy"))
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    r2 = 1 - F.try_divide("sse", sst)
    nn = F.lit(n) if n is not None else F.col("n")
    out = agg.select("n", "mae", "mse", F.sqrt("mse").alias("rmse"), r2.alias("r2"))
    if rounded:
        out = out.select("n", F.round("mae", 3).alias("mae"), F.round("mse", 3).alias("mse"),
                         F.round("rmse", 3).alias("rmse"), F.round("r2", 6).alias("r2"))
    adj = 1 - F.try_divide((1 - F.col("r2")) * (nn - 1), nn - n_features - 1)
    return out.withColumn("adj_r2", F.round(adj, 6) if rounded else adj)


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """Sort by ``(column, ascending)`` keys, NULLs last."""
    order = [F.col(k).asc_nulls_last() if asc else F.col(k).desc_nulls_last() for k, asc in keys]
    return df.orderBy(*order)


def preview(df: DataFrame, order: Sequence[tuple[str, bool]], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order: a top-k, taken per partition and merged."""
    return sort_rows(df, order).limit(n)


def append_rows(*dfs: DataFrame) -> DataFrame:
    """Union of frames by column name, keeping repeats."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
