"""Column profiles of a table: schema, NULLs, distinct values, shares, summaries.

Every profile runs as one aggregation over the table. Several columns are
profiled together by unpivoting them into ``(column_name, value)`` rows first,
so one shuffle serves them all and the partial (map-side) aggregation shrinks
the data before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.operators.quantiles import exact_quantiles
from pyspark.sql import types as T


def unpivot_columns(df: DataFrame, cols: Sequence[str], value_type: str = "string") -> DataFrame:
    """Long form ``(column_name, value)`` of the listed columns, NULLs kept."""
    return df.select(*[F.col(c).cast(value_type).alias(c) for c in cols]).unpivot(
        ids=[], values=list(cols), variableColumnName="column_name", valueColumnName="value")


def schema_profile(df: DataFrame) -> DataFrame:
    """Name, simple type, non-NULL count and 1-based position of every column,
    with the row count on each row; one pass over the table."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"c{i}").alias("non_null"), F.col("__rows").alias("rows"), F.lit(i + 1).alias("position"))
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(rows))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column: NULL, or NaN for floating columns."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        exprs.append(F.count_if(missing).alias(f.name))
    totals = df.agg(*exprs)
    pairs = F.array(*[F.struct(F.lit(f.name.lower()).alias("column_name"), F.col(f"`{f.name}`").alias("nulls"))
                      for f in df.schema.fields])
    return totals.select(F.inline(pairs))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of each listed column, NULL counting as one value."""
    return unpivot_columns(df, cols).distinct()


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per non-NULL value of each listed column."""
    return (unpivot_columns(df, cols).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def value_shares(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each non-NULL value's row count and percentage of the column's non-NULL rows.

    The per-column totals are a tiny table (one row per column); it is joined
    back by broadcast, never by shuffling the per-value counts.
    """
    counts = value_counts(df, cols)
    totals = counts.groupBy("column_name").agg(F.sum("rows").alias("_total"))
    return (counts.join(F.broadcast(totals), "column_name")
            .select("column_name", "value", "rows",
                    (F.col("rows") * 100.0 / F.col("_total")).alias("share_pct")))


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact linear-interpolation quartiles and max
    of each numeric column over its non-NULL values; a column without any counts 0."""
    long = unpivot_columns(df, cols, "double")
    quartiles = exact_quantiles(long, "column_name", "value", (0.25, 0.5, 0.75))
    return long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ).join(quartiles, "column_name", "left").select("column_name", "count", "mean",
             F.when(F.col("count") >= 2, F.col("std")).alias("std"),
             "min", F.col("quantiles")[0].alias("q25"), F.col("quantiles")[1].alias("q50"), F.col("quantiles")[2].alias("q75"),
             "max")


def describe_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, distinct values, most frequent value (ties to the smallest in binary
    order) and its frequency, for each text column over non-NULL values; a column
    without any counts 0."""
    counts = unpivot_columns(df, cols).groupBy("column_name", "value").agg(F.count("value").alias("rows"))
    best = F.min_by(F.when(F.col("value").isNotNull(), F.struct("value", "rows")), F.struct(-F.col("rows"), "value"))
    return counts.groupBy("column_name").agg(
        F.sum("rows").alias("count"),
        F.count("value").alias("unique"),
        best.alias("_best"),
    ).select("column_name", "count", "unique",
             F.col("_best.value").alias("top"), F.col("_best.rows").alias("freq"))


def mean_and_count(df: DataFrame, by: str, value: str = "price") -> DataFrame:
    """Mean of ``value`` and row count per distinct ``by`` value."""
    return df.groupBy(by).agg(F.avg(value).alias(f"mean_{value}"), F.count(F.lit(1)).alias("rows"))
