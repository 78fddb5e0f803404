"""Missing values filled from other rows of the same group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.session import materialize


def usual_values(rows: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Per group, the most frequent non-NULL value of each column; ties go to the smallest.
    All columns are counted in one pass, a row per group, column and value."""
    types = dict(rows.dtypes)
    def cell(i: int, c: str):
        return F.struct(F.lit(i).alias("column"), *[
            (F.col(c) if c == other else F.lit(None).cast(types[other])).alias(other) for other in columns])
    cells = rows.where(F.col(by).isNotNull()).select(by, F.inline(F.array(*[cell(i, c) for i, c in enumerate(columns)])))
    counts = cells.where(F.coalesce(*[F.col(c).cast("string") for c in columns]).isNotNull()).groupBy(
        by, "column", *columns).agg((-F.count("*")).alias("_n"))
    return counts.groupBy(by).agg(*[
        F.min(F.when(F.col("column") == i, F.struct("_n", c)))[c].alias(c) for i, c in enumerate(columns)])


def fill_from_group(rows: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Replace NULL in ``columns`` by the group's usual value, and tell in ``filled`` how many were.

    Only rows with a gap are joined with the usual values. These are saved first, so that a
    group with much of the table can be spread over several tasks.
    """
    gap = F.col(by).isNotNull() & reduce(or_, [F.col(c).isNull() for c in columns])
    usual = materialize(usual_values(rows, by, columns)).select(by, *[F.col(c).alias(f"_usual_{c}") for c in columns])
    mended = rows.where(gap).join(usual, by, "left").withColumn("filled", sum(
        [(F.col(c).isNull() & F.col(f"_usual_{c}").isNotNull()).cast("int") for c in columns], F.lit(0)))
    mended = mended.withColumns({c: F.coalesce(c, f"_usual_{c}") for c in columns})
    return rows.where(~gap).withColumn("filled", F.lit(0)).unionByName(mended.select(*rows.columns, "filled"))
