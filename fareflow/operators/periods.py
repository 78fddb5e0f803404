"""Values that hold from one moment to the next: their periods, and the one at a given time.

Both operators first settle what happens within a span of time, then carry one or two
rows per span over to the next. No task meets all rows of a key, however many it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN_SECONDS = 3600


def _span(seconds: int) -> Column:
    return F.floor(F.unix_seconds("at") / seconds)


def value_periods(points: DataFrame, keys: Sequence[str], value: str, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Join neighbouring points of equal ``value`` into periods ``valid_from`` to ``valid_to``.

    ``points`` has one row per key and moment ``at``; no value is NULL. A period ends where
    the key's next one starts; the last has no end.
    """
    within = Window.partitionBy(*keys, "_span").orderBy("at")
    runs = (points.withColumn("_span", _span(span_seconds)).withColumn("_before", F.lag(value).over(within))
            .where(F.col("_before").isNull() | (F.col("_before") != F.col(value)))
            .withColumn("_next", F.lead("at").over(within)))
    # A span's first run may go on with the value of an earlier span, and its last run may
    # go on in a later one. These, two per span, meet by key; all others stay by span.
    first, last = F.col("_before").isNull(), F.col("_next").isNull()
    meet = [*keys, "_alone"]
    runs = runs.withColumn("_alone", F.when(~first & ~last, F.col("_span")))
    earlier = F.lag(value).over(Window.partitionBy(*meet).orderBy("at"))
    runs = runs.withColumn("_starts", ~first | F.coalesce(earlier != F.col(value), F.lit(True)))
    change = F.when(first, F.when(F.col("_starts"), F.col("at")).otherwise(F.col("_next")))
    later = Window.partitionBy(*meet).orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    return (runs.withColumn("_change", change)
            .withColumn("valid_to", F.coalesce("_next", F.last("_change", ignorenulls=True).over(later)))
            .where("_starts").select(*keys, value, F.col("at").alias("valid_from"), "valid_to"))


def value_at(asked: DataFrame, points: DataFrame, keys: Sequence[str], value: str,
             span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """The ``value`` that each key had at each moment ``at`` asked for: that of its latest
    point not after it. Moments before a key's first point have no row.

    ``points`` has one row per key and moment; no value is NULL.
    """
    span, nothing = _span(span_seconds), F.lit(None)
    points = points.select(*keys, "at", value).withColumn("_span", span)
    asked = asked.select(*keys, "at").distinct().withColumn("_span", span)
    closing = points.groupBy(*keys, "_span").agg(F.max_by(value, "at").alias("_closing"))
    needed = asked.select(*keys, "_span").distinct().withColumn("_closing", nothing)
    # The value with which a span opens is the closing one of the last span before it.
    before = Window.partitionBy(*keys).orderBy("_span").rangeBetween(Window.unboundedPreceding, -1)
    opening = (closing.unionByName(needed).withColumn(value, F.last("_closing", ignorenulls=True).over(before))
               .where(F.col("_closing").isNull() & F.col(value).isNotNull())
               .select(*keys, "_span", F.lit(None).cast("timestamp").alias("at"), value, F.lit(0).alias("_turn")))
    rows = opening.unionByName(points.withColumn("_turn", F.lit(1))).unionByName(
        asked.withColumn(value, nothing).withColumn("_turn", F.lit(2)))
    upto = (Window.partitionBy(*keys, "_span").orderBy(F.asc_nulls_first("at"), "_turn")
            .rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn(value, F.last(value, ignorenulls=True).over(upto))
            .where((F.col("_turn") == 2) & F.col(value).isNotNull()).select(*keys, "at", value))
