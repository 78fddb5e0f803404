"""Tables behind the fare dashboard: totals per filter setting, current fares, and how
far incoming requests have moved from the fares that the model knows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.ml import features as fx
from fareflow.plans.models import build_feature_vectors, request_inputs, vocabulary
from fareflow.plans.warehouse import WAREHOUSE_TABLE_SQL, warehouse_table
from fareflow.session import new_work_dir
from fareflow.sources.feed import Transport
from fareflow.streaming import latest_fares as stream

FILTERS = ("company", "ticket_class", "departure_location", "arrival_location", "journey_month")


def filter_totals(flights: DataFrame) -> DataFrame:
    """Flights, fares and hours for every combination of the dashboard's filters.

    NULL in a filter column means "all"; rows without a value there are left out of
    the combinations that use the column. Flights are summed per full combination
    first, so the 32-fold expansion meets those sums and not the flights.
    """
    month = F.trunc(F.col("jrndatetime").cast("date"), "month")
    finest = flights.withColumn("journey_month", month).groupBy(*FILTERS).agg(
        F.count("*").alias("n"), F.sum("price").alias("sum_price"), F.min("price").alias("low"),
        F.max("price").alias("high"), F.sum("duration").alias("hours"), F.count("duration").alias("n_hours"))
    totals = finest.cube(*FILTERS).agg(
        F.sum("n").alias("flights"), (F.sum("sum_price") / F.sum("n")).alias("avg_price"), F.min("low").alias("min_price"),
        F.max("high").alias("max_price"), F.try_divide(F.sum("hours"), F.sum("n_hours")).alias("avg_duration"),
        *[F.grouping(c).alias(f"all_{c}") for c in FILTERS])
    for c in FILTERS:
        totals = totals.where((F.col(f"all_{c}") == 1) | F.col(c).isNotNull())
    return totals.drop(*[f"all_{c}" for c in FILTERS])


def fare_dashboard(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the dashboard's summary table (to a new folder by default) and read it back."""
    path = path or new_work_dir(spark, "fare-dashboard")
    filter_totals(warehouse_table(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def feature_drift(fares: DataFrame, requests: DataFrame, slots: int = fx.N_FEATURES) -> DataFrame:
    """Per slot of two ``features`` columns: row counts, means, requests outside the
    fares' range, and the largest gap between the two cumulative distributions.

    Both sides are reduced to one row per slot and distinct value before anything is
    ordered. Measures that need both sides are NULL if one is empty.
    """
    one, none = F.lit(1), F.lit(0)
    values = (fares.select(F.posexplode("features").alias("slot", "v"), one.alias("f"), none.alias("r"))
              .unionByName(requests.select(F.posexplode("features").alias("slot", "v"), none.alias("f"), one.alias("r")))
              .groupBy("slot", "v").agg(F.sum("f").alias("f"), F.sum("r").alias("r")))
    slot, upto = Window.partitionBy("slot"), Window.partitionBy("slot").orderBy("v")
    ranked = values.select(
        "*", F.sum("f").over(slot).alias("fares"), F.sum("r").over(slot).alias("requests"),
        F.sum("f").over(upto).alias("f_upto"), F.sum("r").over(upto).alias("r_upto"),
        F.min(F.when(F.col("f") > 0, F.col("v"))).over(slot).alias("low"),
        F.max(F.when(F.col("f") > 0, F.col("v"))).over(slot).alias("high"))
    both = (F.col("fares") > 0) & (F.col("requests") > 0)
    gap = F.abs(F.try_divide("f_upto", "fares") - F.try_divide("r_upto", "requests"))
    out = F.when(both, F.when((F.col("v") < F.col("low")) | (F.col("v") > F.col("high")), F.col("r")).otherwise(0))
    measured = ranked.groupBy("slot").agg(
        F.max("fares").alias("fare_rows"), F.max("requests").alias("request_rows"),
        F.try_divide(F.sum(F.col("v") * F.col("f")), F.sum("f")).alias("fare_mean"),
        F.try_divide(F.sum(F.col("v") * F.col("r")), F.sum("r")).alias("request_mean"),
        F.sum(out).alias("outside"), F.max(gap).alias("distance"))
    every = fares.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot"))
    return every.join(measured, "slot", "left").fillna(0, ["fare_rows", "request_rows"])


def request_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each model feature of the scoring requests has moved from the fares."""
    requests = fx.encoder(vocabulary(spark, tables_dir)).transform(request_inputs(spark, tables_dir))
    return feature_drift(build_feature_vectors(spark, tables_dir), requests)


def latest_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current fare of every flight, travel day and class, from all messages of the topic."""
    work = new_work_dir(spark, "latest-fares")
    topic = Transport.of_table(spark, tables_dir, "fare_feed")
    stream.keep_latest_fares(spark, topic, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    return stream.current_fares(spark, f"{work}/table")


FARE_DASHBOARD_SQL = WAREHOUSE_TABLE_SQL + f"""
SELECT {', '.join(FILTERS)}, count(*) AS flights, avg(price) AS avg_price, min(price) AS min_price,
       max(price) AS max_price, avg(duration) AS avg_duration
FROM (SELECT *, CAST(date_trunc('month', jrndatetime) AS DATE) AS journey_month FROM flights)
GROUP BY CUBE ({', '.join(FILTERS)})
HAVING {' AND '.join(f'(grouping({c}) = 1 OR {c} IS NOT NULL)' for c in FILTERS)}
"""
