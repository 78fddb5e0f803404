"""Trips with a change between two separately bought tickets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions.parsing import minutes_between, strip_whitespace
from fareflow.plans.warehouse import WAREHOUSE_TABLE_SQL, warehouse_table

_CLOCK_START = dt.datetime(2000, 1, 1)


def cheapest_within(asked: DataFrame, offers: DataFrame, keys: list[str], length: int) -> DataFrame:
    """For each row of ``asked``, the smallest ``offer`` of its keys with a ``minute`` from the
    row's own to ``length`` later, both included. Rows without one are left out.

    Time is cut into blocks of ``length``. What is asked for then is the end of one block and
    the start of the next, each found by a running minimum within its block.
    """
    block = F.floor(F.col("minute") / length)
    none = F.lit(None)
    ends = asked.select(*keys, "minute", F.explode(F.array(F.lit(0), F.lit(1))).alias("end"))
    ends = ends.withColumn("asked", F.col("minute")).withColumn("minute", F.col("minute") + F.col("end") * length)
    rows = offers.select(*keys, "minute", none.alias("end"), none.alias("asked"), "offer").unionByName(
        ends.withColumn("offer", none)).withColumn("block", block)
    upto = Window.partitionBy(*keys, "block").orderBy("minute")
    since = Window.partitionBy(*keys, "block").orderBy(F.desc("minute"))
    best = F.when(F.col("end") == 0, F.min("offer").over(since)).otherwise(F.min("offer").over(upto))
    return (rows.withColumn("best", best).where(F.col("end").isNotNull())
            .groupBy(*keys, F.col("asked").alias("minute")).agg(F.min("best").alias("offer")).where(F.col("offer").isNotNull()))


def connections(flights: DataFrame, shortest_hours: int = 2, longest_hours: int = 24) -> DataFrame:
    """The cheapest connection per city pair, travel day and class, and the cheapest single ticket.

    The second flight leaves ``shortest_hours`` to ``longest_hours`` after the first arrives. Of
    equally cheap connections the first by transfer city and flight codes counts. Flights are
    first reduced to the cheapest per city pair, class and minute, whose number the calendar
    bounds; no pairs of flights are formed beyond that.
    """
    def minute(c: str):
        return minutes_between(F.lit(_CLOCK_START).cast("timestamp_ntz"), F.col(c))

    legs = flights.select(
        strip_whitespace("departure_location").alias("a"), strip_whitespace("arrival_location").alias("b"),
        F.upper(strip_whitespace("ticket_class")).alias("ticket_class"), F.col("jrndatetime").cast("date").alias("journey_date"),
        minute("jrndatetime").alias("leaves"), minute("arvdatetime").alias("arrives"),
        F.struct(F.col("price").cast("bigint").alias("price"), "flight_route").alias("offer"))
    legs = legs.where((F.col("a") != "") & (F.col("b") != "") & (F.col("ticket_class") != "") & F.col("leaves").isNotNull())
    cheapest = F.min("offer").alias("offer")
    other = F.col("a") != F.col("b")
    first = (legs.where(other & F.col("arrives").isNotNull())
             .groupBy("a", F.col("b").alias("via"), "ticket_class", "journey_date",
                      (F.col("arrives") + shortest_hours * 60).alias("minute")).agg(cheapest))
    second = legs.where(other).groupBy(F.col("a").alias("via"), F.col("b").alias("c"), "ticket_class",
                                       F.col("leaves").alias("minute")).agg(cheapest)
    onward = second.select("via", "ticket_class", "c").distinct()
    asked = first.select("via", "ticket_class", "minute").distinct().join(onward, ["via", "ticket_class"])
    keys = ["via", "ticket_class", "c"]
    follows = cheapest_within(asked, second, keys, (longest_hours - shortest_hours) * 60).withColumnRenamed("offer", "next")
    trip = F.struct((F.col("offer.price") + F.col("next.price")).alias("price"), "via",
                    F.col("offer.flight_route").alias("first_flight"), F.col("next.flight_route").alias("second_flight"))
    best = (first.join(follows, ["via", "ticket_class", "minute"]).where(F.col("a") != F.col("c"))
            .groupBy("a", "c", "journey_date", "ticket_class").agg(F.min(trip).alias("trip")))
    single = legs.groupBy("a", F.col("b").alias("c"), "journey_date", "ticket_class").agg(
        F.min("offer.price").cast("int").alias("single_price"))
    return best.join(single, ["a", "c", "journey_date", "ticket_class"], "left").select(
        F.col("a").alias("departure_location"), F.col("c").alias("arrival_location"), "journey_date", "ticket_class",
        "trip.*", "single_price")


def cheapest_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest trip with one change between separate tickets, next to the cheapest single ticket."""
    return connections(warehouse_table(spark, tables_dir))


CHEAPEST_CONNECTIONS_SQL = WAREHOUSE_TABLE_SQL + r"""
, _legs AS (
  SELECT trim(departure_location, E' \t\n\r') AS a, trim(arrival_location, E' \t\n\r') AS b,
         upper(trim(ticket_class, E' \t\n\r')) AS ticket_class, CAST(jrndatetime AS DATE) AS journey_date,
         jrndatetime, arvdatetime, price, flight_route
  FROM flights WHERE jrndatetime IS NOT NULL
), _named AS (SELECT * FROM _legs WHERE a <> '' AND b <> '' AND ticket_class <> ''),
_single AS (SELECT a, b, journey_date, ticket_class, min(price) AS single_price FROM _named GROUP BY ALL),
_trips AS (
  SELECT f.a, s.b, f.journey_date, f.ticket_class, CAST(f.price AS BIGINT) + s.price AS price, f.b AS via,
         f.flight_route AS first_flight, s.flight_route AS second_flight
  FROM _named f JOIN _named s ON s.a = f.b AND s.ticket_class = f.ticket_class
   AND s.jrndatetime BETWEEN f.arvdatetime + INTERVAL 2 HOUR AND f.arvdatetime + INTERVAL 24 HOUR
  WHERE f.a <> f.b AND s.a <> s.b AND f.a <> s.b
  QUALIFY row_number() OVER (PARTITION BY f.a, s.b, f.journey_date, f.ticket_class
    ORDER BY f.price + s.price, f.b, f.flight_route NULLS FIRST, s.flight_route NULLS FIRST) = 1
)
SELECT a AS departure_location, b AS arrival_location, journey_date, ticket_class, price, via, first_flight, second_flight,
       single_price
FROM _trips LEFT JOIN _single USING (a, b, journey_date, ticket_class)
"""
