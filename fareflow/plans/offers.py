"""Jobs over the prices that fares had at different times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.parsing import strip_whitespace
from fareflow.ml.features import iso_date
from fareflow.operators.periods import value_at
from fareflow.plans.ingest import decoded_feed_sql
from fareflow.plans.warehouse import warehouse_table_sql
from fareflow.session import materialize, new_work_dir, read_table
from fareflow.sources.feed import Transport
from fareflow.streaming import latest_fares as stream

#: What makes a ticket fit a request.
TRIP = ("departure", "arrival", "class", "journey_date")


def fare_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when to when each flight, travel day and class had which price, kept from the topic's stream."""
    work = new_work_dir(spark, "fare-history")
    topic = Transport.of_table(spark, tables_dir, "fare_feed")
    stream.keep_fare_prices(spark, topic, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    return stream.fare_periods(spark, f"{work}/table")


def _plain(c: str) -> Column:
    return F.lower(strip_whitespace(c))


def offers_at_request(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """For each request, how many flights were on sale for its trip when it came, and the cheapest.

    A flight is on sale from its first message for the trip on, at the price of the latest one.
    Requests meet the flights of their trip, not the messages, whose number has no bound.
    """
    key = [*TRIP, "flight_route"]
    priced = stream.priced_messages(messages, also=["departure_location", "arrival_location"]).select(
        _plain("departure_location").alias("departure"), _plain("arrival_location").alias("arrival"),
        _plain("ticket_class").alias("class"), "journey_date", "flight_route", "price", "sent").dropna(subset=TRIP)
    # Saved, as they are read several times and parsing the messages takes longest.
    prices = materialize(stream.last_per_moment(stream.said_at(priced, key), key).select(*key, "at", "said.price"))
    asked = requests.select(
        "request_id", F.col("requested_at").alias("at"), _plain("Departure_Location").alias("departure"),
        _plain("Arrival_Location").alias("arrival"), _plain("Ticket_Class").alias("class"),
        iso_date(F.col("Date_of_Journey")).alias("journey_date"))
    flights = prices.groupBy(*key).agg(F.min("at").alias("first"))
    pairs = asked.select(*TRIP, "at").distinct().join(flights, list(TRIP)).where(F.col("at") >= F.col("first"))
    best = value_at(pairs, prices, key, "price").groupBy(*TRIP, "at").agg(
        F.count("*").alias("offers"), F.min(F.struct("price", "flight_route")).alias("best"))
    return asked.join(best, [*TRIP, "at"], "left").select(
        "request_id", F.coalesce("offers", F.lit(0)).cast("bigint").alias("offers"),
        F.col("best.price").alias("best_price"), F.col("best.flight_route").alias("best_flight"))


def offers_for_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest ticket on sale for every request's trip at the moment of asking."""
    return offers_at_request(read_table(spark, tables_dir, "fare_requests"), read_table(spark, tables_dir, "fare_feed"))


# Fares read from the topic's messages, in DuckDB's dialect.
_SENT = ("timestamp", "partition", '"offset"')
_MESSAGE_FARES_SQL = warehouse_table_sql(_SENT).replace(
    "FROM fare_landed", f"FROM {decoded_feed_sql(_SENT)} AS fare_landed", 1) + """
, _fares AS (
  SELECT *, CAST(jrndatetime AS DATE) AS journey_date FROM flights
  WHERE flight_route IS NOT NULL AND ticket_class IS NOT NULL AND jrndatetime IS NOT NULL
)"""

FARE_HISTORY_SQL = _MESSAGE_FARES_SQL + """
, _moments AS (
  SELECT flight_route, ticket_class, journey_date, price, timestamp AS valid_from FROM _fares
  QUALIFY row_number() OVER (PARTITION BY flight_route, ticket_class, journey_date, timestamp
                             ORDER BY partition DESC, "offset" DESC) = 1
), _starts AS (
  SELECT * FROM _moments
  QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY flight_route, ticket_class, journey_date ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY flight_route, ticket_class, journey_date ORDER BY valid_from) AS valid_to
FROM _starts
"""

OFFERS_FOR_REQUESTS_SQL = _MESSAGE_FARES_SQL + """
, _offers AS (
  SELECT request_id, flight_route, price
  FROM fare_requests r JOIN _fares f
    ON lower(trim(r.Departure_Location)) = lower(trim(f.departure_location, E' \\t\\n\\r'))
   AND lower(trim(r.Arrival_Location)) = lower(trim(f.arrival_location, E' \\t\\n\\r'))
   AND lower(trim(r.Ticket_Class)) = lower(trim(f.ticket_class, E' \\t\\n\\r'))
   AND TRY_CAST(r.Date_of_Journey AS DATE) = f.journey_date AND f.timestamp <= r.requested_at
  QUALIFY row_number() OVER (PARTITION BY request_id, flight_route
                             ORDER BY f.timestamp DESC, f.partition DESC, f."offset" DESC) = 1
), _best AS (
  SELECT request_id, count(*) AS offers, min(price) AS best_price,
         arg_min(flight_route, struct_pack(a := price, b := flight_route)) AS best_flight
  FROM _offers GROUP BY 1
)
SELECT request_id, coalesce(offers, 0) AS offers, best_price, best_flight
FROM fare_requests LEFT JOIN _best USING (request_id)
"""
