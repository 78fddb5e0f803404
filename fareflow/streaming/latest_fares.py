"""Tables of fares that the message stream keeps up to date: current fares, and every
price that a fare ever had.

A fare is one flight, travel day and ticket class. "Latest" goes by message time, then
partition, then offset, never by arrival, so the order of arrival does not show.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareflow.operators.cleaning import warehouse_fields
from fareflow.operators.periods import value_periods
from fareflow.sources.feed import Transport, json_decode, payload_problem
from fareflow.streaming.change_table import ChangeTable, keep_table

FARE_KEY = ("flight_route", "ticket_class", "journey_date")
_FARE_SCHEMA = "flight_route string, ticket_class string, journey_date date"


def priced_messages(messages: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """The fare, price and place in the topic (``sent``) of each message, and ``also`` other
    warehouse columns. Messages that are not one JSON object, or lack a key value or a price,
    do not count."""
    whole = F.coalesce(payload_problem(F.col("value")), F.lit("")) != "malformed"
    sent = F.struct("timestamp", "partition", "offset").alias("sent")
    fares = warehouse_fields(json_decode(messages.where(whole).select("value", sent), keep=["sent"]), keep=["sent"])
    columns = [*FARE_KEY, *also, "price", "sent"]
    fares = fares.withColumn("journey_date", F.col("jrndatetime").cast("date"))
    # Filters don't move below a generator. Without it the optimizer copies the whole parse
    # into the filter, which doubles the time.
    return fares.select(F.inline(F.array(F.struct(*columns)))).dropna(subset=[*FARE_KEY, "price"])


def _latest_table(root: str) -> ChangeTable:
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*FARE_KEY).agg(F.max("last").alias("last"), F.min("lowest_price").alias("lowest_price"))

    sent = "struct<timestamp:timestamp,partition:int,offset:bigint>"
    return ChangeTable(root, f"{_FARE_SCHEMA}, last struct<sent:{sent},price:int>, lowest_price int", merge)


def keep_latest_fares(spark: SparkSession, transport: Transport, table: str, checkpoint: str,
                      available_now: bool = True, max_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that updates the current fares under ``table``."""
    def read(messages: DataFrame) -> DataFrame:
        return priced_messages(messages).select(*FARE_KEY, F.struct("sent", "price").alias("last"),
                                                F.col("price").alias("lowest_price"))

    return keep_table(spark, transport, read, _latest_table(table), checkpoint, available_now, max_per_trigger)


def current_fares(spark: SparkSession, table: str) -> DataFrame:
    """The latest price of each fare, its time, and the lowest price in any of its messages."""
    return _latest_table(table).read(spark).select(
        *FARE_KEY, "last.price", F.col("last.sent.timestamp").alias("published_at"), "lowest_price")


def last_per_moment(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Of the messages of a key with equal ``at``, the one with the highest place in the topic."""
    return rows.groupBy(*key, "at").agg(F.max("said").alias("said"))


def _price_table(root: str) -> ChangeTable:
    return ChangeTable(root, f"{_FARE_SCHEMA}, at timestamp, said struct<partition:int,offset:bigint,price:int>",
                       lambda rows: last_per_moment(rows, FARE_KEY))


def said_at(priced: DataFrame, key: Sequence[str]) -> DataFrame:
    """Messages as a price ``said`` at a moment ``at``, with its place in the topic."""
    said = F.struct("sent.partition", "sent.offset", "price").alias("said")
    return priced.select(*key, F.col("sent.timestamp").alias("at"), said)


def keep_fare_prices(spark: SparkSession, transport: Transport, table: str, checkpoint: str,
                     available_now: bool = True, max_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that updates the price history under ``table``. It holds a price per
    fare and moment, as a late message may part any two of them."""
    return keep_table(spark, transport, lambda m: said_at(priced_messages(m), FARE_KEY), _price_table(table), checkpoint,
                      available_now, max_per_trigger)


def fare_periods(spark: SparkSession, table: str) -> DataFrame:
    """From when to when each fare had which price."""
    prices = _price_table(table).read(spark).select(*FARE_KEY, "at", "said.price")
    return value_periods(prices, FARE_KEY, "price")
