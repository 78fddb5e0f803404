"""Column names and schemas of the fare tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight raw fare fields as landed columns, and the message-payload key of each.
RAW_FIELDS = (
    "date_of_booking", "date_of_journey", "airline_class", "departure_time",
    "arrival_time", "duration", "total_stops", "price",
)
PAYLOAD_KEYS = (
    "Date of Booking", "Date of Journey", "Airline-Class", "Departure Time",
    "Arrival Time", "Duration", "Total Stops", "Price",
)
PAYLOAD_TO_RAW = dict(zip(PAYLOAD_KEYS, RAW_FIELDS))

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_FIELDS])
PAYLOAD_SCHEMA = T.StructType([T.StructField(k, T.StringType(), True) for k in PAYLOAD_KEYS])

# A message as a topic source delivers it.
FEED_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

WAREHOUSE_SCHEMA = T.StructType([
    T.StructField("date_of_booking", T.DateType(), True),
    T.StructField("duration", T.DoubleType(), True),
    T.StructField("total_stops", T.StringType(), True),
    T.StructField("price", T.IntegerType(), True),
    T.StructField("company", T.StringType(), True),
    T.StructField("flight_route", T.StringType(), True),
    T.StructField("ticket_class", T.StringType(), True),
    T.StructField("departure_location", T.StringType(), True),
    T.StructField("arrival_location", T.StringType(), True),
    T.StructField("jrndatetime", T.TimestampNTZType(), True),
    T.StructField("arvdatetime", T.TimestampNTZType(), True),
    T.StructField("daystilljourn", T.IntegerType(), True),
])
WAREHOUSE_COLUMNS = tuple(f.name for f in WAREHOUSE_SCHEMA.fields)

MODELLING_COLUMNS = (
    "row_id", "duration", "total_stops", "price", "company", "ticket_class",
    "departure_location", "arrival_location", "daystilljourn", "journey_time", "arrival_time",
)
MODELLING_CATEGORIES = (
    "total_stops", "company", "ticket_class", "departure_location", "arrival_location",
    "journey_time", "arrival_time",
)
WAREHOUSE_CATEGORIES = ("total_stops", "company", "ticket_class", "departure_location", "arrival_location")

# Fields of a scoring request, in form order.
REQUEST_FIELDS = (
    "Date_of_Booking", "Date_of_Journey", "Duration", "Total_Stops", "Company",
    "Ticket_Class", "Departure_Time", "Departure_Location", "Arrival_Time", "Arrival_Location",
)
