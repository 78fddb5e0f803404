"""Jobs over the warehouse table.

Each job takes the session and the folder holding the fare tables and returns
a DataFrame. The warehouse table is derived from ``fare_landed`` by
:func:`fareflow.operators.cleaning.clean_for_warehouse`. The six questions that
the ask-in-English page answers run as Spark SQL over a view named ``flights``.

The ``*_SQL`` constants state what the jobs compute in DuckDB's SQL dialect
over the raw tables; the test suite compares the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow import schemas
from fareflow.functions import parsing
from fareflow.operators import analytics, cleaning, profiling
from fareflow.operators.gaps import fill_from_group
from fareflow.schemas import WAREHOUSE_CATEGORIES, WAREHOUSE_COLUMNS
from fareflow.session import (TABLE_SCOPE_CONF, code_fingerprint, input_fingerprint, new_work_dir, stable_work_dir,
                              table_path)
from fareflow.sources import intake
from fareflow.sources import warehouse as wh

FLIGHTS_VIEW = "flights"


def warehouse_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse table derived from the landed raw records, up to date.

    All reports read this one table in the shared checkpoint folder. Landed files
    that it lacks are cleaned and added first; those it has are not read again.
    """
    return intake.read_rows(spark, _taken_in(spark, tables_dir)).select(*WAREHOUSE_COLUMNS)


def _taken_in(spark: SparkSession, tables_dir: str) -> str:
    """Bring the warehouse table up to date and return its folder. Changed cleaning code starts a new one."""
    raw_path = table_path(tables_dir, "fare_landed")
    root = stable_work_dir(spark, "warehouse-table", "|".join(
        (raw_path, code_fingerprint(cleaning, parsing, schemas, intake), spark.conf.get(TABLE_SCOPE_CONF, ""))))
    intake.take_in(spark, spark.read.parquet(raw_path), root, input_fingerprint(spark, raw_path)[:16])
    return root


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the landed files that the warehouse table lacks, and return its log: one row per file."""
    return intake.read_log(spark, _taken_in(spark, tables_dir))


def flights_view(spark: SparkSession, tables_dir: str, name: str = FLIGHTS_VIEW) -> DataFrame:
    """Register the warehouse table as a temporary view for SQL questions."""
    df = warehouse_table(spark, tables_dir)
    df.createOrReplaceTempView(name)
    return df


def clean_for_warehouse(spark: SparkSession, tables_dir: str, table: str | None = None,
                        path: str | None = None) -> DataFrame:
    """Clean the landed records and append them to a named warehouse table.

    A table that exists is appended to where it is. A new one is stored at ``path``,
    by default a new folder under the checkpoint folder; without ``table`` each run
    makes its own. Returns the table, rows of earlier runs included.
    """
    path = path or new_work_dir(spark, "warehouse")
    table = table or f"fare_warehouse_{path.rsplit('-', 1)[-1]}"
    wh.warehouse_append(warehouse_table(spark, tables_dir), table, path=path)
    return spark.table(table).select(*WAREHOUSE_COLUMNS)


def warehouse_export_text(spark: SparkSession, tables_dir: str, table: str | None = None,
                          path: str | None = None, format: str = "parquet",
                          options: dict[str, str] | None = None) -> DataFrame:
    """Export the warehouse with dates and timestamps as text, appending to the
    external table (JDBC with ``format='jdbc'``; a Parquet table by default)."""
    out = wh.export_text(warehouse_table(spark, tables_dir))
    path = path if (path or format == "jdbc") else new_work_dir(spark, "warehouse-export")
    table = table or f"fare_warehouse_export_{(path or 'x').rsplit('-', 1)[-1]}"
    wh.warehouse_append(out, table, path=path, format=format, options=options)
    if format == "jdbc":
        return out
    return spark.table(table).select(*out.columns)


# The six worked questions, as Spark SQL over the ``flights`` view.
FLIGHT_COUNT_QUERY = "SELECT count(*) AS flights FROM flights"
ROUTE_AVG_DURATION_QUERY = (
    "SELECT :origin AS origin, :destination AS destination, avg(duration) AS avg_duration "
    "FROM flights WHERE departure_location = :origin AND arrival_location = :destination")
HOURLY_DURATION_PRICE_QUERY = (
    "SELECT lpad(cast(hour(jrndatetime) AS string), 2, '0') AS hour_of_day, "
    "avg(duration) AS avg_duration, avg(price) AS avg_price FROM flights "
    "WHERE daystilljourn > 0 AND duration IS NOT NULL AND price IS NOT NULL "
    "GROUP BY 1 ORDER BY hour_of_day")
COMPANY_PRICE_STATS_QUERY = (
    "SELECT company, avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price "
    "FROM flights WHERE company IS NOT NULL GROUP BY company")
STOPS_NUMBER = "CASE total_stops WHEN 'non-stop' THEN 0 WHEN '1-stop' THEN 1 WHEN '2+-stop' THEN 2 END"
AVG_STOPS_QUERY = f"SELECT avg({STOPS_NUMBER}) AS avg_stops FROM flights"
STOPS_BY_DESTINATION_QUERY = (
    f"SELECT arrival_location, avg({STOPS_NUMBER}) AS avg_stops, count(*) AS total_flights "
    "FROM flights WHERE arrival_location IS NOT NULL GROUP BY arrival_location "
    "ORDER BY avg_stops DESC NULLS LAST, arrival_location")


def flight_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of warehouse rows, repeats included."""
    flights_view(spark, tables_dir)
    return spark.sql(FLIGHT_COUNT_QUERY)


def route_avg_duration(spark: SparkSession, tables_dir: str, origin: str = "Mumbai",
                       destination: str = "Delhi") -> DataFrame:
    """Mean flight hours for one city pair, compared exactly."""
    flights_view(spark, tables_dir)
    return spark.sql(ROUTE_AVG_DURATION_QUERY, args={"origin": origin, "destination": destination})


def hourly_duration_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hours and fare per departure hour, for trips booked ahead."""
    flights_view(spark, tables_dir)
    return spark.sql(HOURLY_DURATION_PRICE_QUERY)


def company_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, highest and lowest fare per company."""
    flights_view(spark, tables_dir)
    return spark.sql(COMPANY_PRICE_STATS_QUERY)


def avg_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean number of stops over rows with a known stop label."""
    flights_view(spark, tables_dir)
    return spark.sql(AVG_STOPS_QUERY)


def stops_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stops and flight count per arrival city, highest mean first."""
    flights_view(spark, tables_dir)
    return spark.sql(STOPS_BY_DESTINATION_QUERY)


def route_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.route_summary(warehouse_table(spark, tables_dir))


def flight_code_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.flight_code_summary(warehouse_table(spark, tables_dir))


def price_by_lead_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.price_by_lead_days(warehouse_table(spark, tables_dir))


def price_by_day_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.price_by_day_part(warehouse_table(spark, tables_dir))


def company_class_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.company_class_price(warehouse_table(spark, tables_dir))


def cheapest_fare_per_route_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cheapest_fare_per_route_day(warehouse_table(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate fare quartiles per company; rank error at most 1/accuracy of n."""
    return analytics.approx_quantiles(warehouse_table(spark, tables_dir), "company", accuracy=accuracy)


def approx_distinct_flight_codes(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    return analytics.approx_distinct(warehouse_table(spark, tables_dir), "company", "flight_route", rsd)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.null_counts(warehouse_table(spark, tables_dir))


def value_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.value_shares(warehouse_table(spark, tables_dir), WAREHOUSE_CATEGORIES)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most expensive warehouse rows (a top-k report)."""
    order = [("price", False), ("jrndatetime", True), ("flight_route", True)]
    return analytics.preview(warehouse_table(spark, tables_dir), order, n)


def route_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct city pairs with flight count and mean price, the flagship summary."""
    w = warehouse_table(spark, tables_dir)
    return (w.where(F.col("departure_location").isNotNull() & F.col("arrival_location").isNotNull())
            .groupBy("departure_location", "arrival_location")
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("price").alias("avg_price")))


#: What other rows of a flight code can tell about a row.
FLIGHT_FACTS = ("total_stops", "duration", "departure_location", "arrival_location")


def fill_flight_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse table with missing stops, hours and cities taken from what is usual for the
    flight code, and missing arrivals from departure and hours. Known values stay."""
    rows = fill_from_group(warehouse_table(spark, tables_dir), "flight_route", FLIGHT_FACTS)
    minutes = F.round(F.col("duration") * 60).try_cast("int")
    return rows.withColumn("arvdatetime", F.coalesce("arvdatetime", parsing.add_minutes(F.col("jrndatetime"), minutes)))


# The warehouse table in DuckDB's dialect, over a view ``fare_landed``; ``{extra}``
# carries columns kept beside the warehouse columns (and in the repeat key).
WAREHOUSE_TEMPLATE_SQL = r"""
WITH _wt_parts AS (
  SELECT string_split(airline_class, chr(10)) AS ac, string_split(departure_time, chr(10)) AS dt,
         string_split(arrival_time, chr(10)) AS ar, regexp_extract(duration, '([0-9]+)h', 1) AS dh,
         regexp_extract(duration, '([0-9]+)m', 1) AS dm, regexp_split_to_array(date_of_journey, '[-/]') AS jp,
         replace(price, ',', '') AS pr, total_stops {extra}
  FROM fare_landed
), _wt_nums AS (
  SELECT *,
    CASE WHEN regexp_full_match(pr, '[0-9]+') THEN TRY_CAST(pr AS INTEGER) END AS price,
    CASE WHEN dh <> '' AND dm <> '' THEN TRY_CAST(dh AS BIGINT) END AS h,
    CASE WHEN dh <> '' AND dm <> '' THEN TRY_CAST(dm AS BIGINT) END AS m,
    CASE WHEN regexp_full_match(jp[1], '[0-9]+') THEN TRY_CAST(jp[1] AS INTEGER) END AS a,
    CASE WHEN regexp_full_match(jp[2], '[0-9]+') THEN TRY_CAST(jp[2] AS INTEGER) END AS b,
    CASE WHEN regexp_full_match(jp[3], '[0-9]+') THEN TRY_CAST(jp[3] AS INTEGER) END AS c,
    dt[1] AS dep_clock, ar[1] AS arr_clock
  FROM _wt_parts
), _wt_days AS (
  SELECT *, CASE WHEN a > 2000 THEN c ELSE a END AS d0, CASE WHEN c < 2000 THEN a ELSE c END AS y0,
    CASE WHEN regexp_full_match(dep_clock, '[0-9]{2}:[0-9]{2}') THEN TRY_CAST(substr(dep_clock, 1, 2) AS INTEGER) END AS hh,
    CASE WHEN regexp_full_match(dep_clock, '[0-9]{2}:[0-9]{2}') THEN TRY_CAST(substr(dep_clock, 4, 2) AS INTEGER) END AS mi
  FROM _wt_nums
), _wt_ts AS (
  SELECT *, TRY(make_timestamp(y0, CASE WHEN b > 5 THEN d0 ELSE b END, CASE WHEN b > 5 THEN b ELSE d0 END,
                               hh, mi, 0.0)) AS jrn,
         TRY(h * 60 + m) AS minutes
  FROM _wt_days
), _wt_rows AS (
  SELECT DISTINCT DATE '2023-01-15' AS date_of_booking, round(h::DOUBLE + m::DOUBLE / 60, 2) AS duration,
    total_stops, price, regexp_replace(ac[1], '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS company,
    ac[2] AS flight_route, ac[3] AS ticket_class, dt[2] AS departure_location, ar[2] AS arrival_location,
    jrn AS jrndatetime, TRY(jrn + to_minutes(minutes)) AS arvdatetime,
    CAST(date_diff('day', DATE '2023-01-15', CAST(jrn AS DATE)) AS INTEGER) AS daystilljourn,
    dep_clock, arr_clock {extra}
  FROM _wt_ts WHERE price IS NOT NULL
), flights AS (
  SELECT {extra_first} date_of_booking, duration, total_stops, price, company, flight_route, ticket_class,
         departure_location, arrival_location, jrndatetime, arvdatetime, daystilljourn
  FROM _wt_rows
)
"""


def warehouse_table_sql(extra: tuple[str, ...] = ()) -> str:
    """DuckDB text of the warehouse table as a CTE ``flights``, keeping ``extra``
    raw columns, inside which repeats are removed."""
    cols = "".join(f", {c}" for c in extra)
    first = "".join(f"{c}, " for c in extra)
    return WAREHOUSE_TEMPLATE_SQL.replace("{extra_first}", first).replace("{extra}", cols)


WAREHOUSE_TABLE_SQL = warehouse_table_sql()

REFRESH_WAREHOUSE_SQL = warehouse_table_sql(("source_file",)) + f"""
, _turns AS (
  SELECT source_file, row_number() OVER (
    PARTITION BY {", ".join(WAREHOUSE_COLUMNS)}, dep_clock, arr_clock ORDER BY source_file) AS turn FROM _wt_rows
), _kept AS (
  SELECT source_file, count(*) AS kept_rows, count(*) FILTER (WHERE turn = 1) AS added_rows FROM _turns GROUP BY 1
), _files AS (SELECT source_file, count(*) AS landed_rows FROM fare_landed GROUP BY 1)
SELECT source_file, landed_rows, coalesce(kept_rows, 0) AS kept_rows, coalesce(added_rows, 0) AS added_rows,
       CAST(sum(coalesce(added_rows, 0)) OVER (ORDER BY source_file) AS BIGINT) AS warehouse_rows
FROM _files LEFT JOIN _kept USING (source_file)
"""

CLEAN_FOR_WAREHOUSE_SQL = WAREHOUSE_TABLE_SQL + "SELECT * FROM flights"
FLIGHT_COUNT_SQL = WAREHOUSE_TABLE_SQL + "SELECT count(*) AS flights FROM flights"
ROUTE_AVG_DURATION_SQL = WAREHOUSE_TABLE_SQL + (
    "SELECT 'Mumbai' AS origin, 'Delhi' AS destination, avg(duration) AS avg_duration FROM flights "
    "WHERE departure_location = 'Mumbai' AND arrival_location = 'Delhi'")
HOURLY_DURATION_PRICE_SQL = WAREHOUSE_TABLE_SQL + (
    "SELECT lpad(CAST(hour(jrndatetime) AS VARCHAR), 2, '0') AS hour_of_day, avg(duration) AS avg_duration, "
    "avg(price) AS avg_price FROM flights WHERE daystilljourn > 0 AND duration IS NOT NULL "
    "AND price IS NOT NULL GROUP BY 1")
COMPANY_PRICE_STATS_SQL = WAREHOUSE_TABLE_SQL + COMPANY_PRICE_STATS_QUERY
AVG_STOPS_SQL = WAREHOUSE_TABLE_SQL + AVG_STOPS_QUERY
STOPS_BY_DESTINATION_SQL = WAREHOUSE_TABLE_SQL + (
    f"SELECT arrival_location, avg({STOPS_NUMBER}) AS avg_stops, count(*) AS total_flights "
    "FROM flights WHERE arrival_location IS NOT NULL GROUP BY arrival_location")
ROUTE_SUMMARY_SQL = WAREHOUSE_TABLE_SQL + (
    "SELECT departure_location, arrival_location, count(*) AS flights, avg(duration) AS avg_duration, "
    "avg(price) AS avg_price FROM flights WHERE departure_location IS NOT NULL AND arrival_location IS NOT NULL "
    "GROUP BY 1, 2")
FLIGHT_CODE_SUMMARY_SQL = WAREHOUSE_TABLE_SQL + (
    "SELECT flight_route, count(*) AS rows, avg(price) AS avg_price, min(price) AS min_price, "
    "max(price) AS max_price FROM flights WHERE flight_route IS NOT NULL GROUP BY 1")
PRICE_BY_LEAD_DAYS_SQL = WAREHOUSE_TABLE_SQL + (
    "SELECT daystilljourn, count(*) AS rows, avg(price) AS avg_price, min(price) AS min_price "
    "FROM flights WHERE daystilljourn IS NOT NULL GROUP BY 1")
PRICE_BY_DAY_PART_SQL = WAREHOUSE_TABLE_SQL + (
    "SELECT (['Early Morning', 'Morning', 'Mid Day', 'Night'])[hour(jrndatetime) // 6 + 1] AS day_part, "
    "count(*) AS rows, avg(price) AS avg_price FROM flights WHERE jrndatetime IS NOT NULL GROUP BY 1")
COMPANY_CLASS_PRICE_SQL = WAREHOUSE_TABLE_SQL + (
    "SELECT company, ticket_class, count(*) AS rows, avg(price) AS avg_price, min(price) AS min_price, "
    "max(price) AS max_price FROM flights WHERE company IS NOT NULL AND ticket_class IS NOT NULL GROUP BY 1, 2")
CHEAPEST_FARE_PER_ROUTE_DAY_SQL = WAREHOUSE_TABLE_SQL + """
, _g AS (
  SELECT departure_location, arrival_location, CAST(jrndatetime AS DATE) AS journey_date, price, flight_route
  FROM flights WHERE departure_location IS NOT NULL AND arrival_location IS NOT NULL AND jrndatetime IS NOT NULL
), _m AS (
  SELECT departure_location, arrival_location, journey_date, min(price) AS min_price, count(*) AS rows
  FROM _g GROUP BY 1, 2, 3
)
SELECT _m.departure_location, _m.arrival_location, _m.journey_date, _m.min_price,
       min(_g.flight_route) AS flight_route, count(*) AS cheapest_rows, _m.rows
FROM _m JOIN _g ON _g.departure_location = _m.departure_location AND _g.arrival_location = _m.arrival_location
  AND _g.journey_date = _m.journey_date AND _g.price = _m.min_price
GROUP BY _m.departure_location, _m.arrival_location, _m.journey_date, _m.min_price, _m.rows
"""
NULL_COUNTS_SQL = WAREHOUSE_TABLE_SQL + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c == "duration" else "") + ") AS nulls FROM flights"
    for c in WAREHOUSE_COLUMNS)
VALUE_SHARES_SQL = WAREHOUSE_TABLE_SQL + ", _v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM flights WHERE {c} IS NOT NULL"
    for c in WAREHOUSE_CATEGORIES) + """)
SELECT column_name, value, count(*) AS rows,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY column_name) AS share_pct
FROM _v GROUP BY column_name, value
"""
WAREHOUSE_EXPORT_TEXT_SQL = WAREHOUSE_TABLE_SQL + (
    "SELECT strftime(date_of_booking, '%Y-%m-%d') AS date_of_booking, duration, total_stops, price, company, "
    "flight_route, ticket_class, departure_location, arrival_location, "
    "strftime(jrndatetime, '%Y-%m-%d %H:%M:%S') AS jrndatetime, strftime(arvdatetime, '%Y-%m-%d %H:%M:%S') "
    "AS arvdatetime, daystilljourn FROM flights")
ROUTE_FLIGHTS_SQL = WAREHOUSE_TABLE_SQL + (
    "SELECT departure_location, arrival_location, count(*) AS flights, avg(price) AS avg_price FROM flights "
    "WHERE departure_location IS NOT NULL AND arrival_location IS NOT NULL GROUP BY 1, 2")

FILL_FLIGHT_GAPS_SQL = WAREHOUSE_TABLE_SQL + "".join(f"""
, _usual_{c} AS (
  SELECT flight_route, {c} AS v FROM flights WHERE flight_route IS NOT NULL AND {c} IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY flight_route ORDER BY count(*) DESC, {c}) = 1
)""" for c in FLIGHT_FACTS) + f"""
, _filled AS (
  SELECT f.* REPLACE ({", ".join(f"coalesce(f.{c}, _usual_{c}.v) AS {c}" for c in FLIGHT_FACTS)}),
         {" + ".join(f"CAST(f.{c} IS NULL AND _usual_{c}.v IS NOT NULL AS INTEGER)" for c in FLIGHT_FACTS)} AS filled
  FROM flights f {" ".join(f"LEFT JOIN _usual_{c} ON f.flight_route = _usual_{c}.flight_route" for c in FLIGHT_FACTS)}
)
SELECT * REPLACE (coalesce(arvdatetime, jrndatetime + to_minutes(CAST(round(duration * 60) AS BIGINT))) AS arvdatetime)
FROM _filled
"""
