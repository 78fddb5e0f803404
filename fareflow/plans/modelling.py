"""Jobs over the modelling table: profiles and fare statistics.

The modelling table is derived from ``fare_landed`` by
:func:`fareflow.operators.cleaning.clean_for_modelling`. The ``*_SQL``
constants state what the jobs compute in DuckDB's SQL dialect over the raw
tables; the test suite compares the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow import schemas
from fareflow.functions import parsing as P
from fareflow.operators import analytics, cleaning, profiling
from fareflow.schemas import MODELLING_CATEGORIES, RAW_FIELDS
from fareflow.session import code_fingerprint, derived_table, input_fingerprint, table_path

NUMERIC_COLUMNS = ("duration", "price", "daystilljourn")


def modelling_table(spark: SparkSession, tables_dir: str, checkpoint: bool = True) -> DataFrame:
    """The modelling table derived from the landed raw records.

    It is built once per version of the raw files and of the cleaning code and
    kept in the shared checkpoint folder, so reports, features and models scan
    the cleaned table instead of repeating the parse and the repeat-removal
    shuffle. ``checkpoint`` is kept for callers that pass it; the table is
    always read from storage.
    """
    raw_path = table_path(tables_dir, "fare_landed")
    key = input_fingerprint(spark, raw_path) + code_fingerprint(cleaning, P, schemas)
    return derived_table(spark, "modelling", key,
                         lambda: cleaning.clean_for_modelling(spark.read.parquet(raw_path), checkpoint=True))


def clean_for_modelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The modelling table, computed once into the checkpoint folder."""
    return modelling_table(spark, tables_dir, checkpoint=True)


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.distinct_values(modelling_table(spark, tables_dir), MODELLING_CATEGORIES)


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.value_counts(modelling_table(spark, tables_dir), MODELLING_CATEGORIES)


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.describe_numeric(modelling_table(spark, tables_dir), NUMERIC_COLUMNS)


def describe_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.describe_text(modelling_table(spark, tables_dir), MODELLING_CATEGORIES)


def price_by_departure_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.price_by_location(modelling_table(spark, tables_dir), "departure_location")


def price_by_arrival_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.price_by_location(modelling_table(spark, tables_dir), "arrival_location")


def mean_price_by_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.mean_and_count(modelling_table(spark, tables_dir), "total_stops")


def mean_price_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.mean_and_count(modelling_table(spark, tables_dir), "company")


def mean_price_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.mean_and_count(modelling_table(spark, tables_dir), "ticket_class")


def price_box_by_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.box_stats(modelling_table(spark, tables_dir), "total_stops")


def price_box_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.box_stats(modelling_table(spark, tables_dir), "company")


def price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.histogram(modelling_table(spark, tables_dir), "price", max_bins=50)


def price_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.kernel_density(modelling_table(spark, tables_dir), "price", points=200)


def category_code_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel densities of stops, company and class over label codes (sorted order)."""
    return analytics.category_code_density(modelling_table(spark, tables_dir),
                                           ["total_stops", "company", "ticket_class"], points=200)


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of predicting each row's price by its ticket class's mean price.

    The class means form a table of one row per class; the metrics are one aggregation.
    """
    rows = modelling_table(spark, tables_dir, checkpoint=True)
    means = rows.groupBy("ticket_class").agg(F.avg("price").alias("prediction"))
    scored = rows.join(means, "ticket_class")
    return analytics.regression_metrics(scored, label="price", prediction="prediction", n_features=1)


def _modelling_date_sql(c: str) -> str:
    cands = []
    for pattern, di, mi, yi in P.JOURNEY_DATE_LAYOUTS:
        pat = pattern.replace("\\z", "$")
        d, m, y = (f"TRY_CAST(regexp_extract({c}, '{pat}', {g}) AS INTEGER)" for g in (di, mi, yi))
        date = f"TRY(make_date({y}, {m}, {d}))"
        cands.append(f"CASE WHEN regexp_matches({c}, '{pat}') AND {date} > DATE '2023-01-15' "
                     f"AND {date} < DATE '2023-03-20' THEN {date} END")
    return "coalesce(" + ", ".join(cands) + ")"


def _record_id_sql(cols) -> str:
    parts = [f"coalesce(CAST(strlen({c}) AS VARCHAR) || ':' || {c} || '|', 'N|')" for c in cols]
    return "md5(" + " || ".join(parts) + ")"


_CLOCK_H = "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}:[0-9]{{2}}') THEN TRY_CAST(substr({c}, 1, 2) AS INTEGER) END"
_CLOCK_M = "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}:[0-9]{{2}}') THEN TRY_CAST(substr({c}, 4, 2) AS INTEGER) END"

# The modelling table in DuckDB's dialect, as a CTE ``modelling`` over ``fare_landed``.
MODELLING_TABLE_SQL = f"""
WITH _mt_raw AS (SELECT DISTINCT {', '.join(RAW_FIELDS)} FROM fare_landed),
_mt_p AS (
  SELECT {_record_id_sql(RAW_FIELDS)} AS row_id,
    string_split(airline_class, chr(10)) AS ac, string_split(departure_time, chr(10)) AS dt,
    string_split(arrival_time, chr(10)) AS ar,
    regexp_extract(duration, '([0-9]+)h', 1) AS dh, regexp_extract(duration, '([0-9]+)m', 1) AS dm,
    {_modelling_date_sql('date_of_journey')} AS jd,
    replace(price, ',', '') AS pr, replace(replace(total_stops, chr(10), ''), chr(9), '') AS stops
  FROM _mt_raw
), _mt_q AS (
  SELECT *,
    CASE WHEN regexp_full_match(pr, '[0-9]+') THEN TRY_CAST(pr AS INTEGER) END AS price,
    CASE WHEN dh <> '' AND dm <> '' THEN TRY(TRY_CAST(dh AS BIGINT) * 60 + TRY_CAST(dm AS BIGINT)) END AS raw_minutes,
    coalesce(TRY(make_timestamp(year(jd), month(jd), day(jd), {_CLOCK_H.format(c='dt[1]')},
                                {_CLOCK_M.format(c='dt[1]')}, 0.0)), CAST(jd AS TIMESTAMP)) AS dep
  FROM _mt_p
), _mt_a AS (
  SELECT *, TRY(make_timestamp(year(dep), month(dep), day(dep), {_CLOCK_H.format(c='ar[1]')},
                               {_CLOCK_M.format(c='ar[1]')}, 0.0)) AS same_day
  FROM _mt_q
), _mt_b AS (
  SELECT *, CASE WHEN raw_minutes IS NOT NULL THEN dep + to_minutes(raw_minutes)
                 WHEN same_day < dep THEN same_day + INTERVAL 1 DAY ELSE same_day END AS arr
  FROM _mt_a
), _mt_kept AS (
  SELECT row_id, coalesce(raw_minutes, date_diff('minute', dep, arr)) AS minutes, coalesce(stops, 'Missing') AS stops,
    price, coalesce(regexp_replace(ac[1], '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'), 'Missing') AS company,
    coalesce(ac[3], 'Missing') AS ticket_class, coalesce(dt[2], 'Missing') AS departure_location,
    coalesce(ar[2], 'Missing') AS arrival_location,
    CAST(date_diff('day', DATE '2023-01-15', CAST(dep AS DATE)) AS INTEGER) AS daystilljourn,
    (['Night', 'Morning', 'Afternoon', 'Evening'])[hour(dep) // 6 + 1] AS journey_time,
    (['Night', 'Morning', 'Afternoon', 'Evening'])[hour(arr) // 6 + 1] AS arrival_time
  FROM _mt_b
  WHERE price IS NOT NULL AND coalesce(raw_minutes, date_diff('minute', dep, arr)) IS NOT NULL
), _mt_share AS (
  SELECT stops, count(*) * 1000 >= 5 * sum(count(*)) OVER () AS frequent FROM _mt_kept GROUP BY stops
), modelling AS (
  SELECT row_id, round(minutes / 60.0, 2) AS duration,
    CASE WHEN _mt_share.frequent THEN _mt_kept.stops ELSE '1-stop' END AS total_stops, price, company, ticket_class,
    departure_location, arrival_location, daystilljourn, journey_time, arrival_time
  FROM _mt_kept JOIN _mt_share USING (stops)
)
"""

CLEAN_FOR_MODELLING_SQL = MODELLING_TABLE_SQL + "SELECT * FROM modelling"
DISTINCT_VALUES_SQL = MODELLING_TABLE_SQL + " UNION ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM modelling" for c in MODELLING_CATEGORIES)
VALUE_COUNTS_SQL = MODELLING_TABLE_SQL + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM modelling WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in MODELLING_CATEGORIES)
DESCRIBE_NUMERIC_SQL = MODELLING_TABLE_SQL + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM modelling"
    for c in NUMERIC_COLUMNS)
DESCRIBE_TEXT_SQL = MODELLING_TABLE_SQL + ", _c AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM modelling WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in MODELLING_CATEGORIES) + """), _r AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk,
         sum(n) OVER (PARTITION BY column_name) AS total, count(*) OVER (PARTITION BY column_name) AS uniq
  FROM _c
)
SELECT column_name, total AS count, uniq AS unique, value AS top, n AS freq FROM _r WHERE rk = 1
"""


def _location_sql(c: str) -> str:
    return (MODELLING_TABLE_SQL + f"SELECT {c}, CAST(round_even(avg(price), 0) AS INTEGER) AS mean_price, "
            f"max(price) AS max_price FROM modelling GROUP BY {c}")


def _mean_count_sql(c: str) -> str:
    return MODELLING_TABLE_SQL + f"SELECT {c}, avg(price) AS mean_price, count(*) AS rows FROM modelling GROUP BY {c}"


def _box_sql(c: str) -> str:
    return MODELLING_TABLE_SQL + f""", _bq AS (
  SELECT {c} AS g, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
         quantile_cont(price, 0.75) AS q3, count(*) AS rows FROM modelling GROUP BY {c}
), _w AS (
  SELECT _bq.g, q1, median, q3, rows,
    min(price) FILTER (WHERE price >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
    max(price) FILTER (WHERE price <= q3 + 1.5 * (q3 - q1)) AS whisker_high
  FROM _bq JOIN modelling m ON m.{c} = _bq.g GROUP BY _bq.g, q1, median, q3, rows
)
SELECT _w.g AS {c}, q1, median, q3, whisker_low, whisker_high,
  (SELECT count(*) FROM modelling m WHERE m.{c} = _w.g AND (m.price < whisker_low OR m.price > whisker_high))
    AS outliers, rows
FROM _w
"""


PRICE_BY_DEPARTURE_CITY_SQL = _location_sql("departure_location")
PRICE_BY_ARRIVAL_CITY_SQL = _location_sql("arrival_location")
MEAN_PRICE_BY_STOPS_SQL = _mean_count_sql("total_stops")
MEAN_PRICE_BY_COMPANY_SQL = _mean_count_sql("company")
MEAN_PRICE_BY_CLASS_SQL = _mean_count_sql("ticket_class")
PRICE_BOX_BY_STOPS_SQL = _box_sql("total_stops")
PRICE_BOX_BY_COMPANY_SQL = _box_sql("company")
PRICE_HISTOGRAM_SQL = MODELLING_TABLE_SQL + """
, _s AS (
  SELECT count(*) AS n, min(price)::DOUBLE AS lo, max(price)::DOUBLE AS hi,
         quantile_cont(price, 0.75) - quantile_cont(price, 0.25) AS iqr FROM modelling
), _k AS (
  SELECT n, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
    CASE WHEN lo = hi THEN 1
         WHEN 2 * iqr / pow(n, 1.0 / 3) > 0 THEN greatest(1, least(50, CAST(ceil((hi - lo) / (2 * iqr / pow(n, 1.0 / 3))) AS INTEGER)))
         ELSE greatest(1, least(50, CAST(floor(sqrt(n)) AS INTEGER))) END AS k,
    CASE WHEN lo = hi THEN lo + 0.5 ELSE hi END AS hi
  FROM _s
), _w AS (SELECT n, lo, k, (hi - lo) / k AS w FROM _k),
_b AS (
  SELECT least(CAST(floor((price - lo) / w) AS INTEGER) + 1, k) AS bin, count(*) AS rows
  FROM modelling, _w GROUP BY 1
)
SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * w AS bin_low, lo + i * w AS bin_high, coalesce(rows, 0) AS rows,
       coalesce(rows, 0) / (n * w) AS density
FROM _w, range(1, k + 1) r(i) LEFT JOIN _b ON _b.bin = i
"""
PRICE_DENSITY_SQL = MODELLING_TABLE_SQL + """
, _s AS (
  SELECT count(*) AS n, stddev_samp(price) * pow(count(*), -0.2) AS b, min(price) AS lo, max(price) AS hi
  FROM modelling
), _g AS (
  SELECT CAST(i AS INTEGER) AS point, (lo - 3 * b) + i * ((hi + 3 * b) - (lo - 3 * b)) / 199 AS x, n, b
  FROM _s, range(200) r(i)
)
SELECT point, x, sum(exp(-pow(x - price, 2) / (2 * b * b))) / (n * b * sqrt(2 * pi())) AS density
FROM _g, modelling GROUP BY point, x, n, b
"""
REGRESSION_METRICS_SQL = MODELLING_TABLE_SQL + """
, _m AS (SELECT ticket_class, avg(price) AS pred FROM modelling GROUP BY ticket_class),
_e AS (SELECT price::DOUBLE AS y, pred FROM modelling JOIN _m USING (ticket_class)),
_s AS (
  SELECT count(*) AS n, avg(abs(y - pred)) AS mae, avg(pow(y - pred, 2)) AS mse,
         1 - sum(pow(y - pred, 2)) / sum(pow(y - (SELECT avg(y) FROM _e), 2)) AS r2
  FROM _e
)
SELECT n, round(mae, 3) AS mae, round(mse, 3) AS mse, round(sqrt(mse), 3) AS rmse, round(r2, 6) AS r2,
       round(1 - (1 - round(r2, 6)) * (n - 1) / (n - 1 - 1), 6) AS adj_r2
FROM _s
"""
