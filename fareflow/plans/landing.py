"""Jobs over the raw inputs: landed records, topic messages and storage events.

The ``*_SQL`` constants state what the jobs compute in DuckDB's SQL dialect;
the test suite compares the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.operators import profiling, quality
from fareflow.plans.modelling import _modelling_date_sql
from fareflow.plans.warehouse import warehouse_table_sql
from fareflow.schemas import PAYLOAD_KEYS, RAW_FIELDS
from fareflow.session import new_work_dir, read_table
from fareflow.sources import events, feed


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, type, non-NULL count and position of each landed column, with the row count."""
    return profiling.schema_profile(read_table(spark, tables_dir, "fare_landed"))


def journey_date_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.journey_date_conflicts(read_table(spark, tables_dir, "fare_landed"))


def cross_file_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cross_file_duplicates(read_table(spark, tables_dir, "fare_landed"))


def landed_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.landed_file_quality(read_table(spark, tables_dir, "fare_landed"))


def feed_quarantine(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Set aside messages whose payload is not a complete eight-field JSON record,
    writing them to their own table (under the checkpoint folder by default)."""
    path = path or new_work_dir(spark, "feed-quarantine")
    feed.quarantine(read_table(spark, tables_dir, "fare_feed")).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def landing_event_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.landing_event_files(read_table(spark, tables_dir, "landing_events"))


SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, 'string' AS data_type, count({c}) AS non_null, count(*) AS rows, "
    f"{i + 1} AS position FROM fare_landed"
    for i, c in enumerate((*RAW_FIELDS, "source_file")))


def _warehouse_date_sql(c: str) -> str:
    part = (lambda i: f"CASE WHEN regexp_full_match(regexp_split_to_array({c}, '[-/]')[{i}], '[0-9]+') "
            f"THEN TRY_CAST(regexp_split_to_array({c}, '[-/]')[{i}] AS INTEGER) END")
    a, b, cc = part(1), part(2), part(3)
    day = f"(CASE WHEN {a} > 2000 THEN {cc} ELSE {a} END)"
    year = f"(CASE WHEN {cc} < 2000 THEN {a} ELSE {cc} END)"
    return (f"TRY(make_date({year}, CASE WHEN {b} > 5 THEN {day} ELSE {b} END, "
            f"CASE WHEN {b} > 5 THEN {b} ELSE {day} END))")


JOURNEY_DATE_CONFLICTS_SQL = f"""
WITH _s AS (SELECT date_of_journey AS raw_text, count(*) AS rows FROM fare_landed
            WHERE date_of_journey IS NOT NULL GROUP BY 1),
_r AS (SELECT raw_text, {_warehouse_date_sql('raw_text')} AS warehouse_date,
              {_modelling_date_sql('raw_text')} AS modelling_date, rows FROM _s)
SELECT * FROM _r WHERE warehouse_date IS DISTINCT FROM modelling_date
"""
CROSS_FILE_DUPLICATES_SQL = (
    f"SELECT {', '.join(RAW_FIELDS)}, count(DISTINCT source_file) AS files, count(*) AS rows "
    f"FROM fare_landed GROUP BY ALL HAVING count(DISTINCT source_file) >= 2")

LANDED_FILE_QUALITY_SQL = warehouse_table_sql(("source_file",)) + f"""
, _raw AS (
  SELECT source_file,
    count(*) AS rows,
    count(*) - count(DISTINCT struct_pack({', '.join(f'{c} := {c}' for c in RAW_FIELDS)})) AS repeated_rows,
    count(*) FILTER (WHERE NOT coalesce(regexp_full_match(replace(price, ',', ''), '[0-9]+')
                                        AND TRY_CAST(replace(price, ',', '') AS INTEGER) IS NOT NULL, false)) AS bad_price,
    count(*) FILTER (WHERE NOT coalesce(regexp_extract(duration, '([0-9]+)h', 1) <> ''
                                        AND regexp_extract(duration, '([0-9]+)m', 1) <> '', false)) AS bad_duration,
    count(*) FILTER (WHERE {_warehouse_date_sql('date_of_journey')} IS NULL) AS bad_journey_date,
    count(*) FILTER (WHERE NOT coalesce(
        regexp_full_match(string_split(departure_time, chr(10))[1], '[0-9]{{2}}:[0-9]{{2}}')
        AND TRY_CAST(substr(departure_time, 1, 2) AS INTEGER) < 24
        AND TRY_CAST(substr(departure_time, 4, 2) AS INTEGER) < 60
        AND coalesce(string_split(departure_time, chr(10))[2], '') <> '', false)) AS bad_departure
  FROM fare_landed GROUP BY source_file
), _kept AS (SELECT source_file, count(*) AS kept_rows FROM flights GROUP BY source_file)
SELECT _raw.source_file, rows, repeated_rows, bad_price, bad_duration, bad_journey_date, bad_departure,
       coalesce(kept_rows, 0) AS kept_rows
FROM _raw LEFT JOIN _kept USING (source_file)
"""

_KEYS_LIST = "[" + ", ".join(f"'{k}'" for k in PAYLOAD_KEYS) + "]"
FEED_QUARANTINE_SQL = f"""
WITH _t AS (SELECT "partition", "offset", "timestamp", TRY(decode(value)) AS txt FROM fare_feed),
_c AS (
  SELECT *, CASE WHEN txt IS NULL OR NOT coalesce(json_valid(txt), false) OR json_type(txt) <> 'OBJECT'
                 THEN 'malformed'
                 WHEN NOT list_has_all(json_keys(txt), {_KEYS_LIST}) THEN 'missing_field' END AS reason
  FROM _t
)
SELECT "partition", "offset", "timestamp", txt AS payload, reason FROM _c WHERE reason IS NOT NULL
"""
LANDING_EVENT_FILES_SQL = """
WITH _e AS (
  SELECT bucket, url_decode(replace(object_key, '+', ' ')) AS path, event_time, event_name FROM landing_events
), _f AS (
  SELECT bucket, path, min(event_time) FILTER (WHERE event_name LIKE 'ObjectCreated%') AS created_at,
         max(event_time) FILTER (WHERE event_name LIKE 'ObjectCreated%') AS last_created,
         max(event_time) FILTER (WHERE event_name LIKE 'ObjectRemoved%') AS last_removed,
         count(*) AS notifications
  FROM _e
  WHERE path LIKE '%.parquet' AND NOT regexp_matches(path, '(^|/)[_.]')
  GROUP BY bucket, path
)
SELECT bucket, path, created_at, notifications FROM _f
WHERE created_at IS NOT NULL AND (last_removed IS NULL OR last_removed <= last_created)
"""
