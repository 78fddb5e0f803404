"""The two cleaners of raw fare records.

``clean_for_warehouse`` builds the typed twelve-column warehouse table that the
SQL questions run against; ``clean_for_modelling`` builds the imputed ten-column
table that the fare models learn from. They share the column expressions of
:mod:`fareflow.functions.parsing` but differ in where the repeat removal sits:
the warehouse removes repeats after parsing (two spellings of one date merge),
the modelling table before (both spellings stay).

Both are narrow projections around exactly one shuffle, the repeat removal,
which Spark runs as a partial (map-side) then final hash aggregation keyed by
the whole record, so no single key can concentrate the work.
"""

from __future__ import annotations

from fractions import Fraction
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions import parsing as P
from fareflow.schemas import RAW_FIELDS, WAREHOUSE_COLUMNS, MODELLING_COLUMNS

MISSING = "Missing"
# Raw clock texts are part of the warehouse repeat key besides the output columns.
WAREHOUSE_KEY_EXTRA = ("_departure_clock", "_arrival_clock")


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the columns of ``mapping`` that exist and ignore the rest."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def fill_missing(df: DataFrame, cols: Sequence[str], label: str = MISSING) -> DataFrame:
    """Make NULL a category of its own in the listed text columns."""
    return df.fillna(label, subset=list(cols))


def warehouse_fields(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the eight raw fields into the twelve warehouse columns, row by row.

    Also returns the raw departure and arrival clocks (part of the repeat key), the
    journey date as ``_date`` and any ``keep`` columns unchanged. No row is removed here. The parse runs
    in stages of named columns so that each field is split and converted once.
    """
    keep = list(keep)
    h, m = P.duration_parts("duration")
    split = raw.select(
        *keep, "total_stops",
        F.split("airline_class", "\n").alias("_ac"),
        F.split("departure_time", "\n").alias("_dt"),
        F.split("arrival_time", "\n").alias("_ar"),
        P.parse_price("price").alias("price"),
        h.alias("_h"), m.alias("_m"),
        *[x.alias(n) for x, n in zip(P.split_date_parts("date_of_journey"), ("_a", "_b", "_c"))],
    )
    fields = split.select(
        *keep,
        F.lit(P.BOOKING_DATE).alias("date_of_booking"),
        F.round(F.col("_h").cast("double") + F.col("_m").cast("double") / 60.0, 2).alias("duration"),
        "total_stops", "price",
        P.strip_whitespace(F.get("_ac", 0)).alias("company"),
        F.get("_ac", 1).alias("flight_route"),
        F.get("_ac", 2).alias("ticket_class"),
        F.get("_dt", 1).alias("departure_location"),
        F.get("_ar", 1).alias("arrival_location"),
        P.date_from_parts(F.col("_a"), F.col("_b"), F.col("_c")).alias("_date"),
        F.try_add(F.try_multiply("_h", F.lit(60)), "_m").try_cast("int").alias("_minutes"),
        F.get("_dt", 0).alias("_departure_clock"),
        F.get("_ar", 0).alias("_arrival_clock"),
    )
    timed = fields.withColumn("jrndatetime", P.at_clock(F.col("_date"), F.col("_departure_clock")))
    return timed.select(
        *keep,
        *WAREHOUSE_COLUMNS[:9],
        "jrndatetime",
        P.add_minutes(F.col("jrndatetime"), F.col("_minutes")).alias("arvdatetime"),
        P.days_till_journey(F.col("jrndatetime")).alias("daystilljourn"),
        *WAREHOUSE_KEY_EXTRA,
        "_date",
    )


def clean_for_warehouse(raw: DataFrame, per: Sequence[str] = (), keep_per: bool = False) -> DataFrame:
    """Raw fare records to the warehouse table.

    Rows whose price does not parse are dropped; rows equal in all twelve
    columns and both raw clocks count once. ``per`` names columns (such as a
    landed file's name) inside which repeats are removed; they are dropped from
    the result unless ``keep_per``. The price filter runs before the shuffle: price is part of the
    repeat key, so filtering first gives the same rows with less to move.
    """
    parsed = warehouse_fields(raw, keep=per).where(F.col("price").isNotNull())
    key = [*per, *WAREHOUSE_COLUMNS, *WAREHOUSE_KEY_EXTRA]
    return parsed.dropDuplicates(key).select(*(per if keep_per else ()), *WAREHOUSE_COLUMNS)


def modelling_fields(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse raw records for modelling, row by row, before imputation.

    Journey date: first layout in the window; a bad departure clock means
    midnight; a missing duration is backfilled from the arrival clock. The
    parse runs in stages of named columns so each value is computed once;
    ``keep`` columns pass through unchanged.
    """
    keep = list(keep)
    split = raw.select(
        *keep,
        P.record_id(*RAW_FIELDS).alias("row_id"),
        F.split("airline_class", "\n").alias("_ac"),
        F.split("departure_time", "\n").alias("_dt"),
        F.split("arrival_time", "\n").alias("_ar"),
        *[d.alias(f"_d{i}") for i, d in enumerate(P.journey_date_candidates("date_of_journey"))],
        P.duration_minutes("duration").alias("_raw_minutes"),
        P.remove_control_chars("total_stops").alias("total_stops"),
        P.parse_price("price").alias("price"),
    )
    dated = split.select(
        *keep, "row_id", "_raw_minutes", "total_stops", "price",
        P.strip_whitespace(F.get("_ac", 0)).alias("company"),
        F.get("_ac", 2).alias("ticket_class"),
        F.get("_dt", 1).alias("departure_location"),
        F.get("_ar", 1).alias("arrival_location"),
        F.get("_dt", 0).alias("_departure_clock"),
        F.get("_ar", 0).alias("_arrival_clock"),
        P.first_in_window([F.col(f"_d{i}") for i in range(len(P.JOURNEY_DATE_LAYOUTS))]).alias("_date"),
    )
    departed = dated.withColumn(
        "_departure", P.departure_timestamp(F.col("_date"), F.col("_departure_clock"), midnight_fallback=True))
    same_day = departed.withColumn(
        "_same_day", P.at_clock(F.col("_departure").cast("date"), F.col("_arrival_clock")))
    arrived = same_day.withColumn(
        "_arrival", P.arrival_with_rollover(F.col("_departure"), F.col("_raw_minutes"), F.col("_same_day"),
                                            clock_is_timestamp=True))
    dep = F.col("_departure")
    minutes = P.backfill_duration(F.col("_raw_minutes"), dep, F.col("_arrival"))
    return arrived.select(
        *keep,
        "row_id",
        minutes.alias("minutes"),
        "total_stops", "price", "company", "ticket_class",
        "departure_location", "arrival_location",
        P.days_till_journey(dep).alias("daystilljourn"),
        P.day_part(dep).alias("journey_time"),
        P.day_part(F.col("_arrival")).alias("arrival_time"),
    )


def frequent_values(df: DataFrame, c: str, threshold: float) -> list:
    """Values of ``c`` whose share of rows is at least ``threshold``.

    At most ``1 / threshold`` values can qualify, so the list brought to the
    driver has a proven bound however many distinct values the column holds.
    Shares are compared exactly in integers.
    """
    frac = Fraction(threshold).limit_denominator(1_000_000)
    counts = df.groupBy(c).agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        total = counts.agg(F.sum("n")).first()[0] or 0
        rows = (counts.where(F.col("n") * frac.denominator >= F.lit(frac.numerator * total))
                .select(c).collect())
    finally:
        counts.unpersist()
    return [r[0] for r in rows]


def collapse_rare(df: DataFrame, c: str, threshold: float = 0.005, into: str = "1-stop") -> DataFrame:
    """Replace values of ``c`` whose share of rows is strictly below ``threshold``; none is at 0."""
    if threshold <= 0:
        return df
    keep = frequent_values(df, c, threshold)
    non_null = [v for v in keep if v is not None]
    col = F.col(c)
    rare = ~col.isin(non_null) if non_null else F.lit(True)
    if None in keep:
        rare = col.isNotNull() & rare
    return df.withColumn(c, F.when(rare, F.lit(into)).otherwise(col))


def modelling_rows(raw: DataFrame) -> DataFrame:
    """Raw records to modelling rows before rare stop labels are collapsed:
    repeats removed on the raw text, rows without price or minutes dropped,
    NULL categories made ``Missing``, duration in hours."""
    # Repeats go first, so the shuffle moves the raw fields alone and each record is parsed
    # once. Rows then come out of a generator, below which Catalyst moves no filter on their
    # values: it would copy the whole parse into the filter, and that below the shuffle.
    parsed = modelling_fields(raw.select(*RAW_FIELDS).distinct())
    rows = parsed.select(F.inline(F.array(F.struct(*parsed.columns)))).where(
        F.col("price").isNotNull() & F.col("minutes").isNotNull())
    rows = fill_missing(rows, ["total_stops", "company", "ticket_class", "departure_location", "arrival_location"])
    return rows.select(
        "row_id",
        P.minutes_to_hours("minutes").alias("duration"),
        *MODELLING_COLUMNS[2:],
    )


def clean_for_modelling(raw: DataFrame, rare_share: float = 0.005, rare_into: str = "1-stop",
                        checkpoint: bool = False) -> DataFrame:
    """Raw fare records to the ten-column modelling table, plus ``row_id``.

    With ``checkpoint`` the parsed rows are saved once in the checkpoint folder,
    so the share count and the final projection do not both recompute the parse
    and the repeat removal.
    """
    rows = modelling_rows(raw)
    if checkpoint:
        from fareflow.session import materialize
        rows = materialize(rows)
    return collapse_rare(rows, "total_stops", rare_share, rare_into).select(*MODELLING_COLUMNS)


def format_datetimes(df: DataFrame) -> DataFrame:
    """Warehouse rows with the date as ``yyyy-MM-dd`` text and both timestamps as
    ``yyyy-MM-dd HH:mm:ss`` text. A string cast of a zone-less value never goes
    through the session time zone."""
    return df.select(*[
        (F.col(c).cast("string").alias(c) if c in ("date_of_booking", "jrndatetime", "arvdatetime") else F.col(c))
        for c in df.columns
    ])

