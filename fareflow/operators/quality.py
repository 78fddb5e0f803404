"""Data-quality reports over the raw landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions import parsing as P
from fareflow.operators import cleaning
from fareflow.schemas import RAW_FIELDS, WAREHOUSE_COLUMNS


def journey_date_conflicts(raw: DataFrame, c: str = "date_of_journey") -> DataFrame:
    """Raw journey-date spellings that the warehouse and the modelling parsers
    read differently (a NULL on one side only counts as different).

    Rows are first counted per distinct spelling, so both parsers run once per
    spelling, not once per row.
    """
    spellings = raw.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("raw_text")).agg(
        F.count(F.lit(1)).alias("rows"))
    layouts = [f"_layout{i}" for i in range(len(P.JOURNEY_DATE_LAYOUTS))]
    parts = spellings.select(
        "*", *[x.alias(n) for x, n in zip(P.split_date_parts("raw_text"), ("_a", "_b", "_c"))],
        *[x.alias(n) for x, n in zip(P.journey_date_candidates("raw_text"), layouts)])
    # Rows come out of a generator, below which Catalyst moves no filter on their values:
    # it would copy the whole parse into the filter.
    read = parts.select("raw_text", F.inline(F.array(F.struct(
        P.date_from_parts(F.col("_a"), F.col("_b"), F.col("_c")).alias("warehouse_date"),
        P.first_in_window([F.col(c) for c in layouts]).alias("modelling_date"), "rows"))))
    return read.where(~F.col("warehouse_date").eqNullSafe(F.col("modelling_date")))


def cross_file_duplicates(raw: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Raw records present in at least two distinct files, with the number of
    files and of rows holding each. Spark plans the distinct-file count as a
    partial aggregation on (record, file) followed by one shuffle on the record."""
    return (raw.groupBy(*RAW_FIELDS)
            .agg(F.count_distinct(file_col).alias("files"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("files") >= 2))


def landed_file_quality(raw: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per landed file: rows, repeated rows, rows failing each parse, and the rows
    the warehouse cleaner keeps for that file cleaned alone.

    Rows are collapsed to distinct raw records per file, then, once parsed, to distinct
    warehouse rows per file, and only then summed per file. The first two are keyed by the
    whole record, so no file concentrates the work; the table is read and parsed once.
    Equal records are brought together before they are counted: a task that counted the
    records of a large file as it reads them would have to remember nearly all of them.
    """
    copies = F.col("_copies")
    records = raw.repartition(file_col, *RAW_FIELDS).groupBy(file_col, *RAW_FIELDS).agg(F.count(F.lit(1)).alias("_copies"))
    parsed = cleaning.warehouse_fields(records, keep=[file_col, "_copies"])
    city = F.col("departure_location")
    failures = {
        "bad_price": F.col("price").isNull(),
        "bad_duration": F.col("duration").isNull(),
        "bad_journey_date": F.col("_date").isNull(),
        "bad_departure": ~P.valid_clock("_departure_clock") | city.isNull() | (city == ""),
    }
    rows = parsed.groupBy(file_col, *WAREHOUSE_COLUMNS, *cleaning.WAREHOUSE_KEY_EXTRA).agg(
        F.sum(copies).alias("rows"), F.sum(copies - 1).alias("repeated_rows"),
        *[F.sum(F.when(failed, copies).otherwise(0)).alias(name) for name, failed in failures.items()])
    return rows.groupBy(F.col(file_col).alias("source_file")).agg(
        *[F.sum(c).alias(c) for c in ("rows", "repeated_rows", *failures)],
        F.count("price").alias("kept_rows"))
