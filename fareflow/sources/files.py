"""File sources: CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read header CSV files whose quoted fields may hold newlines, commas and
    doubled quotes; an empty field is NULL. Without ``schema`` the types are
    inferred, which costs an extra pass.

    A multi-line CSV file cannot be split, so each file is read by one task:
    convert exports to Parquet once and query the Parquet.
    """
    reader = (spark.read.option("header", "true").option("multiLine", "true")
              .option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .option("mode", "PERMISSIVE"))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)
