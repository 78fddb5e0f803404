"""Storage notifications for the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def decode_object_key(c):
    """Form-style URL decoding of an object key: ``+`` is a space, ``%XX`` a byte,
    the bytes read as UTF-8. NULL when the escapes are broken."""
    return F.try_url_decode(c)


def is_data_file(path):
    """A Parquet data file: ends in ``.parquet`` and no path segment starts with
    ``_`` or ``.`` (which excludes stream metadata and temporary files)."""
    return path.endswith(".parquet") & ~path.rlike(r"(^|/)[_.]")


def announced_files(events: DataFrame) -> DataFrame:
    """Objects whose creation was announced, with the number of distinct notifications."""
    created = events.where(F.col("event_name").startswith("ObjectCreated"))
    return (created.select(decode_object_key(F.col("object_key")).alias("path"), "event_id")
            .where(F.col("path").isNotNull())
            .groupBy("path").agg(F.count_distinct("event_id").alias("notifications")))


def landing_event_files(events: DataFrame) -> DataFrame:
    """Data files that are present after the notifications: at least one creation
    and no removal later than the latest creation. Every notification row is
    used; repeated deliveries are counted. One aggregation keyed by file."""
    name = F.col("event_name")
    created = name.startswith("ObjectCreated")
    removed = name.startswith("ObjectRemoved")
    rows = events.select("bucket", decode_object_key(F.col("object_key")).alias("path"), "event_time",
                         created.alias("_created"), removed.alias("_removed"))
    per_file = rows.where(F.col("path").isNotNull() & is_data_file(F.col("path"))).groupBy("bucket", "path").agg(
        F.min(F.when(F.col("_created"), F.col("event_time"))).alias("created_at"),
        F.max(F.when(F.col("_created"), F.col("event_time"))).alias("_last_created"),
        F.max(F.when(F.col("_removed"), F.col("event_time"))).alias("_last_removed"),
        F.count(F.lit(1)).alias("notifications"),
    )
    return (per_file.where(F.col("created_at").isNotNull()
                           & (F.col("_last_removed").isNull() | (F.col("_last_removed") <= F.col("_last_created"))))
            .select("bucket", "path", "created_at", "notifications"))
