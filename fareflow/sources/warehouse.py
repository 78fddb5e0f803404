"""The warehouse table: appends, insert-if-absent merges and text export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.cleaning import format_datetimes
from fareflow.session import path_exists


def warehouse_append(df: DataFrame, table: str, path: str | None = None, format: str = "parquet",
                     options: dict[str, str] | None = None) -> None:
    """Append rows to a named table; there is no upsert.

    ``format='jdbc'`` appends to the external table ``table`` through JDBC with
    ``options`` (url, user, driver, ...); a plain append there is at least once.
    Any other format appends to the catalog table ``table``; if there is none yet,
    it is made, stored at ``path`` when given.
    """
    options = dict(options or {})
    if format == "jdbc":
        df.write.format("jdbc").options(**options).option("dbtable", table).mode("append").save()
        return
    writer = df.write.format(format).options(**options).mode("append")
    if path and not df.sparkSession.catalog.tableExists(table):
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def export_text(df: DataFrame) -> DataFrame:
    """Warehouse rows as the external warehouse receives them: dates and
    timestamps written as text, everything else unchanged."""
    return format_datetimes(df)


def row_digest(cols: Sequence[str]) -> Column:
    """128-bit digest of a row over ``cols``, equal exactly for rows equal in every
    column (NULL equal to NULL): the JSON of the row keeps NULLs and types apart."""
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}))


def merge_new_rows(spark: SparkSession, new_rows: DataFrame, path: str, cols: Sequence[str] | None = None,
                   format: str = "parquet") -> None:
    """Insert into the table at ``path`` only the rows that no stored row equals in
    every column. Re-running with the same rows is a no-op.

    New rows are deduplicated among themselves and anti-joined with the stored
    rows on a row digest; both sides are shuffled on the digest, so the cost
    is spread evenly whatever the data. The digest is stored as column ``row_digest``,
    the only one that a later merge reads.
    """
    cols = list(cols or new_rows.columns)
    incoming = new_rows.select(*cols).withColumn("row_digest", row_digest(cols)).dropDuplicates(["row_digest"])
    if path_exists(spark, path):
        stored = spark.read.format(format).load(path).select("row_digest")
        incoming = incoming.join(stored, "row_digest", "left_anti")
    incoming.write.format(format).mode("append").save(path)
