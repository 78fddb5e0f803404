"""A warehouse table that takes in every landed file once.

The table is a folder of batches. ``rows/`` holds the cleaned rows of a batch's files and
``log/`` a row per file. A batch counts once its log is complete, so a run that stops
halfway leaves nothing behind that a reader sees, and the next run takes its files in.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.operators import cleaning
from fareflow.schemas import WAREHOUSE_COLUMNS, WAREHOUSE_SCHEMA
from fareflow.session import list_folders, path_exists
from fareflow.sources.warehouse import row_digest

LOG_COLUMNS = "source_file string, landed_rows bigint, kept_rows bigint, added_rows bigint, warehouse_rows bigint"


def batches(spark: SparkSession, root: str) -> list[str]:
    """The complete batches in order. Of two runs that took the same turn at once, the first by name counts."""
    if not path_exists(spark, f"{root}/log"):
        return []
    names = sorted(f.rsplit("/", 1)[-1] for f in list_folders(spark, f"{root}/log") if path_exists(spark, f"{f}/_SUCCESS"))
    return sorted({name[:9]: name for name in reversed(names)}.values())


def read_log(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> DataFrame:
    """One row per file taken in: its rows, those that cleaning keeps, those of them that were new, and the
    table's rows once the file was in."""
    names = batches(spark, root) if names is None else names
    paths = [f"{root}/log/{name}" for name in names]
    return spark.read.schema(LOG_COLUMNS).parquet(*paths) if paths else spark.createDataFrame([], LOG_COLUMNS)


def read_rows(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> DataFrame:
    """The table's rows, with the digest that tells repeats."""
    names = batches(spark, root) if names is None else names
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in WAREHOUSE_SCHEMA)
    schema = f"{columns}, source_file string, row_digest string, batch string, added boolean"
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/rows").where(F.col("batch").isin(list(names)) & F.col("added"))


def cleaned_per_file(raw: DataFrame) -> DataFrame:
    """The cleaned rows of each file, once per file, with their digest; ``first`` marks the first file that holds a row.

    Equal digests mean equal rows. They are brought together and ordered by file once, which tells both repeats
    within a file and those across files. No task has to remember all rows that it reads from a landed file.
    """
    key = [*WAREHOUSE_COLUMNS, *cleaning.WAREHOUSE_KEY_EXTRA]
    parsed = cleaning.warehouse_fields(raw, keep=["source_file"]).where(F.col("price").isNotNull())
    rows = parsed.select("source_file", *WAREHOUSE_COLUMNS, row_digest(key).alias("row_digest"))
    turn = Window.partitionBy("row_digest").orderBy("source_file")
    return (rows.withColumns({"first": F.row_number().over(turn) == 1, "before": F.lag("source_file").over(turn)})
            .where(F.col("first") | ~F.col("before").eqNullSafe(F.col("source_file"))).drop("before"))


def not_in_log(raw: DataFrame, log: DataFrame) -> DataFrame:
    """The raw rows of files that the log lacks. The log, one row per file, is sent to all tasks, so
    that the raw rows need not be shuffled by their file."""
    return raw.join(F.broadcast(log.select("source_file")), "source_file", "left_anti")


def take_in(spark: SparkSession, raw: DataFrame, root: str, version: str = "") -> None:
    """Clean the files of ``raw`` (named in ``source_file``) that the log lacks and add their new rows.

    Files count in the order of their names: a row that two of them hold is added with the first.
    Only new files are parsed, and their rows are written once; repeats of rows in the table are kept
    apart from it, for the log. ``version`` names the state of the landed files: nothing is read
    if the last batch was made from the same one.
    """
    done = batches(spark, root)
    if version and done and done[-1].split("-")[1] == version:
        return
    log = read_log(spark, root, done)
    new = not_in_log(raw, log)
    stored = read_rows(spark, root, done).select("row_digest", F.lit(True).alias("stored"))
    name = f"{len(done):09d}-{version or 'x'}-{uuid.uuid4().hex[:8]}"
    (cleaned_per_file(new).join(stored, "row_digest", "left")
     .withColumn("added", F.col("first") & F.col("stored").isNull()).drop("first", "stored")
     .write.partitionBy("added").parquet(f"{root}/rows/batch={name}"))

    schema = "source_file string, added boolean"
    counts = (spark.read.schema(schema).parquet(f"{root}/rows/batch={name}").groupBy("source_file")
              .agg(F.count(F.lit(1)).alias("kept_rows"), F.count_if("added").alias("added_rows")))
    before = log.agg(F.coalesce(F.max("warehouse_rows"), F.lit(0))).first()[0]
    files = new.groupBy("source_file").agg(F.count(F.lit(1)).alias("landed_rows")).join(counts, "source_file", "left").fillna(0)
    # one row per new file, so a running total over all of them is small
    total = F.sum("added_rows").over(Window.orderBy("source_file")) + before
    files.withColumn("warehouse_rows", total).write.parquet(f"{root}/log/{name}")
