"""Streaming ingest: topic to landing folder, landing folder to warehouse.

Each stream has its own checkpoint, so either can stop and restart without
losing or repeating rows: the Parquet file sink commits files through its
metadata log, and ``foreachBatch`` writes replace the folder of their batch id
when a batch is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareflow.operators import cleaning
from fareflow.schemas import RAW_FIELDS, RAW_SCHEMA, WAREHOUSE_COLUMNS
from fareflow.session import path_exists
from fareflow.sources.feed import Transport, json_decode, topic_source
from fareflow.sources.warehouse import row_digest


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval) if interval else writer


def feed_to_landing(spark: SparkSession, transport: Transport, landing: str, checkpoint: str,
                    available_now: bool = True, interval: str | None = None,
                    max_per_trigger: int | None = None) -> StreamingQuery:
    """Decode each message's JSON payload into the eight raw fields and append
    them as Parquet files under ``landing``, in one folder per message day
    (``dt=yyyy-MM-dd``) so later reads can skip days. Bad payloads land as
    all-NULL rows, which the cleaner later drops for lack of a price."""
    messages = topic_source(spark, transport, max_per_trigger)
    raw = json_decode(messages.select("value", F.to_date("timestamp").alias("dt")), keep=["dt"])
    writer = (raw.writeStream.format("parquet").outputMode("append").partitionBy("dt")
              .option("checkpointLocation", checkpoint).option("path", landing))
    return _trigger(writer, available_now, interval).start()


def landed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New landed Parquet files as a stream of raw records, with each row's file."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing).select(*RAW_FIELDS, F.col("_metadata.file_path").alias("landed_file"))


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


def landing_to_warehouse(spark: SparkSession, landing: str, warehouse: str, checkpoint: str,
                         available_now: bool = True, interval: str | None = None,
                         max_files_per_trigger: int | None = None, rocksdb_state: bool = True) -> StreamingQuery:
    """Clean landed records with the warehouse rules and append them, removing
    repeats across the whole stream.

    The stream's state holds one digest per distinct warehouse row, spread over the
    shuffle partitions. It grows with the warehouse, so ``rocksdb_state`` keeps it on
    disk: that provider is chosen for this session unless one is already set.
    """
    if rocksdb_state and not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
    rows = cleaning.warehouse_fields(landed_stream(spark, landing, max_files_per_trigger))
    rows = rows.where(F.col("price").isNotNull())
    key = [*WAREHOUSE_COLUMNS, *cleaning.WAREHOUSE_KEY_EXTRA]
    once = rows.withColumn("_digest", row_digest(key)).dropDuplicates(["_digest"]).select(*WAREHOUSE_COLUMNS)
    writer = (once.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", warehouse))
    return _trigger(writer, available_now, interval).start()


def ingest_stream(spark: SparkSession, transport: Transport, landing: str, warehouse: str,
                  checkpoints: str, available_now: bool = True) -> list[StreamingQuery]:
    """Both ingest streams, each with its own checkpoint under ``checkpoints``.
    With ``available_now`` the first runs to completion before the second starts."""
    first = feed_to_landing(spark, transport, landing, f"{checkpoints}/feed-to-landing", available_now)
    if available_now:
        first.awaitTermination()
    second = landing_to_warehouse(spark, landing, warehouse, f"{checkpoints}/landing-to-warehouse", available_now)
    if available_now:
        second.awaitTermination()
    return [first, second]


def incremental_files(spark: SparkSession, landing: str, warehouse: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean every newly landed file once, on its own, and append its rows.

    Repeats are removed within a file only (the file is part of the repeat
    key). Each micro-batch writes to the warehouse folder ``batch_id=<id>`` in
    overwrite mode, so a retried batch replaces its rows instead of adding them
    again, and a finished run started again finds no new files.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned = cleaning.clean_for_warehouse(batch, per=["landed_file"])
        cleaned.write.mode("overwrite").parquet(f"{warehouse}/batch_id={batch_id}")

    stream = landed_stream(spark, landing, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, None).start()


def append_files(raw: DataFrame, warehouse: str) -> DataFrame:
    """Clean each file of ``raw`` (named in ``source_file``) alone and append its rows to the
    warehouse that :func:`incremental_files` fills, unless an earlier call did so.

    A file's rows go to a batch folder named by the file, which a write interrupted
    halfway replaces when repeated. Returns the number of ``rows`` of every file added so
    far by this function, per ``batch_id`` (see :func:`file_batch`).
    """
    spark = raw.sparkSession
    batches = spark.read.schema("price int, batch_id string")
    rows = raw.withColumn("batch_id", file_batch(F.col("source_file")))
    if path_exists(spark, warehouse):
        rows = rows.join(batches.parquet(warehouse).select("batch_id").distinct(), "batch_id", "left_anti")
    cleaned = cleaning.clean_for_warehouse(rows, per=["batch_id"], keep_per=True)
    (cleaned.hint("rebalance", "batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(warehouse))
    return batches.parquet(warehouse).groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))


def file_batch(file: Column) -> Column:
    """Name of the batch that holds the rows of one file."""
    return F.concat(F.lit("file-"), F.sha1(file))


def read_warehouse(spark: SparkSession, warehouse: str) -> DataFrame:
    """The warehouse rows written by the streams, without bookkeeping columns."""
    return spark.read.parquet(warehouse).select(*WAREHOUSE_COLUMNS)
