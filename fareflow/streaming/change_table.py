"""A table that a stream updates, kept as one snapshot and the changes since.

Each batch adds its changes in a folder of its own. Once the changes take as much room as
the snapshot, or are in many folders, both are merged into a new snapshot. A reader thus
meets about twice the table's rows at most, however many batches there were. Folders count
once they are complete and are never rewritten: a retried batch adds its changes again,
which merging must allow.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareflow.session import folder_bytes, list_folders, path_exists
from fareflow.sources.feed import Transport, topic_source


@dataclass(frozen=True)
class ChangeTable:
    """``merge`` brings rows to one per key. Its result may not depend on the order of the
    rows, on repeats, or on whether some of them were merged before."""

    root: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    most_folders: int = 100

    def _complete(self, spark: SparkSession, kind: str) -> list[str]:
        if not path_exists(spark, f"{self.root}/{kind}"):
            return []
        return sorted(f for f in list_folders(spark, f"{self.root}/{kind}") if path_exists(spark, f"{f}/_SUCCESS"))

    def _parts(self, spark: SparkSession) -> tuple[list[str], list[str]]:
        """The newest snapshot, if any, and the changes of later batches."""
        snapshot = self._complete(spark, "snapshots")[-1:]
        upto = _batch(snapshot[0]) if snapshot else ""
        return snapshot, [f for f in self._complete(spark, "changes") if _batch(f) > upto]

    def read(self, spark: SparkSession) -> DataFrame:
        snapshot, changes = self._parts(spark)
        if not snapshot + changes:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).parquet(*snapshot, *changes)
        return self.merge(rows) if changes else rows

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the changes of one batch, and merge the table if it is time to."""
        spark, name = rows.sparkSession, f"{batch_id:012d}-{uuid.uuid4().hex}"
        self.merge(rows).write.parquet(f"{self.root}/changes/{name}")
        snapshot, changes = self._parts(spark)
        size = sum(folder_bytes(spark, f) for f in changes)
        if len(changes) > self.most_folders or (len(changes) > 1 and size >= sum(folder_bytes(spark, f) for f in snapshot)):
            self.read(spark).write.parquet(f"{self.root}/snapshots/{name}")


def _batch(folder: str) -> str:
    return folder.rsplit("/", 1)[-1].split("-")[0]


def keep_table(spark: SparkSession, transport: Transport, read: Callable[[DataFrame], DataFrame], table: ChangeTable,
               checkpoint: str, available_now: bool = True, max_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that adds what ``read`` makes of the topic's messages to ``table``.
    Started again with the same ``checkpoint`` it goes on where it stopped."""
    writer = (read(topic_source(spark, transport, max_per_trigger)).writeStream
              .foreachBatch(table.add).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
