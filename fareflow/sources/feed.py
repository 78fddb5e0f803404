"""Fare messages: encoding rows as JSON payloads, decoding them, and the topic.

A topic is reached through Spark's Kafka source and sink when the ``kafka``
connector is on the class path. Without it, the same jobs run on a folder:
messages are Parquet rows in the topic's record layout (key, value, topic,
partition, offset, timestamp, timestampType), read as a file stream.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.schemas import FEED_SCHEMA, PAYLOAD_KEYS, PAYLOAD_SCHEMA, RAW_FIELDS
from fareflow.session import stream_files


@dataclass
class Transport:
    """Where a topic lives.

    ``kind='kafka'`` uses ``options`` as Kafka client settings (for example
    ``kafka.bootstrap.servers``) and ``topic`` as the topic name. ``kind='files'``
    keeps messages as Parquet rows under ``path``; a pattern in ``file_glob``
    picks the files of the folder that hold them.
    """

    kind: str = "files"
    topic: str = "flight"
    path: str | None = None
    file_glob: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def of_table(cls, spark: SparkSession, tables_dir: str, name: str) -> Transport:
        """The topic whose messages are the rows of a Parquet table."""
        path, file_glob = stream_files(spark, tables_dir, name)
        return cls(kind="files", path=path, file_glob=file_glob)


def json_encode(df: DataFrame, keys: dict[str, str] | None = None) -> DataFrame:
    """One JSON object per row in a ``value`` column, keyed by ``keys`` (column to
    JSON name; default: the raw fields under their payload names). NULL fields
    are written as ``null``, not omitted."""
    keys = keys or dict(zip(RAW_FIELDS, PAYLOAD_KEYS))
    payload = F.struct(*[F.col(c).alias(k) for c, k in keys.items()])
    return df.select(F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))


def payload_text(value: Column) -> Column:
    """Message bytes as text, invalid UTF-8 sequences replaced."""
    return F.make_valid_utf8(value.cast("string"))


def json_decode(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Parse payloads into the eight raw fields under their landed names, after
    any ``keep`` columns. Malformed JSON gives an all-NULL row; numbers in place
    of text keep their digits as text; extra keys are ignored."""
    parsed = F.from_json(payload_text(F.col(value)), PAYLOAD_SCHEMA)
    return df.select(*(keep or []), *[parsed[k].alias(c) for k, c in zip(PAYLOAD_KEYS, RAW_FIELDS)])


def payload_problem(value: Column) -> Column:
    """``'malformed'`` unless the bytes are valid UTF-8 holding one complete JSON
    object; ``'missing_field'`` if that object lacks one of the eight names;
    else NULL.

    The parser stops at the end of a value and ignores what follows. The payload is
    therefore parsed as the first member of an object: the member after it is found
    only if the payload ends with a value. Parsed as the items of an array, it must be
    the only one, as ``{...},"x":1`` ends with a value too. A name may repeat.
    """
    text = value.cast("string")
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")) == 1
    whole = F.from_json(F.concat(F.lit('{"payload":'), text, F.lit(',"end":true}')),
                        "payload map<string,string>, end boolean",
                        {"allowSingleQuotes": "false", "allowNumericLeadingZeros": "false"})
    names = F.when(F.is_valid_utf8(text) & whole["end"] & alone, F.map_keys(whole["payload"]))
    return (F.when(names.isNull(), F.lit("malformed"))
            .when(F.size(F.array_except(F.array(*map(F.lit, PAYLOAD_KEYS)), names)) > 0, F.lit("missing_field")))


def quarantine(feed: DataFrame) -> DataFrame:
    """Messages whose payload is not a complete eight-field JSON record, with the
    reason. A narrow filter: no shuffle."""
    problem = payload_problem(F.col("value"))
    return (feed.select("partition", "offset", "timestamp",
                        payload_text(F.col("value")).alias("payload"), problem.alias("reason"))
            .where(F.col("reason").isNotNull()))


def _has_kafka(spark: SparkSession) -> bool:
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(
            "org.apache.spark.sql.kafka010.KafkaSourceProvider")
        return True
    except Exception:
        return False


def topic_source(spark: SparkSession, transport: Transport, max_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic as a stream from the earliest offset, tolerating lost
    offsets. Returns the topic's record layout."""
    if transport.kind == "kafka":
        if not _has_kafka(spark):
            raise RuntimeError("the Kafka connector is not on the class path")
        reader = (spark.readStream.format("kafka").options(**transport.options)
                  .option("subscribe", transport.topic).option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "false"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load()
    reader = spark.readStream.schema(FEED_SCHEMA)
    if transport.file_glob:
        reader = reader.option("pathGlobFilter", transport.file_glob)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(transport.path)


def topic_publish(df: DataFrame, transport: Transport) -> None:
    """Publish a ``value`` column as unkeyed messages acknowledged by all replicas;
    locally, append them as text files under ``transport.path``."""
    if transport.kind == "kafka":
        (df.select(F.col("value").cast("string").alias("value")).write.format("kafka")
         .options(**transport.options).option("topic", transport.topic)
         .option("kafka.acks", "all").save())
    else:
        df.select(F.col("value").cast("string")).write.mode("append").text(transport.path)
