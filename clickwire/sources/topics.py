"""Topic readers and writers.

A topic has the seven columns of Spark's Kafka source. In a deployment the Kafka calls
below are used; offline, a topic is a Parquet table (or folder) with the same columns and
Spark's file source and sink stand in for the broker. Both give the same DataFrames, so
every job downstream is written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwire.schema import TOPIC_SCHEMA
from clickwire.sources.tables import table_path


def read_topic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A bounded read of an offline topic table (one file ``<folder>/<name>.parquet``)."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(table_path(folder, name))


def stream_topic(
    spark: SparkSession,
    folder: str,
    name: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """An unbounded read of an offline topic, from its earliest message.

    ``folder`` holds the topic's Parquet files; with ``name`` only ``<name>.parquet`` is
    read, a file or a folder of files, which need not exist yet. New files are picked up as they land, oldest first. The per-trigger cap counts
    files here; on Kafka it counts messages (``max_offsets_per_trigger``).
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # as a pattern, the path may match nothing until the first message
    return reader.parquet(folder if name is None else table_path(folder, f"[{name[0]}]{name[1:]}"))


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Stream a Kafka topic from its earliest offset (needs the Kafka connector).

    ``min_partitions`` splits large offset ranges over more Spark tasks without a shuffle,
    which spreads CPU-heavy payload decoding when the topic has few partitions. ``options``
    are handed to the source, for example ``kafka.security.protocol`` or ``kafka.group.id``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", int(min_partitions))
    return reader.options(**(options or {})).load()


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
    min_partitions: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """A bounded read of a Kafka topic over explicit offsets (JSON offset specs or keywords)."""
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
    )
    if min_partitions:
        reader = reader.option("minPartitions", int(min_partitions))
    return reader.options(**(options or {})).load()


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str, options: dict | None = None) -> None:
    """Publish a bounded DataFrame of ``key``/``value`` messages to Kafka."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .options(**(options or {}))
        .save()
    )


def sent(messages: DataFrame, kafka: tuple | None) -> DataFrame:
    """``messages``, after publishing them if ``kafka`` names where: ``(bootstrap_servers, topic)``
    and, if needed, a dictionary of producer options. They should be stored rows, so that a task
    that runs again sends the same ones."""
    if kafka is not None:
        publish_kafka(messages, *kafka)
    return messages


def as_topic_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Give ``key``/``value`` rows the seven topic columns.

    Partition and offset are left NULL because only a broker assigns them.
    """
    return messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
