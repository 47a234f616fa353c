"""Batch jobs over the two request topics: decoding, republishing and delivery reports.

Messages are read with the seven topic columns. Payload checks run on the JVM for JSON
and in Arrow batches for Avro; every aggregate is partial before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwire.config import run_dir
from clickwire.operators.avro_codec import avro_value, decode_avro, parse_avro_requests
from clickwire.operators.json_codec import decode_json, json_value, parse_json_requests
from clickwire.operators.lanes import read_lane, write_lanes
from clickwire.operators.payloads import MESSAGE_TIME, REASON
from clickwire.plans.sql_snippets import JSON_FIELDS_SQL, JSON_VALID_SQL
from clickwire.schema import REQUEST_FIELDS
from clickwire.sources.tables import AVRO_MESSAGES, JSON_MESSAGES, requests as read_requests
from clickwire.sources.topics import as_topic_messages, read_topic, sent

JSON_TOPIC = "requests-json"
AVRO_TOPIC = "requests-avro"

_MICROS = 1_000_000


def _floor_micros(ts, width_seconds: int):
    """Epoch micros of ``ts`` floored to a multiple of ``width_seconds``."""
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(int(width_seconds) * _MICROS))


def json_decode(spark: SparkSession, folder: str, bad_payloads: str = "skip") -> DataFrame:
    """The JSON topic strictly decoded into flat request rows, keyed by partition and offset."""
    messages = read_topic(spark, folder, JSON_MESSAGES).select("topic", "partition", "offset", "value")
    return decode_json(messages, bad_payloads).select("partition", "offset", *REQUEST_FIELDS)


JSON_DECODE_SKIP_SQL = f"SELECT partition, \"offset\", {JSON_FIELDS_SQL} FROM json_messages WHERE {JSON_VALID_SQL}"


def avro_decode(spark: SparkSession, folder: str, bad_payloads: str = "skip") -> DataFrame:
    """The Avro topic strictly decoded into flat request rows, keyed by partition and offset."""
    messages = read_topic(spark, folder, AVRO_MESSAGES).select("topic", "partition", "offset", "value")
    return decode_avro(messages, bad_payloads).select("partition", "offset", *REQUEST_FIELDS)


def _utf8_text(column: str):
    return F.make_valid_utf8(F.col(column).cast("string"))


def as_text(messages: DataFrame) -> DataFrame:
    """topic, partition, offset, and key and value decoded as UTF-8 text.

    Each maximal invalid byte sequence becomes one U+FFFD; bytes are never widened one by one.
    """
    return messages.select("topic", "partition", "offset", _utf8_text("key").alias("key_text"),
                           _utf8_text("value").alias("value_text"))


def kafka_offset_specs(topic: str, ranges: dict) -> tuple[str, str]:
    """Kafka ``startingOffsets``/``endingOffsets`` JSON for {partition: (start, end)} ranges."""
    import json

    start = {topic: {str(int(p)): int(s) for p, (s, _e) in ranges.items()}}
    end = {topic: {str(int(p)): int(e) for p, (_s, e) in ranges.items()}}
    return json.dumps(start), json.dumps(end)


def kafka_poll_text(spark: SparkSession, bootstrap_servers: str, topic: str, ranges: dict | None = None,
                    min_partitions: int | None = None) -> DataFrame:
    """A bounded read of a Kafka topic as text: the given offset ranges, or everything."""
    from clickwire.sources.topics import read_kafka

    starting, ending = kafka_offset_specs(topic, ranges) if ranges else ("earliest", "latest")
    return as_text(read_kafka(spark, bootstrap_servers, topic, starting, ending, min_partitions))


def topic_poll_text(spark: SparkSession, folder: str, ranges: dict | None = None, topic: str = JSON_MESSAGES) -> DataFrame:
    """Messages in an offset range, key and value decoded as UTF-8 text.

    ``ranges`` maps a partition to ``(start, end)``: start inclusive, end exclusive; by
    default every message. The range becomes a filter on partition and offset, which
    Parquet pushes into the scan (on Kafka the same range becomes starting/ending offsets).
    Each maximal invalid byte sequence becomes one U+FFFD; bytes are never widened one by one.
    """
    m = read_topic(spark, folder, topic)
    if ranges:
        cond = None
        for p, (start, end) in sorted(ranges.items()):
            c = (F.col("partition") == int(p)) & (F.col("offset") >= int(start)) & (F.col("offset") < int(end))
            cond = c if cond is None else cond | c
        m = m.filter(cond)
    return as_text(m)


def topic_publish(spark: SparkSession, folder: str, out: str | None = None, kafka: tuple | None = None) -> DataFrame:
    """Every request row as a JSON message keyed by its uuid, written to an offline topic.

    The topic folder ``out/lane=published`` gets the seven topic columns; partition and
    offset stay NULL, as a broker assigns them. With ``kafka=(bootstrap_servers, topic)`` the
    written messages are then sent there. Returns the written key and value.
    """
    r = read_requests(spark, folder)
    msgs = as_topic_messages(r.select(F.col("uuid").cast("binary").alias("key"), json_value().alias("value")), JSON_TOPIC)
    published, _ = write_lanes(msgs.withColumn(REASON, F.lit(None).cast("string")), out or run_dir(spark, "topic_publish"))
    return sent(read_lane(spark, published, ["key", "value"], "key binary, value binary"), kafka)


def json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Each request row with its UTF-8 JSON payload, members in record order, agent as userAgent."""
    r = read_requests(spark, folder)
    return r.select("uuid", json_value().alias("payload"))


def avro_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Each request row with its bare binary Avro record."""
    r = read_requests(spark, folder)
    return r.select("uuid", avro_value(r).alias("payload"))


def _republish(decoded: DataFrame, payload, topic: str, out: str, kafka: tuple | None) -> DataFrame:
    """Write re-encoded messages and quarantined ones in one pass; return the published ones.

    Published rows carry the target topic's columns plus the source partition and offset;
    quarantined rows keep their original value and the reason.
    """
    rows = decoded.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "key",
        F.when(F.col(REASON).isNull(), payload).otherwise(F.col("value")).alias("value"),
        F.lit(topic).alias("topic"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        REASON,
    )
    published, _quarantine = write_lanes(rows, out)
    written = read_lane(decoded.sparkSession, published, ["source_partition", "source_offset", "key", "value"],
                        "source_partition int, source_offset bigint, key binary, value binary")
    return sent(written, kafka)


def json_to_avro_republish(spark: SparkSession, folder: str, out: str | None = None, kafka: tuple | None = None) -> DataFrame:
    """The JSON topic re-encoded as bare Avro records; undecodable messages are quarantined.

    With ``kafka=(bootstrap_servers, topic)`` the re-encoded messages are then sent there.
    """
    decoded = parse_json_requests(read_topic(spark, folder, JSON_MESSAGES))
    payload = avro_value(decoded)
    return _republish(decoded, payload, AVRO_TOPIC, out or run_dir(spark, "json_to_avro_republish"), kafka)


def avro_to_json_republish(spark: SparkSession, folder: str, out: str | None = None, kafka: tuple | None = None) -> DataFrame:
    """The Avro topic re-encoded as JSON messages; undecodable messages are quarantined.

    With ``kafka=(bootstrap_servers, topic)`` the re-encoded messages are then sent there.
    """
    decoded = parse_avro_requests(read_topic(spark, folder, AVRO_MESSAGES))
    return _republish(decoded, json_value(), JSON_TOPIC, out or run_dir(spark, "avro_to_json_republish"), kafka)


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys carried by two or more messages, with copies, partitions and arrival span."""
    m = read_topic(spark, folder, JSON_MESSAGES).select("key", "partition", "timestamp").filter(F.col("key").isNotNull())
    per_key = m.groupBy("key").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("partition").alias("partitions"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )
    return per_key.filter(F.col("copies") >= 2).select(
        F.col("key").cast("string").alias("uuid"), "copies", "partitions", "first_arrival", "last_arrival"
    )


DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT decode(key) AS uuid, count(*) AS copies, count(DISTINCT partition) AS partitions,
       CAST(min(timestamp) AS TIMESTAMP) AS first_arrival, CAST(max(timestamp) AS TIMESTAMP) AS last_arrival
FROM json_messages WHERE key IS NOT NULL GROUP BY key HAVING count(*) >= 2
"""


def _valid_json(spark: SparkSession, folder: str) -> DataFrame:
    """Valid JSON messages: arrival time and request fields."""
    return decode_json(read_topic(spark, folder, JSON_MESSAGES).select("timestamp", "value"), "skip")


def _lateness_bin(lateness):
    return (
        F.when(lateness < 0, F.lit("future"))
        .when(lateness < 60, F.lit("0-59s"))
        .when(lateness < 3600, F.lit("1-59m"))
        .when(lateness < 86400, F.lit("1-23h"))
        .otherwise(F.lit("1d+"))
    )


def message_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages per lateness bin (arrival second minus request second), with the bin's range."""
    m = _valid_json(spark, folder)
    us = F.unix_micros(F.col(MESSAGE_TIME))
    arrival_s = (us - F.pmod(us, F.lit(_MICROS))) / F.lit(_MICROS)
    # a request time near either end of 64 bits gives the longest lateness that fits
    beyond = F.when(F.col("timestamp") < 0, F.lit(2**63 - 1)).otherwise(F.lit(-(2**63)))
    lateness = F.coalesce(F.try_subtract(arrival_s.cast("bigint"), F.col("timestamp")), beyond)
    staged = m.select(lateness.alias("lateness"))
    return staged.groupBy(_lateness_bin(F.col("lateness")).alias("lateness_bin")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("lateness").alias("min_lateness"),
        F.max("lateness").alias("max_lateness"),
    )


MESSAGE_LATENESS_PROFILE_SQL = f"""
WITH v AS (
  SELECT CAST(floor(epoch_us(timestamp) / 1000000) AS BIGINT)
         - CAST(json_extract(decode(value), '$.timestamp') AS BIGINT) AS lateness
  FROM json_messages WHERE {JSON_VALID_SQL})
SELECT CASE WHEN lateness < 0 THEN 'future' WHEN lateness < 60 THEN '0-59s' WHEN lateness < 3600 THEN '1-59m'
            WHEN lateness < 86400 THEN '1-23h' ELSE '1d+' END AS lateness_bin,
       count(*) AS messages, min(lateness) AS min_lateness, max(lateness) AS max_lateness
FROM v GROUP BY 1
"""


def late_requests_per_batch(spark: SparkSession, folder: str, width: int = 300) -> DataFrame:
    """Per arrival batch: valid messages, and those created before it began or after it ended."""
    m = _valid_json(spark, folder)
    start_us = _floor_micros(F.col(MESSAGE_TIME), width)
    staged = m.select(start_us.alias("_start_us"), F.col("timestamp").alias("_req"))
    start_s = F.col("_start_us") / F.lit(_MICROS)
    per_batch = staged.groupBy("_start_us").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_req") < start_s).alias("late"),
        F.count_if(F.col("_req") >= start_s + F.lit(int(width))).alias("future"),
    )
    return per_batch.select(F.timestamp_micros("_start_us").alias("batch_start"), "messages", "late", "future")


LATE_REQUESTS_PER_BATCH_SQL = f"""
WITH v AS (
  SELECT CAST(floor(epoch_us(timestamp) / 300000000) AS BIGINT) * 300 AS b,
         CAST(json_extract(decode(value), '$.timestamp') AS BIGINT) AS ts
  FROM json_messages WHERE {JSON_VALID_SQL})
SELECT make_timestamp(b * 1000000) AS batch_start, count(*) AS messages,
       count(*) FILTER (WHERE ts < b) AS late, count(*) FILTER (WHERE ts >= b + 300) AS future
FROM v GROUP BY b
"""


def _both_topics(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic(spark, folder, JSON_MESSAGES).unionByName(read_topic(spark, folder, AVRO_MESSAGES))


def partition_offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: messages, offset range, arrival span and NULL values."""
    m = _both_topics(spark, folder).select("topic", "partition", "offset", "timestamp", F.col("value").isNull().alias("_null"))
    return m.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
        F.count_if("_null").alias("null_values"),
    )


PARTITION_OFFSET_SUMMARY_SQL = """
SELECT topic, partition, count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       CAST(min(timestamp) AS TIMESTAMP) AS first_arrival, CAST(max(timestamp) AS TIMESTAMP) AS last_arrival,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM (SELECT * FROM json_messages UNION ALL SELECT * FROM avro_messages) GROUP BY topic, partition
"""


def payload_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: messages and how many a strict consumer could not decode."""
    j = parse_json_requests(read_topic(spark, folder, JSON_MESSAGES).select("topic", "partition", "value"))
    a = parse_avro_requests(read_topic(spark, folder, AVRO_MESSAGES).select("topic", "partition", "value"))
    both = j.select("topic", "partition", REASON).unionByName(a.select("topic", "partition", REASON))
    return both.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col(REASON).isNotNull()).alias("invalid")
    )


def throughput_by_bucket(spark: SparkSession, folder: str, width: int = 60) -> DataFrame:
    """Message arrivals per ``width``-second bucket, cumulative count and cumulative rate.

    The running sum is a window over bucket totals, one row per bucket, never over raw
    messages; the earliest arrival is a scalar subquery.
    """
    m = read_topic(spark, folder, JSON_MESSAGES).select("timestamp")
    first_us = m.select(F.min(F.unix_micros("timestamp"))).scalar()
    w_us = int(width) * _MICROS
    per_bucket = m.groupBy(_floor_micros(F.col("timestamp"), width).alias("_b")).agg(F.count(F.lit(1)).alias("messages"))
    running = F.sum("messages").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end_us = F.col("_b") + F.lit(w_us)
    return per_bucket.select(
        F.timestamp_micros(end_us).alias("bucket_end"),
        "messages",
        running.alias("cumulative"),
        (running / ((end_us - first_us) / F.lit(float(_MICROS)))).alias("rate"),
    )


THROUGHPUT_BY_BUCKET_SQL = """
WITH b AS (SELECT CAST(floor(epoch_us(timestamp) / 60000000) AS BIGINT) * 60000000 AS b_us, count(*) AS messages
           FROM json_messages GROUP BY 1)
SELECT make_timestamp(b_us + 60000000) AS bucket_end, messages,
       CAST(sum(messages) OVER (ORDER BY b_us) AS BIGINT) AS cumulative,
       sum(messages) OVER (ORDER BY b_us)
         / ((b_us + 60000000 - (SELECT min(epoch_us(timestamp)) FROM json_messages)) / 1e6) AS rate
FROM b
"""


def quarantine_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable messages per topic and reason, with the arrival span of each kind.

    What an operator looks at when a strict consumer has stopped: which kind of bad payload
    arrives, on which topic, since when. Valid messages give no row.
    """
    cols = ["topic", "timestamp", "value"]
    j = parse_json_requests(read_topic(spark, folder, JSON_MESSAGES).select(*cols))
    a = parse_avro_requests(read_topic(spark, folder, AVRO_MESSAGES).select(*cols))
    both = j.select("topic", MESSAGE_TIME, REASON).unionByName(a.select("topic", MESSAGE_TIME, REASON))
    return both.groupBy("topic", REASON).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min(MESSAGE_TIME).alias("first_arrival"),
        F.max(MESSAGE_TIME).alias("last_arrival"),
    ).filter(F.col(REASON).isNotNull())
