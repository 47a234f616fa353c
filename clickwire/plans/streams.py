"""Streaming jobs replayed over the offline topic tables.

Each function declares the streaming query a deployment runs continuously, runs it over
the topic table from the earliest message with an ``availableNow`` trigger (every
message present, then stop), and returns what the sink holds. ``out`` is the folder for
the sink and the checkpoint (a new one under ``spark.checkpoint.dir`` by default); run
again with the same ``out`` to resume from the checkpoint instead of starting over.

The given tables may hold undecodable payloads, so these replays leave them out by default;
the streams themselves (``jobs.decode``) stop at the first one unless told to skip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwire.config import run_dir
from clickwire.functions.urls import search_term
from clickwire.plans.sql_snippets import JSON_FIELDS_SQL, JSON_VALID_SQL
from clickwire.schema import REQUEST_FIELDS, TOPIC_SCHEMA
from clickwire.sources.tables import AVRO_MESSAGES, JSON_MESSAGES
from clickwire.sources.topics import read_topic, stream_kafka, stream_topic
from clickwire.streaming import jobs

REPLAY = {"availableNow": True}
_TABLES = {jobs.JSON: JSON_MESSAGES, jobs.AVRO: AVRO_MESSAGES}


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for a query with a bounded trigger to finish; re-raise its failure.

    With ``timeout_seconds`` a query still running after that long is stopped and an error
    is raised.
    """
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(float(timeout_seconds)):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} still running after {timeout_seconds} s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {err}")


def last_batch(query: StreamingQuery) -> int | None:
    """The id of the last batch a finished query ran, or None when it ran none."""
    progress = query.lastProgress
    if progress is None or int(progress.get("numInputRows", 0)) == 0:
        return None
    return int(progress["batchId"])


def _paths(spark: SparkSession, job: str, out: str | None) -> tuple[str, str]:
    base = out or run_dir(spark, job)
    return f"{base}/sink", f"{base}/checkpoint"


def _source(spark: SparkSession, folder: str, payload_format: str, max_files_per_trigger=None) -> DataFrame:
    return stream_topic(spark, folder, _TABLES[payload_format], max_files_per_trigger)


def _ranking(spark, folder, payload_format, by_browser, bad_payloads, out, console, job) -> DataFrame:
    sink, ckpt = _paths(spark, job, out)
    decoded = jobs.decode(_source(spark, folder, payload_format), payload_format, bad_payloads)
    key = "browser" if by_browser else "user_agent"
    query = jobs.start_running_ranking(decoded, sink, ckpt, key=key, by_browser=by_browser, console=console, trigger=REPLAY)
    run_to_end(query)
    return jobs.read_ranking(spark, sink, last_batch(query), key)


def running_agent_ranking(spark: SparkSession, folder: str, bad_payloads: str = "skip", out: str | None = None,
                          console: bool = True) -> DataFrame:
    """Running count per raw agent over the Avro topic, the whole ranking after every trigger.

    The first 20 rows are also printed after every trigger, untruncated, unless ``console`` is off.
    """
    return _ranking(spark, folder, jobs.AVRO, False, bad_payloads, out, console, "running_agent_ranking")


def json_topic_running_ranking(spark: SparkSession, folder: str, bad_payloads: str = "skip", out: str | None = None,
                               console: bool = True) -> DataFrame:
    """Running count per raw agent over the JSON topic, the whole ranking after every trigger.

    The first 20 rows are also printed after every trigger, untruncated, unless ``console`` is off.
    """
    return _ranking(spark, folder, jobs.JSON, False, bad_payloads, out, console, "json_topic_running_ranking")


def browser_family_running_ranking(spark: SparkSession, folder: str, bad_payloads: str = "skip",
                                   out: str | None = None, console: bool = False) -> DataFrame:
    """Running count per browser family label over the Avro topic, ranked after every trigger."""
    return _ranking(spark, folder, jobs.AVRO, True, bad_payloads, out, console, "browser_family_running_ranking")


def _arrival(spark, folder, payload_format, by_browser, bad_payloads, out, job, width=jobs.ARRIVAL_BATCH_SECONDS) -> DataFrame:
    sink, ckpt = _paths(spark, job, out)
    decoded = jobs.decode(_source(spark, folder, payload_format), payload_format, bad_payloads)
    run_to_end(jobs.start_arrival_batch_counts(decoded, sink, ckpt, by_browser=by_browser, width=width, trigger=REPLAY))
    return jobs.read_arrival_batch_counts(spark, sink, "browser" if by_browser else "user_agent")


def arrival_batch_agent_counts(spark: SparkSession, folder: str, bad_payloads: str = "skip",
                               out: str | None = None) -> DataFrame:
    """Requests per raw agent within each 300-second arrival batch of the Avro topic."""
    return _arrival(spark, folder, jobs.AVRO, False, bad_payloads, out, "arrival_batch_agent_counts")


def json_topic_batch_counts(spark: SparkSession, folder: str, bad_payloads: str = "skip",
                            out: str | None = None) -> DataFrame:
    """Requests per raw agent within each 300-second arrival batch of the JSON topic."""
    return _arrival(spark, folder, jobs.JSON, False, bad_payloads, out, "json_topic_batch_counts")


def arrival_batch_family_counts(spark: SparkSession, folder: str, bad_payloads: str = "skip",
                                out: str | None = None) -> DataFrame:
    """Requests per browser family label within each 300-second arrival batch of the JSON topic."""
    return _arrival(spark, folder, jobs.JSON, True, bad_payloads, out, "arrival_batch_family_counts")


def topic_stream_read(spark: SparkSession, folder: str, topic: str = JSON_MESSAGES, max_files_per_trigger: int | None = None,
                      out: str | None = None, bootstrap_servers: str | None = None, max_messages_per_trigger: int | None = None,
                      options: dict | None = None) -> DataFrame:
    """Every message of a topic exactly once, all seven columns unchanged.

    ``topic`` is 'json_messages' or 'avro_messages'. With ``bootstrap_servers`` it is any topic
    of that Kafka cluster instead, and ``options`` are handed to the consumer.
    ``max_messages_per_trigger`` caps a trigger. Offline, where a trigger takes whole files, the
    messages are first dealt into files of that size.
    """
    sink, ckpt = _paths(spark, "topic_stream_read", out)
    if bootstrap_servers:
        source = stream_kafka(spark, bootstrap_servers, topic, max_offsets_per_trigger=max_messages_per_trigger, options=options)
    elif topic in _TABLES.values():
        if max_messages_per_trigger:
            staged = f"{ckpt}-messages-{int(max_messages_per_trigger)}"
            read_topic(spark, folder, topic).write.mode("ignore").option("maxRecordsPerFile", int(max_messages_per_trigger)).parquet(staged)
            source = stream_topic(spark, staged, max_files_per_trigger=1)
        else:
            source = stream_topic(spark, folder, topic, max_files_per_trigger)
    else:
        raise ValueError(f"topic must be one of {sorted(_TABLES.values())}, not {topic!r}")
    run_to_end(jobs.start_topic_copy(source, sink, ckpt, trigger=REPLAY))
    return jobs.stored(spark, sink, TOPIC_SCHEMA)


def topic_decode_quarantine(spark: SparkSession, folder: str, format: str = jobs.JSON,
                            out: str | None = None) -> DataFrame:
    """Decode a topic without ever stopping: request rows land, bad messages are quarantined.

    ``format`` is 'json' (the JSON topic) or 'avro' (the Avro topic). Returns the
    quarantined messages; ``landed_requests`` reads the request rows.
    """
    sink, ckpt = _paths(spark, "topic_decode_quarantine", out)
    run_to_end(jobs.start_decode_quarantine(_source(spark, folder, format), format, sink, ckpt, trigger=REPLAY))
    return jobs.read_lane(spark, sink, "quarantine", ["topic", "partition", "offset", "key", "value", "reason"])


def landed_requests(spark: SparkSession, out: str) -> DataFrame:
    """The request rows landed by ``topic_decode_quarantine`` run with ``out``."""
    return jobs.read_lane(spark, f"{out}/sink", "published", list(REQUEST_FIELDS))


def topic_to_request_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upsert the JSON topic into a request table keyed by uuid (latest message wins)."""
    base = out or run_dir(spark, "topic_to_request_table")
    table = f"{base}/table"
    run_to_end(
        jobs.start_request_table_upsert(
            _source(spark, folder, jobs.JSON), table, f"{base}/quarantine", f"{base}/checkpoint", trigger=REPLAY
        )
    )
    jobs.compact_request_table(spark, table)
    return jobs.read_request_table(spark, table)


def search_value_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Requests and total price per day of request time and search term, each request counted once.

    It rests on the request table that the JSON topic keeps current: a late request counts on its
    own past day, a newer copy replaces what the older one added, and messages that are read again
    change nothing. Run again with the same ``out`` to take in what has arrived since.
    """
    table = topic_to_request_table(spark, folder, out)
    day = F.to_date(F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int")))
    by_origin = table.groupBy(day.alias("day"), "origin").agg(F.count("*").alias("n"), F.sum("price").alias("price"))
    return by_origin.groupBy("day", search_term(F.col("origin")).alias("term")).agg(
        F.sum("n").alias("requests"), F.sum("price").alias("total_price"))


def agent_dimension_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every agent seen on the JSON topic with message count and first and last arrival."""
    sink, ckpt = _paths(spark, "agent_dimension_upsert", out)
    query = jobs.start_agent_dimension(_source(spark, folder, jobs.JSON), sink, ckpt, trigger=REPLAY)
    run_to_end(query)
    return jobs.read_agent_dimension(spark, sink, last_batch(query))


def event_time_window_counts(spark: SparkSession, folder: str, out: str | None = None, width: str = "300 seconds",
                             watermark: str = "10 minutes") -> DataFrame:
    """Requests per agent in 300-second windows of request time, late requests dropped by a watermark."""
    sink, ckpt = _paths(spark, "event_time_window_counts", out)
    decoded = jobs.decode(_source(spark, folder, jobs.JSON), jobs.JSON, "skip")
    run_to_end(jobs.start_event_time_windows(decoded, sink, ckpt, width=width, watermark=watermark, trigger=REPLAY))
    return jobs.read_event_time_windows(spark, sink)


def event_time_family_window_counts(spark: SparkSession, folder: str, out: str | None = None,
                                    width: str = "300 seconds", watermark: str = "10 minutes") -> DataFrame:
    """Requests per browser family label in 300-second windows of request time, late requests dropped."""
    sink, ckpt = _paths(spark, "event_time_family_window_counts", out)
    decoded = jobs.decode(_source(spark, folder, jobs.JSON), jobs.JSON, "skip")
    run_to_end(jobs.start_event_time_windows(decoded, sink, ckpt, width=width, watermark=watermark, trigger=REPLAY,
                                             by_browser=True))
    return jobs.read_event_time_windows(spark, sink, "browser")


def live_throughput_stream(spark: SparkSession, folder: str, out: str | None = None,
                           max_files_per_trigger: int | None = 1) -> DataFrame:
    """Cumulative messages per second, reported after every trigger while the JSON topic is consumed."""
    sink, ckpt = _paths(spark, "live_throughput_stream", out)
    src = _source(spark, folder, jobs.JSON, max_files_per_trigger)
    run_to_end(jobs.start_throughput_meter(src, sink, ckpt, trigger=REPLAY))
    return jobs.read_throughput(spark, sink)


# Reference SQL (DuckDB) for the replayed streams whose result does not depend on a policy.
AGENT_DIMENSION_UPSERT_SQL = f"""
SELECT json_extract_string(decode(value), '$.userAgent') AS user_agent, count(*) AS messages,
       CAST(min(timestamp) AS TIMESTAMP) AS first_arrival, CAST(max(timestamp) AS TIMESTAMP) AS last_arrival
FROM json_messages WHERE {JSON_VALID_SQL} AND json_extract_string(decode(value), '$.userAgent') IS NOT NULL
GROUP BY 1
"""

TOPIC_TO_REQUEST_TABLE_SQL = f"""
SELECT uuid, origin, ip, user_agent, timestamp, latitude, longitude, price FROM (
  SELECT {JSON_FIELDS_SQL},
         row_number() OVER (PARTITION BY json_extract_string(decode(value), '$.uuid')
                            ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS r
  FROM json_messages WHERE {JSON_VALID_SQL}) WHERE r = 1
"""

SEARCH_VALUE_TABLE_SQL = f"""
SELECT CAST(make_timestamp(timestamp * 1000000) AS DATE) AS day,
       CASE WHEN regexp_matches(origin, '^[^?#]*\\?([^&#]*&)*?q=') THEN
         url_decode(replace(regexp_extract(origin, '^[^?#]*\\?(?:[^&#]*&)*?q=([^&#]*)', 1), '+', '%2B')) END AS term,
       count(*) AS requests, sum(price) AS total_price
FROM ({TOPIC_TO_REQUEST_TABLE_SQL}) GROUP BY 1, 2
"""

TOPIC_STREAM_READ_SQL = """
SELECT key, value, topic, partition, "offset", CAST(timestamp AS TIMESTAMP) AS timestamp, timestampType
FROM json_messages
"""
