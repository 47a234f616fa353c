"""Clients watched on the request topics: who fell silent, and who sends to both.

Each job lands what a trigger says about its clients under the batch id, in few rows, and a
trigger that is run again replaces its own. The reports are taken from all landed rows, so they
are current after every trigger and do not depend on the order in which messages were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwire.config import run_dir
from clickwire.operators.either_codec import parse_requests
from clickwire.operators.payloads import MESSAGE_TIME, keep_valid
from clickwire.plans.sql_snippets import JSON_VALID_SQL
from clickwire.plans.streams import REPLAY, run_to_end
from clickwire.sources.tables import AVRO_MESSAGES, JSON_MESSAGES
from clickwire.sources.topics import stream_topic
from clickwire.streaming import jobs

SECOND = 1_000_000
DAY = 86_400 * SECOND
_STAY = "ip string, first bigint, last bigint, messages bigint"


def _stays(rows: DataFrame, silence: int, slice_micros: int | None = None) -> DataFrame:
    """``ip, first, last, messages``: rows of the same columns joined where at most ``silence`` microseconds part them."""
    rows = rows.withColumn("slice", F.floor(F.col("first") / slice_micros) if slice_micros else F.lit(0))
    order = Window.partitionBy("ip", "slice").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = rows.withColumn("fresh", F.coalesce(F.col("first") - reached > silence, F.lit(True)).cast("int"))
    return fresh.withColumn("stay", F.sum("fresh").over(order)).groupBy("ip", "slice", "stay").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("messages").alias("messages")).drop("slice", "stay")


def start_client_watch(messages: DataFrame, out: str, checkpoint: str, silence: int = 3600, trigger: dict | None = None,
                       name: str | None = None) -> StreamingQuery:
    """Land when each client of a JSON topic sent: from when to when without a silence, and how often.

    Within a trigger that is worked out for each day apart, so a client with a large part of all
    messages is spread over several tasks.
    """
    valid = keep_valid(jobs.parse(messages, jobs.JSON)).select("ip", F.unix_micros(MESSAGE_TIME).alias("first"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        moments = batch.groupBy("ip", "first").agg(F.count("*").alias("messages")).select("ip", "first", F.col("first").alias("last"), "messages")
        _stays(moments, silence * SECOND, max(DAY, silence * SECOND)).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = valid.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit)
    writer = writer.queryName(name) if name else writer
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_silences(spark: SparkSession, out: str, silence: int = 3600) -> DataFrame:
    """Every silence so far, lasting ones with no ``next_arrival``: ``ip, last_arrival, messages, next_arrival``.

    The time reached is that of the latest message of any client, so a silence shows as soon as
    others have sent for long enough, without a word from the client itself.
    """
    stays = _stays(jobs.stored(spark, out, _STAY), silence * SECOND)
    now = stays.agg(F.max("last")).scalar()
    order = Window.partitionBy("ip").orderBy("first")
    rows = stays.select("ip", "last", F.sum("messages").over(order).alias("messages"), F.lead("first").over(order).alias("next"))
    return rows.where(F.col("next").isNotNull() | (now - F.col("last") > silence * SECOND)).select(
        "ip", F.timestamp_micros("last").alias("last_arrival"), "messages", F.timestamp_micros("next").alias("next_arrival"))


def silent_client_alerts(spark: SparkSession, folder: str, silence: int = 3600, out: str | None = None) -> DataFrame:
    """Clients of the JSON topic that sent nothing for over ``silence`` seconds, and when they came back."""
    base = out or run_dir(spark, "silent_client_alerts")
    run_to_end(start_client_watch(stream_topic(spark, folder, JSON_MESSAGES), f"{base}/sink", f"{base}/checkpoint", silence, trigger=REPLAY))
    return read_silences(spark, f"{base}/sink", silence)


SILENT_CLIENT_ALERTS_SQL = f"""
WITH v AS (SELECT json_extract_string(decode(value), '$.ip') AS ip, timestamp AS t FROM json_messages WHERE {JSON_VALID_SQL}),
m AS (SELECT ip, t, count(*) AS n FROM v GROUP BY ALL),
s AS (SELECT ip, t, sum(n) OVER w AS messages, lead(t) OVER w AS next FROM m WINDOW w AS (PARTITION BY ip ORDER BY t))
SELECT ip, CAST(t AS TIMESTAMP) AS last_arrival, CAST(messages AS BIGINT) AS messages, CAST(next AS TIMESTAMP) AS next_arrival
FROM s WHERE epoch_us(coalesce(next, (SELECT max(t) FROM v))) - epoch_us(t) > 3600000000
"""


def start_topic_overlap(json_topic: DataFrame, avro_topic: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                        name: str | None = None) -> StreamingQuery:
    """Land when each client sent to either of two topics, whichever format a message uses."""
    side = lambda topic, number: topic.withColumn("side", F.lit(number))
    valid = keep_valid(parse_requests(side(json_topic, 0).unionByName(side(avro_topic, 1)))).select(
        "ip", F.unix_micros(MESSAGE_TIME).alias("at"), "side")

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("ip", "at", "side").agg(F.count("*").alias("messages")).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = valid.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit)
    writer = writer.queryName(name) if name else writer
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_topic_overlap(spark: SparkSession, out: str, within: int = 300) -> DataFrame:
    """Clients with messages on both topics at most ``within`` seconds apart, and how many on each.

    A message needs only its nearest neighbours on the other topic, so no pairs are built. They
    are looked up within slices of time, to which the edges of the neighbouring slices are added.
    """
    reach = within * SECOND
    width = max(3600 * SECOND, 2 * reach)
    own = F.floor(F.col("at") / width)
    landed = jobs.stored(spark, out, "ip string, at bigint, side int, messages bigint")
    sliced = landed.withColumn("slice", F.explode(F.array_distinct(F.array(
        own, F.floor((F.col("at") - reach) / width), F.floor((F.col("at") + reach) / width)))))
    order = Window.partitionBy("ip", "slice").orderBy("at")
    earlier, later = order.rangeBetween(Window.unboundedPreceding, 0), order.rangeBetween(0, Window.unboundedFollowing)
    at = lambda side: F.when(F.col("side") == side, F.col("at"))
    seen = sliced.select("*", *[f(at(side)).over(w).alias(f"{mark}_{side}") for side in (0, 1)
                                for f, w, mark in ((F.max, earlier, "before"), (F.min, later, "after"))])
    other = lambda mark: F.when(F.col("side") == 0, F.col(f"{mark}_1")).otherwise(F.col(f"{mark}_0"))
    close = F.coalesce(F.col("at") - other("before") <= reach, F.lit(False)) | F.coalesce(other("after") - F.col("at") <= reach, F.lit(False))
    matched = seen.where((F.col("slice") == own) & close)
    count = lambda side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col("messages"))), F.lit(0).cast("long"))
    return matched.groupBy("ip").agg(count(0).alias("json_matched"), count(1).alias("avro_matched"),
                                     F.timestamp_micros(F.min("at")).alias("first_matched"), F.timestamp_micros(F.max("at")).alias("last_matched"))


def clients_on_both_topics(spark: SparkSession, folder: str, within: int = 300, out: str | None = None) -> DataFrame:
    """Clients whose requests reach both topics within ``within`` seconds: those still sending to both."""
    base = out or run_dir(spark, "clients_on_both_topics")
    run_to_end(start_topic_overlap(stream_topic(spark, folder, JSON_MESSAGES), stream_topic(spark, folder, AVRO_MESSAGES),
                                   f"{base}/sink", f"{base}/checkpoint", trigger=REPLAY))
    return read_topic_overlap(spark, f"{base}/sink", within)
