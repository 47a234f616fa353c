"""Requests set against earlier ones: a client's previous request, reach over time, unusual hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwire.config import run_dir
from clickwire.operators.as_of import latest_before
from clickwire.operators.json_codec import parse_json_requests
from clickwire.operators.payloads import MESSAGE_TIME, keep_valid
from clickwire.plans.sql_snippets import JSON_FIELDS_SQL, JSON_VALID_SQL
from clickwire.sources.tables import JSON_MESSAGES, requests
from clickwire.sources.topics import read_topic

HOUR = 3600


def previous_request_lookup(spark: SparkSession, folder: str, slice_seconds: int = HOUR) -> DataFrame:
    """Each message on the JSON topic with its client's last landed request from before it, if any."""
    landed = requests(spark, folder).select("ip", F.col("timestamp").alias("at"), F.struct("timestamp", "uuid", "origin").alias("fact"))
    messages = keep_valid(parse_json_requests(read_topic(spark, folder, JSON_MESSAGES))).select("partition", "offset", "ip", F.col("timestamp").alias("at"))
    return latest_before(messages, landed, ["ip"], slice_seconds).select(
        "partition", "offset", "ip", F.col("at").alias("timestamp"), F.col("latest.uuid").alias("previous_uuid"),
        F.col("latest.origin").alias("previous_origin"), F.col("latest.timestamp").alias("previous_timestamp"))


PREVIOUS_REQUEST_LOOKUP_SQL = f"""
WITH m AS (SELECT partition, "offset", f.ip, f.timestamp FROM (SELECT partition, "offset", value, row_number() OVER () AS i FROM json_messages WHERE {JSON_VALID_SQL}) v,
           LATERAL (SELECT {JSON_FIELDS_SQL} FROM (SELECT v.value AS value)) f),
r AS (SELECT ip, timestamp, max(struct_pack(u := uuid, o := origin)) AS best FROM requests GROUP BY ip, timestamp)
SELECT m.partition, m."offset", m.ip, m.timestamp, r.best.u AS previous_uuid, r.best.o AS previous_origin, r.timestamp AS previous_timestamp
FROM m ASOF LEFT JOIN r ON m.ip = r.ip AND m.timestamp > r.timestamp
"""


def hourly_reach(spark: SparkSession, folder: str, out: str, precision: int = 14) -> DataFrame:
    """Store one row per hour of request time under ``out``: ``hour, requests, sketch`` of the client addresses."""
    hour = (F.floor(F.col("timestamp") / HOUR) * HOUR).alias("hour")
    requests(spark, folder).groupBy(hour).agg(
        F.count("*").alias("requests"), F.hll_sketch_agg("ip", precision).alias("sketch")).write.parquet(out)
    return spark.read.parquet(out)


def reach_over(hours: DataFrame, ranges: DataFrame) -> DataFrame:
    """Requests and distinct clients of each range (``range_start, range_end``, whole hours) from stored hours alone."""
    asked = ranges.distinct()
    each = asked.where("range_start < range_end").withColumn(
        "hour", F.explode(F.sequence("range_start", F.col("range_end") - HOUR, F.lit(HOUR).cast("long"))))
    found = each.join(hours, "hour").groupBy("range_start", "range_end").agg(
        F.sum("requests").alias("requests"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("clients"))
    nothing = F.lit(0).cast("long")
    return asked.join(found, ["range_start", "range_end"], "left").select(
        "range_start", "range_end", F.coalesce("requests", nothing).alias("requests"), F.coalesce("clients", nothing).alias("clients"))


def client_reach_over_ranges(spark: SparkSession, folder: str, ranges: list[tuple[int, int]] | None = None, out: str | None = None) -> DataFrame:
    """How many requests and distinct clients any range of hours has, by default the day that ends with each hour.

    Hours are summarised once, in a sketch that can be merged, so a client seen in several hours
    counts once and no request is read again. Counts of clients are off by about 1%.
    """
    hours = hourly_reach(spark, folder, out or run_dir(spark, "client_reach"))
    if ranges is None:
        asked = hours.select((F.col("hour") - 23 * HOUR).alias("range_start"), (F.col("hour") + HOUR).alias("range_end"))
    else:
        asked = spark.createDataFrame([(int(a), int(b)) for a, b in ranges], "range_start bigint, range_end bigint")
    return reach_over(hours, asked)


def _median(values: Column) -> Column:
    """The median of an even number of values."""
    ordered, half = F.array_sort(values), F.floor(F.size(values) / 2).cast("int")
    return (F.get(ordered, half - 1) + F.get(ordered, half)) / 2.0


def unusual_agent_traffic(spark: SparkSession, folder: str, hours: int = 24, times: float = 3.0) -> DataFrame:
    """Each agent's messages per hour of arrival beside the median of its ``hours`` hours before.

    An hour is unusual if it lies more than ``times`` median deviations away. Messages are counted
    first; hours in which an agent sent nothing are then filled in with 0.
    """
    valid = keep_valid(parse_json_requests(read_topic(spark, folder, JSON_MESSAGES)))
    hour = (F.floor(F.unix_seconds(MESSAGE_TIME) / HOUR) * HOUR).alias("hour")
    counted = valid.groupBy("user_agent", hour).agg(F.count("*").alias("messages"))
    bounds = counted.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).first()
    agents = counted.select("user_agent").distinct()
    every = agents.select("user_agent", F.explode(
        F.sequence(F.lit(bounds["first"] or 0).cast("long"), F.lit(bounds["last"] or 0).cast("long"), F.lit(HOUR).cast("long"))).alias("hour"))
    filled = every.select("*", F.lit(0).cast("long").alias("messages")).union(counted).groupBy("user_agent", "hour").agg(F.sum("messages").alias("messages"))
    order = Window.partitionBy("user_agent").orderBy("hour")
    past = filled.withColumn("past", F.collect_list("messages").over(order.rowsBetween(-hours, -1))).where(F.size("past") == hours)
    usual = past.withColumn("usual", _median(F.col("past")))
    spread = usual.withColumn("deviation", _median(F.transform("past", lambda n: F.abs(n - F.col("usual")))))
    return spread.select("user_agent", F.timestamp_seconds("hour").alias("hour"), "messages", "usual", "deviation",
                         (F.abs(F.col("messages") - F.col("usual")) > times * F.greatest("deviation", F.lit(1.0))).alias("unusual"))


UNUSUAL_AGENT_TRAFFIC_SQL = f"""
WITH c AS (SELECT json_extract_string(decode(value), '$.userAgent') AS a, epoch_us(timestamp) // 3600000000 AS h, count(*) AS n
           FROM json_messages WHERE {JSON_VALID_SQL} GROUP BY ALL),
g AS (SELECT a, h FROM (SELECT DISTINCT a FROM c), (SELECT unnest(range(min(h), max(h) + 1)) AS h FROM c)),
f AS (SELECT g.a, g.h, coalesce(n, 0) AS n FROM g LEFT JOIN c ON g.h = c.h AND g.a IS NOT DISTINCT FROM c.a),
p AS (SELECT *, list(n) OVER (PARTITION BY a ORDER BY h ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS past FROM f),
u AS (SELECT *, list_median(past) AS usual FROM p WHERE len(past) = 24),
d AS (SELECT *, list_median([abs(x - usual) FOR x IN past]) AS deviation FROM u)
SELECT a AS user_agent, make_timestamp(h * 3600000000) AS hour, n AS messages, usual, deviation, abs(n - usual) > 3 * greatest(deviation, 1) AS unusual FROM d
"""
