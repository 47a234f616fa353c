"""Erasing one client's requests from every stored copy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwire.config import run_dir
from clickwire.operators.either_codec import parse_requests
from clickwire.operators.lanes import LANE, PUBLISHED, QUARANTINE, read_lane
from clickwire.operators.payloads import MESSAGE_TIME, REASON
from clickwire.plans.exports import export_records
from clickwire.sources.tables import AVRO_MESSAGES, EXPORT_FILES, JSON_MESSAGES, REQUESTS, export_files, requests
from clickwire.sources.topics import read_topic

ERASED = "erased"


def _divide(rows: DataFrame, content: dict[str, Column], ip: str, out: str) -> None:
    """Write ``content`` of each row to the lane of ``out`` that it belongs to.

    Rows with a ``reason`` go to quarantine. Of a row with the client's address nothing is
    written but that there was one, so that it can be counted.
    """
    lane = F.when(F.col(REASON).isNotNull(), QUARANTINE).when(F.col("ip") == ip, ERASED).otherwise(PUBLISHED)
    marked = rows.select(lane.alias(LANE), F.col(REASON).alias(REASON), *[c.alias(name) for name, c in content.items()])
    marked.select(LANE, *[F.when(F.col(LANE) != ERASED, F.col(c)).alias(c) for c in (REASON, *content)]).write.partitionBy(LANE).parquet(out)


def _counts(spark: SparkSession, store: str, out: str) -> DataFrame:
    """One row for a divided store, also where it is empty."""
    lanes = spark.read.schema(f"{REASON} string, {LANE} string").parquet(out)
    count = lambda lane: F.count_if(F.col(LANE) == lane)
    return lanes.agg(F.count("*").alias("records"), count(ERASED).alias("erased"), count(QUARANTINE).alias("quarantined"),
                     count(PUBLISHED).alias("kept")).select(F.lit(store).alias("store"), "*")


def client_erasure(spark: SparkSession, folder: str, ip: str = "198.51.100.23", out: str | None = None) -> DataFrame:
    """Write both topics, the request table and the export anew without one client's requests.

    Returns, for each store, how many records it had and how many were erased, quarantined and
    kept. Records that cannot be read may hold the address, so they move to ``lane=quarantine``
    of their store with their place and a reason. Messages without a value hold nothing and stay.

    ``out/<store>/lane=published`` has the kept records as they were; ``out/export_files`` has
    the export's files again, built from them.
    """
    out = out or run_dir(spark, "client_erasure")
    for topic in (JSON_MESSAGES, AVRO_MESSAGES):
        messages = read_topic(spark, folder, topic)
        empty = F.coalesce(F.length("value") == 0, F.lit(True))
        rows = parse_requests(messages).withColumn(REASON, F.when(~empty, F.col(REASON)))
        _divide(rows, {c: F.col(MESSAGE_TIME if c == "timestamp" else c) for c in messages.columns}, ip, f"{out}/{topic}")
    landed = requests(spark, folder)
    _divide(landed.withColumn(REASON, F.lit(None).cast("string")), {c: F.col(c) for c in landed.columns}, ip, f"{out}/{REQUESTS}")
    place = ["path", "record_no", "record"]
    _divide(export_records(spark, folder), {c: F.col(c) for c in place}, ip, f"{out}/export_records")

    kept = read_lane(spark, f"{out}/export_records/{LANE}={PUBLISHED}", place, "path string, record_no int, record string")
    bodies = kept.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("record_no", "record"))).alias("records"))
    export_files(spark, folder).select("path").join(bodies, "path", "left").select(
        "path", F.coalesce(F.array_join("records.record", ""), F.lit("")).alias("body")).write.parquet(f"{out}/{EXPORT_FILES}")

    written = {JSON_MESSAGES: JSON_MESSAGES, AVRO_MESSAGES: AVRO_MESSAGES, REQUESTS: REQUESTS, EXPORT_FILES: "export_records"}
    return reduce(DataFrame.union, [_counts(spark, store, f"{out}/{name}") for store, name in written.items()])
