"""Synthetic requests: reproducible tables, CSV exports and a live publisher.

Rows are made by ``spark.range`` and column expressions; every draw hashes (seed, draw
name, row id), so the same arguments give the same rows however the range is split.
Raw agents are drawn from the distinct agents of the request table: the catalog is
numbered 0..A-1 and each row picks one by a uniform draw, joined on that number.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwire.config import checkpoint_root, run_dir
from clickwire.functions.browser import browser_family
from clickwire.functions.draws import (
    PLAIN_PRICE_SCALE,
    ipv4,
    latitude_for_browser,
    price_for_browser,
    skewed_price,
    uniform_between,
    uniform_int,
    uuid_v4,
)
from clickwire.functions.urls import search_url
from clickwire.operators.csv_codec import parse_request_records, read_csv_bodies, split_records, write_requests_csv
from clickwire.operators.json_codec import json_value
from clickwire.operators.numbering import dense_index
from clickwire.operators.payloads import apply_policy
from clickwire.schema import REQUEST_FIELDS
from clickwire.sources.tables import requests as read_requests
from clickwire.sources.topics import publish_kafka

DEFAULT_HOST = "search.example.test"
DEFAULT_T0 = 1714953600  # 2024-05-06 00:00:00 UTC
# The largest agent catalog that is broadcast to the generating tasks; above it the
# pick is a shuffle join on the agent number.
BROADCAST_CATALOG_BYTES = 64 * 1024 * 1024

# Search words of salted requests (the salted origin's q parameter), some with accents
# or a space so that percent-encoding is exercised.
SEARCH_WORDS = (
    "lorem", "ipsum", "dolor", "sit", "amet", "consectetur", "adipiscing", "elit",
    "sed", "eiusmod", "tempor", "incididunt", "labore", "dolore", "magna", "aliqua",
    "café", "naïve", "crème brûlée", "smörgåsbord", "jalapeño", "façade", "über", "new york",
)


class AgentCatalog:
    """Distinct non-NULL raw agents of the request table, numbered 0..size-1 by text."""

    def __init__(self, spark: SparkSession, folder: str):
        agents = read_requests(spark, folder).select("user_agent").filter(F.col("user_agent").isNotNull()).distinct()
        checkpoint_root(spark)
        # Written out once: the catalog is read for its size and again by every pick, and a
        # checkpointed table can also join a stream.
        self.table = dense_index(agents, [F.col("user_agent").asc()], "agent_no").checkpoint(eager=True)
        stats = self.table.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("user_agent")).alias("bytes")).first()
        self.size = int(stats["n"])
        self.bytes = int(stats["bytes"] or 0)
        if self.size == 0:
            raise ValueError("the request table has no user agents to draw from")

    def pick(self, rows: DataFrame, seed: int, key: Column, tag: str = "agent") -> DataFrame:
        """Add ``raw_agent``: NULL with probability 1/2, else a uniformly drawn catalog agent.

        Rows without an agent skip the join entirely (a NULL join key would send all of
        them, half the table, to one task).
        """
        present = uniform_int(2, seed, tag + ":present", key) == 1
        staged = rows.withColumn("agent_no", F.when(present, uniform_int(self.size, seed, tag + ":no", key)))
        with_agent = staged.filter(F.col("agent_no").isNotNull())
        catalog = F.broadcast(self.table) if self.bytes <= BROADCAST_CATALOG_BYTES else self.table
        joined = with_agent.join(catalog, "agent_no").withColumnRenamed("user_agent", "raw_agent")
        without = staged.filter(F.col("agent_no").isNull()).withColumn("raw_agent", F.lit(None).cast("string"))
        return joined.unionByName(without).drop("agent_no")


def _count(spark: SparkSession, folder: str) -> int:
    return read_requests(spark, folder).count()


def _plain_columns(seed: int, host: str, key: Column) -> list[Column]:
    return [
        uuid_v4(seed, "uuid", key).alias("uuid"),
        F.concat(F.lit(f"http://{host}/?q="), uniform_int(32, seed, "q", key).cast("string")).alias("origin"),
        ipv4(seed, "ip", key).alias("ip"),
    ]


def plain_request_table(spark: SparkSession, folder: str, n: int | None = None, seed: int = 42,
                        host: str = DEFAULT_HOST, t0: int = DEFAULT_T0, step: int = 1,
                        partitions: int | None = None) -> DataFrame:
    """``n`` plain requests (default: as many as the request table holds), ids 0..n-1.

    ``partitions`` only changes how the work is split, never the rows.
    """
    n = _count(spark, folder) if n is None else int(n)
    catalog = AgentCatalog(spark, folder)
    ids = spark.range(0, n, 1, partitions)
    key = F.col("id")
    base = ids.select("id", *_plain_columns(seed, host, key))
    picked = catalog.pick(base, seed, key)
    return picked.select(
        "id", "uuid", "origin", "ip",
        F.col("raw_agent").alias("user_agent"),
        (F.lit(int(t0)) + key * F.lit(int(step))).alias("timestamp"),
        uniform_between(-89.0, 89.0, seed, "latitude", key).alias("latitude"),
        uniform_between(-179.0, 179.0, seed, "longitude", key).alias("longitude"),
        skewed_price(PLAIN_PRICE_SCALE, 0.0, seed, key).alias("price"),
    )


def _search_word(seed: int, key: Column) -> Column:
    words = F.array(*[F.lit(w) for w in SEARCH_WORDS])
    return F.element_at(words, (uniform_int(len(SEARCH_WORDS), seed, "word", key) + 1).cast("int"))


def salted_request_table(spark: SparkSession, folder: str, n: int | None = None, seed: int = 42,
                         host: str = DEFAULT_HOST, t0: int = DEFAULT_T0, step: int = 1,
                         partitions: int | None = None) -> DataFrame:
    """``n`` salted requests: one agent draw fixes the label, the price band and the latitude band."""
    n = _count(spark, folder) if n is None else int(n)
    catalog = AgentCatalog(spark, folder)
    key = F.col("id")
    base = spark.range(0, n, 1, partitions).select("id", uuid_v4(seed, "uuid", key).alias("uuid"),
                                 search_url(host, _search_word(seed, key)).alias("origin"),
                                 ipv4(seed, "ip", key).alias("ip"))
    picked = catalog.pick(base, seed, key)
    raw = F.col("raw_agent")
    return picked.select(
        "id", "uuid", "origin", "ip",
        browser_family(raw).alias("user_agent"),
        (F.lit(int(t0)) + key * F.lit(int(step))).alias("timestamp"),
        latitude_for_browser(raw, seed, key).alias("latitude"),
        uniform_between(-179.0, 179.0, seed, "longitude", key).alias("longitude"),
        price_for_browser(raw, seed, key).alias("price"),
    )


def skewed_price_draw(spark: SparkSession, folder: str, n: int | None = None, seed: int = 42,
                      scale: int = PLAIN_PRICE_SCALE, offset: float = 0.0) -> DataFrame:
    """Ids 0..n-1 with price = offset + u * k, k uniform below ``scale`` (n: request rows)."""
    if int(scale) < 1:
        raise ValueError("scale must be at least 1")
    n = _count(spark, folder) if n is None else int(n)
    return spark.range(n).select("id", skewed_price(int(scale), float(offset), seed, F.col("id")).alias("price"))


def read_requests_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported request CSV back by the export's own rules (an empty agent is NULL).

    Raises if any record is malformed: files written by ``write_requests_csv`` never are.
    """
    parsed = parse_request_records(split_records(read_csv_bodies(spark, path)))
    return apply_policy(parsed, "fail").select(*REQUEST_FIELDS)


def request_csv_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the request table as header-less CSV and return the files read back."""
    path = out or run_dir(spark, "request_csv_export")
    write_requests_csv(read_requests(spark, folder), path)
    return read_requests_csv(spark, path)


def salted_csv_export(spark: SparkSession, folder: str, n: int = 100_000, seed: int = 42,
                      host: str = DEFAULT_HOST, out: str | None = None) -> DataFrame:
    """Generate ``n`` salted requests, export them with browser labels as CSV, read them back."""
    path = out or run_dir(spark, "salted_csv_export")
    salted = salted_request_table(spark, folder, n=n, seed=seed, host=host)
    write_requests_csv(salted.select(*REQUEST_FIELDS), path)
    return read_requests_csv(spark, path)


def start_request_publisher(spark: SparkSession, folder: str, topic_out: str, checkpoint: str, meter_out: str,
                            n: int | None = None, rows_per_batch: int = 1000, seed: int | None = None,
                            host: str = DEFAULT_HOST, log=None, kafka: tuple[str, str] | None = None,
                            trigger: dict | None = None):
    """Publish plain requests live, ``rows_per_batch`` per trigger, reporting throughput.

    A ``rate-micro-batch`` stream numbers the requests; each one gets the plain columns,
    its creation second, and an agent from the request table's catalog (a stream-static
    join). Messages are JSON keyed by uuid, appended to the offline topic folder
    ``topic_out`` (or, with ``kafka=(bootstrap_servers, topic)``, published to Kafka); after
    every trigger the cumulative messages per second are logged. With ``n`` only the first
    n are published.
    """
    from clickwire.streaming.jobs import start_throughput_meter

    # the same checkpoint gives the same requests again, so a batch retried after a restart repeats its messages
    seed = int.from_bytes(hashlib.sha256(checkpoint.encode()).digest()[:7]) if seed is None else int(seed)
    catalog = AgentCatalog(spark, folder)
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", int(rows_per_batch)).load()
    if n is not None:
        ticks = ticks.filter(F.col("value") < F.lit(int(n)))
    key = F.col("value")
    base = ticks.select(key.alias("id"), *_plain_columns(seed, host, key))
    picked = catalog.pick(base, seed, F.col("id"))
    k = F.col("id")
    requests = picked.select(
        "uuid", "origin", "ip", F.col("raw_agent").alias("user_agent"),
        F.unix_seconds(F.current_timestamp()).alias("timestamp"),
        uniform_between(-89.0, 89.0, seed, "latitude", k).alias("latitude"),
        uniform_between(-179.0, 179.0, seed, "longitude", k).alias("longitude"),
        skewed_price(PLAIN_PRICE_SCALE, 0.0, seed, k).alias("price"),
    )
    messages = requests.select(F.col("uuid").cast("binary").alias("key"), json_value().alias("value"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        if kafka is not None:
            publish_kafka(batch, *kafka)
        else:
            batch.write.mode("overwrite").parquet(f"{topic_out}/batch_id={batch_id}")

    return start_throughput_meter(messages, meter_out, checkpoint, sink=publish, trigger=trigger, log=log)


def request_publisher(spark: SparkSession, folder: str, n: int | None = None, host: str = DEFAULT_HOST,
                      rows_per_batch: int = 100_000, out: str | None = None, seed: int | None = None,
                      timeout_seconds: float | None = None) -> DataFrame:
    """Publish ``n`` plain requests (default: the request table's row count) and return the messages.

    The live publisher runs until the batch holding the n-th request has been published;
    with ``timeout_seconds`` it is stopped after that long and an error is raised.
    """
    n = _count(spark, folder) if n is None else int(n)
    base = out or run_dir(spark, "request_publisher")
    query = start_request_publisher(spark, folder, f"{base}/topic", f"{base}/checkpoint", f"{base}/meter", n=n,
                                    rows_per_batch=rows_per_batch, seed=seed, host=host)
    try:
        batches = -(-n // int(rows_per_batch))
        deadline = None if timeout_seconds is None else time.monotonic() + float(timeout_seconds)
        while query.isActive:
            progress = query.lastProgress
            if progress is not None and progress["batchId"] >= batches - 1:
                break
            if deadline is not None and time.monotonic() > deadline:
                raise TimeoutError(f"published fewer than {n} requests in {timeout_seconds} s")
            time.sleep(0.2)
        if query.exception() is not None:
            raise RuntimeError(f"publisher failed: {query.exception()}")
    finally:
        query.stop()
    return spark.read.parquet(f"{base}/topic").select("key", "value")
