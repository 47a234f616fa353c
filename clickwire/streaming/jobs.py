"""Streaming queries: rankings, arrival-batch counts, upserts, quarantine and windows.

Sinks that must survive retries write each micro-batch under its batch id with overwrite,
so a batch that is run again after a failure replaces its own output instead of adding
to it; results that are re-emitted whole (rankings, the agent dimension) alternate
between two slots stamped with the batch id. The checkpoint makes a restarted query
continue after the last committed batch. Sinks only ever replace folders they create.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwire.config import checkpoint_root
from clickwire.functions.browser import browser_family
from clickwire.functions.times import utc_timestamp
from clickwire.operators.avro_codec import parse_avro_requests
from clickwire.operators.json_codec import parse_json_requests
from clickwire.operators.numbering import dense_index
from clickwire.operators.payloads import MESSAGE_TIME, REASON, apply_policy, keep_valid, message_position
from clickwire.schema import REQUEST_FIELDS

_LOG = logging.getLogger("clickwire.throughput")

JSON = "json"
AVRO = "avro"
ARRIVAL_BATCH_SECONDS = 300


# Name of the per-trigger payload metrics in a streaming query's progress.
PAYLOAD_METRICS = "payloads"


def _observed(parsed: DataFrame) -> DataFrame:
    """Report messages and undecodable payloads of each trigger in the query's progress
    (``lastProgress["observedMetrics"]["payloads"]``), for monitoring bad-payload rates."""
    if not parsed.isStreaming:
        return parsed
    return parsed.observe(
        PAYLOAD_METRICS,
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col(REASON).isNotNull()).alias("undecodable"),
    )


def parse(messages: DataFrame, payload_format: str) -> DataFrame:
    """Decode keeping every message, with ``reason`` set on undecodable ones."""
    if payload_format == JSON:
        return _observed(parse_json_requests(messages))
    if payload_format == AVRO:
        return _observed(parse_avro_requests(messages))
    raise ValueError(f"payload format must be 'json' or 'avro', not {payload_format!r}")


def decode(messages: DataFrame, payload_format: str, bad_payloads: str = "fail") -> DataFrame:
    """Decode a topic stream or table; the message time is kept as ``message_timestamp``.

    ``bad_payloads``: 'fail' stops at the first undecodable payload, 'skip' drops them.
    """
    where = message_position() if {"topic", "partition", "offset"} <= set(messages.columns) else None
    return apply_policy(parse(messages, payload_format), bad_payloads, where)


def stored(spark, path: str, schema: str) -> DataFrame:
    """The Parquet rows at ``path``: none while no trigger has written there, as on a topic without messages."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, name: str | None):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.trigger(**trigger) if trigger else w


def rank_all(counts: DataFrame, key: str) -> DataFrame:
    """Rank every group: count descending, then key by UTF-8 bytes, NULL first.

    The ordering is total (keys are distinct), and no task holds more than its part of it.
    """
    order = [F.col("count").desc(), F.col(key).asc_nulls_first()]
    indexed = dense_index(counts.select(key, "count"), order, "_i")
    return indexed.select((F.col("_i") + 1).cast("int").alias("rank"), key, "count")


def start_running_ranking(
    decoded: DataFrame,
    out: str,
    checkpoint: str,
    key: str = "user_agent",
    by_browser: bool = False,
    console: bool = False,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Keep a running count per agent (or browser label) and re-emit the full ranking.

    The counts are streaming state in complete mode: one row per distinct key, kept for
    ever and restored from the checkpoint on restart, so nothing is recounted. After each
    trigger the whole ranking, stamped with the trigger's batch id, replaces one of two
    slots under ``out`` (``slot=0`` and ``slot=1`` in turn; a retried trigger rewrites the
    same slot), so the previous ranking stays readable while the next is written; with
    ``console`` its first 20 rows are also printed, untruncated.
    """
    keyed = decoded.select((browser_family("user_agent") if by_browser else F.col("user_agent")).alias(key))
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("count"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        staged = batch.persist()
        try:
            ranked = rank_all(staged, key).withColumn("batch_id", F.lit(int(batch_id)))
            ranked.write.mode("overwrite").parquet(f"{out}/slot={batch_id % 2}")
        finally:
            staged.unpersist()
        if console:
            shown = batch.sparkSession.read.parquet(f"{out}/slot={batch_id % 2}").drop("batch_id").orderBy("rank")
            print(f"-------------------------------------------\nBatch: {batch_id}\n-------------------------------------------")
            shown.show(n=20, truncate=False)

    return _writer(counts, checkpoint, trigger, name).outputMode("complete").foreachBatch(emit).start()


def read_ranking(spark, out: str, last_batch_id: int | None = None, key: str = "user_agent") -> DataFrame:
    """The ranking written by the most recent trigger (``last_batch_id``, when known)."""
    return _newest_slot(spark, out, f"rank int, {key} string, count bigint", last_batch_id)


def _newest_slot(spark, out: str, columns: str, last_batch_id: int | None = None) -> DataFrame:
    if last_batch_id is not None:
        return stored(spark, f"{out}/slot={last_batch_id % 2}", columns)
    both = stored(spark, out, f"{columns}, batch_id int, slot int")
    last = both.select(F.max("batch_id")).scalar()
    return both.filter(F.col("batch_id") == last).drop("batch_id", "slot")


def start_arrival_batch_counts(
    decoded: DataFrame,
    out: str,
    checkpoint: str,
    by_browser: bool = False,
    width: int = ARRIVAL_BATCH_SECONDS,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Count requests per agent (or browser label) within each arrival batch.

    Arrival batches are ``width``-second slices of message time; in a live deployment the
    trigger interval is the same width, so each trigger closes one batch. Nothing is kept
    between triggers: each micro-batch's counts are written under its batch id, replacing
    them if the batch is retried. When a replay splits one arrival batch over several
    triggers, ``read_arrival_batch_counts`` adds the pieces up.
    """
    col = "browser" if by_browser else "user_agent"
    keyed = decoded.select(
        F.timestamp_micros(
            F.unix_micros(MESSAGE_TIME) - F.pmod(F.unix_micros(MESSAGE_TIME), F.lit(int(width) * 1_000_000))
        ).alias("batch_start"),
        (browser_family("user_agent") if by_browser else F.col("user_agent")).alias(col),
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("batch_start", col).agg(F.count(F.lit(1)).alias("count"))
        counts.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return _writer(keyed, checkpoint, trigger, name).foreachBatch(emit).start()


def read_arrival_batch_counts(spark, out: str, key: str = "user_agent") -> DataFrame:
    per_trigger = stored(spark, out, f"batch_start timestamp, {key} string, count bigint")
    return per_trigger.groupBy("batch_start", key).agg(F.sum("count").alias("count"))


def start_topic_copy(
    messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Land raw messages unchanged, exactly once (the file sink's commit log plus checkpoint)."""
    return _writer(messages, checkpoint, trigger, name).format("parquet").option("path", out).start()


def start_decode_quarantine(
    messages: DataFrame,
    payload_format: str,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Land valid payloads as request rows and undecodable messages, with a reason, in quarantine.

    Never stops for a bad payload. Each micro-batch is decoded once and written in one
    pass to ``out/batch_id=<id>/lane=published`` (request rows) and ``lane=quarantine``
    (the message unchanged plus ``reason``), replacing that batch's output on retry.
    """
    parsed = parse(messages, payload_format)
    raw = ["topic", "partition", "offset", "key", "value"]

    def emit(batch: DataFrame, batch_id: int) -> None:
        lane = F.when(F.col(REASON).isNull(), F.lit("published")).otherwise(F.lit("quarantine"))
        rows = batch.select(
            *raw, MESSAGE_TIME, REASON, *REQUEST_FIELDS, lane.alias("lane")
        )
        rows.write.mode("overwrite").partitionBy("lane").parquet(f"{out}/batch_id={batch_id}")

    return _writer(parsed, checkpoint, trigger, name).foreachBatch(emit).start()


_DECODED = ("topic string, partition int, offset bigint, key binary, value binary, " + f"{MESSAGE_TIME} timestamp, {REASON} string, "
            "uuid string, origin string, ip string, user_agent string, timestamp bigint, latitude double, longitude double, price double")


def read_lane(spark, out: str, lane: str, columns: list[str]) -> DataFrame:
    every = stored(spark, out, f"{_DECODED}, lane string")
    return every.filter(F.col("lane") == lane).select(*columns)


def latest_per_uuid(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per uuid: the one whose message is latest, then in the higher partition,
    then at the higher offset.

    ``max_by`` over that ordering is a partial aggregate, so even a uuid delivered very
    many times is reduced inside each task before the shuffle, unlike a window per uuid.
    """
    order = F.struct(F.col(MESSAGE_TIME), F.col("partition"), F.col("offset"))
    best = rows.groupBy("uuid").agg(F.max_by(F.struct(*[F.col(c) for c in columns]), order).alias("_w"))
    return best.select(*[F.col("_w." + c).alias(c) for c in columns])


_TABLE_COLUMNS = [*REQUEST_FIELDS, MESSAGE_TIME, "partition", "offset"]
_TABLE_SCHEMA = ("uuid string, origin string, ip string, user_agent string, timestamp bigint, latitude double, longitude double, price double, "
                 f"{MESSAGE_TIME} timestamp, partition int, offset bigint")
_VERSION_SCHEMA = "last_batch bigint, folder string"


def start_request_table_upsert(
    messages: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Upsert valid JSON requests into a table keyed by uuid; quarantine the rest.

    A micro-batch only adds its own rows, under its batch id, so its cost does not depend on
    the size of the table, and a retry replaces what the failed attempt wrote. The winner for a
    uuid (the latest message time, then the higher partition, then the higher offset) is picked
    when the table is read; ``compact_request_table`` does that work ahead for many batches.
    """
    parsed = parse(messages, JSON)

    def emit(batch: DataFrame, batch_id: int) -> None:
        staged = batch.persist()
        try:
            bad = staged.filter(F.col(REASON).isNotNull()).select("topic", "partition", "offset", "key", "value", REASON)
            bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
            good = latest_per_uuid(staged.filter(F.col(REASON).isNull()), _TABLE_COLUMNS)
            good.write.mode("overwrite").parquet(f"{table}/batches/batch_id={batch_id}")
        finally:
            staged.unpersist()

    return _writer(parsed, checkpoint, trigger, name).foreachBatch(emit).start()


def _merged_version(spark, table: str):
    """The newest complete version: its folder and the last batch it holds."""
    return stored(spark, f"{table}/versions", _VERSION_SCHEMA).orderBy(F.desc("last_batch"), "folder").first()


def _batches(spark, table: str) -> DataFrame:
    return stored(spark, f"{table}/batches", f"{_TABLE_SCHEMA}, batch_id bigint")


def _winners(spark, table: str, version, last_batch: int | None = None) -> DataFrame:
    batches = _batches(spark, table)
    if version:
        batches = batches.where(F.col("batch_id") > version["last_batch"])
    if last_batch is not None:
        batches = batches.where(F.col("batch_id") <= last_batch)
    rows = batches.select(*_TABLE_COLUMNS)
    if version:
        rows = rows.unionByName(spark.read.schema(_TABLE_SCHEMA).parquet(f"{table}/merged/{version['folder']}"))
    return latest_per_uuid(rows, _TABLE_COLUMNS)


def read_request_table(spark, table: str) -> DataFrame:
    """The request table: one row per uuid over the newest merged version and later batches."""
    return _winners(spark, table, _merged_version(spark, table)).select(*REQUEST_FIELDS)


def compact_request_table(spark, table: str) -> None:
    """Merge all finished batches into a new version of the table.

    Run it now and then beside the stream. Readers keep the previous version until the new one
    is complete and listed, so a failure on the way loses nothing. Older versions and batches
    that a version holds may be removed once no reader uses them.
    """
    version = _merged_version(spark, table)
    last = _batches(spark, table).agg(F.max("batch_id")).first()[0]
    if last is None or version and last <= version["last_batch"]:
        return
    folder = uuid.uuid4().hex
    _winners(spark, table, version, last).write.parquet(f"{table}/merged/{folder}")
    spark.createDataFrame([(int(last), folder)], _VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}/versions")


def start_agent_dimension(
    messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Maintain every agent seen with its message count and first and last arrival.

    The dimension has one row per distinct agent, so each micro-batch merges its own
    per-agent aggregate into the previous version with a full outer join on the agent.
    Versions alternate between two slots, ``out/slot=0`` and ``out/slot=1``: batch N reads
    the slot batch N-1 wrote and overwrites the other, so a retried batch reads the same
    input again and never counts twice, and only two versions are ever kept. Each row
    carries the batch id that wrote it; the newest batch id marks the current version.
    """
    valid = keep_valid(parse(messages, JSON)).filter(F.col("user_agent").isNotNull())
    slim = valid.select("user_agent", MESSAGE_TIME)

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        agg = batch.groupBy("user_agent").agg(
            F.count(F.lit(1)).alias("messages"),
            F.min(MESSAGE_TIME).alias("first_arrival"),
            F.max(MESSAGE_TIME).alias("last_arrival"),
        )
        merged = agg
        if batch_id > 0:
            prev = spark.read.parquet(f"{out}/slot={(batch_id - 1) % 2}").filter(F.col("batch_id") == batch_id - 1)
            a, b = agg.alias("a"), prev.alias("b")
            merged = a.join(b, "user_agent", "full_outer").select(
                "user_agent",
                (F.coalesce(F.col("a.messages"), F.lit(0)) + F.coalesce(F.col("b.messages"), F.lit(0))).alias("messages"),
                F.least(F.col("a.first_arrival"), F.col("b.first_arrival")).alias("first_arrival"),
                F.greatest(F.col("a.last_arrival"), F.col("b.last_arrival")).alias("last_arrival"),
            )
        merged.withColumn("batch_id", F.lit(int(batch_id))).write.mode("overwrite").parquet(f"{out}/slot={batch_id % 2}")

    return _writer(slim, checkpoint, trigger, name).foreachBatch(emit).start()


def read_agent_dimension(spark, out: str, last_batch_id: int | None = None) -> DataFrame:
    """The current version of the agent dimension (written by ``last_batch_id``, when known)."""
    return _newest_slot(spark, out, "user_agent string, messages bigint, first_arrival timestamp, last_arrival timestamp", last_batch_id)


def start_event_time_windows(
    decoded: DataFrame,
    out: str,
    checkpoint: str,
    width: str = "300 seconds",
    watermark: str = "10 minutes",
    max_clock_skew: str = "5 minutes",
    trigger: dict | None = None,
    name: str | None = None,
    by_browser: bool = False,
) -> StreamingQuery:
    """Count requests per agent (or browser label) in tumbling windows of request time,
    dropping late data.

    Request time comes from the client's clock. A request stamped far in the future would
    push the watermark ahead and make every later request look late. So requests whose time is
    more than ``max_clock_skew`` past their arrival, or is no date at all, are held out: they
    are counted in the window of their arrival, with the reason in ``held_out``.

    Every trigger writes the windows it changed, open ones too, under its batch id; requests
    older than the watermark (latest request time minus ``watermark``) are dropped as late.
    ``read_event_time_windows`` and ``read_held_out`` give the newest counts.
    """
    key = "browser" if by_browser else "user_agent"
    label = browser_family("user_agent") if by_browser else F.col("user_agent")
    time = utc_timestamp(F.col("timestamp"))
    reason = F.when(time.isNull(), F.lit("time out of range")).when(
        time > F.col(MESSAGE_TIME) + F.expr(f"INTERVAL {max_clock_skew}"), F.lit("clock ahead"))
    events = decoded.select(F.when(reason.isNull(), time).otherwise(F.col(MESSAGE_TIME)).alias("event_time"),
                            label.alias(key), reason.alias("held_out"))
    counts = (
        events.withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", width), key, "held_out")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), key, "held_out", "count")
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return _writer(counts, checkpoint, trigger, name).outputMode("update").foreachBatch(emit).start()


def _newest_windows(spark, out: str, key: str) -> DataFrame:
    rows = stored(spark, out, f"window_start timestamp, window_end timestamp, {key} string, held_out string, count bigint, batch_id int")
    return rows.groupBy("window_start", "window_end", key, "held_out").agg(F.max_by("count", "batch_id").alias("count"))


def read_event_time_windows(spark, out: str, key: str = "user_agent") -> DataFrame:
    """The newest count of every window and key, windows that are still open included."""
    return _newest_windows(spark, out, key).where("held_out is null").drop("held_out")


def read_held_out(spark, out: str, key: str = "user_agent") -> DataFrame:
    """Requests kept out of the windows for their clock, by reason and window of arrival."""
    return _newest_windows(spark, out, key).where("held_out is not null")


def start_throughput_meter(
    messages: DataFrame,
    out: str,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None] | None = None,
    trigger: dict | None = None,
    name: str | None = None,
    log: Callable[[str], None] | None = None,
    every: int = 1000,
) -> StreamingQuery:
    """Report cumulative messages per second while a stream runs.

    Each micro-batch (optionally after handing its rows to ``sink``, e.g. a publisher)
    records one row: batch id, messages, wall-clock end time. Cumulative count and rate
    since the query started are computed from those rows. The log has a line for every ``every``
    messages; those sent by the same trigger share its time evenly.
    """
    import time

    log = log or _LOG.info
    started = time.time()
    state = {"total": 0, "since": started}

    def emit(batch: DataFrame, batch_id: int) -> None:
        if sink is not None:
            batch = batch.persist()
            sink(batch, batch_id)
        n = batch.count()
        if sink is not None:
            batch.unpersist()
        now = time.time()
        spark = batch.sparkSession
        row = spark.createDataFrame([(int(batch_id), int(n), float(now), float(started))],
                                    "batch_id bigint, messages bigint, ended double, started double")
        row.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        before, since = state["total"], state["since"]
        state.update(total=before + n, since=now)
        for total in range(every * (before // every + 1), before + n + 1, every):
            elapsed = max(since + (now - since) * (total - before) / n - started, 1e-9)
            log(f"{total} messages, {total / elapsed:.1f} messages/s")

    return _writer(messages, checkpoint, trigger, name).foreachBatch(emit).start()


def read_throughput(spark, out: str) -> DataFrame:
    rows = stored(spark, out, "batch_id bigint, messages bigint, ended double, started double")
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.min("started").over(Window.partitionBy())
    cumulative = F.sum("messages").over(w)
    elapsed = F.col("ended") - first
    return rows.select(
        "batch_id", "messages", cumulative.alias("cumulative"), elapsed.alias("elapsed_seconds"),
        (cumulative / F.greatest(elapsed, F.lit(1e-9))).alias("rate"),
    )
