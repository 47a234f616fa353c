"""Streaming jobs: replays against reference SQL, a hand-worked three-batch example, restarts."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickwire.plans import streams as S
from clickwire.plans.topics import JSON_DECODE_SKIP_SQL
from clickwire.sources.topics import stream_topic
from clickwire.streaming import jobs
from tests.compare import assert_same_rows, duckdb_rows

UTC = dt.timezone.utc


def _message(i, agent, arrival, created, partition=0):
    """A topic message made up for the test."""
    body = {"uuid": f"00000000-0000-4000-8000-{i:012d}", "origin": "http://search.example.test/?q=1",
            "ip": "10.0.0.1", "userAgent": agent, "timestamp": created, "latitude": 1.0,
            "longitude": 2.0, "price": 3.5}
    if agent is None:
        del body["userAgent"]
    return {"key": body["uuid"].encode(), "value": json.dumps(body).encode(), "topic": "requests-json",
            "partition": partition, "offset": i, "timestamp": arrival, "timestampType": 0}


def _write_batch(folder, n, rows):
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
                        ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
    path = os.path.join(folder, f"batch-{n}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))  # files are read in the order of their times


# The three batches of the worked example: agents arriving per batch, 300 s apart.
T0 = dt.datetime(2024, 5, 6, 0, 0, 0, tzinfo=UTC)
EXAMPLE = [
    [("Chrome", 0), (None, 10), ("Chrome", 20)],
    [(None, 300), (None, 310), ("Opera", 320)],
    [("", 600), ("Opera", 610)],
]


def _example_rows(batch):
    rows = []
    for j, (agent, secs) in enumerate(EXAMPLE[batch]):
        i = batch * 10 + j
        arrival = T0 + dt.timedelta(seconds=secs)
        created = int(arrival.timestamp()) - (86400 if (batch, j) == (2, 1) else 0)
        rows.append(_message(i, agent, arrival, created))
    return rows


def test_running_ranking_and_batches_with_restart(spark, scratch):
    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    for b in range(2):
        _write_batch(topic, b, _example_rows(b))
    out = os.path.join(scratch, "ranking")
    batches = os.path.join(scratch, "batches")

    def run():
        src = stream_topic(spark, topic, max_files_per_trigger=1)
        S.run_to_end(jobs.start_running_ranking(jobs.decode(src, "json"), out + "/sink", out + "/ckpt", trigger=S.REPLAY))
        src = stream_topic(spark, topic, max_files_per_trigger=1)
        S.run_to_end(jobs.start_arrival_batch_counts(jobs.decode(src, "json"), batches + "/sink", batches + "/ckpt", trigger=S.REPLAY))

    run()
    first = [tuple(r) for r in jobs.read_ranking(spark, out + "/sink").orderBy("rank").collect()]
    assert first == [(1, None, 3), (2, "Chrome", 2), (3, "Opera", 1)]
    # Stop after batch 1, then the third batch arrives and the query resumes from its checkpoint.
    _write_batch(topic, 2, _example_rows(2))
    run()
    final = [tuple(r) for r in jobs.read_ranking(spark, out + "/sink").orderBy("rank").collect()]
    assert final == [(1, None, 3), (2, "Chrome", 2), (3, "Opera", 2), (4, "", 1)]
    per_batch = sorted(
        (r.batch_start.replace(tzinfo=None), "<null>" if r.user_agent is None else r.user_agent, r["count"])
        for r in jobs.read_arrival_batch_counts(spark, batches + "/sink").collect()
    )
    t = T0.replace(tzinfo=None)
    five = dt.timedelta(seconds=300)
    assert per_batch == sorted([
        (t, "Chrome", 2), (t, "<null>", 1),
        (t + five, "<null>", 2), (t + five, "Opera", 1),
        (t + 2 * five, "", 1), (t + 2 * five, "Opera", 1),
    ])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_json_replays_match_reference(spark, request, which):
    sf001 = request.getfixturevalue(which)
    counts_sql = f"SELECT user_agent, count(*) AS count FROM ({JSON_DECODE_SKIP_SQL}) GROUP BY user_agent"
    ranking = S.json_topic_running_ranking(spark, sf001, "skip")
    assert_same_rows(ranking.select("user_agent", "count"), sf001, counts_sql)
    ranks = sorted(r["rank"] for r in ranking.collect())
    assert ranks == list(range(1, len(ranks) + 1))
    batch_sql = (
        "SELECT make_timestamp(CAST(floor(epoch_us(m.timestamp) / 300000000) AS BIGINT) * 300000000) AS batch_start, "
        "d.user_agent, count(*) AS count FROM json_messages m JOIN (" + JSON_DECODE_SKIP_SQL + ") d "
        "ON m.partition = d.partition AND m.\"offset\" = d.\"offset\" GROUP BY ALL"
    )
    assert_same_rows(S.json_topic_batch_counts(spark, sf001, "skip"), sf001, batch_sql)


def test_avro_ranking_agrees_with_batch_decode(spark, sf001):
    from clickwire.plans.topics import avro_decode

    expected = {}
    for r in avro_decode(spark, sf001, "skip").collect():
        expected[r.user_agent] = expected.get(r.user_agent, 0) + 1
    got = {r.user_agent: r["count"] for r in S.running_agent_ranking(spark, sf001, "skip").collect()}
    assert got == expected
    per_batch = {}
    for r in S.arrival_batch_agent_counts(spark, sf001, "skip").collect():
        per_batch[r.user_agent] = per_batch.get(r.user_agent, 0) + r["count"]
    assert per_batch == expected


def test_upserts_match_reference(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(S.agent_dimension_upsert(spark, folder), folder, S.AGENT_DIMENSION_UPSERT_SQL)
        assert_same_rows(S.topic_to_request_table(spark, folder), folder, S.TOPIC_TO_REQUEST_TABLE_SQL)
        assert_same_rows(S.search_value_table(spark, folder), folder, S.SEARCH_VALUE_TABLE_SQL)
    assert_same_rows(S.topic_stream_read(spark, sf001), sf001, S.TOPIC_STREAM_READ_SQL)


def test_upsert_replay_leaves_table_unchanged(spark, scratch):
    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    rows = _example_rows(0) + _example_rows(1)
    _write_batch(topic, 0, rows)
    # The same messages delivered again in a later file: a replay.
    _write_batch(topic, 1, rows)
    base = os.path.join(scratch, "table")
    src = stream_topic(spark, topic, max_files_per_trigger=1)
    S.run_to_end(jobs.start_request_table_upsert(src, base + "/t", base + "/q", base + "/c", trigger=S.REPLAY))
    table = jobs.read_request_table(spark, base + "/t").collect()
    assert sorted(r.uuid for r in table) == sorted(json.loads(m["value"])["uuid"] for m in rows)


def test_decode_quarantine_routes_every_message(spark, sf001, scratch):
    quarantined = S.topic_decode_quarantine(spark, sf001, "json", scratch + "/dq").collect()
    landed = S.landed_requests(spark, scratch + "/dq").count()
    _, valid = duckdb_rows(sf001, JSON_DECODE_SKIP_SQL)
    assert landed == len(valid)
    assert all(r.reason for r in quarantined)
    assert landed + len(quarantined) == spark.read.parquet(sf001 + "/json_messages.parquet").count()


def test_event_windows_hold_out_future_clocks(spark, scratch):
    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    rows = _example_rows(0)
    # A made-up request stamped a week ahead of its arrival, as from a skewed client clock.
    rows.append(_message(99, "Chrome", T0 + dt.timedelta(seconds=30), int(T0.timestamp()) + 7 * 86400))
    rows.append(_message(98, "Chrome", T0 + dt.timedelta(hours=1), int(T0.timestamp()) + 3600))
    _write_batch(topic, 0, rows)
    src = jobs.decode(stream_topic(spark, topic), "json", "skip")
    S.run_to_end(jobs.start_event_time_windows(src, scratch + "/w", scratch + "/c", trigger=S.REPLAY))
    got = sorted((r.window_start.replace(tzinfo=None), r.user_agent or "", r["count"]) for r in jobs.read_event_time_windows(spark, scratch + "/w").collect())
    t = T0.replace(tzinfo=None)
    assert got == [(t, "", 1), (t, "Chrome", 2), (t + dt.timedelta(hours=1), "Chrome", 1)]
    held = [(r.window_start.replace(tzinfo=None), r.held_out, r["count"]) for r in jobs.read_held_out(spark, scratch + "/w").collect()]
    assert held == [(t, "clock ahead", 1)]


def test_throughput_meter(spark, sf001):
    rows = S.live_throughput_stream(spark, sf001).collect()
    assert rows[-1].cumulative == spark.read.parquet(sf001 + "/json_messages.parquet").count()
    assert all(r.rate > 0 for r in rows)


def test_default_policy_stops_the_stream(spark, sf001):
    with pytest.raises(Exception, match="undecodable payload"):
        S.json_topic_running_ranking(spark, sf001, bad_payloads="fail")


def test_agent_dimension_across_triggers_and_restart(spark, scratch):
    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    for b in range(2):
        _write_batch(topic, b, _example_rows(b))
    out = os.path.join(scratch, "dim")

    def run():
        src = stream_topic(spark, topic, max_files_per_trigger=1)
        S.run_to_end(jobs.start_agent_dimension(src, out + "/sink", out + "/ckpt", trigger=S.REPLAY))
        return {r.user_agent: (r.messages, r.first_arrival.replace(tzinfo=None), r.last_arrival.replace(tzinfo=None))
                for r in jobs.read_agent_dimension(spark, out + "/sink").collect()}

    t = T0.replace(tzinfo=None)

    def sec(s):
        return t + dt.timedelta(seconds=s)

    assert run() == {"Chrome": (2, sec(0), sec(20)), "Opera": (1, sec(320), sec(320))}
    _write_batch(topic, 2, _example_rows(2))
    assert run() == {"Chrome": (2, sec(0), sec(20)), "Opera": (2, sec(320), sec(610)), "": (1, sec(600), sec(600))}


def test_rank_all(spark):
    # Made-up counts with ties, NULL and an empty key.
    rows = [("b", 3), (None, 3), ("a", 3), ("", 1), ("é", 2), ("z", 2)]
    df = spark.createDataFrame(rows, "k string, count bigint")
    assert [tuple(r) for r in jobs.rank_all(df, "k").orderBy("rank").collect()] == [(1, None, 3), (2, "a", 3), (3, "b", 3), (4, "z", 2), (5, "é", 2), (6, "", 1)]


def test_event_windows_match_brute_force(spark, sf001):
    """One replayed micro-batch: nothing in it is late, and every window counts."""
    from clickwire.plans.sql_snippets import JSON_FIELDS_SQL, JSON_VALID_SQL

    sql = f"""
    WITH v AS (SELECT {JSON_FIELDS_SQL}, epoch_us(timestamp) AS arrival_us FROM json_messages WHERE {JSON_VALID_SQL}),
    held AS (SELECT * FROM v WHERE timestamp * 1000000 <= arrival_us + 300000000)
    SELECT make_timestamp(CAST(floor(timestamp / 300) * 300 AS BIGINT) * 1000000) AS window_start,
           make_timestamp((CAST(floor(timestamp / 300) * 300 AS BIGINT) + 300) * 1000000) AS window_end,
           user_agent, count(*) AS count
    FROM held GROUP BY ALL
    """
    assert_same_rows(S.event_time_window_counts(spark, sf001), sf001, sql)


def test_console_shows_the_top_untruncated(spark, sf001, capsys):
    ranking = S.json_topic_running_ranking(spark, sf001, console=True)
    printed = capsys.readouterr().out
    groups = ranking.count()
    assert "Batch: 0" in printed
    top = [r.user_agent or "" for r in ranking.where("rank <= 20").collect()]
    assert all(agent in printed for agent in top) and groups > 20
    assert sum(line.startswith("|") for line in printed.splitlines()) == 21


def test_payload_metrics_in_progress(spark, sf001, scratch):
    src = stream_topic(spark, sf001, "json_messages")
    q = jobs.start_decode_quarantine(src, "json", scratch + "/s", scratch + "/c", trigger=S.REPLAY)
    S.run_to_end(q)
    metrics = q.lastProgress["observedMetrics"][jobs.PAYLOAD_METRICS]
    total = spark.read.parquet(sf001 + "/json_messages.parquet").count()
    quarantined = jobs.read_lane(spark, scratch + "/s", "quarantine", ["offset"]).count()
    assert int(metrics["messages"]) == total and int(metrics["undecodable"]) == quarantined


def test_family_windows_sum_the_agent_windows(spark, sf001):
    from pyspark.sql import functions as F

    from clickwire.functions.browser import browser_family

    agents = S.event_time_window_counts(spark, sf001)
    expected = agents.groupBy("window_start", "window_end", browser_family("user_agent").alias("browser")).agg(
        F.sum("count").alias("count")
    )
    got = S.event_time_family_window_counts(spark, sf001)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_window_held_out_and_late_requests_add_up(spark, scratch):
    """Made-up requests in three triggers: on time, late, ahead of their arrival, and with no date."""
    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    t, hour = int(T0.timestamp()), dt.timedelta(hours=1)
    _write_batch(topic, 0, [_message(1, "a", T0 + hour, t + 3600), _message(2, "a", T0 + hour, t + 9 * 3600), _message(3, "b", T0 + hour, 2**62)])
    _write_batch(topic, 1, [_message(4, "a", T0 + 2 * hour, t + 7200), _message(5, "a", T0 + 2 * hour, t)])
    _write_batch(topic, 2, [_message(6, "b", T0 + 3 * hour, t + 60), _message(7, "a", T0 + 3 * hour, t + 7201)])
    src = jobs.decode(stream_topic(spark, topic, max_files_per_trigger=1), "json")
    S.run_to_end(jobs.start_event_time_windows(src, scratch + "/w", scratch + "/c", trigger=S.REPLAY))
    counted = {(r.user_agent, r.window_start.hour): r["count"] for r in jobs.read_event_time_windows(spark, scratch + "/w").collect()}
    held = {r.held_out: r["count"] for r in jobs.read_held_out(spark, scratch + "/w").collect()}
    assert held == {"clock ahead": 1, "time out of range": 1}
    # The watermark of a trigger comes from those before the last one, so of the two old
    # requests only the third trigger's is late: 4 counted + 2 held out + 1 late = 7 messages.
    assert counted == {("a", 0): 1, ("a", 1): 1, ("a", 2): 2}


def test_request_table_survives_changes_failures_and_replays(spark, scratch, monkeypatch):
    """A uuid whose request day changes, times in milliseconds, and a compaction that breaks off. All made up."""
    topic, table = os.path.join(scratch, "topic"), scratch + "/t"
    os.makedirs(topic)
    t = int(T0.timestamp())
    first = [_message(1, "old", T0, t), _message(2, "ms", T0, t * 1000)]
    second = [_message(1, "new", T0 + dt.timedelta(days=2), t + 2 * 86400), _message(3, "ms", T0, t * 1000 + 5)]

    def run():
        src = stream_topic(spark, topic, max_files_per_trigger=1)
        S.run_to_end(jobs.start_request_table_upsert(src, table, scratch + "/q", scratch + "/c", trigger=S.REPLAY))
        return sorted((int(r.uuid[-12:]), r.user_agent) for r in jobs.read_request_table(spark, table).collect())

    _write_batch(topic, 0, first)
    assert run() == [(1, "old"), (2, "ms")]
    jobs.compact_request_table(spark, table)
    _write_batch(topic, 1, second)
    expected = [(1, "new"), (2, "ms"), (3, "ms")]
    assert run() == expected
    with monkeypatch.context() as broken:
        broken.setattr(type(spark), "createDataFrame", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.compact_request_table(spark, table)
    assert run() == expected
    jobs.compact_request_table(spark, table)
    _write_batch(topic, 2, first + second)
    assert run() == expected


def test_both_topic_tables_are_read_by_name(spark, sf001):
    for name in ("json_messages", "avro_messages"):
        assert S.topic_stream_read(spark, sf001, name).count() == spark.read.parquet(f"{sf001}/{name}.parquet").count()
    with pytest.raises(ValueError, match="topic must be one of"):
        S.topic_stream_read(spark, sf001, "json")


@pytest.mark.parametrize("with_file", [False, True])
def test_empty_topics_give_no_rows(spark, scratch, with_file):
    """Every consumer may start before the first message, or on a file without any."""
    if with_file:
        for name in ("json_messages", "avro_messages"):
            _write_batch(scratch, 0, [])
            os.rename(scratch + "/batch-0.parquet", f"{scratch}/{name}.parquet")
    for query in (S.running_agent_ranking, S.json_topic_running_ranking, S.browser_family_running_ranking, S.arrival_batch_agent_counts,
                  S.json_topic_batch_counts, S.arrival_batch_family_counts, S.topic_stream_read, S.topic_decode_quarantine,
                  S.topic_to_request_table, S.search_value_table, S.agent_dimension_upsert, S.event_time_window_counts, S.event_time_family_window_counts):
        assert query(spark, scratch).count() == 0, query.__name__
    assert S.live_throughput_stream(spark, scratch).where("messages > 0").count() == 0


def test_message_cap_holds_offline(spark, sf0001, scratch):
    whole = spark.read.parquet(sf0001 + "/json_messages.parquet")
    got = S.topic_stream_read(spark, sf0001, max_messages_per_trigger=100, out=scratch)
    assert got.exceptAll(whole).count() == whole.exceptAll(got).count() == 0
    batches = [json.loads(line) for name in sorted(os.listdir(scratch + "/sink/_spark_metadata")) if name.isdigit()
               for line in open(f"{scratch}/sink/_spark_metadata/{name}").read().splitlines()[1:]]
    assert max(pq.read_metadata(b["path"].removeprefix("file://")).num_rows for b in batches) <= 100 and len(batches) >= whole.count() / 100


def test_throughput_is_reported_every_thousand_messages(spark, sf001, scratch):
    lines = []
    S.run_to_end(jobs.start_throughput_meter(stream_topic(spark, sf001, "json_messages"), scratch + "/m", scratch + "/c", trigger=S.REPLAY, log=lines.append))
    total = spark.read.parquet(sf001 + "/json_messages.parquet").count()
    assert [int(line.split()[0]) for line in lines] == list(range(1000, total + 1, 1000))


def test_search_values_follow_late_and_newer_messages(spark, scratch):
    """Made-up messages: the second trigger brings a request of a past day and a newer copy of an old one."""
    topic, day = scratch + "/json_messages.parquet", 86400
    os.makedirs(topic)
    values = lambda: sorted(tuple(r) for r in S.search_value_table(spark, scratch, scratch + "/out").collect())
    first = [_message(1, "a", T0, 10 * day), _message(2, "a", T0, 11 * day)]
    _write_batch(scratch, 0, first)
    os.rename(scratch + "/batch-0.parquet", topic + "/batch-0.parquet")
    date = lambda n: dt.date(1970, 1, 1) + dt.timedelta(days=n)
    assert values() == [(date(10), "1", 1, 3.5), (date(11), "1", 1, 3.5)] == values()
    later = dt.timedelta(hours=1)
    _write_batch(topic, 1, [first[0], _message(3, "a", T0 + later, 10 * day + 5), _message(2, "a", T0 + later, 12 * day)])
    assert values() == [(date(10), "1", 2, 7.0), (date(12), "1", 1, 3.5)]
