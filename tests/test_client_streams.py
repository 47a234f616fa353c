"""Queries that set clients' requests against earlier ones or the other topic."""

import datetime as dt
import os

import pytest

from clickwire.plans import client_streams as W
from clickwire.plans import traffic as T
from clickwire.plans.streams import REPLAY, run_to_end
from clickwire.sources.topics import stream_topic
from tests.compare import assert_same_rows
from tests.test_streams import T0, _message, _write_batch


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query, sql", [
    (T.previous_request_lookup, T.PREVIOUS_REQUEST_LOOKUP_SQL), (T.unusual_agent_traffic, T.UNUSUAL_AGENT_TRAFFIC_SQL),
    (W.silent_client_alerts, W.SILENT_CLIENT_ALERTS_SQL)])
def test_matches_reference(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), folder, sql)


def test_reach_is_close_to_exact_counts(spark, sf001):
    rows = spark.read.parquet(sf001 + "/requests.parquet").select("timestamp", "ip").collect()
    found = T.client_reach_over_ranges(spark, sf001).collect()
    assert len(found) == len({r.timestamp // 3600 for r in rows})
    for r in found:
        inside = [x.ip for x in rows if r.range_start <= x.timestamp < r.range_end]
        exact = len(set(inside))
        assert r.requests == len(inside) and abs(r.clients - exact) <= (2 if exact < 40 else 0.05 * exact)
    assert [tuple(r) for r in T.client_reach_over_ranges(spark, sf001, [(0, 3600), (0, 3600)]).collect()] == [(0, 3600, 0, 0)]


def test_silences_show_early_end_later_and_survive_restarts(spark, scratch):
    """Made-up messages in three triggers, the last one with an old message that splits a silence."""
    topic = scratch + "/topic"
    os.makedirs(topic)
    client = lambda i, ip, hours: {**(m := _message(i, "a", T0 + dt.timedelta(hours=hours), 0)), "value": m["value"].replace(b"10.0.0.1", ip)}
    at = lambda hours: (T0 + dt.timedelta(hours=hours)).replace(tzinfo=None)

    def report():
        run_to_end(W.start_client_watch(stream_topic(spark, topic), scratch + "/out", scratch + "/c", trigger=REPLAY))
        return sorted((r.ip, r.last_arrival, r.messages, r.next_arrival) for r in W.read_silences(spark, scratch + "/out").collect())

    assert report() == []
    _write_batch(topic, 0, [client(1, b"x", 0), client(2, b"x", 1), client(3, b"y", 2.5)])
    assert report() == [("x", at(1), 2, None)]
    _write_batch(topic, 1, [client(4, b"x", 6), client(5, b"y", 3.5)])
    assert report() == [("x", at(1), 2, at(6)), ("y", at(3.5), 2, None)]
    _write_batch(topic, 2, [client(6, b"x", 3)])
    assert report() == [("x", at(1), 2, at(3)), ("x", at(3), 3, at(6)), ("y", at(3.5), 2, None)] == report()
