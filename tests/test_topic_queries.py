"""Topic queries against DuckDB reference SQL and a pure-Python Avro/JSON model."""

import json
import struct

import duckdb
import pytest

from clickwire.plans import topics as q
from clickwire.plans.exports import salted_export_publish
from clickwire.sources import topics
from tests.compare import assert_same_rows

SQL_CASES = [
    (lambda s, f: q.json_decode(s, f, "skip"), q.JSON_DECODE_SKIP_SQL, "json_decode_skip"),
    (q.duplicate_delivery_report, q.DUPLICATE_DELIVERY_REPORT_SQL, "duplicate_delivery_report"),
    (q.message_lateness_profile, q.MESSAGE_LATENESS_PROFILE_SQL, "message_lateness_profile"),
    (q.late_requests_per_batch, q.LATE_REQUESTS_PER_BATCH_SQL, "late_requests_per_batch"),
    (q.partition_offset_summary, q.PARTITION_OFFSET_SUMMARY_SQL, "partition_offset_summary"),
    (q.throughput_by_bucket, q.THROUGHPUT_BY_BUCKET_SQL, "throughput_by_bucket"),
]


@pytest.mark.parametrize("query,sql,name", SQL_CASES, ids=[c[2] for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql, name):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), folder, sql)


def _varint(buf, pos):
    shift = acc = 0
    while True:
        if pos >= len(buf) or shift > 63:
            raise ValueError("cut short")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            return (acc >> 1) ^ -(acc & 1), pos


def _string(buf, pos):
    n, pos = _varint(buf, pos)
    if n < 0 or pos + n > len(buf):
        raise ValueError("bad length")
    return buf[pos : pos + n].decode("utf-8"), pos + n


def python_avro_decode(buf):
    """A plain, record-at-a-time reading of one bare Avro request record."""
    if not buf:
        raise ValueError("empty")
    uuid, p = _string(buf, 0)
    origin, p = _string(buf, p)
    ip, p = _string(buf, p)
    if p >= len(buf) or buf[p] not in (0, 2):
        raise ValueError("union")
    agent = None
    if buf[p] == 2:
        agent, p = _string(buf, p + 1)
    else:
        p += 1
    ts, p = _varint(buf, p)
    if len(buf) - p != 24:
        raise ValueError("size")
    lat, lon, price = struct.unpack("<3d", buf[p:])
    return (uuid, origin, ip, agent, ts, lat, lon, price)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_avro_decode_matches_python_model(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    rows = con.execute(f"SELECT partition, \"offset\", value FROM '{folder}/avro_messages.parquet'").fetchall()
    expected = {}
    for p, o, v in rows:
        try:
            expected[(p, o)] = python_avro_decode(bytes(v) if v is not None else None)
        except (ValueError, UnicodeDecodeError):
            pass
    got = {(r[0], r[1]): tuple(r[2:]) for r in q.avro_decode(spark, folder, "skip").collect()}
    assert got == expected
    errors = {(r.partition): r.invalid for r in q.payload_error_counts(spark, folder).filter("topic = 'requests-avro'").collect()}
    assert sum(errors.values()) == len(rows) - len(expected)


def test_avro_decode_fails_when_told(spark, sf001):
    with pytest.raises(Exception, match="undecodable payload"):
        q.avro_decode(spark, sf001, "fail").collect()


def test_json_decode_fails_when_told(spark, sf001):
    with pytest.raises(Exception, match="undecodable payload"):
        q.json_decode(spark, sf001, "fail").collect()


def test_avro_round_trip_from_requests(spark, sf001):
    enc = q.avro_encode(spark, sf001).collect()
    con = duckdb.connect()
    src = con.execute(f"SELECT uuid, origin, ip, user_agent, timestamp, latitude, longitude, price FROM '{sf001}/requests.parquet'").fetchall()
    decoded = sorted(python_avro_decode(bytes(r.payload)) for r in enc)
    assert decoded == sorted(tuple(r) for r in src)
    assert all(r.uuid == python_avro_decode(bytes(r.payload))[0] for r in enc)


def test_json_to_avro_republish(spark, sf001, scratch):
    out = q.json_to_avro_republish(spark, sf001, scratch + "/out").collect()
    valid = {(r.partition, r.offset): tuple(r[2:]) for r in q.json_decode(spark, sf001, "skip").collect()}
    assert len(out) == len(valid)
    for r in out:
        assert python_avro_decode(bytes(r.value)) == valid[(r.source_partition, r.source_offset)]
    quarantined = spark.read.parquet(scratch + "/out/lane=quarantine").count()
    assert quarantined + len(out) == spark.read.parquet(sf001 + "/json_messages.parquet").count()


def test_avro_to_json_republish(spark, sf001, scratch):
    out = q.avro_to_json_republish(spark, sf001, scratch + "/out").collect()
    valid = {(r.partition, r.offset): tuple(r[2:]) for r in q.avro_decode(spark, sf001, "skip").collect()}
    assert len(out) == len(valid)
    names = ["uuid", "origin", "ip", "userAgent", "timestamp", "latitude", "longitude", "price"]
    for r in out:
        obj = json.loads(bytes(r.value).decode("utf-8"))
        assert list(obj) == [n for n in names if n != "userAgent" or obj.get("userAgent") is not None]
        assert tuple(obj.get(n) for n in names) == valid[(r.source_partition, r.source_offset)]


def test_topic_poll_text_decodes_utf8(spark, odd):
    con = duckdb.connect()
    rows = con.execute(f"SELECT partition, \"offset\", key, value FROM '{odd}/json_messages.parquet'").fetchall()
    exp = {(p, o): (None if k is None else bytes(k).decode("utf-8", "replace"), None if v is None else bytes(v).decode("utf-8", "replace")) for p, o, k, v in rows}
    got = {(r.partition, r.offset): (r.key_text, r.value_text) for r in q.topic_poll_text(spark, odd).collect()}
    assert got == exp
    part = q.topic_poll_text(spark, odd, {3: (10, 20)}).collect()
    assert sorted(r.offset for r in part) == sorted(o for p, o in exp if p == 3 and 10 <= o < 20)


def test_topic_publish(spark, sf001, scratch):
    out = q.topic_publish(spark, sf001, scratch + "/t").collect()
    con = duckdb.connect()
    src = con.execute(f"SELECT uuid, origin, ip, user_agent, timestamp, latitude, longitude, price FROM '{sf001}/requests.parquet'").fetchall()
    names = ["uuid", "origin", "ip", "userAgent", "timestamp", "latitude", "longitude", "price"]
    got = []
    for r in out:
        obj = json.loads(bytes(r.value).decode("utf-8"))
        assert bytes(r.key).decode() == obj["uuid"]
        got.append(tuple(obj.get(n) for n in names))
    assert sorted(got, key=repr) == sorted((tuple(r) for r in src), key=repr)


def test_json_encode(spark, odd):
    con = duckdb.connect()
    src = con.execute(f"SELECT uuid, origin, ip, user_agent, timestamp, latitude, longitude, price FROM '{odd}/requests.parquet'").fetchall()
    names = ["uuid", "origin", "ip", "userAgent", "timestamp", "latitude", "longitude", "price"]
    got = []
    for r in q.json_encode(spark, odd).collect():
        obj = json.loads(bytes(r.payload).decode("utf-8"))
        assert obj["uuid"] == r.uuid and ("userAgent" in obj) == (obj.get("userAgent") is not None)
        got.append(tuple(obj.get(n) for n in names))
    assert sorted(got, key=repr) == sorted((tuple(r) for r in src), key=repr)


@pytest.mark.parametrize("publisher", [q.topic_publish, q.json_to_avro_republish, q.avro_to_json_republish, salted_export_publish])
def test_publishers_send_what_they_wrote(spark, sf0001, scratch, monkeypatch, publisher):
    calls = []
    monkeypatch.setattr(topics, "publish_kafka", lambda messages, *where: calls.append((messages.count(), where)))
    written = publisher(spark, sf0001, scratch + "/out", kafka=("broker:9092", "copy", {"kafka.acks": "all"}))
    assert calls == [(written.count(), ("broker:9092", "copy", {"kafka.acks": "all"}))]
