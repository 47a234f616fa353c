"""Erasing a client against a plain reading of the stores."""

import csv
import io
import json

import pytest

from clickwire.operators.avro_codec import decode_avro
from clickwire.operators.json_codec import decode_json
from clickwire.plans.erasure import client_erasure

IP = "198.51.100.23"
STORES = ["json_messages", "avro_messages", "requests", "export_files"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_nothing_of_the_client_is_left(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    found = {r.store: r for r in client_erasure(spark, folder, out=scratch + "/out").collect()}
    assert sorted(found) == sorted(STORES)
    assert all(r.records == r.erased + r.quarantined + r.kept for r in found.values())

    before = spark.read.parquet(f"{folder}/requests.parquet")
    assert (found["requests"].records, found["requests"].erased) == (before.count(), before.where(f"ip = '{IP}'").count())
    after = spark.read.parquet(f"{scratch}/out/requests/lane=published").select(before.columns)
    assert after.exceptAll(before.where(f"ip != '{IP}'")).count() == 0 and after.count() == found["requests"].kept

    for topic in STORES[:2]:
        before = spark.read.parquet(f"{folder}/{topic}.parquet")
        after = spark.read.parquet(f"{scratch}/out/{topic}/lane=published").select(before.columns)
        assert after.exceptAll(before).count() == 0
        assert found[topic].records == before.count() and found[topic].kept == after.count()
        in_json, in_avro = (decode(before, "skip").select("ip") for decode in (decode_json, decode_avro))
        either = in_json.union(in_avro)
        assert found[topic].erased == either.where(f"ip = '{IP}'").count()
        nothing = before.where("value is null or length(value) = 0").count()
        assert found[topic].kept == either.where(f"ip != '{IP}'").count() + nothing
        assert after.where(f"contains(decode(value, 'ISO-8859-1'), '\"{IP}\"')").count() == 0


def test_export_files_keep_all_other_records(spark, sf001, scratch):
    report = {r.store: r for r in client_erasure(spark, sf001, out=scratch + "/out").collect()}["export_files"]
    read = lambda path: {r.path: r.body for r in spark.read.parquet(path).collect()}
    before, after = read(f"{sf001}/export_files.parquet"), read(f"{scratch}/out/export_files")
    assert before.keys() == after.keys()
    rows = [r for body in after.values() for r in csv.reader(io.StringIO(body, newline=""))]
    assert len(rows) == report.kept and all(len(r) == 8 and r[2] != IP for r in rows)


def test_small_stores(spark, scratch):
    """Made-up records: the client's in both formats and in a quoted field, a broken one and empty values."""
    request = dict(uuid="u", origin="o", ip="x,y", timestamp=1, latitude=1, longitude=2.5, price=0)
    values = [json.dumps(request), json.dumps(request | {"ip": "x"}), json.dumps(request | {"ip": 3}), "", None]
    avro = b"\x02u\x02o\x06x,y\x00\x02" + bytes(24)
    messages = [(None, v if v is None else v.encode(), "t", 0, i, None, 0) for i, v in enumerate(values)]
    messages.append((None, avro, "t", 0, 9, None, 0))
    ddl = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    spark.createDataFrame(messages, ddl).write.parquet(scratch + "/json_messages.parquet")
    spark.createDataFrame([], ddl).write.parquet(scratch + "/avro_messages.parquet")
    spark.createDataFrame([], "uuid string, origin string, ip string, user_agent string, timestamp long, latitude double, "
                              "longitude double, price double").write.parquet(scratch + "/requests.parquet")
    body = 'a,o,"x,y",,1,1,1,1\r\n\r\nb,o,x,,1,1,1,1\r\nc,o,x\r\n'
    spark.createDataFrame([("f", body), ("g", 'a,o,"x,y",,1,1,1,1\r\n')], "path string, body string").write.parquet(scratch + "/export_files.parquet")
    found = {tuple(r) for r in client_erasure(spark, scratch, "x,y", scratch + "/out").collect()}
    assert found == {("json_messages", 6, 2, 1, 3), ("avro_messages", 0, 0, 0, 0), ("requests", 0, 0, 0, 0), ("export_files", 4, 2, 1, 1)}
    files = {r.path: r.body for r in spark.read.parquet(scratch + "/out/export_files").collect()}
    assert files == {"f": "b,o,x,,1,1,1,1\r\n", "g": ""}
    held = spark.read.parquet(scratch + "/out/json_messages/lane=quarantine").collect()
    assert [(r.offset, r.reason.split(";")[0]) for r in held] == [(2, "ip missing or not a string")]
