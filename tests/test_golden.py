"""Exact values: browser labels, JSON text, Avro bytes, CSV bytes and strict decoding of odd payloads."""

import glob

import pytest
from pyspark.sql import functions as F

from clickwire.functions.browser import browser_family
from clickwire.functions.urls import percent_encode, search_term
from clickwire.operators.avro_codec import avro_value, decode_avro
from clickwire.operators.csv_codec import write_requests_csv
from clickwire.operators.json_codec import decode_json, json_value
from clickwire.schema import REQUEST_DDL

# Made-up request rows for the tests.
ROWS = [
    ("a", "o", "1.2.3.4", "Opera", 1704067200, 1.5, -2.0, 270.0),
    ("b", "", "", None, 0, 0.0, 0.0, 0.0),
    ("c", "o", "::1", "Café", -1, -89.0, 179.0, 0.25),
]


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame(ROWS, REQUEST_DDL)


LABELS = [
    ("Opera/9.80", "Opera"),
    ("Mozilla/5.0 Firefox/55.0", "Firefox"),
    ("Chrome/60 Opera", "Opera"),
    ("Firefox/55 Chrome/60", "Chrome"),
    ("Chrome/60 OPR/47", "Chrome"),
    ("chrome", "chrome"),
    ("Chrome\n", "Chrome\n"),
    ("x\rOpera", "x\rOpera"),
    ("Opera ", "Opera "),
    ("Opera x", "Opera x"),
    ("\u0085Firefox", "\u0085Firefox"),
    ("", ""),
    (None, None),
    ("  Opera  ", "Opera"),
]


def test_browser_labels(spark):
    df = spark.createDataFrame([(a,) for a, _ in LABELS], "ua string")
    got = [r[0] for r in df.select(browser_family("ua")).collect()]
    assert got == [e for _, e in LABELS]


def test_json_text(spark, rows):
    got = [bytes(r[0]).decode() for r in rows.select(json_value()).collect()]
    assert got == [
        '{"uuid":"a","origin":"o","ip":"1.2.3.4","userAgent":"Opera","timestamp":1704067200,"latitude":1.5,"longitude":-2.0,"price":270.0}',
        '{"uuid":"b","origin":"","ip":"","timestamp":0,"latitude":0.0,"longitude":0.0,"price":0.0}',
        '{"uuid":"c","origin":"o","ip":"::1","userAgent":"Café","timestamp":-1,"latitude":-89.0,"longitude":179.0,"price":0.25}',
    ]


def test_avro_bytes(spark, rows):
    got = [bytes(r[0]).hex() for r in rows.select(avro_value(rows)).collect()]
    assert got == [
        "0261026f0e312e322e332e34020a4f70657261808290d90c000000000000f83f00000000000000c00000000000e07040",
        "026200000000000000000000000000000000000000000000000000000000",
        "0263026f063a3a31020a436166c3a90100000000004056c00000000000606640000000000000d03f",
    ]
    long = spark.createDataFrame([("u" * 64, "o", "i", "", 1, 0.0, 0.0, 0.0)], REQUEST_DDL)
    payload = bytes(long.select(avro_value(long)).first()[0])
    assert payload[:2] == bytes([0x80, 0x01]) and payload[66:] .startswith(b"\x02o\x02i\x02\x00")


def _decoded(spark, fn, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "value binary")
    return fn(df, "keep").collect()


def test_strict_json(spark):
    # Payloads made up for the test; all but the first three are deliberately broken.
    a = ROWS[0]
    good = b'{"uuid":"a","origin":"o","ip":"1.2.3.4","userAgent":"Opera","timestamp":1704067200,"latitude":1.5,"longitude":-2.0,"price":270.0}'
    cases = [
        good,
        b' ' + good.replace(b'"price":270.0', b'"price":270, "extra":[1]') + b'\n',
        good.replace(b'"userAgent":"Opera",', b'"userAgent":null,'),
        b'{"uuid":"x"',
        b'{"uuid":"x"}',
        good.replace(b'1704067200', b'"z"'),
        good.replace(b'1704067200', b'1704067200.0'),
        good.replace(b'"ip":"1.2.3.4"', b'"ip":4'),
        good.replace(b'"Opera"', b'7'),
        good + b"{}",
        good + b" x",
        b"",
        None,
        b"\xff" + good,
        b'[' + good + b']',
        good.replace(b'1704067200', b'99999999999999999999'),
    ]
    got = _decoded(spark, decode_json, cases)
    assert [r.reason is None for r in got] == [True, True, True] + [False] * 13
    assert tuple(got[0][-8:]) == a
    assert got[1].price == 270.0 and got[2].user_agent is None


def test_strict_avro(spark, rows):
    payloads = [bytes(r[0]) for r in rows.select(avro_value(rows)).collect()]
    # Variants of a valid record made up for the test, each deliberately broken.
    a = payloads[0]
    cases = [
        a,
        a[:-1],
        a + b"\x00",
        a.replace(b"\x02\x0aOpera", b"\x04\x0aOpera"),
        b'{"uuid":"a"}',
        b"",
        None,
        bytes.fromhex("02ff") + a[2:],
    ]
    got = _decoded(spark, decode_avro, cases)
    assert [r.reason for r in got][1:] and got[0].reason is None and tuple(got[0][-8:]) == ROWS[0]
    assert all(r.reason for r in got[1:])
    assert got[4].reason == "json text, not an avro record"


def test_csv_bytes(spark, scratch):
    # Made-up agents: a comma and quotes, spaces at both ends, a line break, and none.
    data = [
        ("u1", "o", "ip", 'x (KHTML, like "G")', 1, 1.2e-4, 2.0, 12345678.9),
        ("u2", "o", "ip", "  spaced  ", 2, 0.0, -1.5, 270.25),
        ("u3", "o", "ip", "a\nb", 3, 1.0, 1.0, 1.0),
        ("u4", "o", "ip", None, 4, 1.0, 1.0, 1.0),
        ("u5", "o", "ip", "", 5, 1.0, 1.0, 1.0),
    ]
    write_requests_csv(spark.createDataFrame(data, REQUEST_DDL).coalesce(1), scratch + "/csv")
    (path,) = glob.glob(scratch + "/csv/part-*")
    text = open(path, "rb").read().decode()
    assert text == (
        'u1,o,ip,"x (KHTML, like ""G"")",1,1.2E-4,2.0,1.23456789E7\r\n'
        "u2,o,ip,  spaced  ,2,0.0,-1.5,270.25\r\n"
        'u3,o,ip,"a\nb",3,1.0,1.0,1.0\r\n'
        "u4,o,ip,,4,1.0,1.0,1.0\r\n"
        "u5,o,ip,,5,1.0,1.0,1.0\r\n"
    )


def test_urls(spark):
    words = ["café", "a b", "x+y", "~-_.", "100%", "crème brûlée", "*"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    enc = [r[0] for r in df.select(percent_encode(F.col("w"))).collect()]
    assert enc == ["caf%C3%A9", "a%20b", "x%2By", "~-_.", "100%25", "cr%C3%A8me%20br%C3%BBl%C3%A9e", "%2A"]
    origins = ["http://h/?q=a%20b", "http://h/?x=1&q=c+d&q=2", "http://h/?xq=1", "http://h/", "http://h/?q=", "http://h/?q=%E2%82%AC#f"]
    got = [r[0] for r in spark.createDataFrame([(o,) for o in origins], "o string").select(search_term(F.col("o"))).collect()]
    assert got == ["a b", "c+d", None, None, "", "€"]


def test_quarantine_reason_counts_agree(spark, sf001):
    from clickwire.plans.topics import payload_error_counts, quarantine_reason_counts

    per_topic = {}
    for r in quarantine_reason_counts(spark, sf001).collect():
        per_topic[r.topic] = per_topic.get(r.topic, 0) + r.messages
    invalid = {}
    for r in payload_error_counts(spark, sf001).collect():
        invalid[r.topic] = invalid.get(r.topic, 0) + r.invalid
    assert per_topic == invalid


def test_poll_text_replaces_each_maximal_invalid_sequence(spark):
    from pyspark.sql import functions as F

    # Made-up byte strings: truncated, overlong, surrogate and out-of-range sequences.
    cases = [b"\xe2\x82A", b"\xf0\x80\x80", b"\xff\xfe", b"ab\xc3", b"\xed\xa0\x80x", b"\xf4\x90\x80\x80",
             b"\xc0\xaf", b"caf\xc3\xa9", b"\xe2\x28\xa1", b"\xf0\x9f\x98", b"\x80\x80", b""]
    df = spark.createDataFrame([(bytearray(c),) for c in cases] + [(None,)], "b binary")
    got = [r[0] for r in df.select(F.make_valid_utf8(F.col("b").cast("string"))).collect()]
    assert got == [c.decode("utf-8", "replace") for c in cases] + [None]


def test_utc_day_and_timestamp_edges(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from clickwire.functions.times import utc_day, utc_timestamp

    # Made-up epoch seconds, including clocks far outside any real range.
    secs = [0, -1, 86399, 86400, 1715000000, 253402300799, 253402300800, -(2**62), 2**62]
    df = spark.createDataFrame([(s,) for s in secs], "t bigint")
    rows = df.select(utc_day(F.col("t")).alias("d"), utc_timestamp(F.col("t")).isNull().alias("n")).collect()
    days = [r.d for r in rows]
    assert days[:6] == [dt.date(1970, 1, 1), dt.date(1969, 12, 31), dt.date(1970, 1, 1), dt.date(1970, 1, 2),
                        dt.date(2024, 5, 6), dt.date(9999, 12, 31)]
    assert days[6:] == [None, None, None]
    assert [r.n for r in rows] == [False] * 6 + [True] * 3


def test_kafka_offset_specs():
    import json

    from clickwire.plans.topics import kafka_offset_specs

    start, end = kafka_offset_specs("requests", {3: (10, 20), 0: (0, 5)})
    assert json.loads(start) == {"requests": {"3": 10, "0": 0}}
    assert json.loads(end) == {"requests": {"3": 20, "0": 5}}
