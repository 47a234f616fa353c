"""Generators and draws: distribution laws, repeatability, and CSV round trips."""

import json
import re
from urllib.parse import unquote_to_bytes

import duckdb
import pytest
from pyspark.sql import functions as F

from clickwire.functions.browser import browser_family
from clickwire.plans import generators as G
from clickwire.plans import requests as R

UUID4 = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\Z")
BANDS = {"Opera": (270, 370, -45, 50), "Chrome": (180, 280, -20, 10), "Firefox": (90, 190, -20, 70)}
OTHER = (0, 100, -89, 89)


def _agents(folder):
    con = duckdb.connect()
    return {r[0] for r in con.execute(f"SELECT DISTINCT user_agent FROM '{folder}/requests.parquet' WHERE user_agent IS NOT NULL").fetchall()}


def test_plain_request_laws(spark, sf001):
    df = G.plain_request_table(spark, sf001, n=100_000, seed=7)
    s = df.agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("uuid").alias("uuids"),
        F.avg(F.col("user_agent").isNull().cast("double")).alias("null_share"),
        F.avg("price").alias("mean_price"), F.avg((F.col("price") == 0).cast("double")).alias("zero"),
        F.min("price").alias("pmin"), F.max("price").alias("pmax"),
        F.min("latitude").alias("latmin"), F.max("latitude").alias("latmax"),
        F.min("longitude").alias("lonmin"), F.max("longitude").alias("lonmax"),
        F.min("id").alias("idmin"), F.max("id").alias("idmax"),
    ).first()
    assert s.n == s.uuids == 100_000 and (s.idmin, s.idmax) == (0, 99_999)
    assert abs(s.null_share - 0.5) <= 0.01
    assert abs(s.mean_price - 9.75) <= 0.15 and abs(s.zero - 0.025) <= 0.003
    assert 0 <= s.pmin and s.pmax < 39 and -89 <= s.latmin and s.latmax < 89 and -179 <= s.lonmin and s.lonmax < 179
    q = df.groupBy(F.regexp_extract("origin", r"^http://search\.example\.test/\?q=([0-9]+)$", 1).alias("q")).count().collect()
    assert sorted(int(r.q) for r in q) == list(range(32))
    assert all(abs(r["count"] / 100_000 - 1 / 32) <= 0.005 for r in q)
    sample = df.filter("id % 997 = 0").collect()
    agents = _agents(sf001)
    for r in sample:
        assert UUID4.match(r.uuid) and r.timestamp == G.DEFAULT_T0 + r.id
        assert re.fullmatch(r"(\d{1,3}\.){3}\d{1,3}", r.ip) and all(int(x) < 256 for x in r.ip.split("."))
        assert r.user_agent is None or r.user_agent in agents


def test_generators_do_not_depend_on_partitioning(spark, sf0001):
    for gen in (G.plain_request_table, G.salted_request_table):
        a = gen(spark, sf0001, n=3000, seed=3, partitions=2).orderBy("id").collect()
        b = gen(spark, sf0001, n=3000, seed=3, partitions=7).orderBy("id").collect()
        assert a == b
    c = G.plain_request_table(spark, sf0001, n=3000, seed=4).orderBy("id").collect()
    assert c != a


def test_salted_request_laws(spark, sf001):
    df = G.salted_request_table(spark, sf001, n=60_000, seed=11)
    rows = df.select("user_agent", "price", "latitude", "longitude", "origin", "uuid").collect()
    assert len({r.uuid for r in rows}) == len(rows)
    assert abs(sum(r.user_agent is None for r in rows) / len(rows) - 0.5) <= 0.02
    by = {}
    for r in rows:
        lo_p, scale, lo_l, hi_l = BANDS.get(r.user_agent, OTHER)
        assert lo_p <= r.price < lo_p + scale - 1 and lo_l <= r.latitude < hi_l and -179 <= r.longitude < 179
        word = unquote_to_bytes(r.origin.split("?q=", 1)[1]).decode()
        assert word and r.origin.startswith("http://search.example.test/?q=")
        by.setdefault(r.user_agent if r.user_agent in BANDS else None, []).append(r.price)
    for label, prices in by.items():
        lo_p, scale = (BANDS[label] if label else OTHER)[:2]
        if len(prices) >= 5000:
            assert abs(sum(prices) / len(prices) - (lo_p + (scale - 1) / 4)) <= 0.02 * (lo_p + (scale - 1) / 4)


def test_skewed_price_laws(spark, sf001):
    s = G.skewed_price_draw(spark, sf001, n=100_000, seed=5).agg(
        F.avg("price").alias("m"), F.avg((F.col("price") == 0).cast("double")).alias("z"), F.max("price").alias("mx")
    ).first()
    assert abs(s.m - 9.75) <= 0.15 and abs(s.z - 0.025) <= 0.003 and s.mx < 39
    one = G.skewed_price_draw(spark, sf001, n=1000, scale=1, offset=5.0).select("price").distinct().collect()
    assert [r.price for r in one] == [5.0]
    assert G.skewed_price_draw(spark, sf001).count() == spark.read.parquet(sf001 + "/requests.parquet").count()
    a = G.skewed_price_draw(spark, sf001, n=500, seed=9).collect()
    assert a == G.skewed_price_draw(spark, sf001, n=500, seed=9).collect()


def test_browser_band_draws(spark, sf001):
    prices = R.browser_price_draw(spark, sf001, seed=3).withColumn("fam", browser_family("user_agent")).collect()
    lats = R.browser_latitude_draw(spark, sf001, seed=3).withColumn("fam", browser_family("user_agent")).collect()
    assert len(prices) == len(lats) == spark.read.parquet(sf001 + "/requests.parquet").count()
    for r in prices:
        lo, scale = BANDS.get(r.fam, OTHER)[:2]
        assert lo <= r.price < lo + scale - 1
    for r in lats:
        lo, hi = BANDS.get(r.fam, OTHER)[2:]
        assert lo <= r.latitude < hi
    assert R.browser_price_draw(spark, sf001, seed=3).collect() == R.browser_price_draw(spark, sf001, seed=3).collect()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_request_csv_round_trip(spark, request, which, scratch):
    folder = request.getfixturevalue(which)
    back = G.request_csv_export(spark, folder, scratch + "/csv").collect()
    con = duckdb.connect()
    src = con.execute(f"SELECT uuid, origin, ip, nullif(user_agent, ''), timestamp, latitude, longitude, price FROM '{folder}/requests.parquet'").fetchall()
    assert sorted(map(tuple, back), key=repr) == sorted(src, key=repr)
    raw = b"".join(p.read_bytes() for p in __import__("pathlib").Path(scratch + "/csv").glob("part-*"))
    assert raw.endswith(b"\r\n") and b"\r\n" in raw


def test_salted_csv_export(spark, sf0001, scratch):
    back = G.salted_csv_export(spark, sf0001, n=2000, seed=1, out=scratch + "/s").collect()
    table = G.salted_request_table(spark, sf0001, n=2000, seed=1).drop("id").collect()

    def fix(r):
        return tuple(None if (i == 3 and v == "") else v for i, v in enumerate(r))

    assert sorted(map(fix, back), key=repr) == sorted(map(fix, table), key=repr)


def test_request_publisher(spark, sf0001, scratch):
    rows = G.request_publisher(spark, sf0001, n=2500, rows_per_batch=1000, out=scratch + "/pub", seed=2).collect()
    assert len(rows) == 2500
    agents = _agents(sf0001)
    objs = [json.loads(bytes(r.value).decode()) for r in rows]
    assert all(bytes(r.key).decode() == o["uuid"] and UUID4.match(o["uuid"]) for r, o in zip(rows, objs))
    assert len({o["uuid"] for o in objs}) == 2500
    assert all(o.get("userAgent") is None or o["userAgent"] in agents for o in objs)
    assert all(0 <= o["price"] < 39 and list(o)[0] == "uuid" for o in objs)
    meter = spark.read.parquet(scratch + "/pub/meter").agg(F.sum("messages")).first()[0]
    assert meter == 2500


def test_request_publisher_times_out(spark, sf0001, scratch):
    import pytest

    with pytest.raises(TimeoutError):
        G.request_publisher(spark, sf0001, n=50_000, rows_per_batch=1000, out=scratch + "/slow", seed=3, timeout_seconds=0.5)
