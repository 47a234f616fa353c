"""Which searches follow one another: orders of search terms that many clients share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwire.config import checkpoint_root
from clickwire.functions.urls import search_term
from clickwire.operators.as_of import latest_before
from clickwire.sources.tables import requests

HOUR = 3600
TERMS = 200


def frequent_search_orders(spark: SparkSession, folder: str, min_clients: int = 2, length: int = 3) -> DataFrame:
    """Orders of 2 to ``length`` different search terms that at least ``min_clients`` clients sent, to suggest the next search.

    A client follows an order if it sent its terms at ever later times; other searches may lie between.
    One row per order: ``searches`` (all terms but the last), ``next_search``, ``clients`` that
    follow it, and ``share``, these clients among those that follow ``searches``.

    Orders grow by one term at a time, and only frequent ones grow. For each client an order ends
    as early as it can, so a term continues it exactly if the client's last search for it is later;
    single searches are looked up only for the orders that turn out frequent. Terms can be long, so
    numbers stand for them until the orders are known.
    """
    checkpoint_root(spark)
    sent = requests(spark, folder).select("ip", "origin", F.col("timestamp").alias("t")).distinct().select(
        "ip", search_term(F.col("origin")).alias("q"), "t").dropna()
    common = sent.select("ip", "q").distinct().groupBy("q").agg(F.count("*").alias("before")).where(F.col("before") >= min_clients)
    common = common.withColumn("term", F.monotonically_increasing_id()).checkpoint()
    sent = sent.join(common.select("q", "term"), "q").select("ip", "term", "t").checkpoint()
    # later searches are looked for, so time runs backwards
    searches = sent.select("ip", "term", (-F.col("t")).alias("at"), F.col("t").alias("fact"))

    followed = sent.groupBy("ip", "term").agg(F.min("t").alias("end"), F.max("t").alias("last")).withColumn("order", F.array().cast("array<bigint>"))
    known = common.select(F.array("term").alias("order"), F.array("q").alias("searches"), "before")
    found = None
    for size in range(2, length + 1):
        longer = _continued(followed)
        frequent = longer.groupBy("order", "term").agg(F.count("*").alias("clients")).where(F.col("clients") >= min_clients).checkpoint()
        named = frequent.join(known, "order").join(common.select("term", F.col("q").alias("next_search")), "term")
        rows = named.select("searches", "next_search", "clients", (F.col("clients") / F.col("before")).alias("share"))
        found = rows if found is None else found.unionByName(rows)
        if size < length:
            asked = longer.join(frequent.select("order", "term"), ["order", "term"]).withColumn("at", -F.col("end")).drop("end")
            followed = latest_before(asked, searches, ["ip", "term"], HOUR).select("ip", "order", "term", F.col("latest").alias("end"), "last").checkpoint()
            known = named.select(F.concat("order", F.array("term")).alias("order"), F.concat("searches", F.array("next_search")).alias("searches"),
                                 F.col("clients").alias("before"))
    return found


def _continued(followed: DataFrame) -> DataFrame:
    """Each client's orders, one term longer: ``ip, order, term, end, last``.

    ``followed`` has the same columns: the client sent the terms of ``order`` and then ``term``, at ``end``
    at the earliest, and ``term`` for the last time at ``last``. If an order is frequent, so is the one
    without its last term but one. So only terms that follow the same beginning continue each other.
    A client with many such terms is dealt into slices, each with up to about ``TERMS`` of them to be continued.
    """
    same = Window.partitionBy("ip", "order")
    rows = followed.withColumn("n", F.count("*").over(same)).where("n > 1").withColumn("slices", F.ceil(F.col("n") / TERMS).cast("int"))
    begun = rows.select("ip", "order", F.col("term").alias("before"), "end", F.pmod(F.xxhash64("term"), "slices").cast("int").alias("slice"))
    nexts = rows.select("ip", "order", "term", "last", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    return begun.join(nexts, ["ip", "order", "slice"]).where("term != before AND last > end").select(
        "ip", F.concat("order", F.array("before")).alias("order"), "term", "end", "last")


# For orders of two and three terms: the middle term lies after the first search for the first term
# and before the last search for the third.
FREQUENT_SEARCH_ORDERS_SQL = r"""
WITH s AS (SELECT DISTINCT ip, timestamp AS t, url_decode(replace(regexp_extract(origin, '^[^?#]*\?(?:[^&#]*&)*?q=([^&#]*)', 1), '+', '%2B')) AS q
           FROM requests WHERE regexp_matches(origin, '^[^?#]*\?([^&#]*&)*?q=')),
e AS (SELECT ip, q, min(t) AS first, max(t) AS last FROM s GROUP BY ALL),
one AS (SELECT q, count(*) AS n FROM e GROUP BY q),
two AS (SELECT a.q AS a, b.q AS b, count(*) AS n FROM e a JOIN e b ON a.ip = b.ip AND a.q <> b.q AND a.first < b.last GROUP BY ALL),
three AS (SELECT a, b, c, count(*) AS n FROM (
    SELECT DISTINCT s.ip, a.q AS a, s.q AS b, c.q AS c FROM s JOIN e a ON a.ip = s.ip AND a.first < s.t JOIN e c ON c.ip = s.ip AND s.t < c.last
    WHERE a.q <> s.q AND s.q <> c.q AND a.q <> c.q) GROUP BY ALL)
SELECT [a] AS searches, b AS next_search, two.n AS clients, two.n / one.n AS share FROM two JOIN one ON a = q WHERE two.n >= 2
UNION ALL SELECT [a, b], c, three.n, three.n / two.n FROM three JOIN two USING (a, b) WHERE three.n >= 2
"""
