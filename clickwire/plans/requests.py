"""Counts, rankings and profiles over the flat request table.

Every aggregate here is a partial (map-side) aggregate followed by a final one, so a hot
group (the NULL agent holds about half of all rows; one client a tenth) is reduced inside
each task before the shuffle and never lands whole in one task. Each query reads only the
columns it uses from Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwire.functions.browser import browser_family
from clickwire.functions.draws import latitude_for_browser, price_for_browser
from clickwire.functions.times import utc_day
from clickwire.functions.urls import search_term
from clickwire.plans.sql_snippets import browser_family_sql
from clickwire.sources.tables import requests as read_requests


def _rank_top(counts: DataFrame, key: str, k: int) -> DataFrame:
    """First ``k`` groups by count descending, then key by UTF-8 bytes with NULL first.

    ``orderBy`` + ``limit`` plans as a per-task top-k merged once (TakeOrderedAndProject);
    the rank is numbered afterwards over at most ``k`` rows.
    """
    order = [F.col("count").desc(), F.col(key).asc_nulls_first()]
    top = counts.orderBy(*order).limit(int(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, "count")


def agent_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per raw user agent, NULL and '' as separate groups."""
    return read_requests(spark, folder).groupBy("user_agent").agg(F.count(F.lit(1)).alias("count"))


AGENT_COUNTS_SQL = "SELECT user_agent, count(*) AS count FROM requests GROUP BY user_agent"


def top_agents(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent raw agents with their rank."""
    return _rank_top(agent_counts(spark, folder), "user_agent", k)


TOP_AGENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, user_agent ASC NULLS FIRST) AS INTEGER) AS rank,
       user_agent, count
FROM (SELECT user_agent, count(*) AS count FROM requests GROUP BY user_agent)
ORDER BY count DESC, user_agent ASC NULLS FIRST
LIMIT 20
"""


def interval_agent_counts(spark: SparkSession, folder: str, width: int = 300) -> DataFrame:
    """Requests per raw agent in ``width``-second buckets of the request's own time."""
    w = int(width)
    ts = F.col("timestamp")
    bucket = (ts - F.pmod(ts, F.lit(w))).alias("bucket_start")
    return read_requests(spark, folder).groupBy(bucket, "user_agent").agg(F.count(F.lit(1)).alias("count"))


INTERVAL_AGENT_COUNTS_SQL = """
SELECT CAST(floor(timestamp / 300) * 300 AS BIGINT) AS bucket_start, user_agent, count(*) AS count
FROM requests GROUP BY ALL
"""


def browser_family_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's uuid, raw agent and browser family label."""
    r = read_requests(spark, folder)
    return r.select("uuid", "user_agent", browser_family("user_agent").alias("browser"))


BROWSER_FAMILY_LABELS_SQL = f"SELECT uuid, user_agent, {browser_family_sql('user_agent')} AS browser FROM requests"


def browser_family_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per browser family label (unmatched agents keep their own text).

    Labelling happens after counting per raw agent: the label is a function of the agent,
    so summing agent counts per label is the same and labels each distinct agent only once.
    """
    per_agent = agent_counts(spark, folder)
    return per_agent.groupBy(browser_family("user_agent").alias("browser")).agg(F.sum("count").alias("count"))


BROWSER_FAMILY_COUNTS_SQL = (
    f"SELECT {browser_family_sql('user_agent')} AS browser, count(*) AS count FROM requests GROUP BY ALL"
)


def family_share_per_interval(spark: SparkSession, folder: str, width: int = 3600) -> DataFrame:
    """Each browser family's count and share of requests per hour of request time."""
    w = int(width)
    ts = F.col("timestamp")
    per_agent = read_requests(spark, folder).groupBy(
        (ts - F.pmod(ts, F.lit(w))).alias("hour_start"), "user_agent"
    ).agg(F.count(F.lit(1)).alias("n"))
    per_family = per_agent.groupBy("hour_start", browser_family("user_agent").alias("browser")).agg(
        F.sum("n").alias("count")
    )
    hour_total = F.sum("count").over(Window.partitionBy("hour_start"))
    return per_family.select("hour_start", "browser", "count", (F.col("count") / hour_total).alias("share"))


FAMILY_SHARE_PER_INTERVAL_SQL = f"""
SELECT hour_start, browser, count, count / sum(count) OVER (PARTITION BY hour_start) AS share
FROM (SELECT CAST(floor(timestamp / 3600) * 3600 AS BIGINT) AS hour_start,
             {browser_family_sql('user_agent')} AS browser, count(*) AS count
      FROM requests GROUP BY ALL)
"""


def search_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per search term, the decoded first ``q`` parameter of the origin URL.

    Origins repeat heavily, so rows are first counted per origin and each distinct origin
    is parsed once.
    """
    per_origin = read_requests(spark, folder).groupBy("origin").agg(F.count(F.lit(1)).alias("n"))
    return per_origin.groupBy(search_term(F.col("origin")).alias("q")).agg(F.sum("n").alias("count"))


SEARCH_TERM_COUNTS_SQL = r"""
SELECT CASE WHEN regexp_matches(origin, '^[^?#]*\?(?:[^&#]*&)*?q=')
            THEN url_decode(replace(regexp_extract(origin, '^[^?#]*\?(?:[^&#]*&)*?q=([^&#]*)', 1), '+', '%2B'))
       END AS q,
       count(*) AS count
FROM requests GROUP BY 1
"""


def top_client_ips(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest client addresses with their share of all requests."""
    r = read_requests(spark, folder).select("ip")
    total = r.select(F.count(F.lit(1))).scalar()
    ranked = _rank_top(r.groupBy("ip").agg(F.count(F.lit(1)).alias("count")), "ip", k)
    return ranked.select("rank", "ip", "count", (F.col("count") / total).alias("share"))


TOP_CLIENT_IPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, ip ASC) AS INTEGER) AS rank, ip, count,
       count / (SELECT count(*) FROM requests) AS share
FROM (SELECT ip, count(*) AS count FROM requests GROUP BY ip)
ORDER BY count DESC, ip ASC LIMIT 10
"""


def _day(ts):
    return utc_day(ts)


def null_agent_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of request time: rows, NULL agents, empty agents and the NULL share."""
    r = read_requests(spark, folder)
    ua = F.col("user_agent")
    daily = r.groupBy(_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ua.isNull()).alias("null_agents"),
        F.count_if(ua == F.lit("")).alias("empty_agents"),
    )
    return daily.withColumn("null_share", F.col("null_agents") / F.col("rows"))


NULL_AGENT_SHARE_BY_DAY_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS day,
       count(*) AS rows,
       count(*) FILTER (WHERE user_agent IS NULL) AS null_agents,
       count(*) FILTER (WHERE user_agent = '') AS empty_agents,
       (count(*) FILTER (WHERE user_agent IS NULL)) / count(*) AS null_share
FROM requests GROUP BY 1
"""


def price_histogram_by_family(spark: SparkSession, folder: str, width: float = 5) -> DataFrame:
    """Rows per browser family and ``width``-wide price bucket."""
    w = float(width)
    r = read_requests(spark, folder)
    bucket = (F.floor(F.col("price") / F.lit(w)) * F.lit(w)).cast("double")
    per_agent = r.groupBy("user_agent", bucket.alias("bucket_low")).agg(F.count(F.lit(1)).alias("n"))
    return per_agent.groupBy(browser_family("user_agent").alias("browser"), "bucket_low").agg(
        F.sum("n").alias("count")
    )


PRICE_HISTOGRAM_BY_FAMILY_SQL = f"""
SELECT {browser_family_sql('user_agent')} AS browser, CAST(floor(price / 5) * 5 AS DOUBLE) AS bucket_low,
       count(*) AS count
FROM requests GROUP BY ALL
"""


def price_quantiles_by_browser(spark: SparkSession, folder: str, accuracy: int = 1000) -> DataFrame:
    """Approximate price quartiles per browser family label.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a large group is
    summarised within each task and only sketches are shuffled. With ``accuracy`` 1000
    the rank error is at most 1/1000 of the group's rows, ten times inside a 1% tolerance;
    a finer sketch costs more to build and merge.
    """
    r = read_requests(spark, folder)
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], int(accuracy))
    agg = r.groupBy(browser_family("user_agent").alias("browser")).agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select("browser", "rows", *[F.col("q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))])


def approx_distinct_ips(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct client addresses per UTC day (HyperLogLog++, ``rsd`` relative error)."""
    r = read_requests(spark, folder)
    return r.groupBy(_day(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("ip", rsd).alias("distinct_ips")
    )


APPROX_DISTINCT_IPS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS day, count(DISTINCT ip) AS distinct_ips
FROM requests GROUP BY 1
"""


def approx_agent_heavy_hitters(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Raw agents carrying at least ``share`` of all requests, with their counts.

    The counts are exact: a map-side-combined count per agent is as cheap as a sketch
    here (its state is one number per distinct agent per task) and never misses a hitter.
    """
    r = read_requests(spark, folder).select("user_agent")
    total = r.select(F.count(F.lit(1))).scalar()
    counts = r.filter(F.col("user_agent").isNotNull()).groupBy("user_agent").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.filter(F.col("est_count") >= F.lit(float(share)) * total)


APPROX_AGENT_HEAVY_HITTERS_SQL = """
SELECT user_agent, count(*) AS est_count FROM requests WHERE user_agent IS NOT NULL
GROUP BY user_agent HAVING count(*) >= 0.01 * (SELECT count(*) FROM requests)
"""


def request_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per uuid; copies of a request are identical, so any one is kept.

    Because copies are identical, deduplicating whole rows equals deduplicating by uuid, and
    plans as a hash aggregate on the row (copies meet in the task that deduplicates them
    before the shuffle). Deduplicating by uuid alone would carry the other fields as
    ``first`` values, which plans as a sort-based aggregate: a full sort of the table.
    """
    return read_requests(spark, folder).distinct()


REQUEST_DEDUP_SQL = "SELECT DISTINCT * FROM requests"


def _numbered_copies(spark: SparkSession, folder: str) -> DataFrame:
    """``uuid, user_agent`` of every row, with its number among equal rows.

    Repeated rows are separate rows and get separate draws, which must not depend on where in
    the files they lie. So equal rows are counted and dealt out again by number.
    """
    counted = read_requests(spark, folder).groupBy("uuid", "user_agent").agg(F.count("*").alias("n"))
    return counted.select("uuid", "user_agent", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))


def browser_price_draw(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A new price per request from its raw agent's browser band, as the salted generator draws."""
    price = price_for_browser(F.col("user_agent"), seed, F.col("uuid"), F.col("copy"))
    return _numbered_copies(spark, folder).select("uuid", "user_agent", price.alias("price"))


def browser_latitude_draw(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A new latitude per request, uniform on its raw agent's browser band."""
    lat = latitude_for_browser(F.col("user_agent"), seed, F.col("uuid"), F.col("copy"))
    return _numbered_copies(spark, folder).select("uuid", "user_agent", lat.alias("latitude"))


def geo_grid_counts(spark: SparkSession, folder: str, cell_degrees: float = 10.0) -> DataFrame:
    """Requests per latitude/longitude grid cell, for a heat map of where traffic comes from.

    A cell is named by its south-west corner: latitude and longitude rounded down to a
    multiple of ``cell_degrees``. Every row counts, repeated rows included.
    """
    c = float(cell_degrees)
    lat_low = (F.floor(F.col("latitude") / F.lit(c)) * F.lit(c)).cast("double")
    lon_low = (F.floor(F.col("longitude") / F.lit(c)) * F.lit(c)).cast("double")
    r = read_requests(spark, folder)
    return r.groupBy(lat_low.alias("lat_low"), lon_low.alias("lon_low")).agg(F.count(F.lit(1)).alias("count"))


GEO_GRID_COUNTS_SQL = """
SELECT CAST(floor(latitude / 10.0) * 10.0 AS DOUBLE) AS lat_low, CAST(floor(longitude / 10.0) * 10.0 AS DOUBLE) AS lon_low,
       count(*) AS count
FROM requests GROUP BY ALL
"""


def major_version(agent: Column, family: Column) -> Column:
    """The major version a recognised agent reports: the number after ``Chrome/`` or
    ``Firefox/``; for Opera the number after ``Version/`` when present (the form Opera
    uses from 9.80 on), else after ``Opera/`` or ``Opera ``. NULL when there is none."""
    def number(pattern):
        return F.regexp_extract(agent, pattern, 1).try_cast("int")

    opera = F.coalesce(number(r"Version/([0-9]{1,9})"), number(r"Opera[/ ]([0-9]{1,9})"))
    return (
        F.when(family == F.lit("Chrome"), number(r"Chrome/([0-9]{1,9})"))
        .when(family == F.lit("Firefox"), number(r"Firefox/([0-9]{1,9})"))
        .when(family == F.lit("Opera"), opera)
    )


def browser_version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per UTC day, browser family (Opera, Chrome, Firefox) and major version.

    Follows how fast new browser versions are adopted. Rows are first counted per day and
    raw agent, so each distinct agent is labelled and parsed once per day.
    """
    r = read_requests(spark, folder).filter(F.col("user_agent").isNotNull())
    per_agent = r.groupBy(_day(F.col("timestamp")).alias("day"), "user_agent").agg(F.count(F.lit(1)).alias("n"))
    labelled = per_agent.select("day", "user_agent", "n", browser_family("user_agent").alias("browser")).filter(
        F.col("browser").isin("Opera", "Chrome", "Firefox")
    )
    return labelled.groupBy("day", "browser", major_version(F.col("user_agent"), F.col("browser")).alias("major_version")).agg(
        F.sum("n").alias("count")
    )


BROWSER_VERSION_COUNTS_SQL = f"""
WITH l AS (
  SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS day, user_agent,
         {browser_family_sql('user_agent')} AS browser
  FROM requests WHERE user_agent IS NOT NULL)
SELECT day, browser,
       CASE browser
         WHEN 'Chrome' THEN TRY_CAST(nullif(regexp_extract(user_agent, 'Chrome/([0-9]{{1,9}})', 1), '') AS INTEGER)
         WHEN 'Firefox' THEN TRY_CAST(nullif(regexp_extract(user_agent, 'Firefox/([0-9]{{1,9}})', 1), '') AS INTEGER)
         ELSE coalesce(TRY_CAST(nullif(regexp_extract(user_agent, 'Version/([0-9]{{1,9}})', 1), '') AS INTEGER),
                       TRY_CAST(nullif(regexp_extract(user_agent, 'Opera[/ ]([0-9]{{1,9}})', 1), '') AS INTEGER))
       END AS major_version,
       count(*) AS count
FROM l WHERE browser IN ('Opera', 'Chrome', 'Firefox') GROUP BY ALL
"""
