"""Request-table queries against their DuckDB reference SQL, on sf0.01 and on the odd tables."""

import pytest

from clickwire.plans import requests as q
from tests.compare import assert_same_rows

CASES = [
    (q.agent_counts, q.AGENT_COUNTS_SQL),
    (q.interval_agent_counts, q.INTERVAL_AGENT_COUNTS_SQL),
    (q.browser_family_labels, q.BROWSER_FAMILY_LABELS_SQL),
    (q.browser_family_counts, q.BROWSER_FAMILY_COUNTS_SQL),
    (q.family_share_per_interval, q.FAMILY_SHARE_PER_INTERVAL_SQL),
    (q.null_agent_share_by_day, q.NULL_AGENT_SHARE_BY_DAY_SQL),
    (q.price_histogram_by_family, q.PRICE_HISTOGRAM_BY_FAMILY_SQL),
    (q.approx_agent_heavy_hitters, q.APPROX_AGENT_HEAVY_HITTERS_SQL),
    (q.request_dedup, q.REQUEST_DEDUP_SQL),
    (q.search_term_counts, q.SEARCH_TERM_COUNTS_SQL),
    (q.geo_grid_counts, q.GEO_GRID_COUNTS_SQL),
    (q.browser_version_counts, q.BROWSER_VERSION_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rankings_in_order(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(q.top_agents(spark, folder), folder, q.TOP_AGENTS_SQL, ordered=True)
    assert_same_rows(q.top_client_ips(spark, folder), folder, q.TOP_CLIENT_IPS_SQL, ordered=True)


def _family(a):
    if a is None:
        return None
    if any(c in a for c in "\n\r\u0085\u2028\u2029"):
        return a
    for f in ("Opera", "Chrome", "Firefox"):
        if f in a:
            return f
    return a


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_price_quartiles_within_tolerance(spark, request, which):
    import bisect

    import duckdb

    folder = request.getfixturevalue(which)
    groups = {}
    for ua, price in duckdb.connect().execute(f"SELECT user_agent, price FROM '{folder}/requests.parquet'").fetchall():
        groups.setdefault(_family(ua), []).append(price)
    got = {r.browser: r for r in q.price_quantiles_by_browser(spark, folder).collect()}
    assert set(got) == set(groups)
    for label, prices in groups.items():
        prices.sort()
        n = len(prices)
        r = got[label]
        assert r.rows == n and r.p25 <= r.p50 <= r.p75
        tolerance = max(1, 0.01 * n)
        for p, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo, hi = bisect.bisect_left(prices, value), bisect.bisect_right(prices, value)
            assert hi > lo, "not an actual price of the group"
            target = p * n
            assert lo - tolerance <= target <= hi + tolerance


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_ips_within_tolerance(spark, request, which):
    from tests.compare import duckdb_rows

    folder = request.getfixturevalue(which)
    _, exact = duckdb_rows(folder, q.APPROX_DISTINCT_IPS_SQL)
    got = {r.day: r.distinct_ips for r in q.approx_distinct_ips(spark, folder).collect()}
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= (2 if n < 40 else 0.05 * n)


def test_draws_do_not_depend_on_file_splits(spark, sf0001, scratch):
    from clickwire.plans import requests as R

    rows = spark.read.parquet(f"{sf0001}/requests.parquet")
    rows.union(rows.limit(50)).repartition(5).write.parquet(f"{scratch}/requests.parquet")
    found = []
    for size in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append([sorted(map(repr, draw(spark, scratch).collect())) for draw in (R.browser_price_draw, R.browser_latitude_draw)])
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and len(found[0][0]) == rows.count() + 50
