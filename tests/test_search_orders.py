"""Frequent orders of search terms, against reference SQL and a search through every order."""

import random
from collections import Counter
from itertools import permutations

import pytest

from clickwire.plans import search_orders as S
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, which):
    folder = request.getfixturevalue(which)
    found = S.frequent_search_orders(spark, folder)
    assert_same_rows(found, folder, S.FREQUENT_SEARCH_ORDERS_SQL)
    assert which == "odd" or not found.isEmpty()


def follows(sent, order):
    """Whether the searches (time, term) hold the terms of ``order`` at ever later times."""
    now = float("-inf")
    for term in order:
        now = min((t for t, q in sent if q == term and t > now), default=None)
        if now is None:
            return False
    return True


@pytest.mark.parametrize("terms", [S.TERMS, 2])
def test_every_order_of_up_to_four_terms(spark, scratch, monkeypatch, terms):
    """Made-up clients over many hours: one very busy, some searches at the same second, sent twice or without a term."""
    monkeypatch.setattr(S, "TERMS", terms)
    draw = random.Random(5)
    rows = [(f"c{draw.randrange(12)}" if draw.random() < 0.7 else "busy", f"http://h/?q={draw.choice('abcde')}", draw.randrange(-20, 20) * 1200) for _ in range(150)]
    rows += rows[:9] + [("c1", "http://h/", 5), ("c2", "http://h/?q=", 7)]
    spark.createDataFrame(rows, "ip string, origin string, timestamp long").write.parquet(scratch + "/requests.parquet")
    clients = {}
    for ip, origin, t in rows:
        if "=" in origin:
            clients.setdefault(ip, set()).add((t, origin.split("=")[1]))
    count = Counter(o for sent in clients.values() for n in range(1, 5) for o in permutations(["", *"abcde"], n) if follows(sent, o))
    expected = {(o[:-1], o[-1]): (n, n / count[o[:-1]]) for o, n in count.items() if len(o) > 1 and n >= 4}
    found = S.frequent_search_orders(spark, scratch, min_clients=4, length=4).collect()
    assert {(tuple(r.searches), r.next_search): (r.clients, r.share) for r in found} == expected
    assert len(found) == len(expected) and any(len(s) == 3 for s, _ in expected)


def test_no_requests_give_no_orders(spark, scratch):
    spark.createDataFrame([], "ip string, origin string, timestamp long").write.parquet(scratch + "/requests.parquet")
    assert S.frequent_search_orders(spark, scratch).collect() == []


def test_orders_grow_only_by_terms_that_follow_the_same_beginning(spark, scratch, monkeypatch):
    """Made-up clients: one sent 60 long terms, each of which one other client sent too, and two common ones."""
    rare = [("busy", f"http://h/?q={'ab' * 900}{i}", i) for i in range(60)]
    rows = rare + [(f"c{i}", origin, i) for _, origin, i in rare] + [(ip, f"http://h/?q={q}", 100 + t) for ip in ("busy", "x") for t, q in enumerate("abc")]
    spark.createDataFrame(rows, "ip string, origin string, timestamp long").write.parquet(scratch + "/requests.parquet")
    grown, continued = [], S._continued
    monkeypatch.setattr(S, "_continued", lambda followed: grown.append(continued(followed)) or grown[-1])
    found = {(*r.searches, r.next_search) for r in S.frequent_search_orders(spark, scratch).collect()}
    assert found == {("a", "b"), ("a", "c"), ("b", "c"), ("a", "b", "c")}
    assert grown[1].count() == 2 and max(len(str(r)) for r in grown[0].collect()) < 200
