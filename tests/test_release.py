"""The anonymised release against its laws, checked request by request."""

import pandas as pd
import pytest

from clickwire.plans.release import AXES, anonymised_request_release


def check_release(boxes, requests, k):
    """Each request lies in one box; every box has k clients and cannot be cut again."""
    total = 0
    for b in boxes.itertuples():
        inside = requests
        for a in AXES:
            inside = inside[(inside[a] >= getattr(b, a + "_from")) & (inside[a] < getattr(b, a + "_to"))]
        total += len(inside)
        assert (b.requests, b.clients) == (len(inside), inside["ip"].nunique()) and b.clients >= k
        assert b.avg_price == pytest.approx(inside["price"].mean())
        for a in AXES:
            ends = inside.groupby("ip")[a].agg(["min", "max"])
            for cut in inside[a].unique():
                assert min((ends["min"] < cut).sum(), (ends["max"] >= cut).sum()) < k
    assert total == len(requests)


@pytest.mark.parametrize("which, at_once", [("sf001", 20_000), ("sf001", 700), ("odd", 700)])
def test_release_keeps_its_laws(spark, request, which, at_once):
    folder = request.getfixturevalue(which)
    once = spark.read.parquet(folder + "/requests.parquet").dropDuplicates(["uuid"]).toPandas()
    found = anonymised_request_release(spark, folder, rows_at_once=at_once).toPandas()
    assert len(found) > 50
    check_release(found, once, 20)


def test_busy_client_equal_places_and_too_few_clients(spark, scratch):
    """Made-up requests: one client sends most of them, and many clients share one place and time."""
    rows = [("busy", i, float(i % 90), float(i % 170)) for i in range(600)] + [(f"c{i}", 7 * i, 3.0, float(i)) for i in range(40)]
    rows += [(f"d{i}", 5000, 80.0, -20.0) for i in range(150)]
    table = pd.DataFrame(rows, columns=["ip", *AXES]).assign(price=1.5, uuid=lambda t: t.index.astype(str))
    spark.createDataFrame(pd.concat([table, table[:50]])).write.parquet(scratch + "/a/requests.parquet")
    found = anonymised_request_release(spark, scratch + "/a", k=5, rows_at_once=20).toPandas()
    check_release(found, table, 5)
    assert len(found) > 3
    assert anonymised_request_release(spark, scratch + "/a", k=192).count() == 0
    spark.createDataFrame(table).limit(0).write.parquet(scratch + "/b/requests.parquet")
    assert anonymised_request_release(spark, scratch + "/b").count() == 0
