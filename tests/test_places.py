"""The layout of the request table and regions of busy cells."""

from collections import Counter

import numpy as np
import pytest

from clickwire.plans import places as P
from clickwire.schema import REQUEST_FIELDS


def test_layout_keeps_all_rows_and_lets_ranges_skip_files(spark, sf001):
    rows = spark.read.parquet(sf001 + "/requests.parquet").select(*REQUEST_FIELDS)
    laid = P.request_table_layout(spark, sf001)
    assert laid.drop("file").exceptAll(rows).count() == rows.exceptAll(laid.drop("file")).count() == 0
    found = laid.toPandas()
    assert 8 < found["file"].nunique() <= 64
    for column in P.LAID_OUT_BY:
        spans, sizes = found.groupby("file")[column].agg(["min", "max"]), found.groupby("file").size()
        edges = np.quantile(found[column], [0, 0.25, 0.5, 0.75, 1])
        for low, high in zip(edges, edges[1:]):
            assert sizes[(spans["min"] <= high) & (spans["max"] >= low)].sum() <= 0.6 * len(found)
    assert P.request_table_layout(spark, sf001, files=7).select("file").distinct().count() == 1


def plain_regions(points, size):
    cells = Counter((int(y // size), int((x - 360 if x >= 180 else x) // size)) for y, x in points)
    mean, first, around = sum(cells.values()) / len(cells), int(-180 // size), int(360 / size)
    busy, rows = {c for c, n in cells.items() if n > mean}, []
    while busy:
        region, edge = set(), [busy.pop()]
        while edge:
            y, x = edge.pop()
            region.add((y, x))
            for near in ((y + 1, x), (y - 1, x), (y, (x + 1 - first) % around + first), (y, (x - 1 - first) % around + first)):
                if near in busy:
                    busy.remove(near)
                    edge.append(near)
        low, total = min(region), sum(cells[c] for c in region)
        rows += [(y * size, x * size, cells[y, x], low[0] * size, low[1] * size, total) for y, x in region]
    return sorted(rows)


@pytest.mark.parametrize("size", [5, 30])
def test_busy_regions_match_plain_search(spark, sf001, size):
    once = spark.read.parquet(sf001 + "/requests.parquet").dropDuplicates(["uuid"]).collect()
    found = P.busy_request_regions(spark, sf001, size)
    assert sorted(map(tuple, found.collect())) == plain_regions([(r.latitude, r.longitude) for r in once], size)


def test_regions_wind_and_cross_the_date_line(spark, scratch):
    """Made-up requests: one long bent chain of busy cells over the 180th meridian, and quiet cells."""
    chain = [(0, 170 + i) for i in range(11)] + [(i, -179) for i in range(30)] + [(29, -179 + i) for i in range(1, 40)] + [(89.5, 3), (90, 4)]
    points = [p for p in chain for _ in range(9)] + [(-50, i) for i in range(60)]
    rows = [(str(i), float(y), float(x)) for i, (y, x) in enumerate(points)]
    spark.createDataFrame(rows, "uuid string, latitude double, longitude double").write.parquet(scratch + "/requests.parquet")
    found = sorted(map(tuple, P.busy_request_regions(spark, scratch, 1).collect()))
    assert found == plain_regions(points, 1) and len({r[3:5] for r in found}) == 3


def test_planning_long_regions_takes_no_more_with_each_round(spark, scratch):
    """Made-up requests: one busy region that winds over the whole map, and quiet cells."""
    wound = [(y, x) for y in range(-80, 80, 2) for x in range(-170, 170)] + [(y, 169 if y % 4 else -170) for y in range(-79, 79, 2)]
    points = [p for p in wound for _ in range(2)] + [(85, x) for x in range(-170, 170)]
    rows = spark.createDataFrame([(float(y), float(x)) for y, x in points], "latitude double, longitude double")
    rows.selectExpr("uuid() AS uuid", "*").write.parquet(scratch + "/requests.parquet")
    found = P.busy_request_regions(spark, scratch, 1)
    estimate = found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert len(str(estimate)) < 100
    assert {tuple(r)[3:] for r in found.collect()} == {(-80.0, -170.0, 2 * len(wound))}
