"""Requests for sharing outside the team: boxes of time and place that each hold many clients."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwire.config import checkpoint_root, ship_package
from clickwire.sources.tables import requests

AXES = ("timestamp", "latitude", "longitude")
WAYS = 64


def _middle_cut(client: np.ndarray, at: np.ndarray, k: int) -> float | None:
    """The cut that leaves most clients on the lesser side; None if no cut leaves ``k`` on both.

    A client is below a cut if its least value is, and above if its greatest is. So a cut exists
    only between the k-th least value and the k-th greatest, and the median of both kinds balances the sides.
    """
    order = np.argsort(at, kind="stable")
    client, at = client[order], at[order]
    least = np.sort(at[np.unique(client, return_index=True)[1]])
    greatest = np.sort(at[::-1][np.unique(client[::-1], return_index=True)[1]])
    if len(least) < k or least[k - 1] >= greatest[-k]:
        return None
    middle = np.sort(np.concatenate([least, greatest]))[len(least)]
    return middle if least[k - 1] < middle <= greatest[-k] else greatest[-k]


def _finest(box: np.ndarray, client: np.ndarray, at: np.ndarray, price: np.ndarray, k: int, span: list[float]) -> Iterator[tuple]:
    """Cut a box until no part can be cut again, always across its longest side that can be."""
    todo = [(box, np.arange(len(client)))]
    while todo:
        box, rows = todo.pop()
        for axis in sorted(range(3), key=lambda i: (box[i] - box[i + 3]) / span[i]):
            cut = _middle_cut(client[rows], at[rows, axis], k)
            if cut is not None:
                below = at[rows, axis] < cut
                lower, upper = box.copy(), box.copy()
                lower[axis + 3] = upper[axis] = cut
                todo += [(lower, rows[below]), (upper, rows[~below])]
                break
        else:
            yield box.tolist(), len(rows), len(np.unique(client[rows])), float(price[rows].mean())


def _clients_apart(rows: DataFrame, k: int, length: Column) -> DataFrame:
    """``box, axis, cuts``: one exact cut of every box that can be cut, found from each client's extremes.

    Only the ``k`` foremost clients of a box, axis and side leave each task.
    """
    ends = rows.groupBy("box", "ip").agg(*[f(F.col("at")[i]).alias(f"{n}{i}") for i in range(3) for n, f in (("low", F.min), ("high", F.max))])
    sides = ends.select("box", F.explode(F.array(*[
        F.struct(F.lit(i).alias("axis"), F.lit(s).alias("sign"), F.col(f"{n}{i}").alias("v")) for i in range(3) for n, s in (("low", 1), ("high", -1))
    ])).alias("e")).select("box", "e.*", (F.col("e.sign") * F.col("e.v")).alias("rank_by"))
    kth = sides.withColumn("place", F.row_number().over(Window.partitionBy("box", "axis", "sign").orderBy("rank_by"))).where(F.col("place") == k)
    limits = kth.groupBy("box", "axis").agg(F.max(F.when(F.col("sign") == 1, F.col("v"))).alias("above"), F.max(F.when(F.col("sign") == -1, F.col("v"))).alias("upto"))
    middle = sides.groupBy("box", "axis").agg(F.percentile_approx("v", 0.5, 10_000).alias("middle"))
    cut = F.when((F.col("middle") > F.col("above")) & (F.col("middle") <= F.col("upto")), F.col("middle")).otherwise(F.col("upto"))
    return limits.where("above < upto").join(middle, ["box", "axis"]).groupBy("box").agg(
        F.max_by(F.struct("axis", F.array(cut).alias("cuts")), length).alias("c")).select("box", "c.*")


def anonymised_request_release(spark: SparkSession, folder: str, k: int = 20, rows_at_once: int = 20_000) -> DataFrame:
    """Boxes of time, latitude and longitude with at least ``k`` clients each, their requests and mean price.

    The boxes hold every request once, and none could be cut in two with ``k`` clients on both sides.
    Boxes with many requests are cut into up to 64 stretches at a time, at quantiles of their
    longest side. A cut is kept if a stretch with ``k`` clients lies on either side of it. A box that this
    leaves whole, as one busy client may hold most of its requests, gets an exact cut or is finished. Boxes of
    at most ``rows_at_once`` requests are finished in one task each. Timestamps are exact up to 2**53.
    """
    checkpoint_root(spark)
    ship_package(spark)
    once = requests(spark, folder).groupBy("uuid").agg(F.first(F.struct("ip", "price", *AXES)).alias("r")).select(
        "r.ip", "r.price", F.array(*[F.col(f"r.{a}").cast("double") for a in AXES]).alias("at")).checkpoint()
    edge = once.agg(*[f(F.col("at")[i]) for f in (F.min, F.max) for i in range(3)]).first()
    if edge[0] is None:
        edge = [0.0] * 6
    whole = [*edge[:3], edge[3] + 1, *(math.nextafter(e, math.inf) for e in edge[4:])]
    span = [whole[i + 3] - whole[i] for i in range(3)]
    side = lambda axis: (F.get("box", axis + 3) - F.get("box", axis)) / F.get(F.array(*map(F.lit, span)), axis)

    rows, small, final = once.withColumn("box", F.array(*map(F.lit, whole))), [], []
    shares = [i / WAYS for i in range(1, WAYS)]
    longest = F.array_position(F.array(*[side(F.lit(i)) for i in range(3)]), F.greatest(*[side(F.lit(i)) for i in range(3)])).cast("int") - 1
    while True:
        boxes = rows.withColumn("axis", longest).groupBy("box", "axis").agg(
            F.count("*").alias("n"), F.array_distinct(F.percentile_approx(F.get("at", F.col("axis")), shares, 1000)).alias("cuts")).checkpoint()
        small.append(rows.join(boxes.where(F.col("n") <= rows_at_once).select("box"), "box"))
        large = boxes.where(F.col("n") > rows_at_once)
        if large.isEmpty():
            break
        rows = rows.join(large.select("box"), "box")
        stretch = F.size(F.filter("cuts", lambda c: c <= F.get("at", F.col("axis"))))
        full = rows.join(large, "box").select("box", "axis", "cuts", stretch.alias("s"), "ip").distinct().groupBy("box", "axis", "cuts", "s").agg(
            F.count("*").alias("clients")).where(F.col("clients") >= k)
        # Every part begins with a stretch that has enough clients; the first also takes what lies before it.
        starts = F.slice(F.array_sort(F.collect_list("s")), 2, WAYS)
        wide = full.groupBy("box", "axis", "cuts").agg(starts.alias("starts")).where(F.size("starts") > 0).select(
            "box", "axis", F.transform("starts", lambda s: F.get("cuts", s - 1)).alias("cuts")).checkpoint()
        cuts = wide.unionByName(_clients_apart(rows.join(wide, "box", "left_anti"), k, side(F.col("axis")))).checkpoint()
        final.append(rows.join(cuts, "box", "left_anti"))
        value = F.get("at", F.col("axis"))
        low = F.coalesce(F.array_max(F.filter("cuts", lambda c: c <= value)), F.get("box", F.col("axis")))
        high = F.coalesce(F.array_min(F.filter("cuts", lambda c: c > value)), F.get("box", F.col("axis") + 3))
        moved = F.transform("box", lambda b, i: F.when(i == F.col("axis"), low).when(i == F.col("axis") + 3, high).otherwise(b))
        rows = rows.join(cuts, "box").select("ip", "price", "at", moved.alias("box")).checkpoint()

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        found = _finest(np.array(group["box"].iloc[0]), pd.factorize(group["ip"])[0], np.stack(group["at"]), group["price"].to_numpy(), k, span)
        return pd.DataFrame(found, columns=["box", "requests", "clients", "avg_price"])

    union = lambda parts: parts[0] if len(parts) == 1 else parts[0].unionByName(union(parts[1:]))
    result = union(small).groupBy("box").applyInPandas(finish, "box array<double>, requests long, clients long, avg_price double")
    if final:
        per_client = union(final).groupBy("box", "ip").agg(F.count("*").alias("n"), F.sum("price").alias("p"))
        result = result.unionByName(per_client.groupBy("box").agg(
            F.sum("n").alias("requests"), F.count("*").alias("clients"), (F.sum("p") / F.sum("n")).alias("avg_price")))
    bounds = [F.get("box", F.lit(i + 3 * to)).cast("long" if i == 0 else "double").alias(f"{a}_{('from', 'to')[to]}") for i, a in enumerate(AXES) for to in (0, 1)]
    return result.where(F.col("clients") >= k).select(*bounds, "requests", "clients", "avg_price")
