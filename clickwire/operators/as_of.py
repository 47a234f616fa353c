"""As-of lookup: the latest fact from before each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, facts: DataFrame, by: list[str], width: int) -> DataFrame:
    """``rows`` with ``latest``: of the facts with the same ``by``, the last one from before the row's ``at``.

    ``rows`` has the columns ``by`` and ``at`` besides its own, ``facts`` has ``by``, ``at`` and a
    ``fact`` that is never NULL. Of several facts at one time the largest counts; NULL means that none came before.

    Both are put in one order of time, and a row takes the last fact above it. That is done within
    slices of ``width``, so a key with a large part of all facts is spread over many tasks. A row with no
    earlier fact in its slice takes the last one of the slices before, of which there is one row each.
    """
    sliced = lambda d: d.withColumn("slice", F.floor(F.col("at") / int(width)))
    facts = facts.select(*by, "at", "fact")
    # a row stands before the facts of its own time, which are not earlier
    both = sliced(rows.withColumn("fact", F.lit(None).cast(facts.schema["fact"].dataType)).unionByName(facts, allowMissingColumns=True))
    order = Window.partitionBy(*by, "slice").orderBy("at", F.col("fact").isNotNull(), "fact")
    within = F.last("fact", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    looked_up = both.withColumn("within", within).where("fact is null").drop("fact")

    ends = sliced(facts).groupBy(*by, "slice").agg(F.max(F.struct("at", "fact")).alias("end"))
    slices = ends.unionByName(looked_up.where("within is null").select(*by, "slice").distinct(), allowMissingColumns=True).groupBy(
        *by, "slice").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy(*by).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.select(*by, "slice", F.last("end.fact", ignorenulls=True).over(earlier).alias("before"))
    return looked_up.join(before, [*by, "slice"], "left").withColumn("latest", F.coalesce("within", "before")).drop("slice", "within", "before")
