"""Ranking of a linked list held as a table: sums from every element to the end."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwire.llm.common import cut_lineage

RULERS = 32  # one element in so many becomes a ruler
SHORT = 100_000  # so few elements are ranked in one task


def _short_list(values: list[str]):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, before, ends = {}, {}, []
        for frame in frames:
            for key, after, *amounts in frame.astype(object).itertuples(index=False):
                own[key] = amounts
                if pd.isna(after):
                    ends.append(key)
                else:
                    before[int(after)] = key
        rows = []
        for key in ends:
            total = [0] * len(values)
            while key is not None:
                total = [a + b for a, b in zip(total, own[key])]
                rows.append((key, *total))
                key = before.get(key)
        yield pd.DataFrame(rows, columns=["id", *values])

    return run


def sums_to_end(elements: DataFrame, values: list[str]) -> DataFrame:
    """``id`` and, for each of ``values`` (longs), its sum from that element to the end of its list.

    ``elements`` has ``id`` and ``next`` (both long, NULL at an end). Every element jumps along
    the list, twice as far each time, until it meets a ruler: one of few elements picked by hash.
    Those jumps are about as many as the longest way to a ruler has binary digits. The rulers
    form a list of their own, many times shorter, that is ranked the same way.
    """
    total = elements.count()
    if total <= SHORT:
        return elements.select("id", "next", *values).repartition(1).mapInPandas(
            _short_list(values), "id bigint, " + ", ".join(f"{v} bigint" for v in values))
    ruler = lambda c: F.pmod(F.xxhash64(F.col(c), F.lit(total)), F.lit(RULERS)) == 0
    done = F.col("next").isNull() | ruler("next")
    state = cut_lineage(elements.select("id", "next", *values, done.alias("done")))
    while not state.where("not done").isEmpty():
        ahead = state.select(F.col("id").alias("next"), F.col("next").alias("_next"), F.col("done").alias("_done"),
                             *[F.col(v).alias(f"_{v}") for v in values])
        jumped = state.where("not done").join(ahead, "next").select(
            "id", F.col("_next").alias("next"), *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values], F.col("_done").alias("done"))
        state = cut_lineage(state.where("done").union(jumped))
    rulers = sums_to_end(state.where(ruler("id")).select("id", "next", *values), values)
    rest = cut_lineage(rulers).select(F.col("id").alias("next"), *[F.col(v).alias(f"_{v}") for v in values])
    return state.join(rest, "next", "left").select(
        "id", *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values])
