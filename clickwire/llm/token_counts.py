"""Exact token counts for every context limit from one histogram of encoded lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwire.config import ship_package
from clickwire.llm.common import cut_lineage, utf8
from clickwire.llm.encoding import remembered, word_piece_encoder

BLOCK = 1024


def token_count(text: Column, definition: str) -> Column:
    """How many tokens a text has under a tokenizers-library definition that drops white space."""

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = remembered(word_piece_encoder, definition)
        for texts in batches:
            yield pa.array([len(encode(t)) // 4 for t in utf8(texts)], pa.int64())

    return count(text)


def length_histogram(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``length, docs``: how many documents have each encoded length. Missing texts have length 0."""
    ship_package(docs.sparkSession)
    return docs.select(token_count(F.col(text), definition).alias("length")).groupBy("length").agg(F.count("*").alias("docs"))


def length_report(histogram: DataFrame) -> DataFrame:
    """The histogram with suffix sums, and what each length means as a context limit.

    ``docs_from`` and ``tokens_from`` count documents of that length or longer and their tokens;
    ``share_within`` is the share of documents that are no longer; ``tokens_within`` is what all
    documents keep when they are truncated there. An empty histogram gives no rows.

    Sums are taken within blocks of lengths and over the blocks' totals, which are as many as
    the longest document has thousands of tokens.
    """
    counts = cut_lineage(histogram.select("length", "docs", (F.col("length") * F.col("docs")).alias("tokens"),
                                          F.floor(F.col("length") / BLOCK).alias("block")))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = counts.groupBy("block").agg(F.sum("docs").alias("d"), F.sum("tokens").alias("t")).select(
        "block", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"{c}_later") for c in "dt"],
        *[F.sum(c).over(everything).alias(f"{c}_all") for c in "dt"])
    inside = Window.partitionBy("block").orderBy(F.desc("length"))
    return counts.join(blocks, "block").withColumns({
        "docs_from": F.sum("docs").over(inside) + F.col("d_later"),
        "tokens_from": F.sum("tokens").over(inside) + F.col("t_later"),
    }).select("length", "docs", "docs_from", "tokens_from",
              ((F.col("d_all") - F.col("docs_from") + F.col("docs")) / F.col("d_all")).alias("share_within"),
              (F.col("t_all") - F.col("tokens_from") + F.col("length") * F.col("docs_from")).alias("tokens_within"))


def length_quantile(report: DataFrame, share: float) -> int | None:
    """The least length that at least ``share`` of all documents do not exceed."""
    return report.where(F.col("share_within") >= share).agg(F.min("length")).first()[0]


def tokens_within(report: DataFrame, limits: list[int]) -> dict[int, int]:
    """What all documents keep when truncated at each of some limits, whether or not a document has that length."""
    above = lambda limit: F.when(F.col("length") >= limit, F.col("length"))
    found = report.agg(
        F.max_by("tokens_within", "length").alias("all"),
        *[F.min_by(F.struct("length", "docs_from", "tokens_within"), above(limit)).alias(f"at_{limit}") for limit in limits]).first()
    # between two lengths, the kept tokens grow by one for each longer document
    return {limit: (found["all"] or 0) if (row := found[f"at_{limit}"]) is None
            else row["tokens_within"] - (row["length"] - limit) * row["docs_from"] for limit in limits}
