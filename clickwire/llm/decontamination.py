"""Benchmark passages inside documents, found by winnowing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwire.llm.common import cut_lineage, if_small, let, lower_ascii, row_key

BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """The words of a text: runs of digits, letters and anything beyond ASCII, with A-Z in lower case."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN), "")


def _runs(tokens: Column, length: int, make) -> Column:
    """``make(words, place)`` for every run of ``length`` words, given by the place of its first."""
    return F.when(F.size(tokens) >= length, F.transform(
        F.sequence(F.lit(0), F.size(tokens) - length), lambda i: make([F.get(tokens, i + k) for k in range(length)], i)))


def fingerprints(tokens: Column, span: int, gram: int) -> Column:
    """The least hash of ``gram`` words in every run of ``span`` words, each value once.

    Two texts that share ``span`` words in a row share the least hash among them. Shorter texts
    have none.
    """
    gram = min(gram, span)
    least = F.when(F.size(tokens) >= span, _runs(tokens, gram, lambda run, i: F.xxhash64(*run)))
    width, reach = span - gram + 1, 1
    while reach < width:  # the least of ever wider windows, from two narrower ones
        step = min(reach, width - reach)
        least = let(least, lambda h, step=step: F.transform(h, lambda x, i: F.least(x, F.get(h, i + step))))
        reach += step
    whole = let(least, lambda h: F.slice(h, F.lit(1), F.greatest(F.size(h) - width + 1, F.lit(0))))
    return F.coalesce(F.array_distinct(whole), F.array().cast("array<bigint>"))


def _windows(tokens: Column, span: int) -> Column:
    """Every run of ``span`` words: its place, length and two hashes that stand for its words."""
    return F.coalesce(_runs(tokens, span, lambda run, i: F.struct(
        i.alias("start"), F.lit(span).alias("length"), F.xxhash64(*run).alias("h"), F.hash(*run).alias("g"))),
        F.array().cast("array<struct<start: int, length: int, h: bigint, g: int>>"))


def _covered(spans: Column) -> Column:
    """How many places a sorted array of (start, end) covers."""
    step = lambda seen, s: F.struct(
        (seen["n"] + F.greatest(s["end"] - F.greatest(s["start"], seen["end"]), F.lit(0))).alias("n"),
        F.greatest(s["end"], seen["end"]).alias("end"))
    return F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda seen: seen["n"])


def shared_passages(docs: DataFrame, benchmark: DataFrame, span: int = 10, gram: int = 5, doc_id: str = "doc_id",
                    text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, items, row_key``.

    A window is ``span`` consecutive words of a benchmark item, or all words of a shorter item.
    ``n_hit`` counts the document's words that lie in any window found in it, ``items`` holds the
    ids of the items that such windows come from, as sorted strings.

    Winnowing finds the documents that can share a window: fingerprints of both sides are joined,
    and a shared window always has one in common. Matches are then extended: every window of
    those documents is looked up by its own hashes, which gives the whole passages.

    Missing and empty texts have no words and no windows. Items without an id count as hits but
    are not listed. Repeated rows are returned like any other; no rows give no rows. An empty
    benchmark hits nothing.
    """
    items = cut_lineage(benchmark.select(F.col(item_id).cast("string").alias("item_id"), plain_words(F.col(item_text)).alias("words")))
    own = F.least(F.size("words"), F.lit(span))
    spans = sorted(r[0] for r in items.select(own).distinct().collect() if r[0]) or [span]
    fits = lambda n: (own == n) if n < span else (F.size("words") >= span)
    every = lambda make, column: F.flatten(F.array(*[make(column, n) for n in spans]))

    known = cut_lineage(items.select(F.explode(F.flatten(F.array(*[
        F.when(fits(n), fingerprints(F.col("words"), n, gram)).otherwise(F.array().cast("array<bigint>")) for n in spans]))).alias("print")).distinct())
    windows = cut_lineage(items.select("item_id", F.explode(F.flatten(F.array(*[
        F.when(fits(n), _windows(F.col("words"), n)).otherwise(_windows(F.array().cast("array<string>"), n)) for n in spans]))).alias("w"))
        .select("item_id", "w.length", "w.h", "w.g").distinct())

    plain = docs.select(F.col(doc_id).alias("doc_id"), row_key(docs).alias("row_key"), F.col(text).alias("text"))
    counted = cut_lineage(plain.select("doc_id", "row_key", let(plain_words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), every(lambda c, n: fingerprints(c, n, gram), w).alias("prints"))).alias("_f"))
        .select("doc_id", "row_key", "_f.*"))
    suspects = cut_lineage(counted.select("row_key", F.explode("prints").alias("print")).join(if_small(known), "print").select("row_key").distinct())
    looked_up = plain.join(if_small(suspects), "row_key", "left_semi").dropDuplicates(["row_key"]).select(
        "row_key", F.explode(let(plain_words(F.col("text")), lambda w: every(_windows, w))).alias("w")).select("row_key", "w.*")
    keys = ["length", "h", "g"]
    hits = cut_lineage(looked_up.join(if_small(cut_lineage(windows.select(*keys).distinct())), keys))
    places = hits.groupBy("row_key").agg(F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"))
    named = hits.select("row_key", *keys).distinct().join(if_small(windows), keys).groupBy("row_key").agg(
        F.array_sort(F.collect_set("item_id")).alias("items"))
    found = places.join(named, "row_key").select("row_key", _covered(F.col("spans")).cast("long").alias("n_hit"), "items")
    return counted.join(found, "row_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), "row_key")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that hold a window of the benchmark."""
    hit = shared_passages(docs, benchmark, **options).where("n_hit > 0").select(F.col("row_key").alias("_row_key"))
    return docs.withColumn("_row_key", row_key(docs)).join(hit, "_row_key", "left_anti").drop("_row_key")
