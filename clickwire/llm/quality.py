"""Quality rules: robust multivariate outliers among text statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwire.llm.common import WHITE_SPACE, cut_lineage, let, row_key, words

WINDOW = 5
DEALS = 16
LANGUAGE_ROWS = 100
FEATURES = ("word_length", "symbols", "capitals", "marks", "repeats", "repeated_lines")
# Spread that a feature has at least. Most texts have no repeated line and hardly a symbol, so
# their covariance is singular without it; it also says how small a difference never matters.
# Half of the lines repeated is enough to reject a text where others repeat none.
LEAST_SPREAD = (0.16, 0.06, 0.10, 0.10, 0.20, 0.155)


def _repeated_words(tokens: Column) -> Column:
    """How many words lie in a window of five that occurs more than once in the text."""
    starts = F.sequence(F.lit(0), F.size(tokens) - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(WINDOW)]))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(ordered, lambda rows: F.filter(rows, lambda entry, j: _beside(rows, entry, j)))
        places = F.array_sort(F.transform(again, lambda e: e["i"]))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda at, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - at, F.lit(WINDOW)))),
            F.lit(0), lambda total, step: total + step))

    return F.when(F.size(tokens) <= WINDOW, F.lit(0)).otherwise(let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes))))


def _beside(rows: Column, entry: Column, at: Column) -> Column:
    """Whether the row before or after has the same hash; the ends have one neighbour."""
    same = lambda i: F.coalesce(F.get(rows, i)["h"] == entry["h"], F.lit(False))
    return same(at - 1) | same(at + 1)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with counts of its words, symbols, repeated lines and repeated words."""
    count = lambda pattern: F.regexp_count(F.col("_text"), F.lit(pattern)).cast("long")
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    base = docs.withColumn("_text", F.coalesce(F.col(text), F.lit(""))).withColumn("_words", words(F.col("_text")))
    return base.select(
        *[F.col(f"`{c}`") for c in docs.columns if c != text],
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("_text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        count("[#*$%&|<>]").alias("n_symbols"),
        let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
        F.size(lines).cast("long").alias("n_lines"),
        _repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        count(r"\p{Lu}").alias("n_capitals"),
        count(r"[^\p{L}\p{N}\s]").alias("n_marks"),
    )


def _features() -> list[Column]:
    """Square roots of shares and the logarithm of a mean: near to normal, and on like scales."""
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    values = (
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
        share("n_symbols", "word_chars"), share("n_capitals", "word_chars"), share("n_marks", "word_chars"),
        share("n_repeat_words", "n_words"), share("n_dup_lines", "n_lines"),
    )
    return [v.alias(name) for v, name in zip(values, FEATURES)]


def _with_factor(moments: DataFrame) -> DataFrame:
    """The group's centre and the Cholesky factor ``l_i_j`` of its covariance."""
    out = moments
    for i, _ in enumerate(FEATURES):
        for j in range(i + 1):
            rest = sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            value = F.col(f"c_{i}_{j}") - rest
            out = out.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(value, F.lit(1e-9))) if i == j else value / F.col(f"l_{j}_{j}"))
    factor = [f"l_{i}_{j}" for i, _ in enumerate(FEATURES) for j in range(i + 1)]
    return cut_lineage(out.select("peers", *[f"m_{i}" for i, _ in enumerate(FEATURES)], *factor))


def _beside_peers(rows: DataFrame, by_group: DataFrame) -> DataFrame:
    """``rows`` with their group's columns. A group's rows are dealt out to several tasks, as one
    source may hold a large part of the corpus."""
    return rows.join(by_group.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1)))), ["peers", "deal"])


def _distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance from their group's centre."""
    out = _beside_peers(rows, estimates)
    for i, name in enumerate(FEATURES):
        rest = sum((F.col(f"l_{i}_{k}") * F.col(f"z_{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"z_{i}", (F.col(name) - F.col(f"m_{i}") - rest) / F.col(f"l_{i}_{i}"))
    total = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i, _ in enumerate(FEATURES)), F.lit(0.0))
    return out.select(*rows.columns, total.alias("distance"))


def _moments(rows: DataFrame) -> DataFrame:
    """Centre and covariance by group, with the least spread added to the diagonal."""
    cells = [(i, j) for i, _ in enumerate(FEATURES) for j in range(i + 1)]
    floor = lambda i, j: F.lit(LEAST_SPREAD[i] ** 2 if i == j else 0.0)
    return rows.groupBy("peers").agg(
        F.count("*").alias("n"), *[F.avg(name).alias(f"m_{i}") for i, name in enumerate(FEATURES)],
        *[(F.covar_pop(FEATURES[i], FEATURES[j]) + floor(i, j)).alias(f"c_{i}_{j}") for i, j in cells])


def robust_moments(rows: DataFrame, share: float, steps: int) -> DataFrame:
    """Regularised minimum-covariance-determinant estimates for each group ``peers``: the number ``n``
    of rows they rest on, the centre ``m_i`` and the covariance ``c_i_j``.

    The start is the median and a robust spread of every feature. Each concentration step keeps
    the ``share`` of a group's rows that lie nearest to its centre and estimates centre and
    covariance from them anew, which never raises the determinant. Groups are only aggregated,
    so their size does not matter; the cut between near and far comes from a quantile sketch.
    """
    quantiles = rows.groupBy("peers").agg(*[
        F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i, name in enumerate(FEATURES)])
    spread = lambda i: F.pow((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, F.lit(2)) + LEAST_SPREAD[i] ** 2
    estimates = _with_factor(quantiles.select(
        "peers", *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i, _ in enumerate(FEATURES)],
        *[(spread(i) if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i, _ in enumerate(FEATURES) for j in range(i + 1)]))
    for step in range(steps):
        measured = _distances(rows, estimates)
        cut = measured.groupBy("peers").agg(F.percentile_approx("distance", share, 1000).alias("cut"))
        moments = _moments(_beside_peers(measured, cut).where("distance <= cut"))
        if step < steps - 1:
            estimates = _with_factor(moments)
    return cut_lineage(moments)


def _blended(moments: DataFrame, groups: DataFrame) -> DataFrame:
    """Moments of each source's documents, drawn towards those of its language.

    The language counts like ``LANGUAGE_ROWS`` documents of the source, so a source's own estimate
    gains weight smoothly as it grows.
    """
    names = [c for c in moments.columns if c not in ("peers", "n")]
    wider = moments.select(F.col("peers").alias("wider"), *[F.col(c).alias(f"w_{c}") for c in names])
    own = F.col("n") / (F.col("n") + LANGUAGE_ROWS)
    return moments.join(groups, "peers").join(wider, "wider").select(
        "peers", *[(own * F.col(c) + (1 - own) * F.col(f"w_{c}")).alias(c) for c in names])


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", language: str = "lang",
                  source: str = "source", share: float = 0.75, steps: int = 3, cutoff: float = 20.0) -> DataFrame:
    """One row per document: ``doc_id, row_key``, the counts of ``text_statistics``, ``base_failed``,
    ``distance`` and ``kept``. ``row_key`` tells which row of ``docs`` is meant.

    ``base_failed`` marks texts under ten words and those with over a fifth of their words in
    repeated windows of five. The others are kept unless the squared Mahalanobis distance of
    their transformed statistics from the robust centre of their language and source is over
    ``cutoff``. The fewer documents a source has, the more its estimate follows its language's.

    Missing languages and sources are groups of their own. Missing and empty texts have no words
    and fail. Repeated rows are judged alike and all returned. No rows give no rows.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), row_key(docs).alias("row_key"), F.col(text).alias("text"),
                        F.col(language).alias("_language"), F.col(source).alias("_source"))
    counted = cut_lineage(text_statistics(plain))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = counted.withColumn("base_failed", failed).select("*", *_features())
    peers = cut_lineage(rows.where("not base_failed").select(
        "row_key", F.xxhash64(F.lit(1), "_language", F.lit(2), "_source").alias("peers"), F.xxhash64(F.lit(0), "_language").alias("wider"),
        F.pmod("row_key", F.lit(DEALS)).cast("int").alias("deal"), *FEATURES))
    both = peers.select(F.explode(F.array("peers", "wider")).alias("peers"), "deal", *FEATURES)
    blended = _blended(robust_moments(both, share, steps), peers.select("peers", "wider").distinct())
    judged = _distances(peers, _with_factor(blended)).groupBy("row_key").agg(F.first("distance").alias("distance"))
    return (counted.withColumn("base_failed", failed).join(judged, "row_key", "left")
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff))
            .drop("_language", "_source"))


def drop_poor_quality(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that ``judge_quality`` rejects."""
    kept = judge_quality(docs, **options).where("kept").select(F.col("row_key").alias("_row_key"))
    return docs.withColumn("_row_key", row_key(docs)).join(kept, "_row_key", "left_semi").drop("_row_key")
