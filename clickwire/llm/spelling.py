"""Spelling variants: words one edit apart, found by products of letter counts."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwire.config import ship_package
from clickwire.llm.common import cut_lineage, if_small, lower_ascii

TILE = 2048  # words of a block that are compared at once
LETTERS = 48  # counted apart; others share a count, which brings words closer, never further apart
SLICE = 256


def letter_runs(text: Column, least: int) -> Column:
    """The maximal runs of at least ``least`` Latin letters in a text, with A-Z in lower case."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(r"[a-zÀ-ÿ]{%d,}" % least), F.lit(0))


def _blocks(words: DataFrame, least: int) -> DataFrame:
    """``short, side, block, tile, one, other, word, n``: the words, once for each group they are compared in.

    Of two words one edit apart, let the shorter have ``short`` letters. The edit leaves the first
    half of these or the last half as it is. So both words lie in the block of that half, for that
    length. A large block is cut into tiles, and every two of its tiles meet in a group of their own.
    """
    size, half = F.length("word"), lambda short: F.floor(short / 2).cast("int")
    places = lambda short: [
        F.struct(short.alias("short"), F.lit(0).alias("side"), F.substring(F.col("word"), F.lit(1), half(short)).alias("block")),
        F.struct(short.alias("short"), F.lit(1).alias("side"), F.substring(F.col("word"), size - short + half(short) + 1, short - half(short)).alias("block"))]
    rows = cut_lineage(words.select("word", "n", F.explode(F.array(*places(size), *places(size - 1))).alias("p"))
                       .select("word", "n", "p.*").where(F.col("short") >= least))
    key = ["short", "side", "block"]
    sizes = rows.groupBy(*key).agg(F.count("*").alias("size")).where("size > 1")
    cut = cut_lineage(sizes.select(*key, F.ceil(F.col("size") / TILE).alias("tiles")))
    tiled = rows.join(cut, key).withColumn("tile", F.pmod(F.xxhash64("word"), "tiles"))
    pairs = tiled.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    return pairs.select(*key, F.least("tile", "with").alias("one"), F.greatest("tile", "with").alias("other"), "tile", "word", "n")


def _aligned(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of words, padded on the right and, in reverse order, again."""
    from_left = np.array(words, f"<U{width}").view("<u4").reshape(len(words), width)
    from_right = np.array([w[::-1] for w in words], f"<U{width}").view("<u4").reshape(len(words), width)
    return from_left, from_right


def _alike(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many places two rows agree in before the first difference."""
    differ = one != other
    return np.where(differ.any(axis=1), differ.argmax(axis=1), one.shape[1])


def near_pairs(words: list[str], short: int, side: int, tile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of words one edit apart, the shorter with ``short`` letters.

    The product of the letter counts gives all squared distances. One edit changes them by two at
    most; the edit itself is verified on the pairs that are that close. Pairs that agree in both
    halves are left to side 0, those within one of two tiles to that tile's own group.
    """
    left, right = _aligned(words, short + 1)
    longer = left[:, short] != 0
    folded = np.where(left == 0, LETTERS, left % LETTERS)
    counts = np.zeros((len(words), LETTERS + 1), np.float32)
    for column in folded.T:
        counts[np.arange(len(words)), column] += 1
    counts = counts[:, :LETTERS]
    norms = (counts ** 2).sum(axis=1)
    shorter, found = np.flatnonzero(~longer), []
    for at in range(0, len(shorter), SLICE):
        rows = shorter[at:at + SLICE]
        close = norms[rows, None] + norms - 2 * counts[rows] @ counts.T <= 2.5
        i, j = np.nonzero(close)
        i = rows[i]
        kept = (longer[j] | (i < j)) & ((tile[i] != tile[j]) | (tile.min() == tile.max()))
        i, j = i[kept], j[kept]
        begin = _alike(left[i, :short], left[j, :short])
        end = _alike(right[i, :short], right[j, :short])
        near = np.where(longer[j], begin + end >= short, begin + end == short - 1)
        if side:
            near &= begin < short // 2
        found.append((i[near], j[near]))
    return tuple(np.concatenate(c) if found else np.zeros(0, np.int64) for c in (zip(*found) if found else ((), ())))


def _compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each word of each group: how many others are near, and the most frequent of them."""
    key = ["short", "side", "block", "one", "other"]

    def group(rows: pd.DataFrame) -> pd.DataFrame | None:
        first = rows.iloc[0]
        tile, n = rows["tile"].to_numpy(), rows["n"].to_numpy()
        if len(rows) < 2 or first["one"] != first["other"] and tile.min() == tile.max():
            return None
        words = rows["word"].tolist()
        i, j = near_pairs(words, int(first["short"]), int(first["side"]), tile)
        if not len(i):
            return None
        i, j = np.concatenate([i, j]), np.concatenate([j, i])
        order = np.lexsort((j, -n[j], i))  # rows come sorted by word
        of, start, count = np.unique(i[order], return_index=True, return_counts=True)
        best = j[order][start]
        return pd.DataFrame({"word": [words[k] for k in of], "near": count, "form": [words[k] for k in best], "form_n": n[best]})

    held = None
    for frame in frames:
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        same = (frame[key].to_numpy()[1:] == frame[key].to_numpy()[:-1]).all(axis=1)
        edges = [0, *(np.flatnonzero(~same) + 1).tolist()]
        found = [g for a, b in zip(edges, edges[1:]) if b - a > 1 and (g := group(frame[a:b])) is not None]
        if found:
            yield pd.concat(found)
        held = frame[edges[-1]:]
    if held is not None and len(held) and (last := group(held)) is not None:
        yield last


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """``word, root``: where following forms ends. Each step looks twice as far ahead as the one before.

    A form is at least ten times as frequent as its word, so the highest frequency bounds the way.
    """
    state = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log10(max(most, 10)))))):
        ahead = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        state = cut_lineage(state.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return state


def spelling_variants(words: DataFrame, word: str = "word", least_length: int = 7, least_count: int = 2,
                      times: int = 10) -> DataFrame:
    """One row per distinct word: ``word, form, root, n, n_near, form_n``.

    ``words`` has a row per occurrence. Those of under ``least_length`` letters or ``least_count``
    occurrences are left out, missing ones too. Two words are near if one inserted, deleted or replaced letter
    tells them apart. ``form`` is a word's most frequent near word (of several the first in
    code-point order) if that is at least ``times`` as frequent, else NULL; ``root`` is where forms
    lead in the end. No rows give no rows.
    """
    ship_package(words.sparkSession)
    counted = cut_lineage(words.select(F.col(word).alias("word")).where(F.length("word") >= least_length)
                          .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    key = ["short", "side", "block", "one", "other"]
    near = _blocks(counted, least_length).repartition(*key).sortWithinPartitions(*key, "word").mapInPandas(
        _compare, "word string, near bigint, form string, form_n bigint")
    best = cut_lineage(near.groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")))
    joined = cut_lineage(counted.join(best, "word", "left").withColumn("_is_form", -F.col("best.less") >= times * F.col("n")))
    forms = cut_lineage(joined.where("_is_form").select("word", F.col("best.form").alias("form")))
    roots = _roots(forms, counted.agg(F.max("n")).first()[0] or 1)
    own = lambda c: F.when(F.col("_is_form"), c)
    return joined.join(if_small(roots), "word", "left").select(
        "word", own(F.col("best.form")).alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), own(-F.col("best.less")).alias("form_n"))
