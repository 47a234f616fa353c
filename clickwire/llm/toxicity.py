"""Toxicity scores from FTRL-proximal logistic regression over hashed n-grams and skip-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwire.config import ship_package
from clickwire.llm.common import utf8
from clickwire.llm.encoding import WordEncoder, remembered

SLOTS = 1 << 20
USUAL_SHARE = 0.1
ENDS = b".,;:!?\"'()[]{}"


def term_encoder() -> WordEncoder:
    """One 32-bit hash for each word, whatever its case and the marks around it."""
    import xxhash

    return WordEncoder(lambda new: [[xxhash.xxh32_intdigest(w.lower().strip(ENDS))] for w in new])


def features(terms: np.ndarray) -> np.ndarray:
    """Slots of the words, the pairs of neighbours and the pairs with one word between."""
    terms = terms.astype(np.uint64)
    pair = lambda a, b, salt: (a * np.uint64(0x9E3779B1) + b + np.uint64(salt)) * np.uint64(0x85EBCA77) >> np.uint64(13)
    return (np.concatenate([terms, pair(terms[:-1], terms[1:], 1), pair(terms[:-2], terms[2:], 2)]) % np.uint64(SLOTS)).astype(np.int64)


class Ftrl:
    """Logistic regression learnt online, with a rate for every slot and weights that L1 keeps at zero.

    The intercept is given and stays: a text without any weighted slot scores just that.
    """

    def __init__(self, intercept: float, alpha: float = 2.0, beta: float = 1.0, l1: float = 20.0, l2: float = 0.0, rare: float = 4.0):
        self.intercept, self.alpha, self.beta, self.l1, self.l2 = intercept, alpha, beta, l1, l2
        self.rare = rare  # how much a toxic document counts; they are about a tenth of all
        self.z, self.n = np.zeros(SLOTS), np.zeros(SLOTS)

    def weights(self, slots: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[slots]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0, shrunk / ((self.beta + np.sqrt(self.n[slots])) / self.alpha + self.l2))

    def learn(self, slots: np.ndarray, label: int) -> None:
        weights = self.weights(slots)
        slope = (1 / (1 + np.exp(-np.clip(self.intercept + weights.sum(), -35, 35))) - label) * (self.rare if label else 1)
        rate = (np.sqrt(self.n[slots] + slope * slope) - np.sqrt(self.n[slots])) / self.alpha
        self.z[slots] += slope - rate * weights
        self.n[slots] += slope * slope


def base_rate(toxic: int, labelled: int) -> float:
    """The share of toxic texts among the labelled ones, drawn towards ``USUAL_SHARE`` when they are few."""
    return (toxic + USUAL_SHARE) / (labelled + 1)


@dataclass(frozen=True)
class ToxicityModel:
    """The slots with a weight, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 label: str = "toxic", max_rows: int = 12000, passes: int = 5) -> ToxicityModel:
    """Learn from at most ``max_rows`` labelled documents, picked by a hash of their id.

    Rows without id, text or label are left out. The sample bounds what one task reads; whole
    texts are used. Only the weights that are not zero come back. The intercept is the log-odds of
    the labelled texts' share of toxic ones, so without labels every text scores ``USUAL_SHARE``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    picked = (labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64("id"), "label").limit(max_rows))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).dropna().join(F.broadcast(picked), "id")

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = remembered(term_encoder)
        seen = [(np.unique(features(np.frombuffer(encode(t.encode()), "<u4"))).astype(np.int32), y)
                for frame in frames for t, y in zip(frame["text"], frame["label"])]
        share = base_rate(sum(y for _, y in seen), len(seen))
        model, order = Ftrl(math.log(share / (1 - share))), np.random.default_rng(7)
        for _ in range(passes):
            for i in order.permutation(len(seen)):
                model.learn(*seen[i])
        weights = model.weights()
        found = np.flatnonzero(weights)
        yield pd.DataFrame({"slot": np.append(found, SLOTS), "weight": np.append(weights[found], model.intercept)})

    sample = rows.repartition(1).sortWithinPartitions("id", "label", "text")
    found = sample.select("text", "label").mapInPandas(learn, "slot int, weight double").toPandas()
    inner, intercept = found[found["slot"] < SLOTS], found.loc[found["slot"] == SLOTS, "weight"]
    usual = math.log(USUAL_SHARE / (1 - USUAL_SHARE))
    return ToxicityModel(inner["slot"].to_numpy(), inner["weight"].to_numpy(), float(intercept.iloc[0]) if len(intercept) else usual)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic. Missing and empty texts get the intercept alone."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode, weights = remembered(term_encoder), np.zeros(SLOTS)
        weights[model.slots] = model.weights
        for texts in batches:
            totals = []
            for t in utf8(texts):
                slots = features(np.frombuffer(encode(t), "<u4"))
                totals.append(weights[np.unique(slots[weights[slots] != 0])].sum() + model.intercept)
            yield pa.array(1 / (1 + np.exp(-np.clip(totals, -35, 35))), pa.float64())

    return score(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
               limit: float = 0.5, **options) -> DataFrame:
    """``docs`` without the rows that score ``limit`` or more under a model learnt from ``labels``.

    Missing texts are scored as empty ones; repeated rows are judged alike.
    """
    model = fit_toxicity(docs, labels, doc_id, text, **options)
    return docs.where(toxicity(F.col(text), model) < limit)
