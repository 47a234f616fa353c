"""From raw documents to packed training sequences, stage by stage.

Every stage takes a session, the documents its predecessor kept and the folder of the tables.
All but the last return rows with the columns of ``documents``.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwire.config import run_dir
from clickwire.llm import packing, quality, simhash, toxicity
from clickwire.llm.encoding import tokenizer_path
from clickwire.llm.queries import WORD_PIECES, held_out
from clickwire.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that break the quality rules."""
    return quality.drop_poor_quality(docs)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that a model of the toxicity labels rejects."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id"))))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=2)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, Path(tokenizer_path(None, WORD_PIECES)).read_text()).drop("ids")


STAGES = [("quality rules", keep_good), ("toxicity", keep_civil), ("near duplicates", keep_distinct), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole documents table; each one's result is stored before the next begins."""
    out, result = run_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, result, sf_dir).write.parquet(f"{out}/{number}")
        result = spark.read.parquet(f"{out}/{number}")
    return result
