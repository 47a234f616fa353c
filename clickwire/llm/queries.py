"""The corpus operators applied to whole tables: ``documents``, ``labels`` and ``pages``.

Each query takes a session and the folder that holds the tables. Tokenizer files come from
``tokenizers``, a folder, which the environment variable TOKENIZER_DIR names by default.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwire.llm import decontamination, fingerprints, html_text, licenses, packing, quality, sentencepieces, simhash, token_counts, toxicity
from clickwire.llm.encoding import tokenizer_path
from clickwire.sources.tables import read_table

WORD_PIECES = "word_bpe_49k.json"
SENTENCE_PIECES = "piece_bpe_32k.model"


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, named by its smallest id."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_distance=2)
    return found.select("doc_id", simhash.hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text statistics and whether the quality rules keep it."""
    return quality.judge_quality(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    definition = Path(tokenizer_path(tokenizers, WORD_PIECES)).read_text()
    return packing.pack_documents(read_table(spark, folder, "documents"), definition, capacity).drop("ids")


def token_length_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How many documents and tokens any context limit keeps, from the histogram of encoded lengths."""
    definition = Path(tokenizer_path(tokenizers, WORD_PIECES)).read_text()
    return token_counts.length_report(token_counts.length_histogram(read_table(spark, folder, "documents"), definition))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by id, whose labels are kept for measuring and never learnt."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, from a model learnt on labels that are not held out."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    model = toxicity.fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def fingerprints_under_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint beside that of an edited version and of the next document."""
    return fingerprints.compare_with_edits(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which known licence each document is, if any."""
    return licenses.scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"), licenses.known_licenses(spark))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages")
    weights = html_text.fit_tag_weights(pages)
    return pages.select("page_id", "url", html_text.extract_text(F.col("html"), weights).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def sentence_piece_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Each document as SentencePiece ids, and whether decoding them gives the text back."""
    model = Path(tokenizer_path(tokenizers, SENTENCE_PIECES)).read_bytes()
    return sentencepieces.encode_pieces(read_table(spark, folder, "documents").select("doc_id", "text"), model)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which of them."""
    found = decontamination.shared_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
