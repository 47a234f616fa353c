"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwire.config import ship_package
from clickwire.llm.common import cut_lineage, row_key, utf8
from clickwire.operators.components import connected_components

HALF = 1 << 32
# Fingerprints that share half their bits. A fuller bucket is searched another way.
BUCKET_LIMIT = 64


def simhash(text: bytes, shingle: int) -> int:
    """The 64-bit fingerprint of a UTF-8 text: a bit is 1 if over half the shingle hashes have it."""
    import xxhash

    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[s:e], 42) for s, e in zip(starts[:n].tolist(), ends[-n:].tolist())]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(n, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int) -> Column:
    """The SimHash of a text column as a long; the package must be shipped to the workers."""

    @F.arrow_udf("bigint")
    def simhashes(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle) for t in utf8(texts)], pa.int64())

    return simhashes(text)


def hex_digits(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def _flips(value: Column, bits: int) -> Column:
    """``value`` and every value that differs from it in one of its lowest ``bits`` bits."""
    masks = [0, *(1 << i if i < 63 else -(1 << 63) for i in range(bits))]
    return F.explode(F.transform(F.array(*map(F.lit, masks)), lambda m: value.bitwiseXOR(m)))


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs ``a, b`` that connect all distinct fingerprints with at most ``max_distance`` differing bits.

    Multi-index hashing: each fingerprint stands in two tables, by its upper and by its lower
    32 bits. If two differ in at most two bits, either their upper halves differ in at most one,
    or their lower halves are equal. So a fingerprint asks the first table for the ball of
    radius one around its upper half, the second for its lower half, and the whole distance is
    verified on what they return.

    Copies with small edits crowd into few buckets, where fetching all matches would compare all
    pairs. Fingerprints that meet a bucket with over ``BUCKET_LIMIT`` members take another exact
    way: two values differ in at most two bits just when some value lies within one bit of each,
    so each lists its 65 such values, and those that list the same one are linked to the least of
    them (at most 65 can).
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    fps = fingerprints.select(F.col(fingerprints.columns[0]).alias("fp"))
    if max_distance == 0:
        return fps.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    upper = F.shiftrightunsigned("fp", 32)
    lower = F.col("fp").bitwiseAND(F.lit(HALF - 1)) + HALF
    table = fps.select(F.col("fp").alias("match"), F.explode(F.array(upper, lower)).alias("bucket"))
    probes = fps.select("fp", _flips(upper, 32).alias("bucket")).union(fps.select("fp", lower))
    crowded = table.groupBy("bucket").count().where(F.col("count") > BUCKET_LIMIT).select("bucket")
    pairs = (
        probes.join(table.join(crowded, "bucket", "left_anti"), "bucket")
        .where((F.col("fp") < F.col("match")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("match"))) <= max_distance))
        .select(F.col("fp").alias("a"), F.col("match").alias("b"))
    )
    meeting = probes.join(crowded, "bucket", "left_semi").select("fp").distinct()
    near = meeting.select("fp", _flips(F.col("fp"), 64).alias("between"))
    if max_distance == 1:
        others = near.join(fps.toDF("between"), "between").select("fp", "between")
    else:
        others = near.join(near.groupBy("between").agg(F.min("fp").alias("least")), "between").select("fp", "least")
    return pairs.union(others.where(f"fp != {others.columns[1]}"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_distance: int = 2) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id, row_key``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked;
    ``component_id`` is the smallest id that a document reaches over links, its own included.
    ``row_key`` tells which row of ``docs`` is meant. Other columns play no part.

    A missing text counts as empty; texts without words have fingerprint 0 and are linked like
    any other. Repeated rows stay repeated. A document without an id takes part, but names no
    component: ``component_id`` is NULL only where no member has an id. No rows give no rows.
    """
    ship_package(docs.sparkSession)
    marked = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), row_key(docs).alias("row_key"),
                                     fingerprint(F.col(text), shingle).alias("fingerprint")))
    classes = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(classes.select("fingerprint"), max_distance))
    rooted = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = cut_lineage(rooted.join(names, "root").select("fingerprint", "component_id", "root"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "row_key", "root")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                         max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of every group of near duplicates: that with the smallest id.

    Ids are compared first and row content breaks ties, so rows without an id stay only where
    nothing in their group has one.
    """
    found = near_duplicates(docs, doc_id, text, shingle, max_distance)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    chosen = found.groupBy("root").agg(F.min(order).getField("row_key").alias("_row_key"))
    return (docs.withColumn("_row_key", row_key(docs)).join(chosen, "_row_key", "left_semi")
            .dropDuplicates(["_row_key"]).drop("_row_key"))
