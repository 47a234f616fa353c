"""Document fingerprints that survive edits: I-Match over randomised lexicon subsets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwire.config import ship_package
from clickwire.llm.common import utf8

ENDS = b".,;:!?\"'()[]{}|"
# A subset holds every fourth, 16th, 64th or 256th term of the lexicon, so that texts of any
# length have subsets with just a few of their terms. There are as many subsets of each kind.
SHARES = (1 / 4, 1 / 16, 1 / 64, 1 / 256)
SUBSETS = 16


def word_terms(text: bytes) -> np.ndarray:
    """The hash of each word's term, in order. Hashing a word again is faster than remembering it, and takes no memory."""
    return np.frombuffer(b"".join([xxhash.xxh64_digest(w.strip(ENDS), 42) for w in text.lower().split()]), ">u8").astype(np.uint64)


def _distinct(terms: np.ndarray) -> np.ndarray:
    """The distinct terms, sorted."""
    terms = np.sort(terms)
    return terms[np.append(terms[1:] != terms[:-1], True)] if len(terms) else terms


def lexicon(docs: DataFrame, text: str = "text", least: float = 0.005, most: float = 0.5) -> np.ndarray:
    """Hashes of the terms that between ``least`` and ``most`` of all documents contain.

    The inverse document frequency of such terms lies in a band. Documents have a few hundred
    distinct terms on average, and so the lexicon has at most that number over ``least`` terms,
    whatever the size of the corpus. Terms are counted in each task before they are shuffled.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def summed() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times, pa.int64())], ["term", "n"])

        for batch in batches:
            for t in utf8(batch.column(0)):
                held.append(_distinct(word_terms(t)))
                size += len(held[-1])
                if size > 1_000_000:
                    yield summed()
                    held, size = [], 0
        if held:
            yield summed()

    total = docs.count()
    found = docs.select(text).mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).where(
        F.col("n").between(least * total, most * total)).select("term").toPandas()
    return np.sort(found["term"].to_numpy(np.int64).view(np.uint64))


class Fingerprinter:
    """Fingerprints of texts over one lexicon: a 16-bit hash for each subset, 0 where it has no term."""

    def __init__(self, terms: np.ndarray):
        self._lexicon = terms
        draws = np.random.default_rng(11).random((len(terms), len(SHARES) * SUBSETS))
        self._shares = (draws < np.repeat(SHARES, SUBSETS)) * terms[:, None]

    def __call__(self, terms: np.ndarray) -> np.ndarray:
        terms = _distinct(terms)
        at = np.searchsorted(self._lexicon, terms)
        at = at[self._lexicon[np.minimum(at, len(self._lexicon) - 1)] == terms] if len(self._lexicon) else at[:0]
        if len(at):
            # hashes of terms are random numbers, so their sum is a hash of the set
            return _short(self._shares.take(at, axis=0).sum(axis=0))
        found = np.zeros(self._shares.shape[1], np.uint16)
        found[:1] = _short(terms.sum(dtype=np.uint64, keepdims=True))  # no term in the band: only texts with the very same terms agree
        return found


def edited_terms(text: bytes, terms: np.ndarray, kept: bytes, added: bytes) -> np.ndarray:
    """The terms of ``kept + added``, where ``kept`` begins ``text``, which has ``terms``; only words that may differ are hashed."""
    parts = kept.rsplit(None, 1)
    same = len(parts[0]) if len(parts) == 2 else 0  # up to the white space before the last kept word
    return np.concatenate([terms[:len(terms) - len(text[same:].split())], word_terms(kept[same:] + added)])


def _short(sums: np.ndarray) -> np.ndarray:
    mixed = (sums ^ (sums >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
    return np.where(sums == 0, 0, mixed % np.uint64(65535) + np.uint64(1)).astype(np.uint16)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """How alike two fingerprints are, from 0 to 1: the share of equal subsets where it is largest.

    The share is taken over subsets of one size that hold terms of either text, and over four at
    least, so that a single chance match does not count for much.
    """
    filled, equal = (one | other) != 0, one == other
    if equal.all():
        return 1.0
    by_size = lambda flags: flags.reshape(len(SHARES), SUBSETS).sum(axis=1)
    return float(np.max(by_size(equal & filled) / np.maximum(by_size(filled), 4)))


def with_next(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Documents dealt out so that each partition holds runs of neighbours in order of id.

    ``run, guest, doc_id, packed``: within a run, rows follow each other by id, and the run's last
    row, the ``guest``, is the first document of the next run (after the last run: of the first).
    Only ids are read to find the runs, and one id per run comes to the driver. Texts travel
    compressed by zstandard, as they are nearly all that is shuffled.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    runs = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = rows.agg(F.percentile_approx("doc_id", [i / runs for i in range(1, runs)] or [0.5], 20 * runs)).first()[0] or []
    bounds = np.unique(np.array(cuts, np.int64))

    def run_of(ids: pa.Array) -> np.ndarray:
        filled = ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)  # missing ids come first
        return np.searchsorted(bounds, filled, side="right")

    @F.arrow_udf("int")
    def run(ids: pa.Array) -> pa.Array:
        return pa.array(run_of(ids), pa.int32())

    firsts = sorted(tuple(r) for r in rows.select("doc_id", run("doc_id").alias("run")).groupBy("run").agg(
        F.min(F.coalesce("doc_id", F.lit(np.iinfo(np.int64).min)))).collect())
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}

    @F.arrow_udf("array<int>")
    def visited(ids: pa.Array) -> pa.Array:
        keys = ids.fill_null(np.iinfo(np.int64).min).to_pylist()
        return pa.array([[r, before[k]] if k in before else [r] for r, k in zip(run_of(ids).tolist(), keys)], pa.list_(pa.int32()))

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        pack = zstandard.ZstdCompressor(level=3).compress
        return pa.array([pack(t) for t in utf8(texts)], pa.binary())

    return rows.select("doc_id", packed("text").alias("packed"), visited("doc_id").alias("runs")).select(
        "doc_id", "packed", F.posexplode("runs").alias("guest", "run")).repartitionById(runs, "run").sortWithinPartitions(
        "run", "guest", "doc_id", F.xxhash64("packed"))


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = 0.005,
                       most: float = 0.5) -> DataFrame:
    """Every document's fingerprint, and how well it withstands an edit.

    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``:
    the edited text has the last quarter of its characters replaced by the first as many of the
    next document by id (all, if it has fewer; after the last comes the first). ``near_edited``
    and ``near_next`` tell how alike the fingerprint is to those of the edited text and of the
    next document.

    A missing text counts as empty. Documents without an id come first; of repeated ids each row
    counts, in an order that depends on the texts only. No rows give no rows.
    """
    terms = lexicon(docs, text, least, most)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fingerprint, last, unpack = Fingerprinter(terms), None, zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for run, guest, key, held in zip(*(batch.column(c).to_pylist() for c in ("run", "guest", "doc_id")), utf8(batch.column("packed"))):
                t = unpack(held)
                words = word_terms(t)
                here = (run, key, t, words, fingerprint(words))
                if last and last[0] == run:
                    out.append(_compared(last, here, fingerprint))
                last = None if guest else here
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return with_next(docs, doc_id, text).mapInArrow(
        compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def _compared(doc: tuple, following: tuple, fingerprint: Fingerprinter) -> dict:
    _, key, text, words, own = doc
    chars = text.decode()
    cut = len(chars) // 4
    kept = chars[:len(chars) - cut].encode()
    added = following[2][:4 * cut].decode(errors="ignore")[:cut].encode()  # a character has four bytes at most
    changed = fingerprint(edited_terms(text, words, kept, added))
    return {"doc_id": key, "n_chars": len(chars), "edited_sha256": hashlib.sha256(kept + added).hexdigest(),
            "fingerprint": own.astype(">u2").tobytes().hex(), "edited_fingerprint": changed.astype(">u2").tobytes().hex(),
            "near_edited": likeness(own, changed), "near_next": likeness(own, following[4])}
