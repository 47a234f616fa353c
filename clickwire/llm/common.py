"""Helpers that several corpus operators share."""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwire.config import checkpoint_root

# Words are runs of anything but the six ASCII white-space characters, in SQL (Java) syntax.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Characters that lower() changes although they are not among A-Z.
OTHER_CAPITALS = r"[[\p{Lu}\p{Lt}\p{Nl}\p{So}]&&[^\x00-\x7F]]"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder, so later steps neither repeat its work nor
    depend on the executors that did it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def row_key(docs: DataFrame) -> Column:
    """A number that stands for the content of a row; rows that are equal in every column share it.

    Decisions taken on a few narrow columns find their way back to whole rows through it, also
    where ids are missing or repeated.
    """
    return F.xxhash64(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\x00null")) for c in sorted(docs.columns)])


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def if_small(rows: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``rows`` (stored, narrow ones) marked for a broadcast join if there are at most ``most``, else as they are."""
    return F.broadcast(rows) if rows.count() <= most else rows


def lower_ascii(text: Column) -> Column:
    """A text with A-Z in lower case and everything else as it is."""
    return F.when(text.rlike(OTHER_CAPITALS), F.translate(text, string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.lower(text))


def words(text: Column) -> Column:
    """The words of a text, in order; a missing text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow column as UTF-8, a missing one as empty."""
    for text in texts:
        yield text.as_buffer().to_pybytes() if text.is_valid else b""
