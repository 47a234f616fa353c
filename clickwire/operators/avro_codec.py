"""Avro request payloads on Spark.

Spark's ``from_avro``/``to_avro`` live in the separate spark-avro package, and
``from_avro`` neither rejects bytes left over after the record nor checks UTF-8. The
codec here runs the fixed-record kernels as Arrow UDFs (whole batches, no per-row Python
objects) and leaves the UTF-8 check and all typing to the JVM.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwire.config import ship_package
from clickwire.operators import avro_kernels
from clickwire.operators.payloads import REASON, apply_policy, message_position, rename_message_time
from clickwire.schema import REQUEST_FIELDS

_DECODED_TYPE = T.StructType(
    [T.StructField("reason", T.StringType())]
    + [T.StructField(n, T.BinaryType()) for n in ("uuid", "origin", "ip", "user_agent")]
    + [T.StructField("timestamp", T.LongType())]
    + [T.StructField(n, T.DoubleType()) for n in ("latitude", "longitude", "price")]
)


@F.arrow_udf(_DECODED_TYPE)
def _decode_avro_batch(values: pa.Array) -> pa.Array:
    return avro_kernels.decode_records(values)


@F.arrow_udf(T.BinaryType())
def _encode_avro_batch(uuid: pa.Array, origin: pa.Array, ip: pa.Array, user_agent: pa.Array,
                       timestamp: pa.Array, latitude: pa.Array, longitude: pa.Array, price: pa.Array) -> pa.Array:
    return avro_kernels.encode_records(uuid, origin, ip, user_agent, timestamp, latitude, longitude, price)


def avro_value(df: DataFrame, uuid="uuid", origin="origin", ip="ip", user_agent="user_agent", timestamp="timestamp",
               latitude="latitude", longitude="longitude", price="price") -> Column:
    """The bare Avro record of a request as a binary column (NULL if a required field is NULL)."""
    ship_package(df.sparkSession)
    cols = [uuid, origin, ip, user_agent, timestamp, latitude, longitude, price]
    cols = [F.col(c) if isinstance(c, str) else c for c in cols]
    types = ["string"] * 4 + ["bigint"] + ["double"] * 3
    return _encode_avro_batch(*[c.cast(t) for c, t in zip(cols, types)])


def parse_avro_requests(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add the eight request fields and ``reason`` (NULL when the payload is valid)."""
    messages = rename_message_time(messages)
    ship_package(messages.sparkSession)
    keep = [c for c in messages.columns if c not in REQUEST_FIELDS]
    staged = messages.select(*keep, _decode_avro_batch(F.col(value).cast("binary")).alias("_avro"))
    d = {f: F.col("_avro." + f) for f in ("reason",) + REQUEST_FIELDS}
    texts = {f: d[f].cast("string") for f in ("uuid", "origin", "ip", "user_agent")}
    bad_utf8 = ~F.is_valid_utf8(texts["uuid"]) | ~F.is_valid_utf8(texts["origin"]) | ~F.is_valid_utf8(texts["ip"]) | (
        d["user_agent"].isNotNull() & ~F.is_valid_utf8(texts["user_agent"])
    )
    reason = F.when(d["reason"].isNotNull(), d["reason"]).when(bad_utf8, F.lit("invalid utf-8"))
    typed = staged.select(
        *keep,
        reason.alias(REASON),
        *[texts[f].alias(f) for f in ("uuid", "origin", "ip", "user_agent")],
        *[d[f].alias(f) for f in ("timestamp", "latitude", "longitude", "price")],
    )
    return typed.select(
        *keep, REASON, *[F.when(F.col(REASON).isNull(), F.col(f)).alias(f) for f in REQUEST_FIELDS]
    )


def decode_avro(messages: DataFrame, bad_payloads: str = "fail", value: str = "value") -> DataFrame:
    """Strictly decode Avro payloads into request fields ('fail', 'skip' or 'keep' bad ones)."""
    where = message_position() if {"topic", "partition", "offset"} <= set(messages.columns) else None
    return apply_policy(parse_avro_requests(messages, value), bad_payloads, where)
