"""What to do with undecodable payloads, shared by the JSON and Avro decoders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAIL = "fail"
SKIP = "skip"
KEEP = "keep"
POLICIES = (FAIL, SKIP, KEEP)

REASON = "reason"
# The message (arrival) time of a topic row, renamed so the request's own timestamp can
# take the name ``timestamp`` after decoding.
MESSAGE_TIME = "message_timestamp"


def rename_message_time(messages: DataFrame) -> DataFrame:
    if "timestamp" in messages.columns:
        return messages.withColumnRenamed("timestamp", MESSAGE_TIME)
    return messages


def check_policy(bad_payloads: str) -> str:
    if bad_payloads not in POLICIES:
        raise ValueError(f"bad_payloads must be one of {POLICIES}, not {bad_payloads!r}")
    return bad_payloads


def _routed(decoded: DataFrame, rows_of_valid: Column) -> DataFrame:
    """Keep the rows for which ``rows_of_valid`` is a one-row array (NULL or empty: none).

    A Filter on ``reason`` would be pushed below the projection that parses the payload,
    with the parse inlined into every branch of the reason's CASE chain, and conditional
    branches are not shared by subexpression elimination: the payload would be parsed
    once per check. Routing rows through ``inline`` keeps the parse computed once, in the
    projection below, and stays inside whole-stage code generation.
    """
    return decoded.select(F.inline(rows_of_valid))


def keep_valid(decoded: DataFrame, reason: str = REASON) -> DataFrame:
    """Only rows whose ``reason`` is NULL, with all columns."""
    row = F.array(F.struct(*[F.col(c) for c in decoded.columns]))
    return _routed(decoded, F.when(F.col(reason).isNull(), row))


def keep_invalid(decoded: DataFrame, reason: str = REASON) -> DataFrame:
    """Only rows whose ``reason`` is set, with all columns."""
    row = F.array(F.struct(*[F.col(c) for c in decoded.columns]))
    return _routed(decoded, F.when(F.col(reason).isNotNull(), row))


def apply_policy(decoded: DataFrame, bad_payloads: str, where: Column | None = None) -> DataFrame:
    """Fail on, drop or keep rows whose ``reason`` is set.

    'fail' raises in the expression that decides whether a row is kept, so the check
    cannot be pruned away with unused columns: the first bad payload fails its task and
    so the job, and nothing is returned. 'skip' drops bad rows; 'keep' keeps them.
    """
    check_policy(bad_payloads)
    if bad_payloads == KEEP:
        return decoded
    if bad_payloads == SKIP:
        return keep_valid(decoded)
    reason = F.col(REASON)
    msg = F.concat(F.lit("undecodable payload"), where if where is not None else F.lit(""), F.lit(": "), reason)
    row = F.array(F.struct(*[F.col(c) for c in decoded.columns]))
    return _routed(decoded, F.when(reason.isNull(), row).otherwise(F.raise_error(msg)))


def message_position() -> Column:
    """' at <topic> partition <p> offset <o>' for error messages."""
    return F.concat(
        F.lit(" at "), F.coalesce(F.col("topic"), F.lit("?")),
        F.lit(" partition "), F.coalesce(F.col("partition").cast("string"), F.lit("?")),
        F.lit(" offset "), F.coalesce(F.col("offset").cast("string"), F.lit("?")),
    )
