"""JSON request payloads: encoding with ``to_json`` and strict decoding on the JVM.

A payload is valid when it is valid UTF-8 holding exactly one JSON object with string
``uuid``, ``origin`` and ``ip``, an integer ``timestamp`` that fits 64 bits, numeric
``latitude``, ``longitude`` and ``price``, and ``userAgent`` absent, null or a string.
Other members are ignored, repeated ones too. Spark's lenient readers turn a missing member into NULL and a
number into a string, which would silently grow the NULL-agent group; here every member's
JSON type is checked from the parsed variant instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwire.operators.payloads import REASON, apply_policy, message_position, rename_message_time
from clickwire.schema import REQUEST_FIELDS

_STRING_MEMBERS = ("uuid", "origin", "ip")
_NUMBER_MEMBERS = ("latitude", "longitude", "price")


def json_value(uuid="uuid", origin="origin", ip="ip", user_agent="user_agent", timestamp="timestamp",
               latitude="latitude", longitude="longitude", price="price") -> Column:
    """The UTF-8 JSON payload of a request, members in record order, agent as ``userAgent``.

    ``to_json`` omits NULL members, so an absent agent is left out while an empty one is
    kept as ``""``; doubles are written so that they parse back to the same value.
    """
    cols = dict(uuid=uuid, origin=origin, ip=ip, user_agent=user_agent, timestamp=timestamp,
                latitude=latitude, longitude=longitude, price=price)
    members = []
    for name in REQUEST_FIELDS:
        c = cols[name]
        c = F.col(c) if isinstance(c, str) else c
        members.append(c.alias("userAgent" if name == "user_agent" else name))
    return F.to_json(F.struct(*members)).cast("binary")


# The request members as they appear on the wire, in record order.
_MEMBERS = ("uuid", "origin", "ip", "userAgent", "timestamp", "latitude", "longitude", "price")
# The object's request members, each still a variant so its JSON kind can be read.
_AS_VARIANTS = "struct<" + ", ".join(f"{m}: variant" for m in _MEMBERS) + ">"
# The same members as typed values, read once the kinds are known to be right.
_AS_VALUES = (
    "struct<uuid: string, origin: string, ip: string, userAgent: string, timestamp: bigint, "
    "latitude: double, longitude: double, price: double>"
)


def _is_number(kind: Column) -> Column:
    return (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")


def _without_ignored(text: Column) -> Column:
    """The object again with its request members only, if it is valid JSON and has none of them twice.

    The variant parser rejects any repeated name, also where it does not matter. What it rejects
    is checked here by readers that skip values, inside both wrappers as above.
    """
    names = F.json_object_keys(text)
    known = F.filter(names, lambda n: n.isin(*_MEMBERS))
    valid = (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & F.json_object_keys(
        F.concat(F.lit('{"v":'), text, F.lit("}"))).eqNullSafe(F.array(F.lit("v")))
    repeated = F.size(known) != F.size(F.array_distinct(known))
    return F.when(valid & ~repeated, F.to_json(F.from_json(text, _AS_VARIANTS)))


def _as_encoded(request: Column, text: Column) -> Column:
    """Whether ``text`` is, byte for byte, what ``json_value`` writes for this complete request.

    Then every member has the right JSON kind and appears once, and nothing follows the object.
    Missing members and strings read as non-finite numbers would be written back alike, so both are excluded.
    """
    required = [request[m].isNotNull() for m in _MEMBERS if m != "userAgent"]
    finite = [F.abs(request[m]) < F.lit(float("inf")) for m in _NUMBER_MEMBERS]
    return reduce(Column.__and__, [F.to_json(request) == text, *required, *finite])


def parse_json_requests(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add the eight request fields and ``reason`` (NULL when the payload is valid).

    A topic's own ``timestamp`` column is kept as ``message_timestamp``.

    A payload written just as ``json_value`` writes it is read by one typed pass and confirmed by
    encoding it again, which takes half the time of the checks below. They are for all others:

    The payload is parsed once into a variant, wrapped in ``[...]``: the variant parser
    stops after one value, and inside the brackets anything after the payload's first value
    is a syntax error or a second array element. A ``]`` after that value would close the
    brackets early and hide what follows, so a payload holding a ``]`` is also parsed inside
    ``{"v": ...}``, where that bracket is an error (no one character closes both wrappers).
    The object is then cast once to a struct of its eight request members as variants
    (names match exactly; other members are ignored; a non-object gives NULL), each
    member's JSON kind is checked, and valid rows cast the object once more to typed
    values.
    """
    messages = rename_message_time(messages)
    columns = [c for c in messages.columns if c not in REQUEST_FIELDS]
    whole = F.col(value).cast("string")
    # with an option set, the optimizer does not split this into one parse per field
    read = messages.select(*columns, F.from_json(whole, _AS_VALUES, {"mode": "PERMISSIVE"}).alias("_read"))
    plain = read.select(*columns, F.when(_as_encoded(F.col("_read"), whole), F.col("_read")).alias("_plain"))
    messages = plain.select(*columns, "_plain", F.when(F.col("_plain").isNull(), whole).alias("_other"))
    text, keep = F.col("_other"), [*columns, "_plain", "_other"]
    v = F.col("_json")
    bracketed = lambda t: F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    once = messages.select(*keep, bracketed(text).alias("_once"))
    freed = once.select(*keep, "_once", F.when(F.col("_once").isNull(), _without_ignored(text)).alias("_freed"))
    parsed = freed.select(*keep, "_freed", F.coalesce(F.col("_once"), bracketed(F.col("_freed"))).alias("_json"))
    members = parsed.select(
        *keep,
        "_json",
        (F.col("_freed").isNull() & (
            F.variant_get(v, "$[1]", "variant").isNotNull()
            | (F.instr(text, "]") > 0) & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNull()
        )).alias("_more"),
        F.try_variant_get(v, "$[0]", _AS_VARIANTS).alias("_m"),
    )
    k = {m: F.schema_of_variant(F.col("_m." + m)) for m in _MEMBERS}
    kinds = members.select(*keep, "_json", "_more", *[k[m].alias("_k_" + m) for m in _MEMBERS])
    k = {m: F.col("_k_" + m) for m in _MEMBERS}
    reason = F.when(F.col("_plain").isNotNull(), F.lit(None)).when(F.col(value).isNull(), F.lit("null value")).when(
        F.length(F.col(value)) == 0, F.lit("empty value")
    ).when(~F.is_valid_utf8(text), F.lit("invalid utf-8")).when(
        v.isNull(), F.lit("not json")
    ).when(F.col("_more"), F.lit("not one json value"))
    for m in _STRING_MEMBERS:
        reason = reason.when(F.coalesce(k[m] != "STRING", F.lit(True)), F.lit(f"{m} missing or not a string"))
    reason = reason.when(
        F.coalesce(k["timestamp"] != "BIGINT", F.lit(True)), F.lit("timestamp missing or not an integer")
    )
    for m in _NUMBER_MEMBERS:
        reason = reason.when(F.coalesce(~_is_number(k[m]), F.lit(True)), F.lit(f"{m} missing or not a number"))
    reason = reason.when(~k["userAgent"].isin("STRING", "VOID"), F.lit("userAgent not a string"))
    checked = kinds.select(*columns, "_plain", "_json", reason.alias(REASON))
    typed = checked.select(*columns, REASON, F.coalesce(
        "_plain", F.when(F.col(REASON).isNull(), F.try_variant_get(v, "$[0]", _AS_VALUES))).alias("_v"))
    return typed.select(*columns, REASON, *[F.col("_v." + m).alias(n) for m, n in zip(_MEMBERS, REQUEST_FIELDS)])


def decode_json(messages: DataFrame, bad_payloads: str = "fail", value: str = "value") -> DataFrame:
    """Strictly decode JSON payloads into request fields.

    ``bad_payloads``: 'fail' stops the job at the first invalid, empty or NULL payload,
    'skip' drops such messages, 'keep' keeps them with their ``reason``.
    """
    where = message_position() if {"topic", "partition", "offset"} <= set(messages.columns) else None
    return apply_policy(parse_json_requests(messages, value), bad_payloads, where)
