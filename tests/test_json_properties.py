"""The strict JSON decoder against a plain Python reading, on generated payloads."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from clickwire.operators.json_codec import decode_json

NAMES = ["uuid", "origin", "ip", "userAgent", "timestamp", "latitude", "longitude", "price"]
strings = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=20)
ints = st.integers(min_value=-(2**70), max_value=2**70)
floats = st.floats(allow_nan=False, allow_infinity=False, width=64)
scalars = st.one_of(strings, ints, floats, st.booleans(), st.none())
values = st.one_of(scalars, st.lists(scalars, max_size=2), st.dictionaries(strings, scalars, max_size=2))


def _good_member(name, value):
    if name in ("uuid", "origin", "ip"):
        return isinstance(value, str)
    if name == "timestamp":
        return isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value < 2**63
    if name == "userAgent":
        return value is None or isinstance(value, str)
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if any(k in NAMES and keys.count(k) > 1 for k in keys):
        raise ValueError("duplicate member")
    return dict(pairs)


def model(text):
    """Valid request fields, or None: one object, no request member twice, the eight typed fields."""
    try:
        obj = json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    for name in NAMES:
        if name != "userAgent" and name not in obj:
            return None
        if not _good_member(name, obj.get(name)):
            return None
    out = [obj[n] for n in NAMES[:3]] + [obj.get("userAgent"), obj["timestamp"]] + [float(obj[n]) for n in NAMES[5:]]
    return tuple(out)


@st.composite
def payloads(draw):
    members = {}
    for name in NAMES:
        kind = draw(st.sampled_from(["good", "good", "good", "other", "missing"]))
        if kind == "missing":
            continue
        if kind == "other":
            members[name] = draw(values)
        elif name in ("uuid", "origin", "ip", "userAgent"):
            members[name] = draw(strings)
        elif name == "timestamp":
            members[name] = draw(st.integers(min_value=-(2**63), max_value=2**63 - 1))
        else:
            members[name] = draw(st.one_of(floats, st.integers(min_value=-(10**12), max_value=10**12)))
    if draw(st.booleans()):
        members[draw(strings)] = draw(values)
    names = list(members)
    order = draw(st.permutations(names))
    text = "{" + ",".join(json.dumps(k) + ":" + json.dumps(members[k], ensure_ascii=draw(st.booleans())) for k in order) + "}"
    tail = draw(st.sampled_from(["", " ", "\n", " x", "{}", ",1", "]"]))
    if draw(st.integers(min_value=0, max_value=9)) < 3 and names:
        dup = draw(st.sampled_from([names[0], names[-1], *(n for n in names if n not in NAMES)]))
        text = text[:-1] + ("," if names else "") + json.dumps(dup) + ":" + json.dumps(members[dup]) + "}"
    return text + tail


@settings(max_examples=20, deadline=None, derandomize=True)
@given(st.lists(payloads(), min_size=20, max_size=20))
def test_decoder_agrees_with_model(spark, batch):
    df = spark.createDataFrame([(bytearray(t.encode("utf-8")),) for t in batch], "value binary")
    got = decode_json(df, "keep").collect()
    for text, row in zip(batch, got):
        expected = model(text)
        if expected is None:
            assert row.reason is not None, text
        else:
            assert row.reason is None, (text, row.reason)
            assert tuple(row[-8:]) == expected, text


def test_payloads_in_the_encoder_s_own_form(spark):
    """Made-up payloads as the encoder writes them, each with one member missing or of another kind."""
    good = {"uuid": "u", "origin": "o/é \t", "ip": "", "userAgent": "a \"b\"", "timestamp": -5, "latitude": 1.0E-7, "longitude": -0.5, "price": 12345678.9}
    write = lambda members: json.dumps(members, ensure_ascii=False, separators=(",", ":")).replace("1e-07", "1.0E-7").replace("12345678.9", "1.23456789E7")
    texts = [write(good)] + [write({k: v for k, v in good.items() if k != name}) for name in NAMES]
    texts += [write(good | {name: other}) for name in NAMES for other in ("NaN", "Infinity", "-Infinity", "7", 7, 7.0, None, True, [], {})]
    texts += [write(good) + tail for tail in ("]", " ", "{}")] + [write(good).replace("-0.5", raw) for raw in ("NaN", "-.5")]
    rows = decode_json(spark.createDataFrame([(t.encode(),) for t in texts], "value binary"), "keep").collect()
    assert [None if r.reason else tuple(r[-8:]) for r in rows] == [model(t) for t in texts]
    assert rows[0].reason is None
