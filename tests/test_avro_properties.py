"""Properties of the Avro record kernels, run on Arrow arrays directly."""

import math
import struct

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickwire.operators import avro_kernels as K

texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=300)
longs = st.integers(min_value=-(2**63), max_value=2**63 - 1)
doubles = st.floats(allow_nan=False)
rows = st.lists(st.tuples(texts, texts, texts, st.none() | texts, longs, doubles, doubles, doubles), min_size=1, max_size=40)


def _arrays(batch):
    cols = list(zip(*batch))
    return [pa.array(cols[0], pa.string()), pa.array(cols[1], pa.string()), pa.array(cols[2], pa.string()),
            pa.array(cols[3], pa.string()), pa.array(cols[4], pa.int64()), pa.array(cols[5], pa.float64()),
            pa.array(cols[6], pa.float64()), pa.array(cols[7], pa.float64())]


def _varint(v):
    z = (v << 1) ^ (v >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def reference_encode(r):
    """The record written out field by field, as the layout describes."""

    def s(t):
        return _varint(len(t.encode())) + t.encode()

    agent = b"\x00" if r[3] is None else b"\x02" + s(r[3])
    return s(r[0]) + s(r[1]) + s(r[2]) + agent + _varint(r[4]) + struct.pack("<3d", *r[5:8])


@settings(max_examples=150, deadline=None, derandomize=True)
@given(rows)
def test_encode_matches_layout_and_decodes_back(batch):
    encoded = K.encode_records(*_arrays(batch)).to_pylist()
    assert encoded == [reference_encode(r) for r in batch]
    decoded = K.decode_records(pa.array(encoded, pa.binary())).to_pylist()
    for r, d in zip(batch, decoded):
        assert d["reason"] is None
        got = (d["uuid"].decode(), d["origin"].decode(), d["ip"].decode(),
               None if d["user_agent"] is None else d["user_agent"].decode(), d["timestamp"])
        assert got == r[:5]
        assert all(a == b or (math.isnan(a) and math.isnan(b)) for a, b in zip((d["latitude"], d["longitude"], d["price"]), r[5:]))


@settings(max_examples=100, deadline=None, derandomize=True)
@given(rows, st.data())
def test_every_cut_or_extension_is_rejected(batch, data):
    encoded = K.encode_records(*_arrays(batch)).to_pylist()
    i = data.draw(st.integers(min_value=0, max_value=len(encoded) - 1))
    payload = encoded[i]
    cut = data.draw(st.integers(min_value=0, max_value=len(payload) - 1))
    extra = data.draw(st.binary(min_size=1, max_size=5))
    out = K.decode_records(pa.array([payload[:cut], payload + extra], pa.binary())).to_pylist()
    assert out[0]["reason"] is not None and out[1]["reason"] is not None


def test_lengths_near_the_end_of_64_bits_are_cut_short(spark):
    """Deliberately corrupted records: each string in turn claims a length near 2**63."""
    from clickwire.operators.avro_codec import parse_avro_requests

    short, huge = b"\x02a", b"\xfe" + b"\xff" * 8 + b"\x01a"
    values = [huge, short + huge, short * 2 + huge, short * 3 + b"\x02" + huge]
    found = parse_avro_requests(spark.createDataFrame([(v,) for v in values], "value binary")).collect()
    assert len(found) == 4 and all(r["reason"] for r in found)
