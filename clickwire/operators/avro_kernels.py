"""Vectorized codec for the bare binary Avro request record, on Arrow arrays.

The record is fixed: three strings (zigzag-varint byte length, then UTF-8 bytes), the agent
as a union whose index byte is 00 (null) or 02 (string), the timestamp as a zigzag varint
long, and three 8-byte little-endian doubles. A payload is valid only if it is exactly one
such record with no bytes left over.

Each step works on all rows of an Arrow batch at once with numpy: varints are read byte
position by byte position across rows, strings are cut out of the batch's data buffer with
one gather, and doubles are reinterpreted from a (rows, 24) byte matrix. UTF-8 validity of
the strings is left to Spark (``is_valid_utf8``), which checks it on the JVM.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Reasons a payload is rejected, by code. Code 0 means valid.
REASONS = (
    None,
    "null value",
    "empty value",
    "cut short",
    "negative string length",
    "varint too long",
    "agent union index not 00 or 02",
    "bytes left over",
    "json text, not an avro record",
)
OK, NULL, EMPTY, CUT_SHORT, NEGATIVE_LENGTH, VARINT_TOO_LONG, BAD_UNION, LEFT_OVER, JSON_TEXT = range(len(REASONS))

DECODED_FIELDS = (
    ("reason", pa.string()),
    ("uuid", pa.binary()),
    ("origin", pa.binary()),
    ("ip", pa.binary()),
    ("user_agent", pa.binary()),
    ("timestamp", pa.int64()),
    ("latitude", pa.float64()),
    ("longitude", pa.float64()),
    ("price", pa.float64()),
)


def _layout(arr: pa.Array):
    """(data bytes, start, end, valid) of a binary or string Arrow array, without copying."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    large = pa.types.is_large_binary(arr.type) or pa.types.is_large_string(arr.type)
    bufs = arr.buffers()
    n = len(arr)
    offsets = np.frombuffer(bufs[1], dtype=np.int64 if large else np.int32)[arr.offset : arr.offset + n + 1]
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    valid = np.asarray(arr.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    return data, offsets[:-1].astype(np.int64), offsets[1:].astype(np.int64), valid


def _read_varint(data, pos, end, status):
    """Read one zigzag varint long at ``pos`` for rows whose status is OK; advances ``pos``."""
    n = len(pos)
    acc = np.zeros(n, dtype=np.uint64)
    done = status != OK
    safe_max = max(len(data) - 1, 0)
    for i in range(10):
        act = ~done
        if not act.any():
            break
        short = act & (pos >= end)
        status[short] = CUT_SHORT
        done |= short
        act &= ~short
        b = np.zeros(n, dtype=np.uint64)
        if len(data):
            b[act] = data[np.minimum(pos[act], safe_max)]
        acc[act] |= (b[act] & np.uint64(0x7F)) << np.uint64(7 * i)
        pos[act] += 1
        done |= act & (b < 0x80)
    too_long = ~done
    status[too_long] = VARINT_TOO_LONG
    value = (acc >> np.uint64(1)).astype(np.int64) ^ -(acc & np.uint64(1)).astype(np.int64)
    return value


def _read_string(data, pos, end, status, mask=None):
    """Read a length-prefixed string for OK rows (and ``mask``); returns (start, length)."""
    todo = status == OK if mask is None else (status == OK) & mask
    st = np.where(todo, status, -1).astype(np.int8)
    st[todo] = OK
    length = _read_varint(data, pos, end, st)
    bad = todo & (st != OK)
    status[bad] = st[bad]
    todo &= st == OK
    neg = todo & (length < 0)
    status[neg] = NEGATIVE_LENGTH
    todo &= ~neg
    over = todo & (length > end - pos)
    status[over] = CUT_SHORT
    todo &= ~over
    start = pos.copy()
    pos[todo] += length[todo]
    return start, np.where(todo, length, 0)


def _gather_binary(data, start, length, keep) -> pa.Array:
    """Cut byte ranges out of ``data`` into a new binary array (NULL where not ``keep``)."""
    n = len(start)
    lens = np.where(keep, length, 0).astype(np.int64)
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(lens, out=offsets[1:])
    total = int(offsets[-1])
    if total:
        idx = np.repeat(start - offsets[:-1], lens) + np.arange(total, dtype=np.int64)
        buf = data[idx]
    else:
        buf = np.zeros(0, dtype=np.uint8)
    validity = pa.py_buffer(np.packbits(keep, bitorder="little"))
    if total < 2**31 - 1:
        return pa.Array.from_buffers(pa.binary(), n, [validity, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(buf)])
    big = pa.Array.from_buffers(pa.large_binary(), n, [validity, pa.py_buffer(offsets), pa.py_buffer(buf)])
    return big


def decode_records(values: pa.Array) -> pa.StructArray:
    """Decode a batch of payloads into a struct of ``reason`` and the eight raw fields."""
    data, start, end, valid = _layout(values)
    n = len(start)
    status = np.zeros(n, dtype=np.int8)
    status[~valid] = NULL
    status[valid & (end == start)] = EMPTY
    pos = start.copy()
    strings = {}
    for name in ("uuid", "origin", "ip"):
        strings[name] = _read_string(data, pos, end, status)
    # Agent union: a single index byte, 00 for null or 02 for a string.
    ok = status == OK
    short = ok & (pos >= end)
    status[short] = CUT_SHORT
    ok &= ~short
    tag = np.zeros(n, dtype=np.uint8)
    if len(data):
        tag[ok] = data[pos[ok]]
    bad_tag = ok & (tag != 0) & (tag != 2)
    status[bad_tag] = BAD_UNION
    present = ok & (tag == 2)
    pos[ok & ~bad_tag] += 1
    strings["user_agent"] = _read_string(data, pos, end, status, mask=present)
    timestamp = _read_varint(data, pos, end, status)
    ok = status == OK
    short = ok & (pos + 24 > end)
    status[short] = CUT_SHORT
    left = ok & (pos + 24 < end)
    status[left] = LEFT_OVER
    ok = status == OK
    doubles = np.zeros((n, 3), dtype=np.float64)
    if ok.any():
        idx = pos[ok][:, None] + np.arange(24, dtype=np.int64)[None, :]
        doubles[ok] = data[idx].view("<f8").reshape(-1, 3)
    # A payload that fails and opens with '{' is JSON sent to the Avro topic.
    failed = (status != OK) & (status != NULL) & (status != EMPTY)
    if len(data) and failed.any():
        first = np.zeros(n, dtype=np.uint8)
        first[failed] = data[np.minimum(start[failed], len(data) - 1)]
        status[failed & (first == ord("{"))] = JSON_TEXT
    good = status == OK
    reason = pa.DictionaryArray.from_arrays(
        pa.array(status.astype(np.int32), mask=good),
        pa.array([r or "" for r in REASONS], pa.string()),
    ).cast(pa.string())
    arrays = [reason]
    for name in ("uuid", "origin", "ip"):
        s, ln = strings[name]
        arrays.append(_gather_binary(data, s, ln, good))
    s, ln = strings["user_agent"]
    arrays.append(_gather_binary(data, s, ln, good & present))
    arrays.append(pa.array(timestamp, pa.int64(), mask=~good))
    for j in range(3):
        arrays.append(pa.array(doubles[:, j], pa.float64(), mask=~good))
    return pa.StructArray.from_arrays(arrays, fields=[pa.field(n_, t) for n_, t in DECODED_FIELDS])


def _zigzag(v: np.ndarray) -> np.ndarray:
    v = v.astype(np.int64)
    return ((v << np.int64(1)) ^ (v >> np.int64(63))).view(np.uint64)


def _varint_sizes(u: np.ndarray) -> np.ndarray:
    size = np.ones(len(u), dtype=np.int64)
    for k in range(1, 10):
        size += (u >= np.uint64(1) << np.uint64(7 * k)).astype(np.int64)
    return size


def _put_varint(out, cursor, u, size, rows):
    for k in range(10):
        m = rows & (size > k)
        if not m.any():
            break
        byte = (u[m] >> np.uint64(7 * k)) & np.uint64(0x7F)
        more = size[m] > k + 1
        byte = byte | (more.astype(np.uint64) << np.uint64(7))
        out[cursor[m] + k] = byte.astype(np.uint8)
    cursor[rows] += size[rows]


def _put_bytes(out, cursor, data, start, length, rows):
    lens = np.where(rows, length, 0).astype(np.int64)
    total = int(lens.sum())
    if total:
        excl = np.zeros(len(lens), dtype=np.int64)
        np.cumsum(lens[:-1], out=excl[1:])
        within = np.arange(total, dtype=np.int64) - np.repeat(excl, lens)
        out[np.repeat(cursor, lens) + within] = data[np.repeat(start, lens) + within]
    cursor += lens


def _numbers(arr: pa.Array, dtype):
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    valid = np.asarray(arr.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    vals = arr.fill_null(0).to_numpy(zero_copy_only=False).astype(dtype)
    return vals, valid


def encode_records(uuid, origin, ip, user_agent, timestamp, latitude, longitude, price) -> pa.Array:
    """Encode a batch of request fields as bare Avro records (NULL if a required field is NULL)."""
    texts = [_layout(a) for a in (uuid, origin, ip, user_agent)]
    ts, ts_ok = _numbers(timestamp, np.int64)
    nums = [_numbers(a, np.float64) for a in (latitude, longitude, price)]
    n = len(ts)
    rows = ts_ok.copy()
    for _d, _s, _e, v in texts[:3]:
        rows &= v
    for _v, ok in nums:
        rows &= ok
    agent_present = rows & texts[3][3]
    lengths = [e - s for _d, s, e, _v in texts]
    zz_len = [_zigzag(ln) for ln in lengths]
    len_size = [_varint_sizes(z) for z in zz_len]
    zz_ts = _zigzag(ts)
    ts_size = _varint_sizes(zz_ts)
    rec = np.zeros(n, dtype=np.int64)
    for i in range(3):
        rec += len_size[i] + lengths[i]
    rec += 1 + np.where(agent_present, len_size[3] + lengths[3], 0)
    rec += ts_size + 24
    rec = np.where(rows, rec, 0)
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(rec, out=offsets[1:])
    out = np.zeros(int(offsets[-1]), dtype=np.uint8)
    cursor = offsets[:-1].copy()
    for i in range(3):
        d, s, _e, _v = texts[i]
        _put_varint(out, cursor, zz_len[i], len_size[i], rows)
        _put_bytes(out, cursor, d, s, lengths[i], rows)
    out[cursor[rows]] = np.where(agent_present[rows], 2, 0).astype(np.uint8)
    cursor[rows] += 1
    d, s, _e, _v = texts[3]
    _put_varint(out, cursor, zz_len[3], len_size[3], agent_present)
    _put_bytes(out, cursor, d, s, lengths[3], agent_present)
    _put_varint(out, cursor, zz_ts, ts_size, rows)
    if rows.any():
        mat = np.stack([v for v, _ok in nums], axis=1).astype("<f8").view(np.uint8).reshape(n, 24)
        idx = cursor[rows][:, None] + np.arange(24, dtype=np.int64)[None, :]
        out[idx] = mat[rows]
    validity = pa.py_buffer(np.packbits(rows, bitorder="little"))
    if len(out) < 2**31 - 1:
        return pa.Array.from_buffers(pa.binary(), n, [validity, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out)])
    return pa.Array.from_buffers(pa.large_binary(), n, [validity, pa.py_buffer(offsets), pa.py_buffer(out)])
