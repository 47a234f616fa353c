"""Export-file jobs against a plain character-by-character CSV reading of the same bodies."""

import json
import re
from urllib.parse import unquote_to_bytes

import duckdb
import pytest

from clickwire.plans import exports as q


def split_records(body):
    """Records of a body: text up to CRLF outside quotes, or to the end of the body."""
    out, cur, quoted, i = [], [], False, 0
    while i < len(body):
        ch = body[i]
        if ch == '"':
            quoted = not quoted
        if not quoted and body.startswith("\r\n", i):
            out.append("".join(cur) + "\r\n")
            cur = []
            i += 2
            continue
        cur.append(ch)
        i += 1
    if cur:
        out.append("".join(cur))
    return [r for r in out if r != "\r\n"]


def parse_fields(record):
    """Fields of a complete record, or None when it is not eight well-formed fields."""
    if not record.endswith("\r\n"):
        return None
    text, fields, i = record[:-2], [], 0
    while True:
        if i < len(text) and text[i] == '"':
            j, buf = i + 1, []
            while True:
                k = text.find('"', j)
                if k < 0:
                    return None
                buf.append(text[j:k])
                if text.startswith('""', k):
                    buf.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            fields.append("".join(buf))
        else:
            m = re.compile(r'[^",\r\n]*').match(text, i)
            fields.append(m.group(0))
            i = m.end()
        if i == len(text):
            break
        if text[i] != ",":
            return None
        i += 1
    return fields if len(fields) == 8 else None


NUM = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\Z")


def model_load(folder):
    con = duckdb.connect()
    good, bad = [], []
    for path, body in con.execute(f"SELECT path, body FROM '{folder}/export_files.parquet'").fetchall():
        for n, rec in enumerate(split_records(body), start=1):
            f = parse_fields(rec)
            ok = f is not None and re.fullmatch(r"[+-]?[0-9]+", f[4]) and -(2**63) <= int(f[4]) < 2**63
            ok = ok and all(NUM.match(x) for x in f[5:8])
            if not ok:
                bad.append((path, n))
                continue
            good.append((path, n, f[0], f[1], f[2], f[3] or None, int(f[4]), float(f[5]), float(f[6]), float(f[7])))
    return good, bad


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_export_files_load(spark, request, which, scratch):
    folder = request.getfixturevalue(which)
    good, bad = model_load(folder)
    got = sorted(tuple(r) for r in q.export_files_load(spark, folder, scratch + "/load").collect())
    assert got == sorted(good)
    quarantine = spark.read.parquet(scratch + "/load/lane=quarantine").select("path", "record_no").collect()
    assert sorted(tuple(r) for r in quarantine) == sorted(bad)
    assert len(bad) >= 1


def test_record_splitting_edge_cases(spark):
    # Made-up file bodies for the test: quoted commas, quotes, CR and LF, a blank line,
    # a record cut short inside a quoted field.
    bodies = [
        ("a", 'u1,o,ip,"x, ""y""\r\nz",1,2.5,3,1.2E-4\r\n\r\nu2,o,ip,,5,1,1,1\r\nu3,o,ip,"cut'),
        ("b", "u4,o,ip, spaced ,-7,0.0,-1.5,.5\r\nu5,o,ip,a,1.5,1,1,1\r\nu6,o,ip,a,1,1,1\r\n"),
    ]
    files = spark.createDataFrame(bodies, "path string, body string")
    from clickwire.operators.csv_codec import parse_request_records, split_records as spark_split

    rows = parse_request_records(spark_split(files)).orderBy("path", "record_no").collect()
    got = [(r.path, r.record_no, r.reason is None, r.uuid, r.user_agent, r.timestamp, r.price) for r in rows]
    assert got == [
        ("a", 1, True, "u1", 'x, "y"\r\nz', 1, 1.2e-4),
        ("a", 2, True, "u2", None, 5, 1.0),
        ("a", 3, False, None, None, None, None),
        ("b", 1, True, "u4", " spaced ", -7, 0.5),
        ("b", 2, False, None, None, None, None),
        ("b", 3, False, None, None, None, None),
    ]


def test_salted_band_summary(spark, sf001):
    good, _ = model_load(sf001)
    by = {}
    for r in good:
        by.setdefault(r[5], []).append(r)
    got = {r.browser: r for r in q.salted_band_summary(spark, sf001).collect()}
    assert set(got) == set(by)
    for k, rows in by.items():
        g = got[k]
        assert g.records == len(rows)
        assert g.min_price == min(r[9] for r in rows) and g.max_latitude == max(r[7] for r in rows)
        assert g.avg_price == pytest.approx(sum(r[9] for r in rows) / len(rows))


def test_salted_export_publish(spark, sf001, scratch):
    good, _ = model_load(sf001)
    out = q.salted_export_publish(spark, sf001, scratch + "/pub").collect()
    names = ["uuid", "origin", "ip", "userAgent", "timestamp", "latitude", "longitude", "price"]
    got = sorted(tuple(json.loads(bytes(r.value).decode()).get(n) for n in names) for r in out)
    assert got == sorted(tuple(g[2:]) for g in good)
    assert all(bytes(r.key).decode() == json.loads(bytes(r.value).decode())["uuid"] for r in out)


def test_search_origin_url(spark, sf001):
    good, _ = model_load(sf001)
    origins = {}
    for g in good:
        q_raw = g[3].split("?q=", 1)[1]
        origins.setdefault(unquote_to_bytes(q_raw).decode("utf-8"), set()).add(g[3])
    got = {r.q: r.url for r in q.search_origin_url(spark, sf001).collect()}
    assert set(got) == set(origins)
    for word, url in got.items():
        assert origins[word] == {url}
        assert unquote_to_bytes(url.split("?q=", 1)[1]).decode() == word
        assert re.fullmatch(r"http://search\.example\.test/\?q=[A-Za-z0-9_.~%-]*", url)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_browser_from_price_latitude_held_out(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = q.browser_from_price_latitude(spark, folder).collect()
    assert rows and all(r.uuid[-1] in "012" for r in rows)
    assert sum(r.label == r.predicted for r in rows) / len(rows) >= 0.92
    opera = [r for r in rows if r.label == "Opera"]
    assert sum(r.predicted == "Opera" for r in opera) / len(opera) >= 0.6
