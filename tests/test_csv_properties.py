"""The JVM CSV record parser against a character-by-character reading, on generated bodies."""

from hypothesis import given, settings
from hypothesis import strategies as st

from clickwire.operators.csv_codec import parse_request_records, split_records
from tests.test_export_queries import NUM, parse_fields
from tests.test_export_queries import split_records as model_split

agent_chars = st.sampled_from(list('ab ,"\r\n \u0085é;') + ["Mozilla/5.0", "Chrome", '""'])
agents = st.lists(agent_chars, max_size=8).map("".join)
numbers = st.one_of(st.integers(-(2**40), 2**40).map(str), st.floats(allow_nan=False, allow_infinity=False).map(repr),
                    st.sampled_from(["1.2E-4", "x", "", "1e5", ".5", "-0.0", "1_0"]))


def _field(text):
    if any(c in text for c in ',"\r\n'):
        return '"' + text.replace('"', '""') + '"'
    return text


@st.composite
def bodies(draw):
    lines = []
    for i in range(draw(st.integers(1, 6))):
        fields = [f"u{i}", "http://h/?q=a", "10.0.0.1", draw(agents), draw(numbers), draw(numbers), draw(numbers), draw(numbers)]
        if draw(st.integers(0, 9)) == 0:
            fields = fields[: draw(st.integers(1, 9))]
        lines.append(",".join(_field(f) for f in fields) + "\r\n")
        if draw(st.integers(0, 9)) == 0:
            lines.append("\r\n")
    body = "".join(lines)
    if draw(st.booleans()):
        body = body[: draw(st.integers(0, len(body)))]
    return body


def model(body):
    out = []
    for n, rec in enumerate(model_split(body), start=1):
        f = parse_fields(rec)
        ok = f is not None and f[4].lstrip("+-").isdigit() and f[4][:1] in "+-0123456789"
        ok = ok and -(2**63) <= int(f[4]) < 2**63 and all(NUM.match(x) for x in f[5:8])
        out.append((n, rec, (f[3] or None) if ok else None, ok))
    return out


@settings(max_examples=25, deadline=None, derandomize=True)
@given(st.lists(bodies(), min_size=5, max_size=5))
def test_parser_agrees_with_model(spark, batch):
    files = spark.createDataFrame([(f"f{i}", b) for i, b in enumerate(batch)], "path string, body string")
    rows = parse_request_records(split_records(files)).collect()
    got = sorted((r.path, r.record_no, r.record, r.user_agent, r.reason is None) for r in rows)
    expected = sorted((f"f{i}", n, rec, agent, ok) for i, b in enumerate(batch) for n, rec, agent, ok in model(b))
    assert got == expected
