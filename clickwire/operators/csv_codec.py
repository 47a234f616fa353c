"""Header-less request CSV: writing records, and reading exported file bodies back.

The export format ends records with CRLF, quotes a field only when it holds a comma,
quote, CR or LF, doubles inner quotes, and writes a missing agent as an empty field.
Records are built with column expressions and written by the text sink, because Spark's
CSV writer rewrites a line break inside a quoted field as the record separator.

File bodies are split into records and fields on the JVM with regular expressions. All
repetitions are possessive and a quoted field is matched as runs between doubled quotes,
so matching never backtracks and never recurses per character, even on agents of many KB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwire.schema import REQUEST_FIELDS

# One record: quoted fields (possibly cut short by the end of the body), other text, and
# lone CRs, up to a CRLF outside quotes or the end of the body.
RECORD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"?|[^"\r]++|\r(?!\n))*+(?:\r\n|\z)'
# One field: quoted, or plain text without separators, quotes or line breaks.
FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'
# A well-formed request record: exactly eight fields, then CRLF.
GOOD_RECORD_PATTERN = r"\A" + ",".join(["(?:" + FIELD_PATTERN + ")"] * 8) + r"\r\n\z"
# Successive fields of a well-formed record.
FIELD_TOKEN_PATTERN = r"\G(" + FIELD_PATTERN + r")(?:,|\r\n\z)"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def csv_field(value: Column) -> Column:
    """One CSV field: quoted, with inner quotes doubled, only when it holds a comma, quote,
    CR or LF; NULL becomes an empty field. Text is written exactly as it is."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text), F.lit(""))


def csv_line(*columns: Column) -> Column:
    """A record without its line end. Doubles print as Java does (``1.2E-4``, ``270.25``)."""
    return F.concat_ws(",", *[csv_field(c) for c in columns])


def write_requests_csv(requests: DataFrame, path: str, max_records_per_file: int = 100_000) -> None:
    """Write requests as header-less CSV files, fields in record order, records ending in CRLF.

    Records are built by column expressions and written by the text sink, which writes each
    string's bytes unchanged; a line break inside a quoted agent stays exactly as it was.
    ``max_records_per_file`` bounds each file so that a reader can take one file whole.
    """
    lines = requests.select(csv_line(*[F.col(c) for c in REQUEST_FIELDS]).alias("value"))
    lines.write.mode("errorifexists").option("lineSep", "\r\n").option(
        "maxRecordsPerFile", int(max_records_per_file)
    ).text(path)


def read_csv_bodies(spark, path: str) -> DataFrame:
    """Whole files as (path, body) rows, the shape of an export manifest."""
    files = spark.read.text(path, wholetext=True)
    return files.select(F.input_file_name().alias("path"), F.col("value").alias("body"))


def split_records(files: DataFrame, path: str = "path", body: str = "body") -> DataFrame:
    """(path, record_no, record): each non-blank record of each body, numbered from 1."""
    records = F.filter(
        F.regexp_extract_all(F.col(body), F.lit(RECORD_PATTERN), 0),
        lambda r: (r != F.lit("")) & (r != F.lit("\r\n")),
    )
    exploded = files.select(F.col(path).alias("path"), F.posexplode(records).alias("pos", "record"))
    return exploded.select("path", (F.col("pos") + 1).cast("int").alias("record_no"), "record")


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'(?s)\A"(.*)"\z', 1)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_request_records(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``reason`` (NULL for a good record) and the eight typed request fields.

    A good record ends in CRLF, has exactly eight fields, an integer timestamp that fits
    64 bits and decimal latitude, longitude and price. An empty agent field is NULL.
    """
    rec = F.col(record)
    staged = records.withColumn(
        "_fields", F.transform(F.regexp_extract_all(rec, F.lit(FIELD_TOKEN_PATTERN), 1), _unquote)
    )
    f = [F.col("_fields")[i] for i in range(8)]
    ts = F.when(f[4].rlike(INTEGER_PATTERN), f[4].try_cast("bigint"))
    nums = [F.when(x.rlike(DECIMAL_PATTERN), x.try_cast("double")) for x in f[5:8]]
    reason = (
        F.when(~rec.endswith("\r\n"), F.lit("cut short"))
        .when(~rec.rlike(GOOD_RECORD_PATTERN), F.lit("not eight well-formed fields"))
        .when(ts.isNull(), F.lit("timestamp not a 64-bit integer"))
        .when(nums[0].isNull(), F.lit("latitude not a number"))
        .when(nums[1].isNull(), F.lit("longitude not a number"))
        .when(nums[2].isNull(), F.lit("price not a number"))
    )
    keep = [c for c in records.columns if c not in REQUEST_FIELDS]
    values = [f[0], f[1], f[2], F.when(f[3] != "", f[3]), ts, nums[0], nums[1], nums[2]]
    return staged.select(
        *keep,
        reason.alias("reason"),
        *[F.when(reason.isNull(), v).alias(n) for v, n in zip(values, REQUEST_FIELDS)],
    )
