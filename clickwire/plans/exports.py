"""Jobs over the salted CSV export: loading, summarising, publishing and learning from it.

Each export file is one row (path, body). Bodies are split into records and fields on the
JVM; a file's records stay in its own task, so no file ever meets another in a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwire.config import run_dir
from clickwire.functions.urls import percent_decode, search_url
from clickwire.operators.csv_codec import parse_request_records, split_records
from clickwire.operators.json_codec import json_value
from clickwire.operators.lanes import read_lane, write_lanes
from clickwire.operators.payloads import REASON, keep_valid
from clickwire.schema import REQUEST_DDL, REQUEST_FIELDS
from clickwire.sources.tables import export_files
from clickwire.sources.topics import sent

DEFAULT_HOST = "search.example.test"
LOADED_COLUMNS = ["path", "record_no", *REQUEST_FIELDS]
LOADED_DDL = "path STRING, record_no INT, " + REQUEST_DDL


def export_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank record of every export file, parsed, with ``reason`` set when bad."""
    return parse_request_records(split_records(export_files(spark, folder)))


def good_export_records(spark: SparkSession, folder: str) -> DataFrame:
    return keep_valid(export_records(spark, folder)).select(*LOADED_COLUMNS)


def export_files_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed request rows of the export's good records; bad ones go to quarantine.

    One write routes good records to ``out/lane=published`` and bad ones, with path,
    record number, raw text and reason, to ``out/lane=quarantine``; the good rows are then
    read back, so the files are parsed once.
    """
    out = out or run_dir(spark, "export_files_load")
    published, _quarantine = write_lanes(export_records(spark, folder), out)
    return read_lane(spark, published, LOADED_COLUMNS, LOADED_DDL)


def salted_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Price and latitude range and mean per exported browser label."""
    good = good_export_records(spark, folder)
    return good.groupBy(F.col("user_agent").alias("browser")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.avg("latitude").alias("avg_latitude"),
    )


def salted_export_publish(spark: SparkSession, folder: str, out: str | None = None, kafka: tuple | None = None) -> DataFrame:
    """The export's good records as JSON messages keyed by uuid; bad records quarantined.

    With ``kafka=(bootstrap_servers, topic)`` the written messages are then sent there.
    """
    out = out or run_dir(spark, "salted_export_publish")
    recs = export_records(spark, folder)
    rows = recs.select(
        "path",
        "record_no",
        F.when(F.col(REASON).isNull(), F.col("uuid").cast("binary")).alias("key"),
        F.when(F.col(REASON).isNull(), json_value()).alias("value"),
        F.when(F.col(REASON).isNotNull(), F.col("record")).alias("record"),
        F.lit("requests-json").alias("topic"),
        REASON,
    )
    published, _quarantine = write_lanes(rows, out)
    return sent(read_lane(spark, published, ["key", "value"], "key binary, value binary"), kafka)


def search_origin_url(spark: SparkSession, folder: str, host: str = DEFAULT_HOST) -> DataFrame:
    """Each distinct search word of the export with the origin URL built from it."""
    good = good_export_records(spark, folder)
    raw = F.regexp_extract(F.col("origin"), r"(?s)\?q=(.*)\z", 1)
    words = good.where(F.contains("origin", F.lit("?q="))).select(percent_decode(raw).alias("q")).filter(F.col("q").isNotNull()).distinct()
    return words.select("q", search_url(host, F.col("q")).alias("url"))


# Classes the browser model tells apart.
CLASSES = ("Opera", "Chrome", "Firefox", "other")


def _label(agent):
    return F.when(agent.isin(*CLASSES[:3]), agent).otherwise(F.lit("other"))


def browser_from_price_latitude(spark: SparkSession, folder: str, max_depth: int = 6, max_bins: int = 256) -> DataFrame:
    """Predict a salted record's browser label from its price and latitude alone.

    The salted generator draws price and latitude from a band per browser, so the classes
    occupy overlapping axis-aligned boxes of the (price, latitude) plane, with more mass
    near each price band's lower edge. A decision tree learns exactly such thresholds.
    MLlib trains it distributed: each pass aggregates per-node split statistics over
    binned features (``max_bins`` candidate thresholds per feature), so the data never
    leaves its tasks; the fitted tree is a few dozen nodes and scoring is a JVM map.

    Training records are the good records whose uuid does not end in 0, 1 or 2; the
    others are scored.
    """
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import VectorAssembler

    good = good_export_records(spark, folder).select("uuid", "price", "latitude", _label(F.col("user_agent")).alias("label"))
    class_index = F.lit(None).cast("double")
    for i, c in reversed(list(enumerate(CLASSES))):
        class_index = F.when(F.col("label") == F.lit(c), F.lit(float(i))).otherwise(class_index)
    features = VectorAssembler(inputCols=["price", "latitude"], outputCol="features")
    data = features.transform(good.withColumn("y", class_index))
    is_test = F.substring(F.col("uuid"), -1, 1).isin("0", "1", "2")
    tree = DecisionTreeClassifier(labelCol="y", featuresCol="features", maxDepth=int(max_depth), maxBins=int(max_bins))
    model = tree.fit(data.filter(~is_test))
    scored = model.transform(data.filter(is_test))
    names = F.array(*[F.lit(c) for c in CLASSES])
    return scored.select("uuid", "label", F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"))
