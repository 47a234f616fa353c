"""Batch readers for the request tables kept as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REQUESTS = "requests"
JSON_MESSAGES = "json_messages"
AVRO_MESSAGES = "avro_messages"
EXPORT_FILES = "export_files"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; callers select columns so that the scan reads only those."""
    return spark.read.parquet(table_path(folder, name))


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REQUESTS)


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EXPORT_FILES)
