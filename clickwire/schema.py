"""Schemas of the request record, its wire form and the topic message."""

from pyspark.sql import types as T

# Request fields in record order. Order matters: Avro and CSV are positional.
REQUEST_FIELDS = ("uuid", "origin", "ip", "user_agent", "timestamp", "latitude", "longitude", "price")

# On the wire (JSON members, Avro fields) the agent is named userAgent.
WIRE_NAMES = {"user_agent": "userAgent"}

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("uuid", T.StringType(), False),
        T.StructField("origin", T.StringType(), False),
        T.StructField("ip", T.StringType(), False),
        T.StructField("user_agent", T.StringType(), True),
        T.StructField("timestamp", T.LongType(), False),
        T.StructField("latitude", T.DoubleType(), False),
        T.StructField("longitude", T.DoubleType(), False),
        T.StructField("price", T.DoubleType(), False),
    ]
)

REQUEST_DDL = (
    "uuid STRING, origin STRING, ip STRING, user_agent STRING, timestamp BIGINT, "
    "latitude DOUBLE, longitude DOUBLE, price DOUBLE"
)

# The seven columns of Spark's Kafka source; offline topics are Parquet with the same columns.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

TOPIC_COLUMNS = tuple(f.name for f in TOPIC_SCHEMA.fields)

# The Avro schema of one bare request record; null is the first branch of the agent union.
AVRO_REQUEST_SCHEMA = """{"type": "record", "name": "Request", "fields": [
  {"name": "uuid", "type": "string"},
  {"name": "origin", "type": "string"},
  {"name": "ip", "type": "string"},
  {"name": "userAgent", "type": ["null", "string"]},
  {"name": "timestamp", "type": "long"},
  {"name": "latitude", "type": "double"},
  {"name": "longitude", "type": "double"},
  {"name": "price", "type": "double"}]}"""
