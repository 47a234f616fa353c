"""clickwire: web-request analytics on Spark.

Requests are generated, moved through topics as JSON or Avro messages, exported as CSV,
labelled by browser and counted, on batch tables and on Structured Streaming alike.
Every job is a DataFrame plan; on the executors Python runs only inside the Arrow-batched
Avro codec. ``python -m clickwire list`` shows every query.
"""

__version__ = "0.1.0"
