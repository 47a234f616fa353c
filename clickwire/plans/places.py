"""Where requests come from: a file layout for questions about time and place, and busy regions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwire.config import run_dir, stored
from clickwire.operators.components import connected_components
from clickwire.schema import REQUEST_FIELDS
from clickwire.sources.tables import requests

LAID_OUT_BY = ("timestamp", "latitude", "longitude")


def request_table_layout(spark: SparkSession, folder: str, files: int = 64, out: str | None = None) -> DataFrame:
    """Rewrite the request table into at most ``files`` files that each cover little time and little space.

    Each of the three columns is cut into equally many stretches with about as many rows, and each
    combination becomes a file. So a question about one column alone skips most files too. The
    cuts lie beside the quartiles, where questions often end, so such a range meets fewer stretches.
    Returns the rows read back, each with the file that holds it. Choose ``files`` so that one fits a task.
    """
    parts = max(1, int(files ** (1 / 3) + 1e-9))
    rows = requests(spark, folder).select(*REQUEST_FIELDS)
    base = out or run_dir(spark, "request_table_layout")
    shares = [(i + 0.12) / parts for i in range(1, parts)]
    cuts = rows.agg(*[F.percentile_approx(c, shares, 10_000).alias(c) for c in LAID_OUT_BY]).first() if shares else None
    stretch = lambda c: sum(((F.col(c) > cut).cast("int") for cut in (cuts[c] or ())), F.lit(0)) if cuts else F.lit(0)
    part = sum((stretch(c) * parts**i for i, c in enumerate(LAID_OUT_BY)), F.lit(0))
    rows.withColumn("part", part).repartition("part").write.partitionBy("part").parquet(base)
    stored = spark.read.schema(rows.schema).parquet(base)
    return stored.select(F.regexp_extract("_metadata.file_path", r"[^/]+/[^/]+$", 0).alias("file"), *REQUEST_FIELDS)


def busy_request_regions(spark: SparkSession, folder: str, size: float = 5) -> DataFrame:
    """Map cells of ``size`` degrees with more requests than the mean, joined into regions over shared edges.

    Cells on either side of the 180th meridian share an edge. A region is named by its southernmost
    cell, the westernmost of several. Requests sent twice count once.
    """
    down = lambda c: F.floor(F.col(c) / size).cast("long")
    once = requests(spark, folder).groupBy("uuid").agg(F.first(F.struct("latitude", "longitude")).alias("at")).select("at.*")
    east = F.when(F.col("longitude") >= 180, F.col("longitude") - 360).otherwise(F.col("longitude"))
    counted = once.withColumn("longitude", east).groupBy(down("latitude").alias("y"), down("longitude").alias("x")).agg(F.count("*").alias("requests"))
    # Cells are numbered row by row from the south, each row from the west. A missing coordinate has
    # a row or column of its own before the others, with an empty one between.
    first, south = math.floor(-180 / size), math.floor(-90 / size)
    around = math.ceil(180 / size) - first
    row, column, width = F.coalesce(F.col("y") - south + 2, F.lit(0)), F.coalesce(F.col("x") - first + 2, F.lit(0)), around + 2
    counted = stored(counted.withColumn("cell", row * width + column), "regions")
    busy = counted.where(F.col("requests") > (counted.agg(F.avg("requests")).scalar()))

    east_of = F.when(F.col("x") == first + around - 1, F.col("cell") - around + 1).otherwise(F.col("cell") + 1)
    links = busy.select(F.explode(F.array(F.col("cell") + width, east_of)).alias("near"), F.col("cell").alias("other")).join(
        busy.select(F.col("cell").alias("near")), "near")
    regions = connected_components(links).toDF("cell", "region")
    found = busy.join(regions, "cell", "left").withColumn("region", F.coalesce("region", "cell"))
    degrees = lambda c: F.col(c).cast("double") * float(size)
    corners = busy.select(F.col("cell").alias("region"), degrees("y").alias("region_latitude"), degrees("x").alias("region_longitude"))
    totals = found.groupBy("region").agg(F.sum("requests").alias("region_requests")).join(corners, "region")
    return found.join(totals, "region").select(
        degrees("y").alias("latitude"), degrees("x").alias("longitude"), "requests", "region_latitude", "region_longitude", "region_requests")
