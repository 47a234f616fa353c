"""Session-level settings: where jobs write, and shipping this package to Python workers."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_lock = threading.Lock()
_shipped: set[int] = set()


def recommended_builder(master: str | None = None, app_name: str = "clickwire") -> SparkSession.Builder:
    """A session builder with the settings these jobs are designed for.

    AQE re-plans shuffles at run time (coalescing small partitions, splitting skewed ones),
    which matters because half of all requests share the NULL agent and one client sends a
    tenth of the traffic.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set (a folder every executor can reach). In local mode, when it
    is unset, a fresh folder is created and registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    with _lock:
        root = sc.getCheckpointDir()
        if root:
            return root.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running clickwire jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickwire-"))
        return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/clickwire/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of ``job`` and read back, for loops whose every round builds on the last.

    A checkpoint carries the size estimate and the known conditions of the plan it replaces along. In
    such a loop both grow by a factor each round, until planning fills the driver's memory. Files
    have a plain size.
    """
    folder = run_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ship_package(spark: SparkSession) -> None:
    """Make ``clickwire`` importable on Python workers (as ``--py-files`` would)."""
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _shipped:
        return
    with _lock:
        if key in _shipped:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out = os.path.join(tempfile.mkdtemp(prefix="clickwire-pyfiles-"), "clickwire.zip")
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, _dirs, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(base, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
        sc.addPyFile(out)
        _shipped.add(key)
