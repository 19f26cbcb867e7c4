"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``.  On a cluster that folder is shared storage; the
helpers only create a private temporary folder when the session runs in local
mode and no folder was configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: int = 8, partitions: int | None = None, app: str = "halyard") -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session; in local mode without a setting, a fresh temporary
    folder is taken and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        conf = tempfile.mkdtemp(prefix="halyard-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Where a job writes table ``name``: under ``out_dir`` when given, else the work folder."""
    base = out_dir or spark.conf.get("spark.halyard.outputDir", None)
    if not base:
        base = os.path.join(work_dir(spark), "tables")
    return f"{base.rstrip('/')}/{name}"


def unique_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the work folder for one run's intermediate table."""
    return os.path.join(work_dir(spark), "scratch", f"{name}-{uuid.uuid4().hex}")


@contextmanager
def small_methods(spark: SparkSession) -> Iterator[None]:
    """Run plans over wide rows in code that the JVM compiles.

    It only interprets methods of more than 8,000 bytes, which is several times slower. Inside this block, Spark cuts a
    stage that would need such a method into smaller ones. Results are the same.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "8000")
    try:
        yield
    finally:
        spark.conf.set(name, before)
