"""Session construction and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "sextant", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    On a cluster, pass no master and leave shuffle partitions to the cluster
    configuration; adaptive execution coalesces small partitions and splits
    skewed ones at run time.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir, or else the context's checkpoint folder.

    A local session with neither gets a fresh scratch folder, registered as the
    context's checkpoint folder so later calls agree. On a cluster executors
    can't see such a folder, so the setting is required there.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if root and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    root = root or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sextant-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def shared_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_shipped: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors' Python workers (once per application).

    Jobs that run Python on executors (Arrow batch scoring, custom readers and
    writers) pickle functions of this package by reference; the zipped package
    is added with addPyFile, which Spark distributes to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    zpath = os.path.join(tempfile.mkdtemp(prefix="sextant-pkg-"), "sextant.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(zpath)
    _shipped.add(sc.applicationId)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into the shared checkpoint folder and read it back, cutting its lineage.

    Used for small intermediate tables that several branches of a plan read,
    so the expensive inputs behind them are scanned once. A reliable checkpoint
    (not a local one) survives the loss of the executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
