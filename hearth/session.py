"""Session construction and the shared folder used for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "hearth", shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings every job here relies on.

    UTC session time zone (epoch seconds and stored timestamps are UTC), adaptive
    query execution with skew-join splitting and partition coalescing, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors: the session's checkpoint directory.

    On a cluster `spark.checkpoint.dir` must name a shared file system path. Only a
    local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="hearth-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """A fresh location for one written table of this run, inside the shared folder."""
    return f"{shared_dir(spark)}/tables/{name}-{uuid.uuid4().hex[:12]}"


def stable_path(spark: SparkSession, name: str) -> str:
    """A fixed location inside the shared folder, for tables that later runs replace."""
    return f"{shared_dir(spark)}/tables/{name}"


def strip_scheme(path: str) -> str:
    """Local file path of a `file:` URI; other paths are returned unchanged."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path) if path.startswith("/") else path


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for Arrow-batched operators).

    The package is zipped once per application and added with `addPyFile`, which Spark
    distributes to every executor. Threads that fit models side by side may all call this.
    """
    with _SHIPPING:
        if spark.sparkContext.applicationId not in _SHIPPED:
            _ship(spark)


def _ship(spark: SparkSession) -> None:
    sc = spark.sparkContext
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="hearth-pkg-"), "hearth.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("hearth", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
