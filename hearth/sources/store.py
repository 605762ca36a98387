"""Stored tables that are replaced as a whole.

A table is a folder of immutable versions plus a small pointer file naming the
current one. A refresh writes a complete new version first and only then swaps the
pointer with a single rename, so readers see the old or the new content, never a mix.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return None if line is None else str(line)
    finally:
        stream.close()


def current_version(spark: SparkSession, root: str) -> str | None:
    return _read_text(spark, f"{root.rstrip('/')}/{POINTER}")


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    version = current_version(spark, root)
    if version is None:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/{version}")


def replace_table(df: DataFrame, root: str, partition_by: str | None = None, fmt: str = "parquet",
                  options: dict | None = None) -> str:
    """Write `df` as a new complete version, then point the table at it atomically.

    Earlier versions are left in place; nothing is deleted.
    """
    spark = df.sparkSession
    root = root.rstrip("/")
    version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(f"{root}/{version}")
    tmp = f"{root}/.{POINTER}.{uuid.uuid4().hex}"
    _write_text(spark, tmp, version)
    fs, tmp_path = _fs(spark, tmp)
    _, final_path = _fs(spark, f"{root}/{POINTER}")
    jvm = spark.sparkContext._jvm
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    # Rename with OVERWRITE replaces the pointer in one step on HDFS and local file systems.
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        final_path.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    ).rename(tmp_path, final_path, options)
    return version


def _latest_partitions(spark: SparkSession, root: str) -> dict[str, str]:
    """Partition value -> folder of its newest version, across all merge batches."""
    fs, p = _fs(spark, f"{root}/_batches")
    if not fs.exists(p):
        return {}
    latest: dict[str, tuple[str, str]] = {}
    for batch in sorted(str(b.getPath().getName()) for b in fs.listStatus(p) if b.isDirectory()):
        _, bp = _fs(spark, f"{root}/_batches/{batch}")
        _, done = _fs(spark, f"{root}/_batches/{batch}/_SUCCESS")
        if not fs.exists(done):  # its writer was cut off; the retry writes the batch anew
            continue
        for part in fs.listStatus(bp):
            name = str(part.getPath().getName())
            if part.isDirectory() and name.startswith("_part="):
                latest[name[len("_part="):]] = (batch, str(part.getPath().toString()))
    return {k: v[1] for k, v in latest.items()}


def read_partitioned(spark: SparkSession, root: str) -> DataFrame | None:
    paths = list(_latest_partitions(spark, root.rstrip("/")).values())
    return spark.read.parquet(*paths) if paths else None


def merge_into_partitions(fresh: DataFrame, root: str, partition_col: str, merge, batch_id: int) -> None:
    """Merge `fresh` rows into a table split by `partition_col`, touching only the
    partitions the new rows fall in.

    Each merge writes the merged partitions as a new batch folder; a reader takes the
    newest folder of every partition. Nothing is overwritten or deleted, and a retried
    batch writes the same rows again, so `merge` (which must be idempotent) makes the
    result unchanged.
    """
    spark = fresh.sparkSession
    root = root.rstrip("/")
    fresh = fresh.checkpoint(eager=True)
    touched = {str(r[0]) for r in fresh.select(partition_col).distinct().collect()}
    if not touched:
        return
    current = _latest_partitions(spark, root)
    paths = [current[v] for v in touched if v in current]
    combined = fresh
    if paths:
        stored = spark.read.parquet(*paths)
        combined = stored.unionByName(fresh.select(*stored.columns))
    merged = merge(combined).withColumn("_part", F.col(partition_col))
    batch = f"b{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    merged.write.mode("errorifexists").partitionBy("_part").parquet(f"{root}/_batches/{batch}")
