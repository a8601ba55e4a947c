"""Tables replaced in full without deleting anything: one folder per version.

Each refresh writes the whole table into a new ``version=<time>-<id>`` folder
under the table path; readers take the newest committed version (one holding
Spark's ``_SUCCESS`` marker). A rerun therefore never adds duplicates, a
failed write never damages the live version, and no earlier output is
removed; old versions can be expired by whoever owns the storage.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from yuholake.session import work_root

VERSION_PREFIX = "version="


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything lies at ``path``."""
    fs, jpath, _ = _hadoop_fs(spark, path)
    return fs.exists(jpath)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder at ``path`` has been completed."""
    return table_exists(spark, path.rstrip("/") + "/_SUCCESS")


def table_versions(spark: SparkSession, path: str) -> list[str]:
    """Committed version folders of the table at ``path``, oldest first."""
    fs, jpath, jvm = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX) and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            names.append(name)
    return sorted(names)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed version of the table at ``path``."""
    versions = table_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed version of the table at {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/{versions[-1]}")


def table_refresh(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the new version read back.

    The rows go to a fresh version folder, so running the same load twice
    leaves readers one copy (repeats inside ``df`` stay). The returned
    DataFrame reads the written files, which also cuts the lineage of
    everything upstream.
    """
    version = f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    target = f"{path.rstrip('/')}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.parquet(target)


def append_once(rows: DataFrame, path: str, load: str) -> None:
    """Append ``rows`` to the table at ``path`` as the load of that name, unless an earlier attempt has already committed it."""
    target = f"{path.rstrip('/')}/load={load}"
    if not committed(rows.sparkSession, target):
        rows.write.mode("append").parquet(target)


def table_for(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job keeps the table ``name`` that it builds from ``data_dir``, the same on every run."""
    key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/tables/{name}-{key}"


def view_refresh(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view under ``name``, replacing an earlier one."""
    df.createOrReplaceTempView(name)
    return df
