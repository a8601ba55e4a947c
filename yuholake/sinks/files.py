"""File sinks: landed payloads, failure manifests, exact file copies and JSON.

Payloads are landed as a Parquet table partitioned by run date (binary column,
append mode), so a run adds one folder and reruns of other days never touch
it. Where a consumer needs real files (fact files named ``<docID>.csv``,
transcoded text), :func:`write_files` writes each row's bytes as one file from
inside the executor tasks through PyArrow's file-system layer, which speaks
local paths, HDFS and object stores; each file appears under its name by a
rename once complete, and retried tasks rewrite the same bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from yuholake.operators.joins import broadcast_if_small
from yuholake.session import ensure_checkpoint_dir


def full_uri(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host that Spark resolves it to.

    A path without a scheme belongs to the cluster's default file system,
    which executors cannot know from the path alone.
    """
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toString()


def open_filesystem(uri: str):
    """The PyArrow file system of a full URI and the path within it."""
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    # The names that Hadoop gives to the S3 protocol.
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def open_for_replace(filesystem, target: str):
    """An output stream to a hidden temporary file beside ``target``, and a commit step.

    The bytes reach ``target`` only through a final rename, so a retried or
    speculative task never leaves a half-written file under the real name,
    and folder watchers (which skip names starting with a dot) never see it.
    """
    import uuid

    parent, name = target.rsplit("/", 1)
    temp = f"{parent}/.{name}.{uuid.uuid4().hex}.tmp"
    filesystem.create_dir(parent, recursive=True)
    stream = filesystem.open_output_stream(temp)

    def commit() -> None:
        stream.close()
        filesystem.move(temp, target)

    return stream, commit


def write_files(df: DataFrame, root: str, name_col: str = "name",
                content_col: str = "content") -> DataFrame:
    """Write each row's bytes to ``root/<name>`` exactly; returns (name, length) per file.

    The write happens when the returned DataFrame is computed; call
    :func:`land` to run it.
    """
    schema = StructType([StructField("name", StringType()), StructField("length", LongType())])
    uri = full_uri(df.sparkSession, root)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_filesystem(uri)
        filesystem.create_dir(base, recursive=True)
        for batch in batches:
            out = []
            for name, data in zip(batch["name"], batch["content"]):
                data = data or b""
                stream, commit = open_for_replace(filesystem, f"{base.rstrip('/')}/{name}")
                stream.write(data)
                commit()
                out.append((name, len(data)))
            yield pd.DataFrame(out, columns=["name", "length"])

    return (df.select(F.col(name_col).alias("name"), F.col(content_col).alias("content"))
            .mapInPandas(write, schema))


def land(written: DataFrame) -> int:
    """Run a :func:`write_files` plan; returns the number of files written."""
    return written.agg(F.count(F.lit(1)).alias("n")).first()["n"]


def payload_sink(extracted: DataFrame, table_path: str) -> DataFrame:
    """Append extracted payloads to the landing table, partitioned by ``run_date``.

    ``extracted`` has run_date, docID, member and payload. Returns the landed
    set read back, one row per (run_date, docID) with the payload's length.
    """
    (extracted.select("run_date", "docID", "member", "payload")
     .write.mode("append").partitionBy("run_date").parquet(table_path))
    return landed_payloads(extracted.sparkSession, table_path)


def landed_payloads(spark: SparkSession, table_path: str) -> DataFrame:
    """The landing table: one row per (run_date, docID) with length and bytes.

    Only the payloads of documents landed more than once are compared and shuffled.
    """
    key = ["run_date", "docID"]
    landed = spark.read.parquet(table_path).select(
        *key, F.length("payload").cast("bigint").alias("length"), "payload")
    repeated, n = broadcast_if_small(landed.groupBy(*key).count().where("count > 1").select(*key))
    if not n:
        return landed
    again = landed.join(repeated, key, "left_semi").dropDuplicates(key)
    return landed.join(repeated, key, "left_anti").unionByName(again)


def failure_manifest(failed: DataFrame, manifest_dir: str) -> DataFrame:
    """Write failed docIDs one per line, one text file per run date, only if there are any.

    ``failed`` has run_date and docID. Returns the failed rows, which are
    computed once.
    """
    ensure_checkpoint_dir(failed.sparkSession)
    failed = failed.select("run_date", "docID").checkpoint()
    if not failed.isEmpty():
        (failed.repartition("run_date")
         .write.mode("append").partitionBy("run_date").text(manifest_dir))
    return failed


def json_sink(df: DataFrame, path: str) -> None:
    """Write rows as plain UTF-8 JSON Lines with every field present (nulls as null).

    A cluster's default compression does not apply, so any program can read the files.
    """
    (df.write.mode("errorifexists")
     .options(ignoreNullFields="false", encoding="UTF-8", compression="none", dateFormat="yyyy-MM-dd",
              timestampFormat="yyyy-MM-dd HH:mm:ss", timestampNTZFormat="yyyy-MM-dd HH:mm:ss")
     .json(path))


def json_array_sink(df: DataFrame, folder: str) -> None:
    """Write rows as UTF-8 JSON arrays to a new folder, one whole array per file and partition, nulls as null.

    Spark's own writer may cut or compress its output, as the session's
    settings say, and half an array can't be read. Elements are written as they
    arrive, so no array has to fit in memory.
    """
    uri = full_uri(df.sparkSession, folder)
    filesystem, base = open_filesystem(uri)
    if filesystem.get_file_info(base).type.name != "NotFound":
        raise FileExistsError(f"{folder} exists")
    filesystem.create_dir(base, recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, count = f"part-{TaskContext.get().partitionId():05d}.json", 0
        filesystem, base = open_filesystem(uri)
        stream, commit = open_for_replace(filesystem, f"{base.rstrip('/')}/{name}")
        stream.write(b"[")
        for elements in (batch["value"].tolist() for batch in batches if len(batch)):
            stream.write(((",\n" if count else "") + ",\n".join(elements)).encode())
            count += len(elements)
        stream.write(b"]\n")
        commit()
        yield pd.DataFrame({"name": [name], "length": [count]})

    elements = df.select(F.to_json(F.struct(*df.columns), {
        "ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd HH:mm:ss",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}).alias("value"))
    land(elements.mapInPandas(write, "name string, length long"))
