"""Landed fetch responses stored as files, one JSON document per file.

A landing folder holds files named <series_code>.json (optionally under run folders).
Each file becomes one payload row with its code taken from the file name and its whole
text as the body, so unreadable documents are isolated downstream instead of failing
the read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelmart.sources.workspace import is_local, local_path


def read_payload_files(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """(payload_id, series_code, fetched_at, http_status, body) from whole-text files."""
    docs = (spark.read.text(path, wholetext=True, pathGlobFilter=glob, recursiveFileLookup=True)
            .select(F.col("value").alias("body"),
                    F.col("_metadata.file_path").alias("_path"),
                    F.col("_metadata.file_name").alias("_name"),
                    F.col("_metadata.file_modification_time").alias("_mtime")))
    return docs.select(
        F.xxhash64("_path").alias("payload_id"),
        F.regexp_replace("_name", r"\.json$", "").alias("series_code"),
        F.col("_mtime").cast("timestamp_ntz").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        "body")


def write_responses(payloads: DataFrame, folder: str) -> None:
    """Land each payload with a body as a text file of its own, named by its id and its code in hexadecimal.

    The file holds the body and a line feed. Tasks put their files in place themselves, as one by one
    it would take the driver long; so read a folder only once this has returned.
    """
    spark = payloads.sparkSession
    name = F.concat(F.col("payload_id").cast("string"), F.lit("~"), F.hex("series_code"))
    rows = payloads.where("body is not null").select("body", name.alias("response"))
    rows = rows.repartition(_tasks(spark))
    if is_local(spark, folder):
        rows.select("response", F.col("body").cast("binary")).foreachPartition(_file_writer(local_path(folder)))
    else:
        rows.write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").partitionBy("response").text(folder)


def _tasks(spark: SparkSession) -> int:
    """Tasks for many small files. Files cost more than bytes, and Spark would read only a few in each task."""
    return 4 * spark.sparkContext.defaultParallelism


def _file_writer(root: str) -> Callable[[Iterable[Row]], None]:
    """Writes a task's files into a folder of its own. They are plain files, as Spark starts processes
    to set the permissions of each file that it makes on a local or mounted disk."""

    def write(rows: Iterable[Row]) -> None:
        folder = os.path.join(root, f"task-{TaskContext.get().partitionId()}")
        os.makedirs(folder, exist_ok=True)
        for i, (response, body) in enumerate(rows):
            unfinished = os.path.join(folder, f".{uuid.uuid4().hex}")
            with open(unfinished, "wb") as f:
                f.write(body + b"\n")
            os.replace(unfinished, os.path.join(folder, f"response={response}.{i}.txt"))  # a task may run twice

    return write


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """(payload_id, series_code, body) of every file that ``write_responses`` landed, each read whole."""
    files = spark.read.schema("body string").text(folder, wholetext=True, recursiveFileLookup=True).select(
        "body", F.col("_metadata.file_path").alias("path")).coalesce(_tasks(spark))
    name, path = r"/response=(-?[0-9]+)~([0-9A-F]*)[./]", F.col("path")
    payload_id, code = (F.when(path.rlike(name), F.regexp_extract(path, name, i)) for i in (1, 2))
    return files.select(payload_id.cast("long").alias("payload_id"), F.unhex(code).cast("string").alias("series_code"), "body")
