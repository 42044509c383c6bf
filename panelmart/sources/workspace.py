"""Where jobs keep the tables they write: under the cluster's shared checkpoint folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster the setting must be present (a reliable shared file system). Only a
    local-mode session without it gets a private folder, so tests can run unconfigured.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="panelmart-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_id() -> str:
    """Sortable, unique id of one run: time in nanoseconds plus a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root for panelmart's tables, streams and exports."""
    return "/".join([checkpoint_root(spark), "panelmart", *parts])


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    return workspace(spark, "runs", job, new_run_id())


def state_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Where a job keeps what it knows about one input folder from call to call."""
    return workspace(spark, "state", job, hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16])


def local_path(path: str) -> str:
    """Strip a file: scheme so plain Python file access works on local paths."""
    return path[len("file:"):] if path.startswith("file:") else path


def is_local(spark: SparkSession, path: str) -> bool:
    """Whether Spark takes a path for one on a local or mounted disk, which plain file access reaches too."""
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    return (urlsplit(path).scheme or urlsplit(default).scheme) == "file"
