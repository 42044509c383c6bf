"""Named tables that a run replaces as a whole, with an atomic switch to the new version.

Each replace writes the new rows into a fresh snapshot folder and only then appends a
commit record naming it. Readers follow the newest commit, so they never see a
half-written table, and a job that dies mid-write leaves the previous version current.
Nothing is deleted: superseded snapshots stay until an operator prunes them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.sources.workspace import new_run_id

_COMMITS = "_commits"
_COMMIT_SCHEMA = "snapshot string, committed_at timestamp, epoch long, fmt string"


class TableStore:
    """A folder of replaceable tables: <root>/<name>/<snapshot>/ plus <root>/<name>/_commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace(self, name: str, df: DataFrame, fmt: str = "parquet", epoch: int | None = None,
                keep_if_empty: bool = False, **options: str) -> str:
        """Write df as the new current version of table `name`; returns the snapshot path.

        With keep_if_empty, the previous version stays current if df turns out to have no rows.
        """
        snapshot = new_run_id()
        path = f"{self._table_dir(name)}/{snapshot}"
        df.write.format(fmt).options(**options).save(path)
        if not (keep_if_empty and self.spark.read.format(fmt).schema(df.schema).load(path).isEmpty()):
            self._commit(name, snapshot, epoch, fmt)
        return path

    def _commit(self, name: str, snapshot: str, epoch: int | None, fmt: str) -> None:
        record = self.spark.createDataFrame(
            [(snapshot, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), epoch, fmt)],
            _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").json(f"{self._table_dir(name)}/{_COMMITS}")

    def _commits(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self._table_dir(name)}/{_COMMITS}")
        except Exception as exc:  # a table that was never committed has no commit folder
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def current(self, name: str) -> tuple[str, str, int | None] | None:
        """(snapshot path, format, epoch) of the newest commit, or None for a new table."""
        commits = self._commits(name)
        if commits is None:
            return None
        row = commits.orderBy(F.col("snapshot").desc()).select("snapshot", "fmt", "epoch").first()
        if row is None:
            return None
        return f"{self._table_dir(name)}/{row['snapshot']}", row["fmt"], row["epoch"]

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def last_epoch(self, name: str) -> int | None:
        commits = self._commits(name)
        if commits is None:
            return None
        row = commits.agg(F.max("epoch").alias("e")).first()
        return None if row is None else row["e"]

    def read(self, name: str, schema: str | None = None, **options: str) -> DataFrame:
        cur = self.current(name)
        if cur is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        path, fmt, _ = cur
        reader = self.spark.read.format(fmt).options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)
