"""Stored state of several tables that changes as one.

A version names the folders that make up each table. Rows are written to new folders first; the
commit that names them makes them count, so readers see all changes of a run or none, and what a
failed run wrote is never read. Tables may grow by a folder at a time without being rewritten.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.sources.workspace import new_run_id

_SCHEMA = "version string, parts map<string, array<string>>"


class Versions:
    """The newest version of the tables under ``root``, for one writer at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.parts: dict[str, list[str]] = {}
        try:
            commits = spark.read.schema(_SCHEMA).json(f"{self.root}/_versions")
        except AnalysisException as missing:  # nothing was ever committed here
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            newest = commits.orderBy(F.desc("version")).first()
            self.parts = newest["parts"] if newest else {}

    def write(self, df: DataFrame) -> str:
        """Write rows to a new folder, to be named by a later commit."""
        folder = new_run_id()
        df.write.parquet(f"{self.root}/{folder}")
        return folder

    def read_folder(self, folder: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{folder}")

    def read(self, name: str) -> DataFrame | None:
        """All rows of a table, or None if it has no folder yet."""
        folders = self.parts.get(name)
        return self.spark.read.parquet(*[f"{self.root}/{f}" for f in folders]) if folders else None

    def commit(self, replace: dict[str, str] | None = None, append: dict[str, str] | None = None) -> None:
        """Make folders count: each in place of its table's old ones, or beside them."""
        parts = self.parts | {name: [folder] for name, folder in (replace or {}).items()}
        for name, folder in (append or {}).items():
            parts[name] = [*parts.get(name, []), folder]
        record = self.spark.createDataFrame([(new_run_id(), parts)], _SCHEMA)
        record.coalesce(1).write.mode("append").json(f"{self.root}/_versions")
        self.parts = parts
