"""What the operators share: reading tables and cutting lineage in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.sources.workspace import checkpoint_root

#: One word: a run of characters other than space, tab, line feed, vertical tab, form feed
#: and carriage return.
SPACE_CLASS = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder and go on from there.

    The files outlive lost executors. Spark removes them once nothing uses them if
    spark.cleaner.referenceTracking.cleanCheckpoints is set, and keeps them otherwise.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df`` cut and counted, and marked for broadcast if it has at most ``rows`` rows."""
    df = cut(df)
    return F.broadcast(df) if df.count() <= rows else df
