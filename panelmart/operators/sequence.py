"""Gap-free row numbering in a total order, computed in parallel.

A global ROW_NUMBER() OVER (ORDER BY ...) makes Spark move every row into one task. Here
the rows are range-partitioned by the order keys instead (one sort shuffle; a unique
tie-breaker column lets the partitioner split any run of equal keys, even a hot group of
identical copies), and each row is tagged with its partition and its position inside it.
The tagged rows are written as Parquet under the shared checkpoint folder, which fixes
those tags against task retries and cuts the lineage, then one row per partition gives
the running offsets. That table has one row per shuffle partition, so broadcasting it is
always safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmart.sources.workspace import new_run_id, workspace

_TIE = "_seq_tie"
_PART = "_seq_part"
_MID = "_seq_mid"


# Rows that a task gets on average where tasks are cut by rows.
TASK_ROWS = 200_000


def tasks_for(rows: int) -> int:
    """How many tasks to deal so many rows to."""
    return max(1, -(-rows // TASK_ROWS))


def dense_sequence(df: DataFrame, order_by: Sequence[Column | str], name: str,
                   partitions: int | None = None,
                   columns: Sequence[Column | str] | None = None) -> DataFrame:
    """Add column `name` numbering the rows 1..N without gaps in the given order.

    Rows equal on every order key get distinct numbers in an arbitrary order. The result
    is read back from the written rows, so later stages never recompute the sort. `columns`
    are what is written of each sorted row, by default all its columns.
    """
    spark = df.sparkSession
    folder = workspace(spark, "sequence", new_run_id())
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    base = df.withColumn(_TIE, F.monotonically_increasing_id())
    if partitions:
        ordered = base.repartitionByRange(partitions, *cols, F.col(_TIE)).sortWithinPartitions(
            *cols, F.col(_TIE))
    else:
        ordered = base.orderBy(*cols, F.col(_TIE))
    (ordered
     .select(*(df.columns if columns is None else columns), F.spark_partition_id().alias(_PART),
             F.monotonically_increasing_id().alias(_MID))
     .write.parquet(folder))
    tagged = spark.read.parquet(folder)
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_seq_n"),
                                      F.min(_MID).alias("_seq_first"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, "_seq_first",
                           F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_offset"))
    numbered = tagged.join(F.broadcast(offsets), _PART)
    return numbered.withColumn(
        name, (F.col("_seq_offset") + F.col(_MID) - F.col("_seq_first") + 1).cast("long")
    ).drop(_PART, _MID, "_seq_first", "_seq_offset")
