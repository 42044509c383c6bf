"""Trailing row-window metrics per series: change on the previous row, 3- and 12-row means,
and deviation from the 12-row mean.

Frames count rows, not months, so gaps are bridged and repeated months both count. The
frames look back at most eleven rows, so a series never has to sit in one task: rows are
numbered in (series, order) sequence, cut into chunks of a bounded number of rows, and
the last eleven rows of each chunk are copied into the next chunk as read-only context.
A hot series that holds a third of the panel is then spread over many window tasks;
series of ordinary size keep one window partition each and skip the extra numbering.

Tasks are cut by rows, not by bytes: sorted panels shrink to a few bytes a row in a shuffle, so
partitions of an ordinary size in bytes would hold many millions of rows to sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.functions.numeric import r2
from panelmart.operators.sequence import TASK_ROWS, dense_sequence, tasks_for

# Longest look-back of the frames: the 12-row mean uses this row and 11 before it.
LOOKBACK_ROWS = 11

# Upper bound on the rows one window task handles (plus the context rows).
DEFAULT_CHUNK_ROWS = TASK_ROWS

METRIC_COLUMNS = ["mom_change_pct", "rolling_3m_avg", "rolling_12m_avg",
                  "deviation_from_12m_avg_pct"]


def _with_metrics(df: DataFrame, w, value: str) -> DataFrame:
    v, prev, mean3, mean12 = map(F.col, (value, "_prev", "_mean3", "_mean12"))
    framed = df.select("*", F.lag(v).over(w).alias("_prev"), F.avg(v).over(w.rowsBetween(-2, 0)).alias("_mean3"),
                       F.avg(v).over(w.rowsBetween(-LOOKBACK_ROWS, 0)).alias("_mean12"))
    return framed.select(
        *df.columns,
        r2(F.try_divide(v - prev, prev) * 100).alias("mom_change_pct"),
        r2(mean3).alias("rolling_3m_avg"),
        r2(mean12).alias("rolling_12m_avg"),
        r2(F.try_divide(v - mean12, mean12) * 100).alias("deviation_from_12m_avg_pct"))


def whole_series_metrics(df: DataFrame, key: str, order: Sequence[str], value: str,
                         rows: int) -> DataFrame:
    """The metrics with one window partition per series (for series of bounded size)."""
    w = Window.partitionBy(key).orderBy(*order)
    return _with_metrics(df.repartition(tasks_for(rows), key), w, value)


def chunked_metrics(df: DataFrame, key: str, order: Sequence[str], value: str,
                    chunk_rows: int, rows: int) -> DataFrame:
    """The metrics over chunks of at most chunk_rows consecutive rows plus context rows."""
    seq = dense_sequence(df, [key, *order], "_pos", tasks_for(rows))
    z = F.col("_pos") - 1
    home = F.floor(z / chunk_rows).cast("long")
    in_tail = (z % chunk_rows) >= (chunk_rows - LOOKBACK_ROWS)
    spread = (seq.withColumn("_home", home)
              .withColumn("_chunk", F.explode(F.when(in_tail, F.array(home, home + 1))
                                              .otherwise(F.array(home)))))
    w = Window.partitionBy(key, "_chunk").orderBy("_pos")
    with_metrics = _with_metrics(spread.repartition(tasks_for(rows), key, "_chunk"), w, value)
    return with_metrics.filter(F.col("_chunk") == F.col("_home")).drop("_pos", "_home", "_chunk")


def trailing_metrics(df: DataFrame, key: str = "series_id",
                     order: Sequence[str] = ("date_id", "trade_id"),
                     value: str = "value_gbp_m",
                     chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add the four rounded metrics to every row of df; the row count does not change.

    Series with at most chunk_rows rows are windowed whole, one partition each. Series
    above that (at most rows / chunk_rows of them, so their names are few) go through the
    chunked path. Counting rows per series is one aggregation combined before its shuffle.
    """
    if chunk_rows <= LOOKBACK_ROWS:
        raise ValueError(f"chunk_rows must exceed {LOOKBACK_ROWS}")
    above = F.col("_rows") > chunk_rows
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(above & F.col(key).isNotNull(), F.col("_rows"))), F.lit(0)).alias("hot_rows"),
        F.collect_list(F.when(above, F.col(key))).alias("hot")).first()
    if not sizes["hot"]:
        return whole_series_metrics(df, key, order, value, sizes["rows"])
    is_hot = F.coalesce(F.col(key).isin(sizes["hot"]), F.lit(False))
    cold = whole_series_metrics(df.filter(~is_hot), key, order, value, sizes["rows"] - sizes["hot_rows"])
    split = chunked_metrics(df.filter(is_hot), key, order, value, chunk_rows, sizes["hot_rows"])
    return cold.unionByName(split.select(*cold.columns))
