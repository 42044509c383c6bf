"""Profiles of tables and panels: shape, missing values, ranges, distinct names, summaries.

Each profile is one aggregation pass (partial aggregates are combined before the
shuffle), and per-column results are unpivoted from a single row, never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.functions.numeric import round_even
from panelmart.functions.text import trim_zs


def _missing(df: DataFrame, name: str) -> Column:
    """Null count of a column; NaN counts as missing in float columns."""
    dtype = df.schema[name].dataType
    cond = F.col(name).isNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        cond = cond | F.isnan(F.col(name))
    return F.count_if(cond)


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, column count and comma-joined column names of one table."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), F.col("row_count").cast("long"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.lit(",".join(df.columns)).alias("column_names"))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column with its number of missing values, from one aggregation."""
    counts = df.agg(*[_missing(df, c).alias(f"_m{i}") for i, c in enumerate(df.columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"_m{i}").cast("long").alias("missing"))
                      for i, c in enumerate(df.columns)])
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(pairs))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def period_range(df: DataFrame, table_name: str, period: str = "period") -> DataFrame:
    return df.agg(F.min(period).alias("min_period"), F.max(period).alias("max_period"),
                  F.count(period).alias("rows_with_period")).select(
        F.lit(table_name).alias("table_name"), "min_period", "max_period",
        F.col("rows_with_period").cast("long"))


def distinct_series(raw: DataFrame, series: str = "series") -> DataFrame:
    """Distinct series texts exactly as stored, with their row counts."""
    return (raw.filter(F.col(series).isNotNull()).groupBy(F.col(series).alias("series"))
            .agg(F.count(F.lit(1)).alias("rows")))


def series_count(df: DataFrame, table_name: str, series: str = "series") -> DataFrame:
    """Exact distinct series texts, as stored and after trimming space separators."""
    return df.agg(F.count_distinct(F.col(series)).alias("series_count"),
                  F.count_distinct(trim_zs(series)).alias("trimmed_count")).select(
        F.lit(table_name).alias("table_name"), F.col("series_count").cast("long"),
        F.col("trimmed_count").cast("long"))


def value_summary(df: DataFrame, key: str, value: str, count_name: str = "rows") -> DataFrame:
    """Mean, minimum and maximum per key rounded half-to-even, with the row count."""
    return df.groupBy(key).agg(
        round_even(F.avg(value)).alias("mean_value"),
        round_even(F.min(value)).alias("min_value"),
        round_even(F.max(value)).alias("max_value"),
        F.count(F.lit(1)).alias(count_name))


def profile_panel(raw: DataFrame, period: str = "period", series: str = "series") -> DataFrame:
    """One row per column in table order with its missing count and table-level facts."""
    cols = raw.columns
    agg = raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(period).alias("min_period"),
        F.max(period).alias("max_period"),
        F.count_distinct(F.col(series)).alias("distinct_series"),
        *[_missing(raw, c).alias(f"_m{i}") for i, c in enumerate(cols)])
    per_column = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                    F.lit(i + 1).cast("int").alias("position"),
                                    F.col(f"_m{i}").cast("long").alias("null_count"))
                           for i, c in enumerate(cols)])
    return agg.select(F.inline(per_column), F.col("row_count").cast("long"),
                      F.lit(len(cols)).cast("int").alias("column_count"), "min_period",
                      "max_period", F.col("distinct_series").cast("long"))


def landing_volume_by_series(raw: DataFrame) -> DataFrame:
    """Rows, share of all rows, distinct periods and landing span per trimmed series name.

    Null names form their own group so the total counts every row; the total is one
    row, attached to every group.
    """
    per = (raw.groupBy(trim_zs("series").alias("series"))
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_distinct("period").alias("distinct_periods"),
                F.min("ingested_at").alias("first_landed"),
                F.max("ingested_at").alias("last_landed")))
    total = raw.agg(F.count(F.lit(1)).alias("_total"))  # one row
    return per.crossJoin(F.broadcast(total)).filter(F.col("series").isNotNull()).select(
        "series", F.col("rows").cast("long"), (F.col("rows") / F.col("_total")).alias("share"),
        F.col("distinct_periods").cast("long"), "first_landed", "last_landed")


def preview(df: DataFrame, order_by: Sequence[str | Column], n: int) -> DataFrame:
    """First n rows in an explicit order (a top-n per partition, then a merge)."""
    return df.orderBy(*order_by).limit(n)
