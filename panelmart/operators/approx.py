"""Cheap estimates at scale: distinct series, hot series and per-series quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.functions.text import trim_zs

# HyperLogLog++ relative standard deviation for the distinct-series estimate.
DEFAULT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error is at most n / accuracy.
DEFAULT_QUANTILE_ACCURACY = 10_000
# Series at or above this share of all rows are reported as hot.
DEFAULT_HOT_SHARE = 0.0075


def approx_series_count(raw: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """HyperLogLog estimate of distinct trimmed series names (nulls left out)."""
    return raw.agg(F.approx_count_distinct(trim_zs("series"), rsd).cast("long")
                   .alias("approx_series"))


def heavy_series(raw: DataFrame, min_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Series holding at least min_share of all rows: the hot keys that skew shuffles.

    Counts are combined per partition before the shuffle, so the cost is one pass and a
    shuffle of one row per series and partition; the total includes null names.
    """
    per = raw.groupBy(trim_zs("series").alias("series")).agg(
        F.count(F.lit(1)).alias("rows_estimate"))
    total = raw.agg(F.count(F.lit(1)).alias("_total"))  # one row
    return (per.crossJoin(F.broadcast(total))
            .filter(F.col("series").isNotNull()
                    & (F.col("rows_estimate") >= F.col("_total") * min_share))
            .select("series", F.col("rows_estimate").cast("long")))


def value_quantiles(stg: DataFrame, accuracy: int = DEFAULT_QUANTILE_ACCURACY) -> DataFrame:
    """Per series: row count and sketch estimates of the median and 90th percentile."""
    q = F.percentile_approx("value_gbp_m", [0.5, 0.9], accuracy)
    agg = stg.groupBy("series_name").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select("series_name", F.col("rows").cast("long"),
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
