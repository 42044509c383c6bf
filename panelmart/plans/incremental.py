"""Refresh staging and the fact after a new batch of raw rows lands.

Existing keys never change: new rows are numbered after the current largest trade_id, in
staging's order among themselves. Only series that received new rows are recomputed;
every other series keeps its fact rows untouched. The set of touched series is one row
per name, so it is broadcast when small and shuffled otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.operators.joins import join_lookup
from panelmart.operators.staging import STAGE_COLUMNS, stage
from panelmart.plans.fact import FACT_COLUMNS, fact_trade_monthly


@dataclass
class Refresh:
    staging: DataFrame
    fact: DataFrame
    touched_series: DataFrame


def append_staging(stg: DataFrame, new_raw: DataFrame) -> DataFrame:
    """New staging rows keyed after the current largest trade_id."""
    start = stg.agg(F.coalesce(F.max("trade_id"), F.lit(0)).alias("m")).first()["m"]
    return stage(new_raw, new_raw.count()).withColumn("trade_id", F.col("trade_id") + F.lit(int(start)))


def refresh(stg: DataFrame, fact: DataFrame, new_raw: DataFrame,
            catalogue: DataFrame | None) -> Refresh:
    added = append_staging(stg, new_raw)
    touched = added.select(F.col("series_name").alias("series_id")).distinct()
    staging = stg.select(*STAGE_COLUMNS).unionByName(added)
    affected = join_lookup(staging.withColumnRenamed("series_name", "series_id"), touched,
                           "series_id", "left_semi").withColumnRenamed("series_id", "series_name")
    recomputed = fact_trade_monthly(affected, catalogue)
    kept = join_lookup(fact.select(*FACT_COLUMNS), touched, "series_id", "left_anti")
    return Refresh(staging, kept.unionByName(recomputed), touched)
