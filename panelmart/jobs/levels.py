"""Analyses of calendar-month levels, and of how feeds and their totals hold up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelmart.functions.dates import month_start
from panelmart.jobs.model import cleaned
from panelmart.operators import ingest, levels
from panelmart.operators.sequence import tasks_for
from panelmart.operators.staging import stage_unkeyed
from panelmart.operators.vintages import KEY
from panelmart.sources.tables import (DISRUPTION_EVENTS, EVENT_EXPOSURE, FEED_SCHEDULE, GENERATED_PANEL, RAW_PANEL,
                                      SERIES_CATALOGUE, SERIES_PAYLOADS, read_table)


def _levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month levels, from rows dealt out by series and calendar month to tasks that can sort them."""
    rows = read_table(spark, tables_dir, RAW_PANEL).count()
    months = cleaned(spark, tables_dir).withColumn("trade_date", month_start("trade_date"))
    return levels.month_levels(months.repartition(tasks_for(rows), *KEY))


def explain_disruptions(spark: SparkSession, tables_dir: str, threshold: float = levels.DEFAULT_THRESHOLD) -> DataFrame:
    """Each series' runs of months far off its 12-month trend, and the events active in them."""
    return levels.disruption_episodes(_levels(spark, tables_dir), read_table(spark, tables_dir, DISRUPTION_EVENTS), threshold)


def disruption_early_warning(spark: SparkSession, tables_dir: str,
                             first_scored: dt.date = levels.DEFAULT_FIRST_SCORED) -> DataFrame:
    """How likely each series is to be disrupted next month."""
    return levels.early_warning(_levels(spark, tables_dir), first_scored)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the scenario model forecasts better than last year's month, per series and horizon."""
    return levels.forecast_backtest(_levels(spark, tables_dir))


def exposed_event_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each event moved the series exposed to it, beyond what the others did."""
    tables = (read_table(spark, tables_dir, t) for t in (SERIES_CATALOGUE, DISRUPTION_EVENTS, EVENT_EXPOSURE))
    return levels.exposed_event_effect(_levels(spark, tables_dir), *tables)


def partner_diversification(spark: SparkSession, tables_dir: str, category: str = "partner") -> DataFrame:
    """Concentration of imports on trading partners by month, and what moved within a year."""
    return levels.partner_diversification(_levels(spark, tables_dir), read_table(spark, tables_dir, SERIES_CATALOGUE), category)


def reconcile_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published quarter totals against the sum of their months."""
    return ingest.reconcile_quarters(read_table(spark, tables_dir, SERIES_PAYLOADS))


def release_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each scheduled release of each feed landed on time, late or never."""
    return ingest.release_punctuality(read_table(spark, tables_dir, FEED_SCHEDULE), read_table(spark, tables_dir, SERIES_PAYLOADS))


def stand_in_fidelity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the generated stand-in panel follows the observed series."""
    made = levels.month_levels(stage_unkeyed(read_table(spark, tables_dir, GENERATED_PANEL)))
    return levels.stand_in_fidelity(_levels(spark, tables_dir), made)
