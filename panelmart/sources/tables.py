"""Reading the landed input tables, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_PANEL = "raw_panel"
GENERATED_PANEL = "generated_panel"
SERIES_PAYLOADS = "series_payloads"
SERIES_CODES = "series_codes"
SERIES_CATALOGUE = "series_catalogue"
DISRUPTION_EVENTS = "disruption_events"
SCENARIO_PARAMS = "scenario_params"
SCENARIO_SHOCKS = "scenario_shocks"
EVENT_EXPOSURE = "event_exposure"
FEED_SCHEDULE = "feed_schedule"

# The project's input tables, in the order profiles report them.
INPUT_TABLES = [RAW_PANEL, SERIES_PAYLOADS, SERIES_CODES, SERIES_CATALOGUE, GENERATED_PANEL,
                DISRUPTION_EVENTS, SCENARIO_PARAMS, SCENARIO_SHOCKS]

# Column order of the two raw panel layouts.
FETCHED_LAYOUT = ["period", "value", "series", "unit", "source", "ingested_at"]
GENERATED_LAYOUT = ["period", "series", "value", "unit", "source", "ingested_at"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from a folder holding <name>.parquet."""
    return spark.read.parquet(table_path(folder, name))
