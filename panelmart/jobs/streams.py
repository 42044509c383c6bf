"""Streaming jobs over a landing folder. Each job keeps one checkpoint and sink folder for each
under the session's checkpoint root, reads everything available, and returns the result
the stream has built."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmart.jobs.model import STAGE_TRADE_SQL
from panelmart.sources.store import TableStore
from panelmart.sources.tables import RAW_PANEL, SERIES_CODES, SERIES_PAYLOADS, read_table
from panelmart.sources.workspace import state_folder
from panelmart.streaming import streams


def _glob(name: str) -> str:
    """One table in a landing folder: <name>.parquet, a file or a folder of files.

    The braces make it a pattern, as a stream takes a single file only by a pattern.
    """
    return f"{{{name}.parquet}}"


def stream_clean_raw(spark: SparkSession, tables_dir: str, folder: str | None = None,
                     max_files_per_trigger: int | None = None,
                     glob: str | None = None) -> DataFrame:
    folder = folder or state_folder(spark, "stream_clean_raw", tables_dir)
    raw = streams.read_stream(spark, tables_dir, glob or _glob(RAW_PANEL),
                               max_files_per_trigger)
    streams.append_to_files(streams.clean_raw_stream(raw), f"{folder}/stg_stream",
                            f"{folder}/_checkpoint")
    return spark.read.parquet(f"{folder}/stg_stream")


def ingest_payloads_stream(spark: SparkSession, tables_dir: str, folder: str | None = None,
                           max_files_per_trigger: int | None = None,
                           glob: str | None = None) -> DataFrame:
    folder = folder or state_folder(spark, "ingest_payloads_stream", tables_dir)
    payloads = streams.read_stream(spark, tables_dir, glob or _glob(SERIES_PAYLOADS),
                                   max_files_per_trigger)
    codes = read_table(spark, tables_dir, SERIES_CODES)
    streams.append_to_files(streams.ingest_stream(payloads, codes), f"{folder}/raw_panel",
                            f"{folder}/_checkpoint")
    return spark.read.parquet(f"{folder}/raw_panel")


def stream_latest_vintage(spark: SparkSession, tables_dir: str, folder: str | None = None,
                          max_files_per_trigger: int | None = None,
                          glob: str | None = None) -> DataFrame:
    folder = folder or state_folder(spark, "stream_latest_vintage", tables_dir)
    store = TableStore(spark, f"{folder}/tables")
    raw = streams.read_stream(spark, tables_dir, glob or _glob(RAW_PANEL),
                               max_files_per_trigger)
    streams.upsert_stream(streams.latest_vintage_state(raw), store, "latest_vintage",
                          streams.merge_vintages, f"{folder}/_checkpoint")
    return store.read("latest_vintage")


def landing_volume_daily(spark: SparkSession, tables_dir: str, folder: str | None = None,
                         max_files_per_trigger: int | None = None,
                         glob: str | None = None) -> DataFrame:
    folder = folder or state_folder(spark, "landing_volume_daily", tables_dir)
    store = TableStore(spark, f"{folder}/tables")
    raw = streams.read_stream(spark, tables_dir, glob or _glob(RAW_PANEL),
                               max_files_per_trigger)
    streams.upsert_stream(streams.landing_parts(raw), store, "landing_parts",
                          streams.replace_keys(streams.LANDING_KEY), f"{folder}/_checkpoint")
    return streams.landing_volume(store.read("landing_parts"))


# --- The same results in DuckDB SQL over the input tables ---------------------------------

STREAM_CLEAN_RAW_SQL = f"""
SELECT trade_date, series_name, value_gbp_m, unit, source, ingested_at FROM ({STAGE_TRADE_SQL})
"""

LANDING_VOLUME_DAILY_SQL = """
SELECT CAST(substr(ingested_at, 1, 10) AS DATE) AS landing_day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT regexp_replace(series, '^\\p{Zs}+|\\p{Zs}+$', '', 'g')) AS BIGINT)
           AS distinct_series,
       CAST(count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS BIGINT) AS null_values
FROM raw_panel WHERE ingested_at IS NOT NULL GROUP BY 1
"""
