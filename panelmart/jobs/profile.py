"""Profiling jobs over the landed tables: shapes, missing values, ranges, names, previews
and cheap estimates. Each takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.jobs.model import BUILD_FACT_TRADE_MONTHLY_SQL, STAGE_TRADE_SQL, fact
from panelmart.operators import approx, profile
from panelmart.operators.staging import stage_unkeyed
from panelmart.sources.tables import GENERATED_PANEL, INPUT_TABLES, RAW_PANEL, read_table

DEFAULT_RAW_PREVIEW_ROWS = 8
DEFAULT_FACT_PREVIEW_ROWS = 10


def _tables(spark: SparkSession, tables_dir: str, names: list[str]) -> list[tuple[str, DataFrame]]:
    return [(n, read_table(spark, tables_dir, n)) for n in names]


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.union_all([profile.table_shape(df, n)
                              for n, df in _tables(spark, tables_dir, INPUT_TABLES)])


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.union_all([profile.null_counts(df, n)
                              for n, df in _tables(spark, tables_dir, INPUT_TABLES)])


def period_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.union_all([profile.period_range(df, n) for n, df in
                              _tables(spark, tables_dir, [RAW_PANEL, GENERATED_PANEL])])


def distinct_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.distinct_series(read_table(spark, tables_dir, RAW_PANEL))


def series_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.union_all([profile.series_count(df, n) for n, df in
                              _tables(spark, tables_dir, [RAW_PANEL, GENERATED_PANEL])])


def series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged series: rounded mean, minimum and maximum (no key needed, so no sort)."""
    stg = stage_unkeyed(read_table(spark, tables_dir, RAW_PANEL))
    return profile.value_summary(stg, "series_name", "value_gbp_m").select(
        "series_name", "mean_value", "min_value", "max_value", F.col("rows").cast("long"))


def calibrated_panel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    gen = read_table(spark, tables_dir, GENERATED_PANEL)
    return profile.value_summary(gen, "series", "value", "months").select(
        "series", F.col("months").cast("long"), "mean_value", "min_value", "max_value")


def profile_raw_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_panel(read_table(spark, tables_dir, RAW_PANEL))


def landing_volume_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.landing_volume_by_series(read_table(spark, tables_dir, RAW_PANEL))


def preview_raw_panel(spark: SparkSession, tables_dir: str,
                      n: int = DEFAULT_RAW_PREVIEW_ROWS) -> DataFrame:
    raw = read_table(spark, tables_dir, RAW_PANEL)
    return profile.preview(raw, ["series", "period", "ingested_at", "value", "unit", "source"], n)


def preview_fact(spark: SparkSession, tables_dir: str,
                 n: int = DEFAULT_FACT_PREVIEW_ROWS) -> DataFrame:
    return profile.preview(fact(spark, tables_dir), ["series_id", "date_id", "trade_id"], n)


def approx_series_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_series_count(read_table(spark, tables_dir, RAW_PANEL))


def approx_heavy_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_series(read_table(spark, tables_dir, RAW_PANEL))


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.value_quantiles(stage_unkeyed(read_table(spark, tables_dir, RAW_PANEL)))


# --- The same results in DuckDB SQL over the input tables ---------------------------------

# Column names of each input table in table order; float columns count NaN as missing.
TABLE_COLUMNS = {
    "raw_panel": ["period", "value", "series", "unit", "source", "ingested_at"],
    "series_payloads": ["payload_id", "series_code", "run_id", "fetched_at", "http_status", "body"],
    "series_codes": ["code", "series"],
    "series_catalogue": ["series_id", "series_label", "commodity_category",
                         "disruption_risk_weight"],
    "generated_panel": ["period", "series", "value", "unit", "source", "ingested_at"],
    "disruption_events": ["event_id", "event_name", "start_date", "end_date", "description"],
    "scenario_params": ["series", "base", "trend", "seasonal_amp", "noise_scale"],
    "scenario_shocks": ["series", "start_idx", "magnitude", "decay"],
}
FLOAT_COLUMNS = {("raw_panel", "value"), ("generated_panel", "value"),
                 ("scenario_params", "base"), ("scenario_params", "trend"),
                 ("scenario_params", "seasonal_amp"), ("scenario_params", "noise_scale"),
                 ("scenario_shocks", "magnitude"), ("scenario_shocks", "decay")}

TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST({len(cols)} AS INTEGER) AS column_count, '{','.join(cols)}' AS column_names FROM {t}"
    for t, cols in TABLE_COLUMNS.items())


def _missing_sql(t: str, c: str) -> str:
    nan = f" OR isnan({c})" if (t, c) in FLOAT_COLUMNS else ""
    return f"CAST(count(*) FILTER (WHERE {c} IS NULL{nan}) AS BIGINT)"


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_missing_sql(t, c)} AS missing FROM {t}"
    for t, cols in TABLE_COLUMNS.items() for c in cols)

PERIOD_RANGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, min(period) AS min_period, max(period) AS max_period, "
    f"CAST(count(period) AS BIGINT) AS rows_with_period FROM {t}"
    for t in ("raw_panel", "generated_panel"))

DISTINCT_SERIES_SQL = """
SELECT series, CAST(count(*) AS BIGINT) AS rows FROM raw_panel WHERE series IS NOT NULL
GROUP BY series
"""

_TRIM_SERIES = "regexp_replace(series, '^\\p{Zs}+|\\p{Zs}+$', '', 'g')"

SERIES_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(DISTINCT series) AS BIGINT) AS series_count, "
    f"CAST(count(DISTINCT {_TRIM_SERIES}) AS BIGINT) AS trimmed_count FROM {t}"
    for t in ("raw_panel", "generated_panel"))

SERIES_SUMMARY_SQL = f"""
WITH stg AS ({STAGE_TRADE_SQL})
SELECT series_name, round_even(avg(value_gbp_m), 0) AS mean_value,
       round_even(min(value_gbp_m), 0) AS min_value, round_even(max(value_gbp_m), 0) AS max_value,
       CAST(count(*) AS BIGINT) AS rows
FROM stg GROUP BY series_name
"""

CALIBRATED_PANEL_SUMMARY_SQL = """
SELECT series, CAST(count(*) AS BIGINT) AS months, round_even(avg(value), 0) AS mean_value,
       round_even(min(value), 0) AS min_value, round_even(max(value), 0) AS max_value
FROM generated_panel GROUP BY series
"""

PROFILE_RAW_PANEL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, "
    f"{_missing_sql('raw_panel', c)} AS null_count, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(6 AS INTEGER) AS column_count, min(period) AS min_period, max(period) AS max_period, "
    f"CAST(count(DISTINCT series) AS BIGINT) AS distinct_series FROM raw_panel"
    for i, c in enumerate(TABLE_COLUMNS["raw_panel"]))

LANDING_VOLUME_BY_SERIES_SQL = f"""
SELECT {_TRIM_SERIES} AS series, CAST(count(*) AS BIGINT) AS rows,
       count(*) / (SELECT count(*) FROM raw_panel) AS share,
       CAST(count(DISTINCT period) AS BIGINT) AS distinct_periods,
       min(ingested_at) AS first_landed, max(ingested_at) AS last_landed
FROM raw_panel WHERE series IS NOT NULL GROUP BY 1
"""

PREVIEW_RAW_PANEL_SQL = """
SELECT period, value, series, unit, source, ingested_at FROM raw_panel
ORDER BY series NULLS FIRST, period NULLS FIRST, ingested_at NULLS FIRST, value NULLS FIRST,
         unit NULLS FIRST, source NULLS FIRST
LIMIT 8
"""

PREVIEW_FACT_SQL = f"""
WITH fact AS ({BUILD_FACT_TRADE_MONTHLY_SQL})
SELECT * FROM fact ORDER BY series_id, date_id, trade_id LIMIT 10
"""
