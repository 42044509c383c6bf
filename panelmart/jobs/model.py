"""Model-build jobs: staging, dimensions, the fact and its checks, read from a table folder.

Every job takes (spark, tables_dir), where tables_dir holds one <table>.parquet per input
table, and returns a DataFrame. Jobs that store a table write it to the warehouse under
the session's checkpoint folder, replacing the previous version, and return the stored
rows. The SQL constants state the same results in DuckDB SQL over the input tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.operators import dimensions, quality
from panelmart.operators.staging import STAGE_COLUMNS, stack_layouts, stage, stage_unkeyed
from panelmart.plans.fact import FACT_INPUTS, fact_trade_monthly
from panelmart.sources.store import TableStore
from panelmart.sources.tables import (
    DISRUPTION_EVENTS,
    GENERATED_PANEL,
    RAW_PANEL,
    SERIES_CATALOGUE,
    read_table,
)
from panelmart.sources.workspace import workspace


def warehouse(spark: SparkSession) -> TableStore:
    """The store of model tables under the session's checkpoint folder."""
    return TableStore(spark, workspace(spark, "warehouse"))


def store_and_read(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Replace table `name` with df and return the stored rows."""
    path = warehouse(spark).replace(name, df)
    return spark.read.parquet(path)


def staged(spark: SparkSession, tables_dir: str, columns: Sequence[str] = STAGE_COLUMNS) -> DataFrame:
    raw = read_table(spark, tables_dir, RAW_PANEL)
    return stage(raw, raw.count(), columns)


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows without trade_id, for results that don't need the sort behind it."""
    return stage_unkeyed(read_table(spark, tables_dir, RAW_PANEL))


def fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series and value of every fact row; the fact has one row per staging row."""
    return cleaned(spark, tables_dir).select(F.col("series_name").alias("series_id"), "value_gbp_m")


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_trade_monthly(staged(spark, tables_dir, FACT_INPUTS),
                              read_table(spark, tables_dir, SERIES_CATALOGUE))


def stage_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging table over the raw panel, stored as stg_trade."""
    return store_and_read(spark, "stg_trade", staged(spark, tables_dir))


def stage_all_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging over fetched and generated panels stacked by column name."""
    union = stack_layouts(read_table(spark, tables_dir, RAW_PANEL),
                          read_table(spark, tables_dir, GENERATED_PANEL))
    return store_and_read(spark, "stg_trade_all_layouts", stage(union, union.count()))


def build_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_and_read(spark, "dim_date", dimensions.dim_date(cleaned(spark, tables_dir)))


def build_dim_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim = dimensions.dim_series(cleaned(spark, tables_dir),
                                read_table(spark, tables_dir, SERIES_CATALOGUE))
    return store_and_read(spark, "dim_series", dim)


def build_dim_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event dimension; raises PrimaryKeyError, writing nothing, on a null or repeated id."""
    dim = dimensions.dim_event(read_table(spark, tables_dir, DISRUPTION_EVENTS))
    return store_and_read(spark, "dim_event", dim)


def build_fact_trade_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_and_read(spark, "fact_trade_monthly", fact(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(fact_keys(spark, tables_dir))


def check_group_size(spark: SparkSession, tables_dir: str,
                     months_per_series: int = quality.DEFAULT_MONTHS_PER_SERIES) -> DataFrame:
    return quality.check_group_size(fact_keys(spark, tables_dir), months_per_series)


def check_row_count(spark: SparkSession, tables_dir: str,
                    expected_rows: int = quality.DEFAULT_EXPECTED_ROWS) -> DataFrame:
    return quality.check_row_count(fact_keys(spark, tables_dir), expected_rows)


def check_event_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_primary_key(read_table(spark, tables_dir, DISRUPTION_EVENTS))


def quality_report(spark: SparkSession, tables_dir: str,
                   months_per_series: int = quality.DEFAULT_MONTHS_PER_SERIES,
                   expected_rows: int = quality.DEFAULT_EXPECTED_ROWS) -> DataFrame:
    return quality.quality_report(fact_keys(spark, tables_dir), months_per_series, expected_rows)


# --- The same results in DuckDB SQL over the input tables ---------------------------------

# Trim Unicode space separators (category Zs) at both ends of a text column.
def _trim_zs_sql(col: str) -> str:
    return f"regexp_replace({col}, '^\\p{{Zs}}+|\\p{{Zs}}+$', '', 'g')"


STAGE_TRADE_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY period, series, value NULLS FIRST, unit NULLS FIRST,
                                       source NULLS FIRST, ingested_at NULLS FIRST) AS BIGINT)
           AS trade_id,
       period AS trade_date,
       {_trim_zs_sql('series')} AS series_name,
       value AS value_gbp_m,
       {_trim_zs_sql('unit')} AS unit,
       {_trim_zs_sql('source')} AS source,
       CAST(ingested_at AS VARCHAR) AS ingested_at
FROM raw_panel
WHERE value IS NOT NULL AND NOT isnan(value) AND period IS NOT NULL AND series IS NOT NULL
"""

STAGE_ALL_LAYOUTS_SQL = STAGE_TRADE_SQL.replace(
    "FROM raw_panel",
    "FROM (SELECT period, value, series, unit, source, ingested_at FROM raw_panel "
    "UNION ALL SELECT period, value, series, unit, source, ingested_at FROM generated_panel)")

ERA_CASE_SQL = """CASE WHEN {d} < DATE '2020-03-01' THEN 'pre_covid'
            WHEN {d} < DATE '2021-01-01' THEN 'covid_disruption'
            WHEN {d} < DATE '2021-07-01' THEN 'brexit_transition'
            WHEN {d} < DATE '2022-06-01' THEN 'post_brexit_adjustment'
            WHEN {d} < DATE '2023-01-01' THEN 'energy_crisis'
            ELSE 'stabilisation' END"""

DIRECTION_CASE_SQL = """CASE WHEN {s} LIKE '%imports%' THEN 'import'
            WHEN {s} LIKE '%exports%' THEN 'export' END"""

BUILD_DIM_DATE_SQL = f"""
WITH stg AS ({STAGE_TRADE_SQL})
SELECT DISTINCT trade_date AS date_id,
       CAST(year(trade_date) AS BIGINT) AS year,
       CAST(month(trade_date) AS BIGINT) AS month_num,
       strftime(trade_date, '%b') AS month_name,
       CAST(quarter(trade_date) AS BIGINT) AS quarter,
       'Q' || quarter(trade_date) || ' ' || year(trade_date) AS quarter_label,
       {ERA_CASE_SQL.format(d='trade_date')} AS period_label
FROM stg
"""

BUILD_DIM_SERIES_SQL = f"""
WITH stg AS ({STAGE_TRADE_SQL}),
names AS (SELECT DISTINCT series_name AS series_id FROM stg)
SELECT n.series_id, c.series_label,
       {DIRECTION_CASE_SQL.format(s='n.series_id')} AS trade_direction,
       c.commodity_category,
       COALESCE(CAST(c.disruption_risk_weight AS DECIMAL(3,2)), CAST(0 AS DECIMAL(3,2)))
           AS disruption_risk_weight
FROM names n LEFT JOIN series_catalogue c ON c.series_id = n.series_id
"""

BUILD_DIM_EVENT_SQL = """
SELECT event_id, event_name, start_date, end_date, description FROM disruption_events
"""

# Fact over a staging relation named stg (trade_id, trade_date, series_name, value_gbp_m).
FACT_FROM_STG_SQL = f"""
m AS (
  SELECT trade_id, trade_date AS date_id, series_name AS series_id, value_gbp_m,
         LAG(value_gbp_m) OVER w AS prev,
         AVG(value_gbp_m) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS m3,
         AVG(value_gbp_m) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS m12
  FROM stg
  WINDOW w AS (PARTITION BY series_name ORDER BY trade_date, trade_id))
SELECT trade_id, date_id, m.series_id, value_gbp_m,
       round((value_gbp_m - prev) / NULLIF(prev, 0) * 100 * 100) / 100 + 0.0 AS mom_change_pct,
       round(m3 * 100) / 100 + 0.0 AS rolling_3m_avg,
       round(m12 * 100) / 100 + 0.0 AS rolling_12m_avg,
       round((value_gbp_m - m12) / NULLIF(m12, 0) * 100 * 100) / 100 + 0.0
           AS deviation_from_12m_avg_pct,
       {ERA_CASE_SQL.format(d='date_id')} AS period_label,
       c.commodity_category,
       {DIRECTION_CASE_SQL.format(s='m.series_id')} AS trade_direction,
       COALESCE(CAST(c.disruption_risk_weight AS DECIMAL(3,2)), CAST(0 AS DECIMAL(3,2)))
           AS disruption_risk_weight
FROM m LEFT JOIN series_catalogue c ON c.series_id = m.series_id
"""

BUILD_FACT_TRADE_MONTHLY_SQL = f"WITH stg AS ({STAGE_TRADE_SQL}), {FACT_FROM_STG_SQL}"

CHECK_NOT_NULL_SQL = f"""
WITH fact AS ({BUILD_FACT_TRADE_MONTHLY_SQL})
SELECT 'not_null_value' AS check_name, o AS observed, CAST(0 AS BIGINT) AS expected,
       o = 0 AS passed
FROM (SELECT CAST(count(*) FILTER (WHERE value_gbp_m IS NULL OR isnan(value_gbp_m)) AS BIGINT) o
      FROM fact)
"""

CHECK_GROUP_SIZE_SQL = f"""
WITH fact AS ({BUILD_FACT_TRADE_MONTHLY_SQL})
SELECT 'series_group_size' AS check_name, o AS observed, CAST(0 AS BIGINT) AS expected,
       o = 0 AS passed
FROM (SELECT CAST(count(*) AS BIGINT) o
      FROM (SELECT series_id FROM fact GROUP BY series_id HAVING count(*) <> 72))
"""

CHECK_ROW_COUNT_SQL = f"""
WITH fact AS ({BUILD_FACT_TRADE_MONTHLY_SQL})
SELECT 'fact_row_count' AS check_name, o AS observed, CAST(576 AS BIGINT) AS expected,
       o = 576 AS passed
FROM (SELECT CAST(count(*) AS BIGINT) o FROM fact)
"""

CHECK_EVENT_KEY_SQL = """
SELECT 'event_primary_key' AS check_name, o AS observed, CAST(0 AS BIGINT) AS expected,
       o = 0 AS passed
FROM (SELECT CAST(COALESCE(sum(n) FILTER (WHERE event_id IS NULL OR n > 1), 0) AS BIGINT) o
      FROM (SELECT event_id, count(*) n FROM disruption_events GROUP BY event_id))
"""

QUALITY_REPORT_SQL = f"""
WITH fact AS ({BUILD_FACT_TRADE_MONTHLY_SQL}),
c AS (
  SELECT 'not_null_value' AS check_name,
         CAST(count(*) FILTER (WHERE value_gbp_m IS NULL OR isnan(value_gbp_m)) AS BIGINT)
             AS observed, CAST(0 AS BIGINT) AS expected FROM fact
  UNION ALL
  SELECT 'series_group_size', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT)
  FROM (SELECT series_id FROM fact GROUP BY series_id HAVING count(*) <> 72)
  UNION ALL
  SELECT 'fact_row_count', CAST(count(*) AS BIGINT), CAST(576 AS BIGINT) FROM fact),
r AS (SELECT check_name, observed, expected, observed = expected AS passed FROM c)
SELECT * FROM r
UNION ALL
SELECT 'overall', CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT), CAST(0 AS BIGINT),
       count(*) FILTER (WHERE NOT passed) = 0 FROM r
"""
