"""Analysis jobs over staging, vintages and the fact: current state, movers, alerts, eras,
coverage, catalogue gaps, category roll-ups and event overlays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.jobs.model import (
    BUILD_DIM_DATE_SQL,
    BUILD_FACT_TRADE_MONTHLY_SQL,
    DIRECTION_CASE_SQL,
    ERA_CASE_SQL,
    STAGE_TRADE_SQL,
    fact,
)
from panelmart.operators import analytics, events, rollups, vintages
from panelmart.operators.sequence import tasks_for
from panelmart.operators.staging import stage_unkeyed
from panelmart.sources.store import TableStore
from panelmart.sources.tables import DISRUPTION_EVENTS, RAW_PANEL, SERIES_CATALOGUE, read_table
from panelmart.sources.workspace import run_folder


def _stg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_unkeyed(read_table(spark, tables_dir, RAW_PANEL))


def _catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SERIES_CATALOGUE)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DISRUPTION_EVENTS)


def staged_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows dealt out by series-month, to tasks that hold few enough rows to sort.

    Aggregates that keep text sort the rows they are given, and a part of a compressed
    file can hold many millions.
    """
    raw = read_table(spark, tables_dir, RAW_PANEL)
    return stage_unkeyed(raw).repartition(tasks_for(raw.count()), *vintages.KEY)


def latest_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vintages.latest_vintage(staged_by_month(spark, tables_dir))


def latest_month_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.latest_per_series(fact(spark, tables_dir))


def deviation_alerts(spark: SparkSession, tables_dir: str,
                     threshold: float = analytics.DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    return analytics.deviation_alerts(fact(spark, tables_dir), threshold)


def era_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.era_comparison(fact(spark, tables_dir))


def mom_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.mom_extremes(fact(spark, tables_dir))


def top_movers_by_month(spark: SparkSession, tables_dir: str,
                        k: int = analytics.DEFAULT_TOP_K) -> DataFrame:
    return analytics.top_movers(fact(spark, tables_dir), k)


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.series_coverage(_stg(spark, tables_dir))


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.series_gaps(_stg(spark, tables_dir))


def uncatalogued_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.uncatalogued_series(_stg(spark, tables_dir), _catalogue(spark, tables_dir))


def unobserved_catalogue_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.unobserved_catalogue_entries(_stg(spark, tables_dir),
                                                  _catalogue(spark, tables_dir))


def duplicate_series_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.duplicate_series_months(staged_by_month(spark, tables_dir))


def upsert_latest_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge this input's latest vintages into a fresh keyed target table and return it."""
    store = TableStore(spark, run_folder(spark, "upsert_latest_vintage"))
    incoming = latest_vintages(spark, tables_dir)
    target = store.read("latest_vintage") if store.exists("latest_vintage") else None
    store.replace("latest_vintage", vintages.merge_latest(target, incoming))
    return store.read("latest_vintage")


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vintages.revision_history(staged_by_month(spark, tables_dir))


def category_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.category_monthly_totals(latest_vintages(spark, tables_dir),
                                           _catalogue(spark, tables_dir))


def era_category_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.era_category_rollup(latest_vintages(spark, tables_dir),
                                       _catalogue(spark, tables_dir))


def first_release_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vintages.first_release_bias(staged_by_month(spark, tables_dir))


def seasonal_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.seasonal_index(latest_vintages(spark, tables_dir))


def category_share_of_headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.category_share_of_headline(latest_vintages(spark, tables_dir),
                                              _catalogue(spark, tables_dir))


def trade_balance_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.trade_balance_by_category(latest_vintages(spark, tables_dir),
                                             _catalogue(spark, tables_dir))


def date_event_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    dates = _stg(spark, tables_dir).select("trade_date")
    return events.date_event_bridge(dates, _events(spark, tables_dir), "trade_date")


def _newest_date(spark: SparkSession, tables_dir: str):
    """The latest staged date, from a scan of the columns that staging filters on."""
    return _stg(spark, tables_dir).agg(F.max("trade_date").alias("d")).first()["d"]


def event_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.event_overlay(fact(spark, tables_dir), _events(spark, tables_dir),
                                _newest_date(spark, tables_dir))


def event_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    dates = _stg(spark, tables_dir).select(F.col("trade_date").alias("date_id"))
    return events.event_impact(fact(spark, tables_dir), _events(spark, tables_dir), dates)


def risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.risk_scores(fact(spark, tables_dir))


def event_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.event_overlaps(_events(spark, tables_dir))


def yoy_change_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' monthly level from latest vintages against the same month a year before."""
    return analytics.year_on_year(latest_vintages(spark, tables_dir))


def vintage_revision_triangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series-month's value as known at each month in which a vintage of it landed."""
    return vintages.revision_triangle(staged_by_month(spark, tables_dir))


def event_window_comparison(spark: SparkSession, tables_dir: str,
                            before_months: int = events.DEFAULT_BEFORE_MONTHS) -> DataFrame:
    """Mean latest level of each series before each event against the mean during it.

    Latest vintages keep every staged (series, date), so the newest staged date bounds
    open-ended events; it comes from a scan of one column instead of the aggregation.
    """
    return events.event_window_comparison(latest_vintages(spark, tables_dir),
                                          _events(spark, tables_dir), before_months,
                                          _newest_date(spark, tables_dir))


# --- The same results in DuckDB SQL over the input tables ---------------------------------

_FACT = f"WITH fact AS ({BUILD_FACT_TRADE_MONTHLY_SQL})"
_STG = f"WITH stg AS ({STAGE_TRADE_SQL})"

LATEST_MONTH_PER_SERIES_SQL = f"""{_FACT}
SELECT series_id, trade_id, date_id, value_gbp_m, mom_change_pct, rolling_3m_avg,
       rolling_12m_avg, deviation_from_12m_avg_pct, period_label, commodity_category,
       trade_direction, disruption_risk_weight
FROM fact
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY date_id DESC, trade_id DESC) = 1
"""

DEVIATION_ALERTS_SQL = f"""{_FACT}
SELECT trade_id, series_id, date_id, value_gbp_m, deviation_from_12m_avg_pct,
       CASE WHEN deviation_from_12m_avg_pct > 0 THEN 'above' ELSE 'below' END AS direction
FROM fact WHERE deviation_from_12m_avg_pct > 15 OR deviation_from_12m_avg_pct < -15
"""

ERA_COMPARISON_SQL = f"""{_FACT}
SELECT series_id, period_label, CAST(count(*) AS BIGINT) AS rows, avg(value_gbp_m) AS mean_value,
       avg(mom_change_pct) AS mean_mom_change, min(date_id) AS first_date,
       max(date_id) AS last_date
FROM fact GROUP BY series_id, period_label
"""

MOM_EXTREMES_SQL = f"""{_FACT},
hi AS (SELECT series_id, mom_change_pct AS v, date_id AS d FROM fact
       WHERE mom_change_pct IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY series_id
                                  ORDER BY mom_change_pct DESC, date_id, trade_id) = 1),
lo AS (SELECT series_id, mom_change_pct AS v, date_id AS d FROM fact
       WHERE mom_change_pct IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY series_id
                                  ORDER BY mom_change_pct, date_id, trade_id) = 1),
s AS (SELECT DISTINCT series_id FROM fact)
SELECT s.series_id, hi.v AS max_mom_change, hi.d AS max_date, lo.v AS min_mom_change,
       lo.d AS min_date
FROM s LEFT JOIN hi ON hi.series_id = s.series_id LEFT JOIN lo ON lo.series_id = s.series_id
"""

TOP_MOVERS_BY_MONTH_SQL = f"""{_FACT}
SELECT date_id, CAST(rank AS INTEGER) AS rank, trade_id, series_id, mom_change_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY date_id
                               ORDER BY abs(mom_change_pct) DESC, series_id, trade_id) AS rank
  FROM fact WHERE mom_change_pct IS NOT NULL)
WHERE rank <= 5
"""

SERIES_COVERAGE_SQL = f"""{_STG},
a AS (SELECT series_name, CAST(min(date_trunc('month', trade_date)) AS DATE) AS first_month,
             CAST(max(date_trunc('month', trade_date)) AS DATE) AS last_month,
             count(DISTINCT date_trunc('month', trade_date)) AS observed_months,
             count(*) AS rows
      FROM stg GROUP BY series_name)
SELECT series_name, first_month, last_month,
       CAST(datediff('month', first_month, last_month) + 1 AS BIGINT) AS span_months,
       CAST(observed_months AS BIGINT) AS observed_months,
       CAST(datediff('month', first_month, last_month) + 1 - observed_months AS BIGINT)
           AS missing_months,
       CAST(rows AS BIGINT) AS rows, CAST(rows - observed_months AS BIGINT) AS extra_rows
FROM a
"""

SERIES_GAPS_SQL = f"""{_STG},
obs AS (SELECT DISTINCT series_name, CAST(date_trunc('month', trade_date) AS DATE) AS m FROM stg),
span AS (SELECT series_name, min(m) AS f, max(m) AS l FROM obs GROUP BY series_name),
allm AS (SELECT series_name, CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS m
         FROM span)
SELECT a.series_name, a.m AS missing_month FROM allm a
WHERE NOT EXISTS (SELECT 1 FROM obs o WHERE o.series_name = a.series_name AND o.m = a.m)
"""

UNCATALOGUED_SERIES_SQL = f"""{_STG}
SELECT series_name, CAST(count(*) AS BIGINT) AS rows, min(trade_date) AS first_date,
       max(trade_date) AS last_date
FROM stg WHERE series_name NOT IN (SELECT series_id FROM series_catalogue)
GROUP BY series_name
"""

UNOBSERVED_CATALOGUE_ENTRIES_SQL = f"""{_STG}
SELECT series_id, series_label, commodity_category, disruption_risk_weight
FROM series_catalogue c
WHERE NOT EXISTS (SELECT 1 FROM stg WHERE stg.series_name = c.series_id)
"""

DUPLICATE_SERIES_MONTHS_SQL = f"""{_STG}
SELECT series_name, trade_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT value_gbp_m) AS BIGINT) AS distinct_values,
       CAST(count(*) - count(DISTINCT (value_gbp_m, unit, source, ingested_at)) AS BIGINT)
           AS exact_repeats
FROM stg GROUP BY series_name, trade_date HAVING count(*) > 1
"""

UPSERT_LATEST_VINTAGE_SQL = f"""{_STG}
SELECT series_name, trade_date, value_gbp_m, unit, source, ingested_at,
       CAST(count(*) OVER (PARTITION BY series_name, trade_date) AS BIGINT) AS versions
FROM stg
QUALIFY row_number() OVER (PARTITION BY series_name, trade_date
                           ORDER BY ingested_at DESC NULLS LAST, value_gbp_m DESC NULLS LAST,
                                    unit DESC NULLS LAST, source DESC NULLS LAST) = 1
"""

REVISION_HISTORY_SQL = f"""{_STG},
l AS (SELECT * FROM stg WHERE ingested_at IS NOT NULL),
f AS (SELECT series_name, trade_date, value_gbp_m AS first_value FROM l
      QUALIFY row_number() OVER (PARTITION BY series_name, trade_date
                                 ORDER BY ingested_at, value_gbp_m) = 1),
z AS (SELECT series_name, trade_date, value_gbp_m AS latest_value FROM l
      QUALIFY row_number() OVER (PARTITION BY series_name, trade_date
                                 ORDER BY ingested_at DESC, value_gbp_m DESC) = 1),
g AS (SELECT series_name, trade_date, count(*) AS versions,
             count(DISTINCT value_gbp_m) AS distinct_values,
             max(value_gbp_m) - min(value_gbp_m) AS value_range,
             min(ingested_at) AS first_landed, max(ingested_at) AS last_landed
      FROM l GROUP BY series_name, trade_date)
SELECT g.series_name, g.trade_date, CAST(versions AS BIGINT) AS versions,
       CAST(distinct_values AS BIGINT) AS distinct_values, first_value, latest_value,
       latest_value - first_value AS revision, value_range, first_landed, last_landed
FROM g JOIN f USING (series_name, trade_date) JOIN z USING (series_name, trade_date)
"""

_LATEST = f"latest AS ({UPSERT_LATEST_VINTAGE_SQL.replace(_STG, '')})"

CATEGORY_MONTHLY_TOTALS_SQL = f"""{_STG}, {_LATEST}
SELECT c.commodity_category, CAST(date_trunc('month', l.trade_date) AS DATE) AS month,
       sum(l.value_gbp_m) AS total_value, CAST(count(DISTINCT l.series_name) AS BIGINT) AS series
FROM latest l LEFT JOIN series_catalogue c ON c.series_id = l.series_name
GROUP BY 1, 2
"""

ERA_CATEGORY_ROLLUP_SQL = f"""{_STG}, {_LATEST},
r AS (SELECT c.commodity_category, {ERA_CASE_SQL.format(d='l.trade_date')} AS period_label,
             l.value_gbp_m
      FROM latest l LEFT JOIN series_catalogue c ON c.series_id = l.series_name)
SELECT CASE grouping(commodity_category, period_label) WHEN 0 THEN 'category_era'
            WHEN 1 THEN 'category' ELSE 'all' END AS level,
       commodity_category, period_label, sum(value_gbp_m) AS total_value,
       CAST(count(*) AS BIGINT) AS rows, sum(value_gbp_m) / count(*) AS mean_value
FROM r GROUP BY ROLLUP (commodity_category, period_label)
"""

_COVERS = ("e.start_date <= {d} AND (e.end_date IS NULL OR {d} <= e.end_date) "
           "AND (e.end_date IS NULL OR e.end_date >= e.start_date)")

DATE_EVENT_BRIDGE_SQL = f"""
WITH d AS (SELECT date_id FROM ({BUILD_DIM_DATE_SQL}))
SELECT d.date_id, e.event_id FROM d JOIN disruption_events e ON {_COVERS.format(d='d.date_id')}
"""

EVENT_OVERLAY_SQL = f"""{_FACT}
SELECT f.trade_id, e.event_id, f.series_id, f.date_id, e.event_name, f.value_gbp_m,
       f.deviation_from_12m_avg_pct
FROM fact f JOIN disruption_events e ON {_COVERS.format(d='f.date_id')}
"""

EVENT_IMPACT_SQL = f"""{_FACT}
SELECT e.event_id, f.series_id, CAST(count(*) AS BIGINT) AS rows,
       avg(f.deviation_from_12m_avg_pct) AS mean_deviation,
       min(f.deviation_from_12m_avg_pct) AS min_deviation,
       max(f.deviation_from_12m_avg_pct) AS max_deviation, avg(f.value_gbp_m) AS mean_value
FROM fact f JOIN disruption_events e ON {_COVERS.format(d='f.date_id')}
GROUP BY e.event_id, f.series_id
"""

EVENT_OVERLAPS_SQL = """
WITH v AS (SELECT * FROM disruption_events WHERE end_date IS NULL OR end_date >= start_date)
SELECT a.event_id AS event_id_a, b.event_id AS event_id_b,
       greatest(a.start_date, b.start_date) AS overlap_start,
       CASE WHEN a.end_date IS NULL THEN b.end_date WHEN b.end_date IS NULL THEN a.end_date
            ELSE least(a.end_date, b.end_date) END AS overlap_end
FROM v a JOIN v b ON a.event_id < b.event_id
WHERE greatest(a.start_date, b.start_date) <= COALESCE(
        CASE WHEN a.end_date IS NULL THEN b.end_date WHEN b.end_date IS NULL THEN a.end_date
             ELSE least(a.end_date, b.end_date) END, DATE '9999-12-31')
"""

RISK_SCORE_SQL = f"""{_FACT}
SELECT series_id, max(disruption_risk_weight) AS disruption_risk_weight,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE abs(deviation_from_12m_avg_pct) > 15) AS BIGINT) AS alert_rows,
       count(*) FILTER (WHERE abs(deviation_from_12m_avg_pct) > 15) / count(*) AS alert_share,
       avg(abs(deviation_from_12m_avg_pct)) AS mean_abs_deviation,
       CAST(max(disruption_risk_weight) AS DOUBLE) * avg(abs(deviation_from_12m_avg_pct))
           AS risk_score
FROM fact GROUP BY series_id
"""

YOY_CHANGE_BY_MONTH_SQL = f"""{_STG}, {_LATEST},
m AS (SELECT series_name, CAST(date_trunc('month', trade_date) AS DATE) AS month,
             sum(value_gbp_m) AS value_gbp_m, CAST(count(*) AS BIGINT) AS observations
      FROM latest GROUP BY 1, 2)
SELECT a.series_name, a.month, a.value_gbp_m, a.observations,
       b.value_gbp_m AS prior_year_value, a.value_gbp_m - b.value_gbp_m AS yoy_change,
       round((a.value_gbp_m - b.value_gbp_m) / NULLIF(b.value_gbp_m, 0) * 100 * 100) / 100 + 0.0
           AS yoy_change_pct
FROM m a LEFT JOIN m b
  ON b.series_name = a.series_name AND CAST(b.month + INTERVAL 12 MONTH AS DATE) = a.month
"""

VINTAGE_REVISION_TRIANGLE_SQL = f"""{_STG},
l AS (SELECT *, CAST(date_trunc('month', TRY_CAST(substr(ingested_at, 1, 10) AS DATE)) AS DATE)
                AS landing_month
      FROM stg),
p AS (SELECT series_name, trade_date, landing_month, value_gbp_m,
             CAST(count(*) OVER (PARTITION BY series_name, trade_date, landing_month) AS BIGINT)
                 AS landings
      FROM l WHERE landing_month IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY series_name, trade_date, landing_month
                                 ORDER BY ingested_at DESC NULLS LAST,
                                          value_gbp_m DESC NULLS LAST, unit DESC NULLS LAST,
                                          source DESC NULLS LAST) = 1)
SELECT series_name, trade_date, landing_month, value_gbp_m, landings,
       lag(value_gbp_m) OVER w AS previous_value,
       value_gbp_m - lag(value_gbp_m) OVER w AS revision,
       CAST(row_number() OVER w AS BIGINT) AS release
FROM p WINDOW w AS (PARTITION BY series_name, trade_date ORDER BY landing_month)
"""

EVENT_WINDOW_COMPARISON_SQL = f"""{_STG}, {_LATEST},
v AS (SELECT event_id, start_date, end_date,
             CAST(date_trunc('month', start_date) - INTERVAL 6 MONTH AS DATE) AS from_date
      FROM disruption_events WHERE end_date IS NULL OR end_date >= start_date),
x AS (SELECT v.event_id, l.series_name, l.value_gbp_m,
             l.trade_date >= v.start_date
                 AND (v.end_date IS NULL OR l.trade_date <= v.end_date) AS during,
             l.trade_date >= v.from_date AND l.trade_date < v.start_date AS before
      FROM latest l JOIN v ON l.trade_date >= v.from_date
                          AND (v.end_date IS NULL OR l.trade_date <= v.end_date)),
g AS (SELECT event_id, series_name,
             CAST(count(*) FILTER (WHERE before) AS BIGINT) AS before_rows,
             avg(value_gbp_m) FILTER (WHERE before) AS before_mean,
             CAST(count(*) FILTER (WHERE during) AS BIGINT) AS during_rows,
             avg(value_gbp_m) FILTER (WHERE during) AS during_mean
      FROM x GROUP BY 1, 2)
SELECT *, round((during_mean - before_mean) / NULLIF(before_mean, 0) * 100 * 100) / 100 + 0.0
              AS change_pct
FROM g
"""

CATEGORY_SHARE_OF_HEADLINE_SQL = f"""{_STG}, {_LATEST},
r AS (SELECT {DIRECTION_CASE_SQL.format(s='l.series_name')} AS trade_direction,
             c.commodity_category, CAST(date_trunc('month', l.trade_date) AS DATE) AS month,
             l.series_name, l.value_gbp_m
      FROM latest l LEFT JOIN series_catalogue c ON c.series_id = l.series_name),
m AS (SELECT trade_direction, commodity_category, month, sum(value_gbp_m) AS category_value,
             CAST(count(DISTINCT series_name) AS BIGINT) AS series
      FROM r WHERE commodity_category IS NOT NULL AND trade_direction IS NOT NULL
      GROUP BY 1, 2, 3),
h AS (SELECT trade_direction, month, category_value AS headline_value
      FROM m WHERE commodity_category = 'headline'),
p AS (SELECT m.trade_direction, m.month, m.commodity_category, m.series, m.category_value,
             h.headline_value,
             sum(m.category_value) OVER (PARTITION BY m.trade_direction, m.month)
                 AS components_value
      FROM m LEFT JOIN h ON h.trade_direction = m.trade_direction AND h.month = m.month
      WHERE m.commodity_category <> 'headline')
SELECT trade_direction, month, commodity_category, series, category_value, headline_value,
       round(category_value / NULLIF(headline_value, 0) * 100 * 100) / 100 + 0.0 AS share_pct,
       components_value, components_value > headline_value AS components_exceed
FROM p
"""

FIRST_RELEASE_BIAS_SQL = f"""WITH h AS ({REVISION_HISTORY_SQL})
SELECT series_name, CAST(count(*) AS BIGINT) AS series_months,
       CAST(count(*) FILTER (WHERE first_value <> latest_value) AS BIGINT) AS revised_months,
       avg(revision) AS mean_revision, avg(abs(revision)) AS mean_abs_revision,
       avg(abs(revision / NULLIF(abs(first_value), 0)) * 100) AS mean_abs_revision_pct,
       CAST(max(versions) AS BIGINT) AS max_versions
FROM h GROUP BY series_name
"""

SEASONAL_INDEX_SQL = f"""{_STG}, {_LATEST},
m AS (SELECT series_name, CAST(date_trunc('month', trade_date) AS DATE) AS month,
             sum(value_gbp_m) AS level
      FROM latest GROUP BY 1, 2),
y AS (SELECT series_name, CAST(month(month) AS INTEGER) AS month_of_year,
             CAST(count(*) AS BIGINT) AS years, sum(level) AS s
      FROM m GROUP BY 1, 2),
z AS (SELECT *, s / years AS mean_level,
             sum(s) OVER (PARTITION BY series_name) / sum(years) OVER (PARTITION BY series_name)
                 AS series_mean
      FROM y)
SELECT series_name, month_of_year, years, mean_level, series_mean,
       mean_level / NULLIF(series_mean, 0) AS seasonal_index
FROM z
"""

TRADE_BALANCE_BY_CATEGORY_SQL = f"""{_STG}, {_LATEST},
r AS (SELECT {DIRECTION_CASE_SQL.format(s='l.series_name')} AS trade_direction,
             c.commodity_category, CAST(date_trunc('month', l.trade_date) AS DATE) AS month,
             l.series_name, l.value_gbp_m
      FROM latest l LEFT JOIN series_catalogue c ON c.series_id = l.series_name),
g AS (SELECT commodity_category, month,
             sum(value_gbp_m) FILTER (WHERE trade_direction = 'export') AS exports_value,
             sum(value_gbp_m) FILTER (WHERE trade_direction = 'import') AS imports_value,
             CAST(count(DISTINCT series_name) FILTER (WHERE trade_direction = 'export') AS BIGINT)
                 AS export_series,
             CAST(count(DISTINCT series_name) FILTER (WHERE trade_direction = 'import') AS BIGINT)
                 AS import_series
      FROM r WHERE commodity_category IS NOT NULL AND commodity_category <> 'headline'
                   AND trade_direction IS NOT NULL
      GROUP BY 1, 2)
SELECT commodity_category, month, exports_value, imports_value,
       COALESCE(exports_value, 0) - COALESCE(imports_value, 0) AS balance,
       export_series, import_series
FROM g
"""
