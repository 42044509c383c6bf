"""Jobs that carry stored tables on from call to call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmart.jobs.ingest import INGEST_PAYLOADS_SQL
from panelmart.plans import refresh
from panelmart.sources.tables import SERIES_CATALOGUE, SERIES_CODES, SERIES_PAYLOADS, read_table
from panelmart.sources.versions import Versions
from panelmart.sources.workspace import state_folder


def refresh_by_run(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Load the folder's new fetch runs, and return the log of all runs ever loaded.

    ``folder`` holds the stored tables; by default one for each ``tables_dir``.
    """
    store = Versions(spark, folder or state_folder(spark, "refresh_by_run", tables_dir))
    refresh.load_runs(store, *(read_table(spark, tables_dir, t) for t in (SERIES_PAYLOADS, SERIES_CODES, SERIES_CATALOGUE)))
    log = refresh.change_log(store)
    return spark.createDataFrame([], refresh.LOG_SCHEMA) if log is None else log


# The same log in DuckDB SQL, over all runs at once.
REFRESH_BY_RUN_SQL = f"""
WITH landed AS (
  SELECT p.run_id, trim(i.series, ' ') AS series_name, i.period AS trade_date,
         {{'t': i.ingested_at, 'v': i.value}} AS w
  FROM ({INGEST_PAYLOADS_SQL}) i JOIN series_payloads p USING (payload_id)
  WHERE i.period IS NOT NULL AND i.value IS NOT NULL),
runs AS (SELECT run_id, series_name, trade_date, max(w) AS w FROM landed GROUP BY ALL),
steps AS (
  SELECT *, max(w) OVER (PARTITION BY series_name, trade_date ORDER BY run_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old,
         max(w) OVER (PARTITION BY series_name, trade_date ORDER BY run_id) AS new
  FROM runs)
SELECT run_id, series_name, trade_date, CASE WHEN old IS NULL THEN 'added' ELSE 'revised' END AS change,
       old.v AS old_value, new.v AS new_value
FROM steps WHERE old IS NULL OR old.v <> new.v
"""
