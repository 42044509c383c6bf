"""Ingestion jobs: landed payloads to the raw panel, status, failures and the end-to-end run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmart.jobs.model import FACT_FROM_STG_SQL, store_and_read, warehouse
from panelmart.operators import ingest as ops
from panelmart.operators.staging import stage
from panelmart.plans.fact import fact_trade_monthly
from panelmart.sources.tables import SERIES_CATALOGUE, SERIES_CODES, SERIES_PAYLOADS, read_table

RAW_TABLE = "raw_panel_ingested"
QUARANTINE_TABLE = "raw_panel_quarantine"


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, SERIES_PAYLOADS),
            read_table(spark, tables_dir, SERIES_CODES))


def land_raw_panel(spark: SparkSession, raw: DataFrame, name: str = RAW_TABLE) -> DataFrame:
    """Replace the stored raw panel with `raw` and return this run's rows.

    If there are none, the previous panel stays stored.
    """
    path = warehouse(spark).replace(name, raw, keep_if_empty=True)
    return spark.read.schema(raw.schema).parquet(path)


def flatten_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.flatten_months(read_table(spark, tables_dir, SERIES_PAYLOADS))


def ingest_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    payloads, codes = _inputs(spark, tables_dir)
    return land_raw_panel(spark, ops.ingest(payloads, codes))


def ingest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.ingest_status(*_inputs(spark, tables_dir))


def invalid_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.invalid_payloads(read_table(spark, tables_dir, SERIES_PAYLOADS))


def payload_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing elements, written to a quarantine table beside the raw panel."""
    return store_and_read(spark, QUARANTINE_TABLE, ops.parse_failures(*_inputs(spark, tables_dir)))


def unconfigured_payload_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.unconfigured_codes(*_inputs(spark, tables_dir))


def stale_series(spark: SparkSession, tables_dir: str,
                 max_age_days: int = ops.DEFAULT_MAX_AGE_DAYS) -> DataFrame:
    """Configured series whose last usable payload is older than max_age_days."""
    return ops.stale_series(*_inputs(spark, tables_dir), max_age_days)


def payloads_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads -> raw panel -> staging -> fact, each stored replacing the previous run's."""
    raw = ingest_payloads(spark, tables_dir)
    stg = store_and_read(spark, "stg_trade_from_payloads", stage(raw))
    fact = fact_trade_monthly(stg, read_table(spark, tables_dir, SERIES_CATALOGUE))
    return store_and_read(spark, "fact_trade_monthly_from_payloads", fact)


# --- The same results in DuckDB SQL over the input tables ---------------------------------

_VALID = ("(CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) = 'OBJECT' "
          "ELSE FALSE END)")
_MONTHS_ARRAY = (f"(CASE WHEN {_VALID} THEN COALESCE(json_type(body, '$.months') = 'ARRAY', FALSE) "
                 "ELSE FALSE END)")

FLATTEN_MONTHS_SQL = f"""
WITH p AS (SELECT payload_id, series_code, fetched_at, body FROM series_payloads
           WHERE {_MONTHS_ARRAY}),
e AS (SELECT payload_id, series_code, fetched_at, body,
             unnest(range(CAST(json_array_length(body, '$.months') AS BIGINT))) AS i FROM p)
SELECT payload_id, series_code, CAST(i AS INTEGER) AS element_index,
       json_extract_string(body, '$.months[' || i || '].date') AS date_text,
       json_extract_string(body, '$.months[' || i || '].value') AS value_text
FROM e
"""

_DATE_OK = ("(regexp_full_match(date_text, '[0-9]{4} [A-Za-z]{3}') AND "
            "list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV',"
            "'DEC'], upper(substr(date_text, 6, 3))) > 0)")
_VALUE_OK = "regexp_full_match(value_text, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')"

INGEST_PAYLOADS_SQL = f"""
WITH p AS (SELECT s.payload_id, s.series_code, s.fetched_at, s.body, c.series
           FROM series_payloads s JOIN series_codes c ON c.code = s.series_code
           WHERE {_MONTHS_ARRAY.replace('body', 's.body')}),
e AS (SELECT *, unnest(range(CAST(json_array_length(body, '$.months') AS BIGINT))) AS i FROM p),
t AS (SELECT payload_id, series, fetched_at,
             json_extract_string(body, '$.months[' || i || '].date') AS date_text,
             json_extract_string(body, '$.months[' || i || '].value') AS value_text FROM e)
SELECT payload_id,
       CASE WHEN {_DATE_OK} THEN make_date(CAST(substr(date_text, 1, 4) AS INTEGER),
            list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV',
                           'DEC'], upper(substr(date_text, 6, 3))), 1) END AS period,
       CASE WHEN {_VALUE_OK} THEN TRY_CAST(value_text AS DOUBLE) END AS value,
       series, 'GBP_million' AS unit, 'FEED_MTS' AS source,
       strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f') AS ingested_at
FROM t
"""

INGEST_STATUS_SQL = f"""
WITH p AS (SELECT series_code, json_array_length(body, '$.months') AS n FROM series_payloads
           WHERE {_MONTHS_ARRAY})
SELECT c.code, c.series, CAST(COALESCE(sum(p.n), 0) AS BIGINT) AS rows,
       COALESCE(sum(p.n), 0) = 0 AS no_data
FROM series_codes c LEFT JOIN p ON p.series_code = c.code
GROUP BY c.code, c.series
"""

INVALID_PAYLOADS_SQL = f"""
SELECT payload_id, series_code, http_status,
       CASE WHEN body IS NULL THEN 'null_body'
            WHEN NOT ({_VALID}) THEN 'not_json'
            WHEN NOT {_MONTHS_ARRAY} THEN 'no_months'
            ELSE 'empty_months' END AS reason
FROM series_payloads
WHERE NOT {_MONTHS_ARRAY}
   OR (CASE WHEN {_MONTHS_ARRAY} THEN json_array_length(body, '$.months') END) = 0
"""

PAYLOAD_PARSE_FAILURES_SQL = f"""
WITH f AS ({FLATTEN_MONTHS_SQL})
SELECT payload_id, element_index, series_code, date_text, value_text,
       CASE WHEN NOT COALESCE({_DATE_OK}, FALSE) AND NOT COALESCE({_VALUE_OK}, FALSE) THEN 'both'
            WHEN NOT COALESCE({_DATE_OK}, FALSE) THEN 'date' ELSE 'value' END AS reason
FROM f
WHERE series_code IN (SELECT code FROM series_codes)
  AND (NOT COALESCE({_DATE_OK}, FALSE) OR NOT COALESCE({_VALUE_OK}, FALSE))
"""

UNCONFIGURED_PAYLOAD_CODES_SQL = f"""
SELECT s.series_code, CAST(count(*) AS BIGINT) AS payloads,
       (SELECT min(code) FROM series_codes c
        WHERE c.code = upper(regexp_replace(s.series_code, '^[\\s\\p{{Zs}}]+|[\\s\\p{{Zs}}]+$', '', 'g')))
           AS near_code,
       CAST(count(*) FILTER (WHERE (CASE WHEN {_MONTHS_ARRAY.replace('body', 's.body')}
                                   THEN json_array_length(s.body, '$.months') END) > 0) AS BIGINT)
           AS usable_payloads
FROM series_payloads s
WHERE s.series_code NOT IN (SELECT code FROM series_codes)
GROUP BY s.series_code
"""

PAYLOADS_TO_FACT_SQL = f"""
WITH raw AS ({INGEST_PAYLOADS_SQL}),
stg AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY period, series, value NULLS FIRST, unit NULLS FIRST,
                                         source NULLS FIRST, ingested_at NULLS FIRST) AS BIGINT)
             AS trade_id,
         period AS trade_date, regexp_replace(series, '^\\p{{Zs}}+|\\p{{Zs}}+$', '', 'g') AS series_name,
         value AS value_gbp_m
  FROM raw
  WHERE value IS NOT NULL AND NOT isnan(value) AND period IS NOT NULL AND series IS NOT NULL),
{FACT_FROM_STG_SQL}
"""

STALE_SERIES_SQL = f"""
WITH p AS (SELECT series_code, fetched_at,
                  COALESCE((CASE WHEN {_MONTHS_ARRAY} THEN json_array_length(body, '$.months') END)
                           > 0, FALSE) AS usable
           FROM series_payloads),
g AS (SELECT series_code AS code, count(*) AS payloads, max(fetched_at) AS last_fetched_at,
             max(fetched_at) FILTER (WHERE usable) AS last_usable_at
      FROM p GROUP BY 1),
a AS (SELECT max(fetched_at) AS as_of FROM series_payloads),
j AS (SELECT c.code, c.series, CAST(COALESCE(g.payloads, 0) AS BIGINT) AS payloads,
             g.last_fetched_at, g.last_usable_at, a.as_of,
             CAST(datediff('day', CAST(g.last_usable_at AS DATE), CAST(a.as_of AS DATE)) AS INTEGER)
                 AS days_since_usable
      FROM series_codes c LEFT JOIN g ON g.code = c.code, a)
SELECT *, last_usable_at IS NULL OR days_since_usable > 45 AS stale FROM j
"""
