"""The monthly fact: every staged observation with trailing metrics and its attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.functions.dates import DEFAULT_ERAS, era_label
from panelmart.functions.naming import DEFAULT_DIRECTION_RULES, trade_direction
from panelmart.operators.dimensions import WEIGHT_TYPE, series_attributes
from panelmart.operators.metrics import DEFAULT_CHUNK_ROWS, trailing_metrics
from panelmart.operators.sequence import dense_sequence

FACT_COLUMNS = ["trade_id", "date_id", "series_id", "value_gbp_m", "mom_change_pct",
                "rolling_3m_avg", "rolling_12m_avg", "deviation_from_12m_avg_pct", "period_label",
                "commodity_category", "trade_direction", "disruption_risk_weight"]

# What the fact takes from staging.
FACT_INPUTS = ["trade_id", "trade_date", "series_name", "value_gbp_m"]


def fact_measures(stg: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                  eras=DEFAULT_ERAS) -> DataFrame:
    """Staging rows renamed to fact keys, with the four metrics and the era label."""
    base = stg.select(F.col("trade_id"), F.col("trade_date").alias("date_id"),
                      F.col("series_name").alias("series_id"), F.col("value_gbp_m"))
    measured = trailing_metrics(base, "series_id", ("date_id", "trade_id"), "value_gbp_m",
                                chunk_rows)
    return measured.withColumn("period_label", era_label("date_id", eras))


def fact_trade_monthly(stg: DataFrame, catalogue: DataFrame | None,
                       chunk_rows: int = DEFAULT_CHUNK_ROWS, eras=DEFAULT_ERAS,
                       rules=DEFAULT_DIRECTION_RULES) -> DataFrame:
    """One fact row per staging row.

    The era label and trade direction are functions of the date and the name, so they are
    computed in place rather than joined; category and weight come from the catalogue by
    exact name, which is broadcast when its size allows.
    """
    measured = fact_measures(stg, chunk_rows, eras)
    if catalogue is None:
        attrs = measured.withColumns({
            "commodity_category": F.lit(None).cast("string"),
            "trade_direction": trade_direction("series_id", rules),
            "disruption_risk_weight": F.lit(0).cast(WEIGHT_TYPE),
        })
    else:
        attrs = series_attributes(measured, catalogue, "series_id", rules, with_label=False)
    return attrs.select(*FACT_COLUMNS)


def key_panel(panel: DataFrame) -> DataFrame:
    """Treat a clean (series, period, value) panel as staging: key by period, then series."""
    keyed = dense_sequence(panel, ["period", "series"], "trade_id")
    return keyed.select("trade_id", F.col("period").alias("trade_date"),
                        F.col("series").alias("series_name"),
                        F.col("value").alias("value_gbp_m"))


def panel_fact(panel: DataFrame, catalogue: DataFrame | None = None,
               chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The full fact over any clean long panel of (series, period, value)."""
    return fact_trade_monthly(key_panel(panel), catalogue, chunk_rows)
