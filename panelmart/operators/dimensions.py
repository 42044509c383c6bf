"""Dimensions of the star schema: observed dates, observed series and disruption events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.functions.dates import DEFAULT_ERAS, calendar_attributes, era_label
from panelmart.functions.naming import DEFAULT_DIRECTION_RULES, trade_direction
from panelmart.operators.joins import join_lookup
from panelmart.operators.quality import primary_key_violations

DIM_DATE_COLUMNS = ["date_id", "year", "month_num", "month_name", "quarter", "quarter_label",
                    "period_label"]
DIM_SERIES_COLUMNS = ["series_id", "series_label", "trade_direction", "commodity_category",
                      "disruption_risk_weight"]
DIM_EVENT_COLUMNS = ["event_id", "event_name", "start_date", "end_date", "description"]

WEIGHT_TYPE = "decimal(3,2)"


def date_attributes(df: DataFrame, date_col: str = "date_id", eras=DEFAULT_ERAS) -> DataFrame:
    """Add calendar parts and the era label computed from the date itself."""
    attrs = calendar_attributes(date_col)
    return df.withColumns({**attrs, "period_label": era_label(date_col, eras)})


def dim_date(stg: DataFrame, eras=DEFAULT_ERAS) -> DataFrame:
    """One row per observed staging date (gaps are not filled), with calendar and era."""
    dates = stg.select(F.col("trade_date").alias("date_id")).distinct()
    return date_attributes(dates, "date_id", eras).select(*DIM_DATE_COLUMNS)


def catalogue_attributes(catalogue: DataFrame) -> DataFrame:
    """Catalogue columns keyed by series_id, weight typed as decimal(3,2)."""
    return catalogue.select(
        F.col("series_id"),
        F.col("series_label"),
        F.col("commodity_category"),
        F.col("disruption_risk_weight").cast(WEIGHT_TYPE).alias("_catalogue_weight"),
    )


def series_attributes(df: DataFrame, catalogue: DataFrame, key: str = "series_id",
                      rules=DEFAULT_DIRECTION_RULES, with_label: bool = True) -> DataFrame:
    """Attach label, category, direction and weight by exact name; weight 0.00 when unknown."""
    attrs = catalogue_attributes(catalogue).withColumnRenamed("series_id", key)
    if not with_label:
        attrs = attrs.drop("series_label")
    joined = join_lookup(df, attrs, key, "left")
    return (joined
            .withColumn("trade_direction", trade_direction(key, rules))
            .withColumn("disruption_risk_weight",
                        F.coalesce(F.col("_catalogue_weight"), F.lit(0).cast(WEIGHT_TYPE))
                        .cast(WEIGHT_TYPE))
            .drop("_catalogue_weight"))


def dim_series(stg: DataFrame, catalogue: DataFrame, rules=DEFAULT_DIRECTION_RULES) -> DataFrame:
    """One row per observed staging series with catalogue label, category, direction, weight."""
    names = stg.select(F.col("series_name").alias("series_id")).distinct()
    return series_attributes(names, catalogue, "series_id", rules).select(*DIM_SERIES_COLUMNS)


class PrimaryKeyError(ValueError):
    """Raised when a key column holds nulls or repeats."""


def dim_event(events: DataFrame) -> DataFrame:
    """Typed event intervals; the load fails when an event_id is null or repeated.

    Overlaps, open ends, ends before starts and mid-month dates are kept as they are.
    """
    typed = events.select(
        F.col("event_id").cast("string"),
        F.col("event_name").cast("string"),
        F.col("start_date").cast("date"),
        F.col("end_date").cast("date"),
        F.col("description").cast("string"),
    )
    bad = primary_key_violations(typed, "event_id")
    if bad:
        raise PrimaryKeyError(f"event_id must be present and unique; {bad} rows violate it")
    return typed
