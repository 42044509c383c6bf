"""Analyses over the fact and staging: current state, extremes, movers, alerts, eras,
coverage and catalogue gaps.

Per-series answers use aggregates that combine partial results before the shuffle
(max_by/min over structs), so a hot series never has to fit in one task. Top-k per date
uses a ranked window that Spark limits per group before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.functions.dates import month_start, months_between_starts

FACT_ATTRIBUTE_COLUMNS = ["trade_id", "date_id", "value_gbp_m", "mom_change_pct",
                          "rolling_3m_avg", "rolling_12m_avg", "deviation_from_12m_avg_pct",
                          "period_label", "commodity_category", "trade_direction",
                          "disruption_risk_weight"]

DEFAULT_ALERT_THRESHOLD = 15.0
DEFAULT_TOP_K = 5


def latest_per_series(fact: DataFrame, key: str = "series_id",
                      columns: list[str] = FACT_ATTRIBUTE_COLUMNS) -> DataFrame:
    """Each series' row with the greatest date_id, then the greatest trade_id."""
    row = F.max_by(F.struct(*columns), F.struct("date_id", "trade_id")).alias("_row")
    return fact.groupBy(key).agg(row).select(key, *[F.col(f"_row.{c}").alias(c) for c in columns])


def deviation_alerts(fact: DataFrame, threshold: float = DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    """Rows whose rounded deviation from the 12-row mean is beyond +/- threshold percent."""
    dev = F.col("deviation_from_12m_avg_pct")
    flagged = fact.filter((dev > threshold) | (dev < -threshold))
    return flagged.select("trade_id", "series_id", "date_id", "value_gbp_m",
                          "deviation_from_12m_avg_pct",
                          F.when(dev > 0, "above").otherwise("below").alias("direction"))


def era_comparison(fact: DataFrame) -> DataFrame:
    """Rows, mean level, mean non-null change and date span per series and era."""
    return fact.groupBy("series_id", "period_label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("value_gbp_m").alias("mean_value"),
        F.avg("mom_change_pct").alias("mean_mom_change"),
        F.min("date_id").alias("first_date"),
        F.max("date_id").alias("last_date"))


def mom_extremes(fact: DataFrame) -> DataFrame:
    """Largest and smallest non-null change per series; ties go to the earliest row."""
    mom = F.col("mom_change_pct")
    has = mom.isNotNull()
    rise = F.min(F.when(has, F.struct((-mom).alias("k"), "date_id", "trade_id", mom.alias("v"))))
    fall = F.min(F.when(has, F.struct(mom.alias("k"), "date_id", "trade_id", mom.alias("v"))))
    agg = fact.groupBy("series_id").agg(rise.alias("_rise"), fall.alias("_fall"))
    return agg.select("series_id",
                      F.col("_rise.v").alias("max_mom_change"), F.col("_rise.date_id").alias("max_date"),
                      F.col("_fall.v").alias("min_mom_change"), F.col("_fall.date_id").alias("min_date"))


def top_movers(fact: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Per date, the k rows with the largest absolute change (ties: series_id, trade_id)."""
    w = Window.partitionBy("date_id").orderBy(F.abs("mom_change_pct").desc(), "series_id",
                                              "trade_id")
    ranked = (fact.filter(F.col("mom_change_pct").isNotNull())
              .withColumn("rank", F.row_number().over(w)))
    return ranked.filter(F.col("rank") <= k).select(
        "date_id", F.col("rank").cast("int"), "trade_id", "series_id", "mom_change_pct")


def series_coverage(stg: DataFrame) -> DataFrame:
    """Month span, observed and missing months, rows and surplus rows per series."""
    month = month_start("trade_date")
    agg = stg.groupBy("series_name").agg(
        F.min(month).alias("first_month"), F.max(month).alias("last_month"),
        F.count_distinct(month).alias("observed_months"), F.count(F.lit(1)).alias("rows"))
    span = (months_between_starts(F.col("first_month"), F.col("last_month")) + 1).cast("long")
    return agg.select(
        "series_name", "first_month", "last_month", span.alias("span_months"),
        F.col("observed_months").cast("long"),
        (span - F.col("observed_months")).cast("long").alias("missing_months"),
        F.col("rows").cast("long"),
        (F.col("rows") - F.col("observed_months")).cast("long").alias("extra_rows"))


def series_gaps(stg: DataFrame) -> DataFrame:
    """Months missing between each series' first and last observed month.

    Works on distinct (series, month) pairs, which are bounded by the calendar, and
    expands only the holes between consecutive observed months.
    """
    months = stg.select("series_name", month_start("trade_date").alias("m")).distinct()
    w = Window.partitionBy("series_name").orderBy("m")
    prev = F.lag("m").over(w)
    holes = months.withColumn("_prev", prev).filter(
        F.col("_prev").isNotNull() & (F.add_months(F.col("_prev"), 1) < F.col("m")))
    missing = F.explode(F.sequence(F.add_months(F.col("_prev"), 1), F.add_months(F.col("m"), -1),
                                   F.expr("INTERVAL 1 MONTH")))
    return holes.select("series_name", missing.alias("missing_month"))


def uncatalogued_series(stg: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Staged series with no exact catalogue entry, with rows and date span."""
    per = stg.groupBy("series_name").agg(F.count(F.lit(1)).alias("rows"),
                                         F.min("trade_date").alias("first_date"),
                                         F.max("trade_date").alias("last_date"))
    known = catalogue.select(F.col("series_id").alias("series_name"))
    return per.join(known, "series_name", "left_anti").select(
        "series_name", F.col("rows").cast("long"), "first_date", "last_date")


def unobserved_catalogue_entries(stg: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Catalogue rows whose series_id matches no staged series name exactly."""
    seen = stg.select(F.col("series_name").alias("series_id")).distinct()
    return catalogue.join(seen, "series_id", "left_anti").select(
        "series_id", "series_label", "commodity_category", "disruption_risk_weight")


def duplicate_series_months(stg: DataFrame) -> DataFrame:
    """Series-months staged more than once, with distinct values and exact repeats."""
    different = stg.groupBy("series_name", "trade_date", "value_gbp_m", "unit", "source", "ingested_at").agg(
        F.count(F.lit(1)).alias("_copies"))
    agg = different.groupBy("series_name", "trade_date").agg(
        F.sum("_copies").alias("rows"),
        F.count_distinct("value_gbp_m").alias("distinct_values"),
        F.count(F.lit(1)).alias("_combos"))
    return agg.filter(F.col("rows") > 1).select(
        "series_name", "trade_date", F.col("rows").cast("long"),
        F.col("distinct_values").cast("long"),
        (F.col("rows") - F.col("_combos")).cast("long").alias("exact_repeats"))


def risk_scores(fact: DataFrame, threshold: float = DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    """Supply-disruption risk per series: catalogue weight times observed deviation.

    mean_abs_deviation is the mean absolute deviation from the 12-row trend (percent),
    alert_share the share of rows beyond the alert threshold. risk_score multiplies the
    weight by the mean absolute deviation, so a volatile, exposed series scores high and
    a series with weight 0 scores 0.
    """
    dev = F.col("deviation_from_12m_avg_pct")
    agg = fact.groupBy("series_id").agg(
        F.max("disruption_risk_weight").alias("disruption_risk_weight"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.abs(dev) > threshold).alias("alert_rows"),
        F.avg(F.abs(dev)).alias("mean_abs_deviation"))
    return agg.select(
        "series_id", "disruption_risk_weight", F.col("rows").cast("long"),
        F.col("alert_rows").cast("long"),
        (F.col("alert_rows") / F.col("rows")).alias("alert_share"), "mean_abs_deviation",
        (F.col("disruption_risk_weight").cast("double") * F.col("mean_abs_deviation"))
        .alias("risk_score"))


def year_on_year(latest: DataFrame) -> DataFrame:
    """Each series' calendar-month level against the same calendar month a year earlier.

    The level of a month is the sum of the series' latest-vintage values dated in it
    (almost always one row). Months are matched by calendar, not by row position, so a
    missing month never shifts the comparison the way the row-based month-on-month does.
    After the aggregation a series has one row per calendar month, so a window over its
    months (a range frame exactly twelve months back) finds the prior year in one pass.
    """
    monthly = latest.groupBy("series_name", month_start("trade_date").alias("month")).agg(
        F.sum("value_gbp_m").alias("value_gbp_m"),
        F.count(F.lit(1)).cast("long").alias("observations"))
    index = F.year("month") * 12 + F.month("month")
    year_back = (Window.partitionBy("series_name").orderBy(index.cast("long"))
                 .rangeBetween(-12, -12))
    prior = F.max("value_gbp_m").over(year_back)
    with_prior = monthly.select("*", prior.alias("prior_year_value"))
    change = F.col("value_gbp_m") - F.col("prior_year_value")
    return with_prior.select(
        "series_name", "month", "value_gbp_m", "observations", "prior_year_value",
        change.alias("yoy_change"),
        (F.round(F.try_divide(change, F.col("prior_year_value")) * 100 * 100) / 100)
        .alias("yoy_change_pct"))


def seasonal_index(latest: DataFrame) -> DataFrame:
    """Each series' mean level per calendar month of the year against its overall mean.

    Monthly levels are as in year_on_year. An index above 1 marks a month that usually
    runs above the series' average. After the first aggregation each series has at most
    twelve rows, so the window that adds the series mean stays small.
    """
    monthly = latest.groupBy("series_name", month_start("trade_date").alias("month")).agg(
        F.sum("value_gbp_m").alias("_level"))
    per_moy = monthly.groupBy("series_name", F.month("month").alias("month_of_year")).agg(
        F.count(F.lit(1)).cast("long").alias("years"), F.sum("_level").alias("_sum"))
    series = Window.partitionBy("series_name")
    series_mean = F.sum("_sum").over(series) / F.sum("years").over(series)
    moy_mean = F.col("_sum") / F.col("years")
    return per_moy.select(
        "series_name", "month_of_year", "years", moy_mean.alias("mean_level"),
        series_mean.alias("series_mean"),
        F.try_divide(moy_mean, series_mean).alias("seasonal_index"))
